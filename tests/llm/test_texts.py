"""BPE, toxicity, near-duplicates, benchmark items and the pipeline on small rows and tables."""

import random
import time
from collections import Counter
from math import log1p

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from ferry.llm import benchmarks, bpe, components, jobs, simhash, toxicity
from tests.conftest import tables_dir

TEXTS = [None, "", " ", "\n", "one", "one two", "\x00　 x", "a" * 20000, "long text of many words " * 5000, "日本 é ñ"]


def test_chunked_encoding_equals_the_tokenizer_library():
    tokenizer = bpe.read_tokenizer()
    own, known = bpe.ChunkEncoder(bpe.load_encoding(tokenizer), cache_bytes=1 << 16), Tokenizer.from_str(tokenizer)
    rng = random.Random(2)
    # Made up: random strings that put marks, spaces and special tokens next to each other.
    parts = [" a", "b", " ", "\n", "<|endoftext|>", "<|", "'re", "é ", "日本", "  ", "\t", "12", "ing", "　"]
    texts = ["".join(rng.choices(parts, k=900)) for _ in range(300)] * 2 + [t or "" for t in TEXTS]
    assert [own.encode(t).tolist() for t in texts] == [e.ids for e in known.encode_batch(texts, add_special_tokens=False)]


def test_encoding_and_decoding_keep_rows_and_texts(spark):
    rows = [(i // 2, t, "kept") for i, t in enumerate(TEXTS * 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    tokenizer = bpe.read_tokenizer()
    found = bpe.decode(bpe.encode(df, tokenizer), tokenizer)
    assert sorted(r.decoded for r in found.collect()) == sorted(t or "" for t in TEXTS * 2)
    assert bpe.encode(df.limit(0), tokenizer).count() == 0


def test_toxicity_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{tables_dir('sf0.1')}/labels.parquet")
    found = jobs.toxicity_scores(spark, tables_dir("sf0.1"))
    counts = found.join(labels, "doc_id").filter("held_out").groupBy("toxic", "predicted").count().collect()
    counts = {(r.toxic, r.predicted): r["count"] for r in counts}
    assert counts.get((0, 1), 0) < 0.005 * counts[0, 0]
    assert counts.get((1, 0), 0) < 0.12 * counts[1, 1]  # some texts are labelled toxic without a word of abuse


def test_toxicity_sees_through_disguise_but_not_exceptions(spark):
    lexicon = toxicity.Lexicon({" trash ": 6.0, " moron ": 6.0})
    texts = ["you are trash", "you are tr4sh", "you мoron", "put it in the trash can", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.toxicity > 0.12 for r in toxicity.score(df, lexicon).collect()] == [True, True, True, False, False, False]
    nothing = toxicity.fit(df.selectExpr("1L AS doc_id", "text"), spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.toxicity < 0.5 for r in toxicity.score(df, nothing).collect())


def test_many_exception_phrases_take_time_in_proportion():
    lexicon = toxicity.Lexicon({" trash ": 6.0})
    text = "trash can trash " * 20000
    folded, started = lexicon.sums(text), time.perf_counter()
    assert lexicon.sums(text) == folded and time.perf_counter() - started < 2
    assert abs(folded[0] - log1p(6.0 * 20000)) < 1e-9


def components_of(nodes, linked):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            if smallest[a] != low or smallest[b] != low:
                smallest[a] = smallest[b] = low
                changed = True
    return smallest


def test_components_of_chains_stars_and_pairs(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (1, 2), (2, 1), (None, 3)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    found = components.smallest_reachable(spark.createDataFrame(links, "a long, b long"))
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert sorted(map(tuple, found.collect())) == sorted(components_of({n for p in real for n in p}, real).items())


@pytest.mark.parametrize("pairwise", [0, 64])
def test_similar_fingerprints_are_connected(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng, values = random.Random(4), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            value ^= sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 3))) & (2 ** 64 - 1)
    signed = [v - 2 ** 64 if v >> 63 else v for v in values]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    links = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = dict(map(tuple, components.smallest_reachable(links).collect()))
    assert found == {n: c for n, c in components_of({n for p in near for n in p}, near).items()}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat  sat\non the CAT sat on the mat É"
    words = text.replace("T", "t").replace("CAT", "cat").replace("CAt", "cat").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text, 3) & (2 ** 64 - 1) == want


def test_near_duplicates_of_odd_rows(spark):
    df = spark.createDataFrame([(5, None), (3, ""), (9, " "), (9, " "), (None, "alone here now"), (2, "alone here today")], "doc_id long, text string")
    found = simhash.near_duplicates(df).select("doc_id", "component_id").collect()
    assert Counter(map(tuple, found)) == Counter([(5, 3), (3, 3), (9, 3), (9, 3), (None, None), (2, 2)])
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_benchmark_items_equal_a_search_of_all_windows(spark):
    rng = random.Random(8)
    word = lambda: rng.choice("of the and to in was for that it with as his on be at by".split()) if rng.random() < .4 else "w%d" % rng.randrange(400)
    items = [(i, " ".join(word() for _ in range(rng.randint(3, 50)))) for i in range(30)]
    texts = []
    for _ in range(200):
        own = rng.choice(items)[1].split()
        for _ in range(rng.randint(0, 2)):
            own[rng.randrange(len(own))] = word()
        texts.append(" ".join([word() for _ in range(rng.randrange(60))] + own + [word() for _ in range(rng.randrange(60))]))
    texts += [None, "", items[5][1].upper().replace(" ", ", ")]
    texts += [" ".join(text.split()[cut:]) for _, text in items for cut in (1, 2, 20)]
    known = benchmarks.Items(items, 0.8)
    want = set()
    for doc, text in enumerate(texts):
        words = benchmarks.words_of(text)
        for at, key in enumerate(known.keys):
            size = known.sizes[at]
            windows = (Counter(benchmarks.shingles(words[i:i + size])) for i in range(max(1, len(words) - size + 1)))
            if any(known.alike(w, known.bags[at]) >= 0.8 for w in windows):
                want.add((doc, key))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmarks.find_items(df, spark.createDataFrame(items + [(99, None)], "item_id long, text string"))
    assert {(r.doc_id, leak.item_id) for r in found.collect() for leak in r.leaks} == want
    assert len(want) > 50


def test_repeated_items_and_templates_do_not_hide_a_near_copy(spark):
    # Made-up items: one text listed three times, and a fourth that shares most of it.
    words = [f"w{i}" for i in range(50)]
    items = [(i, " ".join(words)) for i in (1, 2, 3)] + [(4, " ".join(words[:30] + [f"x{i}" for i in range(20)]))]
    changed = " ".join([*words[:20], "other", *words[21:]])
    df = spark.createDataFrame([(1, changed)], "doc_id long, text string")
    leaks = benchmarks.find_items(df, spark.createDataFrame(items, "item_id long, text string")).first().leaks
    assert [(leak.item_id, leak.similarity) for leak in leaks] == [(i, 41 / 51) for i in (1, 2, 3)]


def test_near_duplicates_leave_one_row_of_each_group(spark):
    # Made-up rows that repeat ids or have none.
    rows = [(1, "the same row again")] * 5 + [(1, "another text under that id")] + [(None, "the same row again"), (7, "the same row again")]
    rows += [(None, "clean and without an id")] * 2 + [(None, "a second clean one that has no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert Counter(map(tuple, found.collect())) == Counter({rows[0], rows[5], rows[8], rows[10]})


def test_pipeline_keeps_clean_documents_and_columns(spark):
    docs = spark.read.parquet(f"{tables_dir()}/documents.parquet")
    found = corpus_pipeline.run(spark, tables_dir())
    assert found.columns == [*docs.columns, "token_ids"]
    assert 0.5 * docs.count() < found.count() < docs.count()
    assert found.filter("n_chars <> char_length(text)").count() == 0


def test_stages_keep_columns_called_like_their_own(spark, scratch):
    # Made-up rows: two clean texts, one with a passage of the first, one near copy, one with a benchmark item.
    passage = " ".join(f"w{i}" for i in range(40))
    item = " ".join(f"item{i}" for i in range(12))
    texts = [passage + " first end", "quite another text", "before " + passage + " after", passage + " first  end", "it says " + item, None]
    clashing = ["kept", "leaks", "row", "row_", "spans", "toxicity", "checksum", "doc", "places_", "component_id", "fingerprint", "n_chars"]
    rows = [(i, t, *[f"{c}{i}" for c in clashing[:-1]], 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in clashing[:-1]) + ", n_chars int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), scratch).count() == 0
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == ["doc_id", "text", *clashing]
        left[name] = sorted(r.doc_id for r in docs.collect())
        assert all(r[c] == f"{c}{r.doc_id}" for r in docs.collect() for c in clashing[:-1])
    assert left == {"toxicity": [0, 1, 2, 3, 4, 5], "near_duplicates": [0, 1, 2, 4, 5], "repeated_text": [0, 1, 2, 4, 5], "benchmark_leaks": [0, 1, 2, 5]}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert "w20" in texts[0] and "w20" not in texts[2] and "before" in texts[2]
    assert set(corpus_pipeline.tokenize(spark, docs, scratch).columns) == {"doc_id", "text", *clashing, "token_ids"}
