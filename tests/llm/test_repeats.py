"""Removal of repeated text and suffix sorting against brute force."""

import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import jobs, repeats, suffixes


@pytest.mark.parametrize("memory", [0, 100, 1 << 20])
def test_suffixes_come_in_order_from_memory_and_disk(memory):
    rng, depth = random.Random(5), 50
    for _ in range(100):
        letters = rng.choice([1, 2, 3, 250])
        text = bytes(rng.randrange(letters) for _ in range(rng.randint(1, 200))) + bytes(depth)
        blocks = list(suffixes.descending_suffixes(np.frombuffer(text, np.uint8), depth, memory))
        found = np.concatenate(blocks).tolist()
        assert sorted(found) == list(range(len(text) - depth))
        keys = [text[i:i + depth] for i in found]
        assert keys == sorted(keys, reverse=True)


def removed(rows, length=50):
    """Whether each byte of each text goes, by comparing all strings."""
    first, out = {}, {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            first[s] = min(key, first.get(s, key))
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < key:
                gone[i:i + length] = b"\1" * length
        out[key] = data, gone
    return out


def test_removal_equals_brute_force(spark, scratch):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé ñ\n日") for _ in range(rng.randint(1, 8)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 40))) for _ in range(12)]
    texts = [" ".join(rng.choice([rng.choice(passages), word(), word()]) for _ in range(rng.randint(0, 12))) for _ in range(150)]
    texts += [None, "", "a" * 49, "a" * 50, "a" * 9000, "a" * 6000, "ab" * 3000, passages[0], passages[0], passages[0][3:] + "x"]
    rng.shuffle(texts)
    rows = [(i * 7 - 100, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in jobs.repeated_text_removal(spark, scratch).collect()}
    assert len(found) == len(rows)
    for key, (data, gone) in removed(rows).items():
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        r = found[key]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), sum(gone), runs), (key, data)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_memory_stays_level_while_a_passage_is_repeated():
    passage = b"a passage that very many documents share, of some seventy bytes in all"
    strings, step = len(passage) - 49, 50_000

    def rows(copies):
        for a in range(0, copies, step):
            docs = np.arange(a, a + step)
            places = np.stack([docs, docs % 7, docs * 0, docs * 0 + strings])
            yield {"n": step, "places": repeats.pack(places.tobytes()), "text": repeats.pack(passage * step)}

    peaks = []
    for copies in (600_000, 1_800_000):
        tracemalloc.start()
        found = [(int(docs.min()), len(docs), set(starts), set(counts)) for docs, _, starts, counts in
                 repeats.removable(rows(copies), 50, memory=1)]
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert min(f[0] for f in found) == 1 and sum(f[1] for f in found) == copies - 1
        assert all(f[2:] == ({0}, {strings}) for f in found)
    assert peaks[1] < 1.2 * peaks[0]


def test_odd_rows_and_clashing_columns(spark):
    text = "the same words again and again, more than fifty bytes of them"
    rows = [(None, text, 1, 1, 1), (1, text, 2, 2, 2), (1, text, 3, 3, 3), (2, text, 4, 4, 4), (None, None, 5, 5, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans long, checksum long, doc long").withColumn("places_", F.col("doc"))
    found = repeats.remove_repeats(df).collect()
    assert sorted(r.checksum for r in found) == sorted(r.doc for r in found) == sorted(r.places_ for r in found) == [1, 2, 3, 4, 5]
    assert sorted((r.doc_id or 0, len(r.kept)) for r in found) == [(0, 0), (0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]
    assert repeats.remove_repeats(df.limit(0)).count() == 0
