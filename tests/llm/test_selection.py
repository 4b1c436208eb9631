"""Importance resampling and sharding against plain Python."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, log

import pytest

from ferry.llm import jobs, resampling, sharding


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def drawn_ranks(docs, target):
    """(n_features, weight, score, rank) of each document by the definition."""
    s = Counter(b for _, t in docs for b in features(t)[1])
    t = Counter(b for x in target for b in features(x)[1])
    all_s, all_t = s.total() + 10000.0, t.total() + 10000.0
    out, able = {}, []
    for key, text in docs:
        n, buckets = features(text)
        weight = sum(floor(1000 * log((t[b] + 1.0) * all_s / ((s[b] + 1.0) * all_t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        out[key] = [len(buckets), weight, score, None]
        if n >= 20:
            able.append((-score, key))
    for rank, (_, key) in enumerate(sorted(able)[:5 * len(able) // 100]):
        out[key][3] = rank + 1
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("accuracy", [10000, 20])
def test_drawn_documents_equal_a_sort_of_all_scores(spark, scratch, monkeypatch, accuracy):
    monkeypatch.setattr(resampling, "ACCURACY", accuracy)
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "日本", "A-B", "don't", "x" * 70]
    text = lambda low: " ".join(rng.choice(vocabulary[:low]) for _ in range(rng.choice([0, 1, 2, 19, 20, 21, 80])))
    docs = [(i * 3 - 50, text(305 if i % 9 else 40)) for i in range(900)] + [(9001, None), (9002, ""), (9003, "y" * 5000 + " z")]
    target = [text(40) for _ in range(30)] + [None]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.target_like_documents(spark, scratch).collect()}
    assert found == drawn_ranks(docs, target)


def test_resampling_of_odd_rows(spark):
    # Made-up rows: repeated keys, no keys and a column called as a new one.
    words = " ".join(f"w{i}" for i in range(30))
    rows = [(1, words, "mine")] * 50 + [(None, words, "mine")] * 50 + [(2, None, "mine")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string")
    scored = resampling.score(docs, docs.limit(1))
    found = resampling.draw(scored, 60, scored.n_words >= 20)
    assert found.count() == len(rows) and found.columns == ["doc_id", "text", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(r["rank"] for r in found.filter("rank is not null").collect()) == list(range(1, 61))
    assert resampling.draw(scored.limit(0), 60, scored.n_words >= 20).count() == 0
    assert resampling.score(docs, docs.limit(0)).count() == len(rows)


def test_shards_are_equally_long_and_shuffled(spark, monkeypatch):
    rows = [(i, f"text {i}", "mine") for i in range(1000)] + [(None, None, None), (5, "", "x")] + [(7, "again", "y")] * 21
    df = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    found = sharding.into_shards(df.repartition(3), shards=8).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((k, t) for k, t, _ in rows)
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(counts[s])) for s in counts)
    order = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot)) if r.text and r.text.startswith("text")]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert 450 < rising < 550
    again = sharding.into_shards(df.repartition(5), shards=8).collect()
    assert Counter(again) == Counter(found)
    assert Counter(sharding.into_shards(df, shards=8, seed=1).collect()) != Counter(found)
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 200)  # now the repeated row crowds its bucket
    spread = sharding.into_shards(df, shards=3)
    assert sorted(Counter(r.shard for r in spread.collect()).values()) == [341, 341, 341]
    assert sharding.into_shards(df.limit(0)).count() == 0
