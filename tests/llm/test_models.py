"""Similar vectors and word counts against brute force."""

from collections import Counter
from math import log10

import numpy as np
from pyspark.sql import functions as F

from ferry.llm import embeddings, language_model


def test_similar_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 64))
    rows = np.vstack([base, base[:30] + rng.normal(size=(30, 64)) * 0.1, base[:5], base[:5] * 2])
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64]
    table = list(enumerate([r.tolist() for r in rows] + odd))
    found = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(table))] == [*links.tolist(), *[0] * len(odd)]
    assert all(found[i].component_id == i for i in range(len(rows), len(table)))


def test_word_counts(spark):
    texts = ["The cat sat", "the  dog\nsat", None, "", "a new word", "cat cat É"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = Counter(w for t in texts[:4] for w in language_model.tokens(t))
    total = sum(counts.values())
    for r in language_model.score(df, F.col("doc_id") < 4).collect():
        line = language_model.tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(line), sum(w in counts for w in line), total)
        assert abs(r.base_score - sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in line)) < 1e-9
        assert r.score < 0


def test_repeated_vector_ids_and_clashing_columns(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0]), (None, [0.0, 1.0]), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in embeddings.near_duplicates(df).collect())
    assert found == [(0, 0, None), (1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (3, 0, 3)]
    assert embeddings.near_duplicates(df.limit(0)).count() == 0
    docs = spark.createDataFrame([(1, "a b", "mine", 5.0)], "doc_id long, text string, score string, base_score double")
    scored = language_model.score(docs, F.lit(True))
    assert scored.columns.count("score") == scored.columns.count("base_score") == 1 and scored.first().score < 0
    assert language_model.score(docs.limit(0), F.lit(True)).count() == 0
