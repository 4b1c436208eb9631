"""Phrases that belong together against a count of all phrases."""

import random
import re
from collections import Counter

import pytest

from ferry.llm import collocations


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def best_phrases(rows, limit, least):
    """The expected rows, from the counts of all phrases."""
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        candidates = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inside = {q for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if own[q := p[i:i + k]] <= a}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:limit])]
    return sorted(out)


def made_up_texts(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "日本", "the", "The", "of"]
    weights = [1 / (i + 1) for i in range(60)] + [0.2, 0.2, 3, 1, 3]
    fixed = [rng.sample(words, rng.randint(2, 7)) for _ in range(15)]
    for _ in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choices(words, weights, k=3) for _ in range(rng.randint(0, 9))]
        ends = [" ", " ", "  ", "\t", ". ", "\n", ",", "!"]
        yield "".join(w + (rng.choice(ends) if rng.random() < 0.3 else " ") for p in parts for w in p), rng.choice(["en", "en", "en", "de", None])


@pytest.mark.parametrize(("limit", "first_words", "block"), [(2000, 4, 1 << 20), (12, 1, 1 << 20), (5, 1, 7)])
def test_phrases_equal_a_count_of_all(spark, monkeypatch, limit, first_words, block):
    monkeypatch.setattr(collocations, "FIRST_WORDS", first_words)
    monkeypatch.setattr(collocations, "BLOCK", block)
    rows = [*made_up_texts(limit), (None, "en"), ("", "fr"), (" a a a a a a a", "es"), ("a b, " * 4, "it"), ("a b, " * 4, "it")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, level int").repartition(5)
    found = sorted(map(tuple, collocations.collocations(docs, limit, least=4).collect()))
    assert found == best_phrases(rows, limit, 4)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
