"""Log-probabilities of texts from word counts and from a log-bilinear neural model.

Common words are classes of their own; all others share a class with those of the same last
letters. The model gives the next class from the one before: the product of two learned vectors
and a bias, trained by noise-contrastive estimation. What it learns from are the counts of all
neighbouring classes in the training texts. The products of all vectors, normalised, make one
table of log-probabilities, in which texts are looked up. Within a class of rare words, counts
decide.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.arrow import named, prepare
from ferry.session import run_folder

#: The token after the last word of each text; no word holds a space.
END = b" "
COMMON_WORDS = 1024
ENDINGS = 255
#: Words whose counts each task holds; those of all others are joined.
KNOWN_WORDS = 200_000
COUNTER_WORDS = 400_000
#: Columns that scoring makes on its way or returns.
ADDED = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "known_score", "rare_score", "class_score", "others", "row_", "text_")
SIZE = 32
NOISE = 20
STEPS = 250


def tokens(text: str | None) -> list[bytes]:
    """A text's words with A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def count_words(texts: DataFrame, text: str) -> DataFrame:
    """(word, n): how often each token occurs in all texts."""
    def count(batches):
        seen = Counter()
        for batch in batches:
            for t in batch.column(text).to_pylist():
                seen.update(tokens(t))
            if len(seen) > COUNTER_WORDS:
                yield rows(seen)
                seen = Counter()
        yield rows(seen)

    def rows(seen):
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    return texts.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Classes:
    """Which class a word belongs to: its own, that of its ending, or the last one."""

    def __init__(self, words: list[bytes], endings: list[bytes]):
        self.own = {w: i for i, w in enumerate(words)}
        self.rare = {e: len(words) + i for i, e in enumerate(endings)}
        self.count = len(words) + len(endings) + 1

    def __call__(self, word: bytes) -> int:
        own = self.own.get(word)
        return self.rare.get(word[-2:], self.count - 1) if own is None else own


def count_pairs(texts: DataFrame, text: str, words: list[bytes], endings: list[bytes]) -> np.ndarray:
    """How often each class follows each other one; a text starts after an end."""
    def count(batches):
        classes = Classes(words, endings)
        total = np.zeros(classes.count ** 2, np.int64)
        for batch in batches:
            line = [classes(END)]
            for t in batch.column(text).to_pylist():
                line.extend(map(classes, tokens(t)))
            line = np.array(line)
            total += np.bincount(line[:-1] * classes.count + line[1:], minlength=len(total))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    size = Classes(words, endings).count
    found = texts.select(text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size * size)
    total[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return total.reshape(size, size)


def train(pairs: np.ndarray) -> np.ndarray:
    """Natural log-probability of each class after each other one.

    Every step takes the expected gradient of noise-contrastive estimation over all pairs, with NOISE noise
    classes for each, drawn by frequency.
    """
    rng, n = np.random.default_rng(3), len(pairs)
    share = (pairs / max(1.0, pairs.sum())).astype(np.float32)
    noise = (share.sum(axis=0) + 1e-7) / (1 + n * 1e-7)
    expected = share.sum(axis=1, keepdims=True) * noise * NOISE
    before, after = (rng.normal(0, 0.1, (n, SIZE)).astype(np.float32) for _ in range(2))
    weights = [before, after, np.log(noise)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    shift = np.log(NOISE * noise)
    for step in range(1, STEPS + 1):
        real = 1 / (1 + np.exp(-np.clip(weights[0] @ weights[1].T + weights[2] - shift, -30, 30)))
        slope = share * (1 - real) - expected * real
        rate = 0.1 * (1 - step / (STEPS + 1))
        for w, (m, v), g in zip(weights, moments, (slope @ weights[1], slope.T @ weights[0], slope.sum(axis=0))):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    scores = weights[0] @ weights[1].T + weights[2]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def score(df: DataFrame, training: F.Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``df`` less its text, with log10-probabilities of the text.

    Both models learn from the rows where ``training`` holds. ``base_score`` is the sum over tokens of
    ``log10((c + 1) / (N + V + 1))`` for a token's count ``c`` among the N training tokens, V of them distinct; ``score`` is
    the neural model's. ``n_tokens``, ``n_known`` (seen in training) and ``train_tokens`` (N) come with them. Null texts
    count as empty ones, which have one token. Rows are scored one by one, whatever they repeat;
    without training texts every token is unknown. Columns called as a new one or as one of ADDED are replaced.
    """
    prepare(df)
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "language-model")
    learned = df.filter(training)
    count_words(learned, text).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("n")).first())
    head = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    known = dict(zip(head.column("word").to_pylist(), head.column("n").to_pylist()))
    words = [END, *[w for w in list(known)[:COMMON_WORDS] if w != END]]
    last = F.when(F.octet_length("word") > 1, F.expr("substring(word, -2, 2)")).otherwise(F.col("word"))
    rare = counts.join(F.broadcast(spark.createDataFrame([(bytearray(w),) for w in words], "word binary")), "word", "left_anti")
    rare = rare.groupBy(last.alias("ending")).agg(F.sum("n").alias("n"), F.count("n").alias("words"))
    sums = rare.agg(F.sum("n"), F.sum("words")).first()
    top = rare.orderBy(F.desc("n"), "ending").limit(ENDINGS).collect()
    endings = [bytes(r.ending) for r in top]
    table = train(count_pairs(learned, text, words, endings)) / np.log(10)
    # Within a class of rare words, a word's share is its count and one among all counts and ones.
    inside = [r.n + r.words + 1 for r in top] + [(sums[0] or 0) - sum(r.n for r in top) + (sums[1] or 0) - sum(r.words for r in top) + 1]
    within = np.concatenate([np.zeros(len(words)), np.log10(inside)])
    shared = spark.sparkContext.broadcast((known, words, endings, table.astype(np.float32), within))
    every = distinct <= len(known)

    names = [c for c in df.columns if c not in (text, *ADDED)]
    base = df.select(*map(named, names), named(text).alias("text_"))
    fields = T.StructType.fromDDL("n_tokens long, n_known long, known_score double, rare_score double, class_score double, "
                                  "others array<struct<word: binary, n: int>>")
    schema = T.StructType(base.schema.fields[:-1] + fields.fields)

    def look_up(batches):
        known, words, endings, table, within = shared.value
        classes = Classes(words, endings)
        logs = {w: np.log10(n + 1) for w, n in known.items()}
        first = classes(END)
        for batch in batches:
            rows = []
            for t in batch.column("text_").to_pylist():
                line = tokens(t)
                kinds = np.fromiter(map(classes, line), np.int64, len(line))
                values = np.fromiter((logs.get(w, -1.0) for w in line), np.float64, len(line))
                found = values >= 0
                others = Counter(line[i] for i in np.flatnonzero(~found).tolist()) if not every else {}
                rows.append({
                    "n_tokens": len(line), "n_known": int(found.sum()), "known_score": float(values[found].sum()),
                    "rare_score": float(values[found & (kinds >= len(words))].sum()),
                    "class_score": float(table[np.concatenate([[first], kinds[:-1]]), kinds].sum(dtype=np.float64) - within[kinds].sum()),
                    "others": [{"word": w, "n": n} for w, n in others.items()]})
            new = pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("known_score", pa.float64()), ("rare_score", pa.float64()),
                ("class_score", pa.float64()), ("others", pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())])))]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new.columns], names=schema.names)

    base.mapInArrow(look_up, schema).withColumn("row_", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    others = scored.select("row_", F.explode("others").alias("o")).select("row_", "o.*")
    found = others.join(counts.withColumnRenamed("n", "c"), "word").groupBy("row_").agg(
        F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more_score"))
    more = F.coalesce("more_score", F.lit(0.0))
    return scored.join(found, "row_", "left").select(
        *map(named, names), "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_score") + more - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (F.col("class_score") + F.col("rare_score") + more).alias("score"))
