"""Drawing the documents that look most like a target corpus.

Texts are compared by their runs of one to three words, hashed into a fixed number of buckets. A bucket
that is more common in the target than in the documents gains weight, and a document's weight is
the sum over its runs. Gumbel noise of the document's own makes the highest scores a sample
without replacement in proportion to the weights.

The cutoff is found without sorting all scores. A quantile sketch brackets it; exact counts outside the
bracket tell whether the cutoff lies inside, or else the bracket is widened. Only the bracket is
sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.arrow import add_columns, named, prepare, stored, without
from ferry.llm.words import SYMBOLS, byte_table, split_words

LONGEST = 3
BUCKETS = 10000
WORDS = byte_table(SYMBOLS, b"")
#: Accuracy of the quantile sketch: its ranks are off by at most one part in this many.
ACCURACY = 10000
#: Parts in which rows are sorted.
SLICES = 1000
SCORED = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight", "score")]


def zero_shifts(longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, how a CRC-32 changes as that many zero bytes follow.

    The change is linear, so it is held as a table for each of the four bytes of the value.
    """
    one = zlib.crc32(b"\0")
    shifts = [np.array([[zlib.crc32(b"\0", v << 8 * i) ^ one for v in range(256)] for i in range(4)], np.uint32)]
    while 1 << len(shifts) <= longest:
        shifts.append(shifted(shifts[-1], shifts[-1]))
    return shifts


def shifted(shift: np.ndarray, crc: np.ndarray) -> np.ndarray:
    low, second, third, high = (shift[i][crc >> np.uint32(8 * i) & np.uint32(255)] for i in range(4))
    return low ^ second ^ third ^ high


def run_buckets(texts: list[bytes | None]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and for each length of run the texts of all runs and their buckets.

    A run's bucket is the CRC-32 of its words, joined by spaces, modulo BUCKETS. It is put together from those of
    the words.
    """
    words, text = split_words(texts, WORDS)
    spelled = words.dictionary_encode()
    code, known = spelled.indices.to_numpy(), spelled.dictionary.to_pylist()
    alone = np.array([zlib.crc32(w) for w in known], np.uint32)[code]
    spaced = np.array([zlib.crc32(w, zlib.crc32(b" ")) for w in known], np.uint32)[code]
    size = np.array([len(w) + 1 for w in known], np.int64)[code]
    shifts = zero_shifts(int(size.max(initial=1)))
    runs, crc = [(text, alone % BUCKETS)], alone
    for length in range(2, LONGEST + 1):
        crc, added, more = crc[:-1].copy(), spaced[length - 1:], size[length - 1:]
        for power, shift in enumerate(shifts):
            longer = np.flatnonzero(more >> power & 1)
            crc[longer] = shifted(shift, crc[longer])
        crc ^= added
        within = text[length - 1:] == text[:len(crc)]
        runs.append((text[:len(crc)][within], crc[within] % BUCKETS))
    return np.bincount(text, minlength=len(texts)), runs


def bucket_counts(df: DataFrame, text: str) -> list[int]:
    """How many runs of all texts fall into each bucket."""
    prepare(df)

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets in run_buckets(batch.column(0).cast(pa.binary()).to_pylist())[1]:
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counted = df.select(named(text)).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = [0] * BUCKETS
    for row in counted.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(docs: list[int], target: list[int]) -> np.ndarray:
    """What a run in each bucket adds to a weight: a thousand times the logarithm of the smoothed ratio, rounded down."""
    all_docs, all_target = float(sum(docs) + BUCKETS), float(sum(target) + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_docs / ((s + 1.0) * all_target)))
                     for s, t in zip(docs, target)], np.int64)


def noise(seed: int, key: object) -> int:
    """Gumbel noise, in thousandths, that depends on the seed and the key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2 ** 32)))


def score(docs: DataFrame, target: DataFrame, seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``n_features``, ``weight`` and ``score`` against the texts of ``target``.

    Words are runs of letters, digits and characters outside ASCII; A-Z count as a-z. Null and empty texts have no
    words and weight 0. Rows that repeat a key get the same noise. Columns of ``docs`` called as a new one are
    replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))

    def start():
        def step(batch):
            words, runs = run_buckets(batch.column(text).cast(pa.binary()).to_pylist())
            features, weight = np.zeros((2, len(words)), np.int64)
            for row, buckets in runs:
                features += np.bincount(row, minlength=len(words))
                weight += np.bincount(row, gains[buckets], len(words)).astype(np.int64)
            noisy = weight + np.array([noise(seed, k) for k in batch.column(key).to_pylist()], np.int64)
            return [pa.array(c.astype(np.int64)) for c in (words, features, weight, noisy)]
        return step

    return add_columns(docs, start, SCORED)


def quantiles(df: DataFrame, shares: list[float]) -> list[int]:
    """Approximate scores below which those shares of the rows lie."""
    return df.agg(F.percentile_approx("score", [min(1.0, max(0.0, s)) for s in shares], ACCURACY)).first()[0] or []


def numbered(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``rank``: 1 for the highest score, and of equal scores for the smallest key.

    Quantiles of the scores cut the rows into slices, each of which is sorted by itself.
    """
    edges = F.array(*map(F.lit, sorted(set(quantiles(df, [i / SLICES for i in range(1, SLICES)]))))).cast("array<long>")
    sliced = df.withColumn("slice_", F.size(F.filter(edges, lambda e: e > F.col("score"))))
    sizes = dict(map(tuple, sliced.groupBy("slice_").count().collect()))
    before = F.array(*map(F.lit, accumulate([sizes.get(i, 0) for i in range(SLICES)], initial=0))).cast("array<long>")
    inside = F.row_number().over(Window.partitionBy("slice_").orderBy(F.desc("score"), named(key)))
    return sliced.withColumn("rank", F.get(before, F.col("slice_")) + inside).drop("slice_")


def cutoff(df: DataFrame, wanted: int, total: int, key: str) -> tuple[int, object]:
    """Score and key of the row that comes last among the first ``wanted`` of ``total`` rows."""
    share, width = 1 - wanted / total, 2 / ACCURACY
    while True:
        low, high = quantiles(df, [share - width, share + width])
        within = F.col("score").between(low, high)
        above, inside = df.agg(F.count_if(F.col("score") > high), F.count_if(within)).first()
        if above < wanted <= above + inside:
            return numbered(df.filter(within), key).filter(F.col("rank") == wanted - above).select("score", named(key)).first()
        width *= 4


def draw(scored: DataFrame, percent: int, eligible: Column, key: str = "doc_id") -> DataFrame:
    """Every row, with its ``rank`` if it is one of the ``percent`` of the ``eligible`` rows that are drawn, else null.

    The highest values of ``score`` are drawn, and of equal ones the smallest keys, null before all. The number of
    drawn rows is rounded down. Of rows equal in score and key, any may be drawn. A column ``rank`` is replaced.
    """
    rows = without(scored, ["rank", "able_"])
    rows = stored(rows.withColumn("able_", F.coalesce(eligible, F.lit(False))), "scored")
    able = rows.filter("able_")
    total = able.count()
    wanted = total * percent // 100
    if not wanted:
        return rows.drop("able_").withColumn("rank", F.lit(None).cast("long"))
    lowest, last = cutoff(able, wanted, total, key)
    up_to_last = F.coalesce(named(key) <= F.lit(last), named(key).isNull())
    chosen = F.col("able_") & ((F.col("score") > lowest) | ((F.col("score") == lowest) & up_to_last))
    drawn = numbered(rows.filter(chosen), key).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(rows.filter(~chosen), allowMissingColumns=True).drop("able_")
