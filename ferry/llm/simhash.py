"""SimHash near-duplicates with pigeonring candidate filtering.

Texts get a 64-bit fingerprint by majority vote over the hashes of their word shingles. To find
fingerprints that differ in at most ``distance`` bits without comparing all of them, the bits
are cut into ``2 * distance + 1`` segments on a ring. If two fingerprints differ in ``distance``
bits at most, there is a segment from which every chain of k consecutive segments holds at most
``k * distance / segments`` differing bits. That allows none in the first two, so fingerprints
are joined on pairs of neighbouring segments; the longer chains prune what that join finds
before the full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.arrow import add_columns
from ferry.llm.components import smallest_reachable

BITS = 64
SEED = 42
HASH_BLOCK = 1 << 16
#: Fingerprints under one join key beyond which links are made through shared neighbours.
PAIRWISE = 64


def text_fingerprint(text: str, width: int) -> int:
    """Majority of each bit over the XXH64 hashes of the text's word shingles, repeats included."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(width, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    stops = ends[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), HASH_BLOCK):
        spans = zip(starts[i:i + HASH_BLOCK], stops[i:i + HASH_BLOCK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(df: DataFrame, width: int = 3, text: str = "text") -> DataFrame:
    """Every row of ``df`` with the ``fingerprint`` of its text as a signed 64-bit number.

    A-Z count as a-z, words are split at ASCII white space. Texts with fewer than ``width`` words
    form one shingle; null, empty and blank texts have fingerprint zero.
    """
    def start():
        def step(batch):
            return [pa.array([text_fingerprint(t or "", width) for t in batch.column(text).to_pylist()], pa.int64())]
        return step

    return add_columns(df, start, [T.StructField("fingerprint", T.LongType())])


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, bits) of each segment on the ring."""
    n = 2 * distance + 1
    edges = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def mask(parts: list[tuple[int, int]]) -> int:
    """Those bits set, as a signed 64-bit number."""
    value = sum(((1 << n) - 1) << a for a, n in parts)
    return value - (1 << 64) if value >> 63 else value


def similar_fingerprints(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all values of ``fingerprint`` within ``distance`` bits.

    Values are grouped by two neighbouring segments. In groups of up to PAIRWISE values each pair is
    compared. Larger groups can hold a dense cloud of near copies, whose pairs would be too many:
    there two values within the distance are recognised by a value that both differ from in half the
    distance, and each value is linked to the smallest one it shares such a value with. With an odd
    distance, large groups are compared pair by pair too.
    """
    ring = segments(distance)
    n = len(ring)
    keys = F.array(*[F.struct(F.lit(i).alias("at"), F.col("fingerprint").bitwiseAND(mask([ring[i], ring[(i + 1) % n]])).alias("key"))
                     for i in range(n)])
    keyed = distinct.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.*")
    sizes = keyed.groupBy("at", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    keyed = keyed.join(sizes, ["at", "key"]).checkpoint()
    few = keyed if distance % 2 else keyed.filter(F.col("n") <= PAIRWISE)
    x, y = few.alias("x"), few.alias("y")
    differing = F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))
    chains = F.lit(False)
    for i in range(n):
        within = F.col("x.at") == i
        for k in range(3, n + 1):
            part = mask([ring[(i + j) % n] for j in range(k)])
            within &= F.bit_count(differing.bitwiseAND(F.lit(part))) <= k * distance // n
        chains |= within
    pairs = x.join(y, (F.col("x.at") == F.col("y.at")) & (F.col("x.key") == F.col("y.key"))
                   & (F.col("x.fingerprint") < F.col("y.fingerprint")) & chains)
    links = pairs.select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b")).distinct()
    if distance % 2:
        return links
    return links.unionByName(links_through_neighbours(keyed.filter(F.col("n") > PAIRWISE), distance // 2))


def links_through_neighbours(crowded: DataFrame, radius: int) -> DataFrame:
    """Links from each fingerprint to the smallest one that shares a value within ``radius`` bits."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(mask([(i, 1)])) for i in range(BITS)])
    near = crowded.select("fingerprint").distinct().withColumn("near", F.col("fingerprint"))
    for _ in range(radius):
        flipped = near.select("fingerprint", "near", F.explode(flips).alias("bit"))
        near = flipped.select("fingerprint", F.col("near").bitwiseXOR(F.col("bit")).alias("near")).distinct()
    hubs = near.groupBy("near").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("m")).filter("b < m")
    return near.join(hubs, "near").filter("fingerprint > b").select(F.col("fingerprint").alias("a"), "b").distinct()


def near_duplicates(df: DataFrame, width: int = 3, distance: int = 2, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id): each row with the smallest key of its near-duplicates.

    Texts whose fingerprints differ in at most ``distance`` bits are linked, directly or through
    others. Rows that repeat a key are returned as often as they come. Rows with a null key are
    compared too; a component of such rows alone has a null ``component_id``.
    """
    marked = fingerprints(df.select(key, text), width, text).select(key, "fingerprint").checkpoint()
    smallest = marked.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    groups = smallest_reachable(similar_fingerprints(smallest, distance))
    near = smallest.join(groups, smallest.fingerprint == groups.node)
    first = near.groupBy("component").agg(F.min("first_key").alias("component_key"))
    linked = near.join(first, "component").select("fingerprint", "component_key")
    found = smallest.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_key", "first_key").alias("component_id"))
    return marked.join(found, "fingerprint").select(key, "fingerprint", "component_id")
