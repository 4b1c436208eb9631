"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Vectors are scaled to length one and turned by a rotation that is learned on a sample so that the
signs of the components lose little; those signs are the vector's code. Similar vectors have codes
that differ in few bits. Codes are cut into blocks, and vectors are compared if they agree on one
block up to one bit, which finds all codes within ``2 * BLOCKS - 1`` bits. The original vectors then
decide in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.arrow import named, prepare
from ferry.llm.components import smallest_reachable

BITS = 64
#: Vectors from which the rotation is learned, at most.
SAMPLE = 20000
TURNS = 40
#: Blocks of the code; more find more distant codes and compare more vectors.
BLOCKS = 5
#: Differing bits of codes up to which the vectors themselves are compared.
RADIUS = 16


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """(mean, matrix) that turn vectors into ``bits`` components whose signs are balanced.

    Alternates between the signs nearest to the turned vectors and the rotation nearest to those
    signs, from a random start. Vectors with fewer dimensions get random ones besides.
    """
    rng = np.random.default_rng(5)
    dimension = sample.shape[1]
    mean = sample.mean(axis=0)
    if dimension < bits or len(sample) <= bits:
        return mean, np.linalg.qr(rng.normal(size=(max(bits, dimension), max(bits, dimension))))[0][:dimension, :bits]
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    main = axes[:, ::-1][:, :bits]
    turn = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
    reduced = centred @ main
    for _ in range(TURNS):
        u, _, v = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
        turn = (u @ v).T
    return mean, main @ turn


def comparable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, vector) of all rows: the vector in double precision, or null if it cannot be compared or has no key."""
    values = F.transform(named(vector), lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    usable = F.col("key").isNotNull() & finite & (length > 0) & (length < float("inf"))
    return rows.select(named(key).alias("key"), values.alias("vector")).select("key", F.when(usable, F.col("vector")).alias("vector"))


def codes(vectors: DataFrame, rotation: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(key, code): the signs of each turned vector; other dimensions than the sample's are cut or filled."""
    mean, turn = rotation

    def step(batches):
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(mean)))
            for row, values in zip(rows, batch.column("vector").to_numpy(zero_copy_only=False)):
                row[:len(values)] = values[:len(row)]
            with np.errstate(invalid="ignore"):
                signs = (np.nan_to_num(unit_rows(rows)) - mean) @ turn > 0
            own = np.packbits(signs, axis=1, bitorder="little").view("<i8")[:, 0]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(own)], names=["key", "code"])

    return vectors.select("key", "vector").mapInArrow(step, T.StructType([vectors.schema["key"], T.StructField("code", T.LongType())]))


def near_codes(coded: DataFrame) -> DataFrame:
    """(a, b): keys of codes within RADIUS bits that agree on a block up to one bit."""
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    block = lambda i: F.shiftrightunsigned("code", edges[i]).bitwiseAND(F.lit((1 << edges[i + 1] - edges[i]) - 1).cast("long"))
    own = F.array(*[F.struct(F.lit(i).alias("block"), block(i).alias("value")) for i in range(BLOCKS)])
    probes = F.array(*[F.struct(F.lit(i).alias("block"), block(i).bitwiseXOR(F.lit(flip).cast("long")).alias("value"))
                       for i in range(BLOCKS) for flip in (0, *(1 << j for j in range(edges[i + 1] - edges[i])))])
    x = coded.select(F.col("key").alias("a"), F.col("code").alias("x"), F.explode(own).alias("p")).select("a", "x", "p.*")
    y = coded.select(F.col("key").alias("b"), F.col("code").alias("y"), F.explode(probes).alias("p")).select("b", "y", "p.*")
    close = F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= RADIUS
    return x.join(y, ["block", "value"]).filter((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(df: DataFrame, similarity: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id): each row's number of similar vectors, and the smallest key they reach.

    Vectors are linked if the index finds them and their cosine is ``similarity`` or more. Equal vectors are
    compared once, so a vector with very many copies costs no more than one. Vectors that are null,
    empty or zero, or hold a null or a value that is not finite, link with nothing, nor do
    vectors of different length. Rows with a null key have no component and are not counted. Rows that repeat a key
    are returned one by one, each with the links of its own vector.
    """
    prepare(df)
    every = comparable_vectors(df, key, vector)
    rows = every.filter("vector IS NOT NULL")
    first = F.struct(F.min("key").alias("key"), F.xxhash64("vector").alias("hash"))  # different vectors may have one key
    classes = rows.groupBy("vector").agg(first.alias("key"), F.count(F.lit(1)).alias("copies")).checkpoint()
    sample = classes.orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").toPandas()["vector"]
    common = sample.map(len).mode()
    known = np.stack(sample[sample.map(len) == common[0]]) if len(sample) else np.eye(BITS)
    pairs = near_codes(codes(classes, learn_rotation(unit_rows(known))))

    a, b = (classes.select(F.col("key").alias(k), F.col("vector").alias(f"v{k}"), F.col("copies").alias(f"n{k}")) for k in "ab")
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    cosine = dot("va", "vb") / F.sqrt(dot("va", "va")) / F.sqrt(dot("vb", "vb"))
    links = pairs.join(a, "a").join(b, "b").filter(cosine >= similarity).select("a", "b", "na", "nb").checkpoint()
    both = links.select(F.col("a").alias("key"), F.col("nb").alias("n")).unionByName(links.select(F.col("b").alias("key"), F.col("na").alias("n")))
    groups = smallest_reachable(links).withColumnRenamed("node", "key")
    found = (classes.join(both.groupBy("key").agg(F.sum("n").alias("others")), "key", "left").join(groups, "key", "left")
             .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "key").getField("key").alias("component_id")))
    return every.join(found, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))
