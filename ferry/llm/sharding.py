"""Shuffling a corpus into shards of equal numbers of documents, in two passes.

The first pass scatters the rows by a seeded hash over buckets that fit into memory. The second one
shuffles each bucket by Fisher and Yates' method and writes it. The buckets, one after the other,
are then a random order of all rows, which the shards divide among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.llm.arrow import named, prepare, stored, without

#: Bytes of text in a bucket on average, at most.
BUCKET_BYTES = 32 << 20
#: Buckets for each shuffle partition, at least.
BUCKETS_EACH = 4


def row_hash(df: DataFrame, seed: int) -> F.Column:
    """A hash of the seed and all columns; Spark cannot hash maps."""
    able = [named(f.name) for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.xxhash64(F.lit(seed), *able)


def scatter(df: DataFrame, seed: int, size: F.Column) -> DataFrame:
    """``df`` with a random number ``draw_`` for each row and the ``bucket_`` that it falls into.

    Both depend on the seed and the row's values alone. Only rows repeated so often that they would crowd one bucket
    are spread by their place in the input instead.
    """
    hashed = df.withColumn("draw_", row_hash(df, seed))
    same = hashed.groupBy("draw_").agg(F.sum(size).alias("size_"), F.count(F.lit(1)).alias("rows_"))
    same = stored(same, "row-hashes")
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(BUCKETS_EACH * parts, (same.agg(F.sum("size_")).first()[0] or 0) // BUCKET_BYTES + 1)
    crowding = same.filter((F.col("rows_") > 1) & (F.col("size_") > BUCKET_BYTES // 8)).select("draw_", F.lit(True).alias("spread_"))
    if not crowding.isEmpty():
        placed = hashed.withColumn("place_", F.monotonically_increasing_id()).join(crowding, "draw_", "left")
        draw = F.when(F.col("spread_"), F.xxhash64("draw_", "place_")).otherwise(F.col("draw_"))
        hashed = placed.withColumn("draw_", draw).drop("place_", "spread_")
    return hashed.withColumn("bucket_", F.pmod(F.xxhash64("draw_"), F.lit(buckets)))


def into_shards(df: DataFrame, shards: int = 8, seed: int = 42, text: str = "text") -> DataFrame:
    """Every row of ``df`` with its ``shard``, from 0, and its ``slot`` in that shard, from 0 without gaps.

    The numbers of rows in any two shards differ by one at most. The same rows, seed and number of partitions give the
    same shards, however the rows are distributed. Nulls are values like others, a null text takes no room, and
    repeated rows are dealt one by one. Columns called as a new one are replaced. The rows are stored in the order of
    their slots, so ``write.partitionBy("shard")`` makes the shards' files.
    """
    own = without(df, ["shard", "slot", "draw_", "bucket_", "at_", "size_", "rows_", "place_", "spread_", "before_"])
    prepare(own)
    scattered = scatter(own, seed, F.coalesce(F.octet_length(named(text)), F.lit(0)).cast("long") + 1)
    schema = T.StructType([*own.schema.fields, T.StructField("bucket_", T.LongType()), T.StructField("at_", T.LongType())])

    def shuffle(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket_"][0].as_py()
        order = pc.sort_indices(rows["draw_"]).to_numpy()  # as rows may arrive in any order
        order = np.random.default_rng([abs(seed), bucket]).permutation(order)  # Fisher and Yates' method
        return rows.drop_columns(["draw_"]).take(pa.array(order)).append_column("at_", pa.array(np.arange(len(order))))

    rows = stored(scattered.groupBy("bucket_").applyInArrow(shuffle, schema), "shuffled")
    total = rows.count()
    sizes = rows.groupBy("bucket_").agg(F.count(F.lit(1)).alias("rows_"))
    earlier = Window.orderBy("bucket_").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("bucket_", F.coalesce(F.sum("rows_").over(earlier), F.lit(0)).alias("before_"))
    placed = rows.join(F.broadcast(before), "bucket_").withColumn("at_", F.col("at_") + F.col("before_"))  # 16 bytes a bucket
    placed = placed.withColumn("shard", F.expr(f"CAST(at_ * {shards} DIV {max(total, 1)} AS INT)"))
    slot = F.expr(f"at_ - (shard * {total}L + {shards - 1}) DIV {shards}")
    return placed.select(*[named(c) for c in own.columns], "shard", slot.alias("slot"))
