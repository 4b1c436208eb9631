"""Running Python over Arrow batches while keeping every input row and column."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.session import run_folder

BATCH_BYTES = 8 << 20


_supplied: set[str] = set()


def supply_package(sc: SparkContext) -> None:
    """Send this package to the executors, once an application, so that they need no install of it."""
    if sc.applicationId not in _supplied:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        archive = os.path.join(tempfile.mkdtemp(prefix="package-"), "ferry")
        sc.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _supplied.add(sc.applicationId)


def prepare(df: DataFrame) -> None:
    """Make Python stages over ``df`` possible on any executor and bound their memory.

    The bytes of an Arrow batch are capped, so that long texts do not add up in a Python worker.
    """
    supply_package(df.sparkSession.sparkContext)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read from there."""
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def named(name: str) -> F.Column:
    """The column called exactly ``name``, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns called as one of ``names``, regardless of case."""
    gone = {n.lower() for n in names}
    return df.select(*[named(c) for c in df.columns if c.lower() not in gone])


def carry(df: DataFrame, names: list[str]) -> DataFrame:
    """The columns ``names`` of ``df``, with all others inside one column ``carried_``.

    So an operator's own columns cannot clash with those of its caller; ``restore`` takes them out again.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*map(named, names), *([F.struct(*map(named, others)).alias("carried_")] if others else []))


def restore(carried: DataFrame, columns: list[str], names: list[str], added: list[str] = ()) -> DataFrame:
    """The caller's ``columns``, of which ``names`` were not carried, followed by those that an operator ``added``."""
    own = [named(c) if c in names else named("carried_").getField(c).alias(c) for c in columns]
    return carried.select(*own, *map(named, added))


def add_columns(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], list]],
                fields: list[T.StructField]) -> DataFrame:
    """Every row of ``df`` with the columns that a Python function computes from each batch.

    ``start`` runs once a task and returns that function. Input columns with the name of a new
    one are replaced.
    """
    prepare(df)
    base = without(df, [f.name for f in fields])
    schema = T.StructType(base.schema.fields + fields)
    names = schema.names

    def run(batches):
        step = start()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *step(batch)], names=names)

    return base.mapInArrow(run, schema)
