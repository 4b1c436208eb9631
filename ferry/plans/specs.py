"""Declared columns from the column specification table (a fixed, small metadata table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.sources.tables import read_table

# Declared SQL types and the Spark types that hold them.
SPARK_TYPES = {"INT": "bigint", "VARCHAR": "string", "DATE": "date", "TIMESTAMP": "timestamp"}
SOURCE_TYPES = {"id": "bigint", "age": "int"}


def column_specs(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Rows of the column specification table for ``table`` ('source' or 'target'), one per column."""
    specs = read_table(spark, tables_dir, "column_specs").filter(F.col("table_name") == table)
    return specs.dropDuplicates(["table_name", "column_name"])


def declared(spark: SparkSession, tables_dir: str, table: str) -> list[dict]:
    """The specification rows of ``table`` in position order.

    The table describes columns, not data: it has one row per declared column and does not
    grow with the data, so reading it to the driver to build projections is bounded.
    """
    return [r.asDict() for r in column_specs(spark, tables_dir, table).orderBy("position").collect()]


def declared_columns(spark: SparkSession, tables_dir: str, table: str) -> list[tuple[str, str, str | None]]:
    """``(name, spark_type, default)`` per declared column of ``table``, in position order."""
    out = []
    for r in declared(spark, tables_dir, table):
        dtype = SPARK_TYPES[r["declared_type"]]
        if table == "source":
            dtype = SOURCE_TYPES.get(r["column_name"], dtype)
        out.append((r["column_name"], dtype, r["default_value"]))
    return out
