"""Deliveries whose columns look unlike those of the deliveries before them.

Fixed quality rules only find faults that somebody thought of. Here each raw column is measured in
every delivery, and a delivery is reported where a measure lies far from what the latest deliveries
before it had. Medians say what is usual, so one bad delivery does not hide the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.text import char_count
from ferry.session import use_utc
from ferry.sources.tables import read_table
from ferry.spec import RAW_FILE_COLUMNS

#: What can hold of a value; each measure is the share of rows where it does, so a single extreme value changes little.
#: Missing values only count as missing.
MEASURES = {
    "missing": "value IS NULL OR trim(value) = ''",
    "padded": "value <> trim(value)",
    "digits_only": "translate(value, '0123456789', '') = '' AND value <> ''",
    "capitals": "value <> lower(value)",
    "beyond_ascii": "octet_length(value) > n_chars",
} | {f"longer_than_{n}": f"n_chars > {n}" for n in (4, 8, 16, 32, 64)}


def median(values: Column) -> Column:
    """The lower median of an array, null for an empty one."""
    return F.get(F.array_sort(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def column_measures(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(file_name, landed_at, column_name, measure, n, value) of every delivery: rows measured and the share that holds."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    keys = ["file_name", "landed_at", "column_name"]
    cells = raw.select(*keys[:2], F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))
    cells = cells.withColumn("n_chars", char_count(F.col("value")))
    counted = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_values"),
                                       *[F.count_if(F.expr(e)).alias(name) for name, e in MEASURES.items()])
    named = ", ".join(f"'{name}', {'n_rows' if name == 'missing' else 'n_values'}, `{name}`" for name in MEASURES)
    measured = counted.select(*keys, F.expr(f"stack({len(MEASURES)}, {named}) AS (measure, n, holding)")).filter("n > 0")
    return measured.select(*keys, "measure", "n", (F.col("holding") / F.col("n")).alias("value"))


def delivery_anomalies(raw: DataFrame, columns: Sequence[str], history: int = 30, least: int = 10,
                       threshold: float = 4.0) -> DataFrame:
    """(file_name, landed_at, column_name, measure, value, usual, score) where a delivery departs from earlier ones.

    ``usual`` is the median of the ``history`` deliveries before, of which there must be ``least``. ``score`` is the
    distance from it in standard deviations: the usual spread between deliveries together with the chance error
    of a share of so many rows, so that a few odd rows alone are no anomaly.

    Rows are reduced to one per delivery, column and measure before deliveries are put in order.
    """
    before = Window.partitionBy("column_name", "measure").orderBy("landed_at", "file_name").rowsBetween(-history, -1)
    seen = column_measures(raw, columns).withColumn("earlier", F.collect_list("value").over(before))
    # explode computes the median once; as a plain column it would be copied into the lambda below, for every element
    usual = seen.filter(F.size("earlier") >= least).select("*", F.explode(F.array(median(F.col("earlier")))).alias("usual"))
    spread = 1.4826 * median(F.transform("earlier", lambda v: F.abs(v - F.col("usual"))))
    chance = (F.col("usual") * (1 - F.col("usual")) + 1 / F.col("n")) / F.col("n")
    scored = usual.withColumn("score", F.abs(F.col("value") - F.col("usual")) / F.sqrt(spread * spread + chance))
    return scored.filter(F.round("score", 6) >= threshold).select(
        "file_name", "landed_at", "column_name", "measure", "value", "usual", "score")


def quality_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw deliveries with a column that looks unlike it did in the deliveries before."""
    use_utc(spark)
    return delivery_anomalies(read_table(spark, tables_dir, "user_raw"), RAW_FILE_COLUMNS)
