"""From raw documents to token ids: five stages, each over all that the one before kept.

A stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last return the
columns of ``documents``; ``run`` writes each result to the shared folder and reads it back, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import benchmarks, bpe, repeats, simhash, toxicity
from ferry.llm.arrow import carry, restore
from ferry.session import run_folder
from ferry.sources.tables import read_table


#: Columns that the stages read; all others pass through them unseen, so their names cannot clash.
READ = ["doc_id", "text"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, learned from their labels, does not reject."""
    lexicon = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return restore(toxicity.score(carry(docs, READ), lexicon).filter("toxicity < 0.5"), docs.columns, READ)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id.

    Rows without an id come after all others, so they stay only in groups without any id. Of rows with the same
    id, the digest of the text decides, and of equal rows any one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    marked = carry(docs, READ).withColumn("row", row)
    found = simhash.near_duplicates(marked.select("row", "text"), width=3, distance=2, key="row")
    first = found.filter("row = component_id").select("row").distinct()
    return restore(marked.join(first, "row", "left_semi").dropDuplicates(["row"]), docs.columns, READ)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less the passages of 50 bytes or more that an earlier one holds; ``n_chars`` follows the text."""
    cut = repeats.remove_repeats(carry(docs, READ), length=50, as_text=True).withColumn("text", F.col("kept"))
    cut = restore(cut, docs.columns, READ)
    length = {"n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cut.withColumns(length)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = benchmarks.find_items(carry(docs, READ), read_table(spark, tables_dir, "benchmark"))
    return restore(found.filter(F.size("leaks") == 0), docs.columns, READ)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their ``token_ids``, which replace a column of that name."""
    return bpe.encode(docs, bpe.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a folder after all stages."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
