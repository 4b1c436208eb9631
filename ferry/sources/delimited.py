"""Headed delimited files (CSV) that keep every text value exactly.

Spark's defaults trim padding on write, read empty text as NULL and split values that hold
line breaks. The options here keep spaces, tell NULL (written as a marker) from empty
text, quote and escape with double quotes, and read records that span lines. A value
equal to the NULL marker cannot be told from NULL, so the marker is configurable.

Reading many-line records stops Spark from splitting a file, so writers produce many
part files in parallel. A delivery that has to be one named file is joined from such parts,
and ``csv_scan_named`` reads it back in splits.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ferry.sources import fs

NULL_MARKER = "\\N"
BLOCK_BYTES = 32 << 20


def write_options(null_marker: str = NULL_MARKER) -> dict[str, str]:
    return {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": null_marker,
            "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "encoding": "UTF-8"}


def read_options(null_marker: str = NULL_MARKER) -> dict[str, str]:
    return {"header": "true", "sep": ",", "quote": '"', "escape": '"', "nullValue": null_marker,
            "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "multiLine": "true", "inferSchema": "false", "mode": "FAILFAST", "encoding": "UTF-8"}


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_scan(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None,
             recursive: bool = False, null_marker: str = NULL_MARKER) -> DataFrame:
    """Read delimited files as text columns named by their header.

    With ``columns`` every file's header must list exactly those names in that order,
    otherwise the read fails instead of silently misplacing values. ``recursive`` reads
    every file below the folders and adds no columns for folder names.
    """
    reader = spark.read.options(**read_options(null_marker))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if columns is not None:
        reader = reader.schema(text_schema(columns)).option("enforceSchema", "false")
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def with_file_name(df: DataFrame, column: str = "file_name") -> DataFrame:
    """Tag rows with the base name of the file they were read from."""
    return df.withColumn(column, F.col("_metadata.file_name"))


def csv_sink(df: DataFrame, folder: str, partition_by: Sequence[str] = (),
             null_marker: str = NULL_MARKER) -> None:
    """Overwrite ``folder`` with headed delimited files, written in parallel by every task."""
    if partition_by:
        from ferry.sources.columnar import cluster_for_partitioned_write
        df = cluster_for_partitioned_write(df, partition_by)
    writer = df.write.mode("overwrite").options(**write_options(null_marker))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(folder)


class DeliveryError(RuntimeError):
    """A single-file delivery did not produce exactly one data file."""


def _copy_block(block: tuple[str, int, str, int, int]) -> None:
    """Copy a block of one file to its place in another; a repeated copy writes the same bytes again."""
    source, start, target, place, size = block
    with open(source, "rb") as part, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as joined:
        part.seek(start)
        joined.seek(place)
        while size:
            chunk = part.read(min(size, 1 << 20))
            if not chunk:
                raise DeliveryError(f"{source} ended {size} bytes early")
            joined.write(chunk)
            size -= len(chunk)


def _join_files(spark: SparkSession, sources: Sequence[str], target: str, block_bytes: int = BLOCK_BYTES) -> None:
    """Put local files one after another into the new file ``target``; each task copies one block."""
    blocks, place = [], 0
    for source in sources:
        size = os.path.getsize(source)
        blocks += [(source, i, target, place + i, min(block_bytes, size - i)) for i in range(0, size, block_bytes)]
        place += size
    spark.sparkContext.parallelize(blocks, len(blocks)).foreach(_copy_block)
    if os.path.getsize(target) != place:
        raise DeliveryError(f"{target} has {os.path.getsize(target)} bytes instead of {place}")


def _write_joined(df: DataFrame, staging: str, local: str, options: dict[str, str]) -> None:
    """Write ``df`` in parallel and join header and parts into one part file of ``staging``, a folder at ``local``."""
    spark = df.sparkSession
    df.write.options(**options | {"header": "false"}).csv(f"{staging}/rows")
    spark.createDataFrame([], df.schema).coalesce(1).write.options(**options).csv(f"{staging}/header")
    parts = [f"{local}/{sub}/{name}" for sub in ("header", "rows") for name in sorted(os.listdir(f"{local}/{sub}"))
             if name.startswith("part-")]
    _join_files(spark, parts, f"{local}/part-joined.csv")


def csv_sink_named(df: DataFrame, folder: str, file_name: str, null_marker: str = NULL_MARKER) -> str:
    """Deliver ``df`` as exactly one headed file ``folder/file_name``, replacing an earlier one.

    Rows are staged in a fresh folder of this run, and moved into place only if exactly one
    part came out. On a file system that every executor mounts, tasks write parts and copy
    them block by block to their places in the one file, so none handles all rows. Other
    stores take no writes in the middle of a file; there one task writes it. An empty input
    gives a header-only file. The move replaces an earlier file of that name in one rename;
    the only folder removed is this run's own staging folder. Returns the file's path.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    target = f"{folder.rstrip('/')}/{file_name}"
    local = fs.local_path(spark, staging)
    if local:
        _write_joined(df, staging, local, write_options(null_marker))
    else:
        df.repartition(1).write.options(**write_options(null_marker)).csv(staging)
    parts = [p for p in fs.list_files(spark, staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise DeliveryError(f"expected one part file in {staging}, found {len(parts)}")
    try:
        fs.replace(spark, parts[0], target)
    except Exception as exc:
        raise DeliveryError(f"could not move {parts[0]} to {target}: {exc}") from exc
    if not fs.exists(spark, target):
        raise DeliveryError(f"{target} missing after the move")
    fs.delete(spark, staging, recursive=True)
    return target


def _turns(line: str) -> bool:
    """Whether a quoted value that goes on over line ends begins or ends in this line."""
    return line.count('"') % 2 == 1


def _end_of_record(lines: Iterable[str]) -> Iterator[str]:
    """The first lines, up to the end of a record begun before them."""
    for line in lines:
        yield line
        if _turns(line):
            return


def _records(lines: Iterable[str], begun: bool, rest: Sequence[str]) -> Iterator[str]:
    """The records that begin in ``lines``; with ``begun`` these start within another one. ``rest`` ends the last."""
    record: list[str] = []
    for line in lines:
        turns = _turns(line)
        if begun:
            begun = not turns
        elif record or turns:
            record.append(line)
            if turns and len(record) > 1:
                yield "\n".join(record)
                record = []
        else:
            yield line
    if record:
        yield "\n".join([*record, *rest])


def csv_scan_named(spark: SparkSession, path: str, columns: Sequence[str], null_marker: str = NULL_MARKER,
                   split_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read one file that ``csv_sink_named`` wrote as text columns, in splits of about ``split_bytes``.

    The header must list ``columns``. Values may hold line breaks, so a split can begin within a record; the
    quotes before it tell whether it does. Such a record is read with the split in which it begins.
    """
    header = csv_scan(spark, path, null_marker=null_marker).columns
    if header != list(columns):
        raise HeaderMismatchError(f"header of {path} is {', '.join(header)}, not {', '.join(columns)}")
    sc = spark.sparkContext
    lines = sc.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text", conf={"textinputformat.record.delimiter": "\n",
                                           "mapreduce.input.fileinputformat.split.maxsize": str(split_bytes)}).values()
    turns = lines.mapPartitions(lambda part: [sum(map(_turns, part))]).collect()
    begun = [n % 2 == 1 for n in accumulate(turns, initial=0)]
    within = [i for i in range(len(turns)) if begun[i]]
    ends = dict(zip(within, sc.runJob(lines, lambda part: [list(_end_of_record(part))], within))) if within else {}
    rests: dict[int, list[str]] = {}
    for i in reversed(within):
        rests[i - 1] = ends[i] if turns[i] else ends[i] + rests.get(i, [])

    def split_records(i: int, part: Iterable[str]) -> Iterator[tuple[str]]:
        return ((r,) for r in islice(_records(part, begun[i], rests.get(i, [])), int(i == 0), None))

    records = spark.createDataFrame(lines.mapPartitionsWithIndex(split_records), "record string", verifySchema=False)
    options = {k: v for k, v in read_options(null_marker).items() if k not in ("header", "inferSchema")}
    row = F.from_csv("record", ", ".join(f"`{c}` string" for c in columns), options | {"lineSep": "\n"})
    return records.select(row.alias("row")).select("row.*")


def file_headers(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """(file_name, header): the first line of every delimited file, read in parallel.

    Lines are read as text with their split offset; the header is the first line of the
    split starting at offset 0, which the reader yields first within its task. This report
    reads the files once; a load that only needs to refuse a reordered header should use
    ``csv_scan`` with ``columns``, which checks every header as part of the read itself.
    """
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = reader.load(list(paths) if not isinstance(paths, str) else paths)
    lines = lines.select("value", F.col("_metadata.file_name").alias("file_name"),
                         F.col("_metadata.file_block_start").alias("start"),
                         F.monotonically_increasing_id().alias("pos"))
    first = lines.filter(F.col("start") == 0).groupBy("file_name").agg(F.min_by("value", "pos").alias("header"))
    return first


class HeaderMismatchError(ValueError):
    """Delivered files list their columns in another order than expected."""


def csv_scan_checked(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                     recursive: bool = False, null_marker: str = NULL_MARKER) -> DataFrame:
    """``csv_scan`` after checking every file's header; raises naming (up to 20) mismatched files."""
    checked = header_matches(spark, paths, columns, recursive)
    bad = [r["file_name"] for r in checked.filter(~F.col("header_matches")).select("file_name").take(20)]
    if bad:
        raise HeaderMismatchError(f"header differs from {', '.join(columns)} in: {', '.join(sorted(bad))}")
    return csv_scan(spark, paths, columns, recursive, null_marker)


def header_matches(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                   recursive: bool = False) -> DataFrame:
    """(file_name, header_matches): whether each file's header lists ``columns`` in order."""
    expected = F.array(*[F.lit(c) for c in columns])
    names = F.split(F.regexp_replace(F.regexp_replace("header", "\r$", ""), '"', ""), ",")
    return file_headers(spark, paths, recursive).select("file_name", (names == expected).alias("header_matches"))
