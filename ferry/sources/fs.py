"""File-system operations through Hadoop's FileSystem API, so they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system names it, or None on a store that is not mounted."""
    fs, p = _fs(spark, path)
    return str(p.toUri().getPath()) if fs.getUri().getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the files directly in ``folder``."""
    fs, p = _fs(spark, folder)
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile()]


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the folders directly in ``folder``."""
    fs, p = _fs(spark, folder)
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one rename that replaces an existing ``dst`` (no separate delete)."""
    jvm = spark.sparkContext._jvm
    gateway = spark.sparkContext._gateway
    target = jvm.org.apache.hadoop.fs.Path(dst)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(),
                                                                   spark.sparkContext._jsc.hadoopConfiguration())
    rename_option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context.rename(jvm.org.apache.hadoop.fs.Path(src), target, options)


def mkdirs(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)


def delete(spark: SparkSession, path: str, recursive: bool = False) -> bool:
    """Delete a path this run created itself (callers never pass a path they did not make)."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, recursive))


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    fs, p = _fs(spark, path)
    fs.setTimes(p, millis, -1)
