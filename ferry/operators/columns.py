"""Projections: mapping, dropping, renaming, replacing and trimming columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from ferry.functions.text import strip_spaces
from ferry.functions.timestamps import render_iso_millis_z


class MissingColumnsError(ValueError):
    """A mapping names source columns the input does not have (strict mode)."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"mapped columns missing from the input: {', '.join(missing)}")
        self.missing = tuple(missing)


def _lookup(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def layer_text(value: Column, kind: DataType) -> Column:
    """A value as the file layers write it: times in ISO form with milliseconds and Z."""
    return render_iso_millis_z(value) if isinstance(kind, TimestampType) else value.cast("string")


def map_schema(df: DataFrame, mappings: Iterable[Sequence[str]], strict: bool = False) -> DataFrame:
    """Select, rename and type columns in one projection, in mapping order.

    Each mapping is ``(source, source_type, target, target_type)`` or ``(source, target)``.
    Source names resolve regardless of case. Columns not mapped are dropped. A mapped
    source column that is absent becomes a NULL of the target type, or raises
    ``MissingColumnsError`` in strict mode. Values that do not convert become NULL.
    """
    names = _lookup(df)
    exprs, missing = [], []
    for m in mappings:
        src, dst, dst_type = (m[0], m[2], m[3]) if len(m) == 4 else (m[0], m[1], "string")
        actual = names.get(src.lower())
        if actual is None:
            missing.append(src)
            exprs.append(F.lit(None).cast(dst_type).alias(dst))
            continue
        value = F.col(f"`{actual}`")
        if df.schema[actual].dataType.simpleString() != dst_type:
            value = value.try_cast(dst_type) if dst_type != "string" else layer_text(value, df.schema[actual].dataType)
        exprs.append(value.alias(dst))
    if missing and strict:
        raise MissingColumnsError(missing)
    return df.select(*exprs)


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns named regardless of case; names matching nothing are ignored."""
    gone = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def rename_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns by a map whose source names match regardless of case; absent names are ignored."""
    lowered = {k.lower(): v for k, v in names.items()}
    return df.select(*[F.col(f"`{c}`").alias(lowered.get(c.lower(), c)) for c in df.columns])


def replace_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace (or add) columns with computed values, keeping column order."""
    return df.withColumns(dict(exprs))


def trim_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Strip leading and trailing U+0020 from the named columns."""
    return df.withColumns({n: strip_spaces(n) for n in names})


def conform(df: DataFrame, columns: Sequence[tuple[str, str]],
            converters: Mapping[str, Column] | None = None) -> DataFrame:
    """Narrow to ``columns`` (name, Spark type) in that order.

    A column listed in ``converters`` takes that expression; other columns are cast with
    ``try_cast`` when their type differs, so a failed conversion yields NULL. Input
    columns not listed go.
    """
    converters = dict(converters or {})
    names = _lookup(df)
    out = []
    for name, dtype in columns:
        if name in converters:
            out.append(converters[name].cast(dtype).alias(name))
            continue
        actual = names.get(name.lower())
        if actual is None:
            out.append(F.lit(None).cast(dtype).alias(name))
        elif df.schema[actual].dataType.simpleString() == dtype:
            out.append(F.col(f"`{actual}`").alias(name))
        else:
            out.append(F.col(f"`{actual}`").try_cast(dtype).alias(name))
    return df.select(*out)
