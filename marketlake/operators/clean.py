"""Cleaning operators that turn a raw table into its trusted form.

Each is a ``DataFrame -> DataFrame`` function, so they chain with ``df.transform`` and compile
to one projection and one filter over the scan; nothing here triggers a Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.text import blank_sql, normalize_name
from marketlake.functions.timeutil import parse_date_text
from marketlake.specs import TableSpec


class ColumnNameCollision(ValueError):
    """Two raw headers normalise to the same trusted column name."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip, lower-case and underscore every column name in one projection.

    Raises ``ColumnNameCollision`` when two headers normalise to one name.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, norm in zip(df.columns, names):
        if norm in seen:
            raise ColumnNameCollision(
                f"columns {seen[norm]!r} and {raw!r} both normalise to {norm!r}"
            )
        seen[norm] = raw
    if names == df.columns:
        return df
    return df.toDF(*names)


def drop_blank_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows where any key is NULL or only U+0020 spaces. Kept values are untouched.

    No keys means no filter. The predicate is a plain conjunction, so Spark pushes its
    ``IsNotNull`` part into the Parquet scan.
    """
    keys = [normalize_name(k) for k in keys]
    if not keys:
        return df
    return df.filter(F.expr(" AND ".join(f"NOT {blank_sql(k)}" for k in keys)))


def cast_date_columns(df: DataFrame, date_columns: Iterable[str]) -> DataFrame:
    """Parse text date columns leniently into timestamps; unreadable text becomes NULL.

    Columns that are absent, or already typed as timestamps, are left as they are.
    """
    present = set(df.columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    parsed = {}
    for name in (normalize_name(c) for c in date_columns):
        if name not in present:
            continue
        if isinstance(fields[name], (T.TimestampType, T.TimestampNTZType)):
            continue
        parsed[name] = parse_date_text(F.col(name).cast("string"))
    return df.withColumns(parsed) if parsed else df


def stamp_ingested(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Add ``ingested_at``: one value for the whole write (the query's current time)."""
    return df.withColumn("ingested_at", at if at is not None else F.current_timestamp())


def to_trusted(df: DataFrame, spec: TableSpec, stamp: bool = True) -> DataFrame:
    """The full cleaning chain for one table: names, blank keys, dates, stamp."""
    out = (
        df.transform(normalize_columns)
        .transform(drop_blank_keys, spec.keys)
        .transform(cast_date_columns, spec.date_columns)
    )
    return out.transform(stamp_ingested) if stamp else out
