"""A small record in each zone of which tables it holds.

A source that goes missing leaves its earlier files where they are. The record says that they no
longer belong to the zone, so no later job takes them for current data.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from marketlake.sources.files import path_exists

RECORD = "_tables.json"


class MissingTableError(LookupError):
    """A job asked for a table that its zone doesn't hold."""


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is none."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    stream = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(where)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(where, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_record(spark: SparkSession, zone: str) -> dict[str, bool]:
    """Whether the zone holds each table that a job has tried to write there."""
    return json.loads(read_text(spark, f"{zone}/{RECORD}") or "{}")


def update_record(spark: SparkSession, zone: str, held: Mapping[str, bool]) -> None:
    """Note which tables a finished job wrote; tables it didn't deal with keep their entry."""
    write_text(spark, f"{zone}/{RECORD}", json.dumps(read_record(spark, zone) | dict(held), sort_keys=True))


def holds(spark: SparkSession, zone: str, name: str, path: str) -> bool:
    """Whether the table ``name``, stored at ``path``, belongs to the zone."""
    return read_record(spark, zone).get(name, True) and path_exists(spark, path)
