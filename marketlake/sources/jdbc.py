"""Relational-database replace-load and count read-back through Spark's JDBC source.

Each source table is written with ``mode("overwrite")`` and ``truncate`` off, so the database
table is dropped and recreated (never appended), inserting in batches of ``batch_size`` rows
from every write task in parallel. The row count is then read back with a ``COUNT(*)`` query
pushed to the database. The JDBC driver for the target database must be on Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.specs import DATABASE_TABLES

LOAD_SCHEMA = "table_name string, source_table string, rows_loaded bigint, rows_counted bigint"


def replace_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 1000) -> int:
    """Drop, recreate and fill ``table``; returns the rows sent (counted during the write)."""
    obs = Observation(f"jdbc_{table}")
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=dict(properties))
    )
    return int(obs.get["rows"])


def count_rows(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> int:
    """Row count as the database reports it."""
    query = f"SELECT COUNT(*) AS n FROM {table}"
    df = spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()
    return int(df.collect()[0][0])


def replace_load(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    tables: Mapping[str, str] = DATABASE_TABLES,
    batch_size: int = 1000,
) -> DataFrame:
    """Replace-load each ``{database table: source table}`` and read back its count."""
    rows = []
    for table, source in tables.items():
        loaded = replace_table(sources[source], url, table, properties, batch_size)
        rows.append((table, source, loaded, count_rows(spark, url, table, properties)))
    return spark.createDataFrame(rows, LOAD_SCHEMA)
