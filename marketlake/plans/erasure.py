"""Erase the personal data of buyers who ask for it from every table that a lake stores."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans.lake import LakePaths, read_landed
from marketlake.sources.csvzone import write_csv
from marketlake.sources.files import path_exists
from marketlake.sources.zone_record import read_text, write_text
from marketlake.specs import TABLES

#: What is erased: of a buyer's own rows, and of the reviews of a buyer's orders.
BUYER_COLUMNS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city")
REVIEW_COLUMNS = ("review_comment_title", "review_comment_message")
REPORTED = (("customers", BUYER_COLUMNS), ("order_reviews", REVIEW_COLUMNS))

ERASURE_SCHEMA = "table_name string, column_name string, values_erased bigint"


@dataclass(frozen=True)
class StoredTable:
    path: str
    csv: bool
    rows: DataFrame


def _folders(spark: SparkSession, parent: str) -> list[str]:
    if not path_exists(spark, parent):
        return []
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent)
    entries = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)
    return sorted(f"{parent}/{e.getPath().getName()}" for e in entries if e.isDirectory())


def _stored_tables(spark: SparkSession, paths: LakePaths) -> list[StoredTable]:
    """Every table of the lake, the trusted customers last."""
    links = paths.trusted_table("customers")
    zones = (paths.quarantine, paths.refined, paths.trusted)
    stored = [path for zone in zones for path in _folders(spark, zone) if path != links]
    tables = [
        StoredTable(paths.raw_table(s), True, read_landed(spark, paths, s))
        for s in TABLES
        if path_exists(spark, paths.raw_table(s))
    ]
    return tables + [StoredTable(path, False, spark.read.parquet(path)) for path in (*stored, links)]


def _replace(spark: SparkSession, journal: str, copy: str, target: str, csv: bool) -> None:
    """Put a finished copy in a table's place; a stop midway is made up for by the next run."""
    write_text(spark, journal, json.dumps({"copy": copy, "target": target, "csv": csv}))
    rows = spark.read.parquet(copy)
    if csv:
        write_csv(rows, target)
    else:
        rows.write.mode("overwrite").option("compression", "snappy").parquet(target)
    write_text(spark, journal, "{}")


def erase_buyers(spark: SparkSession, paths: LakePaths, requests: DataFrame) -> DataFrame:
    """Set the personal data of the buyers in ``requests`` (``customer_unique_id``) to NULL.

    Goes through the landed, trusted, refined and quarantined tables, whichever columns of
    buyers or review comments they hold. No row is removed and nothing else changes, so reports
    stay as they are. Returns how many values each column of the trusted tables lost, 0 if none.

    The trusted customers tell which orders belong to a buyer and are therefore changed last: a
    run that stops midway can be run again with the same requests. A table is first copied
    without the data and then overwritten from that copy. A journal names the copy in use, and
    the next run finishes the work. Tables without anything to erase are not written.
    ``requests`` must not be read from this lake.
    """
    journal, copies = f"{paths.root}/erasure/_journal.json", f"{paths.root}/erasure/{uuid.uuid4().hex[:12]}"
    unfinished = json.loads(read_text(spark, journal) or "{}")
    if unfinished:
        _replace(spark, journal, **unfinished)

    asked = requests.select("customer_unique_id").where("customer_unique_id IS NOT NULL").distinct()
    trusted = spark.read.parquet(paths.trusted_table("customers"))
    theirs = trusted.join(asked, "customer_unique_id", "left_semi").select("customer_id").distinct()
    orders = spark.read.parquet(paths.trusted_table("shop_orders"))
    ordered = orders.join(theirs, "customer_id", "left_semi").select("order_id").distinct()

    erased: dict[tuple[str, str], int] = {}
    for at, table in enumerate(_stored_tables(spark, paths)):
        rows, columns = table.rows, table.rows.columns
        for key, listed, personal in (("customer_unique_id", asked, BUYER_COLUMNS), ("order_id", ordered, REVIEW_COLUMNS)):
            present = [c for c in personal if c in columns]
            if key not in columns or not present:
                continue
            marked = rows.join(listed.select(F.col(key).alias("_listed")), F.col(key) == F.col("_listed"), "left")
            hit = F.col("_listed").isNotNull()
            counts = marked.where(hit).agg(*(F.count(c).alias(c) for c in present)).first().asDict()
            erased |= {(table.path, c): n for c, n in counts.items()}
            if not any(counts.values()):
                continue
            copy = f"{copies}/{at}-{key}"
            cleared = {c: F.when(~hit, F.col(c)) for c in present}
            marked.withColumns(cleared).select(*columns).write.parquet(copy)
            _replace(spark, journal, copy, table.path, table.csv)
            rows = spark.read.parquet(copy)
    return spark.createDataFrame(
        [(name, c, erased.get((paths.trusted_table(name), c), 0)) for name, personal in REPORTED for c in personal],
        ERASURE_SCHEMA,
    )
