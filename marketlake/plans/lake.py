"""Lake jobs: land sources in the raw zone, clean them into the trusted zone, audit the
zones, register trusted tables in the catalog and publish refined reports.

Layout under a lake root::

    raw/<zone>/<table>/      header CSV, one file per write task
    trusted/<table>/         Snappy Parquet, fully replaced by each cleaning run
    refined/<folder>/        Snappy Parquet, one folder per published report
    quarantine/<table>/      raw rows that cleaning can't use in full
    <zone>/_tables.json      which tables the zone holds after its latest runs

Every write counts its rows with ``DataFrame.observe`` during the write itself, so each table
is scanned once per write (no separate ``count()`` pass). Audits are returned as small
DataFrames (one row per table or report).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.numeric import round_ratio
from marketlake.operators.clean import to_trusted
from marketlake.plans import reports as R
from marketlake.plans.sql import SQL_REPORTS, report_sql
from marketlake.session import new_run_root
from marketlake.sources import catalog
from marketlake.sources.csvzone import count_records, read_csv, read_header, read_large_csv, read_source_csv, schema_for_header, write_csv
from marketlake.sources.files import glob_matches, list_data_files, path_exists
from marketlake.sources.tables import RawTables, TrustedTables
from marketlake.sources.zone_record import MissingTableError, holds, read_record, update_record
from marketlake.specs import SPECS, TABLES, ZONES, TableSpec, spec

REFINED_ROOT_CONF = "spark.marketlake.refined.root"

# The published Spark reports: (report name, refined folder, report function).
PUBLISHED_REPORTS: tuple[tuple[str, str, Callable[[TrustedTables], DataFrame]], ...] = (
    ("delivered_ticket_by_state", "q1_ticket_por_estado", R.delivered_ticket_by_state),
    ("negative_review_rate_by_category", "q2_reviews_negativas", R.negative_review_rate_by_category),
    ("review_score_by_delivery_bucket", "q3_entrega_vs_score", R.review_score_by_delivery_bucket),
    ("top_sellers_by_revenue", "q4_top_vendedores", R.top_sellers_by_revenue),
    ("monthly_category_orders", "q5_ordenes_mes_categoria", R.monthly_category_orders),
)


class EmptyRawZoneError(RuntimeError):
    """Raised by the raw-zone gate when a zone holds no data file."""


@dataclass(frozen=True)
class LakePaths:
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def trusted(self) -> str:
        return f"{self.root}/trusted"

    @property
    def refined(self) -> str:
        return f"{self.root}/refined"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def raw_table(self, s: TableSpec) -> str:
        return f"{self.raw}/{s.zone}/{s.name}"

    def trusted_table(self, name: str) -> str:
        return f"{self.trusted}/{name}"


def _count_metric():
    return F.count(F.lit(1)).alias("rows")


# Spark jobs submitted at once by the lake jobs: small tables run beside big ones and a big
# job's stragglers do not leave the cluster idle. 1 runs them one after another.
DEFAULT_CONCURRENCY = 4


def _in_parallel(fn, items: list, concurrency: int) -> list:
    """``[fn(x) for x in items]``, with up to ``concurrency`` Spark jobs in flight."""
    if concurrency <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        return list(pool.map(fn, items))


def source_tables(spark: SparkSession, source_dir: str, names: Iterable[str] | None = None):
    """Source tables in a folder of ``<table>.parquet`` or ``<table>.csv``, with the names and columns they have.

    Parquet goes first where a table has both. A missing table maps to None.
    """
    raw = RawTables(spark, source_dir)

    def read(name: str) -> DataFrame | None:
        if path_exists(spark, raw.path(name)):
            return spark.read.parquet(raw.path(name))
        text = f"{raw.folder}/{name}.csv"
        return read_source_csv(spark, text) if path_exists(spark, text) else None

    return {name: read(name) for name in names or SPECS}


# ---------------------------------------------------------------------------------------
# Landing
# ---------------------------------------------------------------------------------------

LANDING_SCHEMA = "table_name string, zone string, rows_landed bigint, status string"


def land_raw_zone(
    spark: SparkSession,
    sources: Mapping[str, DataFrame | None],
    paths: LakePaths,
    specs: Iterable[TableSpec] = TABLES,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Write each source table as header CSV under ``raw/<zone>/<table>/``, overwriting.

    Returns one row per expected table: rows landed (all rows, repeated and blank-key rows
    included), or status 'missing' with NULL rows when the source is absent; the run goes on,
    and an earlier landing of that table no longer belongs to the zone.
    """
    specs = list(specs)

    def land(s: TableSpec) -> tuple:
        df = sources.get(s.name)
        if df is None:
            return (s.name, s.zone, None, "missing")
        obs = Observation(f"land_{s.name}")
        write_csv(df.observe(obs, _count_metric()), paths.raw_table(s))
        return (s.name, s.zone, int(obs.get["rows"]), "landed")

    rows = _in_parallel(land, specs, concurrency)
    update_record(spark, paths.raw, {name: status == "landed" for name, _, _, status in rows})
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def read_landed(spark: SparkSession, paths: LakePaths, s: TableSpec) -> DataFrame:
    """A landed table read back with its raw types: text exact, no inference.

    Columns beyond the declared ones are text.
    """
    path = paths.raw_table(s)
    return read_csv(spark, path, schema_for_header(read_header(spark, path), s.schema))


# ---------------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------------

AUDIT_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, rows_dropped bigint"


def clean_table(
    spark: SparkSession, paths: LakePaths, s: TableSpec, landed: str | None = None
) -> tuple | None:
    """Clean one landed table into ``trusted/<table>``; returns (before, after) or None if absent.

    ``landed`` names the table's CSV where it isn't under the table's own name.

    The raw file's own header decides the column order; names are normalised (a collision is
    an error) and typed by the spec. Dates are read as text and parsed leniently: an unreadable
    one becomes NULL and its row stays. Before and after counts are observed during the write.
    """
    raw_path = landed or paths.raw_table(s)
    if not (path_exists(spark, raw_path) if landed else holds(spark, paths.raw, s.name, raw_path)):
        return None
    header = read_header(spark, raw_path)
    schema = schema_for_header(header, s.schema)
    missing = set(s.keys) - set(schema.names)
    if missing:
        raise ValueError(f"{s.name} has no key column {', '.join(sorted(missing))}")
    for field in schema.fields:
        if field.name in s.date_columns:
            field.dataType = T.StringType()
    before, after = Observation(f"before_{s.name}"), Observation(f"after_{s.name}")
    read = read_large_csv if landed else read_csv
    raw = read(spark, raw_path, schema, header[-1].endswith("\r")).observe(before, _count_metric())
    cleaned = to_trusted(raw, s).observe(after, _count_metric())
    (
        cleaned.write.mode("overwrite")
        .option("compression", "snappy")
        .parquet(paths.trusted_table(s.name))
    )
    return int(before.get["rows"]), int(after.get["rows"])


def clean_raw_zone(
    spark: SparkSession,
    paths: LakePaths,
    specs: Iterable[TableSpec] = TABLES,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """The cleaning job: every landed table to its trusted Parquet table, with an audit.

    A table missing from the raw zone gives no trusted table and an audit row of NULLs; one
    that an earlier run cleaned no longer belongs to the trusted zone. Each trusted table is
    replaced whole, so a rerun after a stop rewrites every table.
    """

    def clean(s: TableSpec) -> tuple:
        counts = clean_table(spark, paths, s)
        if counts is None:
            return (s.name, None, None, None)
        return (s.name, counts[0], counts[1], counts[0] - counts[1])

    rows = _in_parallel(clean, list(specs), concurrency)
    update_record(spark, paths.trusted, {name: after is not None for name, _, after, _ in rows})
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def write_trusted_from_source(
    spark: SparkSession, source: DataFrame, s: TableSpec, paths: LakePaths
) -> tuple[int, int]:
    """Clean a typed source DataFrame straight into ``trusted/<table>`` (no CSV hop)."""
    before, after = Observation(f"before_{s.name}"), Observation(f"after_{s.name}")
    cleaned = to_trusted(source.observe(before, _count_metric()), s).observe(after, _count_metric())
    cleaned.write.mode("overwrite").option("compression", "snappy").parquet(
        paths.trusted_table(s.name)
    )
    return int(before.get["rows"]), int(after.get["rows"])


# ---------------------------------------------------------------------------------------
# Raw-zone audit
# ---------------------------------------------------------------------------------------


def landed_file_inventory(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per non-empty data file of the raw zones' tables: path, zone, table, size in KiB."""
    files = list_data_files(spark, raw_root)
    gone = [name for name, held in read_record(spark, raw_root).items() if not held]
    parts = F.regexp_extract("path", r"([^/]+)/([^/]+)/[^/]+$", 1), F.regexp_extract(
        "path", r"([^/]+)/([^/]+)/[^/]+$", 2
    )
    return files.select(
        "path",
        parts[0].alias("zone"),
        parts[1].alias("table_name"),
        round_ratio("length", 1024, 1).alias("size_kb"),
        F.col("length").alias("_bytes"),
    ).filter(~F.col("table_name").isin(gone))


def raw_zone_stats(spark: SparkSession, inventory: DataFrame, zones=ZONES) -> DataFrame:
    """File count and total KiB per expected zone; a zone with no files gives 0 and 0.0."""
    expected = spark.createDataFrame([(z, i) for i, z in enumerate(zones)], "zone string, _i int")
    per_zone = inventory.groupBy("zone").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("_bytes").alias("_bytes")
    )
    return (
        expected.join(per_zone, "zone", "left")
        .select(
            "zone",
            F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
            round_ratio("coalesce(_bytes, 0)", 1024, 1).alias("size_kb"),
            "_i",
        )
        .orderBy("_i")
        .drop("_i")
    )


def raw_zone_gate(stats: DataFrame) -> DataFrame:
    """Zones that hold no data file (empty when the raw zone is complete)."""
    return stats.filter(F.col("file_count") == 0).select("zone")


def enforce_raw_zone_gate(gate: DataFrame) -> None:
    """Fail naming every empty zone (at most one row per zone reaches the driver)."""
    empty = [r["zone"] for r in gate.collect()]
    if empty:
        raise EmptyRawZoneError(f"raw zones with no data file: {', '.join(empty)}")


# ---------------------------------------------------------------------------------------
# Source-file manifest
# ---------------------------------------------------------------------------------------

MANIFEST_SCHEMA = "filename string, size_bytes bigint, row_count bigint, loaded_at timestamp"


def source_file_manifest(spark: SparkSession, folder: str, manifest_path: str | None = None):
    """Manifest of the header CSV files in ``folder``: name, bytes, records, load time.

    A quoted field with line breaks is part of one record; the header is not a record, so a
    header-only file gives 0. Large files are read by many tasks.
    The manifest is written as JSON records next to the files and returned as read back.
    """
    listing = list_data_files(spark, folder).select(
        F.element_at(F.split("path", "/"), -1).alias("filename"), F.col("length").alias("size_bytes")
    ).filter(F.col("filename").endswith(".csv"))
    pattern = f"{folder.rstrip('/')}/*.csv"
    if glob_matches(spark, pattern):
        records = count_records(spark, pattern)
    else:
        records = spark.createDataFrame([], "filename string, row_count bigint")
    manifest = listing.join(records, "filename", "left").select(
        "filename",
        "size_bytes",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.current_timestamp().alias("loaded_at"),
    )
    target = manifest_path or f"{folder.rstrip('/')}/manifest"
    manifest.write.mode("overwrite").json(target)
    return spark.read.schema(MANIFEST_SCHEMA).json(target)


# ---------------------------------------------------------------------------------------
# Catalog
# ---------------------------------------------------------------------------------------

REGISTRATION_SCHEMA = "table_name string, source_table string, column_count int, row_count bigint"


def register_trusted_tables(
    spark: SparkSession,
    paths: LakePaths,
    database: str = catalog.DEFAULT_DATABASE,
    specs: Iterable[TableSpec] = TABLES,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Register every trusted table under its SQL name and report what a count returns."""
    catalog.ensure_database(spark, database, f"{paths.root}/catalog/{database}.db")
    present = [s for s in specs if holds(spark, paths.trusted, s.name, paths.trusted_table(s.name))]
    for s in present:
        catalog.register_parquet_table(spark, database, s.sql_name, paths.trusted_table(s.name))

    def count(s: TableSpec) -> tuple:
        table = spark.table(f"`{database}`.`{s.sql_name}`")
        return (s.sql_name, s.name, len(table.columns), table.count())

    return spark.createDataFrame(_in_parallel(count, present, concurrency), REGISTRATION_SCHEMA)


# Trusted tables joined on order_id, and the column each is bucketed by.
ORDER_BUCKETED = ("shop_orders", "order_items", "order_payments", "order_reviews")


def bucket_order_tables(
    spark: SparkSession,
    paths: LakePaths,
    buckets: int,
    database: str = catalog.DEFAULT_DATABASE,
    names: Iterable[str] = ORDER_BUCKETED,
) -> DataFrame:
    """Write the order-keyed trusted tables as catalog tables bucketed and sorted by
    ``order_id`` under ``trusted_by_order/``.

    With the same bucket count on every table, joins between them on ``order_id`` read
    matching buckets side by side and need no shuffle; choose ``buckets`` so one bucket of
    the largest table is a few hundred MB. Returns (table_name, buckets, row_count).
    """
    catalog.ensure_database(spark, database, f"{paths.root}/catalog/{database}.db")
    rows = []
    for name in names:
        s = spec(name)
        obs = Observation(f"bucket_{name}")
        table = f"`{database}`.`{s.sql_name}_by_order`"
        (
            spark.read.parquet(paths.trusted_table(name))
            .repartition(buckets, "order_id")  # one file per bucket
            .observe(obs, _count_metric())
            .write.mode("overwrite")
            .bucketBy(buckets, "order_id")
            .sortBy("order_id")
            .option("path", f"{paths.root}/trusted_by_order/{name}")
            .saveAsTable(table)
        )
        rows.append((f"{s.sql_name}_by_order", buckets, int(obs.get["rows"])))
    return spark.createDataFrame(rows, "table_name string, buckets int, row_count bigint")


def order_bucketed_tables(
    spark: SparkSession, paths: LakePaths, database: str = catalog.DEFAULT_DATABASE
) -> TrustedTables:
    """Trusted tables where the order-keyed ones come from their bucketed catalog tables."""

    def load(name: str) -> DataFrame:
        if name in ORDER_BUCKETED:
            return spark.table(f"`{database}`.`{spec(name).sql_name}_by_order`")
        return spark.read.parquet(paths.trusted_table(name))

    return TrustedTables(spark, load)


def sql_report(spark: SparkSession, name: str, database: str = catalog.DEFAULT_DATABASE):
    """One standalone SQL report, resolved through the catalog (not by path)."""
    with catalog.current_database(spark, database):
        # Analysis resolves the names now, while the database is current.
        df = spark.sql(report_sql(name))
    return df


def run_sql_reports(
    spark: SparkSession,
    database: str = catalog.DEFAULT_DATABASE,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Run the five SQL reports by name and return their row counts."""
    reports = [(name, sql_report(spark, name, database)) for name in SQL_REPORTS]
    rows = _in_parallel(lambda r: (r[0], r[1].count()), reports, concurrency)
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


# ---------------------------------------------------------------------------------------
# Refined zone
# ---------------------------------------------------------------------------------------

PUBLISH_SCHEMA = "report_name string, row_count bigint, path string, seconds double"


def publish_reports(
    spark: SparkSession, t: TrustedTables, root: str, concurrency: int = DEFAULT_CONCURRENCY
) -> DataFrame:
    """Run the five Spark reports, write each to ``<root>/<folder>`` and summarise.

    Each report is computed once per write; its row count is observed during the write.
    ``seconds`` is each report's own wall time (reports may overlap). A report that needs a
    table the lake doesn't hold is skipped, with a NULL row count.
    """

    def publish(entry) -> tuple:
        name, folder, report = entry
        start = time.perf_counter()
        obs = Observation(f"publish_{name}")
        path = f"{root.rstrip('/')}/{folder}"
        try:
            result = report(t)
        except MissingTableError:
            return (name, None, path, time.perf_counter() - start)
        (
            result
            .observe(obs, _count_metric())
            .write.mode("overwrite")
            .option("compression", "snappy")
            .parquet(path)
        )
        return (name, int(obs.get["rows"]), path, time.perf_counter() - start)

    rows = _in_parallel(publish, list(PUBLISHED_REPORTS), concurrency)
    published = {folder: row[1] is not None for (_, folder, _), row in zip(PUBLISHED_REPORTS, rows)}
    update_record(spark, root.rstrip("/"), published)
    return spark.createDataFrame(rows, PUBLISH_SCHEMA)


# ---------------------------------------------------------------------------------------
# Whole runs
# ---------------------------------------------------------------------------------------


def refresh_lake(
    spark: SparkSession,
    sources: Mapping[str, DataFrame | None],
    paths: LakePaths,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Land, check, clean and publish in one run; the rows that each stage then holds.

    Returns ``stage, name, row_count`` with stages 'raw', 'trusted' and 'refined'. A missing
    source is skipped in every stage, and so are the reports that need it. Fails if a raw zone
    ends up empty, if two headings normalise to one name, or if a key column is missing.
    """
    landed = land_raw_zone(spark, sources, paths, concurrency=concurrency)
    enforce_raw_zone_gate(raw_zone_gate(raw_zone_stats(spark, landed_file_inventory(spark, paths.raw))))
    cleaned = clean_raw_zone(spark, paths, concurrency=concurrency)
    published = publish_reports(spark, TrustedTables.from_zone(spark, paths.trusted), paths.refined, concurrency)
    stages = (("raw", landed, "table_name", "rows_landed"), ("trusted", cleaned, "table_name", "rows_after"),
              ("refined", published, "report_name", "row_count"))
    held = [
        df.select(F.lit(stage).alias("stage"), F.col(name).alias("name"), F.col(count).alias("row_count"))
        for stage, df, name, count in stages
    ]
    return held[0].unionByName(held[1]).unionByName(held[2]).filter("row_count IS NOT NULL")


def refined_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest modification time of the refined zone's data files, as 'yyyy-MM-dd HH:mm UTC'."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    newest = list_data_files(spark, root).agg(F.max("modificationTime").alias("t"))
    label = F.concat(F.date_format(F.to_utc_timestamp("t", tz), "yyyy-MM-dd HH:mm"), F.lit(" UTC"))
    return newest.select(F.coalesce(label, F.lit("N/A")).alias("last_updated"))


# ---------------------------------------------------------------------------------------
# Entry points over a folder of source tables (each run gets its own lake folder)
# ---------------------------------------------------------------------------------------


def _run_paths(spark: SparkSession, job: str) -> LakePaths:
    return LakePaths(new_run_root(spark, job))


def run_raw_zone_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _run_paths(spark, "raw_zone_landing")
    return land_raw_zone(spark, source_tables(spark, source_dir), paths)


def _landed(spark: SparkSession, source_dir: str, job: str, names=None) -> LakePaths:
    paths = _run_paths(spark, job)
    specs = [spec(n) for n in names] if names else TABLES
    land_raw_zone(spark, source_tables(spark, source_dir, names), paths, specs)
    return paths


def run_raw_to_trusted_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _landed(spark, source_dir, "raw_to_trusted_cleaning")
    return clean_raw_zone(spark, paths)


def run_trusted_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Land one table in its raw zone, clean it into the trusted zone, read it back."""
    paths = _landed(spark, source_dir, f"trusted_{name}", [name])
    clean_raw_zone(spark, paths, [spec(name)])
    return spark.read.parquet(paths.trusted_table(name))


def run_trusted_shop_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_trusted_table(spark, source_dir, "shop_orders")


def run_trusted_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_trusted_table(spark, source_dir, "customers")


def run_trusted_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_trusted_table(spark, source_dir, "order_items")


def run_trusted_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_trusted_table(spark, source_dir, "order_payments")


def run_trusted_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_trusted_table(spark, source_dir, "order_reviews")


def run_trusted_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_trusted_table(spark, source_dir, "products")


def run_trusted_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_trusted_table(spark, source_dir, "sellers")


def run_trusted_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_trusted_table(spark, source_dir, "geolocation")


def run_trusted_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_trusted_table(spark, source_dir, "category_translation")


def run_landed_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _landed(spark, source_dir, "landed_file_inventory")
    return landed_file_inventory(spark, paths.raw).drop("_bytes")


def run_raw_zone_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _landed(spark, source_dir, "raw_zone_stats")
    return raw_zone_stats(spark, landed_file_inventory(spark, paths.raw))


def run_raw_zone_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _landed(spark, source_dir, "raw_zone_gate")
    gate = raw_zone_gate(raw_zone_stats(spark, landed_file_inventory(spark, paths.raw)))
    enforce_raw_zone_gate(gate)
    return gate


def run_landed_reviews_read(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _landed(spark, source_dir, "landed_reviews_read", ["order_reviews"])
    return read_landed(spark, paths, spec("order_reviews"))


def run_landed_orders_read(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _landed(spark, source_dir, "landed_orders_read", ["shop_orders"])
    return read_landed(spark, paths, spec("shop_orders"))


def _cleaned(spark: SparkSession, source_dir: str, job: str) -> LakePaths:
    paths = _landed(spark, source_dir, job)
    clean_raw_zone(spark, paths)
    return paths


def run_catalog_register_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _cleaned(spark, source_dir, "catalog_register_trusted")
    return register_trusted_tables(spark, paths)


def run_catalog_sql_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _cleaned(spark, source_dir, "catalog_sql_report_run")
    register_trusted_tables(spark, paths)
    return run_sql_reports(spark)


def _refined_for_run(spark: SparkSession, job: str) -> str:
    """The configured refined zone, or a fresh one under this run's lake folder."""
    configured = spark.conf.get(REFINED_ROOT_CONF, None)
    return configured.rstrip("/") if configured else _run_paths(spark, job).refined


def run_refined_report_publishing(spark: SparkSession, source_dir: str) -> DataFrame:
    refined = _refined_for_run(spark, "refined_report_publishing")
    return publish_reports(spark, TrustedTables.from_raw(spark, source_dir), refined)


def run_refined_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    refined = _refined_for_run(spark, "refined_freshness")
    publish_reports(spark, TrustedTables.from_raw(spark, source_dir), refined)
    return refined_freshness(spark, refined)


__all__ = [
    "EmptyRawZoneError",
    "LakePaths",
    "bucket_order_tables",
    "clean_raw_zone",
    "enforce_raw_zone_gate",
    "land_raw_zone",
    "landed_file_inventory",
    "order_bucketed_tables",
    "publish_reports",
    "raw_zone_gate",
    "raw_zone_stats",
    "refined_freshness",
    "refresh_lake",
    "register_trusted_tables",
    "run_sql_reports",
    "source_file_manifest",
    "write_trusted_from_source",
]
