"""Landing and cleaning of source files that keep their own names.

The caller lists which file feeds which table. File names come from that list alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.lake import DEFAULT_CONCURRENCY, LakePaths, _in_parallel, clean_table
from marketlake.sources.files import path_exists
from marketlake.sources.zone_record import update_record
from marketlake.specs import spec

RUN_SCHEMA = "zone string, source_file string, table_name string, status string, trusted_rows bigint"


@dataclass(frozen=True)
class SourceFile:
    """A file of the source folder, the raw zone it lands in, and the table it feeds, if any."""

    zone: str
    file: str
    table: str | None = None


def land_file(spark: SparkSession, source: str, target: str) -> bool:
    """Copy one file byte for byte; False if there is none.

    The bytes stream from store to store through a small buffer. A half-copied file is
    replaced when the run is repeated.
    """
    if not path_exists(spark, source):
        return False
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    start, end = fs.Path(source), fs.Path(target)
    return bool(fs.FileUtil.copy(start.getFileSystem(conf), start, end.getFileSystem(conf), end, False, True, conf))


def run_source_files(
    spark: SparkSession,
    source_dir: str,
    files: Sequence[SourceFile],
    paths: LakePaths,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Land every listed file as ``raw/<zone>/<file>``, then clean those that feed a table.

    Returns one row per entry: ``zone, source_file, table_name, status, trusted_rows``. A file
    that the folder lacks is 'missing' and the run goes on; its table then no longer belongs to
    the trusted zone. Files without a table only land. Two files for one table, or one file
    listed twice for a zone, are an error.
    """
    tables = [f.table for f in files if f.table]
    places = [(f.zone, f.file) for f in files]
    for listed in (tables, places):
        twice = {x for x in listed if listed.count(x) > 1}
        if twice:
            raise ValueError(f"listed more than once: {', '.join(map(str, sorted(twice)))}")

    def run(f: SourceFile) -> tuple:
        landed = f"{paths.raw}/{f.zone}/{f.file}"
        if not land_file(spark, f"{source_dir.rstrip('/')}/{f.file}", landed):
            return (f.zone, f.file, f.table, "missing", None)
        counts = clean_table(spark, paths, spec(f.table), landed) if f.table else None
        return (f.zone, f.file, f.table, "landed", counts and counts[1])

    rows = _in_parallel(run, list(files), concurrency)
    update_record(spark, paths.trusted, {r[2]: r[3] == "landed" for r in rows if r[2]})
    return spark.createDataFrame(rows, RUN_SCHEMA)
