"""Shared pieces of the corpus operators: staged tables, document keys, table readers."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_run_root

#: Private column names that identify one row's content; see :func:`with_row_key`.
ROW_KEY = ["_row_key_a", "_row_key_b"]


class RunFolder:
    """Intermediate tables of one run, written to the cluster's shared folder.

    Writing a table cuts its lineage: a lost executor costs a re-read, not a recomputation.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_root(spark, job)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the stored table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer reads."""
        if name not in self._written:
            raise ValueError(f"{name} was not written by this run")
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written.remove(name)


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]):
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def early_filter(spark: SparkSession):
    """Let Spark filter a join's large side by a Bloom filter of the other side before the shuffle."""
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    wanted = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1g"}
    return _settings(spark, {prefix + name: value for name, value in wanted.items()})


def brief_shuffles(spark: SparkSession):
    """Let Spark delete each query's shuffle files when the query ends, for jobs that stage many tables."""
    return _settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Add a 128-bit key of id and text: never NULL, and equal only for repeated documents."""
    return docs.withColumns(
        {
            ROW_KEY[0]: F.xxhash64(F.col(id_col), F.col(text_col)),
            ROW_KEY[1]: F.xxhash64(F.col(text_col), F.lit("text first"), F.col(id_col)),
        }
    )


def word_count(text: Column) -> Column:
    """Number of words in ``text`` (runs without ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
