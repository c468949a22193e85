"""File listings as DataFrames: what landed where, how big, and when.

Listings use the ``binaryFile`` source with only ``path``, ``length`` and
``modificationTime`` selected, so file contents are never read. Names starting with ``_`` or
``.`` are not data files and are skipped, as are empty files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of its scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches the glob ``pattern`` (a missing parent counts as no match)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty data file under ``root``: (path, modificationTime, length).

    A missing root gives an empty listing rather than an error.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], LISTING_SCHEMA)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "modificationTime", "length")
    )
    name = F.element_at(F.split("path", "/"), -1)
    return listing.filter(
        (F.col("length") > 0) & ~name.startswith("_") & ~name.startswith(".")
    )
