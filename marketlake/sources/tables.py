"""Readers for the marketplace tables.

``RawTables`` reads the source tables (one Parquet dataset per table) from a folder.
``TrustedTables`` exposes the trusted form of each table: either read from a written trusted
zone, or derived lazily from raw data with the cleaning chain (the same projection and filter
the cleaning job writes), so reports can run straight off the source folder in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.clean import to_trusted
from marketlake.sources.zone_record import MissingTableError, holds
from marketlake.specs import spec


class RawTables:
    """Source tables stored as ``<folder>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table with its declared schema (no footer inference on the driver)."""
        return self.spark.read.schema(spec(name).schema).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


class TrustedTables:
    """Trusted tables: blank-key rows dropped, date text parsed, repeated rows kept.

    ``from_raw`` cleans on read (no ``ingested_at``); ``from_zone`` reads a trusted zone
    written by the cleaning job, and fails on a table that the zone doesn't hold.
    """

    def __init__(self, spark: SparkSession, loader):
        self.spark = spark
        self._loader = loader
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_raw(cls, spark: SparkSession, folder: str) -> TrustedTables:
        raw = RawTables(spark, folder)
        return cls(spark, lambda name: to_trusted(raw.read(name), spec(name), stamp=False))

    @classmethod
    def from_zone(cls, spark: SparkSession, trusted_root: str) -> TrustedTables:
        root = trusted_root.rstrip("/")

        def load(name: str) -> DataFrame:
            if not holds(spark, root, name, f"{root}/{name}"):
                raise MissingTableError(f"the trusted zone {root} holds no table {name}")
            return spark.read.parquet(f"{root}/{name}")

        return cls(spark, load)

    def read(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._loader(name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
