"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coldtrace.sources.schemas import RAW_SCHEMAS


def table_path(location: str, table: str) -> str:
    """Path of a raw table stored as ``<location>/<table>.parquet``."""
    return os.path.join(location, f"{table}.parquet")


def scan_raw(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one raw table exactly as stored, with its declared column types.

    Nothing is deduplicated, trimmed or converted; NaN stays NaN.  The
    declared schema is handed to the reader, so column pruning and filter
    pushdown reach the Parquet scan.
    """
    if table not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {table!r}; expected one of {sorted(RAW_SCHEMAS)}")
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(location, table))


class RawTables:
    """Lazily opened raw tables of one location, by name."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def with_tables(self, **frames: DataFrame) -> "RawTables":
        """A copy of these tables with some of them replaced (for example, filtered)."""
        other = RawTables(self.spark, self.location)
        other._cache = dict(self._cache)
        other._cache.update(frames)
        return other

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = scan_raw(self.spark, self.location, table)
        return self._cache[table]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def carriers(self) -> DataFrame:
        return self["carriers"]

    @property
    def routes(self) -> DataFrame:
        return self["routes"]

    @property
    def shipments(self) -> DataFrame:
        return self["shipments"]

    @property
    def shipment_legs(self) -> DataFrame:
        return self["shipment_legs"]

    @property
    def sensor_readings(self) -> DataFrame:
        return self["sensor_readings"]

    @property
    def shipment_events(self) -> DataFrame:
        return self["shipment_events"]
