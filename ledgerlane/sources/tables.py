"""Access to the service's stored tables (one Parquet dataset per table).

``feed_configs``        the ten job arguments of every feed
``schema_files``        record schemas as stored text
``ingest_runs``         scheduled ingest runs of each feed
``landing_drops``       files and directories dropped into landing directories
``destination_entries`` each feed's destination directory before its first run
``trace_log``           the audit ledger written by past runs
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "feed_configs",
    "schema_files",
    "ingest_runs",
    "landing_drops",
    "destination_entries",
    "trace_log",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """The stored tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
