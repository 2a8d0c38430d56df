"""Checks of stored schemas and feed arguments, run before any side effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlane.operators.config_check import config_problems
from ledgerlane.sources.schema import schema_by_path, validated_schemas
from ledgerlane.sources.tables import Tables


def schema_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored schema: valid or the first reason it is refused, and its width."""
    checked = validated_schemas(Tables(spark, data_dir).schema_files)
    return checked.select("schema_id", "file_path", "valid", "error", "bad_column", "n_columns")


def config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem with every feed's ten job arguments, one row each."""
    t = Tables(spark, data_dir)
    return config_problems(t.feed_configs, schema_by_path(t.schema_files))
