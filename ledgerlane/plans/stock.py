"""The stock that feeds have delivered: one table of stones, price estimates, and records put aside.

All jobs read the destinations as they are after every run: the files that were
there before the first one, and those that a run accepted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlane import fsutil
from ledgerlane.functions.names import is_hidden_name
from ledgerlane.functions.outcomes import ACCEPTED
from ledgerlane.functions.values import number_value
from ledgerlane.plans.convert import partition_column_of
from ledgerlane.plans.history import replay_rows
from ledgerlane.plans.records import feed_schemas
from ledgerlane.session import materialize, new_work_dir
from ledgerlane.sources.landing import content_bytes
from ledgerlane.sources.records import (
    RECORD_COLUMNS, is_malformed, output_columns, parse_lines, parse_records, record_lines, spread_files, with_declared,
)
from ledgerlane.sources.tables import Tables

STONE_COLUMNS = [c for c in RECORD_COLUMNS if c != "_c0"]

#: Grades from the best to the worst.
COLORS = list("DEFGHIJKLM")
CLARITIES = ["FL", "IF", "VVS1", "VVS2", "VS1", "VS2", "SI1", "SI2", "I1", "I2", "I3"]
PRICE_FOLDS = 5


def ingested_files(t: Tables) -> DataFrame:
    """(config_id, file_name, run_seq, run_id, content, schema_names, schema_types) of every file that was taken in.

    ``run_id`` is the run that accepted it, null for files that were there
    before, whose ``run_seq`` is -1.  Hidden files, spreadsheets and those of feeds
    without a valid schema are left out.
    """
    body = content_bytes(F.col("content")).alias("content")
    # The history is replayed once, however often the files are read.
    accepted = materialize(replay_rows(t).where(F.col("outcome") == ACCEPTED).select("config_id", "drop_id", "run_seq", "run_id"))
    stored = spread_files(t.destination_entries.where("NOT is_dir"), "entry_id").select(
        "config_id", F.col("rel_path").alias("file_name"), F.lit(-1).cast("long").alias("run_seq"), F.lit(None).cast("long").alias("run_id"), body
    )
    moved = spread_files(t.landing_drops).select("drop_id", F.col("rel_path").alias("file_name"), body).join(accepted, "drop_id").drop("drop_id")
    name = F.col("file_name")
    return stored.unionByName(moved).where(~is_hidden_name(name) & ~F.lower(name).endswith(".xlsx")).join(feed_schemas(t), "config_id")


def count_stones(records: DataFrame) -> DataFrame:
    """Each stone of each feed once, from ``records`` (config_id, file_name, run_seq, run_id and the stone's columns).

    Records are one stone when all columns but their number agree.  A stone counts as
    often as the file that holds it most often says (``n_stones``), so files that
    repeat earlier deliveries add none.  Records without any value are no stones.
    """
    filled = records.where(F.coalesce(*[F.col(c).cast("string") for c in STONE_COLUMNS]).isNotNull())
    # Repeats are summed up by file first, so a very common stone is at most one row a file.
    by_file = filled.groupBy("config_id", *STONE_COLUMNS, "file_name", "run_seq", "run_id").agg(F.count(F.lit(1)).alias("n"))
    return by_file.groupBy("config_id", *STONE_COLUMNS).agg(
        F.max("n").alias("n_stones"),
        F.count(F.lit(1)).alias("n_files"),
        F.min_by("run_id", "run_seq").alias("first_run_id"),
    )


def build_stock_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one stock table, as Parquet, of everything that all feeds have taken in."""
    out = out_dir or new_work_dir(spark, "stock")
    count_stones(parse_records(ingested_files(Tables(spark, data_dir)))).write.parquet(out)
    return spark.read.parquet(out)


def _price_features() -> list[Column]:
    """What the logarithm of a price is a sum of: powers of that of the weight, and both grades."""
    # Weights no stone has are mistyped, and one of them could outweigh all others.
    weight = F.ln(F.least(F.greatest(number_value(F.col("carat")), F.lit(0.01)), F.lit(100.0)))
    features = [F.lit(1.0), weight, weight * weight, weight * weight * weight]
    for column, grades in (("color", COLORS), ("clarity", CLARITIES)):
        place = F.coalesce(F.array_position(F.array(*map(F.lit, grades)), F.upper(F.trim(column))), F.lit(0))
        features += [place.cast("double"), (place > 0).cast("double")]
    return features


def estimate_prices(stones: DataFrame, folds: int = PRICE_FOLDS) -> DataFrame:
    """``stones`` that have a weight and a price, with ``estimate``: what the others' prices suggest.

    Stones are dealt into ``folds`` parts by everything but their feed and price, and each
    part is estimated by least squares over the other parts, so neither a stone's own price
    nor that of its equals has any influence.  Only sums leave the executors, one row for each part.
    """
    price = number_value(F.col("price"))
    priced = stones.where((price > 0) & (number_value(F.col("carat")) > 0))
    part = F.pmod(F.xxhash64(*[c for c in STONE_COLUMNS if c != "price"]), F.lit(folds)).cast("int")
    features = _price_features()
    n = len(features)
    learned = priced.select(
        part.alias("part"), F.array(*features).alias("f"), F.ln(F.least(F.greatest(price, F.lit(1e-3)), F.lit(1e12))).alias("y")
    )
    products = [F.sum(F.col("f")[i] * F.col("f")[j]) for i in range(n) for j in range(n)]
    sums = np.zeros((folds, n, n + 1))
    for row in learned.groupBy("part").agg(F.array(*products), F.array(*[F.sum(F.col("f")[i] * F.col("y")) for i in range(n)])).collect():
        sums[row[0], :, :n], sums[row[0], :, n] = np.reshape(row[1], (n, n)), row[2]
    weights = []
    for own in range(folds):
        others = np.delete(sums, own, axis=0).sum(axis=0)
        weights.append(np.linalg.lstsq(others[:, :n], others[:, n], rcond=None)[0])
    chosen = F.array(*[F.array(*map(F.lit, w.tolist())) for w in weights])[part]
    total = sum((chosen[i] * f for i, f in enumerate(features)), F.lit(0.0))
    return priced.withColumn("estimate", F.exp(F.least(F.greatest(total, F.lit(-7.0)), F.lit(28.0))))


def estimate_stone_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stone in stock with the price that the other stones suggest, so that mistyped ones stand out."""
    return estimate_prices(build_stock_table(spark, data_dir)).select("config_id", *STONE_COLUMNS, "estimate")


def _write_once(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Write ``rows`` unless an earlier start has finished writing them.

    What a stopped start left behind is never removed: writing over it is an error.
    """
    if not fsutil.exists(f"{path}/_SUCCESS"):
        rows.write.partitionBy(*partition_columns).parquet(path)


def convert_with_quarantine(files: DataFrame, result_dir: str, quarantine_dir: str) -> DataFrame:
    """Convert ``files`` without losing malformed records: they go to a quarantine, which is returned.

    ``files``: config_id, file_name, content, schema_names, schema_types and
    part_column, the output column that partitions the feed's records, which go to
    ``result_dir/<part_column>``.  Damaged ``.gz`` files have no records.
    """
    spark = files.sparkSession
    for column in sorted(r["part_column"] for r in files.select("part_column").distinct().collect()):
        records = parse_records(files.where(F.col("part_column") == column).drop("part_column"))
        _write_once(records.where(~is_malformed(records)).select("config_id", *output_columns()), f"{result_dir}/{column}", "config_id", column)
    # Only what tells malformed records is parsed here, and their line travels along.
    lines = record_lines(with_declared(files.drop("part_column"))).withColumn("record_text", F.col("line"))
    records = parse_lines(lines, StructType([]))
    width = F.when(F.col("n_fields") < F.col("n_schema"), "short").when(F.col("n_fields") > F.col("n_schema"), "long")
    bad = records.where(is_malformed(records)).select(
        "config_id", "file_name", "record_no", width.otherwise("bad_value").alias("reason"), "bad_columns", "record_text"
    )
    _write_once(bad, quarantine_dir)
    return spark.read.schema(bad.schema).parquet(quarantine_dir)


def quarantine_malformed_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert every feed's destination, clean records to Parquet and malformed ones to a quarantine with their reasons."""
    t, out = Tables(spark, data_dir), out_dir or new_work_dir(spark, "clean")
    files = ingested_files(t).select("config_id", "file_name", "content", "schema_names", "schema_types")
    return convert_with_quarantine(files.join(partition_column_of(t.feed_configs), "config_id"), f"{out}/records", f"{out}/quarantine")
