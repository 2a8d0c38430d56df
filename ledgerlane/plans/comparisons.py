"""Jobs comparing files with each other: shared records, version diffs, near-duplicates, lineage,
and the approximate count of distinct contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.functions.names import is_hidden_name
from ledgerlane.operators.ordering import with_previous
from ledgerlane.operators.similarity import (
    lineage_families,
    near_duplicates,
    record_value_counts,
    shared_records,
    version_diff,
)
from ledgerlane.session import materialize
from ledgerlane.plans.records import parsed_landing_records
from ledgerlane.sources.landing import feed_files, landing_files, top_level_file_drops
from ledgerlane.sources.records import body_lines, spread_files
from ledgerlane.sources.tables import Tables


def duplicate_records_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, pairs of landing files sharing records, with the size of their overlap."""
    return shared_records(parsed_landing_records(spark, data_dir, "content_key"))


def record_diff_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file name that returns with new content: records added and removed against the previous version."""
    t = Tables(spark, data_dir)
    files = landing_files(t.landing_drops, t.ingest_runs).select(
        "drop_id", "config_id", "started_at", "run_id", "file_name", "checksum"
    )
    ordered = with_previous(
        files, ["config_id", "file_name"], ["started_at", "run_id", "drop_id"], ["drop_id", "checksum"]
    )
    records = parsed_landing_records(spark, data_dir)
    counts = materialize(record_value_counts(records, ["drop_id"]))
    with_records = counts.select("drop_id").distinct()
    versions = (
        ordered.where(F.col("prev_drop_id").isNotNull() & (F.col("prev_checksum") != F.col("checksum")))
        .join(with_records, "drop_id", "left_semi")
        .select("drop_id", "prev_drop_id", F.col("file_name").alias("rel_path"))
    )
    diff = version_diff(counts, versions)
    return versions.join(diff, ["drop_id", "prev_drop_id"]).select(
        "drop_id", "prev_drop_id", "rel_path", "n_added", "n_removed"
    )


def landing_line_sets(t: Tables) -> DataFrame:
    """Per visible, non-empty landing file: its distinct record lines, each cut after the first comma."""
    drops = spread_files(top_level_file_drops(t.landing_drops).where(~is_hidden_name(F.col("rel_path"))))
    files = landing_files(drops, t.ingest_runs, keep_content=True).where(F.col("size") > 0)
    body = body_lines(F.col("content"), F.col("file_name"))
    tails = F.array_distinct(F.transform(body, lambda l: F.regexp_extract(l, r"^[^,]*,(.*)$", 1)))
    return files.select("config_id", "drop_id", "checksum", tails.alias("lines"))


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, pairs of different landing files whose record lines largely overlap."""
    return near_duplicates(landing_line_sets(Tables(spark, data_dir)))


def file_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, families of files linked by a shared name or shared content."""
    t = Tables(spark, data_dir)
    nodes = feed_files(t.landing_drops, t.ingest_runs, t.destination_entries).where(F.col("size") > 0)
    return lineage_families(nodes.select("config_id", "name", "checksum"))


def approx_distinct_checksums(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per feed, an estimate of how many distinct contents it has ever seen (ledger and landing files).

    HyperLogLog++ sketches merge map-side, so the cost stays one pass even
    for very large ledgers.
    """
    t = Tables(spark, data_dir)
    ledger = t.trace_log.select("config_id", F.col("Cheksum").alias("checksum"))
    landing = landing_files(t.landing_drops, t.ingest_runs).select("config_id", "checksum")
    both = ledger.unionByName(landing)
    return both.groupBy("config_id").agg(
        F.approx_count_distinct("checksum", rsd).cast("double").alias("n_distinct_est")
    )
