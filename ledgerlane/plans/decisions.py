"""Dry-run decisions: every landing file of every run judged, nothing moved or logged.

Each run is judged alone against its feed's stored ledger and destination.
The opt-in variants accept only one of identical files arriving together, or
count only accepted ledger rows as seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlane.operators.classify import SEEN_ACCEPTED, SEEN_ALL, classify
from ledgerlane.plans.files import LANDING_FILES_SQL
from ledgerlane.sources.landing import landing_files
from ledgerlane.sources.tables import Tables

DECISION_COLUMNS = (
    "drop_id", "run_id", "config_id", "file_name", "checksum",
    "name_taken", "checksum_seen", "outcome",
)


def _decision_sql(seen_filter: str) -> str:
    return f"""
WITH {LANDING_FILES_SQL},
x AS (
  SELECT lf.*,
    EXISTS (SELECT 1 FROM destination_entries e WHERE e.config_id = lf.config_id AND e.rel_path = lf.file_name) AS name_taken,
    EXISTS (SELECT 1 FROM trace_log t WHERE t.config_id = lf.config_id AND t.Cheksum = lf.checksum {seen_filter}) AS checksum_seen
  FROM lf
)
SELECT drop_id, run_id, config_id, file_name, checksum, name_taken, checksum_seen,
  CASE WHEN name_taken AND checksum_seen THEN 'NAME_AND_CHECKSUM_EXIST' WHEN name_taken THEN 'NAME_EXISTS'
       WHEN checksum_seen THEN 'CHECKSUM_EXISTS' ELSE 'ACCEPTED' END AS outcome
FROM x"""


DRY_RUN_CLASSIFY_SQL = _decision_sql("")

CLASSIFY_SEEN_ACCEPTED_ONLY_SQL = _decision_sql(
    "AND t.State = 'MOVE SUCCESS: File''s Name  dosen''t exist yet !'"
)

CLASSIFY_DEDUPE_WITHIN_RUN_SQL = f"""
WITH d AS ({DRY_RUN_CLASSIFY_SQL}),
f AS (SELECT run_id, checksum, min(file_name) AS first_name FROM d WHERE outcome = 'ACCEPTED' GROUP BY ALL)
SELECT drop_id, d.run_id, config_id, file_name, d.checksum, name_taken,
  CASE WHEN outcome = 'ACCEPTED' AND file_name <> first_name THEN true ELSE checksum_seen END AS checksum_seen,
  CASE WHEN outcome = 'ACCEPTED' AND file_name <> first_name THEN 'CHECKSUM_EXISTS' ELSE outcome END AS outcome
FROM d LEFT JOIN f ON f.run_id = d.run_id AND f.checksum = d.checksum
"""


def _decide(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    t = Tables(spark, data_dir)
    files = landing_files(t.landing_drops, t.ingest_runs)
    judged = classify(files, t.trace_log, t.destination_entries, **options)
    return judged.select(*DECISION_COLUMNS)


def dry_run_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every landing file of every run against its feed's stored ledger and destination."""
    return _decide(spark, data_dir, seen=SEEN_ALL)


def classify_dedupe_within_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the dry run, but a run accepts only the first (by name) of identical files."""
    return _decide(spark, data_dir, seen=SEEN_ALL, dedupe_within_run=True)


def classify_seen_accepted_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the dry run, but only checksums of accepted ledger rows count as seen."""
    return _decide(spark, data_dir, seen=SEEN_ACCEPTED)
