"""The ingest decision as a DataFrame operator.

A landing file is judged on two existence tests, written as left joins
against *distinct* right sides so no file is ever multiplied:

* ``name_taken``:    the destination already has an entry (file or directory)
  of exactly this name;
* ``checksum_seen``: the ledger already holds exactly this checksum, whatever
  the outcome of that row.

The ledger grows without bound, so it is never broadcast by hint; Catalyst
and AQE choose the join from the sizes they measure.  Distinct checksums are
produced by a combinable aggregation, so a checksum repeated across a large
share of the ledger collapses map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions.outcomes import (
    ACCEPTED,
    ACCEPTED_STATE,
    CHECKSUM_EXISTS,
    outcome_code,
)

SEEN_ALL = "all"
SEEN_ACCEPTED = "accepted"


def ledger_checksums(ledger: DataFrame, seen: str = SEEN_ALL) -> DataFrame:
    """Distinct (config_id, checksum) that count as seen.

    ``seen='all'`` counts every ledger row; ``seen='accepted'`` only rows
    whose State is exactly the accepted text, so a refusal does not block a
    content for good.
    """
    if seen not in (SEEN_ALL, SEEN_ACCEPTED):
        raise ValueError(f"seen must be '{SEEN_ALL}' or '{SEEN_ACCEPTED}', not {seen!r}")
    rows = ledger
    if seen == SEEN_ACCEPTED:
        rows = rows.where(F.col("State") == F.lit(ACCEPTED_STATE))
    return rows.select("config_id", F.col("Cheksum").alias("checksum")).distinct()


def destination_names(destination: DataFrame) -> DataFrame:
    """Distinct (config_id, name) taken in the destination, directories included."""
    return destination.select("config_id", F.col("rel_path").alias("file_name")).distinct()


def classify(
    files: DataFrame,
    ledger: DataFrame,
    destination: DataFrame,
    seen: str = SEEN_ALL,
    dedupe_within_run: bool = False,
) -> DataFrame:
    """Add ``name_taken``, ``checksum_seen`` and ``outcome`` to each landing file.

    ``files`` needs config_id, file_name and checksum (and run_id when
    ``dedupe_within_run``).  Files of one run are all judged against the same
    snapshot, so identical files arriving together are all accepted, unless
    ``dedupe_within_run`` keeps only the first by name among them.
    """
    seen_df = ledger_checksums(ledger, seen).withColumn("_seen", F.lit(True))
    taken_df = destination_names(destination).withColumn("_taken", F.lit(True))
    judged = (
        files.join(seen_df, ["config_id", "checksum"], "left")
        .join(taken_df, ["config_id", "file_name"], "left")
        .withColumn("name_taken", F.coalesce(F.col("_taken"), F.lit(False)))
        .withColumn("checksum_seen", F.coalesce(F.col("_seen"), F.lit(False)))
        .drop("_seen", "_taken")
        .withColumn("outcome", outcome_code(F.col("name_taken"), F.col("checksum_seen")))
    )
    if dedupe_within_run:
        judged = keep_first_twin(judged)
    return judged


def keep_first_twin(judged: DataFrame) -> DataFrame:
    """Among ACCEPTED files of one run sharing a checksum, keep only the smallest name.

    The others become CHECKSUM_EXISTS with ``checksum_seen`` set, so a run
    never accepts the same content twice.
    """
    accepted = F.col("outcome") == F.lit(ACCEPTED)
    first = (
        judged.where(accepted)
        .groupBy("run_id", "checksum")
        .agg(F.min("file_name").alias("_first"))
    )
    out = judged.join(first, ["run_id", "checksum"], "left")
    loser = accepted & (F.col("file_name") != F.col("_first"))
    return (
        out.withColumn("checksum_seen", F.when(loser, F.lit(True)).otherwise(F.col("checksum_seen")))
        .withColumn("outcome", F.when(loser, F.lit(CHECKSUM_EXISTS)).otherwise(F.col("outcome")))
        .drop("_first")
    )
