"""Run history in closed form: every run of every feed, judged in order, as set operations.

Replaying runs one after another (judge, move, log, next run) is inherently
sequential, but its result has a closed form that Spark can compute in a few
shuffles, whatever the number of runs:

* Every drop is judged at its own run, so the ledger before run R holds the
  checksums of the stored ledger plus those of *all drops of earlier runs*.
  A drop's checksum is therefore seen exactly when the stored ledger has it
  or an earlier run of the feed carried it.  This does not depend on any
  decision.
* Only a first judgment can accept (a leftover's checksum is already
  logged), so a name is taken at run R when the stored destination has it
  or an earlier *fresh* drop of that name (checksum not seen) was accepted.
  The first fresh drop of a free name is the one accepted.
* A rejected drop stays in the landing directory and is judged again at
  every later run until a newer drop of the same name replaces it; it is
  then always CHECKSUM_EXISTS, or NAME_AND_CHECKSUM_EXIST when its name was
  taken at its first judgment.

Runs are ordered per feed by (started_at, run_id) through a global sequence
number, computed without putting a whole feed into one task.  Leftover rows
are produced by expanding a sequence range and joining on the unique run
number, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions.outcomes import (
    ACCEPTED,
    CHECKSUM_EXISTS,
    NAME_AND_CHECKSUM_EXIST,
    message_text,
    outcome_code,
    state_text,
)
from ledgerlane.operators.ordering import with_previous, with_sequence_index
from ledgerlane.session import materialize


def ordered_runs(runs: DataFrame) -> DataFrame:
    """Runs with a global sequence ``run_seq`` (contiguous per feed, in run order) and ``last_seq``."""
    seq = with_sequence_index(runs.select("run_id", "config_id", "started_at"),
                              ["config_id", "started_at", "run_id"], "run_seq")
    last = seq.groupBy("config_id").agg(F.max("run_seq").alias("last_seq"))
    return seq.join(last, "config_id")


def first_judgments(files: DataFrame, runs_seq: DataFrame, ledger: DataFrame, destination: DataFrame) -> DataFrame:
    """Each landing file judged at its own run against the ledger and destination of that moment.

    ``files``: drop_id, run_id, config_id, file_name, checksum, size.
    Adds run_seq, last_seq, checksum_seen, name_taken, outcome.
    """
    f = files.join(runs_seq.select("run_id", "run_seq", "last_seq"), "run_id")
    stored_seen = (
        ledger.select("config_id", F.col("Cheksum").alias("checksum")).distinct()
        .withColumn("_stored", F.lit(True))
    )
    first_carried = f.groupBy("config_id", "checksum").agg(F.min("run_seq").alias("_first_seq"))
    f = (
        f.join(stored_seen, ["config_id", "checksum"], "left")
        .join(first_carried, ["config_id", "checksum"], "left")
        .withColumn(
            "checksum_seen",
            F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("_first_seq") < F.col("run_seq")),
        )
        .drop("_stored", "_first_seq")
    )
    stored_names = (
        destination.select("config_id", F.col("rel_path").alias("file_name")).distinct()
        .withColumn("_in_dest", F.lit(True))
    )
    f = f.join(stored_names, ["config_id", "file_name"], "left").withColumn(
        "_in_dest", F.coalesce(F.col("_in_dest"), F.lit(False))
    )
    fresh = ~F.col("checksum_seen") & ~F.col("_in_dest")
    accepted_at = f.where(fresh).groupBy("config_id", "file_name").agg(F.min("run_seq").alias("_accept_seq"))
    f = f.join(accepted_at, ["config_id", "file_name"], "left").withColumn(
        "name_taken", F.col("_in_dest") | F.coalesce(F.col("_accept_seq") < F.col("run_seq"), F.lit(False))
    )
    return f.drop("_in_dest", "_accept_seq").withColumn(
        "outcome", outcome_code(F.col("name_taken"), F.col("checksum_seen"))
    )


def replay(files: DataFrame, runs: DataFrame, ledger: DataFrame, destination: DataFrame) -> DataFrame:
    """One audit row per run and file present in the landing directory, over the whole history.

    Columns: run_id, config_id, File, drop_id, Cheksum, size, outcome, State,
    Message, run_seq.
    """
    runs_seq = materialize(ordered_runs(runs))
    judged = materialize(first_judgments(files, runs_seq, ledger, destination))
    # The run at which a newer drop of the same name replaces this one.
    with_next = _with_next_seq(judged)
    stays = (
        with_next.where(F.col("outcome") != F.lit(ACCEPTED))
        .withColumn("_end", F.coalesce(F.col("next_seq") - 1, F.col("last_seq")))
        .where(F.col("_end") > F.col("run_seq"))
    )
    again = stays.select(
        "drop_id", "config_id", "file_name", "checksum", "size",
        F.explode(F.sequence(F.col("run_seq") + 1, F.col("_end"))).alias("run_seq"),
        F.when(F.col("name_taken"), F.lit(NAME_AND_CHECKSUM_EXIST)).otherwise(F.lit(CHECKSUM_EXISTS)).alias("outcome"),
    ).join(runs_seq.select("run_seq", "run_id"), "run_seq")
    first = judged.select("drop_id", "config_id", "file_name", "checksum", "size", "run_seq", "outcome", "run_id")
    rows = first.unionByName(again)
    return rows.select(
        "run_id",
        "config_id",
        F.col("file_name").alias("File"),
        "drop_id",
        F.col("checksum").alias("Cheksum"),
        "size",
        "outcome",
        state_text(F.col("outcome")).alias("State"),
        message_text(F.col("outcome")).alias("Message"),
        "run_seq",
    )


def _with_next_seq(judged: DataFrame) -> DataFrame:
    """Attach ``next_seq``: the run of the next drop with the same name in the same feed."""
    keyed = judged.withColumn("_neg_seq", -F.col("run_seq"))
    nxt = with_previous(
        keyed.select("drop_id", "config_id", "file_name", "_neg_seq", "run_seq"),
        ["config_id", "file_name"],
        ["_neg_seq", "drop_id"],
        ["run_seq"],
        prefix="_n_",
    ).select("drop_id", F.col("_n_run_seq").alias("next_seq"))
    return judged.join(nxt, "drop_id")
