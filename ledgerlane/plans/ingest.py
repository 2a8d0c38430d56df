"""The ingest job on real directories: fingerprint, decide, move, log.

One run, in this order, each step safe to repeat:

1. **Decide.**  List the landing directory (top-level regular files),
   fingerprint each file, and judge it against one snapshot of the ledger's
   checksums and the destination's names.  The decisions are written to a
   per-run journal folder as Parquet and read back from there: a cached plan
   would be re-evaluated after the ledger append and flip its own verdicts,
   and a local checkpoint would not survive a lost executor.
2. **Move** the accepted files into the destination under the same name,
   never overwriting (``ledgerlane.operators.moves``).
3. **Log**: append one audit row per landing file to the ledger.
4. **Mark** the run complete in the journal.

On start, any run left incomplete in the journal is finished first (moves
then log), so a stop after any step ends in the same state as an
uninterrupted run.  A stop between the log append and the mark may repeat
that run's audit rows; later decisions do not change, as the ledger's
checksum set is the same.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane import fsutil
from ledgerlane.functions.outcomes import ACCEPTED, message_text, state_text
from ledgerlane.functions.times import format_ledger_time
from ledgerlane.operators.classify import SEEN_ALL, classify
from ledgerlane.operators.moves import move_files
from ledgerlane.sources.files import list_directories, regular_files, with_checksum
from ledgerlane.sources.ledger import LEDGER_COLUMNS, CsvLedger, TableLedger

STEPS = ("decide", "move", "log", "complete")


def _join(directory: str, name) -> F.Column:
    return F.concat(F.lit(directory.rstrip("/") + "/"), name)


def _host_path(directory: str, name) -> F.Column:
    """The path as the feed's host writes it: with backslashes below a drive letter."""
    if re.match(r"[A-Za-z]:[\\/]", directory):
        return F.concat(F.lit(directory.replace("/", "\\").rstrip("\\") + "\\"), name)
    return _join(directory, name)


def default_journal(spark: SparkSession, ledger: CsvLedger | TableLedger) -> str:
    """Journal folder of a ledger: inside a CSV ledger (``_journal``, skipped by CSV scans),
    or beside a table ledger's data, where later sessions find it again."""
    if isinstance(ledger, CsvLedger):
        return f"{ledger.path}/_journal"
    if ledger.location:
        return f"{ledger.location.rstrip('/')}_journal"
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_ledgerlane_journal/{ledger.name}"


@dataclass
class IngestRun:
    """One ingest run of a landing directory into a destination, with its journal folder."""

    spark: SparkSession
    source_dir: str
    destination_dir: str
    ledger: CsvLedger | TableLedger
    journal_dir: str
    run_token: str
    source_label: str | None = None
    destination_label: str | None = None
    seen: str = SEEN_ALL
    dedupe_within_run: bool = False

    @property
    def run_dir(self) -> str:
        return f"{self.journal_dir}/{self.run_token}"

    @property
    def decisions_dir(self) -> str:
        return f"{self.run_dir}/decisions"

    def decided(self) -> bool:
        return fsutil.exists(f"{self.decisions_dir}/_SUCCESS")

    def completed(self) -> bool:
        return fsutil.exists(f"{self.run_dir}/_COMPLETE")

    def decide(self) -> DataFrame:
        """Judge the landing files against one snapshot and record the decisions durably."""
        spark = self.spark
        self.ledger.init(spark)
        landing = regular_files(list_directories(spark, [self.source_dir.rstrip("/")]))
        files = with_checksum(landing).select(
            F.lit(0).alias("config_id"), "file_name", "path", "size", "modified", "checksum"
        )
        destination = list_directories(spark, [self.destination_dir.rstrip("/")]).select(
            F.lit(0).alias("config_id"), F.col("file_name").alias("rel_path")
        )
        ledger = self.ledger.read(spark).select(F.lit(0).alias("config_id"), "Cheksum", "State")
        if self.dedupe_within_run:
            files = files.withColumn("run_id", F.lit(0))
        judged = classify(files, ledger, destination, seen=self.seen,
                          dedupe_within_run=self.dedupe_within_run)
        src_label = self.source_label or self.source_dir
        dst_label = self.destination_label or self.destination_dir
        rows = judged.select(
            F.col("file_name").alias("File"),
            _host_path(src_label, F.col("file_name")).alias("Source"),
            _join(dst_label, F.col("file_name")).alias("Destination"),
            state_text(F.col("outcome")).alias("State"),
            F.col("checksum").alias("Cheksum"),
            message_text(F.col("outcome")).alias("Message"),
            F.col("size").cast("string").alias("Size"),
            format_ledger_time(F.col("modified")).alias("LastModifiedDate"),
            "outcome",
            F.col("path").alias("source_path"),
            _join(self.destination_dir, F.col("file_name")).alias("target_path"),
        )
        rows.write.mode("errorifexists").parquet(self.decisions_dir)
        return self.decisions()

    def decisions(self) -> DataFrame:
        return self.spark.read.parquet(self.decisions_dir)

    def move(self, limit: int | None = None) -> int:
        """Move accepted files (all, or the first ``limit`` by name); returns how many were handled."""
        accepted = self.decisions().where(F.col("outcome") == ACCEPTED)
        if limit is not None:
            accepted = accepted.orderBy("File").limit(limit)
        return move_files(accepted).count()

    def log(self) -> None:
        self.ledger.append(self.decisions().select(*LEDGER_COLUMNS))

    def complete(self) -> None:
        fsutil.touch(f"{self.run_dir}/_COMPLETE")

    def finish(self) -> DataFrame:
        """Move, log and mark; the decisions must already be recorded."""
        self.move()
        self.log()
        self.complete()
        return self.decisions()


def recover(spark: SparkSession, ledger: CsvLedger | TableLedger, journal_dir: str,
            source_dir: str, destination_dir: str) -> list[str]:
    """Finish every run the journal shows as decided but not complete; returns their tokens."""
    finished = []
    for token in fsutil.subdirectories(journal_dir):
        if not token.startswith("run-"):
            continue
        run = IngestRun(spark, source_dir, destination_dir, ledger, journal_dir, token)
        if run.decided() and not run.completed():
            run.finish()
            finished.append(token)
    return finished


def new_run_token() -> str:
    """A journal token that sorts in start order."""
    return f"run-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def ingest(
    spark: SparkSession,
    source_dir: str,
    destination_dir: str,
    ledger: CsvLedger | TableLedger,
    journal_dir: str | None = None,
    run_token: str | None = None,
    source_label: str | None = None,
    destination_label: str | None = None,
    seen: str = SEEN_ALL,
    dedupe_within_run: bool = False,
) -> DataFrame:
    """Run one deduplicating ingest and return its audit rows with the outcome code.

    ``source_label``/``destination_label`` are the directory texts written
    into the ledger (default: the directories themselves), for feeds whose
    configured paths differ from the mount the cluster reads.  A missing or
    empty landing directory gives no rows and no error.  Seen checksums are the distinct ones of the ledger's rows as they are now,
    whoever wrote them.
    """
    journal = journal_dir or default_journal(spark, ledger)
    recover(spark, ledger, journal, source_dir, destination_dir)
    run = IngestRun(spark, source_dir, destination_dir, ledger, journal, run_token or new_run_token(),
                    source_label, destination_label, seen, dedupe_within_run)
    if not run.decided():
        run.decide()
    if not run.completed():
        run.finish()
    return run.decisions().select(*LEDGER_COLUMNS, "outcome")
