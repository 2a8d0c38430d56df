"""A stored index of every checksum a feed has seen, extended after each run.

Looking a checksum up needs no scan of the ledger, which holds a row for every file of
every run.  A merge adds one row for each checksum of the new runs and a mark for each
of these runs; marked runs are passed over, so merging a run twice changes nothing.
Reading adds up the rows of each key, in whatever order the runs were merged, and
``compact`` keeps that sum in place of the single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from ledgerlane.functions.outcomes import ACCEPTED
from ledgerlane.sources.ledger import typed_ledger
from ledgerlane.sources.stored import StoredTable

INDEX_COLUMNS = ("config_id", "checksum", "in_initial_ledger", "first_run_id", "last_run_id", "n_judged", "ever_accepted")

# A row without a checksum marks its first run as merged.
_ROWS = StructType([
    StructField("config_id", LongType()), StructField("checksum", StringType()),
    StructField("in_initial_ledger", BooleanType()),
    *[StructField(c, LongType()) for c in ("first_run_id", "last_run_id", "n_judged")],
    StructField("ever_accepted", BooleanType()),
    *[StructField(c, LongType()) for c in ("first_seq", "last_seq")],
])


class ChecksumIndex:
    """The index stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _ROWS)

    def add_ledger(self, ledger: DataFrame) -> None:
        """Add the checksums of ledgers written before the first merged run, once."""
        accepted = F.coalesce(F.col("outcome") == ACCEPTED, F.lit(False))
        rows = typed_ledger(ledger).groupBy("config_id", F.col("Cheksum").alias("checksum")).agg(F.bool_or(accepted).alias("ever_accepted"))
        missing = [F.lit(None).cast("long").alias(c) for c in ("first_run_id", "last_run_id", "first_seq", "last_seq")]
        self.table.append(rows.select("*", F.lit(True).alias("in_initial_ledger"), F.lit(0).alias("n_judged"), *missing), "ledger")

    def merge(self, judged: DataFrame) -> None:
        """Merge the audit rows (config_id, run_id, run_seq, Cheksum, outcome) of one or more runs.

        ``run_seq`` says in which order a feed's runs took place.
        """
        merged = self.table.read().where("checksum IS NULL").select("config_id", F.col("first_run_id").alias("run_id"))
        new = judged.join(merged, ["config_id", "run_id"], "left_anti")
        rows = new.groupBy("config_id", F.col("Cheksum").alias("checksum")).agg(
            F.min_by("run_id", "run_seq").alias("first_run_id"), F.max_by("run_id", "run_seq").alias("last_run_id"),
            F.count(F.lit(1)).alias("n_judged"), F.bool_or(F.col("outcome") == ACCEPTED).alias("ever_accepted"),
            F.min("run_seq").alias("first_seq"), F.max("run_seq").alias("last_seq"),
        ).withColumn("in_initial_ledger", F.lit(False))
        marks = new.select("config_id", F.col("run_id").alias("first_run_id")).distinct()
        self.table.append(rows.unionByName(marks, allowMissingColumns=True))

    def _sums(self) -> DataFrame:
        rows = self.table.read().where("checksum IS NOT NULL")
        return rows.groupBy("config_id", "checksum").agg(
            F.bool_or("in_initial_ledger").alias("in_initial_ledger"),
            F.min_by("first_run_id", "first_seq").alias("first_run_id"), F.max_by("last_run_id", "last_seq").alias("last_run_id"),
            F.sum("n_judged").alias("n_judged"), F.bool_or("ever_accepted").alias("ever_accepted"),
            F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
        )

    def read(self) -> DataFrame:
        """One row for each (config_id, checksum)."""
        return self._sums().select(*INDEX_COLUMNS)

    def compact(self) -> None:
        """One stored row for each key, and the marks of the merged runs."""
        self.table.replace(self._sums().unionByName(self.table.read().where("checksum IS NULL").distinct()))
