"""The audit ledger: its columns, its typed reading, and its storage backends.

A ledger holds one row per file per run, eight text columns, no key.  It is
append-only: rejected files are logged again on every run, so identical rows
repeat.  ``Cheksum`` keeps the spelling under which it has always been stored.

Backends:

* ``CsvLedger(path)``   a directory of ``;``-separated CSV parts with a header
* ``TableLedger(name)`` a catalog table of eight string columns, filled by position
* ``FeedLedgers(path)`` the ledgers of many feeds in one stored table
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlane.functions.outcomes import outcome_from_texts
from ledgerlane.functions.times import parse_ledger_time
from ledgerlane.functions.values import digits_only, normalise_message
from ledgerlane.sources.stored import StoredTable

LEDGER_COLUMNS = (
    "File",
    "Source",
    "Destination",
    "State",
    "Cheksum",
    "Message",
    "Size",
    "LastModifiedDate",
)
LEDGER_SCHEMA = StructType([StructField(c, StringType(), True) for c in LEDGER_COLUMNS])


def typed_ledger(ledger: DataFrame) -> DataFrame:
    """Typed, normalised ledger rows with an outcome code; junk stays visible.

    Message: null or white space becomes ''.  size_bytes: Size when only
    digits.  modified_at: LastModifiedDate when it is a real
    ``dd/MM/yyyy HH:mm:ss`` time (UTC).  outcome: null when State and Message
    are not one of the four known pairs.  Extra columns (``config_id``) pass.
    """
    message = normalise_message(F.col("Message"))
    extra = [c for c in ledger.columns if c not in LEDGER_COLUMNS]
    return ledger.select(
        *extra,
        "File",
        "Cheksum",
        "State",
        message.alias("Message"),
        F.when(digits_only(F.col("Size")), F.col("Size").try_cast("bigint")).alias("size_bytes"),
        parse_ledger_time(F.col("LastModifiedDate")).alias("modified_at"),
        outcome_from_texts(F.col("State"), message).alias("outcome"),
    )


class CsvLedger:
    """Ledger kept as a directory of ``;``-separated CSV files with a header.

    Spark cannot append to a single file, so the ledger is a directory; an
    older single-file ledger is adopted by placing it inside.  Rows of six
    fields read back with null Size and LastModifiedDate.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _reader(self, spark: SparkSession):
        return spark.read.schema(LEDGER_SCHEMA).options(sep=";", header=True, mode="PERMISSIVE")

    def init(self, spark: SparkSession) -> None:
        """Write the header when the ledger does not exist yet; otherwise leave it alone."""
        empty = spark.createDataFrame([], LEDGER_SCHEMA)
        empty.coalesce(1).write.mode("ignore").options(sep=";", header=True).csv(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark).csv(self.path).select(
            *[c for c in LEDGER_COLUMNS if c != "Message"],
            normalise_message(F.col("Message")).alias("Message"),
        ).select(*LEDGER_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        """Append audit rows as new CSV parts (one commit per call)."""
        rows.select(*LEDGER_COLUMNS).write.mode("append").options(
            sep=";", header=True, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(self.path)

    def describe(self) -> str:
        return f"csv:{self.path}"


class TableLedger:
    """Ledger kept as a catalog table of eight string columns, filled by position."""

    def __init__(self, name: str = "TRACETABLE", location: str | None = None):
        self.name = name
        self.location = location

    def init(self, spark: SparkSession) -> None:
        cols = ", ".join(f"`{c}` STRING" for c in LEDGER_COLUMNS)
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING parquet{where}")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name).select(*LEDGER_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        """Insert rows by position, as the table's column names may differ."""
        rows.select(*LEDGER_COLUMNS).write.insertInto(self.name)

    def preview(self, spark: SparkSession, n: int = 20) -> DataFrame:
        """The first ``n`` rows sorted by all eight columns (nulls first)."""
        order = [F.col(c).asc_nulls_first() for c in LEDGER_COLUMNS]
        return self.read(spark).orderBy(*order).limit(n)

    def describe(self) -> str:
        return f"table:{self.name}"


FEED_LEDGER_SCHEMA = StructType([StructField("config_id", LongType()), *LEDGER_SCHEMA.fields])


class FeedLedgers(StoredTable):
    """The ledgers of many feeds in one stored table, so that one job can extend them all.

    ``of`` gives the ledger of one feed, for jobs that ingest a single feed.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, FEED_LEDGER_SCHEMA)

    def of(self, config_id: int) -> FeedLedger:
        return FeedLedger(self, config_id)

    def compact(self) -> None:
        """Drop exact repeats in one commit.  The checksums stay the same, and so do all later decisions."""
        self.replace(self.read().distinct())


class FeedLedger:
    """One feed's part of ``FeedLedgers``."""

    def __init__(self, ledgers: FeedLedgers, config_id: int):
        self.ledgers, self.config_id = ledgers, config_id
        self.name = f"feed-{config_id}"
        self.location = f"{ledgers.path}/{self.name}"

    def init(self, spark: SparkSession) -> None:
        """Nothing to prepare: a table without rows can be read."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self.ledgers.read().where(F.col("config_id") == self.config_id).select(*LEDGER_COLUMNS)

    def append(self, rows: DataFrame) -> None:
        self.ledgers.append(rows.withColumn("config_id", F.lit(self.config_id).cast("long")))

    def describe(self) -> str:
        return f"stored:{self.location}"
