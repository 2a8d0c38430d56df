"""Streaming ingest: each micro-batch of newly arrived landing files is judged, moved and logged.

State lives under ``state_dir``:

* ``batches/batch_id=N``  the audit rows of micro-batch N, with the bytes of
  the files it accepted (the destination's new files)
* ``known/before=N``  the distinct checksums and names known before
  micro-batch N, written every ``COMPACT_EVERY`` batches, so that a batch reads
  one such table and the few batches since, however long the stream has run

Micro-batch N is judged against the stored ledger and destination and the
batches *before* N only, and skips its write when a committed partition
already exists.  A micro-batch replayed after a crash therefore reaches the
same decisions and writes nothing twice, so a restarted stream neither skips
nor repeats a drop.  Files of one run do not see each other's checksums.  Feeds do
not affect each other, so a micro-batch can take one run of every feed at the cost of
one; a batch holding several runs of a feed orders them as the batch job does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlane import fsutil
from ledgerlane.functions.outcomes import ACCEPTED, message_text, state_text
from ledgerlane.functions.times import format_ledger_time
from ledgerlane.operators.classify import classify
from ledgerlane.operators.moves import move_files
from ledgerlane.operators.replay import first_judgments
from ledgerlane.sources.ledger import CsvLedger, FeedLedgers, TableLedger

AUDIT_COLUMNS = ("drop_id", "run_id", "config_id", "File", "Cheksum", "outcome", "State", "Message", "size")

KNOWN_SCHEMA = "config_id bigint, Cheksum string, rel_path string"

COMPACT_EVERY = 20


class LandingStreamIngest:
    """foreachBatch handler of the streaming ingest.

    With a ``ledger``, every micro-batch's audit rows are appended to it after
    its files have moved.  ``FeedLedgers`` take each row into the ledger of its
    feed, and once only.  With the ledger of a single feed, a stop between the append and its
    mark may repeat rows; later decisions do not change.
    """

    def __init__(self, state_dir: str, stored_ledger: DataFrame, stored_destination: DataFrame,
                 ledger: CsvLedger | TableLedger | FeedLedgers | None = None, compact_every: int = COMPACT_EVERY):
        self.state_dir = state_dir.rstrip("/")
        self.stored_ledger = stored_ledger.select("config_id", "Cheksum")
        self.stored_destination = stored_destination.select("config_id", "rel_path")
        self.ledger = ledger
        self.compact_every = compact_every
        self._batch_schema = None

    @property
    def batches_dir(self) -> str:
        return f"{self.state_dir}/batches"

    def _part(self, batch_id: int) -> str:
        return f"{self.batches_dir}/batch_id={batch_id}"

    def _since(self, spark: SparkSession, begin: int, batch_id: int) -> DataFrame | None:
        """Checksums and accepted names of the micro-batches from ``begin`` up to ``batch_id``, not included."""
        parts = [p for p in map(self._part, range(begin, batch_id)) if fsutil.exists(f"{p}/_SUCCESS")]
        if not parts:
            return None
        name = F.when(F.col("outcome") == ACCEPTED, F.col("File"))
        return self._rows(spark, *parts).select("config_id", "Cheksum", name.alias("rel_path"))

    def _rows(self, spark: SparkSession, *parts: str) -> DataFrame:
        """The audit rows in ``parts``; their schema is looked up once, not for every micro-batch."""
        if self._batch_schema is None:
            self._batch_schema = spark.read.parquet(parts[0]).schema
        return spark.read.schema(self._batch_schema).parquet(*parts)

    def _known(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """(config_id, Cheksum, rel_path): what is logged and taken before micro-batch ``batch_id``."""
        root = f"{self.state_dir}/known"
        written = [int(d.removeprefix("before=")) for d in fsutil.subdirectories(root) if fsutil.exists(f"{root}/{d}/_SUCCESS")]
        begin = max((n for n in written if n <= batch_id), default=None)
        if begin is None:
            known, begin = self.stored_ledger.unionByName(self.stored_destination, allowMissingColumns=True), 0
            compact = True
        else:
            known = spark.read.schema(KNOWN_SCHEMA).parquet(f"{root}/before={begin}")
            compact = batch_id - begin >= self.compact_every
        since = self._since(spark, begin, batch_id)
        if since is not None:
            known = known.unionByName(since)
        if compact:
            known.distinct().write.mode("overwrite").parquet(f"{root}/before={batch_id}")
            known = spark.read.schema(KNOWN_SCHEMA).parquet(f"{root}/before={batch_id}")
        return known

    def _settle(self, spark: SparkSession, part: str, batch_id: int, moves: bool) -> None:
        """Move the accepted files of a committed micro-batch and append its audit rows to the ledger.

        One job does both: the rows of accepted files come out of the moves, and the ledger
        takes a job's rows only when all of it is done.
        """
        if fsutil.exists(f"{part}/_LOGGED") or (self.ledger is None and not moves):
            return
        rows = self._rows(spark, part)
        for column in ("source_path", "target_path", "modified"):
            if column not in rows.columns:
                rows = rows.withColumn(column, F.lit(None).cast("timestamp" if column == "modified" else "string"))
        logged = rows.select(
            "config_id", "File", "source_path", "target_path", "State", "Cheksum",
            "Message", F.col("size").cast("string").alias("Size"), format_ledger_time(F.col("modified")).alias("LastModifiedDate"), "outcome",
        )
        if moves:
            accepted = F.col("outcome") == ACCEPTED
            others = [c for c in logged.columns if c not in ("source_path", "target_path")]
            moved = move_files(logged.where(accepted), keep=others)
            if self.ledger is None:
                moved.count()
                return
            logged = logged.where(~accepted).unionByName(moved.drop("move_result"))
        logged = logged.withColumnsRenamed({"source_path": "Source", "target_path": "Destination"}).drop("outcome")
        if isinstance(self.ledger, FeedLedgers):
            self.ledger.append(logged, f"batch {batch_id} of {self.state_dir}")
        else:
            self.ledger.init(spark)
            self.ledger.append(logged.drop("config_id"))
        fsutil.touch(f"{part}/_LOGGED")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = self._part(batch_id)
        if not fsutil.exists(f"{part}/_SUCCESS"):
            known = self._known(spark, batch_id)
            ledger = known.where("Cheksum is not null").select("config_id", "Cheksum")
            destination = known.where("rel_path is not null").select("config_id", "rel_path")
            places = [c for c in ("source_path", "target_path", "modified") if c in batch.columns]
            files = batch.select("drop_id", "run_id", "config_id", "file_name", "checksum", "size")
            if batch.groupBy("config_id").agg(F.min("run_id").alias("a"), F.max("run_id").alias("b")).where("a < b").isEmpty():
                # at most one run of each feed: every file is judged against the same snapshot
                judged = classify(batch.select(*files.columns, *places), ledger, destination)
            else:
                judged = first_judgments(files, batch_run_order(batch), ledger, destination)
                judged = judged.join(batch.select("drop_id", *places), "drop_id")
            extra = [c for c in ("content", *places) if c in batch.columns]
            if "content" in extra:
                judged = judged.join(batch.select("drop_id", "content"), "drop_id")
            accepted = F.col("outcome") == ACCEPTED
            rows = judged.select(
                "drop_id", "run_id", "config_id",
                F.col("file_name").alias("File"), F.col("checksum").alias("Cheksum"), "outcome",
                state_text(F.col("outcome")).alias("State"), message_text(F.col("outcome")).alias("Message"),
                "size",
                # only accepted files' bytes are kept: they are the destination's new files
                *[F.when(accepted, F.col(c)).alias(c) if c == "content" else F.col(c) for c in extra],
            )
            rows.write.mode("overwrite").parquet(part)
        self._settle(spark, part, batch_id, moves="source_path" in batch.columns)


def batch_run_order(batch: DataFrame) -> DataFrame:
    """Run order inside one micro-batch (bounded by the trigger's file limit)."""
    from pyspark.sql import Window

    runs = batch.select("run_id", "config_id", "started_at").distinct()
    order = Window.partitionBy("config_id").orderBy("started_at", "run_id")
    seq = runs.withColumn("run_seq", F.row_number().over(order).cast("bigint"))
    return seq.withColumn("last_seq", F.max("run_seq").over(Window.partitionBy("config_id")))


def start_landing_ingest(arrivals: DataFrame, handler: LandingStreamIngest, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the streaming ingest over a streaming DataFrame of arrived landing files.

    ``arrivals`` needs drop_id, run_id, config_id, started_at, file_name,
    checksum, size (and content, source_path/target_path to convert or move).
    """
    writer = arrivals.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def audit_rows(spark: SparkSession, *handlers: LandingStreamIngest) -> DataFrame:
    """Every audit row that the streaming ingests have committed."""
    parts = [spark.read.parquet(h.batches_dir).select(*AUDIT_COLUMNS) for h in handlers]
    return reduce(DataFrame.unionByName, parts)


def start_outcome_counts(spark: SparkSession, handler: LandingStreamIngest, counts_dir: str,
                         checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running count of decisions per (feed, outcome) over the stream of committed audit rows.

    The aggregation state lives in the query's checkpoint, so a restart
    neither loses nor double counts a row; each trigger replaces the
    snapshot table in ``counts_dir``.  Each partition of the state is read and written by every
    trigger, and the counts are few, so a new checkpoint gets no more partitions than there are cores.
    """
    schema = spark.read.parquet(handler.batches_dir).schema
    rows = spark.readStream.schema(schema).parquet(handler.batches_dir)
    counts = rows.groupBy("config_id", "outcome").agg(F.count(F.lit(1)).alias("n_files"))

    def snapshot(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(counts_dir)

    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        return writer.start()  # the query keeps the settings that hold now
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
