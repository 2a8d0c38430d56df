"""Streaming conversion: records of each accepted file are appended as it reaches the destination.

The stream reads the streaming ingest's accepted-file partitions as they are
committed, parses them under the feed's schema and appends Parquet
partitions through the file sink, whose metadata log makes the output
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlane.sources.records import output_columns, parse_records
from ledgerlane.streaming.landing import LandingStreamIngest


def start_accepted_conversion(spark: SparkSession, handler: LandingStreamIngest, feed_schemas: DataFrame,
                              output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Convert every file the streaming ingest accepts, appending (config_id, fileName) partitions."""
    schema = spark.read.parquet(handler.batches_dir).schema
    rows = spark.readStream.schema(schema).parquet(handler.batches_dir)
    accepted = rows.where(rows["outcome"] == "ACCEPTED")
    files = accepted.select("config_id", "drop_id", "content", accepted["File"].alias("file_name"))
    files = files.where(~(files.file_name.startswith("_") | files.file_name.startswith(".")))
    records = parse_records(files.join(feed_schemas, "config_id")).select("config_id", *output_columns())
    writer = (
        records.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("config_id", "fileName")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def converted_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows committed by the streaming conversion (read through the sink's metadata log)."""
    from ledgerlane.plans.convert import read_back_schema

    schema = read_back_schema(with_feed=True)
    return spark.read.schema(schema).parquet(output_dir).select("config_id", *output_columns())
