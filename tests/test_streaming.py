"""The streaming ingest survives stops and restarts and equals the batch decisions."""

from __future__ import annotations

import os
import shutil
import tempfile
from ledgerlane.plans.ingest import ingest
from ledgerlane.sources.landing import landing_files
from ledgerlane.sources.tables import Tables
from ledgerlane.streaming.landing import (
    LandingStreamIngest,
    start_landing_ingest,
    start_outcome_counts,
)


def write_arrivals(spark, data_dir, root):
    """One Parquet file per run, in run order, each older than the next."""
    t = Tables(spark, data_dir)
    files = landing_files(t.landing_drops, t.ingest_runs, keep_content=True).toPandas()
    for col in ("started_at", "modified"):
        files[col] = files[col].dt.tz_localize("UTC")
    runs = t.ingest_runs.orderBy("started_at", "run_id").toPandas()
    paths = []
    for i, run_id in enumerate(runs.run_id):
        part = files[files.run_id == run_id]
        path = os.path.join(root, f"run-{i:05d}.parquet")
        part.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def run_until_done(spark, handler, arrivals, checkpoint, schema):
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(arrivals)
    start_landing_ingest(stream, handler, checkpoint).awaitTermination()


def test_counts_keep_no_more_state_than_there_are_cores(spark):
    area = tempfile.mkdtemp(prefix="ledgerlane-counts-")
    nothing = spark.createDataFrame([], "config_id long, Cheksum string, rel_path string")
    handler = LandingStreamIngest(os.path.join(area, "state"), nothing, nothing)
    rows = spark.createDataFrame([(1, "ACCEPTED"), (1, "ACCEPTED"), (2, "NAME_EXISTS")], "config_id long, outcome string")
    rows.write.parquet(f"{handler.batches_dir}/batch_id=0")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 20)
    try:
        start_outcome_counts(spark, handler, os.path.join(area, "counts"), os.path.join(area, "checkpoint")).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, spark.read.parquet(os.path.join(area, "counts")).collect())) == [(1, "ACCEPTED", 2), (2, "NAME_EXISTS", 1)]
    partitions = [d for d in os.listdir(os.path.join(area, "checkpoint", "state", "0")) if d.isdigit()]
    assert 0 < len(partitions) <= spark.sparkContext.defaultParallelism
