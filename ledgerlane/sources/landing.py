"""Landing and destination files as fingerprinted DataFrames.

The stored tables hold each entry with its bytes.  A directory listing of a
landing directory shows its top-level regular files only: directories and
files inside subdirectories are not files of the run.  Hidden names, empty
files, notes and ``.gz`` files are all listed; checksums are taken on the
stored bytes as they are.

The bytes are reduced to ``checksum`` and ``size`` in the same projection that
reads them, so no later shuffle ever carries file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.functions.names import is_top_level


def content_bytes(content: Column) -> Column:
    """Stored bytes of a file, an empty file when none are stored."""
    return F.coalesce(content, F.lit(bytearray()))


def checksum_of(content: Column) -> Column:
    """Lower-case hex MD5 of all the bytes."""
    return F.md5(content_bytes(content))


def drops_with_feed(drops: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach the feed (``config_id``) and run start to each landing drop."""
    return drops.join(runs.select("run_id", "config_id", "started_at"), "run_id", "inner")


def top_level_file_drops(drops: DataFrame) -> DataFrame:
    """Drops that a listing of the landing directory shows as regular files."""
    return drops.where(~F.col("is_dir") & is_top_level(F.col("rel_path")))


def landing_files(drops: DataFrame, runs: DataFrame, keep_content: bool = False) -> DataFrame:
    """Fingerprinted landing files of every run.

    Columns: drop_id, run_id, config_id, started_at, file_name, checksum, size,
    modified (and ``content`` when ``keep_content``).
    """
    files = top_level_file_drops(drops)
    cols = [
        "drop_id",
        "run_id",
        F.col("rel_path").alias("file_name"),
        checksum_of(F.col("content")).alias("checksum"),
        F.octet_length(content_bytes(F.col("content"))).cast("bigint").alias("size"),
        "modified",
    ]
    if keep_content:
        cols.append(content_bytes(F.col("content")).alias("content"))
    return drops_with_feed(files.select(*cols), runs)


def destination_manifest(entries: DataFrame) -> DataFrame:
    """Every destination entry, directories included, with checksum and size for files."""
    is_file = ~F.col("is_dir")
    return entries.select(
        "entry_id",
        "config_id",
        "rel_path",
        "is_dir",
        F.when(is_file, checksum_of(F.col("content"))).alias("checksum"),
        F.when(is_file, F.octet_length(content_bytes(F.col("content")))).cast("bigint").alias("size"),
        "modified",
    )


def feed_files(drops: DataFrame, runs: DataFrame, entries: DataFrame) -> DataFrame:
    """A feed's known files: destination files plus top-level landing files.

    Columns: config_id, name, checksum, size, origin ('destination' or
    'landing'), drop_id (null for destination files).
    """
    dest = destination_manifest(entries).where(~F.col("is_dir")).select(
        "config_id",
        F.col("rel_path").alias("name"),
        "checksum",
        "size",
        F.lit("destination").alias("origin"),
        F.lit(None).cast("bigint").alias("drop_id"),
    )
    land = landing_files(drops, runs).select(
        "config_id",
        F.col("file_name").alias("name"),
        "checksum",
        "size",
        F.lit("landing").alias("origin"),
        "drop_id",
    )
    return dest.unionByName(land)
