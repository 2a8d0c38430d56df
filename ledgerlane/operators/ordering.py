"""Order-dependent helpers that never put a whole group in one task.

A window partitioned by a hot key (one feed, one file name) sorts the whole
group in one task.  These helpers instead range-partition the data on the full
ordering key, which splits any hot group across tasks, and stitch the pieces
with small, bounded side tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlane.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def with_sequence_index(
    df: DataFrame,
    order_cols: Sequence[str],
    index_col: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a dense 0-based index following the total order of ``order_cols``.

    The rows are range-partitioned and sorted, each row's position inside its
    partition is read from ``monotonically_increasing_id``, and the partition
    sizes are turned into offsets.  The offset table has one row per partition,
    so broadcasting it is bounded by the partition count, not by the data.
    ``order_cols`` must order the rows totally.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.withColumn("_pid", part)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_off") + local)
        .drop("_pid", "_off", "_mid")
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Attach the previous row of the same group (a skew-safe ``lag``).

    Rows are numbered in (group, order) order; a row's predecessor is the row
    numbered one less, kept when it belongs to the same group.  The join is on
    a unique number, so no key is hot.
    """
    seq = with_sequence_index(df, [*group_cols, *order_cols], "_seq")
    prev = seq.select(
        (F.col("_seq") + 1).alias("_seq"),
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )
    joined = seq.join(prev, "_seq", "left")
    same = F.lit(True)
    for c in group_cols:
        same = same & F.col(f"_g_{c}").eqNullSafe(F.col(c))
    for c in carry:
        joined = joined.withColumn(f"{prefix}{c}", F.when(same, F.col(f"{prefix}{c}")))
    return joined.drop("_seq", *[f"_g_{c}" for c in group_cols])


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Two phases: each group is first cut to its top ``k`` inside ``salt_buckets``
    hash buckets, so a hot group is spread over many tasks, then the survivors
    (at most ``k * salt_buckets`` per group) are ranked once more.  ``order``
    must be total up to identical rows.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pre = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(local))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
