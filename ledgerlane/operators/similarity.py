"""Comparisons between files: shared records, version diffs, near-duplicates, lineage.

* Record multisets are reduced to (file, record value, count) first, so a
  record repeated inside a file is one row; pairs are then found by joining
  on the record value (null equal to null, NaN to NaN), and each pair's overlap is summed.
  Two versions of a file are compared by adding up one's counts and taking off the other's.
* Near-duplicate files are found by MinHash bands within each feed: only sets
  of lines that agree on every min-hash of some band become candidates, and
  their Jaccard similarity is then computed exactly on the hashed lines.
* Lineage families are connected components of the bipartite graph of names
  and checksums (``ledgerlane.operators.components``): every file is linked to
  the first one of its name and the first one of its content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.operators.components import connected_components
from ledgerlane.session import materialize
from ledgerlane.sources.records import RECORD_COLUMNS

VALUE_COLUMNS = [c for c in RECORD_COLUMNS if c != "_c0"]

# A pair of similarity 0.85 is missed once in 2 million, 0.75 once in 2,000; one of 0.1 is compared once in 500 times.
BANDS, BAND_ROWS = 20, 4


def record_value_counts(records: DataFrame, key_cols: list[str]) -> DataFrame:
    """(key columns, record value columns, n): each distinct record value per file with its count."""
    return records.groupBy(*key_cols, *VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def shared_records(records: DataFrame) -> DataFrame:
    """Per pair of files of one feed: size of the multiset intersection of their records.

    ``records`` needs config_id, drop_id, content_key (equal keys parse to
    equal records) and the record columns.  Overlaps are computed once per
    pair of distinct contents, so a file resent many times does not multiply
    the work; identical contents share all their records.  The pairs are
    then expanded to the files carrying each content.
    """
    per_file = materialize(record_value_counts(records, ["config_id", "content_key", "drop_id"]))
    sent = per_file.select("config_id", "content_key", "drop_id").distinct()
    # A content goes by the first file that carries it: a number is cheaper to count by than its key.
    first = sent.groupBy("config_id", "content_key").agg(F.min("drop_id").alias("key"))
    files = materialize(sent.join(first, ["config_id", "content_key"]).select("config_id", "key", "drop_id"))
    counts = per_file.withColumnRenamed("drop_id", "key").join(files.select("config_id", "key").distinct(), ["config_id", "key"], "left_semi")
    # Within a struct null equals null and NaN equals NaN.  The hash comes first, so that sorting seldom looks at the values.
    hashed = counts.select("config_id", F.xxhash64(*VALUE_COLUMNS).alias("hash"), F.struct(*VALUE_COLUMNS).alias("record"), "key", "n")
    a, b = (hashed.withColumnsRenamed({"key": f"key_{x}", "n": f"n_{x}"}) for x in "ab")
    by_content = a.join(b, ["config_id", "hash", "record"]).where("key_a < key_b").groupBy("config_id", "key_a", "key_b").agg(
        F.sum(F.least("n_a", "n_b")).cast("bigint").alias("n_shared")
    )
    totals = counts.groupBy("config_id", F.col("key").alias("key_a")).agg(F.sum("n").cast("bigint").alias("n_shared"))
    fa, fb = (files.select("config_id", F.col("key").alias(f"key_{x}"), F.col("drop_id").alias(d)) for x, d in (("a", "d1"), ("b", "d2")))
    across = by_content.join(fa, ["config_id", "key_a"]).join(fb, ["config_id", "key_b"])
    same = (
        fa.join(fb.withColumnRenamed("key_b", "key_a"), ["config_id", "key_a"])
        .where(F.col("d1") < F.col("d2"))
        .join(totals, ["config_id", "key_a"])
    )
    pairs = across.select("config_id", "d1", "d2", "n_shared").unionByName(
        same.select("config_id", "d1", "d2", "n_shared")
    )
    return pairs.select(
        "config_id",
        F.least("d1", "d2").alias("drop_a"),
        F.greatest("d1", "d2").alias("drop_b"),
        "n_shared",
    )


def version_diff(counts: DataFrame, versions: DataFrame) -> DataFrame:
    """Records added and removed by each new version of a file, as multisets.

    ``versions``: drop_id, prev_drop_id (only pairs to compare).  ``counts``:
    ``record_value_counts(records, ["drop_id"])``.
    """
    keys = ["drop_id", "prev_drop_id"]
    pairs = versions.select(*keys)
    new = counts.join(pairs, "drop_id").select(*keys, *VALUE_COLUMNS, F.col("n").alias("change"))
    old = counts.withColumnRenamed("drop_id", "prev_drop_id").join(pairs, "prev_drop_id").select(*keys, *VALUE_COLUMNS, (-F.col("n")).alias("change"))
    changes = new.unionByName(old).groupBy(*keys, *VALUE_COLUMNS).agg(F.sum("change").alias("change"))
    sums = changes.groupBy(*keys).agg(
        F.sum(F.greatest("change", F.lit(0))).cast("bigint").alias("n_added"),
        F.sum(F.greatest(-F.col("change"), F.lit(0))).cast("bigint").alias("n_removed"),
    )
    return versions.select(*keys).join(sums, keys, "left").select(
        *keys,
        F.coalesce(F.col("n_added"), F.lit(0)).cast("bigint").alias("n_added"),
        F.coalesce(F.col("n_removed"), F.lit(0)).cast("bigint").alias("n_removed"),
    )


def near_duplicate_candidates(sets: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """(config_id, key_a, key_b): pairs of one feed's sets that agree on all min-hashes of some band.

    ``sets``: config_id, key, hashes (array of distinct longs).  Two sets of
    Jaccard similarity s agree on a band with probability s ** ``rows``.
    """
    def smallest_hash(seed: int) -> Column:
        return F.array_min(F.transform("hashes", lambda h: F.xxhash64(h, F.lit(seed))))

    smallest = [smallest_hash(seed) for seed in range(bands * rows)]
    signed = sets.where(F.size("hashes") > 0).select("config_id", "key", F.array(*smallest).alias("_m"))
    keys = F.array(*[F.xxhash64(*[F.col("_m")[b * rows + r] for r in range(rows)]) for b in range(bands)])
    filed = materialize(signed.select("config_id", "key", F.posexplode(keys).alias("band", "bucket")))
    a, b = filed.withColumnRenamed("key", "key_a"), filed.withColumnRenamed("key", "key_b")
    return a.join(b, ["config_id", "band", "bucket"]).where("key_a < key_b").select("config_id", "key_a", "key_b").distinct()


def near_duplicates(line_sets: DataFrame, min_similarity: float = 0.75) -> DataFrame:
    """Pairs of files of one feed whose line sets have Jaccard similarity >= ``min_similarity``.

    ``line_sets``: config_id, drop_id, checksum, lines (array of distinct
    strings).  Files with the same lines are one set, however often they were
    sent; sets are compared once and the pairs then expanded to their files.
    The similarity is exact on 64-bit hashes of the lines.  Files without
    lines match nothing.
    """
    hashes = F.array_sort(F.transform("lines", lambda line: F.xxhash64(line)))
    files = materialize(
        line_sets.select("config_id", "drop_id", "checksum", hashes.alias("hashes"))
        .withColumn("key", F.xxhash64("hashes"))
    )
    sets = materialize(files.groupBy("config_id", "key").agg(F.first("hashes").alias("hashes")))
    a, b = (sets.select("config_id", F.col("key").alias(f"key_{x}"), F.col("hashes").alias(f"_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("_a", "_b"))
    alike = (
        near_duplicate_candidates(sets).join(a, ["config_id", "key_a"]).join(b, ["config_id", "key_b"])
        .select("config_id", "key_a", "key_b", (shared / (F.size("_a") + F.size("_b") - shared)).alias("est_similarity"))
        .where(F.col("est_similarity") >= min_similarity)
    )
    equal = sets.where(F.size("hashes") > 0).select(
        "config_id", F.col("key").alias("key_a"), F.col("key").alias("key_b"), F.lit(1.0).alias("est_similarity")
    )
    # Contents are paired before files, so a file sent many times is never compared with itself.
    sent = [
        files.select("config_id", F.col("key").alias(f"key_{x}"), F.col("checksum").alias(f"_c{x}"), F.col("drop_id").alias(f"_d{x}"))
        for x in "ab"
    ]
    contents = [f.drop(f"_d{x}").distinct() for f, x in zip(sent, "ab")]
    pairs = alike.unionByName(equal).join(contents[0], ["config_id", "key_a"]).join(contents[1], ["config_id", "key_b"])
    pairs = pairs.where(F.when(F.col("key_a") == F.col("key_b"), F.col("_ca") < F.col("_cb")).otherwise(F.col("_ca") != F.col("_cb")))
    return pairs.join(sent[0], ["config_id", "key_a", "_ca"]).join(sent[1], ["config_id", "key_b", "_cb"]).select(
        "config_id", F.least("_da", "_db").alias("drop_a"), F.greatest("_da", "_db").alias("drop_b"), "est_similarity"
    )


def lineage_families(nodes: DataFrame) -> DataFrame:
    """Connected components of (config_id, name, checksum) nodes linked by a shared name or checksum.

    Each node ends labelled with the smallest node (by name, then checksum)
    of its family.  Returns config_id, name, checksum, family_name,
    family_checksum, family_size.
    """
    node = F.struct("config_id", "name", "checksum")
    cur = materialize(nodes.select("config_id", "name", "checksum").distinct().withColumn("node", node))
    edges = None
    for shared in ("name", "checksum"):
        first = cur.groupBy("config_id", shared).agg(F.min("node").alias("first"))
        own = cur.join(first, ["config_id", shared]).select("node", "first")
        edges = own if edges is None else edges.unionByName(own)
    labelled = cur.join(connected_components(edges), "node", "left").withColumn("label", F.coalesce("component", "node"))
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("family_size"))
    return labelled.join(sizes, "label").select(
        "config_id", "name", "checksum",
        F.col("label.name").alias("family_name"), F.col("label.checksum").alias("family_checksum"),
        "family_size",
    )
