"""Exact copies against a plain grouping of normalised texts."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerlane.llm import naming


def plainly(rows):
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, t in texts:
        groups.setdefault(t, []).append(i)
    return sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts)


def found(frame, **options):
    got = naming.find_copies(frame, **options).collect()
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got)


def test_blocks_of_any_size(spark):
    texts = ["", None, " ", "a", "a b", "a  b", "a\n\tb", "abcdefgh", "abcdefgx", "xbcdefgh", "abcd", "abcdefghi", "ab" * 9, "ab" * 10,
             "abcdefgh", "ab" * 9, "é" * 9, "é" * 9, "abcd" * 8, "abcd" * 8, "abcd" * 7 + "abcx"]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (2, 5, 1000):
        assert found(frame, block_chars=size) == plainly(rows)


def test_collisions_are_resolved(spark):
    def weak(block, seed):  # all blocks collide at first, then none
        good = F.xxhash64(block) if seed > 1 else F.lit(7).cast("long")
        return [good.alias("h1"), F.lit(0).cast("long").alias("h2")]

    blocks = spark.createDataFrame([(1, 1, 0, "a"), (2, 1, 0, "b"), (3, 1, 0, "a")], "row int, count int, place int, block string")
    assert {r.row: r.name for r in naming._name_blocks(blocks, hashes=weak).collect()} == {1: 1, 2: 2, 3: 1}


def test_odd_rows_and_dropping(spark):
    rows = [(None, "x", 1), (1, "x", 2), (2, "y", 3), (2, "y", 4), (2, "z", 5), (3, "z", 6), (4, None, 7), (5, "", 8)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row int")
    got = sorted((r.doc_id or 0, r.text or "") for r in naming.drop_copies(frame).collect())
    assert got == [(0, "x"), (2, "y"), (2, "z"), (4, "")]
    assert naming.drop_copies(frame).columns == frame.columns
    assert naming.find_copies(frame.limit(0)).count() == 0


def test_job(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in naming.exact_copies(spark, small_dir).collect())
    assert got == plainly(rows)
