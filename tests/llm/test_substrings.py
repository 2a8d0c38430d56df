"""Removal of repeated passages against a plain reading of every window."""

import hashlib
import random
import re

import numpy as np

from ledgerlane.llm import substrings

SPACE = r"[^\x20\x09-\x0D]+"


def plainly(rows, length):
    """The kept words of each row, from all windows of all documents."""
    holders = {}
    split = [(i, re.findall(SPACE, text or "")) for i, text in rows]
    for i, words in split:
        for k in range(len(words) - length + 1):
            key = tuple(words[k : k + length])
            holders[key] = min(holders.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - length + 1):
            if holders[tuple(words[k : k + length])] < i:
                gone.update(range(k, k + length))
        out.append((i, len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    return out


def corpus():
    rng = random.Random(3)
    passages = [[rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(40)] for _ in range(4)]
    rows = []
    for i in range(120):
        words = [f"w{i}x{k}" for k in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(passages)
            begin = rng.randint(0, 30)
            at = rng.randint(0, len(words))
            words[at:at] = passage[begin : begin + rng.randint(3, 40)]
        rows.append((i * 7 % 120, rng.choice([" ", "\n", "\t ", "  "]).join(words)))
    return [*rows, (500, None), (501, ""), (502, "é " * 300), (503, "é " * 20), (504, " é " * 14)]


def test_equals_all_windows(spark):
    rows = corpus()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for block_bytes in (1 << 24, 500):
        got = substrings.remove_repeats(frame, length=5, block_bytes=block_bytes).collect()
        expected = {i: (n, k, kept) for i, n, k, kept in plainly(rows, 5)}
        assert len(got) == len(rows)
        for r in got:
            assert (r.n_words, r.n_removed, re.findall(SPACE, r.text)) == expected[r.doc_id]


def test_odd_rows_and_columns(spark):
    long = " ".join(str(k) for k in range(20))
    rows = [(1, long, "x", 5), (1, long, "y", 6), (1, "other " + long, "z", 7), (None, long, None, 8), (2, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id string, n_words int")
    got = sorted((r.doc_id or 9, r.id or "", r.n_words, r.n_removed) for r in substrings.remove_repeats(frame).collect())
    assert got == [(1, "x", 20, 0), (1, "y", 20, 0), (1, "z", 21, 0), (2, "", 0, 0), (9, "", 20, 20)]
    assert substrings.remove_repeats(frame.limit(0)).count() == 0


def test_job_digests_whole_tables(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    expected = {i: (n, k, hashlib.sha256(" ".join(w).encode()).hexdigest()) for i, n, k, w in plainly(rows, 13)}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.cut_repeats(spark, small_dir).collect()}
    assert got == expected


def test_different_words_with_one_hash():
    words = [b"a ", b"b ", b"c ", b"d "]
    texts = [(5, [0, 1, 2]), (3, [1, 2, 3]), (7, [1, 2, 0]), (9, [3, 3, 3])]
    data = np.frombuffer(b"".join(words[w] for _, text in texts for w in text), np.uint8)
    at = np.array([3 * k + j for k in range(4) for j in range(2)])
    ids = np.repeat([i for i, _ in texts], 2)
    for hashes in (np.zeros(8, np.uint64), np.array([0, 1, 1, 2, 1, 3, 4, 4], np.uint64)):
        got = substrings.copied(data, np.arange(0, 26, 2), at, hashes, ids, 2)
        assert got.tolist() == [False, True, False, False, True, False, False, False]


def test_common_phrase_does_not_crowd_a_block(spark):
    rng = random.Random(5)
    texts = [" ".join(w for _ in range(20) for w in ("one", "of", "the", *(f"w{rng.randrange(10**6)}" for _ in range(9)))) for _ in range(300)]
    frame = spark.createDataFrame([(i, 0, t) for i, t in enumerate(texts)], "id long, tag int, text string")
    rows = frame.mapInArrow(substrings._index(13, 64), substrings._INDEX_SCHEMA).selectExpr("block", "length(words) as n")
    sizes = [r.n for r in rows.groupBy("block").sum("n").toDF("block", "n").collect()]
    assert max(sizes) < 3 * sum(sizes) / 64
