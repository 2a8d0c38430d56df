"""Fingerprint groups against a comparison of all pairs."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from ledgerlane.llm import fingerprints


def plain_fingerprint(text, shingle=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=2):
    """Smallest id reachable over links, by comparing all pairs."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= distance and group[j] < group[i]:
                    group[i] = group[j]
                    changed = True
    return group


def test_job_equals_all_pairs(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    group = plain_groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.near_duplicate_groups(spark, small_dir).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints}


def test_links_are_all_pairs_within_distance(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(50)}
    for base in rng.sample(sorted(bits), 4):  # dense neighbourhoods and chains
        for _ in range(80):
            base ^= 1 << rng.randrange(64)
            bits.add(base)
    nodes = {fingerprints._signed(b): k for k, b in enumerate(sorted(bits))}
    for distance in (1, 2, 3):
        frame = spark.createDataFrame([(b,) for b in nodes], "bits long")
        got = [tuple(sorted(nodes[b] for b in r)) for r in fingerprints.fingerprint_links(frame, distance).collect()]
        expected = {
            (i, j) for i, a in enumerate(sorted(bits)) for j, b in enumerate(sorted(bits))
            if i < j and (a ^ b).bit_count() <= distance
        }
        assert len(got) == len(set(got)) and set(got) == expected


def test_large_file_of_one_key():
    bits = np.arange(3000, dtype=np.uint64)
    a, b = fingerprints.linked(np.zeros(3000, dtype=np.int64), bits, 2)
    expected = {(i, i ^ m) for i in range(3000) for m in
                {1 << p | 1 << q for p in range(12) for q in range(12)} if i < i ^ m < 3000}
    assert set(zip(a.tolist(), b.tolist())) == expected


def test_odd_rows(spark):
    rows = [(4, None, 1), (7, "", 2), (5, " \n", 3), (9, "One two", 4), (9, "one TWO", 5), (None, "one two", 6), (None, "zzz", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in fingerprints.group_near_duplicates(frame).collect())
    assert got == [(0, 0), (0, 9), (4, 4), (5, 4), (7, 4), (9, 9), (9, 9)]
    left = sorted((r.doc_id or 0, (r.text or "").lower()) for r in fingerprints.drop_near_duplicates(frame.union(frame)).collect())
    assert left == [(0, "zzz"), (4, ""), (9, "one two")]
    assert fingerprints.group_near_duplicates(frame.limit(0)).count() == 0
