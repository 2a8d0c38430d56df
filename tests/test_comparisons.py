"""File comparisons equal their brute-force statements on small data."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from itertools import combinations

import pytest

from ledgerlane.operators.similarity import near_duplicate_candidates, near_duplicates
from ledgerlane.plans import comparisons
from ledgerlane.sources.records import RECORD_COLUMNS
from tests.brute import file_text, landing, load, md5, parseable_files, records_of
from tests.conftest import data_root

VALUE_COLUMNS = [c for c in RECORD_COLUMNS if c != "_c0"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _key(values):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in (values.get(c) for c in VALUE_COLUMNS))


def test_shared_records(spark, data_dir):
    per_file = {}
    for drop_id, config_id, name, data, schema in parseable_files(data_dir):
        per_file[drop_id] = (config_id, Counter(_key(v) for _, v, _, _ in records_of(name, data, schema)))
    want = {}
    for a, b in combinations(sorted(per_file), 2):
        (ca, ma), (cb, mb) = per_file[a], per_file[b]
        if ca == cb:
            n = sum((ma & mb).values())
            if n:
                want[(a, b)] = n
    got = {(r["drop_a"], r["drop_b"]): r["n_shared"]
           for r in comparisons.duplicate_records_across_files(spark, data_dir).collect()}
    assert got == want


def test_lineage_families_match_union_find(spark, data_dir):
    files = landing(data_dir)
    dest = load(data_dir, "destination_entries")
    nodes = set()
    for f in files.itertuples():
        if f.size > 0:
            nodes.add((f.config_id, f.rel_path, f.checksum))
    for e in dest[~dest.is_dir].itertuples():
        b = bytes(e.content or b"")
        if b:
            nodes.add((e.config_id, e.rel_path, md5(b)))
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in combinations(sorted(nodes), 2):
        if a[0] == b[0] and (a[1] == b[1] or a[2] == b[2]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {}
    for members in groups.values():
        first = min((m[1].encode(), m[2]) for m in members)
        for m in members:
            want[m] = (first[0].decode(), first[1], len(members))
    got = {(r["config_id"], r["name"], r["checksum"]): (r["family_name"], r["family_checksum"], r["family_size"])
           for r in comparisons.file_lineage_groups(spark, data_dir).collect()}
    assert got == want


def test_near_duplicates_within_tolerance(spark, data_dir):
    sets = {}
    for f in landing(data_dir).itertuples():
        if f.rel_path.startswith(("_", ".")) or f.size == 0:
            continue
        lines = re.split(r"\r\n|\r|\n", file_text(f.rel_path, bytes(f.content)))
        body = {l.partition(",")[2] for l in lines[1:] if l.strip(" \t\f\v")}
        sets[f.drop_id] = (f.config_id, f.checksum, body)
    exact = {}
    for a, b in combinations(sorted(sets), 2):
        (ca, sa, la), (cb, sb, lb) = sets[a], sets[b]
        if ca == cb and sa != sb and (la or lb):
            exact[(a, b)] = len(la & lb) / len(la | lb)
    got = {(r["drop_a"], r["drop_b"]): r["est_similarity"]
           for r in comparisons.near_duplicate_files(spark, data_dir).collect()}
    for pair, sim in exact.items():
        if sim >= 0.85:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.65 and abs(est - exact[pair]) <= 0.1


def test_near_duplicate_candidates_are_few(spark):
    # made-up sets for the test: 300 that share a tenth of their lines, and two versions of one file
    common = list(range(10))
    sets = [(1, k, common + list(range(100 * k, 100 * k + 90))) for k in range(1, 301)]
    sets.append((1, 999, [5_000_000, *reversed(sets[0][2][:-2])]))
    frame = spark.createDataFrame(sets, "config_id long, key long, hashes array<long>")
    found = {(r["key_a"], r["key_b"]) for r in near_duplicate_candidates(frame).collect()}
    assert (1, 999) in found and len(found) < 300


def test_equal_lines_under_different_checksums(spark):
    files = [(1, 1, "x", ["a", "b"]), (1, 2, "x", ["a", "b"]), (1, 3, "y", ["b", "a"]), (2, 4, "y", ["a", "b"]), (1, 5, "z", []), (1, 6, "w", [])]
    frame = spark.createDataFrame(files, "config_id long, drop_id long, checksum string, lines array<string>")
    assert sorted(tuple(r) for r in near_duplicates(frame).collect()) == [(1, 1, 3, 1.0), (1, 2, 3, 1.0)]


def test_distinct_checksum_estimate_within_five_percent(spark, data_dir):
    ledger = load(data_dir, "trace_log")
    files = landing(data_dir)
    want = {}
    for cfg in set(ledger.config_id) | set(files.config_id):
        want[cfg] = len(set(ledger[ledger.config_id == cfg].Cheksum.dropna()) | set(files[files.config_id == cfg].checksum))
    got = {r["config_id"]: r["n_distinct_est"] for r in comparisons.approx_distinct_checksums(spark, data_dir).collect()}
    assert set(got) == set(want)
    for cfg, n in want.items():
        assert abs(got[cfg] - n) <= 0.05 * n


def test_record_diff_between_versions(spark, data_dir):
    files = landing(data_dir).sort_values(["config_id", "started_at", "run_id", "drop_id"])
    parsed = {d: (n, data, schema) for d, _, n, data, schema in parseable_files(data_dir)}
    want = {}
    previous = {}
    for f in files.itertuples():
        key = (f.config_id, f.rel_path)
        prev = previous.get(key)
        previous[key] = f
        if f.drop_id not in parsed or prev is None or prev.checksum == f.checksum:
            continue
        name, data, schema = parsed[f.drop_id]
        new = Counter(_key(v) for _, v, _, _ in records_of(name, data, schema))
        if not new:
            continue
        pname, pdata, pschema = parsed.get(prev.drop_id, (prev.rel_path, bytes(prev.content or b""), schema))
        old = Counter(_key(v) for _, v, _, _ in records_of(pname, pdata, pschema))
        want[f.drop_id] = (prev.drop_id, f.rel_path, sum((new - old).values()), sum((old - new).values()))
    got = {r["drop_id"]: (r["prev_drop_id"], r["rel_path"], r["n_added"], r["n_removed"])
           for r in comparisons.record_diff_between_versions(spark, data_dir).collect()}
    assert got == want


def test_versions_are_compared_without_a_join_on_their_records(spark):
    from ledgerlane.operators.similarity import VALUE_COLUMNS, version_diff

    # Made up: nulls equal nulls and NaN equals NaN; 'b' occurs twice less, 'c' is new.
    rows = [(1, "a", float("nan"), 2), (1, "b", None, 3), (2, "a", float("nan"), 2), (2, "b", None, 1), (2, "c", None, 1)]
    kinds = {"carat": "carat", "x": "x"}
    counts = spark.createDataFrame(rows, "drop_id long, carat string, x double, n long").selectExpr(
        "drop_id", "n", *[kinds.get(c, f"cast(null as string) `{c}`") for c in VALUE_COLUMNS]
    )
    diff = version_diff(counts, spark.createDataFrame([(2, 1)], "drop_id long, prev_drop_id long"))
    assert "FullOuter" not in diff._jdf.queryExecution().toString()
    assert [tuple(r) for r in diff.collect()] == [(2, 1, 1, 2)]


def test_shared_records_are_joined_by_the_whole_record(spark):
    from ledgerlane.operators.similarity import VALUE_COLUMNS, shared_records

    # Made up: files 1 and 2 are copies, file 3 shares one of their three equal records.
    rows = [(d, k, float("nan")) for d, k, n in ((1, "k", 3), (2, "k", 3), (3, "j", 1)) for _ in range(n)]
    records = spark.createDataFrame(rows, "drop_id long, content_key string, x double").selectExpr(
        "1L config_id", "drop_id", "content_key", *["x" if c == "x" else f"cast(null as string) `{c}`" for c in VALUE_COLUMNS]
    )
    pairs = shared_records(records)
    assert "<=>" not in pairs._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, pairs.collect())) == [(1, 1, 2, 3), (1, 1, 3, 1), (1, 2, 3, 1)]
