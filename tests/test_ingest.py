"""The ingest on real directories: decisions, moves, ledger rows and restarts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from ledgerlane.plans.ingest import IngestRun, default_journal, ingest, recover
from ledgerlane.sources.ledger import LEDGER_COLUMNS, CsvLedger, TableLedger

X, Y = b"_c0,carat\n1,0.5\n", b"_c0,carat\n1,0.7\n"


def md5(b):
    return hashlib.md5(b).hexdigest()


def make_tree(root, entries):
    """entries: name -> bytes, or None for a directory."""
    os.makedirs(root, exist_ok=True)
    for name, data in entries.items():
        path = os.path.join(root, name)
        if data is None:
            os.makedirs(path, exist_ok=True)
        else:
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as f:
                f.write(data)


def ledger_rows(spark, checksums):
    rows = [(f"old{i}.csv", "/in/x", "/out/x", "MOVE FAILED", c, "Cheksum Exists Already !", "1", "01/01/2020 00:00:00")
            for i, c in enumerate(checksums)]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in LEDGER_COLUMNS))


@pytest.fixture
def area():
    return tempfile.mkdtemp(prefix="ledgerlane-ingest-")


def setup(spark, area, landing, destination, seen=(), backend="csv"):
    src, dst = os.path.join(area, "landing"), os.path.join(area, "destination")
    make_tree(src, landing)
    make_tree(dst, destination)
    if backend == "csv":
        ledger = CsvLedger(os.path.join(area, "trace"))
    else:
        ledger = TableLedger(f"t_{uuid.uuid4().hex[:10]}", location=os.path.join(area, "table"))
    ledger.init(spark)
    if seen:
        ledger.append(ledger_rows(spark, list(seen)))
    return src, dst, ledger


def outcomes(df):
    return sorted((r["File"], r["outcome"]) for r in df.collect())


@pytest.mark.parametrize(
    "landing,destination,seen,expected",
    [
        ({"a": X}, {}, [], [("a", "ACCEPTED")]),
        ({"a": Y}, {"a": X}, [md5(X)], [("a", "NAME_EXISTS")]),
        ({"b": X}, {"a": X}, [md5(X)], [("b", "CHECKSUM_EXISTS")]),
        ({"a": X}, {"a": X}, [md5(X)], [("a", "NAME_AND_CHECKSUM_EXIST")]),
        ({"a": X, "b": X}, {}, [], [("a", "ACCEPTED"), ("b", "ACCEPTED")]),
        ({"b": Y}, {"a": X}, [md5(X), md5(Y)], [("b", "CHECKSUM_EXISTS")]),
        ({"a": X}, {}, [md5(X)] * 3, [("a", "CHECKSUM_EXISTS")]),
        ({"a": X}, {"a": None}, [], [("a", "NAME_EXISTS")]),
    ],
)
def test_decisions(spark, area, landing, destination, seen, expected):
    src, dst, ledger = setup(spark, area, landing, destination, seen)
    out = ingest(spark, src, dst, ledger)
    assert outcomes(out) == expected
    for name, outcome in expected:
        moved = outcome == "ACCEPTED"
        assert os.path.exists(os.path.join(src, name)) != moved
        if moved:
            with open(os.path.join(dst, name), "rb") as f:
                assert f.read() == landing[name]
    logged = ledger.read(spark)
    assert logged.join(out.select(*LEDGER_COLUMNS), list(LEDGER_COLUMNS), "left_semi").count() >= len(expected)


def test_missing_or_empty_landing_gives_no_rows(spark, area):
    src, dst, ledger = setup(spark, area, {}, {})
    assert ingest(spark, src, dst, ledger).count() == 0
    assert ingest(spark, os.path.join(area, "nowhere"), dst, ledger).count() == 0


def test_listing_keeps_hidden_and_empty_files_but_not_subdirectories(spark, area):
    landing = {"x.y.csv": X, "noext": Y, "_u.csv": b"u", ".h.csv": b"h", "empty.csv": b"",
               "sub/n.csv": b"n", "k=1/z.csv": b"z", "a[1].csv": b"brackets"}
    src, dst, ledger = setup(spark, area, landing, {})
    out = {r["File"]: r for r in ingest(spark, src, dst, ledger).collect()}
    assert sorted(out) == sorted(["x.y.csv", "noext", "_u.csv", ".h.csv", "empty.csv", "a[1].csv"])
    assert out["empty.csv"]["Cheksum"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert out["empty.csv"]["Size"] == "0"
    assert os.path.exists(os.path.join(src, "sub", "n.csv"))


def test_both_ledger_backends_agree_over_runs(spark, area):
    results = {}
    for backend in ("csv", "table"):
        root = os.path.join(area, backend)
        src, dst, ledger = setup(spark, root, {}, {"keep.csv": X}, [md5(b"old")], backend)
        rows = []
        for wave in ({"a": X, "b": Y}, {"a": Y, "c": b"old"}, {"d": Y}):
            make_tree(src, wave)
            rows.append(outcomes(ingest(spark, src, dst, ledger)))
        results[backend] = (rows, sorted(os.listdir(dst)))
    assert results["csv"] == results["table"]
    rows, dest = results["csv"]
    # checksums come from the ledger only: the destination's bytes do not count
    assert rows[0] == [("a", "ACCEPTED"), ("b", "ACCEPTED")]
    assert rows[1] == [("a", "NAME_AND_CHECKSUM_EXIST"), ("c", "CHECKSUM_EXISTS")]
    assert rows[2] == [("a", "NAME_AND_CHECKSUM_EXIST"), ("c", "CHECKSUM_EXISTS"), ("d", "CHECKSUM_EXISTS")]
    assert dest == ["a", "b", "keep.csv"]


@pytest.mark.parametrize("stop_after", ["decide", "some_moves", "all_moves", "log"])
def test_restart_finishes_the_stopped_run(spark, area, stop_after):
    landing = {"a": X, "b": Y, "c": b"c-data", "old": b"old"}
    src, dst, ledger = setup(spark, area, landing, {}, [md5(b"old")])
    journal = default_journal(spark, ledger)
    run = IngestRun(spark, src, dst, ledger, journal, "run-1")
    decided = outcomes(run.decide())
    if stop_after != "decide":
        run.move(limit=1 if stop_after == "some_moves" else None)
    if stop_after == "log":
        run.log()
    assert recover(spark, ledger, journal, src, dst) == ["run-1"]
    assert sorted(os.listdir(dst)) == ["a", "b", "c"]
    assert sorted(os.listdir(src)) == ["old"]
    logged = ledger.read(spark).where(F.col("File") != "old0.csv")
    assert sorted(set((r["File"], r["State"]) for r in logged.collect())) == sorted(
        (f, ("MOVE SUCCESS: File's Name  dosen't exist yet !" if o == "ACCEPTED" else "MOVE FAILED"))
        for f, o in decided
    )
    assert recover(spark, ledger, journal, src, dst) == []


@pytest.mark.parametrize("backend", ["csv", "table"])
def test_rows_logged_outside_an_ingest_count_as_seen(spark, area, backend):
    src, dst, ledger = setup(spark, area, {"a": X}, {}, backend=backend)
    ingest(spark, src, dst, ledger)
    ledger.append(ledger_rows(spark, [md5(Y)]))
    make_tree(src, {"copy": Y})
    assert {r.File: r.outcome for r in ingest(spark, src, dst, ledger).collect()} == {"copy": "CHECKSUM_EXISTS"}


def test_names_keep_their_outer_spaces(spark, area):
    src, dst, ledger = setup(spark, area, {" lead.csv": X, "trail ": Y}, {}, [])
    ingest(spark, src, dst, ledger)
    assert {" lead.csv", "trail "} <= {r.File for r in ledger.read(spark).collect()}


def test_windows_feeds_log_windows_paths(spark, area):
    src, dst, ledger = setup(spark, area, {"x.csv": X}, {}, [])
    rows = ingest(spark, src, dst, ledger, source_label="C:/ingest/source/").collect()
    assert [r.Source for r in rows] == ["C:\\ingest\\source\\x.csv"]


def test_a_later_session_finds_the_journal_of_a_table_ledger(spark):
    other = spark.newSession()
    for ledger in (TableLedger("t"), TableLedger("t", "/data/t")):
        assert default_journal(spark, ledger) == default_journal(other, ledger)

