"""CSV records parsed on Spark equal a plain-Python reading of the same bytes."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerlane.plans import records
from ledgerlane.sources.records import RECORD_COLUMNS, is_malformed, null_counts, parse_lines, parse_records
from tests.brute import parseable_files, records_of
from tests.conftest import data_root


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_permissive_records_match_plain_reading(spark, data_dir):
    got = records.load_records_permissive(spark, data_dir)
    got_rows = sorted(
        (r["drop_id"], r["record_no"], *[_norm(r[c]) for c in RECORD_COLUMNS]) for r in got.collect()
    )
    want = []
    for drop_id, _, name, data, schema in parseable_files(data_dir):
        if name.endswith(".xlsx"):
            continue
        for no, values, _, _ in records_of(name, data, schema):
            want.append((drop_id, no, *[_norm(values.get(c)) for c in RECORD_COLUMNS]))
    xlsx = {d for d, _, n, _, _ in parseable_files(data_dir) if n.endswith(".xlsx")}
    got_rows = [r for r in got_rows if r[0] not in xlsx]
    assert got_rows == sorted(want)


def test_malformed_counts_match_plain_reading(spark, data_dir):
    got = {r["drop_id"]: (r["n_records"], r["n_short"], r["n_long"], r["n_bad_value"])
           for r in records.malformed_rows_per_file(spark, data_dir).collect()}
    want = {}
    for drop_id, _, name, data, schema in parseable_files(data_dir):
        recs = records_of(name, data, schema)
        if not recs or name.endswith(".xlsx"):
            continue
        n = len(schema)
        short = sum(1 for r in recs if r[2] < n)
        long_ = sum(1 for r in recs if r[2] > n)
        bad = sum(1 for r in recs if r[2] == n and r[3])
        want[drop_id] = (len(recs), short, long_, bad)
    got = {k: v for k, v in got.items() if k in want or v[0] == 0}
    assert got == want


def test_failfast_first_bad_record(spark, data_dir):
    got = {r["drop_id"]: (r["ok"], r["first_bad_record_no"])
           for r in records.failfast_file_check(spark, data_dir).collect()}
    for drop_id, _, name, data, schema in parseable_files(data_dir):
        if name.endswith(".xlsx"):
            continue
        bad = [r[0] for r in records_of(name, data, schema) if r[3]]
        assert got[drop_id] == ((not bad), (min(bad) if bad else None))


def test_dropmalformed_keeps_only_whole_good_rows(spark, data_dir):
    perm = records.load_records_permissive(spark, data_dir).count()
    drop = records.load_records_dropmalformed(spark, data_dir)
    counts = records.malformed_rows_per_file(spark, data_dir).agg(F.sum("n_dropped")).first()[0] or 0
    assert drop.count() == perm - counts
    # counting after a narrow projection gives the same judgement
    assert drop.select("drop_id").count() == drop.count()


def test_sample_with_every_kind_of_bad_row(spark):
    # made-up file for the test: wrong header, short, long, unparseable, quoted and blank lines
    text = ("w,x,y,z\n1,a,1.5,true\nbad,b,2.5,FALSE\n3,c\n4,d,4.5,true,extra\n5,,,\n"
            "2147483648,f,NaN,true\n7,\"g,h\",1e2,yes\n\n8,\"\",Inf,false\n 9,i,1.0,true\n")
    df = spark.createDataFrame(
        [(1, "t.csv", bytearray(text.encode()), ["_c0", "carat", "depth", "certified"],
          ["Integer", "String", "Double", "Boolean"])],
        "drop_id long, file_name string, content binary, schema_names array<string>, schema_types array<string>",
    )
    r = parse_records(df)
    rows = [(x["_c0"], x["carat"], _norm(x["depth"]), x["certified"], x["m"])
            for x in r.select("*", is_malformed(r).alias("m")).orderBy("record_no").collect()]
    assert rows == [
        (1, "a", 1.5, True, False),
        (None, "b", 2.5, False, True),
        (3, "c", None, None, True),
        (4, "d", 4.5, True, True),
        (5, None, None, None, False),
        (None, "f", "NaN", True, True),
        (7, "g,h", 100.0, None, True),
        (8, None, math.inf, False, False),
        (None, "i", 1.0, True, True),
    ]


def test_unbalanced_quote_runs_to_end_of_line(spark):
    # made-up lines for the test: an unopened quote and escaped quotes
    text = 'h\n1,"a,b\n2,"say ""hi""",x\n'
    df = spark.createDataFrame(
        [(1, "q.csv", bytearray(text.encode()), ["_c0", "carat", "cut"], ["Integer", "String", "String"])],
        "drop_id long, file_name string, content binary, schema_names array<string>, schema_types array<string>",
    )
    got = [(x["_c0"], x["carat"], x["cut"], x["n_fields"]) for x in parse_records(df).orderBy("record_no").collect()]
    assert got == [(1, "a,b", None, 2), (2, "say hi", "x", 3)]


def test_generated_methods_stay_short_enough_to_be_compiled(spark):
    # made-up record for the test; Java never compiles methods of more than 8000 bytes
    df = spark.createDataFrame(
        [("t.csv", 1, "1,a", ["_c0", "carat"], ["Integer", "String"])],
        "file_name string, record_no int, line string, schema_names array<string>, schema_types array<string>",
    )
    r = parse_lines(df)
    for rows in (r.select(*RECORD_COLUMNS), r.where(~is_malformed(r)).select(*RECORD_COLUMNS)):
        plan = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
        assert sizes and max(sizes) <= 8000


def test_declared_types_other_than_those_of_the_output(spark):
    # made-up record for the test: every column is declared as another type than its output has
    df = spark.createDataFrame(
        [("t.csv", 1, "7,1.50,8,TRUE,9", ["_c0", "carat", "depth", "cut", "certified"], ["String", "Double", "Integer", "Boolean", "Integer"])],
        "file_name string, record_no int, line string, schema_names array<string>, schema_types array<string>",
    )
    row = parse_lines(df).first()
    assert [row[c] for c in ("_c0", "carat", "depth", "cut", "certified", "lab", "bad_value")] == [7, "1.5", 8.0, "true", True, None, False]


def test_one_batch_of_lines_takes_several_schemas(spark):
    # All lines are made up for the test.
    lines = [
        ("a.csv", 'x,"1,5",+7', ["cut", "carat", "_c0"], ["String", "String", "Integer"]),
        ("a.csv", "x,2,3000000000", ["cut", "carat", "_c0"], ["String", "String", "Integer"]),
        ("b.csv", "1e2,.5,TRUE,more", ["carat", "depth", "certified"], ["Double", "Double", "Boolean"]),
        ("b.csv", "-,nan,yes", ["carat", "depth", "certified"], ["Double", "Double", "Boolean"]),
    ]
    rows = parse_lines(spark.createDataFrame(lines, "file_name string, line string, schema_names array<string>, schema_types array<string>").coalesce(1))
    got = {(r["fileName"], r["_c0"], r["cut"], r["carat"], r["depth"], r["certified"], r["n_fields"], tuple(r["bad_columns"])) for r in rows.collect()}
    assert got == {
        ("a", 7, "x", "1,5", None, None, 3, ()),
        ("a", None, "x", "2", None, None, 3, ("_c0",)),
        ("b", None, None, "100.0", 0.5, True, 4, ()),
        ("b", None, None, None, None, None, 3, ("carat", "depth", "certified")),
    }


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_files_reach_the_parser_whole_and_long_ones_are_cut_there(spark):
    # Made up: one file longer than a piece of text, between two short ones with other line breaks.
    long = b"h\n" + b"".join(b"%d,%s\n" % (i, b"x" * 90) for i in range(60_000))
    files = spark.createDataFrame(
        [("a.csv", b"h\r\n1,a\r\n \r\n2,b"), ("long.csv", long), ("z.csv", b"h\r7,y\r\r8,z\r")], "file_name string, content binary"
    ).selectExpr("*", "array('_c0', 'carat') schema_names", "array('Integer', 'String') schema_types").coalesce(1)
    records = parse_records(files)
    assert "Generate" not in plan_of(records)
    rows = [(r["file_name"], r["record_no"], r["_c0"]) for r in records.select("file_name", "record_no", "_c0").collect()]
    assert rows[:2] == [("a.csv", 1, 1), ("a.csv", 2, 2)]
    assert rows[2:-2] == [("long.csv", i + 1, i) for i in range(60_000)]
    assert rows[-2:] == [("z.csv", 1, 7), ("z.csv", 2, 8)]


def test_first_lines_longer_than_the_head_stay_whole(spark):
    from ledgerlane.plans.records import HEAD_BYTES, first_line

    lines = ["﻿a,b", "é" * HEAD_BYTES, "x" * (HEAD_BYTES - 1)]
    df = spark.createDataFrame([(i, "f.csv", f"{line}\r\nrest".encode()) for i, line in enumerate(lines)], "i int, name string, content binary")
    got = [r[0] for r in df.orderBy("i").select(first_line(df.content, df.name)).collect()]
    assert got == ["a,b", *lines[1:]]


def test_nulls_are_counted_where_lines_are_parsed(spark):
    # made-up records: quotes around a comma, an open quote, missing, empty, extra and mistyped fields
    text = 'n,name,x\n1,"a,b",2.5\nx,,\n"2",c"d,3\n4\n\n5,e,NaN,9\n'
    files = spark.createDataFrame(
        [(1, "a.csv", bytearray(text.encode()), ["_c0", "cut", "x"], ["Integer", "String", "Double"]),
         (2, "b.csv", bytearray(b"head\n0.5,a\n"), ["_c0", "cut"], ["Double", "String"]),
         (3, "c.csv", bytearray(b"head\n"), ["_c0"], ["Integer"])],
        "drop_id long, file_name string, content binary, schema_names array<string>, schema_types array<string>",
    )
    got = {r["drop_id"]: (r["n_records"], r["_c0"], r["cut"], r["x"], r["lab"]) for r in null_counts(files).collect()}
    assert got == {1: (5, 1, 2, 3, 5), 2: (1, 0, 0, 1, 1)}
    cells = parse_records(files.where("drop_id = 1")).orderBy("record_no").select("_c0", "cut", "n_fields").collect()
    assert [tuple(r) for r in cells] == [(1, "a,b", 3), (None, None, 3), (2, "cd,3", 2), (4, None, 1), (5, "e", 4)]
