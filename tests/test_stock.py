"""The stock table and the quarantine equal a plain-Python reading; price estimates leave out a stone's own price."""

from __future__ import annotations

import math
import os
import re
import tempfile
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from ledgerlane.plans import stock
from tests.brute import file_text, landing, load, ok, records_of, sequential_replay, split_fields
from tests.conftest import data_root
from tests.test_upkeep import rows, schemas_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def ingested(data_dir):
    """(feed, name, bytes, schema, place in the order of runs, run) of every converted file."""
    schemas = schemas_of(data_dir)
    content = {f.drop_id: bytes(f.content or b"") for f in landing(data_dir).itertuples()}
    files = [(e.config_id, e.rel_path, bytes(e.content or b""), -1, None) for e in load(data_dir, "destination_entries").itertuples() if not e.is_dir]
    for place, (run, feed, name, drop, _, _, outcome) in enumerate(sequential_replay(data_dir)):
        if outcome == "ACCEPTED":
            files.append((feed, name, content[drop], place, run))
    for feed, name, data, place, run in files:
        if schemas.get(feed) and not name.startswith(("_", ".")) and not name.lower().endswith(".xlsx"):
            yield feed, name, data, schemas[feed], place, run


def plain(value):
    return "nan" if isinstance(value, float) and math.isnan(value) else value


def test_stock_table(spark, data_dir):
    stones = defaultdict(list)
    for feed, name, data, schema, place, run in ingested(data_dir):
        counts = Counter(tuple(plain(v.get(c)) for c in stock.STONE_COLUMNS) for _, v, _, _ in records_of(name, data, schema))
        for stone, n in counts.items():
            if any(v is not None for v in stone):
                stones[feed, *stone].append((n, place, run))
    want = {k: (max(n for n, _, _ in f), len(f), min(f, key=lambda x: x[1])[2]) for k, f in stones.items()}
    got = [tuple(map(plain, r)) for r in stock.build_stock_table(spark, data_dir).collect()]
    assert len(got) == len(want) and {r[:-3]: r[-3:] for r in got} == want


def test_quarantine_loses_no_record(spark, data_dir):
    want, clean = [], Counter()
    for feed, name, data, schema, _, _ in ingested(data_dir):
        lines = [line for line in re.split(r"\r\n|\r|\n", file_text(name, data))[1:] if line.strip(" \t\f\v")]
        for (number, _, width, malformed), line in zip(records_of(name, data, schema), lines, strict=True):
            if not malformed:
                clean[feed] += 1
                continue
            reason = "short" if width < len(schema) else "long" if width > len(schema) else "bad_value"
            wrong = [c for (c, kind), field in zip(schema, split_fields(line)) if not ok(field, kind)]
            want.append((feed, name, number, reason, wrong, line))
    out = os.path.join(tempfile.mkdtemp(prefix="ledgerlane-stock-"), "out")
    for _ in range(2):  # a second start changes nothing
        assert rows(stock.quarantine_malformed_records(spark, data_dir, out)) == sorted(want, key=repr)
        found = Counter()
        for column in os.listdir(f"{out}/records"):
            written = spark.read.parquet(f"{out}/records/{column}").groupBy("config_id").count()
            found.update({r[0]: r[1] for r in written.collect()})
        assert found == clean


def test_reasons_of_odd_lines(spark):
    # made-up records for the test
    text = 'a,b,c\n1,x,2.5\n \t \n1,"x, y",2.5\nq,x,zz\n1,x\nq\n1,x,2,\n2,,\r\n  '
    files = spark.createDataFrame(
        [(1, "f.csv", bytearray(text.encode()), ["_c0", "cut", "depth"], ["Integer", "String", "Double"], "fileName"),
         (1, "g.csv.gz", bytearray(b"no gzip"), ["_c0", "cut", "depth"], ["Integer", "String", "Double"], "fileName")],
        "config_id long, file_name string, content binary, schema_names array<string>, schema_types array<string>, part_column string",
    )
    out = tempfile.mkdtemp(prefix="ledgerlane-stock-")
    got = stock.convert_with_quarantine(files, f"{out}/records", f"{out}/quarantine")
    assert [tuple(r)[2:] for r in got.orderBy("record_no").collect()] == [
        (3, "bad_value", ["_c0", "depth"], "q,x,zz"), (4, "short", [], "1,x"), (5, "short", ["_c0"], "q"), (6, "long", [], "1,x,2,"),
    ]
    assert spark.read.parquet(f"{out}/records/fileName").count() == 3


def test_price_estimates(spark, small_dir):
    stones = stock.build_stock_table(spark, small_dir).cache()
    found = stock.estimate_prices(stones).select("price", "estimate").collect()
    prices = [float(r.price) for r in found]
    usual = median(prices)
    error = sum(abs(math.log(r.estimate / p)) for r, p in zip(found, prices)) / len(found)
    assert len(found) >= 100 and error <= sum(abs(math.log(usual / p)) for p in prices) / len(prices) / 2

    key = [c for c in stones.columns if c != "price"]
    one = stones.where("price > 0").orderBy(*key, "price").first()
    same = F.lit(True)
    for c in stones.columns:
        same &= F.col(c).eqNullSafe(F.lit(one[c]))
    dear = stones.withColumn("price", F.when(same, "9999999").otherwise(F.col("price")))
    before = stock.estimate_prices(stones).where(same).first().estimate
    after = stock.estimate_prices(dear).where("price = '9999999'").first().estimate
    assert after == pytest.approx(before, rel=1e-9)


def test_estimates_of_odd_stones(spark):
    # made-up stones for the test
    texts = [("1.0", "500"), (" 2 ", " 900 "), ("0", "5"), ("x", "5"), (None, "5"), ("1", None), ("9" * 400, "9" * 400), ("1", "-3")]
    columns = {"cut": "string", "color": "string", "clarity": "string", "depth": "double", "table": "string",
               "x": "double", "y": "double", "z": "double", "certified": "boolean", "lab": "string"}
    stones = spark.createDataFrame(texts, "carat string, price string").withColumns({c: F.lit(None).cast(t) for c, t in columns.items()})
    got = stock.estimate_prices(stones).collect()
    assert len(got) == 3 and all(0 < r.estimate < math.inf for r in got)
    assert stock.estimate_prices(stones.limit(0)).count() == 0


def test_stones_are_counted_by_hashing_not_by_sorting(spark):
    columns = ", ".join(f"'v' `{c}`" for c in stock.STONE_COLUMNS)
    # Made up: the stone was there before the first run, and run 7 accepted it again.
    seen = "VALUES (1L, 'a', -1L, CAST(NULL AS LONG)), (1L, 'b', 3L, 7L) AS t(config_id, file_name, run_seq, run_id)"
    stones = stock.count_stones(spark.sql(f"SELECT *, {columns} FROM {seen}"))
    assert "SortAggregate" not in stones._jdf.queryExecution().executedPlan().toString()
    assert [(r["n_stones"], r["n_files"], r["first_run_id"]) for r in stones.collect()] == [(1, 2, None)]
