"""Times, amounts, fields and families at their edges."""

import time

from pyspark.sql import functions as F

from ledgerlane.functions.times import format_ledger_time, parse_ledger_time
from ledgerlane.functions.values import cents_value, number_value
from ledgerlane.operators.similarity import lineage_families
from ledgerlane.sources.records import split_fields


def test_times_in_the_hour_that_a_clock_change_repeats(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        stamps = spark.createDataFrame([(1572136200,), (1572139800,), (-1,)], "s long").select(
            format_ledger_time(F.timestamp_seconds("s")).alias("t")
        )
        assert [r.t for r in stamps.collect()] == ["27/10/2019 00:30:00", "27/10/2019 01:30:00", "31/12/1969 23:59:59"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_second_sixty_is_no_time(spark):
    texts = spark.createDataFrame([("31/12/2019 23:59:60",), ("31/12/2019 23:59:59",)], "t string")
    assert [r[0] is None for r in texts.select(parse_ledger_time(F.col("t"))).collect()] == [True, False]


def test_prices_keep_their_decimals(spark):
    texts = ["1.123456789", " -2.005 ", "+3", "1e5", "12345678901234567890.01", "9" * 33, None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number_value(F.col("t")), cents_value(F.col("t"))).collect()
    assert [r[0] for r in rows] == [1.123456789, -2.005, 3.0, None, 12345678901234567890.01, float("9" * 33), None]
    assert [None if r[1] is None else int(r[1]) for r in rows] == [112, -201, 300, None, 1234567890123456789001, int("9" * 33 + "00"), None]


def test_long_lines_split_in_linear_time(spark):
    mark = "\uffff"
    lines = ['a,"b,c",d', '"a', 'a"b,c"d,e', f'{mark},"{mark},0",{mark}1', "", ",", 'x,"y' + ",z" * 1_500_000, '"q",' * 500_000]
    began = time.time()
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "t string").select(split_fields(F.col("t"))).collect()]
    assert time.time() - began < 60
    assert got[:6] == [["a", "b,c", "d"], ["a"], ["ab,cd", "e"], [mark, f"{mark},0", f"{mark}1"], [""], ["", ""]]
    assert len(got[6]) == 2 and len(got[7]) == 500_001


def test_families_of_long_chains(spark):
    nodes = [(1, f"n{i // 2:04}", f"c{(i + 1) // 2:04}") for i in range(400)] + [(2, "n0000", "c0000")]
    rows = lineage_families(spark.createDataFrame(nodes, "config_id long, name string, checksum string")).collect()
    assert len(rows) == 401
    assert {(r.config_id, r.family_name, r.family_checksum, r.family_size) for r in rows} == {(1, "n0000", "c0000", 400), (2, "n0000", "c0000", 1)}
