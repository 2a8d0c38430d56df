"""Conversion, stock, file and run reports equal a plain-Python reading of the same tables."""

from __future__ import annotations

import gzip
import math
import os
import re
import zlib
from decimal import Decimal
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from ledgerlane.plans import  records
from tests.brute import file_text, load, md5, parseable_files, records_of, schema_of, split_fields
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def _same(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _stem(name):
    stem = name.rpartition(".")[0] if "." in name else name
    return re.sub(r'[\s"#%<>?\[\\\]^`{|}]', lambda m: quote(m[0]), stem)


def _number(text):
    text = (text or "").strip(" ")
    return Decimal(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


@pytest.fixture(scope="module")
def converted(data_dir):
    """(config_id, stem, values) of every record in the destinations."""
    schemas = load(data_dir, "schema_files").sort_values("schema_id").drop_duplicates("file_path")
    by_path = {r.file_path: schema_of(r.body) for r in schemas.itertuples()}
    feeds = {f.config_id: by_path.get(f.schema_file) for f in load(data_dir, "feed_configs").itertuples()}
    found = []
    for e in load(data_dir, "destination_entries").itertuples():
        if e.is_dir or e.rel_path.startswith(("_", ".")) or e.rel_path.endswith(".xlsx") or not feeds.get(e.config_id):
            continue
        for _, values, _, _ in records_of(e.rel_path, bytes(e.content or b""), feeds[e.config_id]):
            found.append((e.config_id, _stem(e.rel_path), values))
    return found


def test_null_profile_and_headers(spark, data_dir):
    nulls, headers = {}, {}
    for drop_id, _, name, data, schema in parseable_files(data_dir):
        if name.endswith(".xlsx"):
            continue
        found = records_of(name, data, schema)
        for column, _ in schema if found else ():
            nulls[drop_id, column] = (len(found), sum(v[column] is None for _, v, _, _ in found))
        first = re.split(r"\r\n|\r|\n", file_text(name, data))[0].removeprefix("\ufeff")
        names = [n.lower() for n in split_fields(first)]
        expected = [c.lower() for c, _ in schema]
        if names and names[0] == "" and expected[0] == "_c0":
            names[0] = "_c0"
        if data and names != expected:
            headers[drop_id] = (name, first, len(names))
    other = F.col("file_name").endswith(".xlsx")
    got = {r["drop_id"]: tuple(r[1:]) for r in records.header_mismatch_files(spark, data_dir).where(~other).collect()}
    assert got == headers
    sheets = {d for d, _, name, _, _ in parseable_files(data_dir) if name.endswith(".xlsx")}
    got = {(r[0], r[1]): (r[2], r[3]) for r in records.column_null_profile(spark, data_dir).collect() if r[0] not in sheets}
    assert got == nulls
