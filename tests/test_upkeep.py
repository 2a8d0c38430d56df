"""Upkeep and delivery reports equal a plain-Python reading; stored ledgers and indexes change in one commit."""

from __future__ import annotations

import gzip
import io
import json
import os
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest
from ledgerlane.plans import deliveries
from ledgerlane.plans.ingest import ingest
from ledgerlane.sources.ledger import FeedLedgers
from ledgerlane.sources.schema import check_schema_text
from tests.brute import file_text, landing, load, md5, ok, records_of, schema_of, sequential_replay, split_fields
from tests.conftest import data_root
from tests.test_ingest import make_tree, md5 as digest
from tests.test_reports import _number


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def fresh(label):
    return os.path.join(tempfile.mkdtemp(prefix="ledgerlane-upkeep-"), label)


def schemas_of(data_dir):
    stored = load(data_dir, "schema_files").sort_values("schema_id").drop_duplicates("file_path")
    by_path = {r.file_path: schema_of(r.body) for r in stored.itertuples()}
    return {f.config_id: by_path.get(f.schema_file) for f in load(data_dir, "feed_configs").itertuples()}


def fault(name, data):
    if name.endswith(".gz"):
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return "bad_gzip"
    return "binary" if re.search(rb"[\x00-\x08\x0e-\x1f]", data) else None


def delivered(data_dir):
    for f in landing(data_dir).itertuples():
        if f.content and not f.rel_path.startswith(("_", ".")):
            yield f.config_id, f.drop_id, f.rel_path, bytes(f.content), fault(f.rel_path, bytes(f.content))


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_quarantine(spark, data_dir):
    schemas, want = schemas_of(data_dir), []
    for feed, drop, name, data, reason in delivered(data_dir):
        if reason is None and schemas.get(feed):
            widths = [r[2] for r in records_of(name, data, schemas[feed])]
            reason = "wrong_width" if widths and len(schemas[feed]) not in widths else None
        if reason:
            want.append((feed, drop, name, reason))
    assert rows(deliveries.quarantined_files_by_reason(spark, data_dir)) == sorted(want, key=repr)


def header(name, data):
    return re.split(r"\r\n|\r|\n", file_text(name, data))[0].removeprefix("﻿")


def test_header_layouts(spark, data_dir):
    schemas, counts = schemas_of(data_dir), Counter()
    for feed, _, name, data, reason in delivered(data_dir):
        if reason is None:
            counts[feed, header(name, data)] += 1
    want = []
    for (feed, text), n in counts.items():
        names, layout = [f.lower() or "_c0" for f in split_fields(text)], None
        if schemas.get(feed):
            declared = [c.lower() for c, _ in schemas[feed]]
            layout = "same" if names == declared else "reordered" if sorted(names) == sorted(declared) else "other"
        want.append((feed, text, n, layout))
    assert rows(deliveries.header_layouts(spark, data_dir)) == sorted(want, key=repr)


def test_drafted_schemas(spark, data_dir):
    files = defaultdict(lambda: defaultdict(list))
    for feed, _, name, data, reason in delivered(data_dir):
        if reason is None:
            names = [f or f"_c{i}" for i, f in enumerate(split_fields(header(name, data)))]
            if len(set(names)) == len(names):
                files[feed][tuple(names)].append((name, data))
    want, texts = [], {}
    for feed, layouts in files.items():
        names = min(layouts, key=lambda n: (-len(layouts[n]), ",".join(n).encode()))
        columns = [[] for _ in names]
        for name, data in layouts[names]:
            for line in re.split(r"\r\n|\r|\n", file_text(name, data))[1:]:
                for column, field in zip(columns, split_fields(line) if line else []):
                    column += [field] if field else []
        texts[feed] = {}
        for i, (name, fields) in enumerate(zip(names, columns)):
            n = {t: sum(ok(f, t) for f in fields) for t in ("Boolean", "Integer", "Double")}
            kind = next((t for t in n if fields and n[t] == len(fields)), "String")
            texts[feed][name] = kind
            want.append((feed, i, name, kind, len(fields), *n.values()))
    where = fresh("schemas")
    assert rows(deliveries.draft_feed_schemas(spark, data_dir, where)) == sorted(want, key=repr)
    written = {r.config_id: r.value for r in spark.read.text(where).collect()}
    assert {f: list(json.loads(t).items()) for f, t in written.items()} == {f: list(t.items()) for f, t in texts.items()}
    assert all(check_schema_text(t)["valid"] for t in written.values())


def test_accepted_records_by_month(spark, data_dir):
    schemas = schemas_of(data_dir)
    files = {f.drop_id: f for f in landing(data_dir).itertuples()}
    started = {r.run_id: r.started_at for r in load(data_dir, "ingest_runs").itertuples()}
    want = defaultdict(lambda: [0, 0, 0, 0.0])
    for run, feed, name, drop, _, _, outcome in sequential_replay(data_dir):
        if outcome != "ACCEPTED" or not schemas.get(feed):
            continue
        row = want[feed, started[run].date().replace(day=1)]
        row[0] += 1
        if name.startswith(("_", ".")) or name.endswith(".xlsx"):
            continue
        for _, values, _, _ in records_of(name, bytes(files[drop].content or b""), schemas[feed]):
            price = _number(str(values["price"]) if values.get("price") is not None else None)
            row[1] += 1
            row[2] += price is not None
            row[3] += float(price or 0)
    got = {(r[0], r[1]): list(r[2:]) for r in deliveries.accepted_records_by_feed_month(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key][:3] == row[:3] and got[key][3] == pytest.approx(row[3])


def test_compaction_changes_no_decision(spark):
    """The same files are judged against one ledger before and after it is compacted."""
    x, y = b"_c0,carat\n1,0.5\n", b"_c0,carat\n1,0.7\n"
    ledgers = FeedLedgers(spark, fresh("ledgers"))
    old = [(feed, "old.csv", "/in", "/out", "MOVE FAILED", digest(x), None, None, None) for feed in (1, 1, 1, 2)]
    ledgers.append(spark.createDataFrame(old, ledgers.schema), "old")
    assert not ledgers.append(spark.createDataFrame(old, ledgers.schema), "old")
    before, found = ledgers.read(), []
    for _ in range(2):
        area = fresh("area")
        make_tree(f"{area}/in", {"seen.csv": x, "new.csv": y})
        make_tree(f"{area}/out", {})
        copy = FeedLedgers(spark, fresh("copy"))
        copy.append(ledgers.read())
        found.append(sorted((r.File, r.outcome) for r in ingest(spark, f"{area}/in", f"{area}/out", copy.of(1)).collect()))
        assert copy.of(1).read(spark).count() == ledgers.of(1).read(spark).count() + 2
        ledgers.compact()
    assert found == [[("new.csv", "ACCEPTED"), ("seen.csv", "CHECKSUM_EXISTS")]] * 2
    assert ledgers.read().count() == 2 and before.count() == 4
