"""Plain-Python statements of the ingest rules, used as brute-force checks.

They read the stored tables with pandas and walk the runs one by one, the
slow and obvious way, to check the distributed jobs on small data.
"""

from __future__ import annotations

import hashlib

import pandas as pd

ACCEPTED_STATE = "MOVE SUCCESS: File's Name  dosen't exist yet !"


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def md5(data) -> str:
    return hashlib.md5(bytes(data) if data is not None else b"").hexdigest()


def outcome(taken: bool, seen: bool) -> str:
    if taken and seen:
        return "NAME_AND_CHECKSUM_EXIST"
    if taken:
        return "NAME_EXISTS"
    if seen:
        return "CHECKSUM_EXISTS"
    return "ACCEPTED"


def landing(data_dir: str) -> pd.DataFrame:
    drops = load(data_dir, "landing_drops")
    runs = load(data_dir, "ingest_runs")
    files = drops[(~drops.is_dir) & (~drops.rel_path.str.contains("/"))].copy()
    files["checksum"] = files.content.map(md5)
    files["size"] = files.content.map(lambda b: len(b) if b is not None else 0)
    return files.merge(runs, on="run_id")


def sequential_replay(data_dir: str, streaming: bool = False) -> list[tuple]:
    """Walk every feed's runs in order over the stored tables (see ``sequential_walk``)."""
    files = landing(data_dir)
    return sequential_walk(
        load(data_dir, "ingest_runs"),
        files[["drop_id", "run_id", "rel_path", "checksum", "size"]],
        load(data_dir, "trace_log"),
        load(data_dir, "destination_entries"),
        streaming,
    )


def sequential_walk(runs, files, ledger, dest, streaming: bool = False) -> list[tuple]:
    """Walk every feed's runs in order, judging, moving and logging as the ingest does.

    ``files`` are the top-level landing files (drop_id, run_id, rel_path,
    checksum, size).  With ``streaming`` each drop is judged once, at its own
    run, and rejected files do not stay for later runs.
    """
    runs = runs.sort_values(["config_id", "started_at", "run_id"])
    out = []
    for config_id, feed_runs in runs.groupby("config_id", sort=False):
        seen = set(ledger[ledger.config_id == config_id].Cheksum)
        names = set(dest[dest.config_id == config_id].rel_path)
        waiting: dict[str, dict] = {}
        for run in feed_runs.itertuples():
            for f in files[files.run_id == run.run_id].itertuples():
                waiting[f.rel_path] = {"drop_id": f.drop_id, "checksum": f.checksum, "size": f.size}
            judged = []
            for name, f in sorted(waiting.items()):
                judged.append((name, f, outcome(name in names, f["checksum"] in seen)))
            for name, f, o in judged:
                out.append((run.run_id, config_id, name, f["drop_id"], f["checksum"], f["size"], o))
                if o == "ACCEPTED":
                    names.add(name)
                    del waiting[name]
            seen.update(f["checksum"] for _, f, _ in judged)
            if streaming:
                waiting.clear()
    return out


# --- CSV records, the slow and obvious way ------------------------------------

import gzip
import json
import math
import re
import zlib

TYPE_NAMES = ("Integer", "String", "Double", "Boolean")
_INT = re.compile(r"[+-]?[0-9]+")
_NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INF = re.compile(r"[+-]?(Inf|Infinity)")


def schema_of(body: str):
    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return None
    items = pairs[1]
    names = [n for n, _ in items]
    if not items or len(set(names)) != len(names):
        return None
    if any(not isinstance(t, str) or t not in TYPE_NAMES for _, t in items):
        return None
    return items


def split_fields(line: str) -> list[str]:
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
        elif ch == "," and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def typed(field, type_name):
    if field is None or field == "":
        return None
    if type_name == "Integer":
        if _INT.fullmatch(field):
            v = int(field)
            return v if -(2**31) <= v < 2**31 else None
        return None
    if type_name == "Double":
        if _NUM.fullmatch(field):
            return float(field)
        if field == "NaN":
            return math.nan
        if _INF.fullmatch(field):
            return -math.inf if field.startswith("-") else math.inf
        return None
    if type_name == "Boolean":
        return {"true": True, "false": False}.get(field.lower())
    return field


def ok(field, type_name):
    return field == "" or typed(field, type_name) is not None


def file_text(name: str, data: bytes) -> str:
    if name.endswith(".gz"):
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return ""
    return data.decode("utf-8", "replace")


def records_of(name: str, data: bytes, schema):
    """(record_no, values by column name, n_fields, malformed) for each record of a file."""
    lines = re.split(r"\r\n|\r|\n", file_text(name, data))
    body = [l for l in lines[1:] if l.strip(" \t\f\v")]
    out = []
    for no, line in enumerate(body, start=1):
        fields = split_fields(line)
        values = {}
        bad = False
        for i, (col, t) in enumerate(schema):
            f = fields[i] if i < len(fields) else None
            values[col] = typed(f, t)
            if f is not None and not ok(f, t):
                bad = True
        out.append((no, values, len(fields), bad or len(fields) != len(schema)))
    return out


def parseable_files(data_dir: str):
    """(drop_id, config_id, rel_path, bytes, schema) of landing files the record jobs read."""
    feeds = load(data_dir, "feed_configs")
    schemas = load(data_dir, "schema_files").sort_values("schema_id").drop_duplicates("file_path")
    by_path = {r.file_path: schema_of(r.body) for r in schemas.itertuples()}
    files = landing(data_dir)
    out = []
    for f in files.itertuples():
        if f.rel_path.startswith(("_", ".")):
            continue
        feed = feeds[feeds.config_id == f.config_id].iloc[0]
        schema = by_path.get(feed.schema_file)
        if schema:
            out.append((f.drop_id, f.config_id, f.rel_path, bytes(f.content or b""), schema))
    return out
