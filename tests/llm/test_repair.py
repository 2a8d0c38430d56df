"""Repair of conversations against a search of all edits.  All turns are made up for the test."""

import hashlib
import random
import re

from ledgerlane.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"


def all_repairs(turns, most):
    """Every (cost, letters) up to a cost that leads to a sound conversation."""
    def go(rest, roles, cost, letters):
        if cost > most or not re.fullmatch(r"s?(ua)*u?", roles):
            return
        if not rest and re.fullmatch(r"(s?(ua)+)?", roles):
            yield cost, letters
        for role in "ua":
            yield from go(rest, roles + role, cost + 3, letters + "I")
        if rest:
            (initial, fault), later = rest[0], rest[1:]
            yield from go(later, roles, cost + 4, letters + "D")
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                yield from go(later, roles + initial, cost + more, letters + "K")
                for role in "ua":
                    yield from go(later, roles + role, cost + more + 3, letters + "R")

    return go(turns, "", 0, "")


def test_cheapest_repair(monkeypatch):
    rng = random.Random(7)
    for n in range(300):
        turns = [(rng.choice("suax"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 6))]
        for span in (256, 2):
            monkeypatch.setattr(repair, "SPAN", span)
            cost, letters = repair.cheapest_repair(turns)
            assert sum(e[3] for e in repair.read_edits(turns, letters)) == cost
            if n < 80 or span == 2:
                assert (cost, letters) == min(all_repairs(turns, cost))


def test_long_conversation():
    turns = [("s", None)] + [("u", None), ("a", None)] * 2000 + [("a", None)]
    assert repair.cheapest_repair(turns) == (3, "K" * 4001 + "IK")


def test_report(spark):
    rows = [
        (1, 0, "user", "Hello.", "x", "y"), (1, 1, "assistant", "Hi there", "x", "y"),
        (2, 3, "user", "One.", "x", "y"), (2, 3, "user", "One.", "x", "y"), (2, 7, "assistant", "Two!  \n", "x", "y"),
        (3, None, None, None, "x", "y"), (3, None, "assistant", "Why?", "x", "y"),
        (None, 1, "system", "Rules.", "x", "y"),
    ]
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id long")
    found = {r.conv_id: r[1:] for r in repair.report_repairs(spark.createDataFrame(rows, SCHEMA), ids).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 1, 0, 3, "KK", sha("user:Hello.\nassistant:Hi there")),
        2: (3, 0, 1, 0, 1, 4, "KDK", sha("user:One.\nassistant:Two!  \n")),
        3: (0, 1, 0, 0, 1, 7, "DIK", sha("user:\nassistant:Why?")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 4, "D", sha("")),
    }


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.report_repairs(empty, empty).count() == 0
