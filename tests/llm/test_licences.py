"""Licence phrases and notices against a plain reading of words and sets."""

import math
import re
import textwrap

from ledgerlane.llm import licences

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text):
    return re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plainly(i, text):
    words, at, base, labels, score = words_of(text), [], set(), set(), 0.0
    for phrase, label in licences.PHRASES.items():
        p = phrase.split()
        places = [k for k in range(len(words)) if words[k : k + len(p)] == p]
        at += places
        if places:
            base.add(label)
    for label, template in licences.TEMPLATES.items():
        wants, run = set(words_of(template)), math.ceil(len(words_of(template)) / licences.CONTAINMENT)
        if len(wants & set(words)) < licences.CONTAINMENT * len(wants):
            continue
        for k in range(len(words)):
            held = wants & set(words[k : k + run])
            share = len(held) / len(wants)
            if share >= licences.CONTAINMENT and licences.TELLING.get(label, words[k]) in {*held, words[k]}:
                labels.add(label)
                score = max(score, share)
    ends = (min(at), max(at)) if at else (None, None)
    return (i, len(words), len(at), *ends, ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if at else score)


def test_equals_plain_search(spark):
    notices = list(licences.TEMPLATES.values())
    texts = [None, "", "...", "CC BY cc-by ccby", "All rights\nreserved. All RIGHTS reserved", "general public", "École générale 12é3",
             *notices, *(" ".join(reversed(n.split())) for n in notices), *(" ".join(n.split()[1:]) for n in notices),
             *(" ".join(n.split()[2:]) for n in notices), *(n.replace(" ", "\n", 1) for n in notices), "\n".join(notices) * 3, "a " * 5000 + notices[1]]
    rows = list(enumerate(texts))
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(plainly(*r) for r in rows)


def test_odd_rows(spark):
    rows = [(None, "cc by", "a"), (1, "cc by", "b"), (1, "cc by", "c"), (1, "x", "d")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = sorted((r.doc_id or 0, r.labels) for r in licences.scan_licences(frame).collect())
    assert got == [(0, "cc-by"), (1, ""), (1, "cc-by"), (1, "cc-by")]
    assert licences.scan_licences(frame.limit(0)).count() == 0


def test_job(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    got = {r.doc_id: tuple(r) for r in licences.licence_notices(spark, small_dir).collect()}
    assert got == {r.doc_id: plainly(r.doc_id, r.text) for r in rows}


def test_notices_wrapped_over_lines(spark):
    wrapped = {
        "agpl-notice": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Affero General"
                       " Public License as published\n# by the Free Software Foundation, either version 3",
        "mpl-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL */",
        "bsd-notice": "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.",
        "mit-text": "\n".join(textwrap.wrap(licences.TEMPLATES["mit-text"], 70)),
        "bsd-text": "\n".join(textwrap.wrap(licences.TEMPLATES["bsd-text"].replace(
            " THIS SOFTWARE IS", " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
            " products derived from this software without specific prior written permission. THIS SOFTWARE IS", 1), 70)),
        "": "This program is free software: you can redistribute it and/or modify it under\nthe terms of the GNU General Public License"
            " as published by the Free Software Foundation",
    }
    before = "int main ( ) { return 0 ; }\n" * 150
    rows = [(label, before + text) for label, text in wrapped.items()]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: set(r.labels.split(",")) - {"gpl", ""} for r in got} == {label: {label} - {""} for label in wrapped}


def test_similar_licences_are_told_apart(spark):
    notices = [
        "Licensed under the Mozilla Public License, Version 2.0", "Licensed under the Educational Community License, Version 2.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "This work is licensed under the GNU Lesser General Public License", "Licensed under the Apache License, Version 2.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ]
    frame = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licences.scan_licences(frame).collect()}
    assert found == {0: "", 1: "", 2: "", 3: "gpl", 4: "apache-2.0", 5: "cc-by-notice"}
