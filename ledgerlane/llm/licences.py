"""Licence notices in documents.

Two searches run over every text.  Fixed phrases are found wherever their words
stand one after the other.  Whole notices are found by an exact set-similarity
join of passages with templates: a text meets a template if somewhere a run of
words, as long as the template and somewhat longer, holds at least a given share
of the template's distinct words.  Line breaks and comment marks do not matter.

Texts are cut into passages of twice the longest run, each starting in the middle
of the one before, so every run lies within a passage.  The join orders the
templates' words by how many documents use them, rarest first.  A passage that
holds ``need`` of a template's ``size`` words holds one of its ``size - need + 1``
rarest, so only these are looked up (prefix filter); passages with fewer than
``need`` words of the vocabulary cannot match (length filter); and where the first
common word stands too late in either list, not enough words are left behind it
(positional filter).  The runs of what remains are counted.

Words are runs of letters and digits, compared in lower case.  Null and empty
texts have no words and no labels.  Rows that repeat id and text get the same
result each.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as projects put them into their files, by the short name of the licence.
TEMPLATES = {
    "agpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the"
                   " GNU Affero General Public License as published by the Free Software Foundation",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd-notice": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    "cc-by-notice": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl-notice": "This work is licensed under the GNU General Public License",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
                " the following conditions are met: Redistributions of source code must retain the above copyright notice, this"
                " list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above"
                " copyright notice, this list of conditions and the following disclaimer in the documentation and/or other"
                " materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
                " \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF"
                " MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR"
                " CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"
                " (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR"
                " BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR"
                " TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF"
                " THE POSSIBILITY OF SUCH DAMAGE.",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
                " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
                " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
                " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
                " conditions: The above copyright notice and this permission notice shall be included in all copies or"
                " substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND,"
                " EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR"
                " PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,"
                " DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN"
                " CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Words without which a notice is that of another licence.
TELLING = {
    "agpl-notice": "affero", "apache-2.0": "apache", "bsd-notice": "bsd", "cc-by-notice": "attribution",
    "gpl-notice": "general", "mit": "mit", "mpl-2.0": "mozilla",
}
#: Words that make a notice that of another licence.
FOREIGN = {
    "cc-by-notice": ("noncommercial", "commercial", "noderivatives", "noderivs", "derivatives", "sharealike", "alike"),
    "gpl-notice": ("affero", "lesser", "library"),
}
CONTAINMENT = 0.85
MAX_TEMPLATE_WORDS = 10_000
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BETWEEN), lambda w: w != "")


def _places(words: Column, phrase: list[str]) -> Column:
    """Where the words of ``phrase`` stand one after the other."""
    def here(i: Column) -> Column:
        found = F.get(words, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            found &= F.coalesce(F.get(words, i + k) == word, F.lit(False))
        return found

    none = F.array().cast("array<int>")
    return F.when(F.array_contains(words, phrase[0]), F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)).otherwise(none)


def find_phrases(texts: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """``texts`` (key, words) as key, n_words, and for all phrases n_base, first_word, last_word and base_labels."""
    split = [(p.split(), label) for p, label in phrases.items()]
    found = texts.select("key", F.size("words").cast("long").alias("n_words"),
                         *[_places(F.col("words"), p).alias(f"p{i}") for i, (p, _) in enumerate(split)])
    columns = [F.col(f"p{i}") for i in range(len(split))]
    labels = F.array(*[F.when(F.size(c) > 0, label) for c, (_, label) in zip(columns, split)])
    return found.select("key", "n_words", F.flatten(F.array(*columns)).alias("at"), F.array_compact(labels).alias("base")).select(
        "key", "n_words", F.size("at").cast("long").alias("n_base"), F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"), "base",
    )


def _templates(templates: dict[str, str], containment: float, spark: SparkSession) -> tuple[DataFrame, list[str]]:
    """(label, words, size, need, run, telling, foreign) and the words of all templates; ``run`` is how many words may hold a notice."""
    literal = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(_run(text, containment)).alias("run"),
                                 F.lit(TELLING.get(label)).cast("string").alias("telling"),
                                 F.array(*map(F.lit, FOREIGN.get(label, ()))).cast("array<string>").alias("foreign")) for label, text in templates.items()])
    frame = spark.range(1).select(F.inline(literal)).select("label", "run", "telling", "foreign", F.array_distinct(_words(F.col("text"))).alias("words"))
    frame = frame.select("*", F.size("words").alias("size"))
    frame = frame.select("*", F.ceil(F.col("size") * containment - 1e-9).cast("int").alias("need"))
    vocabulary = [r[0] for r in frame.select(F.explode("words")).distinct().limit(MAX_TEMPLATE_WORDS + 1).collect()]
    if len(vocabulary) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have over {MAX_TEMPLATE_WORDS} distinct words")
    return frame, sorted(vocabulary)


def find_notices(documents: DataFrame, templates: dict[str, str], containment: float) -> DataFrame:
    """``documents`` (key, text): key, label and containment of every template that the text meets."""
    spark = documents.sparkSession
    frame, vocabulary = _templates(templates, containment, spark)
    known = F.array(*map(F.lit, vocabulary))
    # The order of the words: documents that use them, counted over the whole corpus.
    used = documents.select(F.explode(F.array_intersect(_words(F.col("text")), known)).alias("word"))
    counted = {r.word: r["count"] for r in used.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (counted.get(w, 0), w))
    ordered = F.array(*map(F.lit, order))

    longest = max(_run(t, containment) for t in templates.values())
    words = documents.select("key", _words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(longest))
    passages = words.select("key", F.explode(F.transform(starts, lambda s: F.slice("words", s, 2 * longest))).alias("passage"))
    passages = passages.select("key", "passage", F.array_intersect(ordered, F.col("passage")).alias("has"))  # in the order of the first array
    least = min(ceil(len(set(_plain(t))) * containment - 1e-9) for t in templates.values())

    index = frame.select("label", "size", "need", "run", "telling", "foreign", F.array_intersect(ordered, F.col("words")).alias("wants"))
    index = index.select("*", F.posexplode(F.slice("wants", F.lit(1), F.col("size") - F.col("need") + 1)).alias("place", "word"))
    rare = F.array(*[F.lit(r.word) for r in index.select("word").distinct().collect()])
    looked_up = F.explode(F.array_intersect("has", rare)).alias("word")
    met = passages.where(F.size("has") >= least).select("key", "passage", "has", looked_up).join(F.broadcast(index), "word")
    met = met.withColumn("at", F.array_position("has", F.col("word")) - 1).where(
        (F.size("has") >= F.col("need")) & (F.least(F.size("has") - F.col("at"), F.col("size") - F.col("place")) >= F.col("need"))
    )
    common = F.array_intersect("has", "wants")
    met = met.where((F.size(common) >= F.col("need")) & (F.get(common, F.lit(0)) == F.col("word")))  # each template once

    hits = F.filter(F.transform("passage", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda h: F.array_contains(F.concat("wants", "foreign"), h["word"]))

    def held(first: Column) -> Column:
        """How many of the template's words stand in the run that begins with ``first``."""
        run = F.filter("hits", lambda h: (h["at"] >= first["at"]) & (h["at"] < first["at"] + F.col("run")))["word"]
        right = (F.col("telling").isNull() | F.array_contains(run, F.col("telling"))) & ~F.arrays_overlap(run, "foreign")
        return F.when(right, F.size(F.array_distinct(run))).otherwise(0)

    met = met.select("key", "label", "need", "size", "run", "telling", "foreign", hits.alias("hits"))
    met = met.select("key", "label", "need", "size", F.array_max(F.transform("hits", held)).alias("common"))
    return met.where("common >= need").select("key", "label", (F.col("common") / F.col("size")).alias("containment"))


def _run(template: str, containment: float) -> int:
    return ceil(len(_plain(template)) / containment - 1e-9)


def _plain(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def scan_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Phrases and notices in every row of ``documents`` (doc_id, text and any others).

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the first and last of these, in words from 0), base_labels,
    labels (notices too), and score: 1 where a phrase stands, else the largest
    share of a notice that a run of words holds.
    """
    keyed = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    found = find_phrases(keyed.select("key", _words(F.col("text")).alias("words")), phrases)
    notices = find_notices(keyed, templates, containment).groupBy("key").agg(
        F.collect_set("label").alias("notices"), F.max("containment").alias("containment")
    )
    none = F.array().cast("array<string>")
    labels = F.array_distinct(F.concat("base", F.coalesce("notices", none)))
    return found.join(notices, "key", "left").select(
        "key.doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: licence phrases and notices that its text holds."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
