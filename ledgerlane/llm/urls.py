"""URL filters: rules for hosts and paths, and a classifier of words for every URL that no rule covers.

A host's name is often several words written together.  The words of the pages'
own text say how common each word is, and the likeliest way to cut a name into
them is found by dynamic programming (Viterbi).  A multinomial naive Bayes
classifier then scores the words of host and path.  It learns from all URLs: those
whose host holds a word that names an unwanted trade are its bad examples, the others its good
ones, so words that keep such company count too.

Hosts are cut once each, and joined back to pages and names over ``SHARES`` parts
of each key, as one host may hold a third of all pages.  The classifier keeps its
counts in ``2**BITS`` hashed places, whatever the corpus holds.

A null URL, or one without ``://``, has an empty host and path, and no words: it is allowed.
Rows that repeat an id are judged each by its own URL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerlane.session import materialize

BITS = 18
LONGEST_WORD = 20
SHARES = 16
PRIOR_WEIGHT = 100.0
NAMED_OFTEN = 1000

#: Words that name trades which blocklists of web pages commonly cover.
UNWANTED_WORDS = (
    "adult", "ads", "bet", "bets", "betting", "casino", "casinos", "escort", "escorts", "gambling", "jackpot",
    "lottery", "malware", "payday", "pharmacy", "phishing", "pills", "poker", "porn", "roulette", "sex", "slots",
    "spam", "torrent", "torrents", "viagra", "warez", "xxx",
)


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty where there is no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null when none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _join_spread(many: DataFrame, one: DataFrame, key: str) -> DataFrame:
    """``many`` with the one row of its key, each key dealt out over ``SHARES`` parts."""
    dealt = many.withColumn("share", F.pmod(F.xxhash64(*many.columns), F.lit(SHARES)))
    copied = one.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)).cast("array<long>")))
    return dealt.join(copied, [key, "share"], "left").drop("share")


def _letters(text: Column) -> Column:
    """The runs of letters in ``text``, in lower case."""
    return F.filter(F.split(F.lower(text), r"\P{L}+"), lambda w: w != "")


def word_counts(pages: DataFrame, known: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """(word, times) over the text of all pages; the ``known`` words count as common ones."""
    words = pages.select(F.explode(_letters(F.regexp_replace("html", "<[^>]*>", " "))).alias("word"))
    given = pages.sparkSession.createDataFrame([(w, NAMED_OFTEN) for w in known], "word string, times long")
    counted = words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("times"))
    return counted.unionByName(given).groupBy("word").agg(F.sum("times").alias("times"))


def cut_name(name: str, costs: dict[tuple[int, int], float], unknown: float) -> list[str]:
    """``name`` cut into its likeliest words.

    ``costs`` are negative log probabilities by start and length; any other
    piece costs ``unknown``, and ten times its probability less for each letter.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min(
            (best[start][0] + costs.get((start, end - start), unknown + (end - start - 1) * math.log(10)), start)
            for start in range(max(0, end - LONGEST_WORD), end)
        ))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _name_cutter(total: int):
    def cut(name: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, pieces in zip(name, found):
            known = () if pieces is None else pieces
            costs = {(p["start"], p["size"]): math.log(total / p["times"]) for p in known}
            out.append(cut_name(text, costs, math.log(total)))
        return pd.Series(out)

    return pandas_udf(cut, "array<string>")


def segment_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``hosts`` (host, once each) with the ``words`` of their names, in order; ``counts`` as from ``word_counts``."""
    names = hosts.select("host", F.posexplode(_letters(F.col("host"))).alias("nth", "name"))
    distinct = names.select("name").distinct()
    pieces = distinct.select("name", F.length("name").alias("length"), F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start"))
    longest = F.least(F.lit(LONGEST_WORD), F.col("length") - F.col("start"))
    pieces = pieces.where(longest >= 2).select("name", "start", F.explode(F.sequence(F.lit(2), longest)).alias("size"))
    pieces = pieces.withColumn("word", F.substring("name", F.col("start") + 1, F.col("size")))
    used = counts.join(pieces.select("word").distinct(), "word", "left_semi")
    found = _join_spread(pieces, used, "word").where("times IS NOT NULL").groupBy("name").agg(
        F.collect_list(F.struct("start", "size", "times")).alias("found")
    )
    total = counts.agg(F.sum("times")).first()[0] or 1
    cut = distinct.join(found, "name", "left").select("name", _name_cutter(total)("name", "found").alias("words"))
    together = F.flatten(F.sort_array(F.collect_list(F.struct("nth", "words")))["words"])
    words = _join_spread(names, cut, "name").groupBy("host").agg(together.alias("words"))
    return hosts.join(words, "host", "left").select("host", F.coalesce("words", F.array().cast("array<string>")).alias("words"))


def path_tokens(path: Column) -> Column:
    """Words of a path in lower case; every number is the same word."""
    return F.filter(F.split(F.regexp_replace(F.lower(path), "[0-9]+", "0"), r"[^\p{L}0]+"), lambda w: w != "")


def _places(tokens: Column, kind: str) -> Column:
    """The hashed place of every token; host and path words are told apart."""
    return F.transform(tokens, lambda w: F.shiftrightunsigned(F.xxhash64(F.lit(kind), w), 64 - BITS).cast("int"))


@dataclass
class NaiveBayes:
    """``weights``: how much each hashed word speaks for an unwanted URL; ``prior``: log odds before any word."""

    weights: np.ndarray
    prior: float

    def score(self, places: Column) -> Column:
        """The sum of the weights of all places."""
        weights = self.weights

        def add(found: pd.Series) -> pd.Series:
            return pd.Series([float(weights[np.asarray(p, dtype=np.int64)].sum()) for p in found])

        return pandas_udf(add, "double")(places)


def train(urls: DataFrame) -> NaiveBayes:
    """The classifier from all ``urls`` (places: of their words; bad: whether it is a bad example).

    A word's probability in a class is drawn towards its share of all words,
    with the weight of ``PRIOR_WEIGHT`` words.  Without examples of both kinds every
    word has weight zero and nothing is unwanted.
    """
    rows = urls.groupBy("bad").count().collect()
    n = {bool(r["bad"]): r["count"] for r in rows}
    counts = np.zeros((2, 1 << BITS))
    places = urls.select("bad", F.explode("places").alias("place")).groupBy("place").agg(
        F.count_if(~F.col("bad")).alias("good"), F.count_if("bad").alias("bad")
    ).toPandas()
    counts[0, places["place"]], counts[1, places["place"]] = places["good"], places["bad"]
    if not n.get(True) or not n.get(False):
        return NaiveBayes(np.zeros(1 << BITS), -1.0)
    share = counts.sum(axis=0) / max(1, counts.sum())
    good, bad = ((c + PRIOR_WEIGHT * share) / (c.sum() + PRIOR_WEIGHT) for c in counts)
    seen = share > 0
    weights = np.zeros(1 << BITS)
    weights[seen] = np.log(bad[seen] / good[seen])
    return NaiveBayes(weights, math.log(n[True] / n[False]))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, unwanted: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html) judged by its URL.

    Returns page_id, host, path, ``rule`` (the longest that fits, else null),
    ``verdict`` (allow or block: the rule's, else the classifier's), the host's
    ``words`` and ``score``, the log odds of an unwanted URL.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    counts = materialize(word_counts(pages, unwanted))
    words = materialize(segment_hosts(read.select("host").distinct(), counts))
    known = words.select(
        "host", "words", _places(F.col("words"), "host").alias("of_host"),
        F.arrays_overlap("words", F.array(*[F.lit(w) for w in unwanted])).alias("bad"),
    )
    urls = _join_spread(read, known, "host").withColumn(
        "places", F.concat("of_host", _places(path_tokens(F.col("path")), "path"))
    )
    model = train(urls)
    judged = urls.select(
        "page_id", "host", "path", "words", longest_rule(rules, F.col("host"), F.col("path")).alias("found"),
        (model.score(F.col("places")) + model.prior).alias("score"),
    )
    guessed = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", guessed).alias("verdict"), "words", "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of the table of pages judged by its URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
