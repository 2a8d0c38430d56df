"""Quality rules: countable defects of a text, and a classifier trained on labelled documents.

The counts need no model: characters in words, symbols, repeated lines and
repeated runs of words.  The verdict also asks a logistic regression over
hashed word and character n-grams, trained on the labelled rows.  Its
probabilities are calibrated on rows held out from training and compared
with a fixed threshold.

Null texts count as empty: no words, so they fail the rules.  Without labels
of both kinds there is nothing to learn, and the rules alone decide.  Rows
that repeat an id are judged each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlane.llm import linear
from ledgerlane.llm.textspans import Texts, byte_hashes, runs_of_words, scramble, slices, word_owner

MAX_TRAINING_ROWS = 4000
MIN_WORDS = 20
REPEATED_PERCENT = 30
REPEATED_RUN = 8
MIN_PROBABILITY = 0.5
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MEASURES = T.StructType([
    *(T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("base_failed", T.BooleanType()), T.StructField("quality", T.DoubleType()),
    T.StructField("kept", T.BooleanType()),
])


def _seen_before(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of entries in order: whether the owner has an equal one before it, and whether it has another at all."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    before, other = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
    before[order[1:]] = same
    other[order] = np.append(same, False) | np.insert(same, 0, False) if len(owner) else False
    return before, other


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The countable defects of every text."""
    n_words = np.diff(texts.first)
    starts, ends, line_owner = texts.lines()
    words_in = np.searchsorted(texts.starts, ends) - np.searchsorted(texts.starts, starts)
    starts, ends, line_owner = (x[words_in > 0] for x in (starts, ends, line_owner))
    repeated, _ = _seen_before(line_owner, byte_hashes(texts.data, starts, ends))
    at, hashes = runs_of_words(texts.word_hashes(), texts.first, REPEATED_RUN)
    owner = word_owner(texts.first)
    _, twice = _seen_before(owner[at], hashes)
    marks = np.zeros(len(texts.starts) + 1, dtype=np.int64)
    marks[at[twice]] += 1
    marks[at[twice] + REPEATED_RUN] -= 1
    covered = np.cumsum(marks)[:-1] > 0
    return {
        "n_words": n_words,
        "word_chars": texts.sums(texts.in_word & (texts.data & 0xC0 != 0x80)),
        "n_symbols": texts.sums(_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_owner[repeated], minlength=texts.count),
        "n_repeat_words": np.bincount(owner[covered], minlength=texts.count),
    }


def train(documents: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_ROWS) -> linear.Model | None:
    """The calibrated classifier of good texts, from at most ``limit`` labelled rows; None without both kinds."""
    known = labels.where(F.col("quality").isNotNull())
    sample, (target,) = linear.labelled_sample(documents, known, ["quality"], limit, ignore_case=False)
    if not 0 < target.sum() < len(target):
        return None
    held_out = scramble(np.arange(len(target))) % np.uint64(4) == 0
    apart = sample.only(held_out)
    none = np.zeros((apart.rows, 0))
    trial = linear.fit(sample.only(~held_out), target[~held_out], scaled=True)
    model = linear.fit(sample, target, scaled=True)
    linear.calibrate(model, trial.sums(apart, none), target[held_out])
    return model


def judge(documents: DataFrame, model: linear.Model | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``documents`` with their counts, ``base_failed``, the ``quality`` probability and the verdict ``kept``.

    Columns of these names are replaced.
    """
    given = documents.drop(*_MEASURES.names)
    schema = T.StructType([*given.schema, *_MEASURES])
    arrow = to_arrow_schema(schema)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                found = measure(texts)
                n = found["n_words"]
                found["base_failed"] = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > REPEATED_PERCENT * n)
                found["quality"] = np.ones(texts.count)
                if shared.value is not None:
                    (weighed,) = linear.weigh([shared.value], texts, ignore_case=False)
                    found["quality"] = shared.value.probabilities(weighed, np.zeros((texts.count, 0)))
                found["kept"] = ~found["base_failed"] & (found["quality"] >= min_probability)
                made = [pa.array(found[f.name]).cast(f.type) for f in list(arrow)[len(part.columns):]]
                yield pa.RecordBatch.from_arrays(
                    [*(c.cast(f.type) for c, f in zip(part.columns, arrow)), *made], schema=arrow
                )

    return given.mapInArrow(run, schema)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its countable defects, the classifier's probability and whether it stays."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge(documents, train(documents, labels)).drop("text")
