"""Toxic documents by a chain of classifiers.

Categories are predicted one after the other.  Each link of the chain is a
logistic regression over a text's hashed words and character n-grams and the
probabilities of all earlier categories, so that what is known about one kind
of abuse informs the next.  While training, a link sees earlier probabilities
only from models that were fitted without the row at hand, as it will when
it meets new texts.

The stored labels only tell toxic from clean texts, so the kinds of abuse are
found in them: toxic texts are grouped by which of the features that tell them
from clean ones they share.  A toxic text without such a feature is of no kind.
The last category is the stored label itself and gives the verdict.

Null and empty texts are judged like others and have no features.  Without
labels of both kinds there is nothing to learn, and every probability is null
and nothing is toxic.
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
from ledgerlane.llm.textspans import Texts, scramble, slices

MAX_TRAINING_ROWS = 4000
FOLDS = 2
MIN_PROBABILITY = 0.5

#: Kinds of abuse, found by grouping the texts labelled toxic.
KINDS = 2
CATEGORIES = (*(f"kind_{k + 1}" for k in range(KINDS)), "toxic")
#: At most so many features describe a toxic text while the kinds are found.
TELLING = 300


def kinds_of_abuse(sample: linear.Sample, toxic: np.ndarray, kinds: int = KINDS) -> list[np.ndarray]:
    """For each kind, which rows are of it: spherical k-means over the features typical of toxic rows."""
    contrast = linear.contrast(sample, toxic)
    telling = np.argsort(-contrast, kind="stable")[:TELLING]
    telling = telling[contrast[telling] > 3]
    place = np.full(len(contrast), -1)
    place[telling] = np.arange(len(telling))
    used = place[sample.index] >= 0
    has = np.zeros((sample.rows, len(telling)))
    has[sample.owner[used], place[sample.index[used]]] = 1
    rows = np.flatnonzero((toxic > 0) & has.any(axis=1))
    found = np.zeros((kinds, sample.rows))
    if not len(rows):
        return list(found)
    has = has[rows] / np.linalg.norm(has[rows], axis=1, keepdims=True)
    centres = has[[np.argmax(has @ has.mean(axis=0))]]
    while len(centres) < kinds:  # the row that is least like all centres so far
        centres = np.vstack([centres, has[np.argmin((has @ centres.T).max(axis=1))]])
    for _ in range(20):
        kind = np.argmax(has @ centres.T, axis=1)
        sums = np.stack([has[kind == k].sum(axis=0) for k in range(kinds)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    found[kind, rows] = 1
    return list(found)


def train_chain(sample: linear.Sample, targets: list[np.ndarray], folds: int = FOLDS) -> list[linear.Model]:
    """One model for each category, in order; earlier categories enter as out-of-fold log odds."""
    fold = scramble(np.arange(sample.rows)) % np.uint64(folds)
    earlier, chain = np.zeros((sample.rows, 0)), []
    for target in targets:
        sums = np.zeros(sample.rows)
        for k in range(folds):
            out, own = sample.only(fold == k), fold != k
            model = linear.fit(sample.only(own), target[own], earlier[own])
            sums[~own] = model.sums(out, earlier[~own])
        model = linear.fit(sample, target, earlier)
        linear.calibrate(model, sums, target)
        chain.append(model)
        odds = model.slope * sums + model.shift
        earlier = np.column_stack([earlier, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))])
    return chain


def train(documents: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_ROWS) -> list[linear.Model]:
    """The chain, from at most ``limit`` labelled rows; empty without toxic and clean rows among them."""
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    sample, (toxic,) = linear.labelled_sample(documents, known, ["toxic = 1"], limit, ignore_case=True)
    return train_chain(sample, [*kinds_of_abuse(sample, toxic), toxic]) if 0 < toxic.sum() < len(toxic) else []


def score(documents: DataFrame, chain: list[linear.Model], min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``documents`` with a probability ``p_<category>`` for each category and the verdict ``is_toxic``.

    Columns of these names are replaced.
    """
    names = [f"p_{c}" for c in CATEGORIES]
    given = documents.drop(*names, "is_toxic")
    schema = T.StructType([*given.schema, *(T.StructField(n, T.DoubleType()) for n in names),
                           T.StructField("is_toxic", T.BooleanType())])
    arrow = to_arrow_schema(schema)
    shared = documents.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                if shared.value:
                    known = np.zeros((texts.count, 0))
                    for model, weighed in zip(shared.value, linear.weigh(shared.value, texts, ignore_case=True)):
                        known = np.column_stack([known, model.probabilities(weighed, known)])
                    made = [*(pa.array(known[:, i]) for i in range(len(names))), pa.array(known[:, -1] >= min_probability)]
                else:
                    made = [*(pa.nulls(texts.count, pa.float64()) for _ in names), pa.array(np.zeros(texts.count, bool))]
                yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(part.columns, arrow)), *made], schema=arrow)

    return given.mapInArrow(run, schema)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability of each kind of abuse, and whether it is toxic."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score(documents, train(documents, labels)).drop("text")
