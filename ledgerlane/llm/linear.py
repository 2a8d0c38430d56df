"""Logistic regression over hashed word and character n-grams.

A text's features are the hashes of its words, of pairs of neighbouring words,
and of all runs of three to five bytes within words.  Models are fitted on the
driver from a sample of bounded size, whose features Spark tasks extract; they
are a few megabytes, whatever the corpus holds, and are applied to Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.textspans import Texts, eight_bytes, runs_of_words, scramble, slices, word_owner

BITS = 18
#: Lengths of the runs of bytes within words that are features.
GRAM_BYTES = (3, 4, 5)
PART_WORDS = 1 << 17
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def features(texts: Texts, ignore_case: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, feature) pairs, one for every occurrence, in parts of bounded size unless a word is huge."""
    if ignore_case:
        texts.data = _LOWER[texts.data]
    words, owner = texts.word_hashes(), word_owner(texts.first)
    at, pairs = runs_of_words(words, texts.first, 2)
    eights = eight_bytes(texts.data)
    yield owner, _index(words)
    yield owner[at], _index(pairs)
    for begin in range(0, len(words), PART_WORDS):
        part = slice(begin, begin + PART_WORDS)
        sizes = texts.ends[part] - texts.starts[part]
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())  # bytes up to the end of the word
        places = np.repeat(texts.ends[part], sizes) - left
        owners = np.repeat(owner[part], sizes)
        for size in GRAM_BYTES:
            inside = left >= size
            grams = eights[places[inside]] << np.uint64(64 - 8 * size)
            yield owners[inside], _index(scramble(grams | np.uint64(size)))


def _index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _scale(counts: np.ndarray) -> np.ndarray:
    return 10 / np.maximum(1, counts)


@dataclass
class Sample:
    """Features of labelled texts: distinct pairs of row and feature, and how often each occurs."""

    rows: int
    owner: np.ndarray
    index: np.ndarray
    count: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.bincount(self.owner, weights=self.count, minlength=self.rows)

    def only(self, chosen: np.ndarray) -> Sample:
        place = (np.cumsum(chosen) - 1).astype(np.int32)
        own = chosen[self.owner]
        return Sample(int(chosen.sum()), place[self.owner[own]], self.index[own], self.count[own])


@dataclass
class Model:
    """``weights`` of the hashed features, ``extra`` of further columns, and a calibration of the sum."""

    weights: np.ndarray
    extra: np.ndarray
    bias: float
    scaled: bool
    slope: float = 1.0
    shift: float = 0.0

    def sums(self, sample: Sample, extra: np.ndarray) -> np.ndarray:
        """Per row of ``sample``, the weights of its features and of ``extra``."""
        total = np.bincount(sample.owner, weights=self.weights[sample.index] * sample.count, minlength=sample.rows)
        return (total * _scale(sample.sizes()) if self.scaled else total) + extra @ self.extra + self.bias

    def probabilities(self, weighed: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """Of texts with these sums of feature weights."""
        return _sigmoid(self.slope * (weighed + extra @ self.extra + self.bias) + self.shift)


def weigh(models: list[Model], texts: Texts, ignore_case: bool) -> np.ndarray:
    """For each model, the sum of the feature weights of every text."""
    sums, counts = np.zeros((len(models), texts.count)), np.zeros(texts.count)
    for owner, index in features(texts, ignore_case):
        counts += np.bincount(owner, minlength=texts.count)
        for k, model in enumerate(models):
            sums[k] += np.bincount(owner, weights=model.weights[index], minlength=texts.count)
    return np.stack([s * _scale(counts) if m.scaled else s for m, s in zip(models, sums)])


def contrast(sample: Sample, target: np.ndarray) -> np.ndarray:
    """For each feature, by how many standard errors it is more frequent in rows of the target class than in others."""
    high = (target > 0)[sample.owner]
    a, b = (np.bincount(sample.index[h], minlength=1 << BITS) + 0.5 for h in (high, ~high))
    n, m = target.sum() + 1, (1 - target).sum() + 1
    return (np.log(a / n) - np.log(b / m)) / np.sqrt(1 / a + 1 / b)


def fit(sample: Sample, target: np.ndarray, extra: np.ndarray | None = None, scaled: bool = False,
        penalty: float = 1e-4, steps: int = 150, rate: float = 0.1, sigmas: float = 2.5) -> Model:
    """Weights that minimise the log loss plus ``penalty`` times their squares.

    Only features whose share of texts differs between the classes by more
    than ``sigmas`` standard errors get a weight.  ``scaled`` divides a text's
    sum by its number of features, so that length does not count.
    """
    extra = np.zeros((sample.rows, 0)) if extra is None else extra
    telling = np.flatnonzero(np.abs(contrast(sample, target)) > sigmas)
    place = np.full(1 << BITS, -1, dtype=np.int32)
    place[telling] = np.arange(len(telling))
    index = place[sample.index]
    kept = index >= 0
    owner, index = sample.owner[kept], index[kept]
    scale = _scale(sample.sizes()) if scaled else np.ones(sample.rows)
    count, n = sample.count[kept] * scale[owner], len(telling)
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    values = np.zeros(n + extra.shape[1] + 1)
    values[-1] = np.log(share / (1 - share))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    part = np.empty(len(index))  # used again in every step, as it is as long as all features of the texts
    for step in range(1, steps + 1):
        np.multiply(np.take(values, index, out=part, mode="clip"), count, out=part)
        total = np.bincount(owner, weights=part, minlength=sample.rows) + extra @ values[n:-1] + values[-1]
        error = (_sigmoid(total) - target) / sample.rows
        np.multiply(np.take(error, owner, out=part, mode="clip"), count, out=part)
        slope = np.concatenate([np.bincount(index, weights=part, minlength=n), extra.T @ error, [error.sum()]])
        slope[:-1] += penalty * values[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[telling] = values[:n]
    return Model(weights, values[n:-1], float(values[-1]), scaled)


def calibrate(model: Model, sums: np.ndarray, target: np.ndarray) -> None:
    """Fit slope and shift so that the probabilities match the shares seen in held-out rows (Platt scaling)."""
    high, low = target.sum(), (1 - target).sum()
    soft = np.where(target > 0, (high + 1) / (high + 2), 1 / (low + 2))
    columns, values = np.stack([sums, np.ones_like(sums)]), np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(values @ columns)
        curve = (columns * (p * (1 - p))) @ columns.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, columns @ (p - soft) + 1e-3 * (values - [1.0, 0.0]))
        values = values - np.clip(step, -1, 1)
    model.slope, model.shift = float(max(values[0], 1e-3)), float(values[1])


def _joined(column: pa.BinaryArray | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all values of ``column``, one after the other."""
    parts = []
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        _, offsets, data = chunk.buffers()
        if len(chunk) and data is not None:
            first, last = np.frombuffer(offsets, np.int32)[[chunk.offset, chunk.offset + len(chunk)]]
            parts.append(np.frombuffer(data, np.uint8)[first:last].view(kind))
    return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, kind), *parts])


def labelled_sample(documents: DataFrame, labels: DataFrame, columns: list[str], limit: int,
                    ignore_case: bool) -> tuple[Sample, list]:
    """Features and labels of at most ``limit`` documents with a label, spread evenly over the ids.

    ``columns`` are columns of ``labels`` or expressions over it and ``text``.
    """
    chosen = labels.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    source = texts.select("doc_id", *[F.expr(c).cast("double").alias(f"y{i}") for i, c in enumerate(columns)], "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [np.unique(own << BITS | index, return_counts=True) for own, index in features(Texts(part.column("text")), ignore_case)]
                both, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
                times = np.bincount(place, weights=np.concatenate([f[1] for f in found]))
                cuts = np.searchsorted(both >> BITS, np.arange(part.num_rows + 1))
                index, times = (both & ((1 << BITS) - 1)).astype(np.int32), times.astype(np.float32)
                found = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (index, times)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], [*part.schema.names[:-1], "found", "times"])

    names = ["doc_id long", *(f"y{i} double" for i in range(len(columns))), "found binary", "times binary"]
    rows = source.mapInArrow(extract, ", ".join(names)).toArrow().sort_by("doc_id")
    # The arrays look into the collected table, which is the largest thing here, and copy none of it.
    index, times = (_joined(rows.column(c).combine_chunks(), kind) for c, kind in (("found", np.int32), ("times", np.float32)))
    sizes = pc.binary_length(rows.column("found")).to_numpy() // 4
    sample = Sample(len(sizes), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), index, times)
    return sample, [rows.column(f"y{i}").to_numpy() for i in range(len(columns))]
