"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes.  Documents whose fingerprints differ in few bits are linked,
and links are followed to whole groups.

Links are found exactly.  The fingerprint is cut into bands; two fingerprints
that differ in at most ``distance`` bits agree on all bands but ``distance`` of
them, so each distinct fingerprint is filed once for every choice of bands to
leave out.  Files hold at most as many fingerprints as the bands left out can
spell, whatever the corpus holds.

Within a file, fingerprints are compared many at a time: their bit planes are
stored as long integers (bit *i* of plane *b* is bit *b* of fingerprint *i*).
Shifting the planes by *d* lines up every fingerprint with its *d*-th
successor; the differing bits of all these pairs are added in carry-save
counters, one plane after the other, and the comparison is abandoned once no
pair is left within the distance.

Texts are lower-cased in A-Z only.  Texts with fewer words than a shingle have
one shingle, all their words; null texts and texts without words have the
fingerprint zero, and are linked like any others.  Rows that share an id are
told apart by their texts; a null id names a group only if it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.rows import pick
from ledgerlane.llm.textspans import Texts, slices
from ledgerlane.operators.components import connected_components
from ledgerlane.session import materialize

SHINGLE = 3
DISTANCE = 2
BANDS = 8
_VOTES = 1 << 16
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _fingerprint(words: list[bytes], shingle: int) -> int:
    """The majority vote of the shingles' XXH64 hashes (seed 42)."""
    from xxhash import xxh64_intdigest

    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, dtype=np.int64)
    for begin in range(0, n, _VOTES):
        end = min(n, begin + _VOTES)
        hashes = np.fromiter(
            (xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in range(begin, end)), np.uint64, end - begin
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                data = _LOWER[texts.data].tobytes()
                bounds = texts.offsets.tolist()
                made = [_fingerprint(data[a:b].split(), shingle) for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(made, pa.int64())], ["doc_id", "text_hash", "bits"]
                )

    return run


def _planes(bits: np.ndarray) -> list[int]:
    """The bit planes in which the fingerprints differ, as integers with one bit for each fingerprint."""
    varying = int(np.bitwise_or.reduce(bits) ^ np.bitwise_and.reduce(bits))
    return [
        int.from_bytes(np.packbits((bits >> np.uint64(b)) & np.uint64(1) != 0, bitorder="little").tobytes(), "little")
        for b in range(64) if varying >> b & 1
    ]


def close_successors(planes: list[int], pairs: int, step: int, distance: int) -> int:
    """Of the pairs (i, i + step) whose bit i is set in ``pairs``, those that differ in at most ``distance`` planes."""
    counters = [0] * (distance + 1).bit_length()
    limit = distance + 1
    for plane in planes:
        carry = (plane ^ (plane >> step)) & pairs
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
            if not carry:
                break
        # Pairs whose count has reached the limit drop out, so no counter overflows.
        reached = pairs
        for k, counter in enumerate(counters):
            reached &= counter if limit >> k & 1 else ~counter
        if reached:
            pairs &= ~reached
            counters = [c & pairs for c in counters]
            if not pairs:
                return 0
    return pairs


def _set_bits(number: int, size: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(number.to_bytes(size // 8 + 1, "little"), np.uint8), bitorder="little"))


def linked(files: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints in the same file within ``distance``; equal files stand together."""
    same = files[1:] == files[:-1]
    # Only fingerprints that share a file with another are compared.
    shared = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
    if not len(shared):
        return shared, shared
    files, bits = files[shared], bits[shared]
    planes = _planes(bits)
    next_same = int.from_bytes(np.packbits(files[1:] == files[:-1], bitorder="little").tobytes(), "little")
    pairs, step, left, right = next_same, 1, [], []
    while pairs:
        at = _set_bits(close_successors(planes, pairs, step, distance), len(files))
        left.append(at)
        right.append(at + step)
        pairs &= next_same >> step
        step += 1
    return shared[np.concatenate(left)], shared[np.concatenate(right)]


def _compare(distance: int, masks: list[int]):
    """Links of sorted (choice, key, bits) rows; files may span batches, so the last one waits for more rows."""
    masks = np.array(masks, dtype=np.uint64)

    def links(table: pa.Table) -> pa.RecordBatch:
        choice, key, bits = (table.column(c).to_numpy() for c in ("choice", "key", "bits"))
        signed, bits = bits, bits.view(np.uint64)
        ends = np.flatnonzero((choice[1:] != choice[:-1]) | (key[1:] != key[:-1]))
        files = np.zeros(len(key), dtype=np.int64)
        files[ends + 1] = 1
        a, b = linked(np.cumsum(files), bits, distance)
        # A link is found in every file that both share; it counts in the first.
        apart, first = bits[a] ^ bits[b], np.full(len(a), len(masks))
        for k in range(len(masks) - 1, -1, -1):
            first[(apart & masks[k]) == 0] = k
        own = first == choice[a]
        return pa.RecordBatch.from_arrays([pa.array(signed[a[own]]), pa.array(signed[b[own]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for begin in range(0, batch.num_rows, 1 << 14):
                part = pa.Table.from_batches([batch.slice(begin, 1 << 14)])
                table = part if waiting is None else pa.concat_tables([waiting, part])
                choice, key = table.column("choice").to_numpy(), table.column("key").to_numpy()
                other = np.flatnonzero((choice != choice[-1]) | (key != key[-1]))
                whole = int(other[-1]) + 1 if len(other) else 0
                if whole:
                    yield links(table.slice(0, whole))
                waiting = table.slice(whole)
        if waiting is not None and waiting.num_rows:
            yield links(waiting)

    return run


def _band_masks(distance: int, bands: int) -> list[int]:
    """For every choice of ``distance`` bands to leave out, the bits of the other bands."""
    cuts = [64 * k // bands for k in range(bands + 1)]
    spans = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    full = (1 << 64) - 1
    return [full & ~sum(out) for out in combinations(spans, distance)]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE, bands: int = BANDS) -> DataFrame:
    """(a, b): every pair of the distinct fingerprints ``prints`` (bits) that differ in at most ``distance`` bits, once."""
    masks = _band_masks(distance, bands)
    keys = F.array(*[F.col("bits").bitwiseAND(F.lit(_signed(m))) for m in masks])
    filed = prints.select("bits", F.posexplode(keys).alias("choice", "key"))
    ordered = filed.repartition("choice", "key").sortWithinPartitions("choice", "key", "bits")
    return ordered.mapInArrow(_compare(distance, masks), "a long, b long")


def group_near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The group of every row of ``documents`` (doc_id, text and any others).

    Returns doc_id, ``text_hash`` (which tells rows of one id apart), the
    fingerprint ``bits``, ``component_id`` (the smallest id that links lead
    to, the row's own included) and ``kept``, true for the row of that id.
    """
    prints = materialize(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
        .mapInArrow(_fingerprints(shingle), "doc_id long, text_hash long, bits long")
    )
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = materialize(prints.groupBy("bits").agg(F.min(row).alias("first")))
    links = connected_components(fingerprint_links(distinct.select("bits"), distance))
    roots = distinct.join(links.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("root")
    )
    groups = roots.groupBy("root").agg(F.min("first").alias("first"))
    named = roots.drop("first").join(groups, "root").select("bits", "first")
    return prints.join(named, "bits").select(
        "doc_id", "text_hash", "bits", F.col("first.doc_id").alias("component_id"), (row == F.col("first")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group: that of the smallest id."""
    return pick(documents, group_near_duplicates(documents).where("kept"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint and the group of near-duplicates it belongs to."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_duplicates(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
