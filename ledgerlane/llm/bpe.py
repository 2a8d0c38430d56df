"""Byte-level byte-pair encoding and decoding.

A text is split by a pattern, and each match is merged by itself: as long as
two neighbouring tokens form a token of the vocabulary, the pair with the
smallest rank, the leftmost of equals, becomes one.  Many matches are merged at
once.  They are sorted by length into padded matrices, one row each; in every
round each row merges its best pair and closes the gap, and rows without a
pair leave.  The rank of a pair comes from a hash table held in arrays.

Matches of over ``LONGEST`` bytes, for which a matrix would take time with the
square of the length, are merged in the same order with a heap instead.

Null texts count as empty and have no tokens.  No token is treated specially.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlane.llm.pieces import ChunkEncoder, gather, worker_encoder
from ledgerlane.llm.textspans import Texts, scramble, slices

#: Contractions, then letters, digits and other characters with a space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
LONGEST = WIDTHS[-1]
_NONE = np.iinfo(np.int32).max
_EMPTY = np.uint64(2**64 - 1)


def read_tokens(content: bytes) -> list[bytes]:
    """The bytes of every token of a rank file, by rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class Merges:
    """The vocabulary of a rank file, and the rank of every pair of tokens that forms a third."""

    def __init__(self, content: bytes):
        self.tokens = read_tokens(content)
        ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        left, right, made = [], [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    made.append(rank)
        bits = max(4, (4 * len(made)).bit_length())
        self.shift, self.keys = np.uint64(64 - bits), np.full(1 << bits, _EMPTY)
        self.ranks = np.full(1 << bits, _NONE, dtype=np.int32)
        keys, made = self._key(np.array(left, np.int64), np.array(right, np.int64)), np.array(made, np.int32)
        slot, waiting = self._slot(keys), np.arange(len(keys))
        while len(waiting):  # of those that want a free slot the first gets it, the others try the next
            free = waiting[self.keys[slot[waiting]] == _EMPTY]
            _, first = np.unique(slot[free], return_index=True)
            won = free[first]
            self.keys[slot[won]], self.ranks[slot[won]] = keys[won], made[won]
            waiting = np.setdiff1d(waiting, won, assume_unique=True)
            slot[waiting] = (slot[waiting] + 1) % len(self.keys)

    @staticmethod
    def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (scramble(keys) >> self.shift).astype(np.int64)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair forms; the largest integer where there is none or one is padding (-1)."""
        keys = self._key(a, b)
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.ranks[slot], _NONE)
        open_ = np.flatnonzero((found != keys) & (found != _EMPTY))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found != _EMPTY)]
        out[(a < 0) | (b < 0)] = _NONE
        return out

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """The merged tokens of every row; rows are filled up with -1."""
        result = np.full_like(tokens, -1)
        row = np.arange(len(tokens))
        ranks = self.rank(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(tokens), tokens.shape[1] - 1)
        while True:
            best = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            made = ranks[np.arange(len(row)), best] if ranks.shape[1] else np.full(len(row), _NONE)
            over = made == _NONE
            result[row[over], : tokens.shape[1]] = tokens[over]
            if over.all():
                return result
            row, tokens, ranks, best, made = (x[~over] for x in (row, tokens, ranks, best, made))
            at = np.arange(len(row))
            tokens[at, best] = made
            tokens = self._without(tokens, best + 1)
            ranks = self._without(ranks, best)
            if not ranks.shape[1]:
                continue
            before, after = best > 0, best < ranks.shape[1]
            i, j = at[before], best[before] - 1
            ranks[i, j] = self.rank(tokens[i, j], tokens[i, j + 1])
            i, j = at[after], best[after]
            ranks[i, j] = self.rank(tokens[i, j], tokens[i, j + 1])

    @staticmethod
    def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
        """``matrix`` without one entry of each row."""
        stays = np.ones(matrix.shape, bool)
        stays[np.arange(len(matrix)), column] = False
        return matrix[stays].reshape(len(matrix), matrix.shape[1] - 1)

    def _merge_long(self, piece: bytes) -> list[int]:
        tokens = self.of_byte[np.frombuffer(piece, np.uint8)]
        ranks = self.rank(tokens[:-1], tokens[1:])
        tokens, size = tokens.tolist(), len(tokens)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i, tokens[i], tokens[i + 1]) for i, r in enumerate(ranks.tolist()) if r != _NONE]
        heapify(heap)

        def offer(i: int) -> None:
            if i >= 0 and after[i] < size:
                a, b = tokens[i], tokens[after[i]]
                rank = int(self.rank(np.array([a]), np.array([b]))[0])
                if rank != _NONE:
                    heappush(heap, (rank, i, a, b))

        while heap:
            rank, i, a, b = heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= size or tokens[j] != b:
                continue  # one of the two has been merged meanwhile
            tokens[i], tokens[j], after[i] = rank, -1, after[j]
            if after[j] < size:
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [t for t in tokens if t >= 0]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens, and for every piece where its own begin and how many they are."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        begins, sizes = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        found, total = [np.zeros(0, np.int32)], 0
        for low, width in zip((0, *WIDTHS), WIDTHS):
            chosen = np.flatnonzero((lengths > low) & (lengths <= width))
            for part in np.array_split(chosen, 1 + len(chosen) * width // (1 << 20)):
                padded = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in part.tolist()]), np.uint8)
                tokens = self.of_byte[padded].reshape(len(part), width)
                tokens[np.arange(width) >= lengths[part, None]] = -1
                merged = self._merge_rows(tokens)
                sizes[part] = (merged >= 0).sum(axis=1)
                begins[part] = total + np.cumsum(sizes[part]) - sizes[part]
                found.append(merged[merged >= 0])
                total += len(found[-1])
        for i in np.flatnonzero(lengths > LONGEST).tolist():
            found.append(np.array(self._merge_long(pieces[i]), np.int32))
            begins[i], sizes[i] = total, len(found[-1])
            total += len(found[-1])
        return np.concatenate(found), begins, sizes


def _chunk_encoder(merges: Merges, pattern: str) -> ChunkEncoder:
    find = regex.compile(pattern).findall

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [find(c) for c in chunks]
        pieces = list(chain.from_iterable(split))
        distinct = dict(zip(dict.fromkeys(pieces), count()))
        ids, begins, sizes = merges.merge([p.encode() for p in distinct])
        which = np.fromiter(map(distinct.__getitem__, pieces), np.int64, len(pieces))
        total = np.concatenate([[0], np.cumsum(sizes[which])])
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))])
        return gather(ids, begins[which], sizes[which]), np.diff(total[bounds])

    return ChunkEncoder(encode)


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the 50,000-token one in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(documents: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """``documents`` (text and any others) with the array ``ids`` of each text's tokens, in place of a column of that name."""
    given = documents.drop("ids")
    schema = T.StructType([*given.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    arrow = to_arrow_schema(schema)
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder("bpe" + pattern, shared.value, lambda: _chunk_encoder(Merges(shared.value), pattern))
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encoder(Texts(part.column("text")))
                made = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [*(c.cast(f.type) for c, f in zip(part.columns, arrow)), made.cast(arrow.field("ids").type)], schema=arrow
                )

    return given.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (ids and any others) with the binary ``decoded``: the bytes that the ids stand for; null ids: no bytes."""
    given = encoded.drop("decoded")
    schema = T.StructType([*given.schema, T.StructField("decoded", T.BinaryType())])
    arrow = to_arrow_schema(schema)
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = read_tokens(shared.value).__getitem__
        for batch in batches:
            for begin in range(0, batch.num_rows, 64):
                part = batch.slice(begin, 64)
                texts = [b"".join(map(token, ids.values.to_numpy(zero_copy_only=False).tolist() if ids.is_valid else ()))
                         for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(part.columns, arrow)),
                                                  pa.array(texts, arrow.field("decoded").type)], schema=arrow)

    return given.mapInArrow(run, schema)


def round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of its tokens, a digest of their ids, and one of what they decode to."""
    ranks = read_ranks()
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode(encode(documents, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
