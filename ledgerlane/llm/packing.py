"""Packing of tokenised documents into training sequences of one length.

Every document is encoded and closed with an end token.  Stretches of a full
sequence are cut off its front; what remains is cut into grains and packed with
the remainders of other documents.  A bin of grains is divided into windows by
Karmarkar-Karp differencing: every grain starts as a division of its own, and
the two divisions with the largest imbalance are merged again and again, the
fullest windows of one with the emptiest of the other.  That leaves windows of
nearly equal length.  If one exceeds the capacity all the same, the bin is
divided anew into one window more.

Bins are filled in the order of the rows of a partition and closed just below
a whole number of sequences, so little padding remains; a document may go on in
the next bin.  Nothing is shuffled.  A repeated task makes the same sequences.

Null texts count as empty: their only token is the end token.  Rows with equal
or null ids are packed like others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.pieces import ChunkEncoder, worker_encoder
from ledgerlane.llm.textspans import Texts, slices

CAPACITY = 1024
GRAIN = 256
BIN_WINDOWS = 64
SLACK = 4
END_TOKEN = 0
_BETWEEN = "\ue000|\ue000"
_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balanced(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of every size, by multiway differencing."""
    heap, parent = [], np.arange(len(sizes))
    for i, size in enumerate(sizes.tolist()):
        sums, items = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[-1], items[-1] = size, i
        heap.append((-size, i, sums, items))
    heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, a, own = heappop(heap)
        _, _, b, other = heappop(heap)
        b, other = b[::-1], other[::-1]  # both are sorted: the fullest meet the emptiest
        both = (own >= 0) & (other >= 0)
        parent[other[both]] = own[both]
        sums, items = a + b, np.where(own >= 0, own, other)
        order = np.argsort(sums, kind="stable")
        sums, items = sums[order], items[order]
        heappush(heap, (int(sums[0] - sums[-1]), turn, sums, items))
        turn += 1
    while (parent != parent[parent]).any():
        parent = parent[parent]
    window = np.zeros(len(sizes), np.int64)
    for k, item in enumerate(heap[0][3].tolist() if heap else ()):
        if item >= 0:
            window[item] = k
    return window[parent]


def divide(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of every size so that none exceeds ``capacity``, with as few windows as differencing allows."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balanced(sizes, windows)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window
        windows += 1


class _Packer:
    """Gathers the pieces of a partition's documents and numbers its sequences."""

    def __init__(self, capacity: int, grain: int, partition: int):
        self.capacity, self.grain, self.next = capacity, min(grain, capacity), partition << 40
        self.room = BIN_WINDOWS * (capacity - min(SLACK, capacity // 64))
        self.waiting: list[tuple] = []
        self.size = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._place(doc_id, start, ids[start : start + self.capacity], len(ids), self.next, 0)
            self.next += 1
        while whole < len(ids):
            until = min(len(ids), whole + self.room - self.size)
            parts = -(-(until - whole) // self.grain)
            cuts = whole + np.arange(parts + 1) * (until - whole) // parts
            self.waiting += [(doc_id, a, ids[a:b], len(ids)) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
            self.size += until - whole
            whole = until
            if self.size == self.room:
                self.close()

    def close(self) -> None:
        """Divide the waiting pieces into sequences."""
        if not self.waiting:
            return
        window = divide(np.array([len(p[2]) for p in self.waiting]), self.capacity)
        _, number = np.unique(window, return_inverse=True)
        filled = np.zeros(number.max() + 1, np.int64)
        for (doc_id, start, ids, total), k in zip(self.waiting, number.tolist()):
            self._place(doc_id, start, ids, total, self.next + k, int(filled[k]))
            filled[k] += len(ids)
        self.next += len(filled)
        self.waiting, self.size = [], 0

    def _place(self, doc_id, start, ids, total, sequence, offset) -> None:
        self.rows.append((doc_id, start, len(ids), total, sequence, offset, ids.astype("<u4").tobytes()))

    def take(self) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = [c.split()[0] for c in _SCHEMA.split(", ")]
        columns = zip(*self.rows) if self.rows else [()] * len(kinds)
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        self.rows = []
        return batch


def _encoder(tokenizer: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    # Chunks go in as one text, with a token between them that no merge crosses.
    joined = Tokenizer.from_str(tokenizer)
    joined.add_special_tokens([_BETWEEN])
    between = joined.token_to_id(_BETWEEN)
    special = [t.content for t in model.get_added_tokens_decoder().values()] + [_BETWEEN]

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if any(token in chunk for token in special for chunk in chunks):
            found = [e.ids for e in model.encode_batch_fast(chunks, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.int32), np.array(list(map(len, found)), np.int64)
        ids = np.array(joined.encode_batch_fast([_BETWEEN.join(chunks)], add_special_tokens=False)[0].ids, np.int32)
        cuts = np.concatenate([[-1], np.flatnonzero(ids == between), [len(ids)]])
        return ids[ids != between], np.diff(cuts) - 1

    return ChunkEncoder(encode)


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the 50,000-token one in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, grain: int = GRAIN,
         end_token: int = END_TOKEN) -> DataFrame:
    """The pieces that ``documents`` (doc_id, text) are cut into, with their places in sequences of ``capacity`` tokens.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file.  A
    piece is ``length`` tokens of its document from ``start``, put at
    ``offset`` of sequence ``sequence_id``; ``ids`` holds them as little-endian
    32-bit integers, and ``doc_tokens`` counts the whole document's.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder("packing", shared.value, lambda: _encoder(shared.value))
        packer = _Packer(capacity, grain, TaskContext.get().partitionId())
        for batch in batches:
            for part in slices(batch, "text"):
                ids, bounds = encoder(Texts(part.column("text")))
                for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds, bounds[1:]):
                    packer.add(doc_id, np.append(ids[a:b], np.int32(end_token)))
                yield packer.take()
        packer.close()
        yield packer.take()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence, and a checksum of its tokens."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(documents, read_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
