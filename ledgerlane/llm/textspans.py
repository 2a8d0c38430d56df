"""Words, lines and hashes of whole Arrow text columns, as numpy arrays.

The bytes of many texts are handled at once: a word is hashed eight bytes at a
time and a run of words from runs of half its length, so each costs a few array
operations.  White space is the six ASCII characters space, tab, line
feed, vertical tab, form feed and carriage return; it never occurs inside a
UTF-8 character, so words can be cut on bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Longer spans are hashed one by one.
SHORT_BYTES = 128
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on every input bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _mix(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """One hash of two, in this order."""
    return scramble(one * _MULTIPLIER + other)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number whose lowest byte is the first."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes ``data[start:end]`` of every span; equal bytes get equal hashes."""
    sizes = ends - starts
    hashes = sizes.astype(np.uint64)
    eights = eight_bytes(data)
    open_ = np.flatnonzero((sizes > 0) & (sizes <= SHORT_BYTES))
    done = 0
    while len(open_):
        left = np.minimum(sizes[open_] - done, 8)
        piece = eights[starts[open_] + done] << ((8 - left) * 8).astype(np.uint64)
        hashes[open_] = _mix(hashes[open_], piece)
        done += 8
        open_ = open_[sizes[open_] > done]
    for i in np.flatnonzero(sizes > SHORT_BYTES):
        digest = hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive hashes, put together from runs of 1, 2, 4, ... of them."""
    count, level, step, offset, out = len(hashes) - length + 1, hashes, 1, 0, None
    if count <= 0:
        return np.zeros(0, np.uint64)
    while True:
        if length & step:
            piece = level[offset : offset + count]
            out = piece if out is None else _mix(out, piece)
            offset += step
        if 2 * step > length:
            return out
        level = _mix(level[:-step], level[step:])
        step *= 2


class Texts:
    """The texts of one Arrow array (null: empty), with the bounds of their words.

    ``data`` holds all bytes, ``offsets`` where each text begins and ends.
    ``starts`` and ``ends`` are the bounds of every word in ``data``, and
    ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        self.count = len(column)
        _, offsets, data = column.buffers()
        self.offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + self.count + 1]
        begin, end = (int(self.offsets[0]), int(self.offsets[-1])) if self.count else (0, 0)
        self.data = np.frombuffer(data, dtype=np.uint8)[begin:end] if end > begin else np.zeros(0, np.uint8)
        self.offsets = self.offsets - begin if self.count else np.zeros(1, np.int64)
        self.in_word = ~_SPACE[self.data]
        self.starts, self.ends = self._runs(self.in_word)
        self.first = np.searchsorted(self.starts, self.offsets)

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the runs of true bytes; a run ends where its text ends."""
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[self.offsets] = True
        cuts = np.flatnonzero(edge)
        if len(inside) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        runs = inside[cuts[:-1]]
        return cuts[:-1][runs], cuts[1:][runs]

    def word_hashes(self) -> np.ndarray:
        return byte_hashes(self.data, self.starts, self.ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bounds of every line that is not empty, and the text it belongs to; only line feeds end lines."""
        starts, ends = self._runs(self.data != 10)
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value that each byte has."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def word_owner(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def runs_of_words(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every run of ``length`` consecutive words that lies within one text."""
    if len(hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(hashes) - length + 1)
    until = np.repeat(first[1:], np.diff(first))
    at = at[at + length <= until[: len(at)]]
    return at, run_hashes(hashes, length)[at]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in pieces of about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.cumsum(lengths), 0
    while begin < batch.num_rows:
        done = int(total[begin - 1]) if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + size, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end
