"""Token ids of whole text columns, with every distinct chunk encoded once.

Byte-level tokenizers split a text before they merge bytes, and never across the
point where white space follows other characters.  Texts are therefore cut
there; each distinct chunk (white space and the word after it) is encoded when
it first turns up in a Python worker, and looked up by its 64-bit hash from
then on.  The bytes of all chunks found that way are compared with the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ledgerlane.llm.textspans import Texts, byte_hashes

MAX_KNOWN = 1 << 20

#: First two bytes of the UTF-8 forms of white space beyond ASCII; U+0085 and U+00A0 are whole.
_WIDE_SPACE = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")


def _chunks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the chunks of all texts; chunks follow each other without gaps."""
    data, ends = texts.data, texts.ends
    pair = np.zeros(len(data) + 1, dtype=np.uint16)
    pair[1:-1] = data[:-1].astype(np.uint16) << 8 | data[1:]
    wide = [int.from_bytes(w, "big") for w in _WIDE_SPACE]
    # A word that may end in wide white space, or in one of the ASCII separators, stays with what follows.
    unsafe = np.isin(pair[ends - 1], wide[:2]) | np.isin(pair[np.maximum(ends - 2, 0)], wide[2:]) | (data[ends - 1] < 32)
    marks = np.zeros(len(data) + 1, dtype=bool)
    marks[texts.offsets] = marks[ends[~unsafe]] = True
    cuts = np.flatnonzero(marks)
    return cuts[:-1], cuts[1:]


def gather(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[begin : begin + size]`` for every pair, one after the other."""
    total = np.cumsum(sizes)
    return values[np.arange(total[-1] if len(total) else 0) + np.repeat(begins - total + sizes, sizes)]


class ChunkEncoder:
    """Encodes texts with ``encode``, which turns a list of chunks into all their ids and the number of each chunk's.

    At most ``MAX_KNOWN`` chunks are remembered; then it starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.begins, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.bytes, self.from_byte = np.zeros(0, np.uint8), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, chunks: list[bytes]) -> None:
        ids, sizes = self.encode([c.decode() for c in chunks])
        lengths = np.array([len(c) for c in chunks])
        self.from_byte = np.concatenate([self.from_byte, len(self.bytes) + np.cumsum(lengths) - lengths])
        self.bytes = np.concatenate([self.bytes, np.frombuffer(b"".join(chunks), np.uint8)])
        place = len(self.sizes) + np.arange(len(sizes))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.place = np.insert(self.hashes, at, hashes), np.insert(self.place, at, place)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        return self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text begin and end."""
        starts, ends = _chunks(texts)
        if not len(texts.data):
            return np.zeros(0, np.int32), np.zeros(texts.count + 1, np.int64)
        distinct, first, which = np.unique(
            byte_hashes(texts.data, starts, ends), return_index=True, return_inverse=True
        )
        new = ~self._known(distinct)
        if new.any():
            if len(self.hashes) + new.sum() > MAX_KNOWN:
                self._forget()
                new[:] = True
            data = texts.data.tobytes()
            self._learn(distinct[new], [data[starts[i] : ends[i]] for i in first[new]])
        place = self.place[np.searchsorted(self.hashes, distinct)][which]
        if np.array_equal(gather(self.bytes, self.from_byte[place], ends - starts), texts.data):
            sizes = self.sizes[place]
            ids = gather(self.ids, self.begins[place], sizes)
        else:  # two different chunks with one hash
            data = texts.data.tobytes()
            ids, sizes = self.encode([data[a:b].decode() for a, b in zip(starts, ends)])
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids, total[np.searchsorted(starts, texts.offsets)]


_encoders: dict[tuple[str, int], ChunkEncoder] = {}


def worker_encoder(kind: str, content: str | bytes, build: Callable[[], ChunkEncoder]) -> ChunkEncoder:
    """The encoder of this Python process, kept from task to task with the chunks it knows."""
    key = (kind, hash(content))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = build()
    return _encoders[key]
