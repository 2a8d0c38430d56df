"""Hashes of spans: pairs of texts that simple polynomial hashes confuse.  All texts are made up for the test."""

import numpy as np
import pyarrow as pa

from ledgerlane.llm.pieces import ChunkEncoder
from ledgerlane.llm.textspans import Texts, byte_hashes, run_hashes

#: The k-th letter tells whether k has an even number of one bits; the mirror swaps the letters.
EVEN = "".join("ab"[k.bit_count() % 2] for k in range(2048))
MIRROR = EVEN.translate(str.maketrans("ab", "ba"))


def test_equal_spans_only():
    texts = Texts(pa.array([f"{EVEN} {MIRROR} x {EVEN}", f"{MIRROR}", None, "x"]))
    even, mirror, x, again, other, last = texts.word_hashes()
    assert even == again and mirror == other and x == last and len({int(h) for h in (even, mirror, x)}) == 3


def test_runs_and_bytes():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 3, 400).astype(np.uint64)
    for length in range(1, 15):
        named = {}
        for at, found in enumerate(run_hashes(values, length)):
            assert named.setdefault(tuple(values[at : at + length]), found) == found
        assert len(set(named.values())) == len(named)
    data = rng.integers(0, 2, 3000).astype(np.uint8)
    starts = rng.integers(0, 3000, 5000)
    ends = np.minimum(starts + rng.choice([0, 1, 2, 7, 8, 9, 16, 127, 128, 129, 400], 5000), 3000)
    named = {}
    for a, b, found in zip(starts, ends, byte_hashes(data, starts, ends)):
        assert named.setdefault(data[a:b].tobytes(), found) == found
    assert len(set(named.values())) == len(named)


def test_chunks_with_one_hash(monkeypatch):
    monkeypatch.setattr("ledgerlane.llm.pieces.byte_hashes", lambda data, starts, ends: (ends - starts).astype(np.uint64))
    encoder = ChunkEncoder(lambda chunks: (np.array([b for c in chunks for b in c.encode()], np.int32), np.array([len(c.encode()) for c in chunks])))
    for said in (["abc abd", "é x"], ["abc", "abe abc"]):
        ids, bounds = encoder(Texts(pa.array(said)))
        assert [bytes(ids[a:b].astype(np.uint8)).decode() for a, b in zip(bounds, bounds[1:])] == said
