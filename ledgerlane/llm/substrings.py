"""Removal of passages that an earlier document already holds.

Documents are parsed relative to all earlier ones, as in relative Lempel-Ziv
compression: a *factor* is a stretch of words that an earlier document holds too, as
long as it goes on there.  Only factors of ``length`` words or more count, and
all their words are cut.  Factors overlap, so a longer passage goes as a whole,
also where its parts come from different documents.

Each factor begins where ``length`` words have the same hash as words of the
document with the smallest id.  It grows while both go on alike, and its words are
then compared with those that it copies, so different words never count as equal.

The reference is indexed in blocks.  The smallest hash of four neighbouring words
picks the block of ``length`` words; it mostly stays the same from one word to the next,
so documents reach the blocks as short pieces of text that overlap by less than
``length`` words.  A factor that goes on in another block is found there, and
the cuts are joined at its boundary.  A task first settles the repeats among its own
documents and sends only what its smallest document holds, so a passage that
millions of documents share reaches its block once per task.  The number of
blocks follows the size of the corpus, so that each fits a task's memory.

Null texts count as empty and lose nothing.  Documents of fewer words than
``length`` stay as they are.  Rows that repeat an id are judged each by its own
text and never against each other.  A null id counts as larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlane.llm.textspans import Texts, byte_hashes, run_hashes, runs_of_words, scramble, slices, word_owner

LENGTH = 13
BLOCK_BYTES = 5 << 20
#: So many neighbouring words pick a block.
ANCHOR_WORDS = 4
MIN_BLOCKS = 64
#: Texts indexed at a time: more of them compress better.
INDEXED_BYTES = 3 << 20
_LAST = np.iinfo(np.int64).max
_INDEX_SCHEMA = "block int, ids binary, tags binary, counts binary, begins binary, sizes binary, words binary"
_FOUND_SCHEMA = "id long, tag int, spans binary"
_COMPARED_BYTES = 1 << 22


def _pack(values: np.ndarray) -> bytes:
    """Differences of neighbours, first all lowest bytes, then all second ones: mostly zeros, which compress."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _squeeze(data: bytes) -> bytes:
    """``data`` compressed, behind its size; empty stays empty."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(data, asbytes=True) if data else b""


def _unsqueeze(data: bytes) -> bytes:
    return pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True) if data else b""


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _differ(data: np.ndarray, one: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which spans of ``sizes`` bytes from ``one`` on are not those from ``other`` on."""
    out, begin = np.zeros(len(sizes), bool), 0
    total = np.cumsum(sizes)
    while begin < len(sizes):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + _COMPARED_BYTES, side="right")))
        n = sizes[begin:end]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        unlike = data[np.repeat(one[begin:end], n) + step] != data[np.repeat(other[begin:end], n) + step]
        out[begin:end] = np.bincount(np.repeat(np.arange(end - begin), n)[unlike], minlength=end - begin) > 0
        begin = end
    return out


def copied(data: np.ndarray, bounds: np.ndarray, at: np.ndarray, hashes: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Which stretches of ``length`` words also stand in a document with a smaller id.

    Word ``k`` is ``data[bounds[k]:bounds[k + 1]]`` with the space after it.
    Stretches begin at the words ``at``, in ascending order; ``hashes`` and ``ids`` are theirs.
    """
    if not len(at):
        return np.zeros(0, bool)
    order = np.lexsort((ids, hashes))
    begins = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    source = np.empty_like(order)
    source[order] = order[np.flatnonzero(begins)][np.cumsum(begins) - 1]
    out = ids[source] < ids
    found = np.flatnonzero(out)
    if not len(found):
        return out
    # A factor goes on while the next stretch copies the next words of the same place.
    here, there = at[found], at[source[found]]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (np.diff(here) != 1) | (np.diff(there) != 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(found)) - 1
    sizes, other = (bounds[x[last] + length] - bounds[x[first]] for x in (here, there))
    wrong = sizes != other
    alike = np.flatnonzero(~wrong)
    wrong[alike] = _differ(data, bounds[here[first[alike]]], bounds[there[first[alike]]], sizes[alike])
    if wrong.any():  # different words with one hash: settle all stretches with such a hash by their words
        factor = np.cumsum(fresh) - 1
        for k in np.flatnonzero(np.isin(hashes, hashes[found[wrong[factor]]])):
            same = np.flatnonzero((hashes == hashes[k]) & (ids < ids[k]))
            own = data[bounds[at[k]] : bounds[at[k] + length]].tobytes()
            out[k] = any(data[bounds[at[j]] : bounds[at[j] + length]].tobytes() == own for j in same)
    return out


def _spaced(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space after each, and where each begins."""
    sizes = texts.ends - texts.starts
    bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = np.full(bounds[-1], 32, np.uint8)
    inside = np.ones(len(data), bool)
    inside[bounds[1:] - 1] = False
    data[inside] = texts.data[texts.in_word]
    return data, bounds


def _stretches(*columns: np.ndarray) -> np.ndarray:
    """Where a run begins in which the first column grows by one and the others stay the same."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.diff(columns[0]) != 1
    for column in columns[1:]:
        fresh[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(fresh)


def _row(block: int, ids, tags, owner, begins, sizes, words: bytes) -> dict:
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    counts = np.diff(np.append(first, len(owner))).astype(np.int32)
    docs = owner[first]
    return {"block": block, "ids": _pack(ids[docs]), "tags": tags[docs].tobytes(), "counts": _pack(counts),
            "begins": _pack(begins.astype(np.int32)), "sizes": _pack(sizes.astype(np.int32)), "words": _squeeze(words)}


def _index(length: int, blocks: int):
    names = ("ids", "tags", "counts", "begins", "sizes", "words")
    schema = pa.schema([("block", pa.int32()), *((c, pa.binary()) for c in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", INDEXED_BYTES):
                texts = Texts(part.column("text"))
                words = texts.word_hashes()
                at, hashes = runs_of_words(words, texts.first, length)
                if not len(at):
                    continue
                data, bounds = _spaced(texts)
                near = min(ANCHOR_WORDS, length)
                anchors = _sliding_min(run_hashes(words, near), length - near + 1)[at]
                block = (scramble(anchors) % np.uint64(blocks)).astype(np.int32)
                ids = part.column("id").fill_null(_LAST).to_numpy()
                tags = part.column("tag").to_numpy()
                owner = word_owner(texts.first)[at]
                repeated = copied(data, bounds, at, hashes, ids[owner], length)
                rows = []
                for settled in (True, False):
                    chosen = repeated == settled
                    places, docs, into = at[chosen], owner[chosen], block[chosen]
                    first = _stretches(places, docs, into)
                    if not len(first):
                        continue
                    sizes = np.diff(np.append(first, len(places))) + length - 1
                    places, docs, into = places[first], docs[first], into[first]
                    if settled:  # nothing to look up: any block hands it on
                        rows.append(_row(int(into[0]), ids, tags, docs, places - texts.first[docs], sizes, b""))
                        continue
                    order = np.argsort(into, kind="stable")
                    for own in np.split(order, np.flatnonzero(np.diff(into[order])) + 1):
                        pieces = b"".join(data[a:b].data for a, b in zip(bounds[places[own]], bounds[places[own] + sizes[own]]))
                        rows.append(_row(int(into[own[0]]), ids, tags, docs[own], places[own] - texts.first[docs[own]], sizes[own], pieces))
                yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def _look_up(length: int):
    def run(table: pa.Table) -> pa.Table:
        """The spans of words of one block that a document with a smaller id holds, by document."""
        ids, tags, counts, begins, sizes, words, known = [], [], [], [], [], [], []
        for row in (r for batch in table.to_batches() for r in batch.to_pylist()):
            ids.append(_unpack(row["ids"], np.int64))
            tags.append(np.frombuffer(row["tags"], np.int32))
            counts.append(_unpack(row["counts"], np.int32))
            begins.append(_unpack(row["begins"], np.int32))
            sizes.append(_unpack(row["sizes"], np.int32))
            words.append(_unsqueeze(row["words"]))
            known.append(np.full(len(sizes[-1]), not row["words"]))
        ids, tags, counts, begins, sizes, known = map(np.concatenate, (ids, tags, counts, begins, sizes, known))
        owner = np.repeat(np.arange(len(ids)), counts)
        spans = [(owner[known], begins[known], begins[known] + sizes[known])]
        if not known.all():
            owner, begins, sizes = owner[~known], begins[~known], sizes[~known]
            data = np.frombuffer(b"".join(words), np.uint8)
            bounds = np.append(0, np.flatnonzero(data == 32) + 1)
            first = np.append(0, np.cumsum(sizes, dtype=np.int64))
            at, hashes = runs_of_words(byte_hashes(data, bounds[:-1], bounds[1:] - 1), first, length)
            piece = word_owner(first)[at]
            found = copied(data, bounds, at, hashes, ids[owner[piece]], length)
            at, piece = at[found], piece[found]
            new = _stretches(at, piece)
            piece, runs = piece[new], np.diff(np.append(new, len(at)))
            begin = begins[piece] + at[new] - first[piece]
            spans.append((owner[piece], begin, begin + runs + length - 1))
        owner, begin, end = map(np.concatenate, zip(*spans))
        order = np.lexsort((begin, owner))
        pairs = np.stack([begin[order], end[order]], axis=1).astype(np.int32)
        new = np.flatnonzero(np.diff(owner[order], prepend=-1))
        docs = owner[order][new]
        offsets = (np.append(new, len(order)) * 8).astype(np.int32)
        places = pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(offsets), pa.py_buffer(pairs)])
        return pa.table({"id": ids[docs], "tag": tags[docs], "spans": places})

    return run


def _cut(names: list[str], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = Texts(part.column("text"))
                marks = np.zeros(len(texts.starts) + 1, dtype=np.int64)
                for i, places in enumerate(part.columns[-1].to_pylist()):
                    for place in places or ():
                        spans = texts.first[i] + np.frombuffer(place, np.int32).reshape(-1, 2)
                        np.add.at(marks, spans[:, 0], 1)
                        np.add.at(marks, spans[:, 1], -1)
                gone = np.cumsum(marks)[:-1] > 0
                owner = word_owner(texts.first)
                removed = np.bincount(owner[gone], minlength=texts.count)
                # A word goes with the white space after it, up to the next word of its text.
                until = np.append(texts.starts[1:], len(texts.data))[: len(texts.starts)]
                until = np.minimum(until, texts.offsets[owner + 1])
                edges = np.zeros(len(texts.data) + 1, dtype=np.int64)
                np.add.at(edges, texts.starts[gone], 1)
                np.add.at(edges, until[gone], -1)
                stays = np.cumsum(edges)[:-1] == 0
                bounds = np.concatenate([[0], np.cumsum(texts.sums(stays))])
                text = pa.Array.from_buffers(
                    pa.large_string(), texts.count,
                    [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(texts.data[stays]))],
                )
                made = {"text": text, "n_words": pa.array(np.diff(texts.first)), "n_removed": pa.array(removed)}
                given = dict(zip(names, part.columns[:-1]))
                columns = [made[n] if n in made else given[n] for n in names]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
                )

    return run


def remove_repeats(documents: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` (doc_id, text and any others) without the words that an earlier document already holds.

    A word goes if it lies in ``length`` consecutive words that also stand in
    a document with a smaller id.  Adds ``n_words`` (words before the cut) and
    ``n_removed``, in place of columns of those names.
    """
    tag = F.hash("text")
    source = documents.select(F.col("doc_id").cast("long").alias("id"), tag.alias("tag"), F.col("text"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    index = source.mapInArrow(_index(length, max(MIN_BLOCKS, 1 + size // block_bytes)), _INDEX_SCHEMA)
    found = index.groupBy("block").applyInArrow(_look_up(length), _FOUND_SCHEMA)
    by_document = found.groupBy("id", "tag").agg(F.collect_list("spans").alias("_at"))

    kept = documents.drop("n_words", "n_removed")
    schema = T.StructType([*kept.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    # All columns travel as one, whatever they are called.
    keyed = kept.select(F.struct("*").alias("given"), F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("_id"), tag.alias("_tag"))
    joined = keyed.join(by_document.withColumnsRenamed({"id": "_id", "tag": "_tag"}), ["_id", "_tag"], "left")
    places = "_at" + "_" * max(map(len, kept.columns))  # longer than any name in use
    return joined.select("given.*", F.col("_at").alias(places)).mapInArrow(_cut(schema.names, to_arrow_schema(schema)), schema)


def cut_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them an earlier document holds, and a digest of the rest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
