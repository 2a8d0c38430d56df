"""The trie of conversation beginnings: which conversations share their first turns.

Every distinct sequence of first turns is a node.  What conversations have in
common need be stored, encoded or computed only once; the trie tells how much
that saves and where conversations part.

Each turn becomes a SHA-256 token and each conversation the path of its tokens.
All paths are sorted, a path after those that go on from it, so the members of a
node stand next to each other.  Blocks of neighbours are then read on their own:
a sparse table answers range minima over the lengths that neighbours share, and
each node finds the left and the right end of its members by binary search in
it.  Everything known about a node is a count, sum or minimum over that interval,
so a node that spreads over many blocks is put together from its parts, and the
root, which all conversations share, is never in one task.

Turns are put in order by turn (null first), role and text.  Null roles and
texts count as empty, and a null conversation id is one conversation.  Between
the sort and the blocks a conversation is one row of about 40 bytes a turn.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.digests import joined_digests
from ledgerlane.operators.ordering import with_sequence_index
from ledgerlane.session import materialize

BLOCK_ROWS = 1024
TOKEN_BYTES = 32
_LAST = np.iinfo(np.int64).max
_PARTS = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()),
    *((n, pa.int64()) for n in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
])
_PARTS_SCHEMA = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry ``i`` of level ``k`` is the smallest of the ``2**k`` values from ``i`` on."""
    levels = [values]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        step = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    return levels


def _smallest(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest value from ``first`` to ``last`` for every pair: two entries of one level cover it."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), dtype=np.int64)
    for k in np.unique(level):
        own = level == k
        out[own] = np.minimum(levels[k][first[own]], levels[k][last[own] - (1 << k) + 1])
    return out


def extents(levels: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depth`` turns of each given row.

    ``levels`` is the sparse table of what each row shares with the one before
    it.  Steps of halving length go on as long as all rows in between share enough.
    """
    first, last, count = rows.copy(), rows.copy(), len(levels[0])
    for k in range(len(levels) - 1, -1, -1):
        step, minima = 1 << k, levels[k]
        at = first - step + 1
        go = (at >= 0) & (minima[np.maximum(at, 0)] >= depths)
        first[go] -= step
        go = (last + step < count) & (minima[np.minimum(last + 1, len(minima) - 1)] >= depths)
        last[go] += step
    return first, last


def _shared(one: bytes, other: bytes) -> int:
    """How many tokens two paths have in common at their beginning."""
    size = min(len(one), len(other))
    apart = np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size)
    return int(apart.argmax() if apart.any() else size) // TOKEN_BYTES


def _names(path: bytes, begin: int, end: int) -> list[bytes]:
    """The names of the prefixes of ``begin`` to ``end`` tokens."""
    digest = hashlib.sha256(path[: begin * TOKEN_BYTES])
    names = [digest.digest()]
    for at in range(begin, end):
        digest.update(path[at * TOKEN_BYTES : (at + 1) * TOKEN_BYTES])
        names.append(digest.digest())
    return names


def _read_block(table: pa.Table) -> pa.Table:
    """The parts that the rows of one block add to their nodes.

    The block's first row may be the last one of the block before: it only
    tells whether nodes began earlier.
    """
    table = table.sort_by("at")
    before = int(table.column("block")[0].as_py() > table.column("at")[0].as_py() // BLOCK_ROWS)
    if table.num_rows == before:
        return _PARTS.empty_table()
    paths = table.column("path").to_pylist()
    length = np.array([len(p) // TOKEN_BYTES - 1 for p in paths])
    common = np.array([-1] + [_shared(a, b) for a, b in zip(paths, paths[1:])])
    ids = table.column("conv_id").fill_null(_LAST).to_numpy()
    # Code points before each turn of every row, and where a row's numbers begin.
    sizes = table.column("sizes").to_pylist()
    before_turn = np.concatenate([np.cumsum([0, *s]) for s in sizes])
    begins = np.cumsum(length + 1) - length - 1

    # Each node is looked for once: from the first row of the block that holds it.
    lowest = common + 1
    lowest[before] = 0
    count = np.maximum(0, length + 1 - lowest)
    count[:before] = 0
    rows = np.repeat(np.arange(len(paths)), count)
    depths = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count - lowest, count)
    first, last = extents(_minima(common), rows, depths)
    earlier = first < before
    first = np.maximum(first, before)
    inner = first + ~earlier

    def total(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last + 1] - sums[begin]

    # A row that parts from the one before it after ``depth`` turns opens a child there.
    parting = np.flatnonzero(length > common)
    marks = np.sort(common[parting] * len(paths) + parting)
    children = np.searchsorted(marks, depths * len(paths) + last, "right") - np.searchsorted(marks, depths * len(paths) + inner)
    saved = before_turn[begins + np.clip(common, 0, length)]
    names, parents = [], []
    for row in np.flatnonzero(count):
        low = int(lowest[row])
        own = _names(paths[row], max(low - 1, 0), int(length[row]))
        parents += own[:-1] if low else [None, *own[:-1]]
        names += own[1:] if low else own
    columns = [
        depths, _smallest(_minima(ids), first, last), last - first + 1,
        children + (~earlier & (length[first] > depths)), total(common < length, first),
        total(saved, inner) - (last - inner + 1) * before_turn[begins[rows] + np.maximum(depths - 1, 0)],
    ]
    return pa.table([pa.array(names, pa.binary()), pa.array(parents, pa.binary()), *map(pa.array, columns)], schema=_PARTS)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation: the tokens of its turns with one that comes after all others, and the turns' code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    token = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    given = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), token.alias("token"), F.length(text).cast("long").alias("size")).alias("said"),
    )
    if conversations is not None:
        none = F.lit(None).cast(given.schema["said"].dataType)
        given = given.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), none.alias("said")).distinct())
    said = F.sort_array(F.collect_list("said"))
    end = F.lit("f" * 2 * TOKEN_BYTES)
    return given.groupBy("conv_id").agg(said.alias("said")).select(
        "conv_id", F.unhex(F.concat(F.array_join("said.token", ""), end)).alias("path"), F.col("said.size").alias("sizes")
    )


def _node_of(path: Column) -> Column:
    """The node where a path ends, as ``_names`` calls it."""
    return F.unhex(F.sha2(F.expr(f"substring({path}, 1, octet_length({path}) - {TOKEN_BYTES})"), 256))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text and any others), and where conversations end.

    ``conversations`` names further conversations that have no turns.

    Nodes: ``node`` (its name), ``depth``, ``conv_id`` (smallest member),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes below it, or itself) and ``saved_tokens``: code points that would be
    stored once instead of for every member, over the whole subtree.  Ends:
    (``node``, ``conv_id``) of every conversation.
    """
    ordered = with_sequence_index(_paths(turns, conversations), ["path", "conv_id"], "at")
    block = F.floor(F.col("at") / BLOCK_ROWS)
    closing = (F.col("at") + 1) % BLOCK_ROWS == 0
    blocks = ordered.withColumn("block", F.explode(F.when(closing, F.array(block, block + 1)).otherwise(F.array(block))))
    parts = blocks.groupBy("block").applyInArrow(_read_block, _PARTS_SCHEMA)
    nodes = materialize(parts.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    ).withColumn("conv_id", F.nullif("conv_id", F.lit(int(_LAST)))))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").drop("parent"), ordered.select(_node_of("path").alias("node"), "conv_id")


def describe_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of ``prefix_trie`` with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    digests = joined_digests(ends.withColumn("name", F.col("conv_id").cast("string")), "node", ["conv_id"], "name", ",")
    ended = F.coalesce("sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ended
    )
