"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of one size, and equal blocks at the same place get
the same integer name.  Then neighbouring names are paired, and equal pairs
named in turn, until one name stands for each whole text.  Two texts share it
only if they are equal, whatever their length: names come from comparing
blocks and pairs, not from a digest that could collide.

A name is the smallest document id among those that hold the block.  Names are
given by place, so one document never lends its id to two names of a place,
and the last name is the document that stays.  Repeats are combined before each
shuffle, and only rows of hashes and names are joined, never texts.

White space is compared as one space.  Null texts count as empty.  Rows that
share an id are told apart by their texts; a null id counts as smaller than any
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.llm.rows import pick
from ledgerlane.session import materialize

BLOCK_CHARS = 1 << 15


def _hashes(block: Column, seed: int) -> list[Column]:
    """Two 64-bit hashes that stand for a block in joins, once no two blocks are known to share them."""
    return [F.xxhash64(block, F.lit(seed)).alias("h1"), F.xxhash64(F.lit(seed), block).alias("h2")]


def _name_blocks(blocks: DataFrame, seed: int = 0, hashes=_hashes) -> DataFrame:
    """(row, count, place, name) of every block.

    The hashes that blocks are joined by must be free of collisions: if two
    different blocks share theirs, all are hashed again with another seed.
    """
    while True:
        hashed = blocks.select("row", "count", "place", "block", *hashes(F.col("block"), seed))
        distinct = hashed.groupBy("count", "place", "h1", "h2", "block").agg(F.min("row").alias("name"))
        names = materialize(
            distinct.groupBy("count", "place", "h1", "h2").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("blocks"))
        )
        if not names.where("blocks > 1").limit(1).count():
            return hashed.drop("block").join(names.drop("blocks"), ["count", "place", "h1", "h2"]).select(
                "row", "count", "place", "name"
            )
        seed += 1


def _name_pairs(named: DataFrame) -> DataFrame:
    """The names of neighbours joined to pairs and named again; an odd last name is paired with nothing."""
    nothing = F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("text"))
    pairs = named.groupBy("row", "count", F.shiftright("place", 1).alias("place")).agg(
        F.min(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
        F.coalesce(F.min(F.when(F.col("place") % 2 == 1, F.col("name"))), nothing).alias("right"),
    )
    pairs = pairs.select("row", F.expr("(count + 1) div 2").alias("count"), "place", "left", "right")
    key = ["count", "place", "left", "right"]
    names = pairs.groupBy(*key).agg(F.min("row").alias("name"))
    return pairs.join(names, key).select("row", "count", "place", "name")


def _row() -> Column:
    return F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text")).alias("row")


def _normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def name_texts(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(row, name): for every document its row key and that of the smallest document with the same text."""
    rows = documents.select(_row(), "text", F.greatest(F.lit(1), F.ceil(F.length("text") / block_chars)).cast("int").alias("count"))
    places = rows.select("row", "count", "text", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("place"))
    blocks = places.select(
        "row", "count", "place",
        F.substring(F.col("text"), F.col("place") * block_chars + 1, F.lit(block_chars)).alias("block"),
    )
    level = materialize(_name_blocks(blocks))
    longest = level.agg(F.max("count")).first()[0] or 1
    done = level.where("count = 1")
    while longest > 1:
        level = materialize(_name_pairs(level.where("count > 1")))
        longest = (longest + 1) // 2
        done = done.unionByName(level.where("count = 1"))
    return done.select("row", "name").distinct()


def find_copies(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text and any others) its copies.

    Returns doc_id, ``text_hash`` (which tells rows of one id apart),
    ``keep_id`` (the smallest id with an equal text), ``group_size``, ``kept``
    and ``text_sha256``.  Rows that repeat both id and text are marked alike.
    """
    texts = documents.select("doc_id", _normalised(F.col("text")).alias("text"))
    digests = texts.select("doc_id", _row(), F.sha2("text", 256).alias("text_sha256"))
    named = digests.join(name_texts(texts, block_chars), "row")
    sizes = named.groupBy("name").agg(F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "name").select(
        "doc_id", F.col("row.text").alias("text_hash"), F.col("name.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("name")).alias("kept"), "text_sha256",
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each text: that of the smallest id."""
    return pick(documents, find_copies(documents).where("kept"), _normalised(F.col("text")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: which document with the same text stays, how many share it, and a digest of the text."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("text_hash")
