"""Rows of a table of documents, told apart by id and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick(documents: DataFrame, chosen: DataFrame, text: Column | None = None) -> DataFrame:
    """The rows of ``documents`` whose id and text hash are in ``chosen`` (doc_id, text_hash, repeats allowed), once each.

    ``text`` is what was hashed, by default the column of that name.  Only rows
    that are in the table more than once are compared with each other.
    """
    times = chosen.groupBy(F.col("doc_id").cast("long").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count(F.lit(1)).alias("_times")
    )
    # All columns travel as one, whatever they are called.
    keyed = documents.select(
        F.struct("*").alias("given"), F.col("doc_id").cast("long").alias("_key"), F.xxhash64(F.col("text") if text is None else text).alias("_text")
    )
    found = keyed.join(times, F.col("_key").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")))
    once = found.where("_times = 1")
    return once.unionByName(found.where("_times > 1").dropDuplicates(["_key", "_text"])).select("given.*")
