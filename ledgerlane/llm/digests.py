"""SHA-256 digests of texts that many rows hold together, read as a stream.

The rows of a key are put in order and hashed one after the other, so a key with
any number of rows needs no more memory than one with few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

_NONE_YET = object()


def joined_digests(rows: DataFrame, key: str, order: list[str], text: str, separator: str) -> DataFrame:
    """(``key``, sha256) of the column ``text`` of every key's rows, joined by ``separator`` in ``order``.

    Null texts count as empty; rows with a null key belong together.
    """
    between = separator.encode()
    field = rows.schema[key]
    schema = pa.schema([(key, to_arrow_type(field.dataType)), ("sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = _NONE_YET, hashlib.sha256()
        for batch in batches:
            keys, digests = [], []
            for own, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != current or current is _NONE_YET:
                    if current is not _NONE_YET:
                        keys.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = own, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update((said or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, schema[0].type), pa.array(digests, pa.string())], schema=schema)
        if current is not _NONE_YET:
            yield pa.RecordBatch.from_arrays(
                [pa.array([current], schema[0].type), pa.array([digest.hexdigest()])], schema=schema
            )

    ordered = rows.repartition(key).sortWithinPartitions(key, *order).select(key, text)
    return ordered.mapInArrow(run, StructType([field, StructField("sha256", StringType())]))
