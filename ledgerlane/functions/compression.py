"""Decompression of stored ``.gz`` bytes.

Spark SQL has no gzip function, so this is a vectorised (Arrow-batched)
pandas UDF; Arrow batches are bounded by
``spark.sql.execution.arrow.maxBytesPerBatch``, so large files do not pile up
in one batch.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

GZIP_MAGIC = bytes([0x1F, 0x8B])


def _build_gunzip():
    # Built inside a function so the UDF ships by value: executors need no
    # copy of this package to run it.
    def gunzip_series(content: pd.Series) -> pd.Series:
        import gzip
        import zlib

        def one(data):
            if data is None:
                return None
            try:
                return gzip.decompress(bytes(data))
            except (OSError, EOFError, zlib.error):
                return None

        return content.map(one)

    return pandas_udf(gunzip_series, BinaryType())


gunzip = _build_gunzip()
gunzip.__doc__ = "Decompressed bytes of gzip data; null when the bytes are not valid gzip."


def starts_with_bytes(content: Column, prefix: bytes) -> Column:
    """True when the binary value starts with ``prefix``."""
    return F.coalesce(
        F.substring(content, 1, len(prefix)) == F.lit(bytearray(prefix)), F.lit(False)
    )


def is_gzip_data(content: Column) -> Column:
    return starts_with_bytes(content, GZIP_MAGIC)


def maybe_gunzip(content: Column, is_gz: Column) -> Column:
    """Decompressed bytes where ``is_gz`` holds (null when they are damaged), else the bytes as they are.

    The UDF's input is null for every other row, so only gzip bytes cross
    into the Python worker; the rest pass through in the JVM.
    """
    return F.when(is_gz, gunzip(F.when(is_gz, content))).otherwise(content)
