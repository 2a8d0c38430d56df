"""File-name expressions: base names, stems and the URI encoding of names.

Spark reports the file of a scanned row (``input_file_name()``,
``_metadata.file_path``) as a URI, so a name's space, ``%`` and square
brackets arrive percent-encoded while every other character, ``+`` and
non-ASCII letters included, stays as it is.  Output partitions are named by
the stem of that encoded name, so these helpers reproduce it exactly from a
plain name, and undo it.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Text after the last '/' (the whole text when there is none)."""
    return F.substring_index(path, "/", -1)


def file_stem(name: Column) -> Column:
    """The name up to, not including, its last '.'; the whole name without one.

    ``x.y.csv`` gives ``x.y``, ``lot.csv.gz`` gives ``lot.csv`` and ``.h``
    gives ''.
    """
    return F.when(
        F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)
    ).otherwise(name)


def encode_uri_path(name: Column) -> Column:
    """Percent-encode a file name as a URI path segment the way file scans report it.

    '%' first, so that the escapes added after it are not encoded again.
    """
    out = F.replace(name, F.lit("%"), F.lit("%25"))
    for ch, code in ((" ", "%20"), ("[", "%5B"), ("]", "%5D")):
        out = F.replace(out, F.lit(ch), F.lit(code))
    return out


def decode_uri_path(encoded: Column) -> Column:
    """Undo ``encode_uri_path``; a literal '+' stays a '+'."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def encoded_stem(name: Column) -> Column:
    """Stem of the percent-encoded name: the partition value a file's rows get."""
    return file_stem(encode_uri_path(name))


def is_hidden_name(name: Column) -> Column:
    """Names starting with '_' or '.', which file scans skip."""
    return name.startswith("_") | name.startswith(".")


def is_top_level(rel_path: Column) -> Column:
    """An entry directly inside its directory, not inside a subdirectory."""
    return F.instr(rel_path, "/") == 0


def register_functions(spark: SparkSession) -> None:
    """Register the stem as the SQL function ``file_name(path)``.

    It is a SQL function, not a Python UDF, so it stays inside generated code:
    ``SELECT file_name(input_file_name()) FROM ...`` tags rows by file stem.
    """
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION file_name(path STRING)
        RETURNS STRING
        RETURN CASE
          WHEN instr(substring_index(path, '/', -1), '.') > 0
            THEN regexp_extract(substring_index(path, '/', -1), '^(.*)\\\\.[^.]*$', 1)
          ELSE substring_index(path, '/', -1)
        END
        """
    )
