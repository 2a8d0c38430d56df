"""CSV records from stored file bytes, typed by the feed's declared schema.

Spark decodes the files; their lines are cut, split into fields and typed in Arrow
batches (``ledgerlane.sources.cells``):

* bytes decode as UTF-8, invalid bytes becoming U+FFFD; ``.gz`` names are
  decompressed first;
* lines end at LF, CR or CRLF; each file's first line is its header and is
  skipped; lines that are empty or only white space are skipped;
  ``record_no`` numbers the remaining lines from 1;
* fields split at commas outside double quotes, quotes are removed, and
  fields bind by position to the schema's columns;
* Integer: optional sign and digits within 32 bits.  Double: decimal or
  exponent number, ``NaN``, or ``Inf``/``Infinity`` with optional sign.
  Boolean: true or false in any case.  Anything else, and empty or missing
  fields, is null; extra fields are dropped.

A record is *malformed* when its field count differs from the schema's, or a
non-empty field fails its type.  The judgement always looks at every field
of the row, whatever columns a later step selects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ledgerlane.functions.compression import maybe_gunzip
from ledgerlane.functions.names import encoded_stem
from ledgerlane.sources.cells import line_parser

# The output layout of converted records: the union of the two record
# layouts the feeds declare; columns a feed's schema lacks stay null.
OUTPUT_SCHEMA = StructType(
    [
        StructField("_c0", IntegerType()),
        StructField("carat", StringType()),
        StructField("cut", StringType()),
        StructField("color", StringType()),
        StructField("clarity", StringType()),
        StructField("depth", DoubleType()),
        StructField("table", StringType()),
        StructField("price", StringType()),
        StructField("x", DoubleType()),
        StructField("y", DoubleType()),
        StructField("z", DoubleType()),
        StructField("certified", BooleanType()),
        StructField("lab", StringType()),
        StructField("fileName", StringType()),
    ]
)
RECORD_COLUMNS = [f.name for f in OUTPUT_SCHEMA.fields if f.name != "fileName"]

_LINE_BREAK = r"\r\n|\r|\n"
# A line of only white space, with the break before it.
_BLANK_LINE = r"[\r\n][ \t\f\x0B]+(?=[\r\n]|\z)"
_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^[+-]?(Inf|Infinity)$"


def decoded_text(content: Column, name: Column) -> Column:
    """File text: ``.gz`` names decompressed, then UTF-8 with replacement characters."""
    raw = maybe_gunzip(content, name.endswith(".gz"))
    return F.make_valid_utf8(raw.cast("string"))


def split_lines(text: Column, limit: int = -1) -> Column:
    """The lines of a text; with a ``limit``, the last one is all that is left."""
    return F.split(text, _LINE_BREAK, limit)


_MARK = "\uffff"


def split_fields(line: Column) -> Column:
    """Fields of one line: commas outside double quotes separate, quotes are removed.

    The line is cut at its quotes: every other piece lies outside them, and an
    unbalanced quote opens a field that runs to the end of the line.  Commas of
    the outside pieces become a marker to split at.  A marker character that
    the line itself holds is doubled up with a digit meanwhile.
    """
    own, separator = _MARK + "0", _MARK + "1"
    safe = F.replace(line, F.lit(_MARK), F.lit(own))
    pieces = F.transform(
        F.split(safe, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(separator))).otherwise(piece),
    )
    fields = F.split(F.array_join(pieces, ""), separator, -1)
    restored = F.transform(fields, lambda f: F.replace(f, F.lit(own), F.lit(_MARK)))
    return (
        F.when(F.instr(line, '"') == 0, F.split(line, ",", -1))
        .when(F.instr(line, _MARK) == 0, fields)
        .otherwise(restored)
    )


def spread_files(files: DataFrame, key: str = "drop_id") -> DataFrame:
    """Spread files evenly over the cluster's cores before per-file work.

    Call it on a plain scan (filters and projections, no exchange): its
    partition count is then known from planning alone.  A row group is read by one task
    however many partitions it spans, so a scan of few partitions leaves cores idle; large inputs
    arrive in many partitions and are left as they are.
    """
    if files.isStreaming:
        return files
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < 2 * cores:
        return files.repartition(3 * cores, key)
    return files


#: The declared type whose values an output column of a type holds as they are.
_OWN_TYPES = {"Integer": IntegerType(), "Double": DoubleType(), "Boolean": BooleanType(), "String": StringType()}


def apart(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function(value)``, computed by itself however often it uses ``value``.

    Spark otherwise compiles all columns of a projection into one method, and
    Java runs very long methods without compiling them, many times slower.
    Filters that are moved below a projection would repeat ``value`` at each use.
    """
    return F.element_at(F.transform(F.array(value), function), 1)


def value_ok(field: Column, type_name: Column) -> Column:
    """Whether a non-empty field parses as its declared type (String always does)."""
    return (
        F.when(type_name == "Integer", field.rlike(_INTEGER) & field.try_cast("int").isNotNull())
        .when(type_name == "Double", field.rlike(_NUMBER) | (field == "NaN") | field.rlike(_INFINITY))
        .when(type_name == "Boolean", F.lower(field).isin("true", "false"))
        .otherwise(F.lit(True))
    )


def typed_value(field: Column, type_name: Column, output_type: str) -> Column:
    """The typed value of one field under its declared type, null when it does not parse."""
    as_int = F.when(field.rlike(_INTEGER), field.try_cast("int"))
    as_double = (
        F.when(field.rlike(_NUMBER), field.try_cast("double"))
        .when(field == "NaN", F.lit(float("nan")))
        .when(field.rlike(_INFINITY), F.when(field.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )
    as_bool = F.when(F.lower(field).isin("true", "false"), F.lower(field) == "true")
    parsed = (
        F.when(type_name == "Integer", as_int.cast(output_type))
        .when(type_name == "Double", as_double.cast(output_type))
        .when(type_name == "Boolean", as_bool.cast(output_type))
        .when(type_name == "String", field.cast(output_type))
    )
    return parsed


def body_lines(content: Column, name: Column) -> Column:
    """A file's lines after the first, without blank ones."""
    lines = split_lines(F.regexp_replace(decoded_text(content, name), _BLANK_LINE, "\n"))
    return F.array_remove(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), F.lit(""))


def record_lines(files: DataFrame) -> DataFrame:
    """Explode files into their record lines.

    ``files`` needs ``content`` and ``file_name``; every other column is kept.
    Adds ``record_no`` and ``line``; the file bytes are dropped here.
    """
    keep = [c for c in files.columns if c != "content"]
    with_body = files.select(*keep, body_lines(F.col("content"), F.col("file_name")).alias("_body"))
    # The outer form keeps the optimizer from adding a "non-empty array"
    # filter that it would push below shuffles, decoding every file twice.
    exploded = with_body.select(*keep, F.posexplode_outer("_body").alias("_pos", "line"))
    return exploded.where(F.col("line").isNotNull()).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("record_no"), "line"
    )


def with_declared(files: DataFrame) -> DataFrame:
    """``files`` with all that the parse of a line needs of its file, computed once for each file.

    ``declared`` takes the place of schema_names and schema_types; fileName is the
    URI-encoded stem of file_name.
    """
    schema = F.to_json(F.struct("schema_names", "schema_types"))
    return files.withColumns({"declared": schema, "fileName": encoded_stem(F.col("file_name"))}).drop("schema_names", "schema_types")


def parse_records(files: DataFrame, output_schema: StructType = OUTPUT_SCHEMA) -> DataFrame:
    """Typed records of CSV files, with malformed-row diagnostics.

    ``files`` needs content, file_name, schema_names and schema_types.
    Output: the kept columns, record_no, the ``output_schema`` columns
    (fileName is the URI-encoded stem of file_name; columns the file's schema
    lacks are null), plus ``n_fields``, ``n_schema``, ``bad_columns`` (the schema's columns
    whose field is not empty and fails its type) and ``bad_value`` for the
    malformed-row judgement.
    """
    text = decoded_text(F.col("content"), F.col("file_name"))
    return _parse(with_declared(files.withColumn("text", text).drop("content")), output_schema)


def parse_lines(lines: DataFrame, output_schema: StructType = OUTPUT_SCHEMA) -> DataFrame:
    """``parse_records`` from ``line``, one row for each record, instead of the files' bytes."""
    return _parse(lines if "declared" in lines.columns else with_declared(lines), output_schema)


def null_counts(files: DataFrame, output_schema: StructType = OUTPUT_SCHEMA) -> DataFrame:
    """For each ``drop_id`` among CSV ``files``: ``n_records``, and in each output column how many of its values are null.

    The counts are taken where the lines are parsed, so only a few rows of each file leave its task.
    """
    text = decoded_text(F.col("content"), F.col("file_name"))
    names = [f.name for f in output_schema.fields if f.name != "fileName"]
    source = with_declared(files.select("drop_id", "file_name", "schema_names", "schema_types", text.alias("text"))).select("drop_id", "declared", "text")
    schema = StructType([source.schema["drop_id"], *(StructField(c, LongType()) for c in ("n_records", *names))])
    parts = source.mapInArrow(line_parser(["drop_id"], [(c, None) for c in names], count_nulls=True), schema)
    return parts.groupBy("drop_id").agg(*[F.sum(c).alias(c) for c in ("n_records", *names)])


def _parse(source: DataFrame, output_schema: StructType) -> DataFrame:
    """Typed records of ``source``, which has either the ``text`` of files or the ``line`` of each record."""
    common = [c for c in source.columns if c not in ("text", "line", "declared")]
    numbered = [StructField("record_no", IntegerType())] if "text" in source.columns else []
    kept = [*common, *(f.name for f in numbered)]
    columns = [f for f in output_schema.fields if f.name != "fileName"]
    own = {f.name: next((n for n, kind in _OWN_TYPES.items() if kind == f.dataType), None) for f in columns}
    texts = ArrayType(StringType())
    schema = StructType([
        *(source.schema[c] for c in common), *numbered,
        *(StructField(f.name, f.dataType if own[f.name] else StringType()) for f in columns),
        StructField("n_fields", IntegerType()), StructField("n_schema", IntegerType()),
        *(StructField(c, texts) for c in ("bad_columns", "other_fields", "other_types")),
    ])
    cells = source.mapInArrow(line_parser(kept, list(own.items())), schema)

    def typed(i: int, column: StructField) -> Column:
        # A field whose declared type is not that of the column is converted here.
        field = F.struct(F.get("other_fields", F.lit(i)).alias("field"), F.get("other_types", F.lit(i)).alias("type"))
        other = apart(field, lambda c: typed_value(c["field"], c["type"], column.dataType.simpleString()))
        same = F.col(column.name) if own[column.name] else F.lit(None).cast(column.dataType)
        return F.when(F.col("other_types").isNull(), same).otherwise(F.coalesce(same, other))

    return cells.select(
        *[c for c in kept if c != "fileName"],
        *[typed(i, f).alias(f.name) for i, f in enumerate(columns)],
        "fileName",
        "n_fields",
        "n_schema",
        "bad_columns",
        (F.size("bad_columns") > 0).alias("bad_value"),
    )


def is_malformed(records: DataFrame) -> Column:
    return (F.col("n_fields") != F.col("n_schema")) | F.col("bad_value")


def output_columns() -> list[str]:
    return [f.name for f in OUTPUT_SCHEMA.fields]
