"""Jobs over the CSV records inside landing files.

Landing files are parsed where they lie (stored bytes), under their feed's
declared schema; only top-level, non-hidden files of feeds whose schema is
valid are read.  See ``ledgerlane.sources.records`` for the parse rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlane.functions.compression import maybe_gunzip
from ledgerlane.functions.names import is_hidden_name
from ledgerlane.sources.landing import content_bytes, drops_with_feed, top_level_file_drops
from ledgerlane.sources.records import (
    OUTPUT_SCHEMA,
    RECORD_COLUMNS,
    apart,
    is_malformed,
    null_counts,
    parse_records,
    split_fields,
    spread_files,
    split_lines,
)
from ledgerlane.sources.schema import schema_by_path
from ledgerlane.sources.tables import Tables

RECORD_OUTPUT = ("drop_id", "record_no", *RECORD_COLUMNS, "fileName")


def feed_schemas(t: Tables) -> DataFrame:
    """Each feed with a valid schema: config_id, schema_names, schema_types."""
    valid = schema_by_path(t.schema_files).where(F.col("valid"))
    return t.feed_configs.join(
        valid.select(F.col("file_path").alias("schema_file"), "schema_names", "schema_types"),
        "schema_file",
    ).select("config_id", "schema_names", "schema_types")


def parseable_landing_files(t: Tables) -> DataFrame:
    """Top-level, non-hidden landing files of feeds with a valid schema, with their bytes."""
    drops = spread_files(top_level_file_drops(t.landing_drops).where(~is_hidden_name(F.col("rel_path"))))
    body = content_bytes(F.col("content"))
    files = drops_with_feed(
        drops.select(
            "drop_id", "run_id", F.col("rel_path").alias("file_name"), body.alias("content"),
            # what the parse depends on: the bytes, and whether the name marks them as gzip
            F.concat(F.md5(body), F.when(F.col("rel_path").endswith(".gz"), "z").otherwise("p")).alias("content_key"),
        ),
        t.ingest_runs,
    )
    return files.join(feed_schemas(t), "config_id")


def parsed_landing_records(spark: SparkSession, data_dir: str, *extra: str, columns: StructType = OUTPUT_SCHEMA) -> DataFrame:
    """Every record of every parseable landing file, with malformed-row diagnostics and its file's ``extra`` columns."""
    files = parseable_landing_files(Tables(spark, data_dir))
    return parse_records(files.select("config_id", "drop_id", "file_name", "content", "schema_names", "schema_types", *extra), columns)


def load_records_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every landing CSV file, typed; unparseable values are null."""
    return parsed_landing_records(spark, data_dir).select(*RECORD_OUTPUT)


def load_records_dropmalformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records without the malformed ones, judged on whole rows."""
    records = parsed_landing_records(spark, data_dir)
    return records.where(~is_malformed(records)).select(*RECORD_OUTPUT)


def malformed_rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: records kept permissively and records a malformed-row drop removes, by cause."""
    r = parsed_landing_records(spark, data_dir, columns=StructType([]))
    short = F.col("n_fields") < F.col("n_schema")
    long = F.col("n_fields") > F.col("n_schema")
    bad = (F.col("n_fields") == F.col("n_schema")) & F.col("bad_value")
    out = r.groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(short, 1)).alias("n_short"),
        F.count(F.when(long, 1)).alias("n_long"),
        F.count(F.when(bad, 1)).alias("n_bad_value"),
    )
    return out.withColumn("n_dropped", F.col("n_short") + F.col("n_long") + F.col("n_bad_value"))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file and schema column: records and null values after permissive reading.

    Null counts are added up per file where it is parsed, then unpivoted and
    restricted to the columns of the file's own schema.
    """
    files = parseable_landing_files(Tables(spark, data_dir))
    per_file = null_counts(files)
    stacked = per_file.select(
        "drop_id",
        "n_records",
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null"))
                for c in RECORD_COLUMNS
            ])
        ).alias("s"),
    ).select("drop_id", "n_records", "s.column_name", "s.n_null")
    return stacked.join(files.select("drop_id", "schema_names"), "drop_id").where(
        F.array_contains(F.col("schema_names"), F.col("column_name"))
    ).select("drop_id", "column_name", "n_records", "n_null")


def failfast_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: would a fail-fast read of all its columns succeed, and where it first fails."""
    t = Tables(spark, data_dir)
    files = parseable_landing_files(t).select("drop_id")
    r = parsed_landing_records(spark, data_dir, columns=StructType([]))
    first_bad = (
        r.where(is_malformed(r))
        .groupBy("drop_id")
        .agg(F.min("record_no").alias("first_bad_record_no"))
    )
    return files.join(first_bad, "drop_id", "left").select(
        "drop_id",
        F.col("first_bad_record_no").isNull().alias("ok"),
        F.col("first_bad_record_no").cast("int"),
    )


HEAD_BYTES = 4096


def first_line(content: Column, name: Column) -> Column:
    """A file's first line, without a byte-order mark; the rest of the file is decoded only when the line is very long."""
    raw = maybe_gunzip(content, name.endswith(".gz"))
    head = F.substring(raw, 1, HEAD_BYTES)
    ends = F.contains(head, F.lit(b"\n")) | F.contains(head, F.lit(b"\r"))
    text = F.make_valid_utf8(F.when(ends, head).otherwise(raw).cast("string"))
    return F.regexp_replace(F.element_at(split_lines(text, 2), 1), "^\ufeff", "")


def header_mismatch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files whose first line does not name the schema's columns in order."""
    t = Tables(spark, data_dir)
    files = parseable_landing_files(t).where(F.octet_length("content") > 0)
    header = first_line(F.col("content"), F.col("file_name"))
    names = F.col("schema_names")

    def name_matches(fields: Column, i: Column) -> Column:
        got, want = F.lower(F.element_at(fields, i)), F.lower(F.element_at(names, i))
        return (got == want) | ((i == 1) & (got == F.lit("")) & (want == F.lit("_c0")))

    def all_match(fields: Column) -> Column:
        return (F.size(fields) == F.size(names)) & F.forall(F.sequence(F.lit(1), F.size(fields)), lambda i: name_matches(fields, i))

    matches = apart(F.col("header_text"), lambda text: apart(split_fields(text), all_match))
    with_header = files.select("drop_id", "file_name", "schema_names", header.alias("header_text"))
    return with_header.where(~matches).select(
        "drop_id", "file_name", "header_text", F.size(split_fields(F.col("header_text"))).cast("int").alias("n_fields")
    )
