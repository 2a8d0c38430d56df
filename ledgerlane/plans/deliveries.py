"""Reports on what feeds deliver: unreadable files, header lines, drafted schemas, accepted records.

All read the stored landing files, without the hidden and the empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlane.functions.health import stored_fault
from ledgerlane.functions.names import is_hidden_name
from ledgerlane.functions.outcomes import ACCEPTED
from ledgerlane.functions.times import utc_month_start
from ledgerlane.functions.values import number_value
from ledgerlane.plans.history import replay_rows
from ledgerlane.plans.records import feed_schemas, first_line, parseable_landing_files
from ledgerlane.session import materialize, new_work_dir
from ledgerlane.sources.landing import content_bytes, drops_with_feed, top_level_file_drops
from ledgerlane.sources.records import parse_records, record_lines, split_fields, spread_files, value_ok
from ledgerlane.sources.tables import Tables

WRONG_WIDTH = "wrong_width"


def delivered_files(t: Tables) -> DataFrame:
    """(config_id, drop_id, file_name, content, fault) of every visible landing file that is not empty.

    ``fault`` says why the bytes are no text; null when they are.
    """
    drops = spread_files(top_level_file_drops(t.landing_drops).where(~is_hidden_name(F.col("rel_path"))))
    filled = drops.select("drop_id", "run_id", F.col("rel_path").alias("file_name"), content_bytes(F.col("content")).alias("content"))
    filled = filled.where(F.octet_length("content") > 0)
    judged = filled.withColumn("fault", stored_fault("file_name", "content"))
    return drops_with_feed(judged, t.ingest_runs).select("config_id", "drop_id", "file_name", "content", "fault")


def quarantined_files_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that can never be converted, each with its first reason."""
    t = Tables(spark, data_dir)
    files = delivered_files(t)
    damaged = files.where("fault IS NOT NULL").select("config_id", "drop_id", "file_name", F.col("fault").alias("reason"))
    readable = files.where("fault IS NULL").drop("fault").join(feed_schemas(t).drop("schema_types"), "config_id")
    fits = F.size(split_fields(F.col("line"))) == F.size("schema_names")
    narrow = record_lines(readable).groupBy("config_id", "drop_id", "file_name").agg(F.bool_or(fits).alias("fits")).where("NOT fits")
    return damaged.unionByName(narrow.select("config_id", "drop_id", "file_name", F.lit(WRONG_WIDTH).alias("reason")))


def _headers(t: Tables) -> DataFrame:
    """(config_id, drop_id, header_text, names) of every readable file."""
    header = first_line(F.col("content"), F.col("file_name"))
    readable = delivered_files(t).where("fault IS NULL").select("config_id", "drop_id", header.alias("header_text"))
    return readable.withColumn("names", split_fields(F.col("header_text")))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the distinct header lines, how many files carry each, and how they relate to the schema."""
    t = Tables(spark, data_dir)
    headers = _headers(t).groupBy("config_id", "header_text", "names").agg(F.count(F.lit(1)).alias("n_files"))
    names = F.transform("names", lambda n: F.when(n == "", "_c0").otherwise(F.lower(n)))
    declared = F.transform("schema_names", F.lower)
    layout = (
        F.when(F.col("schema_names").isNull(), F.lit(None))
        .when(names == declared, "same")
        .when(F.sort_array(names) == F.sort_array(declared), "reordered")
        .otherwise("other")
    )
    joined = headers.join(feed_schemas(t), "config_id", "left")
    return joined.select("config_id", "header_text", "n_files", layout.alias("layout"))


def draft_schemas(files: DataFrame) -> DataFrame:
    """A record schema for every feed, from ``files`` (config_id, names, file_name, content).

    ``names`` are the columns of a file's header.  The names that most files of a
    feed have become its columns, and a column gets the narrowest type that holds
    every value of those files.  Values are counted by type, so files are
    summed up where they are read.
    """
    counted = files.groupBy("config_id", "names").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("n"), F.array_join("names", ",").alias("joined"), "names"))
    chosen = materialize(counted.groupBy("config_id").agg(first.alias("first")).select("config_id", "first.names"))
    columns = chosen.select("config_id", F.posexplode("names").alias("position", "column_name"))
    records = record_lines(files.join(chosen, ["config_id", "names"]).select("config_id", "names", "file_name", "content"))
    fields = records.select("config_id", F.size("names").alias("width"), F.posexplode(split_fields(F.col("line"))).alias("position", "field"))
    fields = fields.where((F.col("field") != "") & (F.col("position") < F.col("width")))

    def valid(type_name: str) -> Column:
        return F.count_if(F.coalesce(value_ok(F.col("field"), F.lit(type_name)), F.lit(False)))

    counts = fields.groupBy("config_id", "position").agg(
        F.count(F.lit(1)).alias("n_fields"), valid("Boolean").alias("n_boolean"),
        valid("Integer").alias("n_integer"), valid("Double").alias("n_double"),
    )
    drafted = columns.join(counts, ["config_id", "position"], "left").fillna(0)
    type_name = F.when(F.col("n_fields") == 0, "String")
    for name in ("Boolean", "Integer", "Double"):
        type_name = type_name.when(F.col(f"n_{name.lower()}") == F.col("n_fields"), name)
    return drafted.select(
        "config_id", "position", "column_name", type_name.otherwise("String").alias("type_name"),
        "n_fields", "n_boolean", "n_integer", "n_double",
    )


def write_schema_files(drafted: DataFrame, schema_dir: str) -> None:
    """Write each feed's drafted schema as a JSON object in column order, to ``schema_dir/config_id=<feed>``."""
    pair = F.to_json(F.create_map("column_name", "type_name"))
    pairs = F.sort_array(F.collect_list(F.struct("position", pair.alias("pair"))))["pair"]
    inner = F.transform(pairs, lambda p: F.substring(p, 2, F.length(p) - 2))
    body = F.concat(F.lit("{"), F.array_join(inner, ", "), F.lit("}"))
    drafted.groupBy("config_id").agg(body.alias("value")).write.partitionBy("config_id").text(schema_dir)


def draft_feed_schemas(spark: SparkSession, data_dir: str, schema_dir: str | None = None) -> DataFrame:
    """Draft a schema for every feed from its landing files and write one schema file for each."""
    t = Tables(spark, data_dir)
    header = split_fields(first_line(F.col("content"), F.col("file_name")))
    files = delivered_files(t).where("fault IS NULL").select(
        "config_id", "file_name", "content",
        F.transform(header, lambda n, i: F.when(n == "", F.concat(F.lit("_c"), i.cast("string"))).otherwise(n)).alias("names"),
    )
    drafted = materialize(draft_schemas(files.where(F.size(F.array_distinct("names")) == F.size("names"))))
    write_schema_files(drafted, schema_dir or new_work_dir(spark, "schemas"))
    return drafted


def accepted_records_by_feed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and month of acceptance: files, records, and the total of their valid prices."""
    t = Tables(spark, data_dir)
    months = t.ingest_runs.select("run_id", utc_month_start(F.col("started_at")).alias("month"))
    accepted = replay_rows(t).where(F.col("outcome") == ACCEPTED).select("drop_id", "run_id", "config_id").join(months, "run_id")
    accepted = accepted.join(feed_schemas(t).select("config_id"), "config_id", "left_semi")
    files = parseable_landing_files(t).where(~F.lower("file_name").endswith(".xlsx")).join(accepted.select("drop_id"), "drop_id", "left_semi")
    price = number_value(F.col("price"))
    records = parse_records(files).groupBy("drop_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count(price).alias("n_priced"), F.sum(price).alias("total_price")
    )
    return accepted.join(records, "drop_id", "left").groupBy("config_id", "month").agg(
        F.count(F.lit(1)).alias("n_files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_records", "n_priced")],
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_price"),
    )
