"""Record schemas: stored as a flat JSON object of column name to type name.

Entry order is column order; the four type names are ``Integer``,
``String``, ``Double`` and ``Boolean`` (case counts).  Validation is strict
JSON, so loose text (missing braces, unknown or lower-case type names,
repeated names) is refused with a reason instead of half-parsed.

The schema table is small and does not grow with the data; the check is a
vectorised helper over its ``body`` column.
"""

from __future__ import annotations



import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The declared type names a schema may use, and the Spark type of each.
TYPE_NAMES = {
    "String": StringType(),
    "Integer": IntegerType(),
    "Double": DoubleType(),
    "Boolean": BooleanType(),
}

CHECK_TYPE = StructType(
    [
        StructField("valid", BooleanType()),
        StructField("error", StringType()),
        StructField("bad_column", StringType()),
        StructField("n_columns", IntegerType()),
        StructField("names", ArrayType(StringType())),
        StructField("types", ArrayType(StringType())),
    ]
)


def _build_checker():
    # Built inside a function so the vectorised check ships by value:
    # executors need no copy of this package to run it.
    type_names = tuple(TYPE_NAMES)

    class Pairs(list):
        """A JSON object kept as its ordered (name, value) pairs."""

    def reject_constant(name):
        raise ValueError(f"not strict JSON: {name}")

    def check(body):
        """Validate one schema text; the first failing check names the error."""
        import json

        def refuse(error, bad_column=None):
            return {"valid": False, "error": error, "bad_column": bad_column,
                    "n_columns": None, "names": None, "types": None}

        if body is None:
            return refuse("not_json")
        try:
            parsed = json.loads(body, object_pairs_hook=Pairs, parse_constant=reject_constant)
        except ValueError:
            return refuse("not_json")
        if not isinstance(parsed, Pairs):
            return refuse("not_object")
        if not parsed:
            return refuse("empty")
        names = [name for name, _ in parsed]
        if len(set(names)) != len(names):
            return refuse("repeated_name")
        for name, type_name in parsed:
            if not isinstance(type_name, str) or type_name not in type_names:
                return refuse("unknown_type", name)
        return {"valid": True, "error": None, "bad_column": None, "n_columns": len(parsed),
                "names": names, "types": [t for _, t in parsed]}

    def check_series(body: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([check(b) for b in body], columns=CHECK_FIELDS)

    return check, pandas_udf(check_series, CHECK_TYPE)


CHECK_FIELDS = CHECK_TYPE.fieldNames()
check_schema_text, schema_check = _build_checker()


def validated_schemas(schema_files: DataFrame) -> DataFrame:
    """Each stored schema with its verdict and, when valid, its column names and types."""
    checked = schema_files.select("schema_id", "file_path", schema_check(F.col("body")).alias("c"))
    return checked.select(
        "schema_id",
        "file_path",
        F.col("c.valid").alias("valid"),
        F.col("c.error").alias("error"),
        F.col("c.bad_column").alias("bad_column"),
        F.col("c.n_columns").alias("n_columns"),
        F.col("c.names").alias("schema_names"),
        F.col("c.types").alias("schema_types"),
    )


def schema_by_path(schema_files: DataFrame) -> DataFrame:
    """One verdict per schema path (the lowest schema_id when a path repeats)."""
    checked = validated_schemas(schema_files)
    first = checked.groupBy("file_path").agg(F.min("schema_id").alias("schema_id"))
    return checked.join(first, ["file_path", "schema_id"], "left_semi")


def struct_type(names: list[str], types: list[str], nullable: bool = True) -> StructType:
    """The Spark schema of a validated column list."""
    return StructType([StructField(n, _spark_type(t), nullable) for n, t in zip(names, types)])


def _spark_type(type_name: str) -> DataType:
    try:
        return TYPE_NAMES[type_name]
    except KeyError:
        raise ValueError(
            f"unsupported type name {type_name!r}; use one of {', '.join(TYPE_NAMES)}"
        ) from None


def parse_schema(text: str) -> StructType:
    """Parse a schema text into a StructType, with a clear error when it is refused."""
    verdict = check_schema_text(text)
    if not verdict["valid"]:
        detail = f" (column {verdict['bad_column']!r})" if verdict["bad_column"] else ""
        raise ValueError(f"invalid schema: {verdict['error']}{detail}")
    return struct_type(verdict["names"], verdict["types"])


def column_is_valid(column: Column) -> Column:
    return F.coalesce(column, F.lit(False))
