"""Schema texts and job arguments are checked strictly, with the first reason given."""

from __future__ import annotations

import pytest
from ledgerlane.sources.schema import check_schema_text, parse_schema, validated_schemas


@pytest.mark.parametrize(
    "body,error,bad_column,width",
    [
        ('{"a": "Integer", "b": "String"}', None, None, 2),
        ('\r\n{"a" : "Double",\r\n"b" : "Boolean"}\r\n', None, None, 2),
        ('"a": "Integer"', "not_json", None, None),
        ('["Integer"]', "not_object", None, None),
        ("{}", "empty", None, None),
        ('{"a": "Integer", "a": "String"}', "repeated_name", None, None),
        ('{"a": "Integer", "b": "Long", "c": "date"}', "unknown_type", "b", None),
        ('{"a": "integer"}', "unknown_type", "a", None),
        ('{"a": 1}', "unknown_type", "a", None),
        ('{"a": NaN}', "not_json", None, None),
    ],
)
def test_schema_text_checks(body, error, bad_column, width):
    v = check_schema_text(body)
    assert (v["error"], v["bad_column"], v["n_columns"], v["valid"]) == (error, bad_column, width, error is None)


def test_parse_schema_refuses_with_reason():
    with pytest.raises(ValueError, match="unknown_type"):
        parse_schema('{"a": "Long"}')
    assert [f.name for f in parse_schema('{"z": "String", "a": "Integer"}').fields] == ["z", "a"]


def test_validated_schemas_keep_order(spark):
    df = spark.createDataFrame([(1, "/p", '{"b": "String", "a": "Double"}')], "schema_id long, file_path string, body string")
    row = validated_schemas(df).first()
    assert row["schema_names"] == ["b", "a"] and row["schema_types"] == ["String", "Double"]
