"""Sink catalog validation and the mapped write."""

import json

import pytest
from devicelake.operators.catalog import apply_mapping, catalog_problems, validate_column_mappings

GOOD = {
    "table": {"namespace": "default", "name": "device_state"},
    "rowkey": "deviceId",
    "columns": {
        "deviceId": {"cf": "rowkey", "col": "deviceId", "type": "string"},
        "temperature": {"cf": "data", "col": "temperature", "type": "INT"},
        "latitude": {"cf": "data", "col": "latitude", "type": "long"},
    },
}


def _text(doc):
    return json.dumps(doc)


def test_problems():
    assert catalog_problems(_text(GOOD)) == []
    assert catalog_problems("") == ["bad_json"]
    assert catalog_problems("{") == ["bad_json"]
    assert catalog_problems('{"table":{}, "rowkey":5, "columns":{}}') == ["bad_json"]
    no_name = dict(GOOD, table={"name": ""})
    assert catalog_problems(_text(no_name)) == ["no_table_name"]
    text = _text(GOOD).replace('"latitude": {', '"deviceId": {"cf": "data", "col": "x", "type": "string"}, '
                                                 '"latitude": {')
    assert catalog_problems(text) == ["duplicate_source"]
    odd = json.loads(_text(GOOD))
    odd["columns"]["value"] = {"cf": "data", "col": "v", "type": "string"}
    odd["columns"]["longitude"] = {"cf": "data", "col": "latitude", "type": "int"}
    assert catalog_problems(_text(odd)) == ["duplicate_cell", "type_mismatch", "unknown_source"]
    unkeyed = json.loads(_text(GOOD))
    unkeyed["columns"]["deviceId"]["cf"] = "data"
    assert catalog_problems(_text(unkeyed)) == ["rowkey_unmapped"]


def test_validate_and_apply(spark):
    df = spark.createDataFrame([(1, "good", _text(GOOD)), (2, "broken", "{")], "mapping_id bigint, name string, catalog string")
    got = {r["mapping_id"]: (r["valid"], r["problems"]) for r in validate_column_mappings(df).collect()}
    assert got == {1: (True, []), 2: (False, ["bad_json"])}
    rows = spark.createDataFrame([("d1", 5, 7)], "deviceId string, temperature int, latitude bigint")
    out = apply_mapping(rows, _text(GOOD))
    assert out.columns == ["rowkey", "data:temperature", "data:latitude"]
    assert out.first()["rowkey"] == "d1"
    with pytest.raises(ValueError):
        apply_mapping(rows, "{")

