"""Sink catalogs: validating a column mapping and writing rows under it.

A catalog is JSON text naming the target table, the key column, and for each source
column the family (``cf``), qualifier (``col``) and type of its cell. Validation needs
the keys exactly as written (a repeated key is a problem, which a JSON-to-struct parse
would hide), so the check is a small vectorised pandas function over the catalog text;
catalogs are few and short, and the work stays in Spark tasks.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicelake.session import ship_package

# The typed device rows a catalog may map, with the types allowed for each column.
SOURCE_TYPES = {
    "rawValue": {"string"},
    "deviceId": {"string"},
    "time": {"string"},
    "temperature": {"int", "integer"},
    "latitude": {"bigint", "long"},
    "longitude": {"bigint", "long"},
}

# Spark type of each catalog type name.
SPARK_TYPES = {"string": "string", "int": "int", "integer": "int", "bigint": "bigint", "long": "bigint"}


class _Object(list):
    """A JSON object as its (key, value) pairs, repeated keys included; arrays are plain lists."""


def catalog_problems(text: str | None) -> list[str]:
    """Problems of one catalog, sorted and distinct; empty when it is valid."""
    try:
        doc = json.loads(text, object_pairs_hook=_Object) if text else None
    except (ValueError, TypeError):
        doc = None
    if not isinstance(doc, _Object):
        return ["bad_json"]
    top = dict(doc)
    table, rowkey, columns = top.get("table"), top.get("rowkey"), top.get("columns")
    if not isinstance(table, _Object) or not isinstance(rowkey, str) or not isinstance(columns, _Object):
        return ["bad_json"]
    problems = set()
    name = dict(table).get("name")
    if name is None or name == "":
        problems.add("no_table_name")
    keys = [k for k, _ in columns]
    if len(keys) != len(set(keys)):
        problems.add("duplicate_source")
    cells = []
    rowkey_mapped = False
    for key, spec in columns:
        spec = dict(spec) if isinstance(spec, _Object) else {}
        cf, col, typ = spec.get("cf"), spec.get("col"), spec.get("type")
        if key not in SOURCE_TYPES:
            problems.add("unknown_source")
        elif not isinstance(typ, str) or typ.lower() not in SOURCE_TYPES[key]:
            problems.add("type_mismatch")
        cells.append((json.dumps(cf), json.dumps(col)))
        if key == rowkey and cf == "rowkey":
            rowkey_mapped = True
    if len(cells) != len(set(cells)):
        problems.add("duplicate_cell")
    if not rowkey_mapped:
        problems.add("rowkey_unmapped")
    return sorted(problems)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _problems_udf(catalogs: pd.Series) -> pd.Series:
    return catalogs.map(catalog_problems)


def validate_column_mappings(mappings: DataFrame) -> DataFrame:
    """One row per catalog: ``valid`` and the sorted list of its ``problems``."""
    ship_package(mappings.sparkSession)
    checked = mappings.select("mapping_id", "name", _problems_udf(F.col("catalog")).alias("problems"))
    return checked.select("mapping_id", "name", (F.size("problems") == 0).alias("valid"), "problems")


def mapping_columns(catalog: str) -> tuple[str, list[tuple[str, str, str, str]]]:
    """The key source and ``(source, family, qualifier, spark type)`` of a valid catalog."""
    problems = catalog_problems(catalog)
    if problems:
        raise ValueError(f"invalid column mapping: {', '.join(problems)}")
    doc = json.loads(catalog)
    cols = [(src, spec["cf"], spec["col"], SPARK_TYPES[spec["type"].lower()]) for src, spec in doc["columns"].items()]
    return doc["rowkey"], cols


def apply_mapping(rows: DataFrame, catalog: str) -> DataFrame:
    """Rows as the mapped table stores them: the key, then one column per cell named
    ``family:qualifier`` and cast to the catalog's type. Refuses an invalid catalog."""
    rowkey, cols = mapping_columns(catalog)
    out = [F.col(rowkey).cast("string").alias("rowkey")]
    out += [F.col(src).cast(typ).alias(f"{cf}:{col}") for src, cf, col, typ in cols if cf != "rowkey"]
    return rows.select(*out)
