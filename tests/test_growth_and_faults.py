"""Cases that grow without a limit, and inputs that must not stop a job. All rows are made up."""

import datetime
import tempfile

from pyspark.sql import functions as F

from devicelake.functions.text import integer_value
from devicelake.operators.catalog import catalog_problems
from devicelake.operators.graph import colocated_device_groups, connected_components
from devicelake.plans import jobs
from devicelake.sources import tables as tb


def test_long_chains_are_one_component(spark):
    chain = spark.range(400).select((F.col("id") * 7 % 401).alias("x"), ((F.col("id") + 1) * 7 % 401).alias("y"))
    got = connected_components(chain.unionByName(spark.createDataFrame([(1000, 1001), (5, 5), (None, 3)], "x long, y long")), "x", "y").collect()
    assert {r.node: r.component for r in got} == {k: 0 for k in range(401)} | {1000: 1000, 1001: 1000}


def test_chain_of_devices_is_one_group(spark):
    rows = [(f"d{k:03}", str(p), "1") for k in range(120) for p in (k, k + 1)] + [("alone", "9999", "1")]
    got = colocated_device_groups(spark.createDataFrame(rows, "deviceId string, latitude string, longitude string")).collect()
    assert {tuple(r) for r in got} == {(f"d{k:03}", "d000", 120) for k in range(120)}


def stored(spark, temperature, path):
    row = ("d_1767830400", "{}", "d", temperature, "1", "1", "2026-01-08T00:00:00.000")
    spark.createDataFrame([row], tb.STORED_ROW).write.mode("overwrite").parquet(f"{path}/iot_rows.parquet")


def test_daily_maximum_follows_the_table(spark, tmp_path):
    for temperature in ("5", "77"):
        stored(spark, temperature, tmp_path)
        assert [tuple(r) for r in jobs.max_on_day_per_device(spark, str(tmp_path)).collect()] == [("d", int(temperature))]


def test_catalogs_of_arrays_are_malformed():
    for text in ("[1,2]", '{"table":[1],"rowkey":"a","columns":{}}', '{"table":{"name":"t"},"rowkey":"a","columns":["a"]}', "[]"):
        assert catalog_problems(text) == ["bad_json"]


def test_text_with_a_line_end_is_no_integer(spark):
    got = spark.createDataFrame([("12\n",), ("12",)], "t string").select(integer_value(F.col("t")).alias("v")).collect()
    assert [r.v for r in got] == [None, 12]


def record(offset, device, temperature, second):
    device = "null" if device is None else f'"{device}"'
    value = f'{{"deviceId":{device},"temperature":{temperature},"location":{{"latitude":1,"longitude":2}},"time":{second}}}'
    return None, bytearray(value.encode()), "t", 0, offset, datetime.datetime(2026, 1, 8, 12, 0, offset), 0
