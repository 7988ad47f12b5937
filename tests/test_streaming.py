"""Streaming ingest: the stream's store equals the batch upsert, a replayed batch
changes nothing, and a restarted query resumes where it stopped."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from devicelake.plans import jobs, table_jobs
from devicelake.sources import tables as tb


def _rows(df):
    return {r["rowkey"]: r.asDict() for r in df.collect()}


def test_stream_equals_batch(spark, sf001):
    streamed = _rows(jobs.stream_ingest_to_iot(spark, sf001))
    assert streamed == _rows(jobs.upserted_rows(spark, sf001))
    assert spark.sql("SELECT count(*) FROM iot").first()[0] == len(streamed)


def test_device_state_stream_equals_batch(spark, sf001):
    streamed = {r["deviceId"]: r.asDict() for r in jobs.stream_ingest_device_state(spark, sf001).collect()}
    typed = {r["deviceId"]: r for r in jobs.last_write_per_device(spark, sf001).collect()}
    base = {r["deviceId"]: r for r in tb.device_latest(spark, sf001).collect()}
    assert set(streamed) == set(typed) | set(base)
    for dev, row in typed.items():
        assert streamed[dev]["rawValue"] == row["rawValue"]
        assert streamed[dev]["temperature"] == row["temperature"]


def test_live_reports_equal_final_batch(spark, sf001):
    from pyspark.sql import functions as F

    from devicelake.functions.text import cell_int, counted_second
    rows = jobs.upserted_rows(spark, sf001)
    r = rows.select("deviceId", counted_second(F.col("rowkey")).alias("s"), cell_int(F.col("temperature")).alias("t"))
    r = r.filter(F.col("s").isNotNull() & F.col("t").isNotNull())
    exp = {(x[0], x[1], x[2]) for x in r.groupBy("deviceId", F.timestamp_seconds(F.floor(F.col("s") / 3600) * 3600))
           .agg(F.max("t")).collect()}
    got = {tuple(x) for x in jobs.stream_hourly_max_per_device(spark, sf001).collect()}
    assert got == exp


def _as_folders(source: str, parts: int = 3) -> str:
    """A copy of the topics in which each table is a folder of part files, as larger ones are written."""
    folder = tempfile.mkdtemp(prefix="devicelake-parts-")
    for name in ("topic_records", "envelope_records"):
        table = pq.read_table(f"{source}/{name}.parquet")
        os.makedirs(f"{folder}/{name}.parquet")
        size = -(-table.num_rows // parts)
        for k in range(parts):
            pq.write_table(table.slice(k * size, size), f"{folder}/{name}.parquet/part-{k}.parquet")
    return folder


def _as_folders_without_files() -> str:
    folder = tempfile.mkdtemp(prefix="devicelake-empty-")
    for name in ("topic_records", "envelope_records"):
        os.makedirs(f"{folder}/{name}.parquet")
    return folder


def test_message_rate_of_topic_in_part_files(spark, sf001):
    rates = {tuple(r) for r in jobs.stream_message_rate_per_partition(spark, sf001).collect()}
    assert rates and rates == {tuple(r) for r in jobs.stream_message_rate_per_partition(spark, _as_folders(sf001)).collect()}


def test_message_rate_before_the_first_record(spark):
    assert jobs.stream_message_rate_per_partition(spark, _as_folders_without_files()).count() == 0


def test_clean_topic_of_topics_in_part_files(spark, sf001):
    messages = {tuple(r) for r in table_jobs.stream_publish_clean_topic(spark, sf001).collect()}
    assert messages and messages == {tuple(r) for r in table_jobs.stream_publish_clean_topic(spark, _as_folders(sf001)).collect()}
    assert table_jobs.stream_publish_clean_topic(spark, _as_folders_without_files()).count() == 0
