"""Jobs around the stored table and its topics: sharing it with all sessions, going back in time,
following its changes, repairing it and republishing what it was made of.

Like those in :mod:`devicelake.plans.jobs`, each takes a session and a folder of input tables.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from devicelake.operators import comparisons, history
from devicelake.operators.store_reports import report_per_device_and_day
from devicelake.operators.upsert import (
    MULTI_TOPIC_ORDER,
    RECORD_ORDER,
    accepted_writes,
    apply_writes,
    envelope_writes,
    latest_writes,
    merged_spellings,
)
from devicelake.session import new_run_dir, prepare
from devicelake.sources import store as st
from devicelake.sources import tables as tb
from devicelake.sources.shared_table import SharedTable
from devicelake.sources.topic import read_table_stream
from devicelake.streaming import ingest as live

ROW_WRITER = "iot-row-writer"


def _streams(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table_stream(spark, tables_dir, name) for name in ("topic_records", "envelope_records")]


def _all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.topic_records(spark, tables_dir).unionByName(tb.envelope_records(spark, tables_dir))


def shared_iot_table(spark: SparkSession, tables_dir: str, name: str = "iot") -> DataFrame:
    """Ingest both topics into the lasting table ``name`` and return the analysts' report per device
    and day, as another session reads it from there."""
    prepare(spark)
    run = new_run_dir(spark, "shared-table")
    table = SharedTable(spark, name, f"{run}/table")
    table.replace(tb.iot_rows(spark, tables_dir))
    live.start_shared_ingest(*_streams(spark, tables_dir), table, f"{run}/quarantine", f"{run}/checkpoint",
                             available_now=True, name=f"shared_{run[-12:]}").awaitTermination()
    return report_per_device_and_day(spark.newSession().table(table.name))


def iot_table_as_of_instant(spark: SparkSession, tables_dir: str, instant: datetime = datetime(2026, 2, 1, tzinfo=UTC)) -> DataFrame:
    """The stored table as it stood at ``instant``: the stored rows upserted with the records that the
    ingest had committed by then. Only those are decoded."""
    prepare(spark)
    commits = tb.offset_commits(spark, tables_dir)
    flat, wrapped = (history.applied_by(read(spark, tables_dir), commits, ROW_WRITER, instant) for read in (tb.topic_records, tb.envelope_records))
    return apply_writes(tb.iot_rows(spark, tables_dir), accepted_writes(flat).unionByName(envelope_writes(wrapped)), MULTI_TOPIC_ORDER)


def ingest_latency_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every batch in the commit log, how many records it read and how long they had waited."""
    return history.latency_per_batch(_all_records(spark, tables_dir), tb.offset_commits(spark, tables_dir))


def store_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each batch changed in the stored table, written in a folder for each batch, so that a
    follower reads only the batches after its last one."""
    prepare(spark)
    writes = accepted_writes(tb.topic_records(spark, tables_dir)).unionByName(envelope_writes(tb.envelope_records(spark, tables_dir)))
    feed = history.changes_per_batch(tb.iot_rows(spark, tables_dir), writes, tb.offset_commits(spark, tables_dir), ROW_WRITER)
    out = new_run_dir(spark, "changes")
    feed.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(out)
    return spark.read.schema(feed.schema).parquet(out).select(*feed.columns)


def stream_publish_clean_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted readings of both topics republished as one topic of documented messages, keyed by
    their device, with the position each came from."""
    prepare(spark)
    run = new_run_dir(spark, "clean-topic")
    live.start_clean_topic(*_streams(spark, tables_dir), live.message_files(f"{run}/messages"), f"{run}/checkpoint",
                           available_now=True, name=f"clean_{run[-12:]}").awaitTermination()
    schema = "source_topic string, source_partition int, source_offset long, key string, value string"
    return st.read_batches(spark, schema, f"{run}/messages").select("source_topic", "source_partition", "source_offset", "key", "value")


def merge_device_id_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table after the topic's writes, repaired so that all spellings of a device's UUID are
    one device, and written to a new place."""
    prepare(spark)
    rows = latest_writes(tb.iot_rows(spark, tables_dir), accepted_writes(tb.topic_records(spark, tables_dir)), RECORD_ORDER)
    out = new_run_dir(spark, "respelt")
    st.write_resolved(merged_spellings(rows, by_day=True), out, by_day=True)
    return st.read_resolved(spark, out).select(*tb.STORED_COLUMNS)


def colocated_sensor_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each device's hourly temperature lies from that of the other devices at its position."""
    return comparisons.colocated_disagreement(tb.iot_rows(spark, tables_dir))


def device_daily_profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each device's temperature by hour of day changed from one week to the next."""
    return comparisons.weekly_profile_drift(tb.iot_rows(spark, tables_dir))
