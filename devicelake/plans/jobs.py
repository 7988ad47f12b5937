"""End-to-end jobs. Each takes a SparkSession and a folder of input tables
(``<dir>/<table>.parquet``) and returns a DataFrame; jobs that write put their output
in a new folder under the session's shared checkpoint folder.

Parameters have defaults a data team would use day to day and can be passed by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.functions.codec import encode_reading, with_lenient
from devicelake.functions.entity import coordinate_cell, number_cell, row_key
from devicelake.functions.text import (
    cell_int,
    counted_second,
    integer_value,
    local_text,
    offset_text,
    rowkey_second,
    utc_text,
)
from devicelake.operators import catalog as cat
from devicelake.operators import graph, models, offsets, sequences, store_reports, topic_reports
from devicelake.operators.upsert import (
    RECORD_ORDER,
    accepted_writes,
    apply_writes,
    device_state_rows,
    latest_per_key,
)
from devicelake.session import new_run_dir, prepare, shared_dir
from devicelake.sources import store as st
from devicelake.sources import tables as tb
from devicelake.sources.topic import POSITION, read_table_stream, scan_text
from devicelake.streaming import ingest as live

# ---------------------------------------------------------------------------------
# Ingest and upserts


def upserted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows after applying every accepted topic message (batch form of the
    main ingest): iot_rows upserted in record order, last write per key winning."""
    prepare(spark)
    return apply_writes(tb.iot_rows(spark, tables_dir), accepted_writes(tb.topic_records(spark, tables_dir)),
                        RECORD_ORDER)


def _run_iot_stream(spark: SparkSession, tables_dir: str, name: str, after=None) -> tuple[str, DataFrame]:
    """Run the main ingest stream over the landed topic records until they are consumed."""
    run = new_run_dir(spark, name)
    stream = read_table_stream(spark, tables_dir, "topic_records")
    q = live.start_iot_ingest(stream, f"{run}/store", f"{run}/checkpoint", available_now=True,
                              name=f"{name}_{run[-12:]}", after_write=after)
    q.awaitTermination()
    return run, tb.iot_rows(spark, tables_dir)


def stream_ingest_to_iot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main ingest as a stream: topic records are decoded leniently, turned into
    all-text stored rows and upserted by device and second; rejected records go to a
    quarantine folder and each batch's offset ranges to a commit log. The current rows
    are exposed to SQL as view ``iot``. (Runs until the landed records are consumed;
    a deployment uses the 1-second processing-time trigger.)"""
    prepare(spark)
    run, base = _run_iot_stream(spark, tables_dir, "iot-ingest")
    return st.register_view(st.current_rows(spark, f"{run}/store", base), "iot")


def last_write_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per device and second from the topic alone: the last write."""
    prepare(spark)
    return apply_writes(None, accepted_writes(tb.topic_records(spark, tables_dir)), RECORD_ORDER)


def ingest_envelope_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented wrapped format into the stored rows (coordinates kept as text),
    as a stream with its own checkpoint and quarantine."""
    prepare(spark)
    run = new_run_dir(spark, "envelope-ingest")
    stream = read_table_stream(spark, tables_dir, "envelope_records")
    q = live.start_envelope_ingest(stream, f"{run}/store", f"{run}/checkpoint", available_now=True,
                                   name=f"envelope_{run[-12:]}")
    q.awaitTermination()
    return st.current_rows(spark, f"{run}/store", tb.iot_rows(spark, tables_dir))


def ingest_all_topics_to_iot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both device formats into one store: flat and wrapped readings for the same device
    and second replace each other in (timestamp, topic, partition, offset) order. Each
    source runs as its own stream with its own checkpoint."""
    prepare(spark)
    run = new_run_dir(spark, "all-topics-ingest")
    flat = live.start_iot_ingest(read_table_stream(spark, tables_dir, "topic_records"), f"{run}/store",
                                 f"{run}/checkpoint-flat", available_now=True, name=f"flat_{run[-12:]}")
    flat.awaitTermination()
    wrapped = live.start_envelope_ingest(read_table_stream(spark, tables_dir, "envelope_records"),
                                         f"{run}/store", f"{run}/checkpoint-wrapped", available_now=True,
                                         name=f"wrapped_{run[-12:]}")
    wrapped.awaitTermination()
    return st.current_rows(spark, f"{run}/store", tb.iot_rows(spark, tables_dir))


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str, group_id: str = "iot-row-writer",
                             topic: str = tb.READINGS_TOPIC) -> DataFrame:
    """Restart the main ingest from each partition's committed offset: records at or
    after it are applied as one new batch (logged with its offset ranges), records
    before it are not applied again."""
    prepare(spark)
    run = new_run_dir(spark, "resume-ingest")
    commits = tb.offset_commits(spark, tables_dir).dropDuplicates()
    pending = offsets.records_after_commits(tb.topic_records(spark, tables_dir), commits, group_id, topic)
    last = commits.filter(F.col("group_id") == group_id).agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else last + 1
    live.iot_batch_writer(f"{run}/store", group_id)(pending, batch_id)
    return st.current_rows(spark, f"{run}/store", tb.iot_rows(spark, tables_dir))


def compact_iot_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the store (stored rows plus all accepted topic messages as unresolved
    writes) into one resolved copy per day at a new location; view ``iot`` switches to
    it in one step."""
    prepare(spark)
    run = new_run_dir(spark, "compaction")
    store = f"{run}/store"
    st.write_batch(accepted_writes(tb.topic_records(spark, tables_dir)), store, 0)
    copy = st.compact(spark, store, tb.iot_rows(spark, tables_dir), f"{run}/compacted")
    return copy.select(*tb.STORED_COLUMNS)


def publish_readings_to_topic(spark: SparkSession, tables_dir: str, topic: str = tb.READINGS_TOPIC) -> DataFrame:
    """Stored rows re-published as keyed JSON messages in the ingest's format, written
    to a folder with the topic's columns."""
    prepare(spark)
    rows = tb.iot_rows(spark, tables_dir)
    sec, temp = counted_second(F.col("rowkey")), cell_int(F.col("temperature"))
    r = rows.select("deviceId", sec.alias("_s"), temp.alias("_t"),
                    integer_value(F.col("latitude"), 64).alias("_lat"),
                    integer_value(F.col("longitude"), 64).alias("_lon"))
    r = r.filter(F.col("_s").isNotNull() & F.col("deviceId").isNotNull() & F.col("_t").isNotNull())
    msgs = r.select(
        F.col("deviceId").alias("key"),
        encode_reading(F.col("deviceId"), F.col("_t"), F.col("_lat"), F.col("_lon"), F.col("_s")).alias("value"),
        F.lit(topic).alias("topic"),
    )
    out = new_run_dir(spark, "published")
    msgs.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                "topic").write.parquet(out)
    return spark.read.schema("key binary, value binary, topic string").parquet(out).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "topic"
    )


# ---------------------------------------------------------------------------------
# Device state and mapped sink


def _valid_catalog(spark: SparkSession, tables_dir: str, key: str = "deviceId") -> str:
    """The newest valid catalog keyed by ``key`` (catalogs are a small fixed table)."""
    checked = cat.validate_column_mappings(tb.column_mappings(spark, tables_dir)).filter("valid")
    best = checked.join(tb.column_mappings(spark, tables_dir), ["mapping_id", "name"]).filter(
        F.get_json_object("catalog", "$.rowkey") == key
    ).orderBy(
        F.col("created_at").desc(), F.col("mapping_id").desc()
    ).select("catalog").first()
    if best is None:
        raise ValueError(f"no valid column mapping is keyed by {key}")
    return best["catalog"]


def validate_column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sink catalog with ``valid`` and its sorted list of problems."""
    prepare(spark)
    return cat.validate_column_mappings(tb.column_mappings(spark, tables_dir))


def last_write_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current typed reading per device by arrival order, from the topic alone."""
    prepare(spark)
    rows = device_state_rows(tb.topic_records(spark, tables_dir))
    return latest_per_key(rows, ["deviceId"], RECORD_ORDER).select(
        "deviceId", "rawValue", "temperature", "latitude", "longitude", "time"
    )


def stream_ingest_device_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second ingest as a stream: typed decode, one current row per device replaced by
    arrival order, also written under the newest valid column mapping."""
    prepare(spark)
    run = new_run_dir(spark, "device-state-ingest")
    catalog = _valid_catalog(spark, tables_dir)
    q = live.start_device_state_ingest(read_table_stream(spark, tables_dir, "topic_records"), f"{run}/state",
                                       f"{run}/checkpoint", catalog=catalog, mapped=f"{run}/mapped",
                                       available_now=True, name=f"state_{run[-12:]}")
    q.awaitTermination()
    return live.current_device_state(spark, f"{run}/state", tb.device_latest(spark, tables_dir))


def mapped_sink_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current device state (state table upserted with the topic by arrival order)
    written under the newest valid catalog: key column plus ``family:qualifier`` cells
    of the catalog's types. Returns the written table."""
    prepare(spark)
    catalog = _valid_catalog(spark, tables_dir)
    if catalog is None:
        raise ValueError("no valid column mapping")
    rows = device_state_rows(tb.topic_records(spark, tables_dir))
    new = rows.select("deviceId", "rawValue", "temperature", "latitude", "longitude",
                      offset_text(F.col("time"), "UTC").alias("time"), *RECORD_ORDER, F.lit(1).alias("_src"))
    base = tb.device_latest(spark, tables_dir).select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in (("timestamp", "timestamp"), ("partition", "int"),
                                                          ("offset", "bigint"))], F.lit(0).alias("_src"))
    state = latest_per_key(base.unionByName(new), ["deviceId"], ["_src", *RECORD_ORDER])
    out = new_run_dir(spark, "mapped-sink")
    cat.apply_mapping(state, catalog).write.parquet(out)
    return spark.read.parquet(out)


def stale_device_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices only in the state table (silent) or only on the topic (new)."""
    prepare(spark)
    return topic_reports.stale_device_state(tb.device_latest(spark, tables_dir), tb.topic_records(spark, tables_dir))


# ---------------------------------------------------------------------------------
# Reports over the stored table


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows of a table folder, with the decoder settings applied to the session."""
    prepare(spark)
    return tb.iot_rows(spark, tables_dir)


def max_temp_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature ever stored for each device."""
    return store_reports.max_temperature_per_device(_rows(spark, tables_dir))


def count_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored data points per device (distinct seconds after overwrites)."""
    return store_reports.count_per_device(_rows(spark, tables_dir))


def daily_max_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature per device and day of the stored time text."""
    return store_reports.daily_max_per_device(_rows(spark, tables_dir))


def max_on_day_per_device(spark: SparkSession, tables_dir: str, day: str = "2026-01-08") -> DataFrame:
    """Highest temperature per device on one day. The filter on the day's text reaches the
    scan; over a day-partitioned copy of the table it also prunes partitions."""
    return store_reports.max_on_day_per_device(_rows(spark, tables_dir), day)


def max_temp_per_device_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship, end to end: raw topic records to each device's highest temperature,
    counting only readings that survive overwrites."""
    return store_reports.max_temperature_per_device(upserted_rows(spark, tables_dir))


def daily_max_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily highest temperature per device from the raw topic after upserts."""
    return store_reports.daily_max_per_device(upserted_rows(spark, tables_dir))


def device_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per device: data points, temperature range and mean, first and last second."""
    return store_reports.device_summary(_rows(spark, tables_dir))


def hourly_temperature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and minimum, maximum and mean temperature per device and UTC hour."""
    return store_reports.hourly_temperature_stats(_rows(spark, tables_dir))


def temperature_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data points and maximum per device and day, per device, and overall, in one result."""
    return store_reports.temperature_rollup(_rows(spark, tables_dir))


def readings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table health per UTC day: stored rows and distinct devices."""
    return store_reports.readings_per_day(_rows(spark, tables_dir))


def devices_silent_on_day(spark: SparkSession, tables_dir: str, day: str = "2026-01-08") -> DataFrame:
    """Known devices with no reading on ``day``, with the last second heard before it."""
    return store_reports.devices_silent_on_day(_rows(spark, tables_dir), day)


def store_day_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day: rows, devices, and rows whose time text disagrees with the key."""
    return store_reports.store_day_health(_rows(spark, tables_dir))


def top_hot_days_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's three hottest UTC days by maximum temperature, ties kept."""
    return store_reports.top_hot_days_per_device(_rows(spark, tables_dir))


def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored temperatures per device in ten-degree buckets."""
    return store_reports.temperature_histogram(_rows(spark, tables_dir))


def exact_median_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median stored temperature of each device."""
    return store_reports.exact_median_per_device(_rows(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 temperature per device for dashboards over a large store."""
    return store_reports.approx_temperature_quantiles(_rows(spark, tables_dir))


def signal_coverage_per_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each UTC day's seconds with a stored reading, against one signal per second."""
    return store_reports.signal_coverage_per_device_day(_rows(spark, tables_dir))


def zscore_anomalies(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` standard deviations from their device's mean temperature."""
    return store_reports.zscore_anomalies(_rows(spark, tables_dir), z)


def stratified_sample_per_device(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                                 seed: int = 42) -> DataFrame:
    """A ``fraction`` sample of stored rows drawn at the same rate within every device."""
    return store_reports.stratified_sample(_rows(spark, tables_dir), fraction, seed)


def purge_old_days(spark: SparkSession, tables_dir: str, keep_days: int = 14) -> DataFrame:
    """Retention: the rows at or after the cutoff, written as a new day-partitioned copy
    that holds only the kept days (older day folders are not carried over)."""
    rows = store_reports.purge_old_rows(_rows(spark, tables_dir), keep_days)
    out = new_run_dir(spark, "retained")
    st.write_resolved(rows, out)
    return st.read_resolved(spark, out).select(*tb.STORED_COLUMNS)


def reformat_time_zone(spark: SparkSession, tables_dir: str, tz: str = "Europe/Berlin") -> DataFrame:
    """Each stored reading's second as local text in ``tz``, with and without offset."""
    rows = _rows(spark, tables_dir)
    s = rowkey_second(F.col("rowkey"))
    return rows.select("rowkey", s.alias("second")).select(
        "rowkey", "second", local_text(F.col("second"), tz).alias("local_time"),
        offset_text(F.col("second"), tz).alias("offset_time"),
    )


def rebuild_entity_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every entity cell from the kept raw message; rows whose raw text is
    missing or rejected keep their cells. Written to a new location."""
    rows = _rows(spark, tables_dir)
    m = with_lenient(rows, "rawValue", "_m")
    ok = F.col("rawValue").isNotNull() & F.col("_m.reason").isNull()
    rebuilt = m.select(
        "rowkey", "rawValue",
        F.when(ok, F.col("_m.deviceId")).otherwise(F.col("deviceId")).alias("deviceId"),
        F.when(ok, number_cell(F.col("_m.temperature"))).otherwise(F.col("temperature")).alias("temperature"),
        F.when(ok, coordinate_cell(F.col("_m.latitude"))).otherwise(F.col("latitude")).alias("latitude"),
        F.when(ok, coordinate_cell(F.col("_m.longitude"))).otherwise(F.col("longitude")).alias("longitude"),
        F.when(ok, utc_text(F.col("_m.time"))).otherwise(F.col("time")).alias("time"),
    )
    out = new_run_dir(spark, "rebuilt")
    st.write_resolved(rebuilt, out)
    return st.read_resolved(spark, out).select(*tb.STORED_COLUMNS)


# Unpadded decimal integer text.
UNPADDED_INTEGER = r"^(0|-?[1-9][0-9]*)\z"


def iot_rows_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored row: does the key match device and second, the time text match the
    second, and the raw message match the cells? Failing keys go to a quarantine list."""
    rows = _rows(spark, tables_dir)
    tail = F.substring_index(F.col("rowkey"), "_", -1)
    s = F.when(F.col("rowkey").contains("_") & tail.rlike(UNPADDED_INTEGER), tail.try_cast("bigint"))
    m = with_lenient(rows.select("*", s.alias("_s")), "rawValue", "_m")
    key_ok = F.coalesce(F.col("rowkey") == row_key(F.col("deviceId"), F.col("_s")), F.lit(False))
    time_ok = F.coalesce(F.col("time") == utc_text(F.col("_s")), F.lit(False))
    raw_ok = F.coalesce(
        F.col("rawValue").isNotNull() & F.col("_m.reason").isNull()
        & (F.col("_m.deviceId") == F.col("deviceId"))
        & (number_cell(F.col("_m.temperature")) == F.col("temperature"))
        & (coordinate_cell(F.col("_m.latitude")) == F.col("latitude"))
        & (coordinate_cell(F.col("_m.longitude")) == F.col("longitude"))
        & (F.col("_m.time") == F.col("_s")),
        F.lit(False),
    )
    flags = m.select("rowkey", key_ok.alias("key_ok"), time_ok.alias("time_ok"), raw_ok.alias("raw_ok"))
    flags = flags.withColumn("ok", F.col("key_ok") & F.col("time_ok") & F.col("raw_ok"))
    flags.filter(~F.col("ok")).select("rowkey").write.parquet(new_run_dir(spark, "integrity-quarantine"))
    return flags


# Per-device sequences


def temperature_delta_per_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of temperature, and seconds elapsed, since each device's previous reading."""
    return sequences.temperature_delta_per_reading(_rows(spark, tables_dir))


def moving_average_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each reading's temperature and the nine readings before it, per device."""
    return sequences.moving_average_per_device(_rows(spark, tables_dir))


def threshold_breach_episodes(spark: SparkSession, tables_dir: str, threshold: int = 90) -> DataFrame:
    """Runs of consecutive readings at or above ``threshold``, per device."""
    return sequences.threshold_breach_episodes(_rows(spark, tables_dir), threshold)


def signal_gaps(spark: SparkSession, tables_dir: str, limit: int = 60) -> DataFrame:
    """Silences longer than ``limit`` seconds between a device's consecutive readings."""
    return sequences.signal_gaps(_rows(spark, tables_dir), limit)


def activity_sessions(spark: SparkSession, tables_dir: str, gap: int = 300) -> DataFrame:
    """Sessions of readings separated by silences longer than ``gap`` seconds, per device."""
    return sequences.activity_sessions(_rows(spark, tables_dir), gap)


def location_history_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods at one reported position per device, from first second to the next period."""
    return sequences.location_history_per_device(_rows(spark, tables_dir))


def device_state_end_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's latest reading at the end of every UTC day of its life, filled forward."""
    return sequences.device_state_end_of_day(_rows(spark, tables_dir))


def cusum_level_shift_alerts(spark: SparkSession, tables_dir: str, k: float = 5.0, h: float = 50.0) -> DataFrame:
    """Upward level shifts per device by a one-sided cumulative-sum rule (``k``, ``h``)."""
    rows = _rows(spark, tables_dir)
    shared_dir(spark)
    return sequences.cusum_alerts(rows, k, h)


def colocated_device_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that reported the same exact position, directly or through a chain, grouped."""
    rows = _rows(spark, tables_dir)
    shared_dir(spark)
    return graph.colocated_device_groups(rows)


# ---------------------------------------------------------------------------------
# Reports over the topic


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic records of a table folder, with the decoder settings applied to the session."""
    prepare(spark)
    return tb.topic_records(spark, tables_dir)


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic from its earliest offset as text records, one per position."""
    return scan_text(_records(spark, tables_dir))


def decode_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded against the typed reading schema; nothing is dropped."""
    return topic_reports.decode_typed_report(_records(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the main ingest rejects, with the reason, to trace bad devices."""
    return topic_reports.quarantine(_records(spark, tables_dir))


def overwrite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: accepted messages, stored rows left, and same-second overwrites."""
    return topic_reports.overwrite_report(_records(spark, tables_dir))


def top_devices_by_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten devices sending the most accepted messages, ties kept."""
    return topic_reports.top_devices_by_messages(_records(spark, tables_dir))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records whose message key does not name the payload's device."""
    return topic_reports.key_payload_mismatch(_records(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str, lateness: int = 3600) -> DataFrame:
    """Per reading day: accepted messages, those arriving over ``lateness`` late, worst delay."""
    return topic_reports.late_arrival_report(_records(spark, tables_dir), lateness)


def end_to_end_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50, p95, p99 and maximum delay from reading time to record time per arrival day."""
    recs = _records(spark, tables_dir)
    shared_dir(spark)
    return topic_reports.end_to_end_latency(recs)


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delay percentiles per arrival day, for monitoring at scale."""
    return topic_reports.approx_latency_quantiles(_records(spark, tables_dir))


def approx_distinct_devices_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct devices with accepted messages per reading day."""
    return topic_reports.approx_distinct_devices_per_day(_records(spark, tables_dir))


def approx_heavy_hitter_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices sending at least one percent of all accepted messages, with their counts."""
    return topic_reports.heavy_hitter_devices(_records(spark, tables_dir))


def message_field_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema drift: how many messages carry each set of top-level field names."""
    return topic_reports.message_field_sets(_records(spark, tables_dir))


def device_id_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted device ids that are not canonical lower-case UUIDs, with a repair when possible."""
    return topic_reports.device_id_anomalies(_records(spark, tables_dir))


def bad_message_rate_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rejected records per topic partition and arrival hour."""
    return topic_reports.bad_message_rate_per_hour(_records(spark, tables_dir))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offsets inside each partition of both topics."""
    prepare(spark)
    pos = tb.topic_records(spark, tables_dir).select(*POSITION).unionByName(
        tb.envelope_records(spark, tables_dir).select(*POSITION))
    return offsets.topic_offset_gaps(pos)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind on each partition of the topics it reads."""
    prepare(spark)
    pos = tb.topic_records(spark, tables_dir).select(*POSITION).unionByName(
        tb.envelope_records(spark, tables_dir).select(*POSITION))
    return offsets.consumer_lag(tb.offset_commits(spark, tables_dir).dropDuplicates(), pos)


def commit_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer commits that do not continue where the previous batch ended (rewinds, skips)."""
    prepare(spark)
    return offsets.commit_history_check(tb.offset_commits(spark, tables_dir))


def late_day_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past days whose answers changed because a reading's record arrived on a later
    UTC day than the reading: per reading day, corrected rows and devices."""
    prepare(spark)
    writes = accepted_writes(tb.topic_records(spark, tables_dir))
    base = tb.iot_rows(spark, tables_dir)
    new = writes.select(*tb.STORED_COLUMNS, *RECORD_ORDER, F.lit(1).alias("_src"))
    old = base.select(*tb.STORED_COLUMNS, F.lit(None).cast("timestamp").alias("timestamp"),
                      F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
                      F.lit(0).alias("_src"))
    winners = latest_per_key(old.unionByName(new), ["rowkey"], ["_src", *RECORD_ORDER])
    w = winners.filter(F.col("_src") == 1).select(
        "deviceId", rowkey_second(F.col("rowkey")).alias("_s"), "timestamp")
    day = F.date_from_unix_date(F.floor(F.col("_s") / 86400).cast("int"))
    arrival = topic_reports.arrival_day(F.col("timestamp"))
    c = w.select("deviceId", day.alias("day"), arrival.alias("_arr")).filter(F.col("_arr") > F.col("day"))
    return c.groupBy("day").agg(F.count(F.lit(1)).alias("corrected_rows"),
                                F.count_distinct("deviceId").alias("devices"))


# ---------------------------------------------------------------------------------
# Live reports (streams) and models


def _live_reports(spark: SparkSession, tables_dir: str) -> live.LiveReports:
    """Run the main ingest with live hourly and sliding reports maintained per batch."""
    prepare(spark)
    run = new_run_dir(spark, "live-reports")
    base = tb.iot_rows(spark, tables_dir)
    reports = live.LiveReports(spark, f"{run}/store", base, f"{run}/reports")
    reports.initialize()
    stream = read_table_stream(spark, tables_dir, "topic_records")
    q = live.start_iot_ingest(stream, f"{run}/store", f"{run}/checkpoint", available_now=True,
                              name=f"live_{run[-12:]}", after_write=reports.after_write)
    q.awaitTermination()
    return reports


def stream_hourly_max_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly maximum per device over the upserted store, revised as batches bring late
    readings and overwrites."""
    return _live_reports(spark, tables_dir).hourly_max()


def stream_sliding_avg_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute sliding averages (every five minutes) per device over the upserted
    store, revised as batches arrive."""
    return _live_reports(spark, tables_dir).sliding_avg()


def stream_message_rate_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per topic partition and arrival minute, computed on the stream."""
    prepare(spark)
    run = new_run_dir(spark, "message-rate")
    stream = read_table_stream(spark, tables_dir, "topic_records")
    q = stream.writeStream.queryName(f"rate_{run[-12:]}").option("checkpointLocation", f"{run}/checkpoint") \
        .trigger(availableNow=True).foreachBatch(live.message_rate_writer(f"{run}/rates")).start()
    q.awaitTermination()
    return live.read_message_rates(spark, f"{run}/rates")


def kmeans_device_locations(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Devices clustered by usual position into ``k`` regions with k-means."""
    return models.kmeans_device_locations(_rows(spark, tables_dir), k)


def device_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Devices clustered by their 24-hour temperature profile."""
    return models.device_behavior_clusters(_rows(spark, tables_dir), k)


def forecast_next_hour_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's mean temperature forecast for the hour after its last reported hour."""
    return models.forecast_next_hour(_rows(spark, tables_dir))


def temperature_anomaly_model(spark: SparkSession, tables_dir: str, z: float = 3.0) -> DataFrame:
    """Learn each device's normal temperature per hour of day from the store and score
    the topic's accepted readings against it."""
    model = models.temperature_profile_model(_rows(spark, tables_dir))
    readings = accepted_writes(tb.topic_records(spark, tables_dir)).select(
        *POSITION, "deviceId", rowkey_second(F.col("rowkey")).alias("time"),
        cell_int(F.col("temperature")).alias("temperature"))
    return models.score_readings(readings, model, z)
