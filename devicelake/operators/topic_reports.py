"""Reports over raw topic records: decoding quality, keys, arrival delays and volumes.

Records are counted once per position (topic, partition, offset). Each report decodes
first and then de-duplicates positions on a narrow projection, so the shuffle that
removes copies carries a few small columns instead of whole message bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicelake.functions.codec import top_level_fields
from devicelake.functions.entity import row_key
from devicelake.functions.text import utc_day, utf8_text
from devicelake.operators.quantiles import exact_quantiles
from devicelake.operators.upsert import decoded_messages, typed_messages
from devicelake.sources.topic import POSITION

# Canonical device id: lower-case hexadecimal UUID text, 8-4-4-4-12 digits.
CANONICAL_ID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def _accepted(records: DataFrame, *cols: Column | str) -> DataFrame:
    """Accepted messages, one per position, projected to ``cols``."""
    m = decoded_messages(records).filter(F.col("m.reason").isNull())
    return m.select(*POSITION, *cols).dropDuplicates(POSITION)


def delay_seconds(record_ts: Column, message_second: Column) -> Column:
    """Record timestamp minus the message's epoch second, in seconds (double).

    Taken as an exact microsecond difference before the one division, so the double is
    the nearest to the true delay.
    """
    micros = F.unix_micros(record_ts)
    exact = (micros - message_second * F.lit(1_000_000)) / F.lit(1e6)
    return F.when(message_second.between(-9_000_000_000_000, 9_000_000_000_000), exact).otherwise(
        micros / F.lit(1e6) - message_second.cast("double")
    )


def utc_trunc(ts: Column, unit_seconds: int) -> Column:
    """A timestamp truncated to a whole number of ``unit_seconds`` in UTC."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_seconds * 1_000_000)))


def decode_typed_report(records: DataFrame) -> DataFrame:
    """Every position decoded against the typed schema; nothing is dropped."""
    t = typed_messages(records)
    return t.select(
        *POSITION, "rawValue", "r.deviceId", "r.temperature", "r.latitude", "r.longitude", "r.time"
    ).dropDuplicates(POSITION)


def quarantine(records: DataFrame) -> DataFrame:
    """Every record the main ingest rejects, once per position, with its reason."""
    m = decoded_messages(records).filter(F.col("m.reason").isNotNull())
    return m.select(*POSITION, "rawValue", F.col("m.reason").alias("reason")).dropDuplicates(POSITION)


def overwrite_report(records: DataFrame) -> DataFrame:
    """Per device: accepted messages, distinct stored rows among them, and the overwrites."""
    a = _accepted(records, F.col("m.deviceId").alias("deviceId"),
                  row_key(F.col("m.deviceId"), F.col("m.time")).alias("rowkey"))
    return a.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("rowkey").alias("stored_rows")
    ).withColumn("overwritten", F.col("messages") - F.col("stored_rows"))


def messages_per_device(records: DataFrame) -> DataFrame:
    a = _accepted(records, F.col("m.deviceId").alias("deviceId"))
    return a.groupBy("deviceId").agg(F.count(F.lit(1)).alias("messages"))


def top_devices_by_messages(records: DataFrame, top: int = 10) -> DataFrame:
    """Devices ranked by accepted messages (rank = 1 + devices with strictly more),
    keeping every device ranked ``top`` or better, ties included.

    The largest counts are found with a distributed top-k; they name the rank of every
    device at or above the last of them.
    """
    counts = messages_per_device(records)
    tops = counts.orderBy(F.col("messages").desc()).limit(top).collect()
    if not tops:
        return counts.select("deviceId", "messages", F.lit(1).alias("rank")).limit(0)
    cutoff = tops[-1]["messages"]
    kept = counts.filter(F.col("messages") >= cutoff)
    # The collected counts give every rank, so ties need no common window.
    counts_down = [r["messages"] for r in tops]
    rank = F.lit(None).cast("int")
    for count in set(counts_down):
        rank = F.when(F.col("messages") == count, counts_down.index(count) + 1).otherwise(rank)
    return kept.select("deviceId", "messages", rank.alias("rank"))


def key_payload_mismatch(records: DataFrame) -> DataFrame:
    """Accepted records whose key is null or is not exactly the payload's device id."""
    a = _accepted(records, utf8_text(F.col("key")).alias("key"), F.col("m.deviceId").alias("deviceId"))
    return a.filter(F.col("key").isNull() | (F.col("key") != F.col("deviceId")))


def late_arrival_report(records: DataFrame, lateness: int = 3600) -> DataFrame:
    """Per reading day: accepted messages, those arriving more than ``lateness`` seconds
    after their reading time, and the worst delay."""
    a = _accepted(records, delay_seconds(F.col("timestamp"), F.col("m.time")).alias("delay"),
                  utc_day(F.col("m.time")).alias("day"))
    return a.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("delay") > lateness, 1)).alias("late_messages"),
        F.max("delay").alias("max_delay_seconds"),
    )


def arrival_day(ts: Column) -> Column:
    """UTC date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def end_to_end_latency(records: DataFrame) -> DataFrame:
    """Exact nearest-rank p50, p95, p99 and maximum delay per UTC day of arrival."""
    a = _accepted(records, delay_seconds(F.col("timestamp"), F.col("m.time")).alias("delay"),
                  arrival_day(F.col("timestamp")).alias("day"))
    q = exact_quantiles(a, "day", "delay", [0.5, 0.95, 0.99])
    return q.select("day", F.col("n").alias("records"), F.col("q0").alias("p50"), F.col("q1").alias("p95"),
                    F.col("q2").alias("p99"), F.col("max").alias("max_delay"))


def approx_latency_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95, p99 delay per arrival day (rank error at most n/accuracy)."""
    a = _accepted(records, delay_seconds(F.col("timestamp"), F.col("m.time")).alias("delay"),
                  arrival_day(F.col("timestamp")).alias("day"))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return a.groupBy("day").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "day", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_devices_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct device ids per reading day (HyperLogLog++, relative
    standard deviation ``rsd``); never below 1."""
    a = _accepted(records, F.col("m.deviceId").alias("deviceId"), utc_day(F.col("m.time")).alias("day"))
    return a.groupBy("day").agg(
        F.greatest(F.lit(1), F.approx_count_distinct("deviceId", rsd)).cast("long").alias("devices_estimate")
    )


def heavy_hitter_devices(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Devices sending at least ``share`` of all accepted messages, with their counts.

    Counts per device come from a partial aggregation, which is exact and costs one row
    per device and task; only the total is brought to Spark's driver.
    """
    counts = messages_per_device(records)
    total = counts.agg(F.sum("messages")).first()[0] or 0
    return counts.filter(F.col("messages") >= F.lit(share * total)).select(
        "deviceId", F.col("messages").alias("messages_estimate")
    )


def message_field_sets(records: DataFrame) -> DataFrame:
    """How many messages carry each set of top-level field names (standard JSON only)."""
    # Only the short field sets are shuffled to leave out copies, not the messages.
    t = records.select(*POSITION, top_level_fields(utf8_text(F.col("value"))).alias("field_set")).dropDuplicates(POSITION)
    return t.groupBy("field_set").agg(F.count(F.lit(1)).alias("messages"))


def device_id_anomalies(records: DataFrame) -> DataFrame:
    """Accepted device ids that are not canonical lower-case UUID text, with a repair."""
    a = _accepted(records, F.col("m.deviceId").alias("deviceId"))
    odd = a.filter(~F.col("deviceId").rlike(CANONICAL_ID))
    repaired = F.lower(F.trim(F.col("deviceId")))
    return odd.groupBy("deviceId").agg(F.count(F.lit(1)).alias("messages")).select(
        "deviceId", "messages", F.when(repaired.rlike(CANONICAL_ID), repaired).alias("canonical_form")
    )


def stale_device_state(state: DataFrame, records: DataFrame) -> DataFrame:
    """Devices only in the state table ('silent') or only on the topic ('new')."""
    t = typed_messages(records).select(*POSITION, F.col("r.deviceId").alias("deviceId"))
    t = t.filter(F.col("deviceId").isNotNull()).dropDuplicates(POSITION)
    topic = t.groupBy("deviceId").agg(F.count(F.lit(1)).alias("messages"))
    known = state.select("deviceId").filter(F.col("deviceId").isNotNull()).distinct().withColumn("_known", F.lit(1))
    j = topic.join(known, ["deviceId"], "full_outer")
    return j.filter(F.col("_known").isNull() | F.col("messages").isNull()).select(
        "deviceId",
        F.when(F.col("messages").isNull(), "silent").otherwise("new").alias("status"),
        F.coalesce(F.col("messages"), F.lit(0).cast("long")).alias("messages"),
    )


def bad_message_rate_per_hour(records: DataFrame) -> DataFrame:
    """Records, rejected records and their share per topic partition and arrival hour."""
    m = decoded_messages(records).select(*POSITION, "timestamp", F.col("m.reason").alias("reason"))
    m = m.dropDuplicates(POSITION)
    return m.groupBy("topic", "partition", utc_trunc(F.col("timestamp"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected")
    ).withColumn("reject_rate", F.col("rejected") / F.col("records"))


def message_rate_per_partition(records: DataFrame) -> DataFrame:
    """Records and value bytes per topic partition and arrival minute."""
    return rate_of_sizes(record_sizes(records))


def record_sizes(records: DataFrame) -> DataFrame:
    """Position, arrival minute and value bytes of each record, one row per position."""
    size = F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes")
    return records.select(*POSITION, utc_trunc(F.col("timestamp"), 60).alias("minute"), size).dropDuplicates(POSITION)


def rate_of_sizes(sizes: DataFrame) -> DataFrame:
    """Records and bytes per topic partition and minute from :func:`record_sizes` of several batches."""
    return sizes.dropDuplicates(POSITION).groupBy("topic", "partition", "minute").agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").cast("long").alias("bytes")
    )
