"""Upserts: turning topic records into stored rows where the last write per key wins.

The store's key is ``rowkey`` (device and second). Writes apply in record order
``(timestamp, partition, offset)`` — for several topics ``(timestamp, topic, partition,
offset)`` — after the rows already stored, without any lateness limit. Resolution is a
single shuffle on the key: a ``row_number() = 1`` window, which Spark runs with a
partial group limit before the shuffle, so copies and re-sends of one key are cut down
map-side and a hot key never reaches a reducer whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devicelake.functions.codec import decode_envelope, decode_typed, with_lenient
from devicelake.functions.entity import envelope_stored_columns, stored_columns
from devicelake.functions.text import rowkey_second, utf8_text
from devicelake.session import prepare
from devicelake.sources.tables import STORED_COLUMNS

RECORD_ORDER = ["timestamp", "partition", "offset"]
MULTI_TOPIC_ORDER = ["timestamp", "topic", "partition", "offset"]

# Marks rows already in the store; they sort before every new write.
_SOURCE = "_write_source"


def spread(records: DataFrame) -> DataFrame:
    """Rebalance records across the cluster's cores before CPU-heavy decoding when the
    scan yields fewer partitions than cores (one large file with one row group, or a
    small micro-batch). Inputs already split wider are left alone, so at scale this adds
    no shuffle."""
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        return records.repartition(cores)
    return records


def decoded_messages(records: DataFrame) -> DataFrame:
    """Topic records with the message text and the main ingest's decode result ``m``."""
    records = spread(records)
    text = utf8_text(F.col("value"))
    return with_lenient(records.select("key", "topic", "partition", "offset", "timestamp", text.alias("rawValue")),
                        "rawValue", "m")


def accepted_writes(records: DataFrame) -> DataFrame:
    """Stored rows built from every accepted message, with the record position."""
    msgs = decoded_messages(records)
    return msgs.filter(F.col("m.reason").isNull()).select(
        *stored_columns(F.col("m"), F.col("rawValue")), "topic", "partition", "offset", "timestamp"
    )


def envelope_writes(records: DataFrame) -> DataFrame:
    """Stored rows built from every accepted wrapped-format message."""
    prepare(records.sparkSession)
    records = spread(records)
    text = utf8_text(F.col("value"))
    msgs = records.select("topic", "partition", "offset", "timestamp", text.alias("rawValue")).select(
        "*", decode_envelope(F.col("rawValue")).alias("m")
    )
    return msgs.filter(F.col("m.reason").isNull()).select(
        *envelope_stored_columns(F.col("m"), F.col("rawValue")), "topic", "partition", "offset", "timestamp"
    )


def typed_messages(records: DataFrame) -> DataFrame:
    """Topic records decoded against the typed reading schema (nothing rejected)."""
    prepare(records.sparkSession)
    records = spread(records)
    text = utf8_text(F.col("value"))
    return records.select("topic", "partition", "offset", "timestamp", text.alias("rawValue")).select(
        "topic", "partition", "offset", "timestamp", "rawValue",
        decode_typed(F.col("rawValue")).alias("r"),
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per key, the row greatest in ``order`` (columns compared left to right)."""
    order_cols = [(F.col(c) if isinstance(c, str) else c).desc_nulls_first() for c in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_per_rowkey(rows: DataFrame, order: Sequence[Column | str], by_day: bool = False) -> DataFrame:
    """Keep the row greatest in ``order`` of each row key. With ``by_day`` the keys are dealt out by ranges of
    the day of their second, so that the result can be written by day without another shuffle."""
    if not by_day:
        return latest_per_key(rows, ["rowkey"], order)
    rows = rows.withColumn("_key_day", F.floor(rowkey_second(F.col("rowkey")) / 86400)).repartitionByRange("_key_day", "rowkey")
    return latest_per_key(rows, ["_key_day", "rowkey"], order).drop("_key_day")


def resolve_rows(writes: DataFrame, order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """One stored row per rowkey: the write greatest in record order."""
    return latest_per_key(writes, ["rowkey"], order).select(*STORED_COLUMNS)


def latest_writes(base: DataFrame | None, writes: DataFrame, order: Sequence[str] = RECORD_ORDER, by_day: bool = False) -> DataFrame:
    """One stored row per rowkey with the order columns of the write it comes from, dealt out as
    :func:`latest_per_rowkey` does.

    ``base`` rows that carry order columns compete with ``writes`` by record order; those
    without come before every write. Rows whose key no write touches stay as they are.
    """
    new = writes.select(*STORED_COLUMNS, *order, F.lit(1).alias(_SOURCE))
    if base is not None:
        known = [c for c in order if c in base.columns]
        written = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in known], F.lit(False))
        old = base.select(
            *STORED_COLUMNS,
            *[(F.col(c) if c in known else F.lit(None)).cast(new.schema[c].dataType).alias(c) for c in order],
            written.cast("int").alias(_SOURCE),
        )
        new = old.unionByName(new)
    return latest_per_rowkey(new, [_SOURCE, *order], by_day).select(*STORED_COLUMNS, *order)


UUID_TEXT = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def merged_spellings(rows: DataFrame, order: Sequence[str] = RECORD_ORDER, by_day: bool = False) -> DataFrame:
    """Stored rows (with their record order, null for rows that no message wrote) after upper-case
    and padded spellings of a device's UUID are written the usual way, in the row key too.

    Where rows then share a key, the last written stays; among rows without record order, which
    are older, the one with the greatest original key. Ids that are no UUID stay as they are, and
    so do rows whose key has no second. Repairing the result again changes nothing.
    """
    usual = F.lower(F.trim("deviceId"))
    second = F.substring_index("rowkey", "_", -1)
    respelt = F.coalesce(usual.rlike(UUID_TEXT) & (usual != F.col("deviceId")) & rowkey_second(F.col("rowkey")).isNotNull(), F.lit(False))
    rows = rows.withColumns({
        "_was": F.col("rowkey"),
        "rowkey": F.when(respelt, F.concat(usual, F.lit("_"), second)).otherwise(F.col("rowkey")),
        "deviceId": F.when(respelt, usual).otherwise(F.col("deviceId")),
        _SOURCE: F.col(order[0]).isNotNull().cast("int"),
    })
    return latest_per_rowkey(rows, [_SOURCE, *order, "_was"], by_day).select(*STORED_COLUMNS, *order)


def apply_writes(base: DataFrame | None, writes: DataFrame, order: Sequence[str] = RECORD_ORDER) -> DataFrame:
    """The stored rows after ``writes`` are upserted into ``base``, see :func:`latest_writes`."""
    return latest_writes(base, writes, order).select(*STORED_COLUMNS)


def device_state_rows(records: DataFrame) -> DataFrame:
    """Typed readings with a device id, in the device state's columns, with record order."""
    t = typed_messages(records).filter(F.col("r.deviceId").isNotNull())
    return t.select(
        F.col("r.deviceId").alias("deviceId"), "rawValue",
        F.col("r.temperature").alias("temperature"), F.col("r.latitude").alias("latitude"),
        F.col("r.longitude").alias("longitude"), F.col("r.time").alias("time"),
        *RECORD_ORDER,
    )
