"""Declared schemas and readers for the input tables.

Every reader passes a declared schema, so nothing is inferred and a scan reads only
the columns a job selects (Parquet column pruning) and the rows its filters keep
(predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a landed topic record, as the Kafka source delivers them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The stored row: every cell is text, keyed by rowkey = deviceId + "_" + epoch second.
STORED_COLUMNS = ["rowkey", "rawValue", "deviceId", "temperature", "latitude", "longitude", "time"]
STORED_ROW = T.StructType([T.StructField(c, T.StringType()) for c in STORED_COLUMNS])

# The typed device state, one row per device.
DEVICE_STATE = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("rawValue", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("latitude", T.LongType()),
        T.StructField("longitude", T.LongType()),
        T.StructField("time", T.StringType()),
    ]
)

# The consumers' progress log: one row per group, topic partition and batch.
OFFSET_COMMIT = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Sink catalogs: a JSON text naming the table, the key and each column's cell.
COLUMN_MAPPING = T.StructType(
    [
        T.StructField("mapping_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("catalog", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "topic_records": TOPIC_RECORD,
    "envelope_records": TOPIC_RECORD,
    "iot_rows": STORED_ROW,
    "device_latest": DEVICE_STATE,
    "offset_commits": OFFSET_COMMIT,
    "column_mappings": COLUMN_MAPPING,
}

# Topic names of the two device formats.
READINGS_TOPIC = "telemetry.readings"
ENVELOPE_TOPIC = "telemetry.readings.v2"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def envelope_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "envelope_records")


def iot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "iot_rows")


def device_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_latest")


def offset_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_commits")


def column_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_mappings")
