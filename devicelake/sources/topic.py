"""Topic records as batch tables or streams, with declared schemas.

A topic is read from its earliest retained offset. Landed records can hold copies of
the same position (topic, partition, offset); copies are identical, so jobs that count
records keep one per position, while upserts need no de-duplication at all (copies
write the same row with the same order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelake.functions.text import utf8_text
from devicelake.sources.tables import TOPIC_RECORD

POSITION = ["topic", "partition", "offset"]


def unique_positions(records: DataFrame) -> DataFrame:
    """One row per position (topic, partition, offset)."""
    return records.dropDuplicates(POSITION)


def scan_text(records: DataFrame) -> DataFrame:
    """Topic records as text: key and value decoded as UTF-8 (bad bytes become U+FFFD),
    one row per position; ``start`` is always the earliest retained offset."""
    return unique_positions(
        records.select(
            utf8_text(F.col("key")).alias("key"),
            utf8_text(F.col("value")).alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    )


def read_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream landed topic records from a folder of Parquet files.

    Stands in for the Kafka source where there is no broker; it has the same columns.
    The schema is declared, never inferred.
    """
    reader = spark.readStream.schema(TOPIC_RECORD).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream the landed records of table ``name``: one Parquet file or a folder of them."""
    # As a pattern, since a stream takes a plain path for a folder.
    return read_stream(spark, f"{tables_dir}/{{{name}.parquet}}", "*")


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to Kafka topics (needs the Kafka connector on the classpath).

    Lost offsets (records deleted by retention) do not fail the query.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*TOPIC_RECORD.fieldNames())


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish records (``key``, ``value``) to a Kafka topic (needs the Kafka connector).

    Call it from ``foreachBatch`` to publish a stream; delivery is at least once, so
    readers resolve repeated records by key and time as the ingest does.
    """
    (
        records.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
