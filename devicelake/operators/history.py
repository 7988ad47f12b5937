"""The stored table in the past: what it held at an instant, what each batch changed, how long records waited.

The commit log tells which offsets a batch read. Joined with the landed records, it gives back
any earlier state, as the stored rows only depend on which records were applied, not on when.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelake.operators.offsets import PARTITION_KEY, in_ranges, merged_ranges
from devicelake.operators.upsert import MULTI_TOPIC_ORDER, latest_per_key
from devicelake.sources.tables import STORED_COLUMNS
from devicelake.sources.topic import POSITION

CELLS = STORED_COLUMNS[1:]


def applied_by(records: DataFrame, commits: DataFrame, group_id: str, instant: datetime) -> DataFrame:
    """The records that ``group_id`` had committed at ``instant``, each as often as it is in ``records``."""
    counted = commits.filter((F.col("group_id") == group_id) & (F.col("committed_at") <= F.lit(instant)))
    return in_ranges(records, counted.select(*PARTITION_KEY, "start_offset", "end_offset").distinct(), "left_semi")


def latency_per_batch(records: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per group and batch: its records (each position once), the spread of their
    timestamps, the last commit time, and how long its oldest record had waited then.

    A record that several batches read counts in each. A batch without records has 0 of them and
    no timestamps.
    """
    batch = ["group_id", "batch_id"]
    positions = records.select(*POSITION, "timestamp").dropDuplicates(POSITION)
    read = in_ranges(positions, merged_ranges(commits, [*batch, *PARTITION_KEY])).groupBy(*batch).agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
    committed = commits.groupBy(*batch).agg(F.max("committed_at").alias("committed_at"))

    def seconds(a: str, b: str):
        return (F.unix_micros(F.col(b)) - F.unix_micros(F.col(a))) / 1_000_000

    return committed.join(read, batch, "left").select(
        *batch, F.coalesce("records", F.lit(0).cast("long")).alias("records"), "first_timestamp", "last_timestamp",
        seconds("first_timestamp", "last_timestamp").alias("spread_seconds"), "committed_at",
        seconds("first_timestamp", "committed_at").alias("max_latency_seconds"),
    )


def changes_per_batch(base: DataFrame, writes: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """``batch_id, rowkey, change`` and the row's cells after the batch, for every row that a batch of
    ``group_id`` inserted or changed.

    A key's row after a batch is the last in record order of all its writes up to that batch, so
    offsets that are read again change nothing. Only the best write of a key and batch is ordered.
    """
    own = commits.filter(F.col("group_id") == group_id).select("batch_id", *PARTITION_KEY, "start_offset", "end_offset").distinct()
    best = latest_per_key(in_ranges(writes, own), ["rowkey", "batch_id"], MULTI_TOPIC_ORDER)
    written = F.struct(F.lit(1).alias("_new"), *MULTI_TOPIC_ORDER, F.struct(*CELLS).alias("cells")).alias("row")
    best = best.select("rowkey", "batch_id", written)
    before = base.join(best.select("rowkey").distinct(), "rowkey", "left_semi")
    types = {f.name: f.dataType for f in writes.schema}
    stored = F.struct(F.lit(0).alias("_new"), *[F.lit(None).cast(types[c]).alias(c) for c in MULTI_TOPIC_ORDER], F.struct(*CELLS).alias("cells")).alias("row")
    rows = best.unionByName(before.select("rowkey", F.lit(None).cast("long").alias("batch_id"), stored))

    history = Window.partitionBy("rowkey").orderBy(F.col("batch_id").asc_nulls_first())
    now = F.max("row").over(history.rowsBetween(Window.unboundedPreceding, 0))["cells"]
    rows = rows.withColumn("now", now).withColumn("was", F.lag("now").over(history)).filter("batch_id is not null and not (now <=> was)")
    return rows.select("batch_id", "rowkey", F.when(F.col("was").isNull(), "insert").otherwise("update").alias("change"), "now.*")
