"""Small helpers on tables of documents."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# What tells documents apart: ids may be missing or repeated.
DOCUMENT = ["doc_id", "text_key"]


def text_key(text: Column) -> Column:
    """Hash of a text, to be used together with the document's id."""
    return F.xxhash64(text.cast("string"))


def attach(rows: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of ``found``, which has at most one row for each key; null
    keys match each other."""
    named = found.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in found.columns if c not in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return rows.join(named, same, "left").drop(*[f"_key_{k}" for k in keys])


def computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with added columns that are evaluated once for each row. A plain projection may be
    merged into later expressions and filters, which would evaluate it again for every use."""
    return rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def ranked(rows: DataFrame, order: Sequence[Column], folder: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 in ``order`` over the whole table.

    The rows are dealt by ranges of the order and written to ``folder`` with the number of their
    range; a row's rank is its place in the range plus the rows of all ranges before it.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    kept = spark.read.parquet(folder)
    sizes = kept.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return kept.withColumn("_place", place).join(before, "_range") \
        .withColumn("rank", F.col("_before") + F.col("_place")).select(*rows.columns, "rank")
