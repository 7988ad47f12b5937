"""Exact nearest-rank quantiles per group without sorting a whole group in one task.

A group (for example one day of records) can be far larger than a task, so the k-th
smallest value is found by narrowing: each round counts the group's values in equal
bins of the current interval (a partial aggregate), keeps the bin that holds rank k,
and repeats until that bin holds few rows or a single distinct value; the remaining
rows are then ranked directly. Only the per-target intervals (groups x quantiles rows)
come back to Spark's driver each round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelake.operators.joins import join_bounded


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[float],
    bins: int = 1024,
    final_rows: int = 200_000,
    broadcast_limit: int = 100_000,
) -> DataFrame:
    """Nearest-rank quantiles ``d_k`` with ``k = ceil(q * n)`` per group.

    Returns one row per group with ``n`` and one column ``q<i>`` per quantile (in the
    order given), plus ``max``. ``value`` must be a non-null numeric column.
    """
    # Several passes read the values; materialise the narrow projection once.
    data = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).checkpoint()
    stats = data.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    targets = None
    for i, q in enumerate(quantiles):
        t = stats.select(
            "_g", F.lit(i).alias("_q"),
            F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("_n"))).cast("long").alias("_k"),
            "_lo", "_hi", F.col("_n").alias("_count"),
        )
        targets = t if targets is None else targets.unionByName(t)
    targets = targets.checkpoint()

    while True:
        open_t = targets.filter((F.col("_count") > final_rows) & (F.col("_hi") > F.col("_lo")))
        if open_t.limit(1).count() == 0:
            break
        width = (F.col("_hi") - F.col("_lo")) / bins
        j = join_bounded(data, open_t.select("_g", "_q", "_k", "_lo", "_hi"), ["_g"], broadcast_limit)
        j = j.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        b = F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1)).cast("int")
        hist = j.groupBy("_g", "_q", "_k", "_lo", "_hi", b.alias("_b")).agg(
            F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
        )
        w = Window.partitionBy("_g", "_q").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        # The bin holding rank k: the first whose cumulative count reaches k.
        chosen = hist.filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        narrowed = chosen.select(
            "_g", "_q", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"),
            F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"), F.col("_c").alias("_count"),
        )
        done = targets.join(open_t.select("_g", "_q"), ["_g", "_q"], "left_anti")
        targets = done.unionByName(narrowed).checkpoint()

    # A target whose interval holds one distinct value is answered by it; the others
    # hold at most final_rows rows and are ranked directly.
    single = targets.filter(F.col("_hi") == F.col("_lo")).select("_g", "_q", F.col("_lo").alias("_v"))
    ranked = targets.filter(F.col("_hi") > F.col("_lo"))
    j = join_bounded(data, ranked.select("_g", "_q", "_k", "_lo", "_hi"), ["_g"], broadcast_limit)
    j = j.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    w = Window.partitionBy("_g", "_q").orderBy("_v")
    picked = j.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == F.col("_k")).select(
        "_g", "_q", "_v"
    ).unionByName(single)
    wide = picked.groupBy("_g").pivot("_q", list(range(len(quantiles)))).agg(F.first("_v"))
    out = stats.join(wide, ["_g"]).select(
        F.col("_g").alias(group), F.col("_n").alias("n"),
        *[F.col(str(i)).alias(f"q{i}") for i in range(len(quantiles))],
        F.col("_hi").alias("max"),
    )
    return out


def nearest_rank(q: float, n: int) -> int:
    """The rank ``ceil(q * n)`` (at least 1) used by :func:`exact_quantiles`."""
    return max(1, math.ceil(q * n))
