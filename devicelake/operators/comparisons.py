"""Devices compared with their neighbours and with their own past.

Positions, hours and weeks are aggregated before anything is compared, and no pair of devices is
ever formed: what all others at a place report is the sum over the place less the device's own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.functions.text import MAX_TEXT_SECOND, MIN_TEXT_SECOND, integer_value
from devicelake.operators.store_reports import with_readings

HOUR, DAY = 3600, 86_400


def colocated_disagreement(rows: DataFrame) -> DataFrame:
    """Per device, how far its hourly mean temperatures lie from the mean of the other devices at the
    same position: ``comparisons``, ``mean_difference`` and ``max_difference``. Devices that never met
    another give no row."""
    r = with_readings(rows).select(
        "deviceId", "temp", integer_value(F.col("latitude"), 64).alias("_lat"), integer_value(F.col("longitude"), 64).alias("_lon"),
        F.floor(F.col("second") / HOUR).alias("_hour")).dropna()
    place = ["_lat", "_lon", "_hour"]
    means = r.groupBy(*place, "deviceId").agg(F.avg("temp").alias("_mean"))
    sums = means.groupBy(*place).agg(F.count(F.lit(1)).alias("_n"), F.sum("_mean").alias("_sum")).filter("_n > 1")
    others = (F.col("_sum") - F.col("_mean")) / (F.col("_n") - 1)
    return means.join(sums, place).withColumn("_d", F.abs(F.col("_mean") - others)).groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("comparisons"), F.avg("_d").alias("mean_difference"), F.max("_d").alias("max_difference"))


def weekly_profile_drift(rows: DataFrame) -> DataFrame:
    """Per device and week (from Monday, UTC) that follows a week with readings: the hours of day that
    both weeks have, and the mean change of their mean temperatures, null without a common hour."""
    r = with_readings(rows).filter("deviceId is not null and temp is not null").filter(F.col("second").between(MIN_TEXT_SECOND, MAX_TEXT_SECOND))
    # 1970-01-01 was a Thursday, so Monday-based weeks start three days earlier.
    day = F.floor(F.col("second") / DAY)
    r = r.select("deviceId", "temp", F.floor((day + 3) / 7).alias("week"), F.floor(F.pmod("second", F.lit(DAY)) / HOUR).alias("hour"))
    hours = F.array(*[F.avg(F.when(F.col("hour") == h, F.col("temp"))) for h in range(24)])
    profiles = r.groupBy("deviceId", "week").agg(hours.alias("now"))
    before = profiles.select("deviceId", (F.col("week") + 1).alias("week"), F.col("now").alias("before"))
    changes = F.filter(F.zip_with("now", "before", lambda a, b: F.abs(a - b)), lambda x: x.isNotNull())
    both = profiles.join(before, ["deviceId", "week"]).withColumn("changes", changes)
    total = F.aggregate("changes", F.lit(0.0), lambda a, x: a + x)
    return both.select("deviceId", F.date_from_unix_date((F.col("week") * 7 - 3).cast("int")).alias("week_start"),
                       F.size("changes").alias("hours_compared"), F.when(F.size("changes") > 0, total / F.size("changes")).alias("drift"))
