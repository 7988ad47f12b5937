"""Reports over the stored table (one row per device and second, every cell text).

Every report is a grouped aggregate with a partial (map-side) aggregation, so a device
that sends a third of all readings costs one partial row per task before the shuffle.
Cells are read with the conventions of :mod:`devicelake.functions.text`: temperature
is the text read as a 32-bit integer (spaces ignored), and a row's second is the
integer after the last ``_`` of its key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelake.functions.text import (
    SECONDS_PER_DAY,
    cell_int,
    counted_second,
    rowkey_second,
    utc_day,
    utc_hour,
    utc_text,
)
from devicelake.operators.joins import join_bounded


def with_readings(rows: DataFrame) -> DataFrame:
    """Stored rows plus typed ``temp`` (INT) and ``second`` (BIGINT, null when not counted)."""
    return rows.select(
        "*",
        cell_int(F.col("temperature")).alias("temp"),
        counted_second(F.col("rowkey")).alias("second"),
    )


def max_temperature_per_device(rows: DataFrame) -> DataFrame:
    """Highest stored temperature per device (exact deviceId text, null is a group)."""
    return rows.groupBy("deviceId").agg(F.max(cell_int(F.col("temperature"))).alias("max_temperature"))


def count_per_device(rows: DataFrame) -> DataFrame:
    """Stored data points per device: distinct seconds with a reading after overwrites."""
    return rows.groupBy("deviceId").agg(F.count(F.lit(1)).alias("data_points"))


def daily_max_per_device(rows: DataFrame) -> DataFrame:
    """Highest temperature per device and day, the day being the first ten characters of
    the stored time text."""
    return rows.groupBy("deviceId", F.substring("time", 1, 10).alias("given_day")).agg(
        F.max(cell_int(F.col("temperature"))).alias("max_temperature")
    )


def report_per_device_and_day(rows: DataFrame) -> DataFrame:
    """Data points and highest temperature per device and day of the stored time text."""
    return rows.groupBy("deviceId", F.substring("time", 1, 10).alias("given_day")).agg(
        F.count(F.lit(1)).alias("data_points"), F.max(cell_int(F.col("temperature"))).alias("max_temperature")
    )


def max_on_day_per_device(rows: DataFrame, day: str) -> DataFrame:
    """Highest temperature per device on one day (time text starting with ``day``).

    On a day-partitioned store, pass the store: the ``day`` partition column is
    filtered too, so only that partition is read.
    """
    kept = rows
    if "day" in rows.columns:
        kept = kept.filter(F.col("day") == day)
    kept = kept.filter(F.col("time").startswith(day))
    return kept.groupBy("deviceId").agg(F.max(cell_int(F.col("temperature"))).alias("max_temperature"))


def device_summary(rows: DataFrame) -> DataFrame:
    """One row per device: data points, temperature range and mean, first and last second."""
    r = with_readings(rows).filter(F.col("second").isNotNull())
    return r.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("data_points"),
        F.min("temp").alias("min_temperature"),
        F.max("temp").alias("max_temperature"),
        F.avg("temp").cast("double").alias("avg_temperature"),
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
    )


def hourly_temperature_stats(rows: DataFrame) -> DataFrame:
    """Readings and min, max, mean temperature per device and UTC hour."""
    r = with_readings(rows).filter(F.col("second").isNotNull())
    return r.groupBy("deviceId", utc_hour(F.col("second")).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp").alias("min_temperature"),
        F.max("temp").alias("max_temperature"),
        F.avg("temp").cast("double").alias("avg_temperature"),
    )


def temperature_rollup(rows: DataFrame) -> DataFrame:
    """Data points and maximum per device and day (level 0), per device (level 1) and
    overall (level 2).

    Levels 1 and 2 are aggregated from level 0 rather than from the rows, so the rows
    are scanned and shuffled once; the upper levels work on the small level-0 result.
    """
    r = with_readings(rows).filter(F.col("second").isNotNull())
    l0 = r.groupBy("deviceId", utc_day(F.col("second")).alias("day")).agg(
        F.count(F.lit(1)).alias("data_points"), F.max("temp").alias("max_temperature")
    )
    l1 = l0.groupBy("deviceId").agg(
        F.sum("data_points").alias("data_points"), F.max("max_temperature").alias("max_temperature")
    )
    l2 = l1.agg(F.sum("data_points").alias("data_points"), F.max("max_temperature").alias("max_temperature"))
    cols = ["level", "deviceId", "day", "data_points", "max_temperature"]
    return (
        l0.select(F.lit(0).alias("level"), "*").select(*cols)
        .unionByName(l1.select(F.lit(1).alias("level"), "deviceId", F.lit(None).cast("date").alias("day"),
                               "data_points", "max_temperature"))
        .unionByName(l2.select(F.lit(2).alias("level"), F.lit(None).cast("string").alias("deviceId"),
                               F.lit(None).cast("date").alias("day"), "data_points", "max_temperature"))
    )


def readings_per_day(rows: DataFrame) -> DataFrame:
    """Stored rows and distinct devices per UTC day."""
    r = with_readings(rows).filter(F.col("second").isNotNull())
    return r.groupBy(utc_day(F.col("second")).alias("day")).agg(
        F.count(F.lit(1)).alias("data_points"), F.count_distinct("deviceId").alias("devices")
    )


def devices_silent_on_day(rows: DataFrame, day: str) -> DataFrame:
    """Known devices with no row on ``day`` (UTC), with the last second heard before it."""
    start = (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
    end = start + SECONDS_PER_DAY
    r = with_readings(rows).filter(F.col("second").isNotNull() & F.col("deviceId").isNotNull())
    per_device = r.groupBy("deviceId").agg(
        F.max(F.when((F.col("second") >= start) & (F.col("second") < end), 1)).alias("_on_day"),
        F.max(F.when(F.col("second") < start, F.col("second"))).alias("last_before"),
    )
    return per_device.filter(F.col("_on_day").isNull()).select("deviceId", "last_before")


def _daily_max(rows: DataFrame) -> DataFrame:
    r = with_readings(rows).filter(
        F.col("second").isNotNull() & F.col("temp").isNotNull() & F.col("deviceId").isNotNull()
    )
    return r.groupBy("deviceId", utc_day(F.col("second")).alias("day")).agg(
        F.max("temp").alias("max_temperature")
    )


def top_hot_days_per_device(rows: DataFrame, top: int = 3) -> DataFrame:
    """Each device's ``top`` hottest UTC days by maximum temperature; ties share a rank.

    The window runs over the per-day maxima (days per device), not over the readings.
    """
    daily = _daily_max(rows)
    w = Window.partitionBy("deviceId").orderBy(F.col("max_temperature").desc())
    return daily.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top).select(
        "deviceId", "day", "max_temperature", F.col("rank").cast("int").alias("rank")
    )


def temperature_histogram(rows: DataFrame, width: int = 10) -> DataFrame:
    """Readings per device and ``width``-degree bucket (bucket = largest multiple not above)."""
    t = cell_int(F.col("temperature"))
    r = rows.select("deviceId", t.alias("temp")).filter(F.col("temp").isNotNull())
    bucket = (F.floor(F.col("temp") / width) * width).cast("int")
    return r.groupBy("deviceId", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("readings"))


def exact_median_per_device(rows: DataFrame) -> DataFrame:
    """Exact median temperature per device (mean of the two middle values for even counts).

    ``median`` keeps a count per distinct value, and temperatures have few distinct
    values, so its partial aggregates stay small however many readings a device has.
    """
    r = rows.select("deviceId", cell_int(F.col("temperature")).alias("temp")).filter(F.col("temp").isNotNull())
    return r.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings"), F.median("temp").cast("double").alias("median_temperature")
    )


def approx_temperature_quantiles(rows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90, p99 temperature per device (rank error at most n/accuracy)."""
    r = rows.select("deviceId", cell_int(F.col("temperature")).alias("temp")).filter(F.col("temp").isNotNull())
    q = F.percentile_approx("temp", [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("deviceId").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "deviceId", "readings",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def signal_coverage_per_device_day(rows: DataFrame) -> DataFrame:
    """Share of each UTC day's seconds for which a device has a stored reading."""
    r = with_readings(rows).filter(F.col("second").isNotNull() & F.col("deviceId").isNotNull())
    return r.groupBy("deviceId", utc_day(F.col("second")).alias("day")).agg(
        F.count_distinct("second").alias("seconds_covered")
    ).withColumn("coverage", F.col("seconds_covered") / F.lit(float(SECONDS_PER_DAY)))


def zscore_anomalies(rows: DataFrame, z: float = 3.0, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Readings more than ``z`` population standard deviations from their device's mean.

    Per-device statistics come from a partial aggregation; they are joined back to the
    readings, broadcast when the device count is within ``broadcast_limit``.
    """
    r = with_readings(rows).filter(
        F.col("second").isNotNull() & F.col("temp").isNotNull() & F.col("deviceId").isNotNull()
    )
    stats = r.groupBy("deviceId").agg(F.avg("temp").alias("_mean"), F.stddev_pop("temp").alias("_sd"))
    stats = stats.filter(F.col("_sd") > 0)
    j = join_bounded(r.select("deviceId", "second", "temp"), stats, ["deviceId"], broadcast_limit)
    score = (F.col("temp") - F.col("_mean")) / F.col("_sd")
    return j.filter(F.abs(F.col("temp") - F.col("_mean")) > z * F.col("_sd")).select(
        "deviceId", "second", F.col("temp").alias("temperature"), score.alias("zscore")
    )


def stratified_sample(rows: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each stored row independently with probability ``fraction``.

    The draw is a hash of the row key and the seed, so every device (stratum) is
    sampled at the same rate, the sample does not depend on partitioning, and a fixed
    seed gives the same rows on every run.
    """
    u = (F.xxhash64(F.col("rowkey"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return rows.filter(u < fraction)


def store_day_health(rows: DataFrame) -> DataFrame:
    """Per day partition of the store (first ten characters of the time text): stored
    rows, distinct device ids, and rows whose time text is not the UTC text of their
    key's second (written on a host in another zone, or damaged)."""
    sec = rowkey_second(F.col("rowkey"))
    time_ok = F.coalesce(F.col("time") == utc_text(sec), F.lit(False))
    return rows.groupBy(F.substring("time", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("data_points"),
        F.count_distinct("deviceId").alias("devices"),
        F.count(F.when(~time_ok, 1)).alias("mismatched_time"),
    )


def purge_cutoff(rows: DataFrame, keep_days: int) -> int | None:
    """Epoch second of the retention cutoff: the UTC start of the newest reading's day
    minus ``keep_days`` days (None for an empty table). One aggregate row is fetched."""
    newest = with_readings(rows).agg(F.max("second").alias("newest")).first()["newest"]
    if newest is None:
        return None
    return (newest // SECONDS_PER_DAY - keep_days) * SECONDS_PER_DAY


def purge_old_rows(rows: DataFrame, keep_days: int) -> DataFrame:
    """Stored rows at or after the retention cutoff; rows with no counted second go."""
    cutoff = purge_cutoff(rows, keep_days)
    sec = counted_second(F.col("rowkey"))
    if cutoff is None:
        return rows.filter(F.lit(False))
    return rows.filter(sec.isNotNull() & (sec >= cutoff))


# SQL over a table or view named iot_rows stating the same results (DuckDB dialect).
# ``r`` adds the typed temperature and the counted second as defined above.
STORED_READINGS_SQL = """WITH r AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(temperature), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(temperature) AS INTEGER) END AS temp,
    CASE WHEN regexp_full_match(regexp_extract(rowkey, '_([^_]*)$', 1), '[+-]?[0-9]+')
         THEN NULLIF(TRY_CAST(regexp_extract(rowkey, '_([^_]*)$', 1) AS BIGINT), 0) END AS second
  FROM iot_rows
), rd AS (
  SELECT *, DATE '1970-01-01' + CAST(floor(second / 86400) AS INTEGER) AS day FROM r
)
"""

MAX_TEMPERATURE_PER_DEVICE_SQL = STORED_READINGS_SQL + """
SELECT deviceId, max(temp) AS max_temperature FROM r GROUP BY deviceId"""

COUNT_PER_DEVICE_SQL = """
SELECT deviceId, count(*) AS data_points FROM iot_rows GROUP BY deviceId"""

DAILY_MAX_PER_DEVICE_SQL = STORED_READINGS_SQL + """
SELECT deviceId, substr(time, 1, 10) AS given_day, max(temp) AS max_temperature
FROM r GROUP BY deviceId, substr(time, 1, 10)"""

MAX_ON_DAY_PER_DEVICE_SQL = STORED_READINGS_SQL + """
SELECT deviceId, max(temp) AS max_temperature FROM r
WHERE starts_with(time, '2026-01-08') GROUP BY deviceId"""

DEVICE_SUMMARY_SQL = STORED_READINGS_SQL + """
SELECT deviceId, count(*) AS data_points, min(temp) AS min_temperature, max(temp) AS max_temperature,
       avg(temp) AS avg_temperature, min(second) AS first_second, max(second) AS last_second
FROM r WHERE second IS NOT NULL GROUP BY deviceId"""

HOURLY_TEMPERATURE_STATS_SQL = STORED_READINGS_SQL + """
SELECT deviceId, make_timestamp(CAST(floor(second / 3600) * 3600 AS BIGINT) * 1000000) AS hour,
       count(*) AS readings, min(temp) AS min_temperature, max(temp) AS max_temperature,
       avg(temp) AS avg_temperature
FROM r WHERE second IS NOT NULL GROUP BY 1, 2"""

TEMPERATURE_ROLLUP_SQL = STORED_READINGS_SQL + """
SELECT CAST(CASE grouping(deviceId, day) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       deviceId, day, count(*) AS data_points, max(temp) AS max_temperature
FROM rd WHERE second IS NOT NULL GROUP BY ROLLUP (deviceId, day)"""

READINGS_PER_DAY_SQL = STORED_READINGS_SQL + """
SELECT day, count(*) AS data_points, count(DISTINCT deviceId) AS devices
FROM rd WHERE second IS NOT NULL GROUP BY day"""

DEVICES_SILENT_ON_DAY_SQL = STORED_READINGS_SQL + """
SELECT deviceId, max(CASE WHEN second < 1767830400 THEN second END) AS last_before
FROM r WHERE second IS NOT NULL AND deviceId IS NOT NULL GROUP BY deviceId
HAVING count(CASE WHEN second >= 1767830400 AND second < 1767916800 THEN 1 END) = 0"""

TOP_HOT_DAYS_PER_DEVICE_SQL = STORED_READINGS_SQL + """, daily AS (
  SELECT deviceId, day, max(temp) AS max_temperature FROM rd
  WHERE second IS NOT NULL AND temp IS NOT NULL AND deviceId IS NOT NULL GROUP BY deviceId, day
)
SELECT * FROM (
  SELECT deviceId, day, max_temperature,
         CAST(rank() OVER (PARTITION BY deviceId ORDER BY max_temperature DESC) AS INTEGER) AS rank
  FROM daily) WHERE rank <= 3"""

TEMPERATURE_HISTOGRAM_SQL = STORED_READINGS_SQL + """
SELECT deviceId, CAST(floor(temp / 10.0) * 10 AS INTEGER) AS bucket, count(*) AS readings
FROM r WHERE temp IS NOT NULL GROUP BY 1, 2"""

EXACT_MEDIAN_PER_DEVICE_SQL = STORED_READINGS_SQL + """
SELECT deviceId, count(*) AS readings, CAST(median(temp) AS DOUBLE) AS median_temperature
FROM r WHERE temp IS NOT NULL GROUP BY deviceId"""

SIGNAL_COVERAGE_PER_DEVICE_DAY_SQL = STORED_READINGS_SQL + """
SELECT deviceId, day, count(DISTINCT second) AS seconds_covered, count(DISTINCT second) / 86400.0 AS coverage
FROM rd WHERE second IS NOT NULL AND deviceId IS NOT NULL GROUP BY deviceId, day"""

ZSCORE_ANOMALIES_SQL = STORED_READINGS_SQL + """, v AS (
  SELECT deviceId, second, temp FROM r
  WHERE second IS NOT NULL AND temp IS NOT NULL AND deviceId IS NOT NULL
), s AS (
  SELECT deviceId, avg(temp) AS mu, stddev_pop(temp) AS sd FROM v GROUP BY deviceId
)
SELECT v.deviceId, v.second, v.temp AS temperature, (v.temp - s.mu) / s.sd AS zscore
FROM v JOIN s USING (deviceId) WHERE s.sd > 0 AND abs(v.temp - s.mu) > 3 * s.sd"""

STORE_DAY_HEALTH_SQL = """WITH k AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_extract(rowkey, '_([^_]*)$', 1), '[+-]?[0-9]+')
                 THEN TRY_CAST(regexp_extract(rowkey, '_([^_]*)$', 1) AS BIGINT) END AS s
  FROM iot_rows
)
SELECT substr(time, 1, 10) AS day, count(*) AS data_points, count(DISTINCT deviceId) AS devices,
       count(*) FILTER (WHERE NOT coalesce(time = CASE WHEN s BETWEEN -62135596800 AND 253402300799
            THEN strftime(make_timestamp(s * 1000000), '%Y-%m-%dT%H:%M:%S.000') END, false)) AS mismatched_time
FROM k GROUP BY substr(time, 1, 10)"""

PURGE_OLD_DAYS_SQL = STORED_READINGS_SQL + """, cut AS (
  SELECT (CAST(floor(max(second) / 86400) AS BIGINT) - 14) * 86400 AS cutoff FROM r
)
SELECT rowkey, rawValue, deviceId, temperature, latitude, longitude, time
FROM r, cut WHERE second IS NOT NULL AND second >= cutoff"""
