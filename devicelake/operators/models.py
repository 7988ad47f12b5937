"""Models over the stored readings: k-means regions, daily-profile clusters, next-hour
forecasts and an anomaly scorer for new readings.

Features are per-device aggregates computed with partial aggregation, so a model sees
one row per device however many readings a device sends; fitting uses Spark ML's
distributed k-means.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicelake.functions.text import integer_value
from devicelake.operators.joins import join_bounded
from devicelake.operators.store_reports import with_readings

# Coordinates are 64-bit integers; they are scaled into doubles near unit size.
COORDINATE_SCALE = 1e18


def usual_positions(rows: DataFrame) -> DataFrame:
    """Each device's most frequent exact position (ties: the greatest position)."""
    lat = integer_value(F.col("latitude"), 64)
    lon = integer_value(F.col("longitude"), 64)
    p = rows.select("deviceId", lat.alias("latitude"), lon.alias("longitude")).filter(
        F.col("deviceId").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    counts = p.groupBy("deviceId", "latitude", "longitude").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("deviceId").agg(
        F.max_by(F.struct("latitude", "longitude"), F.struct("_n", "latitude", "longitude")).alias("_p")
    )
    return best.select("deviceId", "_p.latitude", "_p.longitude")


def kmeans_device_locations(rows: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """Cluster devices by usual position into ``k`` regions with k-means.

    Returns ``deviceId, latitude, longitude, cluster, center_latitude, center_longitude``.
    """
    pos = usual_positions(rows)
    feats = pos.select(
        "*",
        (F.col("latitude") / COORDINATE_SCALE).alias("_x"),
        (F.col("longitude") / COORDINATE_SCALE).alias("_y"),
    )
    n = feats.count()
    if n == 0:
        return pos.select("deviceId", "latitude", "longitude", F.lit(0).alias("cluster"),
                          F.lit(0.0).alias("center_latitude"), F.lit(0.0).alias("center_longitude"))
    vec = VectorAssembler(inputCols=["_x", "_y"], outputCol="features").transform(feats)
    model = KMeans(k=min(k, n), seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    centers = [(i, float(c[0]) * COORDINATE_SCALE, float(c[1]) * COORDINATE_SCALE)
               for i, c in enumerate(model.clusterCenters())]
    center_df = rows.sparkSession.createDataFrame(centers, "cluster int, center_latitude double, "
                                                           "center_longitude double")
    out = model.transform(vec).select("deviceId", "latitude", "longitude", F.col("cluster").cast("int"))
    return out.join(F.broadcast(center_df), ["cluster"]).select(
        "deviceId", "latitude", "longitude", "cluster", "center_latitude", "center_longitude"
    )


def daily_profiles(rows: DataFrame) -> DataFrame:
    """Each device's mean temperature per UTC hour of day as 24 columns ``h0``..``h23``;
    hours without readings take the device's overall mean."""
    r = with_readings(rows).filter(
        F.col("second").isNotNull() & F.col("temp").isNotNull() & F.col("deviceId").isNotNull()
    )
    hod = (F.pmod(F.col("second"), F.lit(86400)) / 3600).cast("int")
    hourly = r.groupBy("deviceId", hod.alias("_h")).agg(F.sum("temp").alias("_s"), F.count(F.lit(1)).alias("_c"))
    wide = hourly.groupBy("deviceId").pivot("_h", list(range(24))).agg(
        (F.sum("_s") / F.sum("_c")).alias("m")
    )
    overall = hourly.groupBy("deviceId").agg((F.sum("_s") / F.sum("_c")).alias("_mean"))
    wide = wide.join(overall, ["deviceId"])
    return wide.select(
        "deviceId", *[F.coalesce(F.col(str(h)), F.col("_mean")).cast("double").alias(f"h{h}") for h in range(24)]
    )


def device_behavior_clusters(rows: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Cluster devices by their 24-hour temperature profile (standardised) with k-means.

    Returns ``deviceId, cluster, profile`` (the 24 hourly means).
    """
    prof = daily_profiles(rows)
    cols = [f"h{h}" for h in range(24)]
    n = prof.count()
    vec = VectorAssembler(inputCols=cols, outputCol="_raw").transform(prof)
    if n == 0:
        return prof.select("deviceId", F.lit(0).alias("cluster"), F.array(*cols).alias("profile"))
    vec = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=False).fit(vec).transform(vec)
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select(
        "deviceId", F.col("cluster").cast("int"), vector_to_array("_raw").alias("profile")
    )


def forecast_next_hour(rows: DataFrame, history_hours: int = 24) -> DataFrame:
    """Forecast each device's mean temperature for the hour after its last reported hour.

    Fits a least-squares line to the device's last ``history_hours`` hourly means
    (hours are measured from the last one); with a single hour the forecast is that
    hour's mean. Returns ``deviceId, last_hour, forecast_hour, hours_used,
    forecast_temperature``.
    """
    r = with_readings(rows).filter(
        F.col("second").isNotNull() & F.col("temp").isNotNull() & F.col("deviceId").isNotNull()
    )
    hour = F.floor(F.col("second") / 3600)
    hourly = r.groupBy("deviceId", hour.alias("_hour")).agg(F.avg("temp").alias("_y"))
    w = Window.partitionBy("deviceId").orderBy(F.col("_hour").desc())
    recent = hourly.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= history_hours)
    last = recent.groupBy("deviceId").agg(F.max("_hour").alias("_last"))
    pts = recent.join(last, ["deviceId"]).withColumn("_x", (F.col("_hour") - F.col("_last")).cast("double"))
    fit = pts.groupBy("deviceId", "_last").agg(
        F.count(F.lit(1)).alias("hours_used"),
        F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"),
        F.covar_pop("_x", "_y").alias("_cov"), F.var_pop("_x").alias("_var"),
    )
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var")).otherwise(F.lit(0.0))
    forecast = F.col("_my") + slope * (F.lit(1.0) - F.col("_mx"))
    return fit.select(
        "deviceId",
        F.timestamp_seconds(F.col("_last") * 3600).alias("last_hour"),
        F.timestamp_seconds((F.col("_last") + 1) * 3600).alias("forecast_hour"),
        "hours_used",
        forecast.cast("double").alias("forecast_temperature"),
    )


def temperature_profile_model(rows: DataFrame, min_readings: int = 10) -> DataFrame:
    """Each device's normal temperature: mean and population deviation per UTC hour of
    day, falling back to the device's overall figures for hours with few readings.

    Returns ``deviceId, hour_of_day, expected, deviation`` (24 rows per device).
    """
    r = with_readings(rows).filter(
        F.col("second").isNotNull() & F.col("temp").isNotNull() & F.col("deviceId").isNotNull()
    )
    hod = (F.pmod(F.col("second"), F.lit(86400)) / 3600).cast("int")
    by_hour = r.groupBy("deviceId", hod.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("temp").alias("_m"), F.stddev_pop("temp").alias("_sd")
    )
    overall = r.groupBy("deviceId").agg(F.avg("temp").alias("_om"), F.stddev_pop("temp").alias("_osd"))
    hours = overall.select("deviceId", "_om", "_osd", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    m = hours.join(by_hour, ["deviceId", "hour_of_day"], "left")
    enough = F.coalesce(F.col("_n"), F.lit(0)) >= min_readings
    return m.select(
        "deviceId", "hour_of_day",
        F.when(enough, F.col("_m")).otherwise(F.col("_om")).alias("expected"),
        F.when(enough, F.col("_sd")).otherwise(F.col("_osd")).alias("deviation"),
    )


def score_readings(readings: DataFrame, model: DataFrame, z: float = 3.0,
                   broadcast_limit: int = 2_000_000) -> DataFrame:
    """Score readings (``deviceId, time, temperature`` plus any columns) against a
    :func:`temperature_profile_model`: ``expected``, ``zscore`` and ``anomalous``.

    Devices missing from the model get null scores. Works on streams too (a
    stream-static join).
    """
    hod = (F.pmod(F.col("time"), F.lit(86400)) / 3600).cast("int")
    r = readings.withColumn("hour_of_day", hod)
    if readings.isStreaming:
        j = r.join(model, ["deviceId", "hour_of_day"], "left")
    else:
        j = join_bounded(r, model, ["deviceId", "hour_of_day"], broadcast_limit, "left")
    zs = F.when(F.col("deviation") > 0, (F.col("temperature") - F.col("expected")) / F.col("deviation"))
    return j.withColumn("zscore", zs).withColumn(
        "anomalous", F.coalesce(F.abs(F.col("zscore")) > z, F.lit(False))
    ).drop("deviation")
