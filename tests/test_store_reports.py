"""Stored-table reports against their SQL statements run by DuckDB on the same tables."""

import math
import tempfile

import duckdb
import pytest
from devicelake.plans import jobs


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_rollup_law(spark, sf01):
    rows = jobs.temperature_rollup(spark, sf01).collect()
    total = [r["data_points"] for r in rows if r["level"] == 2]
    assert total == [sum(r["data_points"] for r in rows if r["level"] == 1)]


def test_max_on_day_equals_daily(spark, sf01):
    day = "2026-01-08"
    a = {(r["deviceId"], r["max_temperature"]) for r in jobs.max_on_day_per_device(spark, sf01, day).collect()}
    b = {(r["deviceId"], r["max_temperature"]) for r in jobs.daily_max_per_device(spark, sf01).collect()
         if r["given_day"] == day}
    assert a == b


def test_aggregates_skip_raw_text_and_python(spark, sf01):
    for name in ["max_temp_per_device", "count_per_device", "daily_max_per_device", "device_summary"]:
        plan = getattr(jobs, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert "rawValue" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_sample_is_stable_and_stratified(spark, sf01):
    a = {r["rowkey"] for r in jobs.stratified_sample_per_device(spark, sf01).collect()}
    b = {r["rowkey"] for r in jobs.stratified_sample_per_device(spark, sf01).collect()}
    assert a == b
    rows = jobs._rows(spark, sf01)
    per = {r["deviceId"]: r["count"] for r in rows.groupBy("deviceId").count().collect()}
    kept = {}
    for r in jobs.stratified_sample_per_device(spark, sf01, fraction=0.2).collect():
        kept[r["deviceId"]] = kept.get(r["deviceId"], 0) + 1
    for dev, n in per.items():
        k = kept.get(dev, 0)
        assert abs(k - n * 0.2) <= 4 * math.sqrt(n * 0.2 * 0.8) + 1


def test_approx_quantiles_ranks(spark, odd):
    import brute
    import pyarrow.parquet as pq
    vals = {}
    for r in pq.read_table(f"{odd}/iot_rows.parquet").to_pylist():
        t = brute.cell_int(r["temperature"])
        if t is not None:
            vals.setdefault(r["deviceId"], []).append(t)
    for r in jobs.approx_temperature_quantiles(spark, odd).collect():
        v = sorted(vals[r["deviceId"]])
        n = len(v)
        assert r["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - max(1, math.ceil(q * n))) for k in ranks) <= max(1, 0.01 * n)


def test_purge_keeps_recent_days(spark, sf01):
    import brute
    import pyarrow.parquet as pq
    rows = pq.read_table(f"{sf01}/iot_rows.parquet").to_pylist()
    secs = [s for s in (brute.counted_second(r["rowkey"]) for r in rows) if s is not None]
    cutoff = (max(secs) // 86400 - 14) * 86400
    exp = {r["rowkey"] for r in rows if (brute.counted_second(r["rowkey"]) or -2**63) >= cutoff
           and brute.counted_second(r["rowkey"]) is not None}
    assert {r["rowkey"] for r in jobs.purge_old_days(spark, sf01).collect()} == exp
