"""Compaction laws, the mapped sink and the anomaly scorer."""

import collections
import json
import math

import pyarrow.parquet as pq

import brute
from devicelake.plans import jobs
from devicelake.sources.tables import STORED_COLUMNS


def _rows(df):
    return {r["rowkey"]: r.asDict() for r in df.collect()}


def test_mapped_sink(spark, sf001):
    out = jobs.mapped_sink_write(spark, sf001)
    catalogs = pq.read_table(f"{sf001}/column_mappings.parquet").to_pylist()
    from devicelake.operators.catalog import catalog_problems
    valid = [c for c in catalogs if not catalog_problems(c["catalog"]) and json.loads(c["catalog"])["rowkey"] == "deviceId"]
    best = max(valid, key=lambda c: (c["created_at"], c["mapping_id"]))
    cols = json.loads(best["catalog"])["columns"]
    expected = ["rowkey"] + [f"{v['cf']}:{v['col']}" for v in cols.values() if v["cf"] != "rowkey"]
    assert out.columns == expected
    state = {r["deviceId"] for r in jobs.stream_ingest_device_state(spark, sf001).collect()}
    assert {r["rowkey"] for r in out.collect()} == state


def test_anomaly_scores(spark, sf001):
    hist = collections.defaultdict(list)
    by_dev = collections.defaultdict(list)
    for r in pq.read_table(f"{sf001}/iot_rows.parquet").to_pylist():
        s, t = brute.counted_second(r["rowkey"]), brute.cell_int(r["temperature"])
        if s is None or t is None or r["deviceId"] is None:
            continue
        hist[(r["deviceId"], (s % 86400) // 3600)].append(t)
        by_dev[r["deviceId"]].append(t)

    def stats(v):
        m = sum(v) / len(v)
        return m, math.sqrt(sum((x - m) ** 2 for x in v) / len(v))

    for r in jobs.temperature_anomaly_model(spark, sf001).collect():
        if r["deviceId"] not in by_dev:
            assert r["zscore"] is None
            continue
        v = hist.get((r["deviceId"], r["hour_of_day"]), [])
        m, sd = stats(v) if len(v) >= 10 else stats(by_dev[r["deviceId"]])
        assert math.isclose(r["expected"], m, rel_tol=1e-9, abs_tol=1e-9)
        if sd > 0:
            assert math.isclose(r["zscore"], (r["temperature"] - m) / sd, rel_tol=1e-6, abs_tol=1e-9)
            assert r["anomalous"] == (abs((r["temperature"] - m) / sd) > 3)
