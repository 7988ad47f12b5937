"""Remaining jobs against brute force, laws and stated error bounds."""

import collections
import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from devicelake.functions.codec import with_lenient
from devicelake.plans import jobs


UNPADDED = re.compile(r"^(0|-?[1-9][0-9]*)$")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    import conftest
    return f"{conftest.data_root()}/{request.param}"


def _records(folder):
    seen, out = set(), []
    for r in pq.read_table(f"{folder}/topic_records.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos not in seen:
            seen.add(pos)
            out.append(r)
    return out


def _micros(ts):
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _day(micros):
    return dt.date(1970, 1, 1) + dt.timedelta(days=micros // 86_400_000_000)


def test_rebuild_and_integrity(spark, folder):
    rows = pq.read_table(f"{folder}/iot_rows.parquet").to_pylist()
    exp, flags = {}, {}
    for r in rows:
        built = brute.stored_row(r["rawValue"]) if r["rawValue"] is not None else None
        out = dict(r)
        if built is not None:
            out.update({k: built[k] for k in ("deviceId", "temperature", "latitude", "longitude", "time")})
        exp[r["rowkey"]] = out
        tail = r["rowkey"].rsplit("_", 1)[1] if "_" in r["rowkey"] else None
        s = int(tail) if tail is not None and UNPADDED.match(tail) else None
        if s is not None and not -2**63 <= s < 2**63:
            s = None
        key_ok = s is not None and r["deviceId"] is not None and r["rowkey"] == f"{r['deviceId']}_{s}"
        time_ok = s is not None and r["time"] is not None and r["time"] == brute.utc_text(s)
        raw_ok = (s is not None and built is not None and
                  all(built[k] == r[k] for k in ("deviceId", "temperature", "latitude", "longitude"))
                  and brute.lenient(r["rawValue"])[5] == s)
        flags[r["rowkey"]] = (key_ok, time_ok, raw_ok, key_ok and time_ok and raw_ok)
    got = {r["rowkey"]: r.asDict() for r in jobs.rebuild_entity_from_raw(spark, folder).collect()}
    assert got == exp
    got_f = {r["rowkey"]: (r["key_ok"], r["time_ok"], r["raw_ok"], r["ok"])
             for r in jobs.iot_rows_integrity_check(spark, folder).collect()}
    assert got_f == flags


def test_rebuild_twice_changes_nothing(spark, sf001):
    once = jobs.rebuild_entity_from_raw(spark, sf001)
    m = with_lenient(once, "rawValue", "_m")
    again = {r["rowkey"]: r for r in m.select(
        "rowkey", F.when(F.col("_m.reason").isNull(), F.col("_m.deviceId")).otherwise(F.col("deviceId")).alias("d")
    ).collect()}
    assert all(again[r["rowkey"]]["d"] == r["deviceId"] for r in once.collect())


def test_publish_round_trip(spark, folder):
    msgs = jobs.publish_readings_to_topic(spark, folder).collect()
    rows = {r["rowkey"]: r for r in pq.read_table(f"{folder}/iot_rows.parquet").to_pylist()}
    assert all(m["topic"] == "telemetry.readings" for m in msgs)
    for m in msgs:
        d = brute.lenient(m["value"])
        assert d[0] is None and d[1] == m["key"]
        row = rows[f"{d[1]}_{d[5]}"]
        assert brute.cell_int(row["temperature"]) == d[2]
        for cell, v in ((row["latitude"], d[3]), (row["longitude"], d[4])):
            ok = cell is not None and brute.INT_TEXT.match(cell) and -2**63 <= int(cell) < 2**63
            assert (int(cell) if ok else None) == v
    expected = sum(1 for r in rows.values() if brute.counted_second(r["rowkey"]) is not None
                   and r["deviceId"] is not None and brute.cell_int(r["temperature"]) is not None)
    assert len(msgs) == expected


def test_topic_monitors(spark, folder):
    recs = _records(folder)
    rates, reject, days = collections.Counter(), collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)
    counts = collections.Counter()
    for r in recs:
        mic = _micros(r["timestamp"])
        minute = mic - mic % 60_000_000
        hour = mic - mic % 3_600_000_000
        rates[(r["topic"], r["partition"], minute)] += 1
        d = brute.lenient(brute.text_of(r["value"]))
        reject[(r["topic"], r["partition"], hour)][0] += 1
        reject[(r["topic"], r["partition"], hour)][1] += d[0] is not None
        if d[0] is None:
            days[dt.date(1970, 1, 1) + dt.timedelta(days=d[5] // 86400)].add(d[1])
            counts[d[1]] += 1
    got = {(r["topic"], r["partition"], _micros(r["minute"].replace(tzinfo=dt.timezone.utc))): r["records"]
           for r in jobs.stream_message_rate_per_partition(spark, folder).collect()}
    assert got == dict(rates)
    got = {(r["topic"], r["partition"], _micros(r["hour"].replace(tzinfo=dt.timezone.utc))): (r["records"], r["rejected"])
           for r in jobs.bad_message_rate_per_hour(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in reject.items()}
    for r in jobs.approx_distinct_devices_per_day(spark, folder).collect():
        n = len(days[r["day"]])
        assert r["devices_estimate"] >= 1 and abs(r["devices_estimate"] - n) <= 0.05 * n
    total = sum(counts.values())
    got = {r["deviceId"]: r["messages_estimate"] for r in jobs.approx_heavy_hitter_devices(spark, folder).collect()}
    for dev, n in counts.items():
        if n >= 0.015 * total:
            assert dev in got
        if n < 0.005 * total:
            assert dev not in got
    assert all(abs(got[d] - counts[d]) <= 0.005 * total for d in got)


def test_stale_state_and_corrections(spark, folder):
    state = {r["deviceId"] for r in pq.read_table(f"{folder}/device_latest.parquet").to_pylist()}
    topic = collections.Counter()
    for r in _records(folder):
        dev = brute.typed(brute.text_of(r["value"]))[0]
        if dev is not None:
            topic[dev] += 1
    exp = {(d, "silent", 0) for d in state - set(topic)} | {(d, "new", n) for d, n in topic.items() if d not in state}
    assert {tuple(r) for r in jobs.stale_device_state(spark, folder).collect()} == exp
    cur = {r["rowkey"]: (None, r) for r in pq.read_table(f"{folder}/iot_rows.parquet").to_pylist()}
    writes = []
    for r in _records(folder):
        row = brute.stored_row(brute.text_of(r["value"]))
        if row is not None:
            writes.append(((_micros(r["timestamp"]), r["partition"], r["offset"]), row))
    for order, row in sorted(writes, key=lambda w: w[0]):
        cur[row["rowkey"]] = (order[0], row)
    per_day = collections.defaultdict(lambda: [0, set()])
    for ts, row in cur.values():
        if ts is None:
            continue
        sec = int(row["rowkey"].rsplit("_", 1)[1])
        day = dt.date(1970, 1, 1) + dt.timedelta(days=sec // 86400)
        if _day(ts) > day:
            per_day[day][0] += 1
            per_day[day][1].add(row["deviceId"])
    got = {r["day"]: (r["corrected_rows"], r["devices"]) for r in jobs.late_day_corrections(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in per_day.items()}


def test_forecast_and_clusters(spark, sf001):
    hourly = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in pq.read_table(f"{sf001}/iot_rows.parquet").to_pylist():
        s, t = brute.counted_second(r["rowkey"]), brute.cell_int(r["temperature"])
        if s is not None and t is not None and r["deviceId"] is not None:
            hourly[r["deviceId"]][s // 3600].append(t)
    got = {r["deviceId"]: r for r in jobs.forecast_next_hour_temperature(spark, sf001).collect()}
    for dev, hours in hourly.items():
        pts = sorted(hours.items())[-24:]
        last = pts[-1][0]
        xs = [h - last for h, _ in pts]
        ys = [sum(v) / len(v) for _, v in pts]
        mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
        var = sum((x - mx) ** 2 for x in xs) / len(xs)
        b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / len(xs) / var if var > 0 else 0.0
        assert math.isclose(got[dev]["forecast_temperature"], my + b * (1 - mx), rel_tol=1e-9, abs_tol=1e-9)
        assert got[dev]["hours_used"] == len(pts)
    km = jobs.kmeans_device_locations(spark, sf001).collect()
    centers = {r["cluster"]: (r["center_latitude"], r["center_longitude"]) for r in km}
    for r in km:
        d = {c: (r["latitude"] - x) ** 2 + (r["longitude"] - y) ** 2 for c, (x, y) in centers.items()}
        assert d[r["cluster"]] <= min(d.values()) * (1 + 1e-6) + 1e-6 * 1e36
    prof = jobs.device_behavior_clusters(spark, sf001).collect()
    assert prof and all(len(r["profile"]) == 24 for r in prof)
