"""Topic jobs over whole test tables, checked row for row against brute force."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

import brute
from devicelake.plans import jobs


def _records(folder, name="topic_records"):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        pos = (r["topic"], r["partition"], r["offset"])
        if pos not in seen:
            seen.add(pos)
            out.append(r)
    return out


def _micros(ts):
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _order(r):
    return (_micros(r["timestamp"]), r["partition"], r["offset"])


def _brute_writes(recs):
    out = []
    for r in recs:
        row = brute.stored_row(brute.text_of(r["value"]))
        if row is not None:
            out.append((_order(r), row))
    return out


def _upsert(base_rows, writes):
    cur = {b["rowkey"]: b for b in base_rows}
    for _, row in sorted(writes, key=lambda w: w[0]):
        cur[row["rowkey"]] = row
    return cur


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    import conftest
    return f"{conftest.data_root()}/{request.param}"


def test_quarantine_reasons(spark, folder):
    recs = _records(folder)
    exp = {}
    for r in recs:
        reason = brute.lenient(brute.text_of(r["value"]))[0]
        if reason is not None:
            exp[(r["topic"], r["partition"], r["offset"])] = reason
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"]
           for r in jobs.quarantine_bad_messages(spark, folder).collect()}
    assert got == exp


def test_last_write_per_key(spark, folder):
    exp = _upsert([], _brute_writes(_records(folder)))
    got = {r["rowkey"]: r.asDict() for r in jobs.last_write_per_key(spark, folder).collect()}
    assert got == exp


def test_upsert_and_flagship(spark, folder):
    base = pq.read_table(f"{folder}/iot_rows.parquet").to_pylist()
    exp_rows = _upsert(base, _brute_writes(_records(folder)))
    got = {r["rowkey"]: r.asDict() for r in jobs.upserted_rows(spark, folder).collect()}
    assert got == exp_rows
    exp_max = collections.defaultdict(lambda: None)
    for row in exp_rows.values():
        t = brute.cell_int(row["temperature"])
        d = row["deviceId"]
        if t is not None and (exp_max[d] is None or t > exp_max[d]):
            exp_max[d] = t
        exp_max.setdefault(d, None)
    got_max = {r["deviceId"]: r["max_temperature"] for r in jobs.max_temp_per_device_from_topic(spark, folder).collect()}
    assert got_max == dict(exp_max)


def test_decode_typed(spark, folder):
    recs = _records(folder)
    exp = {(r["topic"], r["partition"], r["offset"]): brute.typed(brute.text_of(r["value"])) for r in recs}
    got = {(r["topic"], r["partition"], r["offset"]): (r["deviceId"], r["temperature"], r["latitude"],
                                                       r["longitude"], r["time"])
           for r in jobs.decode_typed(spark, folder).collect()}
    assert got == exp


def test_last_write_per_device(spark, folder):
    best = {}
    for r in _records(folder):
        t = brute.text_of(r["value"])
        d = brute.typed(t)
        if d[0] is None:
            continue
        if d[0] not in best or _order(r) > best[d[0]][0]:
            best[d[0]] = (_order(r), (t, *d[1:]))
    exp = {k: v[1] for k, v in best.items()}
    got = {r["deviceId"]: (r["rawValue"], r["temperature"], r["latitude"], r["longitude"], r["time"])
           for r in jobs.last_write_per_device(spark, folder).collect()}
    assert got == exp


def _accepted(folder):
    out = []
    for r in _records(folder):
        t = brute.text_of(r["value"])
        d = brute.lenient(t)
        if d[0] is None:
            out.append((r, d))
    return out


def test_overwrite_and_top_devices(spark, folder):
    msgs, keys = collections.Counter(), collections.defaultdict(set)
    for r, d in _accepted(folder):
        msgs[d[1]] += 1
        keys[d[1]].add(f"{d[1]}_{d[5]}")
    got = {r["deviceId"]: (r["messages"], r["stored_rows"], r["overwritten"])
           for r in jobs.overwrite_report(spark, folder).collect()}
    assert got == {k: (n, len(keys[k]), n - len(keys[k])) for k, n in msgs.items()}
    ranks = {k: 1 + sum(1 for m in msgs.values() if m > n) for k, n in msgs.items()}
    exp_top = {k: (msgs[k], rk) for k, rk in ranks.items() if rk <= 10}
    got_top = {r["deviceId"]: (r["messages"], r["rank"]) for r in jobs.top_devices_by_messages(spark, folder).collect()}
    assert got_top == exp_top


def test_key_mismatch_and_id_anomalies(spark, folder):
    exp = set()
    anomalies = collections.Counter()
    for r, d in _accepted(folder):
        key = brute.text_of(r["key"])
        if key is None or key != d[1]:
            exp.add((r["topic"], r["partition"], r["offset"], key, d[1]))
        import re
        canon = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
        if not canon.match(d[1]):
            anomalies[d[1]] += 1
    got = {tuple(r) for r in jobs.key_payload_mismatch(spark, folder).collect()}
    assert got == exp
    got_a = {r["deviceId"]: r["messages"] for r in jobs.device_id_anomalies(spark, folder).collect()}
    assert got_a == dict(anomalies)


def test_latency_reports(spark, folder):
    by_day, by_arrival = collections.defaultdict(list), collections.defaultdict(list)
    for r, d in _accepted(folder):
        delay = (_micros(r["timestamp"]) - d[5] * 1_000_000) / 1e6
        by_day[dt.date(1970, 1, 1) + dt.timedelta(days=d[5] // 86400)].append(delay)
        by_arrival[dt.date(1970, 1, 1) + dt.timedelta(days=_micros(r["timestamp"]) // 86_400_000_000)].append(delay)
    got = {r["day"]: (r["messages"], r["late_messages"], r["max_delay_seconds"])
           for r in jobs.late_arrival_report(spark, folder).collect()}
    assert got == {k: (len(v), sum(1 for x in v if x > 3600), max(v)) for k, v in by_day.items()}
    exp = {}
    for k, v in by_arrival.items():
        v = sorted(v)
        exp[k] = (len(v), brute.nearest_rank(v, 0.5), brute.nearest_rank(v, 0.95), brute.nearest_rank(v, 0.99), v[-1])
    got = {r["day"]: (r["records"], r["p50"], r["p95"], r["p99"], r["max_delay"])
           for r in jobs.end_to_end_latency(spark, folder).collect()}
    assert got == exp
    for r in jobs.approx_latency_quantiles(spark, folder).collect():
        v = sorted(by_arrival[r["day"]])
        n = len(v)
        tol = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            import math
            assert ranks and min(abs(k - max(1, math.ceil(q * n))) for k in ranks) <= tol


def test_field_sets(spark, folder):
    counts = collections.Counter()
    for r in _records(folder):
        t = brute.text_of(r["value"])
        fs = None
        if t:
            try:
                v = json.loads(t, object_pairs_hook=lambda p: p, parse_constant=lambda c: 1 / 0)
                if isinstance(v, list) and t.lstrip().startswith("{"):
                    fs = tuple(sorted({k for k, _ in v}))
            except (ValueError, ZeroDivisionError):
                fs = None
        counts[fs] += 1
    got = {(tuple(r["field_set"]) if r["field_set"] is not None else None): r["messages"]
           for r in jobs.message_field_sets(spark, folder).collect()}
    assert got == dict(counts)
