"""Per-device sequence operators against straightforward per-device loops."""

import collections
import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from devicelake.operators import graph
from devicelake.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import conftest
    return f"{conftest.data_root()}/{request.param}"


def _series(folder, need_temp):
    out = collections.defaultdict(list)
    for r in pq.read_table(f"{folder}/iot_rows.parquet").to_pylist():
        s, t = brute.counted_second(r["rowkey"]), brute.cell_int(r["temperature"])
        if s is None or r["deviceId"] is None or (need_temp and t is None):
            continue
        out[r["deviceId"]].append((s, r["rowkey"], t, r))
    for v in out.values():
        v.sort(key=lambda x: (x[0], x[1]))
    return out


def test_delta(spark, folder):
    exp = set()
    for d, rows in _series(folder, True).items():
        prev = None
        for s, _, t, _ in rows:
            exp.add((d, s, t, None if prev is None else t - prev[1], None if prev is None else s - prev[0]))
            prev = (s, t)
    assert {tuple(r) for r in jobs.temperature_delta_per_reading(spark, folder).collect()} == exp


def test_moving_average(spark, folder):
    exp = {}
    for d, rows in _series(folder, True).items():
        for i, (s, rk, t, _) in enumerate(rows):
            win = [x[2] for x in rows[max(0, i - 9):i + 1]]
            exp[(d, s, rk)] = (t, sum(win) / len(win), len(win))
    got = sorted((r["deviceId"], r["second"], r["temperature"], round(r["moving_avg"], 9), r["window_rows"])
                 for r in jobs.moving_average_per_device(spark, folder).collect())
    want = sorted((k[0], k[1], v[0], round(v[1], 9), v[2]) for k, v in exp.items())
    assert got == want


def test_gaps_and_sessions(spark, folder):
    gaps, sessions = set(), set()
    for d, rows in _series(folder, False).items():
        secs = sorted({x[0] for x in rows})
        start = prev = secs[0]
        n = 1
        for s in secs[1:]:
            if s - prev > 60:
                gaps.add((d, prev, s, s - prev))
            if s - prev > 300:
                sessions.add((d, start, prev, n))
                start, n = s, 0
            n += 1
            prev = s
        sessions.add((d, start, prev, n))
    assert {tuple(r) for r in jobs.signal_gaps(spark, folder).collect()} == gaps
    assert {tuple(r) for r in jobs.activity_sessions(spark, folder).collect()} == sessions


@pytest.mark.parametrize("threshold", [90, 20])
def test_episodes(spark, folder, threshold):
    exp = set()
    for d, rows in _series(folder, True).items():
        run = None
        for s, _, t, _ in rows + [(None, None, -10**9, None)]:
            if t >= threshold:
                run = [s, s, 1, t] if run is None else [run[0], s, run[2] + 1, max(run[3], t)]
            elif run is not None:
                exp.add((d, *run))
                run = None
    got = {tuple(r) for r in jobs.threshold_breach_episodes(spark, folder, threshold).collect()}
    assert got == exp


def test_location_history(spark, folder):
    exp = set()
    for d, rows in _series(folder, False).items():
        runs = []
        for s, _, _, r in rows:
            loc = (r["latitude"], r["longitude"])
            if runs and runs[-1][0] == loc:
                runs[-1][2] += 1
            else:
                runs.append([loc, s, 1])
        for i, (loc, start, n) in enumerate(runs):
            exp.add((d, loc[0], loc[1], start, runs[i + 1][1] if i + 1 < len(runs) else None, n))
    assert {tuple(r) for r in jobs.location_history_per_device(spark, folder).collect()} == exp


def test_end_of_day_state(spark, folder):
    exp = set()
    for d, rows in _series(folder, True).items():
        by_day = {}
        for s, rk, t, _ in rows:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=s // 86400)
            by_day[day] = (s, t)
        day, last = min(by_day), max(by_day)
        state = None
        while day <= last:
            state = by_day.get(day, state)
            exp.add((d, day, state[0], state[1]))
            day += dt.timedelta(days=1)
    assert {tuple(r) for r in jobs.device_state_end_of_day(spark, folder).collect()} == exp


def test_colocated_groups(spark, folder):
    import brute as b
    edges = collections.defaultdict(set)
    for r in pq.read_table(f"{folder}/iot_rows.parquet").to_pylist():
        lat, lon = r["latitude"], r["longitude"]
        if r["deviceId"] is None or lat is None or lon is None:
            continue
        if not (b.INT_TEXT.match(lat) and b.INT_TEXT.match(lon)):
            continue
        if not (-2**63 <= int(lat) < 2**63 and -2**63 <= int(lon) < 2**63):
            continue
        edges[(int(lat), int(lon))].add(r["deviceId"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for devs in edges.values():
        devs = sorted(devs)
        for x in devs[1:]:
            a, c = find(devs[0]), find(x)
            if a != c:
                parent[max(a, c)] = min(a, c)
    comps = collections.defaultdict(list)
    for x in list(parent):
        comps[find(x)].append(x)
    exp = {(x, min(m), len(m)) for m in comps.values() if len(m) >= 2 for x in m}
    got = {tuple(r) for r in graph.colocated_device_groups(jobs._rows(spark, folder)).collect()}
    assert got == exp
