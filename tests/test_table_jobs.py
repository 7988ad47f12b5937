"""The shared table, past states, changes, republishing and repair against row-at-a-time versions."""

import datetime as dt
import json
import re
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from devicelake.operators import comparisons, history
from devicelake.operators.upsert import merged_spellings
from devicelake.plans import jobs, table_jobs
from devicelake.sources.tables import OFFSET_COMMIT, STORED_COLUMNS, TOPIC_RECORD

CELLS = STORED_COLUMNS[1:]
UUID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class Tables:
    """A folder's tables as Python rows, records once per position and decoded."""

    def __init__(self, folder):
        self.folder = folder
        self.base = {r["rowkey"]: r for r in self.read("iot_rows")}
        self.commits = [dict(x) for x in {tuple(r.items()) for r in self.read("offset_commits")}]
        self.records, self.writes = {}, {}
        for name, decode in (("topic_records", brute.stored_row), ("envelope_records", brute.envelope_row)):
            for r in self.read(name):
                position = (r["topic"], r["partition"], r["offset"])
                self.records[position] = r["timestamp"]
                row = decode(brute.text_of(r["value"]))
                if row is not None:
                    self.writes[r["timestamp"], *position] = row

    def read(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def after(self, orders):
        rows = dict(self.base)
        for order in sorted(orders):
            rows[self.writes[order]["rowkey"]] = self.writes[order]
        return rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    import conftest
    return Tables(f"{conftest.data_root()}/{request.param}")


def by_key(rows):
    out = {r.rowkey: r.asDict() for r in rows.select(*STORED_COLUMNS).collect()}
    return out


def report(rows):
    groups = defaultdict(list)
    for r in rows.values():
        groups[r["deviceId"], None if r["time"] is None else r["time"][:10]].append(brute.cell_int(r["temperature"]))
    return {k: (len(v), max((t for t in v if t is not None), default=None)) for k, v in groups.items()}


def covers(commit, position):
    return (commit["topic"], commit["partition"]) == position[:2] and commit["start_offset"] <= position[2] < commit["end_offset"]


def test_another_session_reads_the_shared_table(spark, tables):
    got = table_jobs.shared_iot_table(spark, tables.folder, "shared_rows").collect()
    expected = tables.after(tables.writes)
    assert {(r.deviceId, r.given_day): (r.data_points, r.max_temperature) for r in got} == report(expected)
    assert by_key(spark.newSession().sql("SELECT * FROM shared_rows")) == expected


def test_table_as_of_an_instant(spark, tables):
    own = sorted((c for c in tables.commits if c["group_id"] == table_jobs.ROW_WRITER), key=lambda c: c["committed_at"])
    for instant in (own[0]["committed_at"] - dt.timedelta(seconds=1), own[len(own) // 2]["committed_at"], dt.datetime(2026, 2, 1, tzinfo=dt.UTC)):
        counted = [c for c in own if c["committed_at"] <= instant]
        expected = tables.after([w for w in tables.writes if any(covers(c, w[1:]) for c in counted)])
        assert by_key(table_jobs.iot_table_as_of_instant(spark, tables.folder, instant)) == expected
    assert by_key(table_jobs.iot_table_as_of_instant(spark, tables.folder, dt.datetime(2020, 1, 1, tzinfo=dt.UTC))) == tables.base


def test_latency_of_every_batch(spark, tables):
    batches = defaultdict(list)
    for c in tables.commits:
        batches[c["group_id"], c["batch_id"]].append(c)
    expected = {}
    for key, commits in batches.items():
        times = [t for p, t in tables.records.items() if any(covers(c, p) for c in commits)]
        at = max(c["committed_at"] for c in commits)
        known = [min(times), max(times), (max(times) - min(times)).total_seconds(), at, (at - min(times)).total_seconds()] if times else [None, None, None, at, None]
        expected[key] = [len(times), *known]
    got = {}
    for r in table_jobs.ingest_latency_per_batch(spark, tables.folder).collect():
        times = [None if t is None else t.astimezone(dt.UTC) for t in (r.first_timestamp, r.last_timestamp, r.committed_at)]
        got[r.group_id, r.batch_id] = [r.records, *times[:2], r.spread_seconds, times[2], r.max_latency_seconds]
    assert got == {k: [pytest.approx(x) if isinstance(x, float) else x for x in v] for k, v in expected.items()}


def test_overlapping_and_empty_ranges_of_a_batch(spark):
    """Ranges made up for the test: batch 1 rewinds into its own range, batch 2 is empty, 3 is very long."""
    at = dt.datetime(2026, 1, 1)
    ranges = [(1, 0, 10), (1, 5, 20), (1, 20, 21), (2, 7, 7), (3, 0, 10_000_000), (4, 30, 40)]
    commits = spark.createDataFrame([("g", "t", 0, b, s, e, at) for b, s, e in ranges], OFFSET_COMMIT)
    records = spark.createDataFrame([(None, None, t, 0, o, at, 0) for o in range(25) for t in ("t", "t", "other")], TOPIC_RECORD)
    got = {r.batch_id: r.records for r in history.latency_per_batch(records, commits).collect()}
    assert got == {1: 21, 2: 0, 3: 25, 4: 0}
    assert history.latency_per_batch(records, commits.limit(0)).count() == 0


def test_changes_lead_from_batch_to_batch(spark, tables):
    feed = defaultdict(dict)
    for r in table_jobs.store_change_feed(spark, tables.folder).collect():
        assert r.rowkey not in feed[r.batch_id]
        feed[r.batch_id][r.rowkey] = (r.change, {c: r[c] for c in STORED_COLUMNS})
    own = [c for c in tables.commits if c["group_id"] == table_jobs.ROW_WRITER]
    before = tables.base
    for batch in sorted({c["batch_id"] for c in own}):
        counted = [c for c in own if c["batch_id"] <= batch]
        after = tables.after([w for w in tables.writes if any(covers(c, w[1:]) for c in counted)])
        expected = {k: ("update" if k in before else "insert", row) for k, row in after.items() if before.get(k) != row}
        assert feed.pop(batch, {}) == expected
        before = after
    assert not feed


def test_clean_topic_decodes_to_the_stored_cells(spark, tables):
    got = {(r.source_topic, r.source_partition, r.source_offset): r for r in table_jobs.stream_publish_clean_topic(spark, tables.folder).collect()}
    assert set(got) == {w[1:] for w in tables.writes}
    for order, row in tables.writes.items():
        message = got[order[1:]]
        assert message.key == row["deviceId"]
        assert {**brute.envelope_row(message.value), "rawValue": row["rawValue"]} == row
        assert message.value == json.dumps(json.loads(message.value), ensure_ascii=False, separators=(",", ":"))


def test_spellings_of_a_device_are_merged(spark, tables):
    rows = [((0,), k, r) for k, r in tables.base.items()] + [((1, *w), r["rowkey"], r) for w, r in tables.writes.items() if w[1] == "telemetry.readings"]
    last = {}
    for order, key, row in sorted(rows, key=lambda x: x[:2]):
        last[key] = (order, key, row)
    expected = {}
    for order, key, row in sorted(last.values(), key=lambda x: x[:2]):
        device, usual = row["deviceId"], (row["deviceId"] or "").strip(" ").lower()
        if device != usual and UUID.fullmatch(usual) and re.fullmatch(r"[+-]?[0-9]+", key.rsplit("_", 1)[-1]):
            row = {**row, "deviceId": usual, "rowkey": f"{usual}_{key.rsplit('_', 1)[1]}"}
        expected[row["rowkey"]] = row
    repaired = table_jobs.merge_device_id_spellings(spark, tables.folder)
    assert by_key(repaired) == expected
    none = {c: F.lit(None).cast(t) for c, t in (("timestamp", "timestamp"), ("partition", "int"), ("offset", "long"))}
    assert by_key(merged_spellings(repaired.withColumns(none))) == expected


def readings(rows):
    for r in rows:
        second, temperature = brute.counted_second(r["rowkey"]), brute.cell_int(r["temperature"])
        if second is not None and temperature is not None and r["deviceId"] is not None:
            yield r, second, temperature


# Rows made up for the test: three devices at one place, one elsewhere, and odd ones.
MEETING = [("a_3600", "a", "10", "1", "1"), ("a_3700", "a", "20", "1", "1"), ("b_3601", "b", "30", "1", "1"), ("c_7199", "c", " 0 ", "1", "1"),
           ("a_7200", "a", "5", "1", "1"), ("d_3600", "d", "5", "1", "2"), ("e_3600", "e", "x", "1", "1"), ("f_0", "f", "5", "1", "1"),
           ("g", "g", "5", "1", "1"), ("h_3600", None, "5", "1", "1"), ("b_604801", "b", "7", "1", "1"), ("b_608400", "b", "9", "null", "1"),
           ("a_1814400", "a", "7", "1", "1"), ("b_9223372036854775807", "b", "7", "1", "1")]


@pytest.fixture(scope="module")
def stored(spark, tables):
    made = spark.createDataFrame([(k, "", d, t, la, lo, "") for k, d, t, la, lo in MEETING], ", ".join(f"{c} string" for c in STORED_COLUMNS))
    return jobs._rows(spark, tables.folder).unionByName(made).persist()


def test_disagreement_at_shared_positions(stored):
    places = defaultdict(lambda: defaultdict(list))
    for r, second, temperature in readings(map(lambda r: r.asDict(), stored.collect())):
        position = [int(x) if x and re.fullmatch(r"[+-]?[0-9]+", x) else None for x in (r["latitude"], r["longitude"])]
        if None not in position:
            places[*position, second // 3600][r["deviceId"]].append(temperature)
    differences = defaultdict(list)
    for devices in places.values():
        means = {d: fmean(v) for d, v in devices.items()}
        for d, m in means.items() if len(means) > 1 else ():
            differences[d].append(abs(m - fmean([x for e, x in means.items() if e != d])))
    got = {r.deviceId: (r.comparisons, r.mean_difference, r.max_difference) for r in comparisons.colocated_disagreement(stored).collect()}
    assert {"a", "b", "c"} <= set(got) and not {"d", "e", "f", "g"} & set(got)
    assert got == {d: (len(v), pytest.approx(fmean(v)), pytest.approx(max(v))) for d, v in differences.items()}


def test_drift_between_consecutive_weeks(stored):
    hours = defaultdict(lambda: defaultdict(list))
    for r, second, temperature in readings(map(lambda r: r.asDict(), stored.collect())):
        if second < 253402300800:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=second // 86400)
            hours[r["deviceId"], day - dt.timedelta(days=day.weekday())][second // 3600 % 24].append(temperature)
    expected = {}
    for (device, week), now in hours.items():
        before = hours.get((device, week - dt.timedelta(days=7)))
        if before:
            changes = [abs(fmean(now[h]) - fmean(before[h])) for h in now if h in before]
            expected[device, week] = (len(changes), pytest.approx(fmean(changes)) if changes else None)
    got = {(r.deviceId, r.week_start): (r.hours_compared, r.drift) for r in comparisons.weekly_profile_drift(stored).collect()}
    assert ("b", dt.date(1970, 1, 5)) in got and ("a", dt.date(1970, 1, 19)) not in got
    assert got == expected
