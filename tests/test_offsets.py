"""Offset gaps, consumer lag, commit audits and restart points against brute force."""

import collections

import pyarrow.parquet as pq
import pytest

from devicelake.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import conftest
    return f"{conftest.data_root()}/{request.param}"


def _positions(folder):
    pos = collections.defaultdict(set)
    for name in ("topic_records", "envelope_records"):
        for r in pq.read_table(f"{folder}/{name}.parquet", columns=["topic", "partition", "offset"]).to_pylist():
            pos[(r["topic"], r["partition"])].add(r["offset"])
    return pos


def _commits(folder):
    rows = {tuple(sorted(r.items())) for r in pq.read_table(f"{folder}/offset_commits.parquet").to_pylist()}
    return [dict(r) for r in rows]


def test_offset_gaps(spark, folder):
    exp = set()
    for (t, p), offs in _positions(folder).items():
        offs = sorted(offs)
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                exp.add((t, p, a + 1, b - 1, b - a - 1))
    assert {tuple(r) for r in jobs.topic_offset_gaps(spark, folder).collect()} == exp


def test_consumer_lag(spark, folder):
    pos = _positions(folder)
    commits = _commits(folder)
    last = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        if k not in last or c["batch_id"] > last[k][0]:
            last[k] = (c["batch_id"], c["end_offset"])
    exp = set()
    for g, t in {(c["group_id"], c["topic"]) for c in commits}:
        for (tt, p), offs in pos.items():
            if tt != t:
                continue
            committed = last.get((g, t, p), (None, None))[1]
            lag = sum(1 for o in offs if committed is None or o >= committed)
            exp.add((g, t, p, committed, max(offs) + 1, lag))
    assert {tuple(r) for r in jobs.consumer_lag(spark, folder).collect()} == exp


def test_commit_history(spark, folder):
    by = collections.defaultdict(list)
    for c in _commits(folder):
        by[(c["group_id"], c["topic"], c["partition"])].append(c)
    exp = set()
    for k, cs in by.items():
        cs.sort(key=lambda c: c["batch_id"])
        for prev, c in zip(cs, cs[1:]):
            if c["start_offset"] != prev["end_offset"]:
                kind = "rewind" if c["start_offset"] < prev["end_offset"] else "skip"
                exp.add((*k, c["batch_id"], prev["end_offset"], c["start_offset"], kind))
    assert {tuple(r) for r in jobs.commit_history_check(spark, folder).collect()} == exp


def test_resume_applies_only_uncommitted(spark, folder):
    import brute
    import datetime as dt
    commits = [c for c in _commits(folder) if c["group_id"] == "iot-row-writer" and c["topic"] == "telemetry.readings"]
    restart = {}
    for c in commits:
        if c["partition"] not in restart or c["batch_id"] > restart[c["partition"]][0]:
            restart[c["partition"]] = (c["batch_id"], c["end_offset"])
    cur = {r["rowkey"]: r for r in pq.read_table(f"{folder}/iot_rows.parquet").to_pylist()}
    seen, writes = set(), []
    for r in pq.read_table(f"{folder}/topic_records.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if r["topic"] != "telemetry.readings" or pos in seen:
            continue
        seen.add(pos)
        if r["partition"] in restart and r["offset"] < restart[r["partition"]][1]:
            continue
        row = brute.stored_row(brute.text_of(r["value"]))
        if row is not None:
            ts = (r["timestamp"] - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
            writes.append(((ts, r["partition"], r["offset"]), row))
    for _, row in sorted(writes, key=lambda w: w[0]):
        cur[row["rowkey"]] = row
    got = {r["rowkey"]: r.asDict() for r in jobs.resume_ingest_after_stop(spark, folder).collect()}
    assert got == cur
