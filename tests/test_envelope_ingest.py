"""Wrapped-format ingest and the two-topic ingest against brute force."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from devicelake.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    import conftest
    return f"{conftest.data_root()}/{request.param}"


def _writes(folder, name, decode):
    seen, out = set(), []
    for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist():
        pos = (r["topic"], r["partition"], r["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        row = decode(brute.text_of(r["value"]))
        if row is not None:
            ts = (r["timestamp"] - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
            out.append(((ts, r["topic"], r["partition"], r["offset"]), row))
    return out


def _apply(folder, writes):
    cur = {r["rowkey"]: r for r in pq.read_table(f"{folder}/iot_rows.parquet").to_pylist()}
    for _, row in sorted(writes, key=lambda w: w[0]):
        cur[row["rowkey"]] = row
    return cur


def test_envelope_ingest(spark, folder):
    exp = _apply(folder, _writes(folder, "envelope_records", brute.envelope_row))
    got = {r["rowkey"]: r.asDict() for r in jobs.ingest_envelope_topic(spark, folder).collect()}
    assert got == exp


def test_both_topics(spark, folder):
    writes = _writes(folder, "topic_records", brute.stored_row) + _writes(folder, "envelope_records",
                                                                            brute.envelope_row)
    exp = _apply(folder, writes)
    got = {r["rowkey"]: r.asDict() for r in jobs.ingest_all_topics_to_iot(spark, folder).collect()}
    assert got == exp
