"""Decoders, encoder and text cells on hand-built odd inputs, checked against the
row-at-a-time versions in brute.py and against fixed expectations."""

import pytest
from pyspark.sql import functions as F

from devicelake.functions.codec import decode_envelope, decode_lenient, decode_typed, encode_reading, with_lenient
from devicelake.functions.text import cell_int, counted_second, local_text, offset_text, utc_text
from devicelake.session import prepare

import brute

# Messages made up for the tests: one valid reading, then one change at a time.
VALID = '{"deviceId":"dev-0","temperature":3,"location":{"latitude":9007199254741051,"longitude":-9007199254740993},"time":1704079804}'
CASES = [
    VALID,
    '{"deviceId":"d","temperature":1,"location":{"latitude":9223372036854775807,"longitude":-9223372036854775808},"time":5}',
    '{"deviceId":"d","temperature":1,"location":{"latitude":9223372036854775808,"longitude":1},"time":5}',
    '{"deviceId":"d","temperature":1,"location":{"latitude":1,"longitude":2},"time":5,"extra":{"a":[1,2]}}',
    '{"deviceId":"d","temperature":"12","location":{"latitude":1,"longitude":2},"time":"1700000000"}',
    '{"deviceId":"d","temperature":12.5,"location":{"latitude":1,"longitude":2},"time":5}',
    '{"deviceId":"d","temperature":1,"location":{"latitude":52.5,"longitude":11.5},"time":5}',
    '{"deviceId":"d","location":{"latitude":1,"longitude":2},"time":5}',
    '{"deviceId":"d","temperature":7,"location":{"latitude":1,"longitude":2}}',
    '{"deviceId":"d","temperature":7,"location":{"longitude":2},"time":5}',
    '{"deviceId":"d","temperature":7,"time":5}',
    '{"deviceid":"d","temperature":7,"location":{"latitude":1,"longitude":2},"time":5}',
    '{"temperature":7,"location":{"latitude":1,"longitude":2},"time":5}',
    '{"deviceId":5,"temperature":7,"location":{"latitude":1,"longitude":2},"time":5}',
    '{"deviceId":"d","temperature":7,"location":"here","time":5}',
    '{"data":{"deviceId":"d","temperature":12,"location":{"latitude":"52.1","longitude":"11.6"},"time":"1509793231"}}',
    '{"deviceId":"d","temperature":7,"location":{"latitude":1,"longitude":2},"ti',
    "plain text, not a message",
    "",
    None,
    "{'deviceId':'d','temperature':7,'location':{'latitude':1,'longitude':2},'time':5}",
    '{deviceId:"d", /* note */ temperature:7, location:{latitude:1,longitude:2}, time:5} // end',
    '{"deviceId":" D-UPPER ","temperature":-0,"location":{"latitude":null,"longitude":2},"time":null}',
    '{"deviceId":"d","temperature":2147483648,"location":{"latitude":1,"longitude":2},"time":5}',
    '{"deviceId":"d","temperature":"+4","location":{"latitude":"-3","longitude":"x"},"time":5}',
    '{"deviceId":"d","deviceId":"e","temperature":1,"location":{"latitude":1,"latitude":9},"time":5}',
    '[1,2,3]',
    '{"deviceId":"d\\u00e9\\"q","temperature":true,"location":{"latitude":1,"longitude":2},"time":5}',
    '{"deviceId":"d","temperature":1e2,"location":{"latitude":1,"longitude":2},"time":5}',
    VALID + " junk",
    VALID + ' {"x":1}',
    VALID + ", 7",
    VALID + "]",
    VALID + " // trailing note\n",
    "  " + VALID + "\n\t",
    "/* leading note */ " + VALID,
    '"just a string"',
    "12",
]


def _rows(spark, col_fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CASES)], "i int, t string")
    return {r["i"]: r for r in df.select("i", col_fn(F.col("t")).alias("d")).select("i", "d.*").collect()}


def test_lenient_matches_brute(spark):
    got = _rows(spark, decode_lenient)
    for i, text in enumerate(CASES):
        exp = brute.lenient(text)
        g = got[i]
        assert g["reason"] == exp[0], (text, g)
        if exp[0] is None:
            assert (g["deviceId"], g["temperature"], g["latitude"], g["longitude"], g["time"]) == exp[1:], text


def test_lenient_fixed_expectations(spark):
    got = _rows(spark, decode_lenient)
    reasons = [got[i]["reason"] for i in range(len(CASES))]
    assert reasons[0] is None and reasons[1] is None and reasons[3] is None and reasons[4] is None
    assert reasons[2] == "bad_number" and reasons[5] == "bad_number" and reasons[6] == "bad_number"
    assert got[7]["temperature"] == 0 and got[8]["time"] == 0 and got[9]["latitude"] is None
    assert reasons[10] == "no_location" and reasons[11] == "no_device" and reasons[13] == "no_device"
    assert reasons[14] == "no_location" and reasons[15] == "no_device"
    assert reasons[16] == "not_json" and reasons[17] == "not_json" and reasons[26] == "not_json"
    assert reasons[18] == "empty" and reasons[19] == "empty"
    assert reasons[20] is None and reasons[21] is None
    assert got[22]["deviceId"] == " D-UPPER " and got[22]["time"] == 0
    assert got[25]["deviceId"] == "e" and got[25]["latitude"] == 9


def test_typed_matches_brute(spark):
    got = _rows(spark, decode_typed)
    for i, text in enumerate(CASES):
        g = got[i]
        assert (g["deviceId"], g["temperature"], g["latitude"], g["longitude"], g["time"]) == brute.typed(text), text


def test_envelope(spark):
    texts = [
        '{"data":{"deviceId":"d","temperature":12,"location":{"latitude":"52.14691120000001","longitude":"11.6"},"time":"1509793231"}}',
        '{"data":{"deviceId":"d","temperature":"7","location":{"longitude":-8.5},"time":1509793231}}',
        '{"data":null}',
        '{"deviceId":"d","temperature":7,"location":{"latitude":1,"longitude":2},"time":5}',
        '{“data”: {“deviceId”: “d”}}',
        '{"data":{"deviceId":"d","temperature":7,"time":5}}',
        '{"data":{"temperature":7,"location":{},"time":5}}',
        '{"data":{"deviceId":"d","temperature":7.5,"location":{},"time":5}}',
        '{"data":{"deviceId":"d","location":{"latitude":47.33162500000010,"longitude":-8.5e1},"time":5}}',
        '{"data":{"deviceId":"d","location":{"latitude":-0,"longitude":"x"},"time":5},"latitude":3}',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["d"] for r in df.select(decode_envelope(F.col("t")).alias("d")).collect()]
    assert got[0]["reason"] is None and got[0]["latitude"] == "52.14691120000001" and got[0]["time"] == 1509793231
    assert got[1]["reason"] is None and got[1]["latitude"] == "null" and got[1]["longitude"] == "-8.5"
    assert got[1]["temperature"] == 7
    assert [g["reason"] for g in got[2:8]] == ["no_data", "no_data", "not_json", "no_location", "no_device",
                                                "bad_number"]
    assert (got[8]["latitude"], got[8]["longitude"]) == ("47.33162500000010", "-8.5e1")
    assert (got[9]["latitude"], got[9]["longitude"]) == ("-0", "x")
    for text, g in zip(texts, got):
        row = brute.envelope_row(text)
        assert (row is None) == (g["reason"] is not None)
        if row is not None:
            assert (row["latitude"], row["longitude"]) == (g["latitude"], g["longitude"])


def test_encode_round_trip(spark):
    rows = [("dev \"q\"", 12, 9223372036854775807, None, 1509793231), ("d2", -5, -1, 2, 0)]
    df = spark.createDataFrame(rows, "d string, t int, a bigint, o bigint, s bigint")
    enc = df.select("*", encode_reading(F.col("d"), F.col("t"), F.col("a"), F.col("o"), F.col("s")).alias("v"))
    out = enc.select("*", decode_lenient(F.col("v")).alias("m")).collect()
    assert out[1]["v"] == '{"deviceId":"d2","temperature":-5,"location":{"latitude":-1,"longitude":2},"time":0}'
    for r in out:
        assert r["m"]["reason"] is None
        assert (r["m"]["deviceId"], r["m"]["temperature"], r["m"]["latitude"], r["m"]["longitude"], r["m"]["time"]) \
            == (r["d"], r["t"], r["a"], r["o"], r["s"])


def test_time_texts(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        cases = [(1509793231, "UTC", "2017-11-04T11:00:31.000", "2017-11-04T11:00:31Z"),
                 (1509793231, "Asia/Kolkata", "2017-11-04T16:30:31.000", "2017-11-04T16:30:31+05:30"),
                 (1586043000, "Europe/Berlin", "2020-04-05T01:30:00.000", "2020-04-05T01:30:00+02:00"),
                 (1603585800, "Europe/Berlin", "2020-10-25T02:30:00.000", "2020-10-25T02:30:00+02:00"),
                 (1603589400, "Europe/Berlin", "2020-10-25T02:30:00.000", "2020-10-25T02:30:00+01:00"),
                 (0, "UTC", "1970-01-01T00:00:00.000", "1970-01-01T00:00:00Z"),
                 (-1, "UTC", "1969-12-31T23:59:59.000", "1969-12-31T23:59:59Z")]
        for sec, tz, local, offset in cases:
            r = spark.range(1).select(F.lit(sec).cast("bigint").alias("s")).select(
                local_text(F.col("s"), tz).alias("l"), offset_text(F.col("s"), tz).alias("o"),
                utc_text(F.col("s")).alias("u")).first()
            assert (r["l"], r["o"]) == (local, offset)
            assert r["u"] == brute.utc_text(sec)
        r = spark.range(1).select(F.lit(None).cast("bigint").alias("s")).select(
            local_text(F.col("s"), "UTC").alias("l"), utc_text(F.col("s")).alias("u")).first()
        assert r["l"] is None and r["u"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cells(spark):
    texts = [" 12 ", "9", "-0", "+7", "1.5", "", None, "2147483648", "abc", "null"]
    keys = ["a_1", "a_b_0", "a_-5", "nounderscore", "a_", "a_1.5", "a_99999999999999999999", None, "x_+3", "y_ 4"]
    df = spark.createDataFrame(list(zip(texts, keys)), "t string, k string")
    got = df.select(cell_int(F.col("t")).alias("t"), counted_second(F.col("k")).alias("s")).collect()
    assert [r["t"] for r in got] == [brute.cell_int(t) for t in texts]
    assert [r["s"] for r in got] == [brute.counted_second(k) for k in keys]


def test_staged_decode_equals_column_decode(spark):
    from devicelake.functions.codec import with_lenient

    df = spark.createDataFrame([(i, t) for i, t in enumerate(CASES)], "i int, t string")
    a = {r["i"]: r["d"] for r in df.select("i", decode_lenient(F.col("t")).alias("d")).collect()}
    b = {r["i"]: r["d"] for r in with_lenient(df, "t", "d").select("i", "d").collect()}
    assert a == b
    accepted = with_lenient(df, "t", "d").filter(F.col("d.reason").isNull())
    plan = accepted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(("location", "expected"), [
    ('{"latitude": 52.50, "longitude": -1.50e1}', ("52.50", "-1.50e1")),
    ('{"latitude": "52.500", "longitude": 7}', ("52.500", "7")),
    ('{"longitude": 1.10, "latitude": 2.0, "latitude": 3.00}', ("3.00", "1.10")),
    ("{latitude: 4.10, 'longitude': 5.0 /* east */}", ("4.10", "5.0")),
])
def test_coordinates_are_taken_as_written_from_their_own_place(spark, location, expected):
    other = '"latitude": 52.5, "near": {"latitude": 52.500, "longitude": -15, "location": {"latitude": 3}}'
    text = f'{{{other}, "data": {{{other}, "deviceId": "d", "location": {location}, {other}}}, "longitude": 5}}'
    prepare(spark)
    m = spark.createDataFrame([(text,)], "t string").select(decode_envelope(F.col("t")).alias("m")).first().m
    assert (m.reason, m.latitude, m.longitude) == (None, *expected)


def test_numbers_quoted_inside_strings_do_not_spoil_a_message(spark):
    text = """{"data": {"deviceId": "d", "note": "'latitude': 5, x", "location": {"latitude": 1.5, "longitude": 2.50}}}"""
    prepare(spark)
    m = spark.createDataFrame([(text,)], "t string").select(decode_envelope(F.col("t")).alias("m")).first().m
    assert (m.reason, m.latitude, m.longitude) == (None, "1.5", "2.50")


@pytest.mark.parametrize("field", ["temperature", "time", "latitude"])
def test_a_fraction_is_no_integer_for_any_decoder(spark, field):
    values = {"temperature": "12", "time": "5", "latitude": "7"} | {field: "12.0"}
    place = f'"location": {{"latitude": {values["latitude"]}}}'
    flat = f'{{"deviceId": "d", "temperature": {values["temperature"]}, "time": {values["time"]}, {place}}}'
    prepare(spark)
    rows = spark.createDataFrame([(flat, f'{{"data": {flat}}}')], "t string, w string")
    typed, wrapped = rows.select(decode_typed(F.col("t")), decode_envelope(F.col("w"))).first()
    assert with_lenient(rows.select("t"), "t").first().m.reason == "bad_number"
    assert rows.select(decode_lenient(F.col("t"))["reason"]).first()[0] == "bad_number"
    assert typed[field] is None
    assert wrapped.reason == ("bad_number" if field != "latitude" else None)
