"""Seeded random messages: every decoder against its row-at-a-time version."""

import random

from pyspark.sql import functions as F

import brute
from devicelake.functions.codec import decode_envelope, decode_typed, with_lenient

# Values made up for the test, of every JSON type and several number forms.
VALUES = ["12", "-7", "0", "-0", '"12"', '"+4"', '" 5"', '"x"', "12.5", "1e2", "true", "null", "{}", "[1]",
          "9223372036854775807", "9223372036854775808", "-9223372036854775808", "2147483648", '"dev"',
          '"DEV-1 "', "47.33162500000010"]


GOOD = ["12", "-7", "0", '"12"', '"+4"', "-9223372036854775808"]


def _value(rnd):
    return rnd.choice(GOOD) if rnd.random() < 0.8 else rnd.choice(VALUES)


def _message(rnd):
    def field(name, value):
        q = rnd.choice(['"', '"', '"', "'", ''])
        return f"{q}{name}{q}{rnd.choice(['', ' '])}:{rnd.choice(['', ' '])}{value}"

    loc = [field(n, _value(rnd)) for n in ("latitude", "longitude") if rnd.random() < 0.85]
    if rnd.random() < 0.1:
        loc.append(field("latitude", _value(rnd)))
    parts = []
    if rnd.random() < 0.9:
        parts.append(field(rnd.choice(["deviceId", "deviceId", "deviceId", "deviceid"]),
                           rnd.choice(['"d-1"', '"D 2"', '"d-1"', '"d-3"', "5", "null"])))
    for name in ("temperature", "time"):
        if rnd.random() < 0.85:
            parts.append(field(name, _value(rnd)))
    if rnd.random() < 0.9:
        parts.append(field("location", rnd.choice(["{" + ",".join(loc) + "}", "{" + ",".join(loc) + "}", '"here"', "null"])))
    if rnd.random() < 0.2:
        parts.append(field("extra", '{"a":[1,2,{"b":null}]}'))
    rnd.shuffle(parts)
    body = "{" + ",".join(parts) + "}"
    if rnd.random() < 0.15:
        body = '{"data":' + body + "}"
    tail = rnd.choice(["", "", "", "", "", " ", "\n", " // note", " junk", ",1", "}"])
    head = rnd.choice(["", "", " ", "/* c */ "])
    text = head + body + tail
    if rnd.random() < 0.05:
        text = text[: rnd.randrange(len(text))]
    return text


def test_random_messages(spark):
    rnd = random.Random(20260105)
    texts = [_message(rnd) for _ in range(1500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    lenient = {r["i"]: r["m"] for r in with_lenient(df, "t", "m").collect()}
    typed = {r["i"]: r["d"] for r in df.select("i", decode_typed(F.col("t")).alias("d")).collect()}
    wrapped = {r["i"]: r["d"] for r in df.select("i", decode_envelope(F.col("t")).alias("d")).collect()}
    accepted = 0
    for i, text in enumerate(texts):
        exp = brute.lenient(text)
        got = lenient[i]
        assert got["reason"] == exp[0], text
        if exp[0] is None:
            accepted += 1
            assert (got["deviceId"], got["temperature"], got["latitude"], got["longitude"], got["time"]) == exp[1:], text
        t = typed[i]
        assert (t["deviceId"], t["temperature"], t["latitude"], t["longitude"], t["time"]) == brute.typed(text), text
        row = brute.envelope_row(text)
        w = wrapped[i]
        assert (row is None) == (w["reason"] is not None), text
        if row is not None:
            assert (w["deviceId"], str(w["temperature"]), w["latitude"], w["longitude"]) == \
                (row["deviceId"], row["temperature"], row["latitude"], row["longitude"]), text
    assert accepted > 50


def test_random_cells(spark):
    from devicelake.functions.text import cell_int, counted_second

    rnd = random.Random(7)
    atoms = ["", " ", "-", "+", "0", "7", "42", "2147483647", "2147483648", "9223372036854775807",
             "9223372036854775808", ".", "5", "a", "_", "\t"]
    cells = ["".join(rnd.choice(atoms) for _ in range(rnd.randrange(1, 4))) for _ in range(2000)]
    keys = ["dev" + "".join(rnd.choice(atoms) for _ in range(rnd.randrange(1, 4))) for _ in range(2000)]
    df = spark.createDataFrame(list(zip(cells, keys)), "c string, k string")
    got = df.select("c", "k", cell_int(F.col("c")).alias("t"), counted_second(F.col("k")).alias("s")).collect()
    for r in got:
        assert r["t"] == brute.cell_int(r["c"]), repr(r["c"])
        assert r["s"] == brute.counted_second(r["k"]), repr(r["k"])
