"""Brute-force, row-at-a-time versions of the decoders and reports, written from the
rules alone, for comparison with the Spark jobs on small inputs."""

from __future__ import annotations

import datetime as dt
import math
import re

INT_TEXT = re.compile(r"^[+-]?[0-9]+\Z")


class ParseError(Exception):
    pass


class _Parser:
    """JSON with optional single quotes, unquoted names and comments."""

    def __init__(self, text: str, lenient_names: bool, comments: bool, single_quotes: bool):
        self.s, self.i = text, 0
        self.names, self.comments, self.sq = lenient_names, comments, single_quotes

    def ws(self):
        s = self.s
        while self.i < len(s):
            c = s[self.i]
            if c in " \t\r\n":
                self.i += 1
            elif self.comments and s.startswith("//", self.i):
                j = s.find("\n", self.i)
                self.i = len(s) if j < 0 else j + 1
            elif self.comments and s.startswith("/*", self.i):
                j = s.find("*/", self.i + 2)
                if j < 0:
                    raise ParseError("comment")
                self.i = j + 2
            else:
                break

    def value(self):
        self.ws()
        if self.i >= len(self.s):
            raise ParseError("eof")
        c = self.s[self.i]
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c == '"' or (c == "'" and self.sq):
            return ("str", self.string())
        for lit, val in (("true", ("bool", True)), ("false", ("bool", False)), ("null", ("null", None))):
            if self.s.startswith(lit, self.i):
                self.i += len(lit)
                return val
        m = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?").match(self.s, self.i)
        if not m or m.end() == self.i:
            raise ParseError("value")
        self.i = m.end()
        if self.i < len(self.s) and (self.s[self.i].isalnum() or self.s[self.i] == "."):
            raise ParseError("number")
        txt = m.group(0)
        return ("int", int(txt), txt) if m.group(2) is None and m.group(3) is None else ("num", txt, txt)

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise ParseError("eof in string")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if c == "\\":
                e = self.s[self.i + 1]
                if e == "u":
                    out.append(chr(int(self.s[self.i + 2:self.i + 6], 16)))
                    self.i += 6
                    continue
                out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(e, e))
                self.i += 2
                continue
            if ord(c) < 0x20:
                raise ParseError("control")
            out.append(c)
            self.i += 1

    def name(self):
        self.ws()
        c = self.s[self.i] if self.i < len(self.s) else ""
        if c == '"' or (c == "'" and self.sq):
            return self.string()
        if self.names:
            m = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*").match(self.s, self.i)
            if m:
                self.i = m.end()
                return m.group(0)
        raise ParseError("name")

    def obj(self):
        self.i += 1
        pairs = []
        self.ws()
        if self.s.startswith("}", self.i):
            self.i += 1
            return ("obj", pairs)
        while True:
            k = self.name()
            self.ws()
            if not self.s.startswith(":", self.i):
                raise ParseError(":")
            self.i += 1
            pairs.append((k, self.value()))
            self.ws()
            if self.s.startswith(",", self.i):
                self.i += 1
                continue
            if self.s.startswith("}", self.i):
                self.i += 1
                return ("obj", pairs)
            raise ParseError("obj")

    def arr(self):
        self.i += 1
        items = []
        self.ws()
        if self.s.startswith("]", self.i):
            self.i += 1
            return ("arr", items)
        while True:
            items.append(self.value())
            self.ws()
            if self.s.startswith(",", self.i):
                self.i += 1
                continue
            if self.s.startswith("]", self.i):
                self.i += 1
                return ("arr", items)
            raise ParseError("arr")


def parse(text, lenient=True):
    """The single JSON value of the text; anything after it but space and comments fails."""
    p = _Parser(text, lenient, lenient, True)
    v = p.value()
    p.ws()
    if p.i != len(text):
        raise ParseError("trailing content")
    return v


def _get(obj, key):
    found = None
    for k, v in obj[1]:
        if k == key:
            found = v
    return found


def _num(v, bits):
    """(ok, value) for an integer or quoted integer field; absent/null -> (True, None)."""
    if v is None or v[0] == "null":
        return True, None
    lo, hi = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1
    if v[0] == "int":
        n = v[1]
    elif v[0] == "str" and INT_TEXT.match(v[1]):
        n = int(v[1])
    else:
        return False, None
    return (lo <= n <= hi), (n if lo <= n <= hi else None)


def to_json(x):
    """Compact JSON of a parsed value (object keys sorted, the last duplicate winning)."""
    import json

    kind = x[0]
    if kind == "str":
        return json.dumps(x[1], ensure_ascii=False)
    if kind == "int":
        return str(x[1])
    if kind == "num":
        return x[1]
    if kind == "bool":
        return "true" if x[1] else "false"
    if kind == "null":
        return "null"
    if kind == "arr":
        return "[" + ",".join(to_json(v) for v in x[1]) + "]"
    fields = dict(x[1])
    return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{to_json(fields[k])}" for k in sorted(fields)) + "}"


def text_of(raw):
    return None if raw is None else raw.decode("utf-8", "replace")


def lenient(text):
    """(reason, deviceId, temperature, latitude, longitude, time) by the main ingest's rules."""
    if text is None or text == "":
        return ("empty", None, None, None, None, None)
    try:
        v = parse(text)
    except (ParseError, IndexError, ValueError):
        return ("not_json", None, None, None, None, None)
    if v[0] != "obj":
        return ("not_json", None, None, None, None, None)
    dev = _get(v, "deviceId")
    if dev is None or dev[0] != "str":
        return ("no_device", None, None, None, None, None)
    loc = _get(v, "location")
    if loc is None or loc[0] != "obj":
        return ("no_location", None, None, None, None, None)
    ok_t, t = _num(_get(v, "temperature"), 32)
    ok_a, a = _num(_get(loc, "latitude"), 64)
    ok_o, o = _num(_get(loc, "longitude"), 64)
    ok_s, s = _num(_get(v, "time"), 64)
    if not (ok_t and ok_a and ok_o and ok_s):
        return ("bad_number", None, None, None, None, None)
    return (None, dev[1], 0 if t is None else t, a, o, 0 if s is None else s)


def typed(text):
    """(deviceId, temperature, latitude, longitude, time) by the typed schema's rules."""
    none = (None, None, None, None, None)
    if not text:
        return none
    try:
        p = _Parser(text, False, False, True)
        v = p.value()
        p.ws()
        if p.i != len(text):
            raise ParseError("trailing content")
    except (ParseError, IndexError, ValueError):
        return none
    if v[0] != "obj":
        return none

    def lit(x, bits):
        if x is not None and x[0] == "int" and -(2 ** (bits - 1)) <= x[1] < 2 ** (bits - 1):
            return x[1]
        return None

    dev = _get(v, "deviceId")
    loc = _get(v, "location")
    lat = lon = None
    if loc is not None and loc[0] == "obj":
        lat, lon = lit(_get(loc, "latitude"), 64), lit(_get(loc, "longitude"), 64)
    return (dev[1] if dev is not None and dev[0] == "str" else None, lit(_get(v, "temperature"), 32),
            lat, lon, lit(_get(v, "time"), 64))


def utc_text(sec):
    """UTC text of an epoch second; None outside years 1 to 9999."""
    if not -62135596800 <= sec <= 253402300799:
        return None
    d = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sec)
    return d.strftime("%Y-%m-%dT%H:%M:%S") + ".000"


def stored_row(text):
    r = lenient(text)
    if r[0] is not None:
        return None
    _, dev, t, a, o, s = r
    return {
        "rowkey": f"{dev}_{s}", "rawValue": text, "deviceId": dev, "temperature": str(t),
        "latitude": "null" if a is None else str(a), "longitude": "null" if o is None else str(o),
        "time": utc_text(s),
    }


def cell_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not INT_TEXT.match(t):
        return None
    n = int(t)
    return n if -(2 ** 31) <= n < 2 ** 31 else None


def counted_second(rowkey):
    if rowkey is None or "_" not in rowkey:
        return None
    tail = rowkey.rsplit("_", 1)[1]
    if not INT_TEXT.match(tail):
        return None
    n = int(tail)
    if not -(2 ** 63) <= n < 2 ** 63 or n == 0:
        return None
    return n


def nearest_rank(sorted_values, q):
    n = len(sorted_values)
    return sorted_values[max(1, math.ceil(q * n)) - 1]


def envelope_row(text):
    """Stored row of a wrapped-format message, or None when rejected."""
    if not text:
        return None
    try:
        v = parse(text)
    except (ParseError, IndexError, ValueError):
        return None
    if v[0] != "obj":
        return None
    data = _get(v, "data")
    if data is None or data[0] != "obj":
        return None
    dev, loc = _get(data, "deviceId"), _get(data, "location")
    if dev is None or dev[0] != "str" or loc is None or loc[0] != "obj":
        return None
    ok_t, t = _num(_get(data, "temperature"), 32)
    ok_s, s = _num(_get(data, "time"), 64)
    if not (ok_t and ok_s):
        return None
    t, s = 0 if t is None else t, 0 if s is None else s

    def coord(x):
        if x is None or x[0] == "null":
            return "null"
        if x[0] == "str":
            return x[1]
        if x[0] in ("int", "num"):
            return x[2]
        return to_json(x)

    return {"rowkey": f"{dev[1]}_{s}", "rawValue": text, "deviceId": dev[1], "temperature": str(t),
            "latitude": coord(_get(loc, "latitude")), "longitude": coord(_get(loc, "longitude")),
            "time": utc_text(s)}
