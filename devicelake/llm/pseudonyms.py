"""Format-preserving pseudonyms for personal data.

Validated values are replaced by others of the same format under a keyed permutation, so
equal values get equal pseudonyms in every document, while without the key nobody can tell
which value stood there. The permutation is a Feistel network over the number of values a
format has; a result outside that range is permuted again until it falls inside.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.session import ship_package

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"

EMAIL = re.compile(r"(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", re.ASCII)
# What the kinds below have in common; most texts have none of it and are not searched further.
NUMBER = re.compile(r"[0-9+(][0-9 ().,/-]{6}|[0-9]/[0-9]{1,2}/[0-9]{4}|[0-9A-Fa-f]:[0-9A-Fa-f]{0,4}:|[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}", re.ASCII)
# One alternative for each kind of value. Longer numbers, words and versions are not entered.
NUMBERS = re.compile(
    r"(?P<date>(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|(?<!/)\d{4}/\d{1,2}/\d{1,2}(?!/)|\d{1,2}/\d{1,2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d-]))"
    r"|(?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))"
    r"|(?P<address6>(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:){2,7}(?:(?::[0-9A-Fa-f]{1,4}){1,5}|[0-9A-Fa-f]{1,4}|:)(?![\w:]))"
    r"|(?P<account>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\w-]))"
    r"|(?P<card>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))",
    re.ASCII,
)


def permuted(key: bytes, kind: str, value: int, size: int) -> int:
    """A keyed bijection of ``range(size)``, other for each ``kind``."""
    half = isqrt(size - 1) + 1
    while True:
        a, b = divmod(value, half)
        for k in range(ROUNDS):
            code = hmac.digest(key, f"{kind}:{size}:{k}:{b}".encode(), hashlib.sha256)
            a, b = b, (a + int.from_bytes(code[:16], "big")) % half
        value = a * half + b
        if value < size:
            return value


def _characters(key: bytes, kind: str, text: str) -> str:
    """Letters and digits permuted together, each staying a small letter, capital or digit."""
    sets = [DIGITS if c in DIGITS else LETTERS if c in LETTERS else LETTERS.upper() if c in LETTERS.upper() else None for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets, strict=True):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    shape = "".join("-" if s is None else s[0] for s in sets if s)
    value, out = permuted(key, kind + shape, value, size) if size > 1 else 0, []
    for c, s in zip(reversed(text), reversed(sets), strict=True):
        if s:
            value, k = divmod(value, len(s))
        out.append(s[k] if s else c)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits``."""
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refilled(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c in DIGITS else c for c in shape)


def _email(key: bytes, text: str) -> str:
    """The name before the @ permuted, alike for all ways to capitalise it."""
    name, _, host = text.partition("@")
    new = _characters(key, "email", name.lower())
    return "".join(b.upper() if a.isupper() else b for a, b in zip(name, new, strict=True)) + "@" + host


def _date(key: bytes, text: str) -> str | None:
    """Another day in the same notation. Where both readings are possible, the day stands before the month."""
    mark = re.search(r"\D", text)[0]
    parts = text.split(mark)
    for order in ((0, 1, 2),) if len(parts[0]) == 4 else ((2, 1, 0), (2, 0, 1)):
        try:
            day = datetime.date(*[int(parts[k]) for k in order]).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        new = datetime.date.fromordinal(FIRST_DAY + permuted(key, "date", day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1))
        width = 2 if all(len(p) > 1 for p in parts) else 1
        for k, value in zip(order, (new.year, new.month, new.day), strict=True):
            parts[k] = f"{value:0{width}}"
        return mark.join(parts)
    return None


def _address(key: bytes, text: str) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permuted(key, "address", int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))


def _address6(key: bytes, text: str) -> str | None:
    try:
        value = int(ipaddress.IPv6Address(text))
    except ValueError:
        return None
    return str(ipaddress.IPv6Address(permuted(key, "address6", value, 1 << 128)))


def _account(key: bytes, text: str) -> str | None:
    """An international bank account number of the same country, with valid check digits."""
    plain = text.replace(" ", "")
    if _remainder(plain[4:] + plain[:4]) != 1:
        return None
    body = _characters(key, "account" + plain[:2], plain[4:])
    new = iter(f"{plain[:2]}{98 - _remainder(body + plain[:2] + '00'):02}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def _remainder(account: str) -> int:
    """Remainder of division by 97, with letters read as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account)) % 97


def _social(key: bytes, text: str) -> str | None:
    """Social security numbers: areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = map(int, text.split("-"))
    if not 0 < area < 900 or area == 666 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permuted(key, "social", value, 898 * 99 * 9999), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _phone(key: bytes, text: str) -> str | None:
    country = re.match(r"(?:\+\d{1,3})?", text)[0]
    digits = re.sub(r"\D", "", text[len(country) :])
    if not 7 <= len(digits) <= 14:
        return None
    return country + _refilled(text[len(country) :], _characters(key, "phone" + country, digits))


def _card(key: bytes, text: str) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _characters(key, "card", digits[:-1])
    return _refilled(text, body + luhn_digit(body))


KINDS: dict[str, Callable[[bytes, str], str | None]] = {
    "email": _email, "date": _date, "address": _address, "address6": _address6, "account": _account, "social": _social, "phone": _phone, "card": _card}


def pseudonymised(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with valid values replaced, and their number by kind."""
    counts = dict.fromkeys(KINDS, 0)

    def swap(m: re.Match) -> str:
        new = _replacement(m.lastgroup, m[0], key)
        if new is None:
            return m[0]
        counts[m.lastgroup] += 1
        return new

    if "@" in text:
        text = EMAIL.sub(swap, text)
    if NUMBER.search(text):
        text = NUMBERS.sub(swap, text)
    return text, counts


@lru_cache(maxsize=50_000)
def _replacement(kind: str, text: str, key: bytes) -> str | None:
    return KINDS[kind](key, text)


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """``doc_id, text`` with personal data replaced, and ``n_<kind>`` for each kind of value.

    E-mail names, dates of 1900 to 2099, IP addresses, phone numbers (international, or of ten
    digits in groups), social security numbers, and bank account (IBAN) and card numbers with valid
    check digits keep their format; values that fail validation stay as they are. A null text
    stays null, and texts of any length are searched whole. Every row is treated by itself; other columns are
    ignored. Whoever holds ``key`` can compute pseudonyms, so it belongs in a secret store.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                done = [(None, dict.fromkeys(KINDS, 0)) if t is None else pseudonymised(t, key) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([t for t, _ in done], pa.string()), *[pa.array([c[k] for _, c in done], pa.int64()) for k in KINDS]],
                    names=["doc_id", "text", *[f"n_{k}" for k in KINDS]])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text string, " + ", ".join(f"n_{k} long" for k in KINDS))
