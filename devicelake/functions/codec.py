"""JSON message decoders and the message encoder.

Three decoders cover the message formats the topics carry:

* :func:`decode_lenient` — the main ingest's rules. Accepts a JSON object (single
  quotes, unquoted names and comments allowed) with a string ``deviceId``, a
  ``location`` object and integer (or quoted integer) numbers; anything else is
  rejected with one reason.
* :func:`decode_typed` — the typed reading schema: wrong or missing fields become
  null and no record is rejected.
* :func:`decode_envelope` — the documented wrapped format ``{"data": {...}}`` whose
  coordinates are decimal degrees.

Each decoder parses the text once with ``from_json`` into a VARIANT, so the JSON type
of every field is known exactly (a quoted ``"12"`` is a STRING, ``12`` a BIGINT,
``12.5`` a DECIMAL) without a Python UDF; text that is not exactly one JSON value
parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicelake.functions.text import integer_value

# Parser options of the main ingest: the lenient JSON syntax its producers use.
LENIENT_JSON = {
    "allowUnquotedFieldNames": "true",
    "allowComments": "true",
    "allowSingleQuotes": "true",
}
# Parser options of the typed decoder: single-quoted strings only.
TYPED_JSON = {"allowSingleQuotes": "true"}

# Rejection reasons of the main ingest, in the order they are tested.
REASONS = ("empty", "not_json", "no_device", "no_location", "bad_number")

def bind(value: Column, body) -> Column:
    """``body(v)`` with ``value`` computed once: a one-element ``transform`` binds it to a
    lambda variable, so an expression that uses the parsed message many times parses
    the text once per row."""
    return F.transform(F.array(value), body)[0]


def _parse_wrapped(text: Column, options: dict) -> Column:
    """The text parsed as the array ``[<text>\n,0]`` of VARIANTs.

    Trailing content after the text's value (a second value, stray characters) breaks
    the array or adds elements, while a trailing ``//`` comment ends at the newline.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("\n,0]")), "ARRAY<VARIANT>", options)


def _single(wrapped: Column) -> Column:
    """The text's single top-level JSON value; null when it is not exactly one value."""
    single = (F.size(wrapped) == 2) & (F.to_json(F.get(wrapped, 1)) == "0")
    return F.when(single, F.get(wrapped, 0))


def _parse(text: Column, options: dict) -> Column:
    """The text's single top-level JSON value as a VARIANT (null if not exactly one)."""
    return bind(_parse_wrapped(text, options), _single)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _sub(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _is_absent(v: Column) -> Column:
    """Field missing or JSON null."""
    return v.isNull() | (_vtype(v) == "VOID")


def _integer_literal(v: Column, bits: int) -> Column:
    """Value of an unquoted JSON integer literal within ``bits``; else null."""
    target = "int" if bits == 32 else "bigint"
    return F.when(_vtype(v) == "BIGINT", F.try_variant_get(v, "$", target))


def _integer_or_quoted(v: Column, bits: int) -> Column:
    """Value of a JSON integer or a quoted integer within ``bits``; else null."""
    text = F.try_variant_get(v, "$", "string")
    return F.coalesce(
        _integer_literal(v, bits),
        F.when(_vtype(v) == "STRING", integer_value(text, bits)),
    )


def _json_integer(js: Column, bits: int) -> Column:
    """Value of a field given as its JSON text: an integer literal or a quoted integer
    within ``bits``; else null."""
    target = "int" if bits == 32 else "bigint"
    inner = F.regexp_extract(js, r'^"([+-]?[0-9]+)"$', 1)
    return F.when(js.rlike(r"^-?[0-9]+$"), js.try_cast(target)).when(
        js.rlike(r'^"[+-]?[0-9]+"$'), inner.try_cast(target)
    )


def _present(js: Column) -> Column:
    """The field is there and not JSON null."""
    return js.isNotNull() & (js != "null")


def decode_lenient(text: Column) -> Column:
    """Decode a flat message by the main ingest's rules.

    Returns a struct ``reason, deviceId, temperature, latitude, longitude, time``.
    ``reason`` is null for an accepted message, else the first rejection reason that
    applies (see :data:`REASONS`). For accepted messages a missing ``temperature`` or
    ``time`` is 0 and a missing coordinate is null.

    Each field's JSON text is taken once from the parsed VARIANT and classified with
    patterns: ``"..."`` is a string, ``{...}`` an object, digits an integer literal.
    """
    parsed = _parse(text, LENIENT_JSON)
    return bind(parsed, lambda v: bind(_lenient_texts(text, v), lambda p: _lenient_fields(text, p)))


def _number_text(text: Column, field: Column) -> Column:
    """A field's JSON text. ``12.0`` would be printed as ``12``, but is no integer literal."""
    whole_fraction = text.contains(".0") & _vtype(field).startswith("DECIMAL")
    return F.when(whole_fraction, F.lit("fraction")).otherwise(F.to_json(field))


def _lenient_texts(text: Column, v: Column) -> Column:
    """Whether the value is an object, the raw device id, and each field's JSON text."""
    return F.struct(
        _is_object(v).alias("obj"),
        _sub(v, "$.deviceId").alias("dev"),
        F.to_json(_sub(v, "$.deviceId")).alias("dev_js"),
        _number_text(text, _sub(v, "$.temperature")).alias("temp_js"),
        F.to_json(_sub(v, "$.location")).alias("loc_js"),
        _number_text(text, _sub(v, "$.location.latitude")).alias("lat_js"),
        _number_text(text, _sub(v, "$.location.longitude")).alias("lon_js"),
        _number_text(text, _sub(v, "$.time")).alias("time_js"),
    )


def _lenient_fields(text: Column, p: Column) -> Column:
    temp_v = _json_integer(p["temp_js"], 32)
    lat_v = _json_integer(p["lat_js"], 64)
    lon_v = _json_integer(p["lon_js"], 64)
    time_v = _json_integer(p["time_js"], 64)

    def bad(js: Column, value: Column) -> Column:
        return _present(js) & value.isNull()

    reason = (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(~p["obj"], F.lit("not_json"))
        .when(~F.coalesce(p["dev_js"].startswith('"'), F.lit(False)), F.lit("no_device"))
        .when(~F.coalesce(p["loc_js"].startswith("{"), F.lit(False)), F.lit("no_location"))
        .when(
            bad(p["temp_js"], temp_v) | bad(p["lat_js"], lat_v) | bad(p["lon_js"], lon_v)
            | bad(p["time_js"], time_v),
            F.lit("bad_number"),
        )
    )
    return F.struct(
        reason.alias("reason"),
        F.try_variant_get(p["dev"], "$", "string").alias("deviceId"),
        F.coalesce(temp_v, F.lit(0)).alias("temperature"),
        lat_v.alias("latitude"),
        lon_v.alias("longitude"),
        F.coalesce(time_v, F.lit(0).cast("bigint")).alias("time"),
    )


def decode_typed(text: Column) -> Column:
    """Decode a flat message against the typed reading schema.

    Returns a struct ``deviceId STRING, temperature INT, latitude BIGINT,
    longitude BIGINT, time BIGINT``. Text that is not a JSON object gives all nulls;
    otherwise each field keeps its value only when it has the declared JSON type
    (a string id, integer literals in range) and is null otherwise.
    """
    parsed = _parse(text, TYPED_JSON)
    return bind(parsed, _typed_fields)


def _typed_fields(v: Column) -> Column:
    ok = _is_object(v)
    loc = _sub(v, "$.location")
    loc_ok = ok & _is_object(loc)
    dev = _sub(v, "$.deviceId")
    return F.struct(
        F.when(ok & (_vtype(dev) == "STRING"), F.try_variant_get(dev, "$", "string")).alias("deviceId"),
        F.when(ok, _integer_literal(_sub(v, "$.temperature"), 32)).alias("temperature"),
        F.when(loc_ok, _integer_literal(_sub(loc, "$.latitude"), 64)).alias("latitude"),
        F.when(loc_ok, _integer_literal(_sub(loc, "$.longitude"), 64)).alias("longitude"),
        F.when(ok, _integer_literal(_sub(v, "$.time"), 64)).alias("time"),
    )


def _json_value_text(v: Column) -> Column:
    """Text of a JSON value: string contents without quotes, other values as JSON."""
    return F.when(_is_absent(v), F.lit("null")).otherwise(F.try_variant_get(v, "$", "string"))


# A JSON number literal.
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _coordinate_text(text: Column, v: Column, name: str) -> Column:
    """A coordinate's text: string contents, or a number exactly as written.

    A parsed number keeps only its value. So the message is parsed once more with the numbers of
    all fields of that name in quotes, and the text is taken from the same place. Should the quotes
    fall inside a string and spoil the message, the value's own text is kept.
    """
    named = rf"""(?<![\\\w])(["']?{name}["']?\s*:\s*)({_NUMBER})(?=\s*[,}}/])"""
    quoted = F.regexp_replace(text, named, '$1"$2"')
    written = F.try_variant_get(_parse(quoted, LENIENT_JSON), f"$.data.location.{name}", "string")
    is_number = F.coalesce(
        _vtype(v).startswith("DECIMAL") | _vtype(v).isin("BIGINT", "DOUBLE", "FLOAT"), F.lit(False)
    )
    plain = _json_value_text(v)
    exact = bind(written, lambda w: F.when(w.try_cast("double") == F.try_variant_get(v, "$", "double"), w).otherwise(plain))
    return F.when(is_number, exact).otherwise(plain)


def decode_envelope(text: Column) -> Column:
    """Decode the documented wrapped format ``{"data": {...}}``.

    Returns a struct ``reason, deviceId, temperature, latitude, longitude, time`` where
    the coordinates are text (decimal degrees are kept as text, an absent coordinate is
    the text ``null``). ``reason`` is null when accepted: ``data`` must be an object
    holding a string ``deviceId`` and a ``location`` object, and ``temperature`` and
    ``time`` integers, quoted integers or absent (then 0).
    """
    parsed = _parse(text, LENIENT_JSON)
    return bind(parsed, lambda v: bind(
        F.struct(
            _is_object(v).alias("obj"),
            _sub(v, "$.data").alias("data"),
            _sub(v, "$.data.deviceId").alias("dev"),
            _sub(v, "$.data.temperature").alias("temp"),
            _sub(v, "$.data.location").alias("loc"),
            _sub(v, "$.data.time").alias("tm"),
        ),
        lambda p: _envelope_fields(text, p),
    ))


def _envelope_fields(text: Column, p: Column) -> Column:
    dev, temp, loc, tm, data = p["dev"], p["temp"], p["loc"], p["tm"], p["data"]
    temp_v = _integer_or_quoted(temp, 32)
    time_v = _integer_or_quoted(tm, 64)
    reason = (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(~p["obj"], F.lit("not_json"))
        .when(~_is_object(data), F.lit("no_data"))
        .when(F.coalesce(_vtype(dev) != "STRING", F.lit(True)), F.lit("no_device"))
        .when(~F.coalesce(_vtype(loc).startswith("OBJECT"), F.lit(False)), F.lit("no_location"))
        .when(
            (~_is_absent(temp) & temp_v.isNull()) | (~_is_absent(tm) & time_v.isNull()),
            F.lit("bad_number"),
        )
    )
    return F.struct(
        reason.alias("reason"),
        F.try_variant_get(dev, "$", "string").alias("deviceId"),
        F.coalesce(temp_v, F.lit(0)).alias("temperature"),
        _coordinate_text(text, _sub(loc, "$.latitude"), "latitude").alias("latitude"),
        _coordinate_text(text, _sub(loc, "$.longitude"), "longitude").alias("longitude"),
        F.coalesce(time_v, F.lit(0).cast("bigint")).alias("time"),
    )


def top_level_fields(text: Column) -> Column:
    """Sorted distinct top-level field names of a standard-syntax JSON object, else null."""
    # parse_json accepts only standard syntax and the whole text must be one value.
    is_object = F.try_parse_json(text).isNotNull() & text.rlike(r"^\s*\{")
    return F.when(is_object, F.array_sort(F.array_distinct(F.json_object_keys(text))))


def encode_reading(
    device_id: Column, temperature: Column, latitude: Column, longitude: Column, time: Column
) -> Column:
    """Compact JSON of a reading in the ingest's field order.

    ``{"deviceId":..,"temperature":..,"location":{"latitude":..,"longitude":..},"time":..}``;
    a null coordinate is left out of ``location``, which is always present.
    """
    return F.to_json(
        F.struct(
            device_id.alias("deviceId"),
            temperature.alias("temperature"),
            F.struct(latitude.alias("latitude"), longitude.alias("longitude")).alias("location"),
            time.alias("time"),
        )
    )


def encode_wrapped(device_id: Column, temperature: Column, latitude: Column, longitude: Column, time: Column) -> Column:
    """Compact JSON of a reading in the documented wrapped format, from the cells the ingest stores.

    ``{"data":{"deviceId":..,"temperature":..,"location":{"latitude":"..","longitude":".."},"time":".."}}``;
    a coordinate whose cell is the text ``null`` is left out of ``location``.
    """
    location = F.struct(F.nullif(latitude, F.lit("null")).alias("latitude"), F.nullif(longitude, F.lit("null")).alias("longitude"))
    reading = F.struct(device_id.alias("deviceId"), temperature.alias("temperature"), location.alias("location"), time.cast("string").alias("time"))
    return F.to_json(F.struct(reading.alias("data")))


def with_lenient(df: DataFrame, text: str, out: str = "m") -> DataFrame:
    """``df`` plus column ``out``: :func:`decode_lenient` of column ``text``.

    Built in stacked projections so the text is parsed once per row and the per-field
    classification stays in generated code: the parse, a one-row ``inline`` that
    exposes each field's JSON text (filters on the result are not pushed below it, so
    the parse is never repeated in a filter), and the final struct.
    """
    from devicelake.session import prepare

    prepare(df.sparkSession)
    cols = df.columns
    names = ("obj", "dev", "dev_js", "temp_js", "loc_js", "lat_js", "lon_js", "time_js")
    wrapped = df.select("*", _parse_wrapped(F.col(text), LENIENT_JSON).alias("_a"))
    parsed = wrapped.select(*cols, _single(F.col("_a")).alias("_v"))
    texts = _lenient_texts(F.col(text), F.col("_v"))
    fields = parsed.select(*cols, F.inline(F.array(F.struct(*[texts[n].alias(f"_{n}") for n in names]))))
    p = F.struct(*[F.col(f"_{n}").alias(n) for n in names])
    return fields.select(*cols, _lenient_fields(F.col(text), p).alias(out))
