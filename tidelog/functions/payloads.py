"""Decoding and encoding of JSON payloads as JVM-side column expressions.

Payloads are flat JSON objects (`{"country":"brazil","amount":100.5}`).
Spark's JSON readers are lenient in ways that change results: `from_json`
turns `null`, `{}` and broken text into the same all-NULL struct, ignores
unknown fields and accepts trailing garbage.  The decoders here apply strict
rules instead:

* a payload must be exactly one flat JSON object (checked with an anchored
  regular expression of the JSON grammar for objects of scalars);
* only the declared fields may appear; a repeated field keeps its last value;
* a missing field takes its default, an explicit `null` stays NULL;
* a number beyond the range of doubles is bad, as it could not be written back;
* each field has a kind: `text` (a JSON string), `number` (a JSON number or a
  quoted one), `integer` (a JSON integer) or `scalar text` (a string, or a
  number kept as its text).

Every decoder returns a struct with the decoded fields and an `error` text,
NULL for good rows, so callers can route bad rows to a quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WS = r"[ \t\n\r]*"
JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
JSON_INTEGER = r"^-?(?:0|[1-9][0-9]*+)\z"
JSON_SCALAR = f"(?:{JSON_STRING}|{JSON_NUMBER}|true|false|null)"
_MEMBER = f"{JSON_STRING}{WS}:{WS}{JSON_SCALAR}"
FLAT_OBJECT = f"^{WS}\\{{{WS}(?:{_MEMBER}{WS}(?:,{WS}{_MEMBER}{WS})*+)?\\}}{WS}\\z"
JSON_NULL = f"^{WS}null{WS}\\z"
NUMBER_TEXT = f"^{JSON_NUMBER}\\z"

TEXT = "text"
NUMBER = "number"
INTEGER = "integer"
SCALAR_TEXT = "scalar text"


@dataclass(frozen=True)
class Field:
    """A payload field: its JSON name, kind, and values when missing or null."""

    name: str
    kind: str
    missing: object = None
    null: object = None


@dataclass(frozen=True)
class PayloadSchema:
    """A flat payload: its fields and whether empty or `null` text deletes."""

    name: str
    fields: tuple[Field, ...]
    tombstones: bool = True


# Sales: country text defaulting to '' and amount defaulting to 0.0.
SALES = PayloadSchema(
    "sales", (Field("country", TEXT, missing=""), Field("amount", NUMBER, missing=0.0))
)
# Merchant click: the place clicked, '' when missing; numbers keep their text.
CLICK = PayloadSchema("click", (Field("place", SCALAR_TEXT, missing=""),))
# Station reading: temperature defaults to 0.0 and timestamp to 0, also when null.
TEMPERATURE = PayloadSchema(
    "temperature",
    (
        Field("station", TEXT),
        Field("temperature", NUMBER, missing=0.0, null=0.0),
        Field("timestamp", INTEGER, missing=0, null=0),
    ),
    tombstones=False,
)

_SPARK_TYPE = {TEXT: "string", SCALAR_TEXT: "string", NUMBER: "double", INTEGER: "bigint"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_tombstone(value: Column | str) -> Column:
    """A NULL value, the empty text or the JSON literal `null` deletes a key."""
    v = _col(value)
    return v.isNull() | (v == F.lit("")) | v.rlike(JSON_NULL)


_MEMBERS = f"[{{,]{WS}({JSON_STRING}){WS}:{WS}({JSON_SCALAR})"


def _member_token(keys: Column, tokens: Column, name: str) -> Column:
    """Raw JSON text of the last member called `name`; '' when absent."""
    from_end = F.array_position(F.reverse(keys), F.lit(f'"{name}"')).cast("int")
    return F.when(from_end > 0, F.element_at(tokens, -from_end)).otherwise(F.lit(""))


def _string_text(token: Column) -> Column:
    """Text of a JSON string token, with escapes resolved."""
    plain = F.substring(token, F.lit(2), F.length(token) - F.lit(2))
    return F.when(
        token.contains("\\"), F.try_variant_get(F.try_parse_json(token), "$", "string")
    ).otherwise(plain)


def _member_names(keys: Column, v: Column) -> Column:
    """Quoted member names with escapes resolved, so that `"\\u0061"` is the name `"a"`."""

    def resolved(key: Column) -> Column:
        return F.coalesce(F.concat(F.lit('"'), _string_text(key), F.lit('"')), key)

    return F.when(v.contains("\\"), F.transform(keys, resolved)).otherwise(keys)


def _finite(text: Column) -> Column:
    """Whether the text is a JSON number within the range of doubles."""
    return text.rlike(NUMBER_TEXT) & (F.abs(text.try_cast("double")) < F.lit(float("inf")))


def _decode_field(token: Column, field: Field) -> tuple[Column, Column]:
    """(value, error) for one member token of the given field."""
    is_absent = token == F.lit("")
    is_null = token == F.lit("null")
    is_string = token.startswith('"')
    is_number = token.rlike(NUMBER_TEXT)
    missing = F.lit(field.missing).cast(_SPARK_TYPE[field.kind])
    null = F.lit(field.null).cast(_SPARK_TYPE[field.kind])
    if field.kind == TEXT:
        value = F.when(is_string, _string_text(token))
        bad = ~is_string
        reason = f"{field.name} is not text"
    elif field.kind == SCALAR_TEXT:
        value = F.when(is_string, _string_text(token)).when(is_number, token)
        bad = ~(is_string | is_number)
        reason = f"{field.name} is not text or a number"
    elif field.kind == NUMBER:
        inner = _string_text(token)
        text = F.when(is_string, inner).otherwise(token)
        ok = F.coalesce(_finite(text), F.lit(False))
        value = F.when(ok, text.try_cast("double"))
        bad = ~ok
        reason = f"{field.name} is not a number of double range"
    elif field.kind == INTEGER:
        wide = token.try_cast("bigint")
        ok = token.rlike(JSON_INTEGER) & wide.isNotNull()
        value = F.when(ok, wide)
        bad = ~ok
        reason = f"{field.name} is not a 64-bit integer"
    else:
        raise ValueError(f"unknown field kind {field.kind!r}")
    decoded = F.when(is_absent, missing).when(is_null, null).otherwise(value)
    error = F.when(~is_absent & ~is_null & bad, F.lit(reason))
    return decoded, error


def decode_payload(value: Column | str, schema: PayloadSchema) -> Column:
    """Decode payload text into `struct<tombstone, <fields>..., error>`.

    Tombstones have `tombstone = true` and NULL fields.  Bad rows have NULL
    fields and a non-empty `error`.  For schemas without tombstones, empty and
    `null` payloads are bad rows.  On DataFrames prefer `decode_payload_frame`,
    which evaluates each expression once per row.
    """
    cols = _stages(_col(value))
    tokens = {f.name: _member_token(cols["keys"], cols["tokens"], f.name) for f in schema.fields}
    fields = {f.name: _decode_field(tokens[f.name], f) for f in schema.fields}
    error = _error(cols["tomb"], cols["valid"], cols["keys"], fields, schema)
    return _struct(cols["tomb"], error, {n: d for n, (d, _) in fields.items()}, schema)


def decode_payload_frame(df: DataFrame, value: str, schema: PayloadSchema) -> DataFrame:
    """Add the decoded payload of column `value` as columns `tombstone`,
    one per field, and `error`.

    The work is staged in projections, each step reading the columns of the
    one before, so the grammar check, the member scan and every field's
    decoding run once per row instead of once per reference.  The result
    leaves through a one-row `inline`: Catalyst does not push later filters on
    generated columns below it, so a filter such as `error IS NULL` cannot copy
    the whole decoding into the filter.
    """

    def c(name: str) -> Column:
        return F.col(f"_p_{name}")

    out = df.withColumns({f"_p_{k}": v for k, v in _stages(F.col(value)).items()})
    out = out.withColumns(
        {f"_p_tok_{f.name}": _member_token(c("keys"), c("tokens"), f.name) for f in schema.fields}
    )
    decoded = {}
    for f in schema.fields:
        d, e = _decode_field(c(f"tok_{f.name}"), f)
        decoded[f"_p_val_{f.name}"] = d
        decoded[f"_p_err_{f.name}"] = e
    out = out.withColumns(decoded)
    fields = {f.name: (c(f"val_{f.name}"), c(f"err_{f.name}")) for f in schema.fields}
    out = out.withColumn("_p_error", _error(c("tomb"), c("valid"), c("keys"), fields, schema))
    values = {f.name: c(f"val_{f.name}") for f in schema.fields}
    struct = _struct(c("tomb"), c("error"), values, schema)
    return out.select(*df.columns, F.inline(F.array(struct)))


def _stages(v: Column) -> dict[str, Column]:
    tomb = is_tombstone(v)
    valid = ~tomb & v.rlike(FLAT_OBJECT)
    return {
        "tomb": tomb,
        "valid": valid,
        "keys": F.when(valid, _member_names(F.regexp_extract_all(v, F.lit(_MEMBERS), 1), v)),
        "tokens": F.when(valid, F.regexp_extract_all(v, F.lit(_MEMBERS), 2)),
    }


def _error(
    tomb: Column, valid: Column, keys: Column, fields: dict[str, tuple[Column, Column]], schema: PayloadSchema
) -> Column:
    allowed = F.array(*[F.lit(f'"{f.name}"') for f in schema.fields])
    unknown = F.array_except(keys, allowed)
    structure_error = (
        F.when(tomb, F.lit(None if schema.tombstones else "payload is absent"))
        .when(~valid, F.lit("payload is not one flat JSON object"))
        .when(F.size(unknown) > 0, F.concat(F.lit("unknown field "), F.try_element_at(unknown, F.lit(1))))
    )
    error = F.coalesce(structure_error, *[e for _, e in fields.values()])
    return F.when(~tomb, error) if schema.tombstones else error


def _struct(tomb: Column, error: Column, values: dict[str, Column], schema: PayloadSchema) -> Column:
    good = error.isNull() & ~tomb
    parts = [tomb.alias("tombstone") if schema.tombstones else F.lit(False).alias("tombstone")]
    parts += [F.when(good, values[f.name]).alias(f.name) for f in schema.fields]
    parts.append(error.alias("error"))
    return F.struct(*parts)


def encode_payload(fields: dict[str, Column], deleted: Column | None = None) -> Column:
    """Encode fields as one JSON object, NULL written as JSON `null`.

    When `deleted` is true the payload stays absent (SQL NULL), as a tombstone.
    """
    body = F.to_json(
        F.struct(*[c.alias(n) for n, c in fields.items()]), {"ignoreNullFields": "false"}
    )
    return body if deleted is None else F.when(~deleted, body)
