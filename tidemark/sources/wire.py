"""Wire format of the retail topics.

A message value is: byte 0 = 0x00 (magic), bytes 1-4 = schema id
(big-endian unsigned), then the body (UTF-8 JSON text). Everything here is a
native column expression: no per-row Python and no registry client per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_BYTES = 5


def _v(value: str = "value") -> Column:
    return F.col(value)


def schema_id(value: str = "value") -> Column:
    """Schema id from bytes 2-5 (1-based); null when value is null or shorter than 5 bytes."""
    v = _v(value)
    sid = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")
    return F.when(F.length(v) >= HEADER_BYTES, sid)


def payload_size(value: str = "value") -> Column:
    """Body size in bytes (value length minus the header, floored at 0); null for a null value."""
    v = _v(value)
    return F.when(v.isNotNull(), F.greatest(F.length(v) - HEADER_BYTES, F.lit(0))).cast("int")


def has_header(value: str = "value") -> Column:
    """Value present, at least 5 bytes long and first byte 0x00."""
    v = _v(value)
    return (v.isNotNull() & (F.length(v) >= HEADER_BYTES)
            & (F.hex(F.substring(v, 1, 1)) == F.lit("00")))


def body_bytes(value: str = "value") -> Column:
    return F.expr(f"substring(`{value}`, {HEADER_BYTES + 1})")


def body_text(value: str = "value") -> Column:
    return body_bytes(value).cast("string")


def json_object(text: Column) -> Column:
    """The one JSON object that ``text`` holds, as a variant; null for anything else.

    The parser stops after the first value, so the text is put into an array
    before its own digest: only a single complete value leaves the digest second.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))
    whole = F.try_variant_get(listed, "$[1]", "string") == F.md5(text)
    return F.when(text.rlike(r"^\s*\{") & whole, F.try_variant_get(listed, "$[0]", "variant"))


def body_is_json_object(value: str = "value") -> Column:
    """Body is valid UTF-8 holding exactly one JSON object."""
    valid = F.expr(f"is_valid_utf8(substring(`{value}`, {HEADER_BYTES + 1}))")
    return F.coalesce(valid, F.lit(False)) & json_object(body_text(value)).isNotNull()


def decodable(value: str = "value") -> Column:
    """Header valid and body one JSON object."""
    return has_header(value) & body_is_json_object(value)


def reject_reason(value: str = "value") -> Column:
    """First failing check, or null for a decodable message."""
    v = _v(value)
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(F.length(v) < HEADER_BYTES, F.lit("short_value"))
            .when(F.hex(F.substring(v, 1, 1)) != F.lit("00"), F.lit("bad_magic"))
            .when(~body_is_json_object(value), F.lit("bad_json")))


def bronze_columns(df: DataFrame) -> DataFrame:
    """Bronze envelope row of a raw topic message (works on batch and stream)."""
    valid = has_header()
    return df.select(
        F.col("topic").alias("event_source"),
        F.col("msg_ts").alias("event_time"),
        schema_id().alias("schema_id"),
        payload_size().alias("payload_size"),
        F.when(valid, body_text()).alias("json_payload"),
        F.col("partition"),
        F.col("offset"),
        valid.alias("valid"),
    )
