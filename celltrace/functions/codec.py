"""Message payload codecs: bytes to text, rows to keyed JSON, JSON back to columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltrace.functions.parsing import strict_integer

# A position message as published by the tracking job: phone id, x and y in km.
# PhoneId is read as text because some producers send it as a JSON string.
POSITION_JSON_SCHEMA = "PhoneId STRING, x DOUBLE, y DOUBLE"

# JSON writer option: keep null fields as JSON null instead of leaving them out.
KEEP_NULLS = {"ignoreNullFields": "false"}


def decode_text(c: Column) -> Column:
    """Payload bytes to UTF-8 text; text passes through, null stays null, invalid bytes become U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def decode_payload(df: DataFrame, value_col: str = "value", out: str = "text") -> DataFrame:
    """Replace the binary payload column by its UTF-8 text."""
    return df.withColumn(out, decode_text(F.col(value_col)))


def json_value(*cols, keep_nulls: bool = False) -> Column:
    """The named columns as one JSON object, fields in the given order."""
    return F.to_json(F.struct(*cols), KEEP_NULLS if keep_nulls else {})


def key_text(c: Column) -> Column:
    """A message key: the value as decimal text, null for null."""
    return c.cast("string")


def encode_messages(df: DataFrame, key: str, columns: list[str] | None = None,
                    keep_nulls: bool = False) -> DataFrame:
    """Rows to keyed messages: ``key`` as text, the row (or ``columns``) as a JSON object."""
    columns = columns or df.columns
    return df.select(key_text(F.col(key)).alias("key"), json_value(*columns, keep_nulls=keep_nulls).alias("value"))


def decode_position(value: Column) -> Column:
    """A position message as a struct of PhoneId text, x and y; malformed text gives nulls."""
    return F.from_json(value, POSITION_JSON_SCHEMA)


def decode_messages(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Typed phone_id, x and y from JSON position messages.

    PhoneId may be a JSON number or string; either way it must be an integer to
    give a phone id. Missing fields, extra fields and broken payloads never fail.
    """
    keep = keep or []
    msg = decode_position(F.col(value_col))
    return df.select(
        *keep,
        strict_integer(msg.PhoneId, "bigint").alias("phone_id"),
        msg.x.alias("x"),
        msg.y.alias("y"),
    )


def cast_columns(df: DataFrame) -> DataFrame:
    """Stored text phone keys to BIGINT ids, invalid text becoming null."""
    return df.select(
        "phone_key",
        strict_integer(F.col("phone_key"), "bigint").alias("phone_id"),
        F.col("x").cast("double").alias("x"),
        F.col("y").cast("double").alias("y"),
    )
