"""Strict, non-failing parsing of comma-separated event messages.

A field is trimmed of white space at its ends and must then be a plain ASCII
number of its type; anything else (blank, ``12.0`` for an integer, full-width
digits, NaN, infinities, overflow, words) becomes null. Nothing raises, so a
header line or a line of junk simply yields nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltrace.schemas import CLOCK_FIELD, CLOCK_FORMAT, MESSAGE_FIELDS

# Unicode white space (the White_Space property): the characters trimmed from field ends.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
CLOCK_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_space(c: Column) -> Column:
    """Remove white space at both ends of a string."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def _integer(s: Column, type_name: str) -> Column:
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast(type_name))


def _clock(s: Column) -> Column:
    return F.when(s.rlike(CLOCK_PATTERN), F.try_to_timestamp(s, F.lit(CLOCK_FORMAT)))


def strict_integer(c: Column, type_name: str = "int") -> Column:
    """Text to an integer type, null unless it is a sign and ASCII digits within range."""
    return _integer(strip_space(c), type_name)



def clock_text_to_timestamp(c: Column) -> Column:
    """'MM-dd-yyyy HH:mm:ss' text (edges trimmed) to a timestamp; other shapes give null."""
    return _clock(strip_space(c))


def parse_delimited(df, value_col: str = "value", keep: list[str] | None = None, sep: str = ",",
                    diagnostics: bool = False):
    """Split each message line into typed event fields, bad or missing fields as nulls.

    Fields 1-7 are the event (see ``MESSAGE_FIELDS``); field 8 is the clock
    text as sent, whatever its form. It is null only if absent, blank or the
    column's own name, so a header line gives nulls throughout. Extra fields are ignored. ``keep`` names input
    columns carried through. With ``diagnostics`` the result also has
    ``n_fields`` (the number of comma fields, 9 standing for "more than
    eight") and ``event_time``.

    The work is staged so that each line is split once and each field trimmed
    once: every stage reads the previous stage's columns, and Spark keeps
    expressions that are used more than once in their own projection.
    """
    keep = keep or []
    n = len(MESSAGE_FIELDS)
    # At most n + 2 parts: the eight fields, and the rest of a longer line in one piece.
    split = df.select(*keep, F.split(F.col(value_col), sep, n + 2).alias("_parts"))
    fields = split.select(
        *keep,
        F.size("_parts").alias("_n"),
        F.get(F.col("_parts"), n).alias("_raw_clock"),
        *[strip_space(F.get(F.col("_parts"), i)).alias(f"_s{i}") for i in range(n + 1)],
    )
    typed = []
    for i, (name, type_name) in enumerate(MESSAGE_FIELDS):
        s = F.col(f"_s{i}")
        if type_name == "double":
            typed.append(F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double")).alias(f"_d{i}"))
        else:
            typed.append(_integer(s, type_name).alias(name))
    cast = fields.select(*keep, "_n", "_raw_clock", f"_s{n}", *typed, _clock(F.col(f"_s{n}")).alias("_event_time"))
    out = []
    for i, (name, type_name) in enumerate(MESSAGE_FIELDS):
        if type_name == "double":
            d = F.col(f"_d{i}")
            out.append(F.when(F.abs(d) < F.lit(float("inf")), d).alias(name))
        else:
            out.append(F.col(name))
    sent = (F.col(f"_s{n}") != "") & (F.col(f"_s{n}") != CLOCK_FIELD)
    out.append(F.when(sent, F.col("_raw_clock")).alias("timestamp"))
    if diagnostics:
        out += [F.col("_n").cast("int").alias("n_fields"), F.col("_event_time").alias("event_time")]
    return cast.select(*keep, *out)


def parse_timestamp(df, column: str = "timestamp", out: str = "event_time"):
    """Add ``out``, the clock text of ``column`` parsed as a UTC timestamp, or null."""
    return df.withColumn(out, clock_text_to_timestamp(F.col(column)))
