"""Parsing raw text into typed values with built-in expressions only.

Every function returns a ``Column`` and stays inside whole-stage codegen: a
regular expression decides whether the text has the accepted shape and a
``try_cast`` does the conversion, so malformed text becomes NULL instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlake.functions.columns import as_column

# Floating-point text: optional sign, decimal or exponent notation, or the
# special values NaN and Infinity. Surrounding white space is allowed.
NUMBER_PATTERN = (
    r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity|Inf)\s*$"
)

# Integer text: optional sign and digits, surrounding white space allowed.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"

# ISO-8601 date-time: date, space or T, time with optional fraction, and an
# optional Z or +-HH:MM offset.
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$"
)


def parse_number(col) -> Column:
    """Text to DOUBLE; NULL unless the whole text is a floating-point number.

    The cast itself ignores surrounding white space, so one pattern check is
    the only regular expression per value.
    """
    c = as_column(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_int(col) -> Column:
    """Text to INT; NULL unless the text is an integer that fits, so ``01`` gives 1."""
    c = as_column(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_utc_timestamp(col) -> Column:
    """ISO-8601 text to TIMESTAMP; text without an offset is read as UTC.

    One pattern check validates the shape; the zone is then made explicit
    with plain string functions (``Z`` becomes ``+00:00``, a missing offset is
    appended), so the result does not depend on the session time zone.
    Impossible dates become NULL.
    """
    c = as_column(col)
    n = F.length(c)
    explicit = (
        F.when(c.endswith("Z"), F.concat(c.substr(F.lit(1), n - 1), F.lit("+00:00")))
        .when(c.substr(-6, 1).isin("+", "-"), c)
        .otherwise(F.concat(c, F.lit("+00:00")))
    )
    return F.when(c.rlike(TIMESTAMP_PATTERN), explicit.try_cast("timestamp"))


def cast_declared(col, declared_type: str) -> Column:
    """Cast raw text to a contract's declared type with the lake's parsing rules."""
    t = declared_type.upper()
    c = as_column(col)
    if t == "STRING":
        return c
    if t == "DOUBLE":
        return parse_number(c)
    if t in ("INT", "INTEGER"):
        return parse_int(c)
    if t == "BIGINT":
        return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
    if t == "TIMESTAMP":
        return parse_utc_timestamp(c)
    if t == "DATE":
        return c.try_cast("date")
    raise ValueError(f"unsupported declared type {declared_type}")


def utc_year(col) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(as_column(col), F.current_timezone()))


def utc_month(col) -> Column:
    """Calendar month of a timestamp in UTC, whatever the session time zone."""
    return F.month(F.to_utc_timestamp(as_column(col), F.current_timezone()))
