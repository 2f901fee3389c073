"""Strict parsing of text fields into typed values.

Wire data is dirty, so every parser returns null instead of failing: ANSI mode
stays on for the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Wire time format of the platform: whole seconds, no zone.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WIRE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# A plain decimal number, with optional sign, fraction and exponent (no NaN or Infinity).
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
BLANK_PATTERN = r"^\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, carriage returns, ...)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Null for text that is empty or only white space; other text unchanged."""
    c = _col(c)
    return F.when(~c.rlike(BLANK_PATTERN), c)


def parse_decimal(c: Column | str, *, trim: bool = True) -> Column:
    """Text read as a decimal number (exponent allowed), else null."""
    t = strip_ws(c) if trim else _col(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Text read as a 32-bit integer, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    t = strip_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_wire_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp, else null.

    Other shapes (ISO ``T``/``Z``, time of day only, missing seconds) are rejected.
    The session zone is pinned to UTC by every job, so the cast from the zoned
    parse result to a zone-less value keeps the wall-clock time exactly.
    """
    c = _col(c)
    return F.when(c.rlike(WIRE_TIME_PATTERN),
                  F.try_to_timestamp(c, F.lit(WIRE_TIME_FORMAT)).cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values (and null) unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
