"""Strict parsing of text fields into typed values.

Every parser is an ordinary Column expression (a cheap character or layout
guard plus a ``try_`` conversion), so typing stays inside whole-stage code
generation and never raises on dirty input: anything unparseable becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cabflow.schemas import MONEY_TYPE

#: White space removed around every field.
WHITE_SPACE = " \t\n\r\f\u000b"
#: Characters a decimal number may hold: sign, digits, point and exponent.
DECIMAL_CHARS = "0123456789+-.eE"
#: Characters an integer may hold.
INTEGER_CHARS = "0123456789+-"
#: Layouts of times, with every digit written as 0.
TRIP_TIME_LAYOUT = "0000-00-00 00:00:00"
EVENT_TIME_LAYOUT = "0000-00-00 00:00:00.000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only(c: Column, chars: str) -> Column:
    """True when the text holds nothing but ``chars`` and white space.

    A character-set check is far cheaper than a regular expression; the strict
    ``try_cast`` that follows rejects every remaining malformed arrangement
    (``1e``, ``--1``, ``1.2.3``) as null.  Together they accept exactly an
    optional sign, digits with an optional fraction and an optional exponent,
    and never NaN, Infinity or type suffixes.
    """
    return F.translate(c, chars + WHITE_SPACE, "") == ""


def _layout(t: Column, layout: str) -> Column:
    """True when the trimmed text has exactly ``layout`` with digits in the 0 places."""
    return F.translate(t, "0123456789", "0000000000") == layout


def trimmed(c: Column | str) -> Column:
    """Text with surrounding white space removed; an empty text becomes null."""
    t = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t != "", t)


def parse_double(c: Column | str) -> Column:
    """Decimal text to the nearest double; NaN, None, NULL and other text give null."""
    c = _col(c)
    return F.when(_only(c, DECIMAL_CHARS), c.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Integer text to int; fractions, overflow and other text give null."""
    c = _col(c)
    return F.when(_only(c, INTEGER_CHARS), c.try_cast("int"))


def _zero_mantissa(c: Column) -> Column:
    """True when the digits before any exponent are all zero (``0e76``, ``-0.00E9``)."""
    mantissa = F.substring_index(F.lower(c), "e", 1)
    return F.translate(mantissa, "+-.0" + WHITE_SPACE, "") == ""


def _exponent(c: Column) -> Column:
    """The number after ``e``, or 0."""
    text = F.lower(c)
    return F.when(F.contains(text, F.lit("e")), F.substring_index(text, "e", -1).try_cast("int")).otherwise(0)


def _decimals(c: Column) -> Column:
    """Decimal place of the last mantissa digit that is not zero; negative left of the units."""
    mantissa = F.translate(F.substring_index(F.lower(c), "e", 1), WHITE_SPACE, "")
    whole = F.substring_index(mantissa, ".", 1)
    fraction = F.when(F.contains(mantissa, F.lit(".")), F.rtrim(F.substring_index(mantissa, ".", -1), F.lit("0"))).otherwise("")
    return F.when(fraction != "", F.length(fraction)).otherwise(
        F.length(F.rtrim(whole, F.lit("0"))) - F.length(whole))


def parse_integral(c: Column | str) -> Column:
    """Decimal text naming a whole number (such as ``2`` or ``2.0``) to int.

    Whole is judged on all digits as written: the exponent must reach the last digit
    that is not zero.  Spark's decimal cast rejects a zero written with a huge
    exponent (``0e76``); such a text is recognised by its zero mantissa.
    """
    c = _col(c)
    zero = F.when(_zero_mantissa(c) & c.try_cast("double").isNotNull(), F.lit(0).cast("decimal(38,10)"))
    d = F.when(_only(c, DECIMAL_CHARS), F.coalesce(c.try_cast("decimal(38,10)"), zero))
    return F.when(_zero_mantissa(c) | (_exponent(c) >= _decimals(c)), d.try_cast("int"))


def parse_money(c: Column | str) -> Column:
    """Decimal text rounded half-up to cents, as decimal(10,2); overflow gives null.

    Spark's decimal cast rejects texts such as ``0e76``; any text whose double
    reading is exactly 0 rounds to 0.00, so that reading settles those.
    """
    c = _col(c)
    zero = F.when(c.try_cast("double") == 0, F.lit(0).cast(MONEY_TYPE))
    return F.when(_only(c, DECIMAL_CHARS), F.coalesce(c.try_cast(MONEY_TYPE), zero))


def parse_trip_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real date and time, as wall-clock timestamp_ntz.

    Other layouts, hour 24 and impossible dates give null.  Times skipped by a
    daylight-saving change are valid, since no zone is involved.
    """
    t = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.when(_layout(t, TRIP_TIME_LAYOUT), t.try_cast("timestamp_ntz"))


def parse_event_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` as timestamp_ntz with milliseconds, else null."""
    t = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.when(_layout(t, EVENT_TIME_LAYOUT), t.try_cast("timestamp_ntz"))


def format_trip_time(c: Column | str) -> Column:
    """Wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss`` text, whatever the session's zone."""
    return F.substring(_col(c).cast("string"), 1, 19)


def format_event_time(c: Column | str) -> Column:
    """Wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` text, whatever the session's zone."""
    text = _col(c).cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0"))
