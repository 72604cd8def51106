"""Strict casts and parses of bronze text.

Bronze holds every value as text.  Silver types a few columns and must fail the
whole job on text that does not fit, never turn it into NULL.  Each `strict_*`
function is a plain Column expression (inside whole-stage codegen) that:

* keeps NULL as NULL,
* checks the text's shape with a regular expression, so padding, fractions in
  integers and similar near-misses are rejected the same way whatever
  ``spark.sql.ansi.enabled`` says,
* converts, and raises through ``raise_error`` when the shape is right but
  the value is impossible (out of range, 30 February).

The matching `is_valid_*` functions return the same verdict as a boolean, for
reports that list bad values instead of failing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal number with optional fraction and exponent, or a named special value.
NUMBER_PATTERN = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"
# Year-month-day, month and day padded or not.
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# Year-month-day hour:minute:second, fields padded or not, no fraction.
DATETIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(label: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"{label}: "), F.coalesce(value, F.lit("<null>"))))


def _strict(text: Column, value: Column, label: str) -> Column:
    """``value`` where ``text`` is set, failing the task where ``value`` came out NULL."""
    return F.when(text.isNull(), F.lit(None)).otherwise(F.coalesce(value, _fail(label, text)))


def bigint_or_null(c: Column | str) -> Column:
    """The 64-bit integer the text spells, or NULL when it spells none."""
    text = _text(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_valid_bigint(c: Column | str) -> Column:
    text = _text(c)
    return text.isNull() | bigint_or_null(text).isNotNull()


def strict_bigint(c: Column | str, label: str = "not a 64-bit integer") -> Column:
    """Integer text as a 64-bit integer; anything else fails the job."""
    text = _text(c)
    return _strict(text, bigint_or_null(text), label)


def double_or_null(c: Column | str) -> Column:
    text = _text(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_valid_double(c: Column | str) -> Column:
    text = _text(c)
    return text.isNull() | double_or_null(text).isNotNull()


def strict_double(c: Column | str, label: str = "not a number") -> Column:
    """Decimal text as the nearest double; anything else fails the job."""
    text = _text(c)
    return _strict(text, double_or_null(text), label)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _shortest_text(d: Column) -> Column:
    """The shortest decimal that reads back as the double; Java 17 may print more digits."""
    forms = [F.format_string(f"%.{places}e", d) for places in range(17)]
    return F.coalesce(*[F.when(f.try_cast("double") == d, f) for f in forms], d.cast("string"))


def _whole_text(d: Column) -> Column:
    """The same for a whole number that fits a long, from its exact value.

    Java's formats round digits that are rounded already, which can miss the nearest decimal.
    """
    exact = d.try_cast("bigint").cast("decimal(19,0)")
    rounded = [F.round(exact, -zeros) for zeros in range(18, 0, -1)]
    shortest = F.coalesce(*[F.when(r.cast("double") == d, r.cast("decimal(20,0)")) for r in rounded], exact)
    return F.concat(shortest.cast("string"), F.lit(".0"))


def _without_exponent(s: Column) -> Column:
    """The number's text with its point moved as the exponent says."""
    form = r"^(-?)([0-9])[.]?([0-9]*)[eE]([+-]?[0-9]+)\z"
    digits = F.concat(F.regexp_extract(s, form, 2), F.regexp_replace(F.regexp_extract(s, form, 3), "0+$", ""))
    power = F.regexp_extract(s, form, 4).try_cast("int")
    whole = F.rpad(digits, power + 1, "0")
    fraction = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(s.rlike(form), F.concat(
        F.regexp_extract(s, form, 1), F.when(power < 0, small).otherwise(large))).otherwise(s)


def plain_decimal_text(d: Column) -> Column:
    """Shortest text of a double, without an exponent and with a digit after the point.

    The point is moved within the text, so no number is too large or too small: 1e-5
    gives ``0.00001`` and 1e30 a one with thirty zeros and ``.0``.  Zero has no sign.
    Texts that are short and plain already, as nearly all are, skip that work.
    """
    unsigned_zero = d + F.lit(0.0)
    s = unsigned_zero.cast("string")
    full = _bound(unsigned_zero, lambda x: F.when(F.abs(x).between(2.0 ** 53, 9.2e18), _whole_text(x)).otherwise(
        _bound(_shortest_text(x), _without_exponent)))
    return F.when(s.rlike(r"^[0-9.-]{1,15}\z"), s).otherwise(full)


def rate_key(c: Column | str, label: str = "not a number") -> Column:
    """Canonical text of a rate's numeric value: '0.40', '0.4' and '.4' all give '0.4'.

    Two rates are equal exactly when their keys are, so the key can be used to
    group or join rates written in different ways.
    """
    return plain_decimal_text(strict_double(c, label))


def date_or_null(c: Column | str) -> Column:
    text = _text(c)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def is_valid_date(c: Column | str) -> Column:
    text = _text(c)
    return text.isNull() | date_or_null(text).isNotNull()


def strict_date(c: Column | str, label: str = "not a yyyy-M-d date") -> Column:
    """Year-month-day text, padded or not, as a DATE; anything else fails the job."""
    text = _text(c)
    return _strict(text, date_or_null(text), label)


DATETIME_FORMAT = "yyyy-M-d H:m:s"


def is_valid_datetime_text(text: Column) -> Column:
    return text.rlike(DATETIME_PATTERN) & F.try_to_timestamp(text, F.lit(DATETIME_FORMAT)).isNotNull()


def datetime_or_null(c: Column | str) -> Column:
    """The zoneless timestamp the text spells, or NULL; never fails."""
    text = _text(c)
    return F.when(is_valid_datetime_text(text), F.to_timestamp_ntz(text, F.lit(DATETIME_FORMAT)))


def is_valid_datetime(c: Column | str) -> Column:
    text = _text(c)
    return text.isNull() | is_valid_datetime_text(text)


def strict_datetime(c: Column | str, label: str = "not a yyyy-M-d H:m:s time") -> Column:
    """Year-month-day hour:minute:second text as a zoneless timestamp; else fail.

    Parsed straight to TIMESTAMP_NTZ, so no session time zone is involved.  An
    impossible date or time fails in the parser under ANSI mode, or comes out
    NULL and fails here otherwise.
    """
    text = _text(c)
    value = F.when(text.rlike(DATETIME_PATTERN), F.to_timestamp_ntz(text, F.lit(DATETIME_FORMAT)))
    return _strict(text, value, label)


def calendar_day(ts: Column | str) -> Column:
    """The calendar day of a zoneless timestamp, with no time-zone shift."""
    return F.to_date(_text(ts))


def cut_to_seconds_text(ts_ntz: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a zoneless timestamp, fraction dropped."""
    return F.substring(ts_ntz.cast("string"), 1, 19)


def cut_to_seconds(ts_ntz: Column) -> Column:
    """A zoneless timestamp with any fraction of a second dropped (not rounded)."""
    return F.to_timestamp_ntz(cut_to_seconds_text(ts_ntz), F.lit("yyyy-MM-dd HH:mm:ss"))


def utc_to_wall_time(ts_ntz: Column, tz: str) -> Column:
    """Wall time in ``tz`` of a zoneless timestamp read as a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts_ntz)


def local_time_text(ts_ntz: Column, tz: str = "Asia/Bangkok") -> Column:
    """'yyyy-MM-dd HH:mm:ss' wall time in ``tz`` of a UTC instant, independent of the session zone."""
    return cut_to_seconds_text(utc_to_wall_time(ts_ntz, tz))
