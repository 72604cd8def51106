"""Column expressions: strict casts, text helpers, surrogate keys, name cleaning."""

from tallyhouse.functions.casts import (
    calendar_day,
    cut_to_seconds,
    is_valid_bigint,
    is_valid_date,
    is_valid_datetime,
    is_valid_double,
    local_time_text,
    plain_decimal_text,
    rate_key,
    strict_bigint,
    strict_date,
    strict_datetime,
    strict_double,
    utc_to_wall_time,
)
from tallyhouse.functions.keys import number_copies, surrogate_key, with_surrogate_key
from tallyhouse.functions.names import clean_column_name, normalize_column_names
from tallyhouse.functions.stringify import stringify_inferred, stringify_inferred_tables
from tallyhouse.functions.text import split_literal, trim_unicode

__all__ = [
    "calendar_day",
    "clean_column_name",
    "cut_to_seconds",
    "is_valid_bigint",
    "is_valid_date",
    "is_valid_datetime",
    "is_valid_double",
    "local_time_text",
    "normalize_column_names",
    "number_copies",
    "plain_decimal_text",
    "rate_key",
    "split_literal",
    "stringify_inferred",
    "stringify_inferred_tables",
    "strict_bigint",
    "strict_date",
    "strict_datetime",
    "strict_double",
    "surrogate_key",
    "trim_unicode",
    "utc_to_wall_time",
    "with_surrogate_key",
]
