"""Casts between payload strings and typed values. Invalid input returns null instead of raising.

Each function takes a column name, which may be a dotted path into a struct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    regexp_replace,
    unix_seconds,
    when,
)

# An optional sign, digits and an optional fraction. Leading and trailing spaces are allowed.
_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
_DATETIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# 9999-12-31 23:59:59 UTC. Epochs sent in milliseconds exceed this limit.
MAX_EPOCH_S = 253_402_300_799


def is_number(text: str) -> Column:
    """Return whether the string is a plain decimal number."""
    return col(text).rlike(_NUMBER_PATTERN)


def _number_or_null(text: str) -> str:
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN {text} END"


def to_coordinate(text: str) -> Column:
    """Cast a decimal string to the nearest 32-bit float."""
    return expr(f"try_cast({_number_or_null(text)} AS FLOAT)")


def to_delay(text: str) -> Column:
    """Truncate a decimal string to a 32-bit integer, returning null on overflow."""
    return expr(f"try_cast(substring_index({_number_or_null(text)}, '.', 1) AS INT)")


def epoch_to_instant(text: str) -> Column:
    """Convert epoch seconds to a timestamp, dropping any fraction; null outside years 1970-9999."""
    seconds = f"try_cast(substring_index({_number_or_null(text)}, '.', 1) AS BIGINT)"
    return expr(
        f"CASE WHEN {seconds} >= 0 AND {seconds} <= {MAX_EPOCH_S}"
        f" THEN timestamp_seconds({seconds}) END"
    )


def parse_utc_timestamp(text: str) -> Column:
    """Parse a string in the exact format ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DATETIME_PATTERN}' THEN try_cast({text} || 'Z' AS TIMESTAMP) END"
    )


def to_flag(text: str) -> Column:
    """Return true for ``1``, false for ``0`` and null for anything else."""
    return expr(f"CASE {text} WHEN '1' THEN true WHEN '0' THEN false END")


def format_coordinate(coordinate: str) -> Column:
    """Format a float without scientific notation so it round-trips through ``to_coordinate``."""
    shortest = col(coordinate).cast("string")
    fixed_point = format_string("%.60f", col(coordinate).cast("double"))
    trimmed = regexp_replace(fixed_point, r"\.?0+$", "")
    return when(shortest.contains("E"), trimmed).otherwise(shortest)


def format_epoch_seconds(ts: str) -> Column:
    """Format a timestamp as a string of whole epoch seconds."""
    return unix_seconds(ts).cast("string")
