"""Strict casts for string columns.

Missing values default to the type's zero value and malformed values become null, so the two stay distinct.
Inputs are validated by regex because Spark's casts are more permissive (``1d``, ``0x1p3``, ``inf``, date-only values).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss. Year 0000 is not a valid calendar year.
TIMESTAMP_LAYOUT = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
# These patterns only restrict the character set; the cast validates the syntax.
INTEGER_CHARACTERS = r"^[-+0123456789]*\z"
DECIMAL_CHARACTERS = r"^[-+0123456789.eE ]*\z"


def _strict_cast(cell: str, pattern: str, cast_sql: str, default_sql: str) -> Column:
    return F.expr(
        f"CASE WHEN {cell} IS NULL THEN {default_sql} WHEN {cell} RLIKE r'{pattern}' THEN {cast_sql} END"
    )


def timestamp_cell(cell: str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC. Missing values default to the Unix epoch."""
    return _strict_cast(
        cell,
        TIMESTAMP_LAYOUT,
        f"try_cast({cell} || 'Z' AS TIMESTAMP_LTZ)",
        "timestamp_seconds(0)",
    )


def integer_cell(cell: str) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. Missing values default to 0."""
    return _strict_cast(cell, INTEGER_CHARACTERS, f"try_cast({cell} AS BIGINT)", "0L")


def decimal_cell(cell: str) -> Column:
    """Parse a finite double, allowing an exponent and surrounding spaces. Missing values default to 0.0."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    cast_sql = f"nanvl(try_cast({cell} AS DOUBLE) % double('Infinity'), NULL)"
    return _strict_cast(cell, DECIMAL_CHARACTERS, cast_sql, "0D")
