"""Strictly typed accessors for raw JSON values, with no type coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value's first character identifies its JSON type. Any other character indicates a number.
JSON_KIND_BY_FIRST_CHAR = {
    "n": "null",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def json_kind(value: Column) -> Column:
    """Return the value's JSON type: absent, null, string, number, boolean, array or object."""
    kind = F.when(value.isNull(), "absent")
    for first_char, name in JSON_KIND_BY_FIRST_CHAR.items():
        kind = kind.when(value.startswith(first_char), name)
    return kind.otherwise("number")


def is_missing(value: Column) -> Column:
    """Check whether the value is absent or JSON null."""
    return value.isNull() | (value == "null")


def json_string(value: Column) -> Column:
    """Return the unescaped value if it is a JSON string, otherwise null."""
    return F.when(value.startswith('"'), F.get_json_object(value, "$"))


def json_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.when(value.isin("true", "false"), value == "true")


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return value.try_cast("double")


def json_integer(value: Column) -> Column:
    """Return the value if it is a JSON number equal to a 32-bit integer (e.g. 7, 7.0 or 7e2), otherwise null."""
    number = json_number(value)
    # With at most 10 significant digits, casting to double can only lose a fractional part by underflowing to zero.
    significant_digits = F.length(
        F.btrim(F.regexp_replace(value, r"[eE].*|[-.]", ""), F.lit("0"))
    )
    is_exact = (significant_digits <= 10) & ((number != 0) | (significant_digits == 0))
    return F.when(is_exact & (number.try_cast("int") == number), number.try_cast("int"))


def to_json_value(value: Column) -> Column:
    """Serialize a scalar column as JSON, mapping SQL null to JSON null."""
    return F.coalesce(F.to_json(value.cast("variant")), F.lit("null"))
