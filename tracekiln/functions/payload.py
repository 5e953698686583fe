"""Strict decoding of the JSON payloads in audit logs."""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracekiln.functions.times import naive_timestamp

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Sentinel appended to each payload before parsing. Its value is random so input cannot forge it.
_END, _END_VALUE = "_end", secrets.token_hex(8)


class FieldType(Enum):
    """Target type for decoding a field of a database row."""

    TEXT = "text"
    LONG = "long"
    TIME = "time"
    FLAG = "flag"


TEXT, LONG, TIME, FLAG = FieldType


def parse_payload(raw_json: Column, members: Iterable[str] | None = ()) -> Column:
    """Parse `raw_json` for use with `is_valid_payload` and `get_payload`.

    Spark stops after the first JSON value and ignores trailing content. Wrapping the input in an
    array that ends with a sentinel forces Spark to parse all of it, still in a single pass.

    Args:
        members: Fields to extract, as `name: type`. If None, parse all fields as a map of strings.
    """
    schema = "map<string, string>"
    if members is not None:
        schema = f"struct<{', '.join([*members, f'{_END}: string'])}>"
    wrapped_json = F.concat(
        F.lit("["), raw_json, F.lit(f',{{"{_END}":"{_END_VALUE}"}}]')
    )
    return F.from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON)


def is_valid_payload(parsed: Column) -> Column:
    """Check whether the input was exactly one complete JSON object. Never returns null."""
    return (
        F.get(parsed, 1)[_END].eqNullSafe(_END_VALUE) & get_payload(parsed).isNotNull()
    )


def get_payload(parsed: Column) -> Column:
    """Return the parsed object from a valid payload."""
    return F.get(parsed, 0)


def string_fields(names: Iterable[str]) -> list[str]:
    """Declare fields as strings to accept any JSON value, so a bad field cannot affect others."""
    return [f"`{name}`: string" for name in names]


def typed_field(
    payload: Column, raw_json: Column, name: str, field_type: FieldType
) -> Column:
    """Extract and cast a field from a payload parsed from `raw_json` with `string_fields`.

    Malformed values become null. A flag is true for the JSON values 1, 1.0 and true, and false
    for all others, including "1" and null.
    """
    value = payload[name]
    if field_type is LONG:
        # Accept quoted or unquoted digits, but require negative numbers to be unquoted.
        has_valid_sign = ~value.startswith("-") | _is_unquoted(raw_json, name)
        return F.when(
            value.rlike(r"\A-?[0-9]+\z") & has_valid_sign, value.try_cast("long")
        )
    if field_type is TIME:
        return naive_timestamp(value)
    if field_type is FLAG:
        is_truthy = (value == "true") | (
            (value != "false") & (value.try_cast("double") == 1)
        )
        return F.when(is_truthy, _is_unquoted(raw_json, name)).otherwise(False)
    return value


def _is_unquoted(raw_json: Column, name: str) -> Column:
    """Check that the field is not a JSON string. Reparses the JSON, so use only for rare values."""
    value = F.from_json(raw_json, f"struct<`{name}`: variant>", _STRICT_JSON)[name]
    return ~F.to_json(value).startswith('"')
