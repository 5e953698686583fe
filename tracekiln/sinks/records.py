"""Serialize trace records to the exact published text formats.

Existing readers expect CSV cells in Python notation (None, 86400.0, a dict for the properties) and
JSON as Python writes it. Spark's writers offer neither, so each line is built as an expression.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.formats import (
    CSV,
    FOLDER_HEADER,
    FORMATS,
    INSTANCE_HEADER,
    INSTANCE_ORDER,
    JSONL,
    MACHINE_HEADER,
    MACHINE_ORDER,
    PROPERTIES,
    SECONDS_COLUMNS,
    SIZE,
    TIME_COLUMNS,
    MachineLayout,
)
from tracekiln.functions.columns import built_once
from tracekiln.functions.literals import csv_cell, json_string, python_string
from tracekiln.functions.times import iso_timestamp, plain_seconds
from tracekiln.operators.joins import union_all
from tracekiln.operators.lifecycle import DELETE
from tracekiln.options import VM, require_choice


@dataclass(frozen=True)
class Records:
    """Trace rows with their line expression, sort order and `header` (None for JSON Lines)."""

    rows: DataFrame
    line: Column
    order: Sequence[str]
    header: str | None

    def lines(self, *columns: str) -> DataFrame:
        """Select `columns` and each record's serialized `line`, without a line terminator."""
        return self.rows.select(*columns, self.line.alias("line"))


@dataclass(frozen=True)
class _Notation:
    """Format-specific rules for serializing an object's keys and values."""

    null: str
    constant: Callable[[str], str]
    string: Callable[[Column], Column]

    def member(self, key: str, value: Column) -> Column:
        """Format a `key: value` pair. A null `value` yields null, so the pair is omitted."""
        return F.concat(F.lit(f"{self.constant(key)}: "), value)

    def or_null(self, value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit(self.null))


_PYTHON = _Notation("None", repr, python_string)
_JSON = _Notation("null", json.dumps, json_string)
_NOTATIONS = {CSV: _PYTHON, JSONL: _JSON}


def format_instance_records(
    trace_df: DataFrame, file_format: str, is_baremetal: Column
) -> Records:
    """Format an instance trace as CSV or JSON Lines records.

    A virtual machine's size fields go in PROPERTIES. Bare-metal instances have empty properties;
    their size fields are written at the top level in JSON and omitted from CSV.
    """
    notation = _NOTATIONS[require_choice(file_format, FORMATS, "format")]
    size = F.concat_ws(
        ", ", *(notation.member(key, notation.or_null(F.col(key))) for key in SIZE)
    )
    if file_format == CSV:
        # The serialized size always contains commas, so quote the cell unconditionally.
        properties = F.when(is_baremetal, "{}").otherwise(
            F.concat(F.lit('"{'), size, F.lit('}"'))
        )
        line = F.concat_ws(",", *csv_cells(INSTANCE_HEADER), properties)
    else:
        properties = _format_object(F.when(~is_baremetal, size))
        line = _format_json_line(
            INSTANCE_HEADER, properties, F.when(is_baremetal, size)
        )
    return Records(
        trace_df, line, INSTANCE_ORDER, _header(INSTANCE_HEADER, file_format)
    )


def format_machine_records(
    traces: Mapping[MachineLayout, DataFrame], file_format: str
) -> Records:
    """Union machine traces, whose layouts may differ, and format them as records."""
    notation = _NOTATIONS[require_choice(file_format, FORMATS, "format")]
    combined_df = union_all(
        df.withColumn("properties", _format_machine_properties(layout, notation)).drop(
            *layout.columns
        )
        for layout, df in traces.items()
    )
    folder_header = (
        FOLDER_HEADER if FOLDER_HEADER.keys() <= set(combined_df.columns) else {}
    )
    header = folder_header | MACHINE_HEADER
    if file_format == CSV:
        line = F.concat_ws(",", *csv_cells(header), csv_cell(F.col("properties")))
    else:
        line = _format_json_line(header, F.col("properties"))
    return Records(
        combined_df,
        line,
        (*folder_header, *MACHINE_ORDER),
        _header(header, file_format),
    )


def csv_cells(header: Mapping[str, str]) -> list[Column]:
    """Build a CSV cell expression for each column in `header`."""
    return [_PYTHON.or_null(_format_value(name, csv_cell, "")) for name in header]


def _header(header: Mapping[str, str], file_format: str) -> str | None:
    return ",".join([*header.values(), PROPERTIES]) if file_format == CSV else None


def _format_json_line(
    header: Mapping[str, str], properties: Column, *extra: Column
) -> Column:
    """Build a JSON object ordered as: recorded values, `extra` members, seconds, properties."""
    members = {
        name: _JSON.member(key, _JSON.or_null(_format_value(name, json_string, '"')))
        for name, key in header.items()
    }
    return _format_object(
        *(member for name, member in members.items() if name not in SECONDS_COLUMNS),
        *extra,
        *(member for name, member in members.items() if name in SECONDS_COLUMNS),
        _JSON.member(PROPERTIES, properties),
    )


@built_once
def _format_value(
    name: str, quote_text: Callable[[Column], Column], time_quote: str
) -> Column:
    column = F.col(name)
    if name in TIME_COLUMNS:
        return F.concat(F.lit(time_quote), iso_timestamp(column), F.lit(time_quote))
    if name == "event_time_sec":
        return F.when(column < 0, "-1").otherwise(plain_seconds(column))
    return (
        plain_seconds(column)
        if name in SECONDS_COLUMNS
        else quote_text(column.cast("string"))
    )


@built_once
def _format_machine_properties(layout: MachineLayout, notation: _Notation) -> Column:
    """Serialize the rack (always), capacities (except on DELETE) and other non-null properties."""

    def format_property(name: str) -> Column:
        column = F.col(name)
        if name == layout.rack:
            is_empty = column.cast("string") == ""
            return F.when(is_empty, notation.constant("")).otherwise(
                notation.or_null(column)
            )
        if layout.instance_type == VM:
            return F.when(F.col("event") != DELETE, notation.or_null(column))
        return notation.string(column)

    pairs = zip(layout.keys, layout.columns, strict=True)
    return _format_object(
        *(notation.member(key, format_property(name)) for key, name in pairs)
    )


def _format_object(*members: Column) -> Column:
    return F.concat(F.lit("{"), F.concat_ws(", ", *members), F.lit("}"))
