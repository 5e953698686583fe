"""Read published traces into typed DataFrames.

A path can be a single file or a directory tree, optionally filtered by the glob `within`. Each
file's layout is detected from its first line: `csv` with a PROPERTIES column, the legacy `flat` CSV
with one column per size field, or `jsonl`. Detection runs on the executors, and only the few
distinct layouts are collected to the driver. Partition directories such as `site=...` become string
columns. Even a single CSV file is read in parallel (see `ranges`), as is uncompressed JSON Lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.formats import (
    CSV,
    FLAT_SIZE_HEADER,
    FOLDER_HEADER,
    INSTANCE,
    INSTANCE_HEADER,
    JSONL,
    MACHINE_HEADER,
    PROPERTIES,
    SECONDS_COLUMNS,
    SIZE,
    TIME_COLUMNS,
)
from tracekiln.functions.columns import all_of
from tracekiln.functions.literals import (
    DOUBLE_QUOTED,
    SINGLE_QUOTED,
    csv_cell,
    parse_python_literal,
)
from tracekiln.functions.times import naive_timestamp
from tracekiln.operators.joins import broadcast_if_small, union_all
from tracekiln.sources import range_reader
from tracekiln.sources.ranges import list_files, read_csv
from tracekiln.storage.files import Location, join
from tracekiln.storage.task_files import map_file_partitions
from tracekiln.storage.workspace import materialize

FLAT_FORMAT = "flat"

_MAX_DIALECTS, _MAX_BROADCAST_FILES = 64, 100_000
_FILES_SCHEMA = (
    "path string, length long, url string, is_json boolean, names array<string>"
)
_PARTITION_PATTERN = r"/([^/=]+)=([^/]*)(?=/)"
# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_CSV_NAME_PATTERN = r"\.csv(\.gz)?\z"
_STRING_PATTERN = f"{SINGLE_QUOTED}|{DOUBLE_QUOTED}"
_ENTRY_PATTERN = (
    rf"({_STRING_PATTERN}): ({_STRING_PATTERN}|None|-?[0-9]++(?:\.[0-9]++)?)"
)
_DICT_PATTERN = rf"\A\{{(?:{_ENTRY_PATTERN}(?:, {_ENTRY_PATTERN})*+)?\}}\z"


class _Dialect(NamedTuple):
    """A file's format and its CSV header names or first JSON key, detected from the first line."""

    file_format: str
    names: tuple[str, ...]


def read_instance_traces(spark: SparkSession, path: str, within: str = "") -> DataFrame:
    """Read instance traces, one row per record, with `layout`, typed and partition columns."""
    column_names = INSTANCE_HEADER.values()
    valid_headers = [
        {*column_names, PROPERTIES},
        {*column_names, *FLAT_SIZE_HEADER.values()},
    ]
    size_types = dict.fromkeys(SIZE, "long")
    json_types = {
        **dict.fromkeys(column_names, "string"),
        **size_types,
        PROPERTIES: f"struct<{_ddl(size_types)}>",
    }

    trace_dfs = []
    for dialect, records_df, partition_names in _read_files(
        spark, path, within, valid_headers, json_types
    ):
        layout = (
            FLAT_FORMAT if PROPERTIES not in records_df.columns else dialect.file_format
        )
        typed_cols = _typed_columns(INSTANCE_HEADER, dialect.file_format)
        size_cols = (_size(name, layout).alias(name) for name in SIZE)
        trace_dfs.append(
            records_df.select(
                F.lit(layout).alias("layout"), *typed_cols, *size_cols, *partition_names
            )
        )
    return union_all(trace_dfs, fill_missing=True)


def read_machine_traces(spark: SparkSession, path: str, within: str = "") -> DataFrame:
    """Read machine traces, one row per record, with `properties` as (key, value) string pairs.

    If a PROPERTIES value cannot be parsed, `properties` is null and `unreadable` has the raw text.
    """
    column_names = MACHINE_HEADER.values()
    valid_headers = [
        {*column_names, PROPERTIES},
        {*FOLDER_HEADER.values(), *column_names, PROPERTIES},
    ]
    json_types = {
        **dict.fromkeys(column_names, "string"),
        PROPERTIES: "map<string, string>",
    }

    trace_dfs = []
    for dialect, records_df, partition_names in _read_files(
        spark, path, within, valid_headers, json_types
    ):
        folder_header = (
            FOLDER_HEADER if dialect.names[0] in FOLDER_HEADER.values() else {}
        )
        typed_cols = _typed_columns(folder_header | MACHINE_HEADER, dialect.file_format)
        trace_dfs.append(
            records_df.select(
                *typed_cols, *_parse_properties(dialect.file_format), *partition_names
            )
        )
    return union_all(trace_dfs, fill_missing=True)


def read_csv_records(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read each record as a `line` string in the published CSV format, excluding header lines."""
    raw_df = read_csv(list_files(spark, [path]), header, has_header=False)
    lines_df = raw_df.select(
        F.concat_ws(",", *(csv_cell(F.col(name)) for name in header)).alias("line")
    )
    return lines_df.where(F.col("line") != ",".join(header))


def parse_csv_records(
    raw_df: DataFrame, trace_type: str, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols`, the typed trace columns and PROPERTIES as `properties_text`."""
    if trace_type == INSTANCE:
        size_cols = (_size(name, CSV).alias(name) for name in SIZE)
        typed_cols = [*_typed_columns(INSTANCE_HEADER, CSV), *size_cols]
    else:
        typed_cols = [*_typed_columns(MACHINE_HEADER, CSV), *_parse_properties(CSV)]
    return raw_df.select(
        *passthrough_cols, *typed_cols, _cell(PROPERTIES).alias("properties_text")
    )


def _read_files(
    spark: SparkSession,
    path: str,
    within: str,
    valid_headers: list[set[str]],
    json_types: Mapping[str, str],
) -> Iterator[tuple[_Dialect, DataFrame, list[str]]]:
    """Yield the dialect, records and partition column names for each group of like files."""
    files_df = _read_file_metadata(spark, path, within)
    group_keys = ["is_json", "names", "label_names"]
    groups = files_df.groupBy(*group_keys).agg(
        F.min("path").alias("example"),
        F.count("*").alias("files"),
        F.bool_or(F.col("path").rlike(_CSV_NAME_PATTERN)).alias("named_csv"),
    )
    groups = groups.limit(_MAX_DIALECTS + 1).collect()
    if not groups:
        raise FileNotFoundError(f"{join(path, within)} holds no trace files")
    if len(groups) > _MAX_DIALECTS:
        raise ValueError(
            f"{join(path, within)} holds more than {_MAX_DIALECTS} kinds of file"
        )

    for group in sorted(groups):
        group_files_df = files_df.where(
            all_of(F.col(name) == F.lit(group[name]) for name in group_keys)
        )
        partition_values = {
            name: F.get("labels", index) for index, name in enumerate(group.label_names)
        }
        partition_cols = [value.alias(name) for name, value in partition_values.items()]
        if group.is_json:
            lines_df = _read_json_lines(
                spark, join(path, within), skip_csv=not group.named_csv
            )
            group_files_df = broadcast_if_small(
                group_files_df.select("url", *partition_cols),
                group.files,
                _MAX_BROADCAST_FILES,
            )
            schema = _ddl(dict.fromkeys(group.names, "string") | json_types)
            record = F.from_json("_line", schema, {"mode": "FAILFAST"})
            records_df = lines_df.join(group_files_df, "url").select(
                F.inline(F.array(record)), *partition_values
            )
        elif set(group.names) in valid_headers:
            records_df = read_csv(
                group_files_df.select("path", "length", *partition_cols), group.names
            ).drop("record_no")
        else:
            raise ValueError(
                f"{group.example} has an unknown header, {','.join(group.names)}: "
                "the CSV header does not conform to any layout of this trace"
            )
        yield _Dialect(
            JSONL if group.is_json else CSV, tuple(group.names)
        ), records_df, list(partition_values)


def _read_file_metadata(spark: SparkSession, path: str, within: str) -> DataFrame:
    """Materialize file metadata (`_FILES_SCHEMA`) with the partitions found below `path`.

    Partition column names are in `label_names` and their values in `labels`.
    """
    listing_df = list_files(spark, [join(path, within)], recursiveFileLookup="true")
    listing_df = listing_df.select(
        "path", "length", F.col("_metadata.file_path").alias("url")
    )
    relative_path = F.substr(
        "path", F.lit(len(Location(spark, path).uri().rstrip("/")) + 1)
    )
    names, values = (
        F.regexp_extract_all(relative_path, F.lit(_PARTITION_PATTERN), group)
        for group in (1, 2)
    )
    files_df = map_file_partitions(listing_df, range_reader.first_lines, _FILES_SCHEMA)
    return materialize(
        files_df.withColumns(
            {
                "label_names": names,
                "labels": F.transform(values, _decode_partition_value),
            }
        )
    )


def _decode_partition_value(label: Column) -> Column:
    decoded = F.try_url_decode(F.replace(label, F.lit("+"), F.lit("%2B")))
    return F.when(label != _NULL_PARTITION_VALUE, F.coalesce(decoded, label))


def _read_json_lines(spark: SparkSession, path: str, skip_csv: bool) -> DataFrame:
    """Read each non-blank line as `_line`, with the `url` of its source file."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    if skip_csv:
        lines_df = lines_df.where(
            ~F.col("_metadata.file_name").rlike(_CSV_NAME_PATTERN)
        )
    return lines_df.where(F.col("value").rlike(r"\S")).select(
        F.col("value").alias("_line"), F.col("_metadata.file_path").alias("url")
    )


def _ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def _typed_columns(header: Mapping[str, str], file_format: str) -> Iterator[Column]:
    for column_name, published_name in header.items():
        raw_value = (
            F.col(published_name) if file_format == JSONL else _cell(published_name)
        )
        if column_name in TIME_COLUMNS:
            yield naive_timestamp(raw_value).alias(column_name)
        elif column_name in SECONDS_COLUMNS:
            yield raw_value.try_cast("double").alias(column_name)
        else:
            yield raw_value.alias(column_name)


def _cell(name: str) -> Column:
    """Return a CSV field as a string, converting the traces' "None" marker to null."""
    return F.when(F.col(name) != "None", F.col(name))


def _size(name: str, layout: str) -> Column:
    if layout == JSONL:
        return F.coalesce(F.col(PROPERTIES)[name], F.col(name))
    if layout == FLAT_FORMAT:
        return _cell(FLAT_SIZE_HEADER[name]).try_cast("decimal(19,0)").try_cast("long")
    digits = F.regexp_extract(PROPERTIES, rf"'{name}': (-?[0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("long")


def _parse_properties(file_format: str) -> list[Column]:
    if file_format == JSONL:
        entries = F.map_entries(PROPERTIES)
        unreadable = F.lit(None).cast("string")
    else:
        raw_value = F.col(PROPERTIES)
        keys, values = (
            F.regexp_extract_all(raw_value, F.lit(_ENTRY_PATTERN), group)
            for group in (1, 2)
        )
        entries = F.when(
            raw_value.rlike(_DICT_PATTERN), F.zip_with(keys, values, _entry)
        )
        unreadable = F.when(~raw_value.rlike(_DICT_PATTERN), raw_value)
    return [entries.alias("properties"), unreadable.alias("unreadable")]


def _entry(key: Column, value: Column) -> Column:
    return F.struct(
        parse_python_literal(key).alias("key"),
        parse_python_literal(value).alias("value"),
    )
