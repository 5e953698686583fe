"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import gzip
import json
import math
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.sample_cloud import SALT
from tracekiln.catalog import resolve_sql_dependencies
from tracekiln.sources.tables import SCHEMAS


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of 2024."""
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def audit_row(
    audit_id: int, hours: float = 0, change="INSERT", site="vm_east", **payload
) -> dict:
    """Build an audit log row, moving `source_table` from the payload to its own column."""
    row = (
        {"source_table": payload.pop("source_table")}
        if "source_table" in payload
        else {}
    )
    return row | {
        "audit_id": audit_id,
        "site": site,
        "audit_event_type": change,
        "audit_changed_at": at(hours),
        "data": json.dumps(payload, default=str),
    }


def write_tables(folder: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table in `folder`. Missing values become null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def read_table_rows(folder: Path | str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def expected_rows(folder: Path | str, query_name: str) -> list[tuple]:
    """Run the library's SQL file for `query_name` in DuckDB and return the rows."""
    statement = resolve_sql_dependencies(
        f"-- Uses: {query_name}\nSELECT * FROM {query_name}", SALT
    )
    return connect_duckdb(folder).sql(statement).fetchall()


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, reference_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for left, right in zip(actual_rows, reference_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        reference_rows
    ), f"{len(actual_rows)} rows in place of {len(reference_rows)}"


def read_part_files(folder: Path | str) -> list[str]:
    """Return the exact text of each part file under `folder`, sorted by path."""
    parts = {path: path.read_bytes() for path in sorted(Path(folder).rglob("part-*"))}
    return [
        (gzip.decompress(raw) if path.suffix == ".gz" else raw).decode()
        for path, raw in parts.items()
    ]


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows output by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
    )


def count_shuffled_and_sorted_rows(df: DataFrame) -> tuple[int, int]:
    """Execute `df` and return its total shuffle and sort input rows. AQE must be disabled."""

    def get_metric(node, name: str) -> int | None:
        return (
            node.metrics().apply(name).value()
            if node.metrics().contains(name)
            else None
        )

    def visit(node) -> tuple[int, int, int]:
        """Return a node's output row count and its subtree's shuffled and sorted row counts."""
        children = [
            visit(node.children().apply(n)) for n in range(node.children().size())
        ]
        input_rows, shuffled_rows, sorted_rows = map(
            sum, zip((0, 0, 0), *children, strict=True)
        )
        output_rows = (
            get_metric(node, "numOutputRows")
            or get_metric(node, "shuffleRecordsWritten")
            or input_rows
        )
        name = node.nodeName()
        return (
            output_rows,
            shuffled_rows + input_rows * (name == "Exchange"),
            sorted_rows + input_rows * (name == "Sort"),
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return visit(execution.executedPlan())[1:]


def _equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-15, abs_tol=1e-8)
    return one == other


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
