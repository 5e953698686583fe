"""Run-length encoding of consecutive rows with equal values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.operators.ordered import (
    OrderedGroups,
    count_before,
    last_before,
    group_aggregate,
)


def collapse_runs(groups: OrderedGroups, time_col: str, *value_cols: str) -> DataFrame:
    """Collapse each run of consecutive rows with equal `value_cols` (null-safe) to its first row.

    Adds `run_rows` (the run length), `run_last` (the time of the run's last row) and `run_next`
    (a struct of the time and values of the first row after the run, or null if there is none).
    """
    row_struct = F.struct(F.col(time_col), F.struct(*value_cols).alias("values"))
    run_starts = groups.running(
        _before=last_before(row_struct),
        _position=count_before(),
        _rows=group_aggregate(F.sum, F.lit(1)),
        _last_time=group_aggregate(F.max, time_col),
    ).where(~F.struct(*value_cols).eqNullSafe(F.col("_before.values")))
    runs = run_starts.following(
        run_next=F.struct(time_col, *value_cols),
        _end="_position",
        _end_time=F.col("_before")[time_col],
    ).with_columns(
        run_rows=F.coalesce("_end", "_rows") - F.col("_position"),
        run_last=F.coalesce("_end_time", "_last_time"),
    )
    return runs.rows().drop(
        "_before", "_position", "_rows", "_last_time", "_end", "_end_time"
    )
