"""Filter candidate events into a valid lifecycle for each machine.

A machine's events are ordered by time, then name. It starts neither created nor enabled, and:

* no event is valid before its first CREATE;
* CREATE and DELETE must alternate;
* ENABLE and DISABLE must alternate, and a DELETE does not reset the enabled state;
* an UPDATE must have different properties from the last valid event.

Although the rules refer to valid events, they need no row-by-row state. A CREATE, DELETE, ENABLE
or DISABLE is only rejected if it repeats the current state, so the previous candidate of its pair
gives that state whether or not it was valid. Likewise, a rejected UPDATE has the same properties
as the last valid event.

Machines with many candidates are split into slices, and all rows are shuffled and sorted once.
That pass validates every candidate in a slice except a few at the start, whose predecessors are in
other slices. These unresolved candidates, the slice's first CREATE and its last event of each kind
form the slice summary: about ten candidates with the same effect on any state as the whole slice.
Applying the same rules to a machine's summaries in order resolves the remaining candidates, and
the results are joined back by broadcast.

Candidates have the columns `event_time`, `event` and `properties` (usually a struct), and are
unique by machine, time and event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tracekiln.functions.columns import (
    ColumnOrName,
    as_column,
    built_once,
    all_not_null,
)
from tracekiln.operators.slices import SLICE_COLUMN, materialize_with_boundaries
from tracekiln.storage.workspace import materialize

CREATE = "CREATE"
UPDATE = "UPDATE"
DELETE = "DELETE"
ENABLE = "ENABLE"
DISABLE = "DISABLE"

_BEFORE_CREATE = "before_create"


def switch_event(is_disabled: ColumnOrName) -> Column:
    """Return DISABLE where `is_disabled` is true, otherwise ENABLE."""
    return F.when(as_column(is_disabled), DISABLE).otherwise(ENABLE)


def created_state_flag() -> Column:
    """Return true for CREATE, false for DELETE and null for other events."""
    return F.when(F.col("event").isin(CREATE, DELETE), F.col("event") == CREATE)


def enabled_state_flag() -> Column:
    """Return true for ENABLE, false for DISABLE and null for other events."""
    return F.when(F.col("event").isin(ENABLE, DISABLE), F.col("event") == ENABLE)


def filter_valid_events(candidates: DataFrame, machine: Sequence[str]) -> DataFrame:
    """Return the candidates that pass the lifecycle rules, read from a materialized table.

    `machine` lists the key columns that identify a machine.
    """
    validated = _validate_within_slices(candidates, machine).drop("_kept")
    resolved = _resolve_across_slices(
        validated.where(~all_not_null("reason") | all_not_null("_summary")), machine
    )
    return resolved.where(~all_not_null("reason")).select(*candidates.columns)


def get_rejected_events(candidates: DataFrame, machine: Sequence[str]) -> DataFrame:
    """Return the rejected candidates, each with its `reason` and the preceding valid event."""
    rejected = _resolve_across_slices(
        _validate_within_slices(candidates, machine), machine
    ).where(all_not_null("reason"))
    last_valid_in_summaries = F.array_max(
        F.filter("_kept_in_summaries", lambda event_key: event_key < _moment())
    )
    last_valid = F.when(
        F.col("reason") != _BEFORE_CREATE, F.greatest("_kept", last_valid_in_summaries)
    )
    return rejected.withColumn("_kept", last_valid).select(
        *machine,
        "event_time",
        "event",
        "reason",
        F.col("_kept.event_time").alias("kept_time"),
        F.col("_kept.event").alias("kept_event"),
    )


def _validate_within_slices(candidates: DataFrame, machine: Sequence[str]) -> DataFrame:
    """Add the rejection `reason` and last valid event (`_kept`), using only each row's slice.

    Within a slice, the machine's first CREATE is assumed to have already occurred. Candidates in
    the slice summary get a `_summary` struct holding the known state of their predecessors.
    """
    materialized, boundaries = materialize_with_boundaries(
        candidates, machine, ["event_time", "event"]
    )
    df = boundaries.numbered(materialized)
    for columns in _steps_in_slice(*machine):
        df = df.withColumns(columns)
    return df.select(*candidates.columns, SLICE_COLUMN, "reason", "_kept", "_summary")


def _resolve_across_slices(validated: DataFrame, machine: Sequence[str]) -> DataFrame:
    """Materialize the validated slices and resolve the final `reason` for every candidate."""
    materialized = materialize(validated)
    summaries = materialized.where(all_not_null("_summary"))
    for columns in _steps_across_slices(*machine):
        summaries = summaries.withColumns(columns)
    slice_results = summaries.groupBy(*machine, SLICE_COLUMN, "_since").agg(
        F.map_from_entries(F.collect_list(F.struct(_moment(), "reason"))).alias(
            "_reasons"
        ),
        F.collect_list("_kept").alias("_kept_in_summaries"),
    )
    reason = (
        F.when(all_not_null("_summary"), F.try_element_at("_reasons", _moment()))
        .when(all_not_null(SLICE_COLUMN) & _is_before_first_create(), _BEFORE_CREATE)
        .otherwise(F.col("reason"))
    )
    resolved = materialized.join(
        F.broadcast(slice_results.drop(*machine)), SLICE_COLUMN, "left"
    )
    return resolved.withColumn("reason", reason)


@built_once
def _steps_in_slice(*machine: str) -> list[dict[str, Column]]:
    """Build the ordered `withColumns` steps that validate candidates within a slice.

    `_is_open` marks unresolved candidates, whose validity depends on an earlier slice.
    """
    preceding_window, full_window = _window_specs(*machine, SLICE_COLUMN)
    time = F.col("event_time")
    event = F.col("event")
    is_sliced = all_not_null(SLICE_COLUMN)
    is_switch = all_not_null(enabled_state_flag())
    is_unresolved = F.col("_is_open")
    create_time = F.col("_born")
    created_since_switch = (
        (F.col("_switch.event_time") < create_time) & (time >= create_time)
    ).eqNullSafe(True)
    lacks_prior_switch = is_switch & (~all_not_null("_switch") | created_since_switch)
    lacks_predecessor = (
        all_not_null(created_state_flag()) & ~all_not_null("_created")
        | lacks_prior_switch
    )
    is_valid = ~is_unresolved & ~all_not_null("reason")
    follows_unresolved = F.coalesce(
        _last(F.when(is_unresolved | is_valid, is_unresolved), preceding_window),
        F.lit(True),
    )
    is_summary_row = is_unresolved | (event == CREATE) & (time == create_time)
    for condition in (all_not_null(created_state_flag()), is_switch, is_valid):
        is_summary_row |= _moment() == _last(F.when(condition, _moment()), full_window)
    return [
        {
            "_born": _first_create_time().over(full_window),
            "_since": F.min(F.when(is_sliced | (event == CREATE), time)).over(
                full_window
            ),
            "_created": _last(created_state_flag(), preceding_window),
            "_switch": _last(_switch(), preceding_window),
        },
        {"_is_open": is_sliced & lacks_predecessor},
        {"reason": F.when(~is_unresolved, _invalid_transition_reason())},
        {
            "_passed": _last(F.when(is_valid, _moment("properties")), preceding_window),
            "_is_open": is_unresolved
            | is_sliced & (event == UPDATE) & follows_unresolved,
        },
        {"reason": F.when(~is_unresolved, _with_no_change_reason())},
        {
            "_kept": _last(F.when(is_valid, _moment()), preceding_window),
            "_summary": F.when(
                is_sliced & is_summary_row, F.struct("_created", "_switch", "_passed")
            ),
        },
    ]


@built_once
def _steps_across_slices(*machine: str) -> list[dict[str, Column]]:
    """Build the ordered `withColumns` steps that validate summary rows across slices.

    A row's predecessor comes from its `_summary` or from an earlier summary row.
    """
    preceding_window, full_window = _window_specs(*machine)
    last_passed = _last(
        F.when(~all_not_null("reason"), _moment("properties")), preceding_window
    )
    valid_event = F.when(~all_not_null("reason"), _moment())
    return [
        {
            "_since": _first_create_time().over(full_window),
            "_created": F.coalesce(
                "_summary._created", _last(created_state_flag(), preceding_window)
            ),
            "_switch": F.coalesce(
                "_summary._switch", _last(_switch(), preceding_window)
            ),
        },
        {"reason": _invalid_transition_reason()},
        {"_passed": F.greatest("_summary._passed", last_passed)},
        {"reason": _with_no_change_reason()},
        {"_kept": F.coalesce(valid_event, _last(valid_event, preceding_window))},
    ]


def _invalid_transition_reason() -> Column:
    """Return the rejection reason under the first three rules, or null if they pass.

    Requires the `_since`, `_created` and `_switch` columns.
    """
    event = F.col("event")
    is_created = F.col("_created").eqNullSafe(True)
    enabled_since_create = F.col("_switch.on") & (
        F.col("_switch.event_time") >= F.col("_since")
    )
    is_enabled = enabled_since_create.eqNullSafe(True)
    return (
        F.when(_is_before_first_create(), _BEFORE_CREATE)
        .when((event == CREATE) & is_created, "already_created")
        .when((event == DELETE) & ~is_created, "not_created")
        .when((event == ENABLE) & is_enabled, "already_enabled")
        .when((event == DISABLE) & ~is_enabled, "not_enabled")
    )


def _with_no_change_reason() -> Column:
    """Return the existing `reason`, else "no_change" if an UPDATE's properties match `_passed`."""
    is_unchanged = F.col("properties").eqNullSafe(F.col("_passed.properties"))
    return F.coalesce(
        "reason", F.when((F.col("event") == UPDATE) & is_unchanged, "no_change")
    )


def _is_before_first_create() -> Column:
    """Check whether an event occurs before any CREATE.

    CREATE sorts first within a timestamp, so events at the time of the first CREATE follow it.
    """
    return ~(F.col("event_time") >= F.col("_since")).eqNullSafe(True)


def _first_create_time() -> Column:
    return F.min(F.when(F.col("event") == CREATE, F.col("event_time")))


def _switch() -> Column:
    return F.when(
        all_not_null(enabled_state_flag()),
        F.struct("event_time", enabled_state_flag().alias("on")),
    )


@built_once
def _moment(*more: str) -> Column:
    return F.struct("event_time", "event", *more)


def _last(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(window)


def _window_specs(*keys: str) -> tuple[WindowSpec, WindowSpec]:
    """Return two windows partitioned by `keys`: the preceding rows and the full partition."""
    window = Window.partitionBy(*keys).orderBy("event_time", "event")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    return window.rowsBetween(first, -1), window.rowsBetween(first, last)
