"""Shared machine trace logic: generate candidate events and publish the valid ones.

Candidates have a scope column (the site or backup folder that identifies a trace), `host`,
`event_time`, `event` and a `properties` struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.formats import CAPACITIES, MachineLayout
from tracekiln.functions.columns import ColumnOrName, as_column, all_not_null
from tracekiln.functions.masking import mask_column
from tracekiln.functions.times import seconds_between, timestamp_literal
from tracekiln.operators.lifecycle import (
    CREATE,
    DELETE,
    UPDATE,
    filter_valid_events,
    switch_event,
)
from tracekiln.operators.ordinal import with_ordinals
from tracekiln.options import VM, TraceOptions
from tracekiln.vocabulary import COMPUTE_BINARY

EVENT_KEY = ("host", "event_time", "event")
# Source columns for a hypervisor's capacities in the compute node records.
NODE_CAPACITIES = ("vcpus", "memory_mb", "local_gb")


def generate_candidates(
    states: DataFrame, *event_specs: tuple[Column | str, ColumnOrName]
) -> DataFrame:
    """Explode each state into one row per (event name, time) pair, dropping null times."""
    event_structs = (
        F.struct(F.lit(event).alias("event"), as_column(time_col).alias("event_time"))
        for event, time_col in event_specs
    )
    return states.select("*", F.inline(F.array(*event_structs))).where(
        all_not_null("event_time")
    )


def generate_hypervisor_candidates(
    states: DataFrame, *extra_cols: ColumnOrName
) -> DataFrame:
    """Generate candidate events from combined node and service states, retaining `extra_cols`."""
    candidates = generate_candidates(
        states,
        (CREATE, "created_at"),
        (UPDATE, "updated_at"),
        (DELETE, "deleted_at"),
        (switch_event("disabled"), "service_time"),
    )
    source_cols = {
        "rack": "rack",
        **dict(zip(CAPACITIES, NODE_CAPACITIES, strict=True)),
    }
    is_not_delete = F.col("event") != DELETE
    property_cols = (
        F.when(is_not_delete, F.col(source)).alias(name)
        for name, source in source_cols.items()
    )
    return candidates.select(
        *extra_cols, *EVENT_KEY, F.struct(*property_cols).alias("properties")
    )


def filter_compute_services(services: DataFrame) -> DataFrame:
    """Keep only compute services, as schedulers and other services run on the same hosts."""
    return services.where(F.col("binary") == COMPUTE_BINARY)


def build_lifecycles(
    candidates: DataFrame, scope: str, rack_col: str | None
) -> DataFrame:
    """Return valid, unmasked events with `properties` flattened into columns.

    If `rack_col` is set, add a `rack_number` assigned within each scope.
    """
    passthrough_cols = (name for name in candidates.columns if name != "properties")
    events = filter_valid_events(candidates, ["host", scope]).select(
        *passthrough_cols, "properties.*"
    )
    return (
        with_ordinals(events, [scope], rack_col, "rack_number", "event_time")
        if rack_col
        else events
    )


def machine_trace(
    candidates: DataFrame,
    scope: str,
    layout: MachineLayout,
    options: TraceOptions,
    *extra_cols: str,
) -> DataFrame:
    """Build a trace of valid events with masked hosts, rack numbers and seconds since the epoch.

    `event_time_sec` is -1 for events before the epoch. Bare-metal properties are strings, so their
    rack number is cast to a string and an empty rack stays empty. `extra_cols` are appended last.
    """
    events = build_lifecycles(candidates, scope, layout.rack)
    if layout.rack:
        rack_number = F.col("rack_number")
        if layout.instance_type != VM:
            rack_number = F.when(F.col(layout.rack) == "", "").otherwise(
                rack_number.cast("string")
            )
        events = events.withColumn(layout.rack, rack_number)

    seconds = seconds_between(timestamp_literal(options.epoch), "event_time")
    return events.select(
        scope,
        mask_column("host", options.masker).alias("host"),
        "event_time",
        "event",
        F.when(seconds < 0, -1.0).otherwise(seconds).alias("event_time_sec"),
        *layout.columns,
        *extra_cols,
    )
