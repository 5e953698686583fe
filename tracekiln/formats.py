"""Column definitions and published header names for the instance and machine traces."""

from __future__ import annotations

import re
from dataclasses import dataclass

from tracekiln.options import (
    INSTANCE_TYPES,
    PROPERTY_COLUMNS,
    VM,
    TraceOptions,
    require_choice,
)

CSV, JSONL = FORMATS = ("csv", "jsonl")
INSTANCE, MACHINE = TRACE_TYPES = ("instance", "machine")

PROPERTIES = "PROPERTIES"
# Column -> published name, in CSV header order. The header ends with PROPERTIES.
INSTANCE_HEADER = {
    "instance_uuid": "INSTANCE_UUID",
    "event": "EVENT",
    "start_time": "START_TIME",
    "start_sec": "START_SEC",
    "finish_time": "FINISH_TIME",
    "finish_sec": "FINISH_SEC",
    "event_duration": "EVENT_DURATION",
    "result": "RESULT",
    "instance_name": "INSTANCE_NAME",
    "user_id": "USER_ID",
    "project_id": "PROJECT_ID",
    "host": "HOST_NAME (PHYSICAL)",
}
MACHINE_HEADER = {
    "event_time": "EVENT_TIME",
    "event_time_sec": "EVENT_TIME_SEC",
    "host": "HOST_NAME (PHYSICAL)",
    "event": "EVENT",
}
# Prepended to the header when the output combines traces from multiple backup folders.
FOLDER_HEADER = {"backup_dir": "BACKUP_DIR"}
# Virtual machine and hypervisor properties, in published order.
SIZE = ("memory_mb", "root_gb", "vcpus")
CAPACITIES = ("vcpu_capability", "memory_capability_mb", "disk_capability_gb")
# Early releases have these columns in place of an instance's PROPERTIES.
FLAT_SIZE_HEADER = {"vcpus": "VCPUS", "memory_mb": "MEMORY_MB", "root_gb": "DISK_GB"}

CSV_COLUMNS = {
    INSTANCE: (*INSTANCE_HEADER.values(), PROPERTIES),
    MACHINE: (*MACHINE_HEADER.values(), PROPERTIES),
}
INSTANCE_COLUMNS = (*INSTANCE_HEADER, *SIZE)
TIME_COLUMNS = ("start_time", "finish_time", "event_time")
SECONDS_COLUMNS = ("start_sec", "finish_sec", "event_duration", "event_time_sec")
# Sort keys for published records: ascending, nulls first.
INSTANCE_ORDER = (
    "start_time",
    "finish_time",
    "instance_uuid",
    "event",
    "result",
    "host",
)
MACHINE_ORDER = ("host", "event_time", "event")


@dataclass(frozen=True)
class MachineLayout:
    """Property schema of a machine trace: published keys, column names and the rack column."""

    instance_type: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    rack: str | None


HYPERVISOR_LAYOUT = MachineLayout(
    VM, ("rack", *CAPACITIES), ("rack", *CAPACITIES), "rack"
)


def machine_layout(instance_type: str, options: TraceOptions) -> MachineLayout:
    """Return the machine trace layout for the given instance type."""
    if require_choice(instance_type, INSTANCE_TYPES, "instance type") == VM:
        return HYPERVISOR_LAYOUT
    columns = {
        key: PROPERTY_COLUMNS.get(key) or re.sub(r"\W", "_", f"property_{index}_{key}")
        for index, key in enumerate(options.property_names, 1)
    }
    rack_column = columns.get(options.rack_property)
    return MachineLayout(
        instance_type, tuple(columns), tuple(columns.values()), rack_column
    )
