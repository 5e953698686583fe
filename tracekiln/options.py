"""Trace configuration options and their defaults."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from tracekiln.functions.masking import Masker

VM = "vm"
BAREMETAL = "baremetal"
INSTANCE_TYPES = (VM, BAREMETAL)

# Site name -> instance type.
Sites = Mapping[str, str]

# Reference time for the elapsed-seconds columns in published traces.
EPOCH = datetime(2015, 9, 17)
# Cell databases. If two contain the same machine event, the later one takes precedence.
CELLS = ("nova", "nova_cell0")
# Hypervisors are named <rack>-<slot>, as in h07-12.
RACK_PATTERN = r"(\w\d{2})-\d{2}"
# Matches the filename prefix of a database backup.
BACKUP_PATTERN = r"mysql_backup_[0-9]{8}-[0-9]{6}\.sql"
# Bare-metal property name -> output column, in published order.
PROPERTY_COLUMNS = {
    "node_type": "node_type",
    "placement.rack": "rack",
    "architecture.platform_type": "platform_type",
    "main_memory.ram_size": "ram_size",
    "architecture.smt_size": "smt_size",
    "architecture.smp_size": "smp_size",
    "storage_devices.0.size": "disk_size",
}


@dataclass(frozen=True)
class TraceOptions:
    """Trace filtering and anonymisation options. Traces sharing this object can be joined on host.

    Attributes:
        masker: masks identifiers; the default generates a random secret salt.
        epoch: the reference time for elapsed-seconds columns.
        start, end: inclusive bounds on when an action was requested (instance traces only).
        cells: the cell databases to read; None reads every cell of a live-table extract.
        rack_pattern, rack_group: the Java regex and capture group that extract a hypervisor's rack.
        property_names: the bare-metal properties to publish, in order.
        rack_property: the property to replace with a rack number; leave blank to disable.
        backup_pattern: a Java regex that matches the prefix of a backup filename.
        all_changes: build more complete machine traces from audit logs than those published so
            far. Includes every service state change, a hypervisor's initial capacities on its
            CREATE, and all properties on a bare-metal ENABLE or DISABLE.
    """

    masker: Masker = field(default_factory=Masker)
    epoch: datetime | str = EPOCH
    start: datetime | str | None = None
    end: datetime | str | None = None
    cells: tuple[str, ...] | None = None
    rack_pattern: str | None = RACK_PATTERN
    rack_group: int = 1
    property_names: tuple[str, ...] = tuple(PROPERTY_COLUMNS)
    rack_property: str | None = "placement.rack"
    backup_pattern: str = BACKUP_PATTERN
    all_changes: bool = False

    def __post_init__(self) -> None:
        for name in ("epoch", "start", "end"):
            if getattr(self, name) is not None:
                object.__setattr__(self, name, parse_time(getattr(self, name), name))
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")
        if not self.property_names:
            raise ValueError("property_names must name at least one property")
        if self.rack_property and self.rack_property.strip():
            # A misspelt property name would leak real rack names into the trace.
            require_choice(self.rack_property, self.property_names, "rack property")

    def fingerprint(self, sites: Sites | None = None) -> str:
        """Return a hash identifying the options and sites a stored trace was built with."""
        if self.masker.is_random:
            raise ValueError(
                "a stored trace needs a given salt; a random one ends with this run"
            )
        settings = {
            **vars(self),
            "masker": self.masker.fingerprint(),
            "sites": dict(sites or {}),
        }
        settings_json = json.dumps(settings, sort_keys=True, default=str)
        return hashlib.sha256(settings_json.encode()).hexdigest()


def parse_time(value: datetime | str, label: str = "value") -> datetime:
    """Parse an ISO 8601 timestamp, dropping its time zone to match the source records."""
    try:
        timestamp = (
            value if isinstance(value, datetime) else datetime.fromisoformat(value)
        )
    except (TypeError, ValueError):
        raise ValueError(f"{label} is not an ISO 8601 time: {value!r}") from None
    return timestamp.replace(tzinfo=None)


def require_choice(value: str, choices: Collection[str], label: str) -> str:
    """Return `value` if it is in `choices`; otherwise raise a ValueError that lists them."""
    if value not in choices:
        raise ValueError(f"unknown {label} {value!r}; choose from {', '.join(choices)}")
    return value


def require_sites(sites: Sites) -> Sites:
    """Validate that `sites` is non-empty and has only known instance types, and return it."""
    if not sites:
        raise ValueError("name at least one site")
    for instance_type in sites.values():
        require_choice(instance_type, INSTANCE_TYPES, "instance type")
    return sites


def sites_of_type(sites: Sites, instance_type: str) -> list[str]:
    """Return the names of the sites that run `instance_type`."""
    return [
        site
        for site, site_type in require_sites(sites).items()
        if site_type == instance_type
    ]
