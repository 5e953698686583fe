"""Row-by-row reference logic that SQL cannot express: dump parsing, lifecycles, serialization."""

from __future__ import annotations

import ast
import bz2
import csv
import gzip
import hashlib
import io
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise, product

from tracekiln.formats import CAPACITIES, INSTANCE_COLUMNS, INSTANCE_HEADER, SIZE
from tracekiln.options import CELLS, EPOCH, PROPERTY_COLUMNS

# Event -> (state flag, value of the flag after the event).
_STATE_TRANSITIONS = {
    "CREATE": ("exists", True),
    "DELETE": ("exists", False),
    "ENABLE": ("on", True),
    "DISABLE": ("on", False),
}


def mask(text: str | None) -> str:
    return hashlib.sha256(f"pepper{text}".encode()).hexdigest()[:32] if text else ""


def filter_state_changes(events: list[tuple]) -> list[tuple]:
    """Keep one machine's (time, event, properties) rows that change its state or properties."""
    changes = []
    state = {"exists": False, "on": False}
    for time, event, properties in sorted(events, key=lambda row: row[:2]):
        new_state = state | dict(
            [_STATE_TRANSITIONS[event]] if event in _STATE_TRANSITIONS else []
        )
        is_change = new_state != state or (
            event == "UPDATE" and changes and changes[-1][2] != properties
        )
        if is_change and (changes or new_state["exists"]):
            changes.append((time, event, properties))
            state = new_state
    return changes


@dataclass
class Dump:
    folder: str
    name: str
    time: datetime
    size: int
    packing: str
    # (database, table) -> (columns, rows); None if the file is unreadable.
    tables: dict | None
    number: int | None = None

    def rows(self, database: str, table: str) -> list[dict]:
        return self.tables.get((database, table), ([], []))[1]


def read_dumps(files: list[dict]) -> list[Dump]:
    """Parse files matching the backup name pattern, ordered by modification time and name."""
    dumps, dump_counts = [], defaultdict(int)
    for file in sorted(files, key=lambda row: (row["modified_at"], row["file_name"])):
        folder = file["backup_dir"]
        name = file["file_name"]
        content = file["content"]
        if re.match(r"mysql_backup_[0-9]{8}-[0-9]{6}\.sql", name):
            codec = (
                "gz"
                if name.endswith(".gz")
                else "bz2" if name.endswith(".bz2") else "plain"
            )
            tables = _parse_dump_tables(content, codec)
            dumps.append(
                Dump(folder, name, file["modified_at"], len(content), codec, tables)
            )
            if tables is not None:
                dumps[-1].number = dump_counts[folder] = dump_counts[folder] + 1
    return dumps


def table_totals(dumps: list[Dump]) -> Iterator[tuple]:
    for dump in _whole(dumps):
        for table, (columns, rows) in dump.tables.items():
            values = [value for row in rows for value in row.values()]
            length = sum(len(value) for value in values if isinstance(value, str))
            totals = len(rows), values.count(None), length
            yield dump.folder, dump.name, *table, ",".join(columns), *totals


def hypervisor_snapshots(dumps: list[Dump]) -> Iterator[tuple]:
    for dump, cell in product(_whole(dumps), CELLS):
        nodes, services = (
            enumerate(dump.rows(cell, t), 1) for t in ("compute_nodes", "services")
        )
        for (node_row, node), (service_row, service) in product(nodes, services):
            host = node["hypervisor_hostname"]
            is_compute = service["binary"] == "nova-compute"
            if host and is_compute and _non_null_equal(node["host"], service["host"]):
                rack = re.search(r"(\w\d\d)-\d\d", host)
                yield (
                    *(
                        dump.folder,
                        dump.number,
                        dump.time,
                        cell,
                        node_row,
                        service_row,
                        host,
                    ),
                    rack[1] if rack else "UNKNOWN",
                    *(
                        _time(node[name])
                        for name in ("created_at", "updated_at", "deleted_at")
                    ),
                    *(node[name] for name in ("vcpus", "memory_mb", "local_gb")),
                    _time(service["updated_at"]),
                    service["disabled"] == 1,
                )


def vanished_hosts(dumps: list[Dump]) -> Iterator[tuple]:
    snapshots_by_folder = defaultdict(list)
    for dump in _whole(dumps):
        if any(
            {(c, "compute_nodes"), (c, "services")} <= dump.tables.keys() for c in CELLS
        ):
            snapshots_by_folder[dump.folder].append(
                (dump, {row[6] for row in hypervisor_snapshots([dump])})
            )
    for snapshots in snapshots_by_folder.values():
        for (old, old_hosts), (new, new_hosts) in pairwise(snapshots):
            for host in old_hosts - new_hosts:
                yield new.folder, new.number, host, new.time, old.number


def hypervisor_candidates(dumps: list[Dump]) -> list[tuple]:
    candidates, null_properties = {}, (None,) * 4
    snapshots = sorted(
        hypervisor_snapshots(dumps), key=lambda row: (-row[1], row[3], row[4])
    )
    for (
        folder,
        *_,
        host,
        rack,
        created,
        updated,
        deleted,
        cpus,
        ram,
        disk,
        last_seen,
        disabled,
    ) in snapshots:
        times = {
            "CREATE": created,
            "UPDATE": updated,
            "DISABLE" if disabled else "ENABLE": last_seen,
        }
        for event, time in times.items():
            candidates[folder, host, time, event] = (rack, cpus, ram, disk)
        candidates[folder, host, deleted, "DELETE"] = null_properties
    for folder, _, host, time, _ in vanished_hosts(dumps):
        candidates[folder, host, time, "DELETE"] = null_properties
    return [(*key, *properties) for key, properties in candidates.items() if key[2]]


def hypervisor_trace(dumps: list[Dump]) -> list[tuple]:
    return _build_trace_rows(hypervisor_candidates(dumps), rack_at=0, number=list.index)


def stitched_trace(
    dumps: list[Dump], audit_events: list[tuple], cutover: datetime
) -> list[tuple]:
    """Merge a site's dumps and its audit log candidate events into one trace."""
    audit_hosts = {row[0] for row in audit_events}
    merged = {}
    first_seen = {}
    for dump in reversed(dumps):
        first_seen |= {row[:4]: dump.time for row in hypervisor_candidates([dump])}
    dump_events = sorted(
        hypervisor_candidates(dumps),
        key=lambda row: (first_seen.get(row[:4], cutover), row[0]),
    )
    for _, host, time, event, *properties in dump_events:
        if time < cutover or host not in audit_hosts:
            merged.setdefault((host, time, event), (properties, "dump"))
    for host, time, event, *properties in audit_events:
        if time >= cutover or event == "CREATE":
            merged.setdefault((host, time, event), (properties, "audit"))
    sources = {(mask(key[0]), *key[1:]): source for key, (_, source) in merged.items()}
    candidates = [("", *key, *properties) for key, (properties, _) in merged.items()]
    return [
        (*row[1:], sources[row[1:4]])
        for row in _build_trace_rows(candidates, 0, list.index)
    ]


def baremetal_snapshots(dumps: list[Dump]) -> Iterator[tuple]:
    for dump in _whole(dumps):
        names, matches_by_node = dump.rows("blazar", "extra_capabilities"), defaultdict(
            list
        )
        for node, host in product(
            dump.rows("ironic", "nodes"), dump.rows("blazar", "computehosts")
        ):
            if _non_null_equal(node["uuid"], host["hypervisor_hostname"]):
                matches_by_node[node["uuid"]] += [
                    (node, host, value, name)
                    for value in dump.rows("blazar", "computehost_extra_capabilities")
                    if _non_null_equal(host["id"], value["computehost_id"])
                    for name in _lookup_capability_names(value, names)
                    if name in PROPERTY_COLUMNS
                ]
        for matches in filter(None, matches_by_node.values()):
            node, host, _, _ = matches[-1]
            values = {name: value["capability_value"] for _, _, value, name in matches}
            change_times = [
                _time(match[2][key])
                for match in matches
                for key in ("created_at", "updated_at")
            ]
            yield (
                *(dump.folder, dump.number, node["uuid"], _time(host["created_at"])),
                max(filter(None, change_times), default=None),
                _time(node["updated_at"]),
                node["maintenance"] == 1,
                *map(values.get, PROPERTY_COLUMNS),
            )


def baremetal_candidates(dumps: list[Dump]) -> list[tuple]:
    candidates = {}
    for (
        folder,
        _,
        node,
        created,
        updated,
        last_seen,
        disabled,
        *values,
    ) in baremetal_snapshots(dumps):
        times = {
            "CREATE": created,
            "UPDATE": updated,
            "DISABLE" if disabled else "ENABLE": last_seen,
        }
        for event, time in times.items():
            candidates.setdefault((folder, node, time, event), tuple(values))
    return [(*key, *properties) for key, properties in candidates.items() if key[2]]


def baremetal_trace(dumps: list[Dump]) -> list[tuple]:
    def get_rack_index(racks: list[str], rack: str) -> str:
        return rack and str(racks.index(rack))

    return _build_trace_rows(
        baremetal_candidates(dumps), rack_at=1, number=get_rack_index
    )


def instance_line(row: tuple, file_format: str, is_baremetal: bool) -> str:
    """Serialize an instance trace row with the standard library's csv or json module."""
    values = dict(zip(INSTANCE_COLUMNS, map(_wrap_float, row), strict=True))
    size = {name: values[name] for name in SIZE}
    record = {key: values[name] for name, key in INSTANCE_HEADER.items()}
    if file_format == "jsonl":
        seconds = {
            key: record.pop(key)
            for key in ("START_SEC", "FINISH_SEC", "EVENT_DURATION")
        }
        record |= (size if is_baremetal else {}) | seconds
    return _line(record | {"PROPERTIES": {} if is_baremetal else size}, file_format)


def machine_line(row: tuple, file_format: str, is_baremetal: bool) -> str:
    """Serialize a machine trace row, whose first field is the host, as CSV or JSON."""
    host, time, event, seconds, *_ = row
    time = _wrap_float(time)
    seconds = -1 if seconds < 0 else _wrap_float(seconds)
    event_fields = {"HOST_NAME (PHYSICAL)": host, "EVENT": event}
    time_fields = {"EVENT_TIME_SEC": seconds}
    record = {"EVENT_TIME": time} | (
        time_fields | event_fields
        if file_format == "csv"
        else event_fields | time_fields
    )
    return _line(
        record | {"PROPERTIES": machine_properties(row, is_baremetal)}, file_format
    )


def machine_properties(row: tuple, is_baremetal: bool) -> dict:
    _, _, event, _, *values = row
    if not is_baremetal:
        props = dict(zip(("rack", *CAPACITIES), values, strict=True))
        return {"rack": None} if event == "DELETE" else props
    props = dict(zip(PROPERTY_COLUMNS, values, strict=True))
    props["placement.rack"] = props["placement.rack"] and int(props["placement.rack"])
    return {
        key: text
        for key, text in props.items()
        if text is not None or key == "placement.rack"
    }


class _SecondsLiteral:
    def __init__(self, value: float) -> None:
        self.digits = re.sub(r"(?<=\d)0+$", "", f"{value:.6f}")

    def __str__(self) -> str:
        return self.digits


def _wrap_float(value: object) -> object:
    if isinstance(value, datetime):
        return value.isoformat()
    return _SecondsLiteral(value) if isinstance(value, float) else value


def _line(record: dict, file_format: str) -> str:
    if file_format == "jsonl":
        return re.sub(r'"<<|>>"', "", json.dumps(record, default="<<{}>>".format))
    buffer = io.StringIO()
    csv.writer(buffer).writerow(map(str, record.values()))
    return buffer.getvalue().removesuffix("\r\n")


def _build_trace_rows(candidates: list[tuple], rack_at: int, number) -> list[tuple]:
    machines = defaultdict(list)
    racks = defaultdict(set)
    rows = []
    for folder, host, time, event, *properties in candidates:
        machines[folder, host].append((time, event, properties))
    changes = [
        (*machine, *event)
        for machine in machines
        for event in filter_state_changes(machines[machine])
    ]
    for folder, *_, properties in changes:
        racks[folder] |= {properties[rack_at]} - {None}
    for folder, host, time, event, properties in changes:
        if properties[rack_at] is not None:
            properties[rack_at] = number(sorted(racks[folder]), properties[rack_at])
        seconds = (time - EPOCH).total_seconds() if time >= EPOCH else -1.0
        rows.append((folder, mask(host), time, event, seconds, *properties))
    return rows


def _parse_dump_tables(content: bytes, codec: str) -> dict | None:
    decompress = {"gz": gzip.decompress, "bz2": bz2.decompress, "plain": bytes}[codec]
    try:
        text = decompress(content).decode()
    except (OSError, EOFError, ValueError, zlib.error):
        return None
    if not text.rstrip("\n").rpartition("\n")[2].startswith("-- Dump completed"):
        return None
    tables = {}
    for section in text.split("\nUSE `")[1:]:
        for table in section.split("\nDROP TABLE IF EXISTS `")[1:]:
            columns = re.findall(r"\n +`(\w+)`", table)
            rows = [
                dict(zip(columns, values, strict=True))
                for statement in re.findall(r"\nINSERT INTO `\w+` VALUES (.*);", table)
                for values in _parse_insert_values(statement)
            ]
            tables[section.partition("`")[0], table.partition("`")[0]] = columns, rows
    return tables


def _parse_insert_values(statement: str) -> Iterator[list]:
    """Parse INSERT values as Python literals. NULL parses as an identifier and maps to None."""
    source = f"[{statement}]".replace("\r", "\\r")
    for row in ast.parse(source, mode="eval").body.elts:
        yield [
            None if isinstance(node, ast.Name) else ast.literal_eval(node)
            for node in row.elts
        ]


def _lookup_capability_names(value: dict, names: list[dict]) -> list[str]:
    if "capability_name" in value:
        return [value["capability_name"]]
    return [
        name["capability_name"]
        for name in names
        if _non_null_equal(name["id"], value["capability_id"])
    ]


def _whole(dumps: list[Dump]) -> list[Dump]:
    return [dump for dump in dumps if dump.number]


def _non_null_equal(left: object, right: object) -> bool:
    return left is not None and left == right


def _time(text: str | None) -> datetime | None:
    try:
        return datetime.fromisoformat(text).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None
