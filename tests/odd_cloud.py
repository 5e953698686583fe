"""Generate a small cloud dataset that covers edge cases in the supported inputs.

All data is synthetic, including the corrupt payloads and dumps. Values are sampled from
low-cardinality pools, so ties, duplicates, nulls and dangling foreign keys are common.
"""

from __future__ import annotations

import bz2
import gzip
import json
from datetime import datetime, timedelta
from itertools import product
from random import Random

from tracekiln.options import PROPERTY_COLUMNS

# Timestamps around the daylight saving gap in Chicago, month boundaries, and the epoch.
_BASE_TIME = datetime(2024, 3, 10, 1, 30)
TIMES = [
    *(
        _BASE_TIME + timedelta(minutes=minutes)
        for minutes in (0, 1, 15, 30, 45, 60, 61, 90, 150, 1440)
    ),
    _BASE_TIME + timedelta(minutes=30, microseconds=1),
    _BASE_TIME + timedelta(seconds=0.25),
    *(datetime(2024, month, 1) for month in (2, 3, 4, 5)),
    datetime(2024, 2, 28, 23, 59, 59, 999999),
    datetime(2024, 4, 30, 23, 59, 59),
    datetime(2024, 6, 5, 12),
    datetime(2015, 9, 16, 23),
]
TEXTS = [
    "",
    " ",
    "None",
    "NULL",
    'a "b", c',
    "it's",
    "'\"",
    "x\ny",
    "x\r\ny\r",
    "C:\\n",
    "é\x7f😀\xa0",
]
HOSTS = ["a01-01.x", "a01-02.x", "a01-03.x", "b02-01.x", "A01-01.X", "plain", "", None]
UUIDS = [f"i{index}" for index in range(12)] + ["", None]
USERS = ["u1", "u2", "u3", "u4", "p1", "admin", "Admin", "", None]
PROJECTS = ["p1", "p2", "p3", "p4", "é", "admin", "admin ", "", None]
EVENTS = ["build_instance", "terminate_instance"] * 3 + ["power_on", "#first", "", None]
EVENTS += ["power_off", "finish_migration", "finish_resize"]
RESULTS = ["Success"] * 12 + ["Error"] * 6 + ["success", None, *TEXTS]
SIZES = [
    (1, 512, 1),
    (1, 2048, 20),
    (2, 4096, 40),
    (0, 1, 1),
    (None, 512, 1),
    (2, None, None),
]
FLAGS = [0, 0, 0, 1, 1, 1.0, True, False, "1", 2, None]
NODES = ["n1", "n2", "n3", "n4", "n5", "", None]
PROPERTIES = [*PROPERTY_COLUMNS, "node_type", "placement.rack", "other", None]
VALUES = ["r1", "r2", "R1", "48", None, *TEXTS]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    "7",
    '{"id": 1',
    '{"id": 1} x',
    "{'id': 1}",
    '[{"id": 1}]',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return generated rows for every table, keyed by table name."""
    generator = _TableGenerator(seed)
    tables = (
        generator.audit_logs() | generator.live_tables() | generator.api_responses()
    )
    return tables | _TableGenerator(seed).backups()


def sql_dump(databases: dict[str, dict[str, tuple[list[str], list[dict]]]]) -> str:
    """Render databases as a SQL dump. Each table is given as a (columns, rows) pair."""

    def to_sql_literal(value: object) -> str:
        if value is None or isinstance(value, int):
            return "NULL" if value is None else str(value)
        escapes = str.maketrans({"\\": "\\\\", "'": "\\'", '"': '\\"', "\n": "\\n"})
        return f"'{str(value).translate(escapes)}'"

    lines = ["-- SQL dump"]
    for database, tables in databases.items():
        lines.append(f"USE `{database}`;")
        for name, (columns, rows) in tables.items():
            lines += [f"DROP TABLE IF EXISTS `{name}`;", f"CREATE TABLE `{name}` ("]
            lines += [f"  `{column}` text," for column in columns]
            lines += ["  PRIMARY KEY (`id`)", ");", f"LOCK TABLES `{name}` WRITE;"]
            tuples = [
                f"({','.join(to_sql_literal(row[column]) for column in columns)})"
                for row in rows
            ]
            for start in range(0, len(tuples), 3):
                lines.append(
                    f"INSERT INTO `{name}` VALUES {','.join(tuples[start : start + 3])};"
                )
            lines += ["UNLOCK TABLES;", ""]
    return "\n".join([*lines, "-- Dump completed on some day", "", ""])


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def rows(self, count: int, **pools: list) -> list[dict]:
        rows = [
            {name: self.pick(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        for row in rows:
            row.update(
                zip(
                    ("vcpus", "memory_mb", "root_gb"), row.pop("size", ()), strict=False
                )
            )
        return rows

    def time_texts(self) -> list[str | None]:
        tz_suffixes = ["", "", "Z", "+05:30"]
        timestamps = [
            time.isoformat(self.pick(" T")) + self.pick(tz_suffixes)
            for time in TIMES * 3
        ]
        return timestamps + [
            None,
            None,
            "",
            "n/a",
            "0000-00-00 00:00:00",
            "2024-02-30 00:00:00",
            "2024-03",
        ]

    def log(self, payloads: list[dict], sites: list[str], inserts: int) -> list[dict]:
        """Generate audit rows in random order, with an INSERT rate of `inserts / (inserts + 3)`."""
        rows = []
        for payload in payloads:
            source = (
                {"source_table": payload.pop("table")} if "table" in payload else {}
            )
            fields = {
                key: value
                for key, value in payload.items()
                if self.random.random() < 0.98
            }
            payload_json = json.dumps(fields, ensure_ascii=self.pick([True, False]))
            row = source | {
                "site": self.pick(sites),
                "audit_event_type": self.pick(
                    ["INSERT"] * inserts + ["UPDATE", "UPDATE", "DELETE"]
                ),
                "audit_changed_at": self.pick(TIMES),
                "data": (
                    payload_json
                    if self.random.random() < 0.95
                    else self.pick(MALFORMED_PAYLOADS)
                ),
            }
            rows += [row] * self.pick([1] * 9 + [2])
        audit_ids = self.random.sample(range(10**6), len(rows))
        rows = [
            row | {"audit_id": audit_id}
            for row, audit_id in zip(rows, audit_ids, strict=True)
        ]
        return rows + self.random.sample(rows, len(rows) // 10)

    def audit_logs(self) -> dict[str, list[dict]]:
        times = self.time_texts()
        ids = [*range(40), "7", "007", -3, "-3", 4.0, 2**70, None]
        all_sites = ["vm_east"] * 6 + ["metal_north"] * 3 + ["metal_south", "elsewhere"]
        vm_sites = ["vm_east"] * 9 + ["elsewhere"]
        baremetal_sites = ["metal_north"] * 5 + ["metal_south"] * 3 + ["elsewhere"]
        owners = {
            "user_id": USERS,
            "project_id": PROJECTS,
            "vm_state": ["active", None],
        }
        placement = {"host": HOSTS, "node": NODES, "size": [*SIZES, ("2", "4096", 40)]}
        lifecycle = {"created_at": times, "deleted_at": times + [None] * 300}
        event_fields = {
            "event": EVENTS,
            "result": RESULTS,
            "start_time": times,
            "finish_time": times,
        }
        capacity = {
            "vcpus": [2, 2, 2, "2", 4, 0, None],
            "memory_mb": [8],
            "local_gb": [9, 9, 9, None],
        }
        host_ids = [*"abcdef", None]
        property_ids = [*"abcdefghij", None]

        instances = self.rows(
            110, uuid=UUIDS, hostname=[*TEXTS, None], **owners, **placement, **lifecycle
        )
        actions = self.rows(
            220, id=ids, instance_uuid=UUIDS, action=["create", "stop"], **lifecycle
        )
        events = self.rows(
            700, id=[*range(200), None], action_id=ids, host=HOSTS, **event_fields
        )
        nodes = self.rows(
            130, hypervisor_hostname=HOSTS, host=HOSTS, **capacity, **lifecycle
        )
        binaries = ["nova-compute"] * 6 + ["nova-scheduler", None]
        services = self.rows(200, host=HOSTS, binary=binaries, disabled=FLAGS)
        capabilities = {
            "computehost_id": host_ids,
            "property_id": property_ids,
            "capability_value": VALUES,
        }
        baremetal = [
            *self.rows(130, table=["nodes"], uuid=NODES[1:], maintenance=FLAGS),
            *self.rows(
                30,
                table=["computehosts"],
                id=host_ids,
                hypervisor_hostname=NODES,
                **lifecycle,
            ),
            *self.rows(250, table=["capabilities"], **capabilities),
            *self.rows(
                40, table=["properties"], id=property_ids, property_name=PROPERTIES
            ),
        ]
        return {
            "audit_instances": self.log(instances, all_sites, inserts=5),
            "audit_actions": self.log(actions, all_sites, inserts=12),
            "audit_action_events": self.log(events, all_sites, inserts=12),
            "audit_compute_nodes": self.log(nodes, vm_sites, inserts=9),
            "audit_services": self.log(services, vm_sites, inserts=1),
            "audit_baremetal": self.log(baremetal, baremetal_sites, inserts=3),
        }

    def live_tables(self) -> dict[str, list[dict]]:
        times = [*TIMES, None, None]
        owners = {"user_id": USERS, "project_id": PROJECTS}
        lifecycle = {
            "created_at": times,
            "launched_at": times,
            "deleted_at": times + [None] * 15,
        }
        placement = {
            "host": HOSTS[3:],
            "node": HOSTS,
            "size": SIZES,
            "image_ref": ["a", "b", None],
        }
        instance_fields = {"hostname": [*TEXTS, None], "vm_state": ["active", None]}
        action_fields = {
            "action": ["create", "migrate", None],
            "request_id": ["r"],
            "created_at": times,
        }
        event_fields = {
            "event": EVENTS,
            "result": RESULTS,
            "start_time": times,
            "finish_time": times,
        }

        def assign_cells(rows: list[dict]) -> list[dict]:
            cells = ["nova", "nova_cell0"]
            return [
                row | {"cell": cells[n % 2], "id": n // 2} for n, row in enumerate(rows)
            ]

        instances = assign_cells(
            self.rows(160, **instance_fields, **owners, **placement, **lifecycle)
        )
        actions = self.rows(
            200, instance_uuid=[*UUIDS[8:], "lost"], **action_fields, **owners
        )
        events = self.rows(
            500,
            action_id=[*range(105), None],
            host=HOSTS,
            traceback=TEXTS,
            **event_fields,
        )
        return {
            "cell_instances": [row | {"uuid": f"i{row['id']}"} for row in instances],
            "cell_actions": assign_cells(actions),
            "cell_action_events": assign_cells(events),
        }

    def api_responses(self) -> dict[str, list[dict]]:
        times = self.time_texts()
        flavors = [
            dict(zip(("vcpus", "ram", "disk"), size, strict=True)) for size in SIZES
        ]
        events = self.rows(
            40, event=EVENTS, result=RESULTS, start_time=times, finish_time=times
        )
        event_lists = [
            None,
            [],
            [None],
            *(self.random.sample([*events, None], 3) for _ in range(20)),
        ]
        owners = {
            "user_id": USERS,
            "project_id": PROJECTS,
            "hypervisor_hostname": HOSTS,
        }
        server_fields = {
            "id": UUIDS[1:-1],
            "name": [*TEXTS, None],
            "deleted": [True, False, None],
        }
        action_fields = {
            "instance_uuid": UUIDS[:-1],
            "request_id": ["r", "s"],
            "action": ["create"],
        }
        return {
            "api_servers": self.rows(
                18, flavor=[*flavors, None], **server_fields, **owners
            ),
            "api_action_details": self.rows(40, events=event_lists, **action_fields),
        }

    def backups(self) -> dict[str, list[dict]]:
        compressors = {"": bytes, ".gz": gzip.compress, ".bz2": bz2.compress}
        generators_by_folder = {
            "vm/a": self.cells,
            "vm/b %": self.cells,
            "metal/a": self.metal,
            "metal/b": self.metal,
        }
        files = []
        for folder, generate_databases in generators_by_folder.items():
            for day in range(10, 24):
                suffix = self.pick(list(compressors))
                dump = sql_dump(generate_databases()).encode()
                dump = self.pick([dump] * 12 + [b"\xff" + dump, dump + b"more"])
                content = compressors[suffix](dump)
                name = f"mysql_backup_202401{day}-000000.sql{suffix}"
                files += self.rows(
                    1,
                    backup_dir=[folder],
                    file_name=[name] * 12
                    + [f"old_{name}", f"{name}.md5", f"{name}.bz2"],
                    modified_at=TIMES,
                    content=[content] * 12 + [content[:-25], b""],
                )
        # The archive reuses some file names with different content and adds dumps predating the logs.
        archive = [file | {"content": b""} for file in files[:3]]
        for folder, day in product(["vault/a", "vault/b"], range(10, 15)):
            archive += self.rows(
                1,
                backup_dir=[folder],
                file_name=[f"mysql_backup_201401{day}-000000.sql"],
                modified_at=[time.replace(year=2014) for time in TIMES],
                content=[sql_dump(self.cells()).replace("'2024-", "'2014-").encode()],
            )
        sites = dict.fromkeys(["vm/a", "vm/b %", "vault/a", "vault/b"], "vm_east")
        sites["metal/a"] = None
        folders = [
            {"backup_dir": folder, "site": site} for folder, site in sites.items()
        ]
        return {"dump_files": files, "dump_archive": archive, "backup_folders": folders}

    def table(self, most: int, **pools: list) -> tuple[list[str], list[dict]]:
        times = [time for time in TIMES[:14] if not time.microsecond]
        times += [None, "0000-00-00 00:00:00"]
        pools = {"id": [1, 2, 3, 4], "created_at": times, "updated_at": times, **pools}
        count = self.pick([0, most // 2, most, most, most, most])
        return self.random.sample(list(pools), len(pools)), self.rows(count, **pools)

    def some(self, tables: dict) -> dict:
        return {
            name: table for name, table in tables.items() if self.random.random() < 0.8
        }

    def cells(self) -> dict:
        host_keys = ["h1", "h2", "H1", None]
        node_fields = {
            "hypervisor_hostname": HOSTS,
            "deleted_at": [None] * 9 + [TIMES[3]],
        }
        capacity = {"vcpus": [2, 2, 4, -1, None], "memory_mb": [8], "local_gb": [9]}
        service_fields = {
            "binary": ["nova-compute"] * 3 + ["other"],
            "disabled": [0, 0, 1, 1, 2, None],
        }
        reasons = [*TEXTS, "),(", "a\nUNLOCK TABLES;\nUSE `other`;"]
        return {
            database: self.some(
                {
                    "compute_nodes": self.table(
                        6, host=host_keys, **node_fields, **capacity
                    ),
                    "services": self.table(
                        4, host=host_keys, disabled_reason=reasons, **service_fields
                    ),
                }
            )
            for database in ("nova_cell0", "nova", "staging")
        }

    def metal(self) -> dict:
        ids = [1, 2, 3, 4, None]
        key_fields = self.pick(
            [{"capability_name": PROPERTIES}, {"capability_id": ids}]
        )
        key_fields = self.pick(
            [
                key_fields,
                key_fields,
                {"capability_name": PROPERTIES, "capability_id": ids},
            ]
        )
        capabilities = self.table(
            14, computehost_id=ids, capability_value=VALUES, **key_fields
        )
        return {
            "ironic": self.some(
                {"nodes": self.table(8, uuid=NODES, maintenance=[0, 1, 2, None])}
            ),
            "blazar": {
                "computehosts": self.table(6, hypervisor_hostname=NODES),
                "computehost_extra_capabilities": capabilities,
                **self.some(
                    {"extra_capabilities": self.table(6, capability_name=PROPERTIES)}
                ),
            },
        }
