"""Test that incremental and streaming jobs match the batch result for any split of the input."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_cloud import sql_dump
from tests.sample_cloud import OPTIONS, SITES, VM_SITES
from tests.support import (
    assert_same_rows,
    at,
    audit_row,
    expected_rows,
    count_scanned_rows,
    read_table_rows,
    write_tables,
)
from tracekiln import BAREMETAL, VM, Masker
from tracekiln.functions.times import add_seconds, timestamp_literal
from tracekiln.incremental.backup_trace import EXTRACTS, IncrementalBackupTrace
from tracekiln.incremental.instance_state import InstanceStateTable
from tracekiln.incremental.instance_trace import (
    IncrementalInstanceTrace,
    LateDeliveryError,
)
from tracekiln.options import CELLS
from tracekiln.quality.logs import AUDIT_TABLES
from tracekiln.sources.backups import read_files_from_table
from tracekiln.sources.tables import SCHEMAS, read_table
from tracekiln.storage.files import Location
from tracekiln.storage.store import UNREADABLE_TABLE, Store
from tracekiln.streaming import alerts, launches, rates, sessions, traces
from tracekiln.streaming.runner import LandingZone

INSTANCES, ACTIONS, EVENTS, NODES, SERVICES, _ = AUDIT_TABLES
TRACE_ARGS = (VM_SITES, OPTIONS)
# Reference SQL query name -> (start function, extra arguments, output table, streamed tables).
STREAMS = {
    "stream_instance_trace": (
        traces.start_instance_trace,
        TRACE_ARGS,
        traces.INSTANCE_TRACE,
        [EVENTS],
    ),
    "stream_machine_trace": (
        traces.start_machine_trace,
        TRACE_ARGS,
        traces.MACHINE_TRACE,
        [NODES, SERVICES],
    ),
    "stream_hourly_event_rates": (
        rates.start_hourly_rates,
        (),
        rates.HOURLY_RATES,
        [EVENTS],
    ),
    "stream_unfinished_events": (
        alerts.start_unfinished_alerts,
        (),
        alerts.ALERTS,
        [EVENTS],
    ),
    "stream_launch_latency": (
        launches.start_launch_latency,
        (),
        launches.LAUNCHES,
        [ACTIONS, EVENTS],
    ),
    "stream_user_sessions": (
        sessions.start_user_sessions,
        (),
        sessions.SESSIONS,
        ["cell_actions"],
    ),
}


def shuffled_thirds(rows: list) -> list[list]:
    shuffled = Random(3).sample(rows, len(rows))
    return [shuffled[start::3] for start in range(3)]


def inject_commit_failure(monkeypatch, committed: bool) -> None:
    """Fail the next batch just before or just after its commit marker is moved into place."""
    original_move_to = Location.move_to

    def failing_move_to(marker, destination):
        monkeypatch.undo()
        if committed:
            original_move_to(marker, destination)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Location, "move_to", failing_move_to)


def test_instance_trace_is_correct_after_each_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    # Events arrive before their actions, and actions before their instances.
    batch_bounds = {
        INSTANCES: (0, 1, 3, 10),
        ACTIONS: (0, 2, 7, 10),
        EVENTS: (0, 6, 9, 10),
    }
    cumulative_dir = tmp_path / "so_far"
    write_tables(
        cumulative_dir,
        **{
            name: read_table_rows(odd_dir, name)
            for name in SCHEMAS.keys() - batch_bounds
        },
    )

    def create_job(options=OPTIONS):
        return IncrementalInstanceTrace(
            Store(spark, tmp_path / "store"), SITES, options
        )

    for batch_id in range(3):
        rows_by_table = {
            name: [
                r
                for r in read_table_rows(odd_dir, name)
                if bounds[batch_id] <= r["audit_id"] / 1e5 < bounds[batch_id + 1]
            ]
            for name, bounds in batch_bounds.items()
        }
        folder = write_tables(tmp_path / str(batch_id), **rows_by_table)
        batch_args = [
            str(batch_id),
            *(read_table(spark, folder, name) for name in batch_bounds),
        ]
        if batch_id:
            inject_commit_failure(monkeypatch, committed=batch_id == 2)
            with pytest.raises(RuntimeError, match="stopped"):
                create_job().apply(*batch_args)
        create_job().apply(*batch_args)
        expected = expected_rows(
            write_tables(cumulative_dir, **rows_by_table), "site_instance_traces"
        )
        assert_same_rows(create_job().trace(), expected)

    create_job().apply(
        "all again", *(read_table(spark, odd_dir, name) for name in batch_bounds)
    )
    assert_same_rows(create_job().trace(), expected)
    for overrides in ({"masker": Masker(salt="other")}, {"epoch": at(0)}):
        with pytest.raises(ValueError, match="another salt, epoch"):
            create_job(replace(OPTIONS, **overrides))


def test_out_of_order_batches_do_not_drop_events(spark, odd_dir, tmp_path):
    job = IncrementalInstanceTrace(Store(spark, tmp_path / "store"), SITES, OPTIONS)
    parent_dfs = [read_table(spark, odd_dir, name) for name in (INSTANCES, ACTIONS)]
    events = read_table_rows(odd_dir, EVENTS)
    ids = sorted({row["audit_id"] for row in events})
    for name, selected_ids in {
        "later_half_with_gaps": ids[len(ids) // 2 :: 2],
        "all": ids,
    }.items():
        rows = [row for row in events if row["audit_id"] in selected_ids]
        folder = write_tables(tmp_path / name, audit_action_events=rows)
        job.apply(name, *parent_dfs, read_table(spark, folder, EVENTS))
    assert_same_rows(job.trace(), expected_rows(odd_dir, "site_instance_traces"))


def test_conflicting_late_insert_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path / "store")

    def apply_insert(audit_id: int, user_id: str) -> None:
        logs = {
            INSTANCES: [audit_row(audit_id, uuid="i", user_id=user_id)],
            ACTIONS: [],
            EVENTS: [],
        }
        folder = write_tables(tmp_path / str(audit_id), **logs)
        job = IncrementalInstanceTrace(store, SITES, OPTIONS)
        job.apply(str(audit_id), *(read_table(spark, folder, name) for name in logs))

    apply_insert(9, "one")
    apply_insert(5, "one")
    with pytest.raises(LateDeliveryError, match="1 instances"):
        apply_insert(3, "other")
    assert store.applied == ["9", "5"]


def test_instance_state_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    store = Store(spark, tmp_path / "store")
    batches = shuffled_thirds(read_table_rows(odd_dir, INSTANCES))
    for batch_id, rows in enumerate([*batches, batches[0]]):
        folder = write_tables(tmp_path / str(batch_id), audit_instances=rows)
        InstanceStateTable(store).apply(
            str(batch_id), read_table(spark, folder, INSTANCES)
        )
    assert_same_rows(
        InstanceStateTable(store).state(), expected_rows(odd_dir, "instance_states")
    )
    assert not store.read(UNREADABLE_TABLE).isEmpty()


def test_backup_trace_is_correct_after_each_batch(spark, odd_dir, tmp_path):
    seen_files = []
    for batch_id, files in enumerate(
        shuffled_thirds(read_table_rows(odd_dir, "dump_files"))
    ):
        # Redeliver earlier files with empty content, so reprocessing one would change the trace.
        redelivered = [file | {"content": b""} for file in seen_files]
        folder = write_tables(tmp_path / str(batch_id), dump_files=files + redelivered)
        job = IncrementalBackupTrace(Store(spark, tmp_path / "store"), VM, OPTIONS)
        job.apply(str(batch_id), read_files_from_table(spark, folder))

        seen_files += files
        dumps = brute_force.read_dumps(seen_files)
        assert_same_rows(job.trace(), brute_force.hypervisor_trace(dumps))
        assert_same_rows(
            job.processed_files(),
            [(d.folder, d.name, d.time, bool(d.number)) for d in dumps],
        )


def test_in_order_dumps_reread_only_latest_dump_per_folder(spark, odd_dir, tmp_path):
    reread_files = []

    class SpyStore(Store):
        def read(self, table, *args, **kwargs):
            df = super().read(table, *args, **kwargs)
            if table == EXTRACTS:
                reread_files.extend(
                    df.select("backup_dir", "file_name").distinct().collect()
                )
            return df

    job = IncrementalBackupTrace(SpyStore(spark, tmp_path / "store"), VM, OPTIONS)
    files = sorted(
        read_table_rows(odd_dir, "dump_files"),
        key=lambda f: (f["modified_at"], f["file_name"]),
    )
    for name, batch in {"early": files[: 2 * len(files) // 3], "all": files}.items():
        job.apply(
            name,
            read_files_from_table(
                spark, write_tables(tmp_path / name, dump_files=batch)
            ),
        )
    assert_same_rows(
        job.trace(), brute_force.hypervisor_trace(brute_force.read_dumps(files))
    )
    assert 0 < len(reread_files) == len({folder for folder, _ in reread_files})


def test_late_dump_rereads_only_adjacent_dumps(spark, tmp_path):
    reread_files = []

    class SpyStore(Store):
        def read(self, table, *args, **kwargs):
            df = super().read(table, *args, **kwargs)
            if table == EXTRACTS:
                reread_files.extend(
                    name for (name,) in df.select("file_name").distinct().collect()
                )
            return df

    def make_dump(day: int, hosts: str) -> dict:
        """Build a synthetic dump file. The day 5 dump marks host c as deleted on day 4."""
        node = {"created_at": at(0), "updated_at": at(day * 24 - 1), "vcpus": day}
        nodes = [
            node
            | {"host": host, "hypervisor_hostname": host, "memory_mb": 1, "local_gb": 1}
            | {"deleted_at": at(4 * 24) if (host, day) == ("c", 5) else None}
            for host in hosts
        ]
        service = {"binary": "nova-compute", "disabled": 0, "updated_at": at(1)}
        services = [service | {"host": host} for host in hosts]
        tables = {"compute_nodes": nodes, "services": services}
        dump_sql = sql_dump(
            {CELLS[0]: {name: (list(rows[0]), rows) for name, rows in tables.items()}}
        )
        name = f"mysql_backup_2024010{day + 1}-000000.sql"
        metadata = {"backup_dir": "lab", "file_name": name, "modified_at": at(day * 24)}
        return metadata | {"content": dump_sql.encode()}

    initial_dumps = [
        make_dump(1, "abcd"),
        make_dump(2, "abcd"),
        make_dump(4, "ab"),
        make_dump(5, "ac"),
        make_dump(6, "a"),
    ]
    late_dump, seen_files = make_dump(3, "abe"), []
    job = IncrementalBackupTrace(SpyStore(spark, tmp_path / "store"), VM, OPTIONS)
    for name, files in {"first": initial_dumps, "late": [late_dump]}.items():
        job.apply(
            name,
            read_files_from_table(
                spark, write_tables(tmp_path / name, dump_files=files)
            ),
        )
        seen_files += files
        assert_same_rows(
            job.trace(),
            brute_force.hypervisor_trace(brute_force.read_dumps(seen_files)),
        )
    assert sorted(reread_files) == [
        initial_dumps[1]["file_name"],
        initial_dumps[2]["file_name"],
    ]


def test_late_dumps_update_baremetal_trace(spark, odd_dir, tmp_path):
    files = read_table_rows(odd_dir, "dump_files")
    job = IncrementalBackupTrace(Store(spark, tmp_path / "store"), BAREMETAL, OPTIONS)
    for name, batch in {"first": files[1::2], "late": files[::2]}.items():
        job.apply(
            name,
            read_files_from_table(
                spark, write_tables(tmp_path / name, dump_files=batch)
            ),
        )
    assert_same_rows(
        job.trace(), brute_force.baremetal_trace(brute_force.read_dumps(files))
    )


def test_session_lookup_for_all_users_scans_small_fraction_of_history(
    spark, tmp_path, settings
):
    def make_weekly_sessions(start_week: int, end_week: int):
        ts = add_seconds(timestamp_literal(at(0)), F.col("id") * 120)
        columns = {
            "started_at": ts,
            "last_action_at": ts,
            "actions": F.lit(1),
            "launches": F.lit(0),
        }
        users_df = spark.range(start_week * 5000, end_week * 5000).withColumn(
            "user_id", F.hex(F.col("id") % 5000)
        )
        return users_df.withColumns(columns).drop("id")

    store = Store(spark, tmp_path)
    store.apply("year", lambda: {sessions.SESSIONS: make_weekly_sessions(0, 52)})
    settings({"spark.sql.adaptive.enabled": "false"})
    candidates_df = sessions.get_candidate_sessions(
        store, make_weekly_sessions(51, 53), gap_seconds=1800
    )
    assert candidates_df.count() == 5000 + 1800 // 120
    assert count_scanned_rows(candidates_df) < 0.06 * 52 * 5000


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_and_restarts(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    start_stream, stream_args, output_table, streamed_tables = STREAMS[name]
    static_tables = {
        log: read_table_rows(odd_dir, log)
        for log in (INSTANCES, ACTIONS)
        if log not in streamed_tables
    }
    landing = LandingZone(spark, write_tables(tmp_path / "landing", **static_tables))

    def run_stream():
        start_stream(
            landing, Store(spark, tmp_path / "store"), *stream_args
        ).awaitTermination()

    for batch_id in range(3):
        batch = {
            log: shuffled_thirds(read_table_rows(odd_dir, log))[batch_id]
            for log in streamed_tables
        }
        write_tables(landing.folder, **batch)
        if batch_id:
            inject_commit_failure(monkeypatch, committed=batch_id == 2)
            with pytest.raises(Exception, match="stopped"):
                run_stream()
        run_stream()

    store = Store(spark, tmp_path / "store")
    assert len(store.applied) == 3
    result_df = store.read(output_table)
    assert_same_rows(
        result_df.drop("site") if stream_args else result_df,
        expected_rows(odd_dir, name),
    )


def test_heartbeats_skip_host_rebuild_but_are_retained_for_late_data(spark, tmp_path):
    def make_node_log(hours: float, vcpus: int) -> dict:
        return {
            NODES: [
                audit_row(
                    int(hours * 10), hours, host="h", created_at=at(0), vcpus=vcpus
                )
            ]
        }

    def make_service_log(hours: float, disabled: int) -> dict:
        row = audit_row(
            int(hours * 10), hours, host="h", binary="nova-compute", disabled=disabled
        )
        return {SERVICES: [row]}

    folder = write_tables(tmp_path / "landing", **dict.fromkeys(SCHEMAS, []))
    store = Store(spark, tmp_path / "store")
    for batch, latest_state_hour in [
        (make_service_log(1, 0) | make_node_log(2, 8), 2),
        (make_service_log(3, 0) | make_node_log(4, 8), 2),
        (make_service_log(5, 1), 5),
        (make_node_log(6, 8), 6),
        (make_node_log(3.5, 16), 6),
    ]:
        write_tables(folder, **batch)
        traces.start_machine_trace(
            LandingZone(spark, folder), store, *TRACE_ARGS
        ).awaitTermination()
        assert store.read(traces.LATEST_STATES).first().time == at(latest_state_hour)
        trace_df = store.read(traces.MACHINE_TRACE).drop("site")
        assert_same_rows(trace_df, expected_rows(folder, "stream_machine_trace"))


def test_alerts_are_raised_on_timeout_then_updated_and_retracted(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    landing = LandingZone(spark, str(tmp_path))
    for row, expected_statuses in [
        (audit_row(1, 0, id=7), []),
        (audit_row(2, 1.5, "DELETE", id=8), [("open",)]),
        (audit_row(3, 2, "UPDATE", id=7, finish_time=at(2)), [("finished_late",)]),
        (audit_row(4, 1, "UPDATE", id=7, finish_time=at(1)), []),
    ]:
        write_tables(tmp_path, audit_action_events=[row])
        alerts.start_unfinished_alerts(landing, store).awaitTermination()
        assert_same_rows(store.read(alerts.ALERTS).select("status"), expected_statuses)
