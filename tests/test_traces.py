"""Tests for the trace rules, using hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace

from tests.support import assert_same_rows, at, audit_row, write_tables
from tracekiln import BAREMETAL, VM, Masker, TraceOptions
from tracekiln.analytics.flavors import Flavor, popularity
from tracekiln.cloud import Cloud
from tracekiln.quality.drift import profile_payloads
from tracekiln.quality.logs import read_validated_logs

UNMASKED_OPTIONS = TraceOptions(masker=Masker("none"), epoch=at(2))


def instance_logs(site: str = "vm_east") -> dict[str, list[dict]]:
    def make_row(audit_id, **payload):
        return audit_row(audit_id, site=site, **payload)

    return {
        "audit_instances": [
            make_row(1, uuid="i", user_id="admin", hostname="first"),
            make_row(2, uuid="i", user_id=None, hostname="second", host="h", node="n"),
            make_row(3, uuid="i", user_id="u", hostname="third"),
        ],
        "audit_actions": [
            make_row(1, id=1, instance_uuid="lost", created_at=at(0)),
            make_row(2, id=1, instance_uuid="i", created_at=at(5)),
            make_row(3, id=2, instance_uuid="i", created_at="n/a"),
        ],
        "audit_action_events": [
            make_row(
                1,
                action_id=1,
                event="late",
                start_time=at(8),
                finish_time=at(9),
                host="e",
            ),
            make_row(2, action_id=2, event="no_start", finish_time=at(1), host=""),
            make_row(3, action_id=2, event="running", start_time=at(1)),
            make_row(
                4, action_id=2, event="updated", finish_time=at(1), change="UPDATE"
            ),
        ],
    }


def test_owner_filter_applies_before_selecting_first_insert(spark, tmp_path):
    trace = Cloud(
        spark, write_tables(tmp_path, **instance_logs()), options=UNMASKED_OPTIONS
    ).instance_trace()
    columns = (
        "event",
        "instance_name",
        "user_id",
        "host",
        "finish_sec",
        "event_duration",
    )
    assert_same_rows(
        trace.select(*columns), [("no_start", "second", "", "h", -3600.0, None)]
    )


def test_time_range_is_inclusive_and_filters_only_actions(spark, tmp_path):
    options = replace(UNMASKED_OPTIONS, start=at(1), end=at(5))
    data_dir = write_tables(tmp_path, **instance_logs())
    trace = Cloud(spark, data_dir, options=options).instance_trace()
    assert_same_rows(
        trace.select("event", "host", "event_duration"), [("late", "e", 3600.0)]
    )


def test_bare_metal_uses_node_as_host(spark, tmp_path):
    cloud = Cloud(
        spark,
        write_tables(tmp_path, **instance_logs("metal_north")),
        options=UNMASKED_OPTIONS,
    )
    assert_same_rows(
        cloud.instance_trace().select("site", "host"), [("metal_north", "n")]
    )


def test_hypervisor_trace_with_and_without_all_changes(spark, tmp_path):
    nodes = [
        audit_row(t, t, host="h", created_at=at(1), vcpus=n)
        for t, n in [(1, 48), (5, 40)]
    ]
    state_changes = [(1, 0), (3, 1), (4, 0), (6, 1)]
    services = [
        audit_row(t, t, host="h", binary="nova-compute", disabled=flag)
        for t, flag in state_changes
    ]
    data_dir = write_tables(
        tmp_path, audit_compute_nodes=nodes, audit_services=services
    )
    cloud = Cloud(spark, data_dir, options=UNMASKED_OPTIONS)
    columns = (
        "event",
        "event_time_sec",
        "vcpu_capability",
    )

    assert_same_rows(
        cloud.machine_trace(VM).select(*columns),
        [("CREATE", -1.0, 40), ("ENABLE", -1.0, 48), ("UPDATE", 10800.0, 40)],
    )
    all_changes_cloud = replace(
        cloud, options=replace(UNMASKED_OPTIONS, all_changes=True)
    )
    assert_same_rows(
        all_changes_cloud.machine_trace(VM).select(*columns),
        [
            ("CREATE", -1.0, 48),
            ("ENABLE", -1.0, 48),
            ("DISABLE", 3600.0, 48),
            ("ENABLE", 7200.0, 48),
            ("UPDATE", 10800.0, 40),
            ("DISABLE", 14400.0, 40),
        ],
    )


def test_bare_metal_trace_with_custom_properties_and_no_rack(spark, tmp_path):
    def make_row(hour, table, **payload):
        return audit_row(hour, hour, site="metal_north", source_table=table, **payload)

    def make_capability(hour, property_id, value):
        return make_row(
            hour,
            "capabilities",
            computehost_id="c",
            property_id=property_id,
            capability_value=value,
        )

    log = [
        make_row(-1, "properties", id="g", property_name="gpu.model"),
        make_row(0, "properties", id="r", property_name="placement.rack"),
        make_row(1, "computehosts", id="c", hypervisor_hostname="n", created_at=at(1)),
        *(
            make_capability(2, "g", "x"),
            make_capability(3, "r", "r7"),
            make_capability(6, "g", "y"),
        ),
        *(
            make_row(4, "nodes", uuid="n", maintenance=0),
            make_row(8, "nodes", uuid="n", maintenance=1),
        ),
    ]
    options = replace(
        UNMASKED_OPTIONS,
        property_names=("gpu.model", "placement.rack"),
        rack_property="",
    )
    cloud = Cloud(spark, write_tables(tmp_path, audit_baremetal=log), options=options)
    assert_same_rows(
        cloud.machine_trace(BAREMETAL).drop("site", "host", "event_time_sec"),
        [
            (at(1), "CREATE", "y", "r7"),
            (at(4), "ENABLE", "x", None),
            (at(6), "UPDATE", "y", "r7"),
            (at(8), "DISABLE", "x", None),
        ],
    )


def test_popularity_uses_first_known_flavor_and_rounds_half_to_even(spark):
    sizes = [("resized", 0, 3), ("resized", 1, 2), ("resized", 2, 1), ("odd", 0, 3)]
    sizes += [(f"i{index}", 0, 1) for index in range(31)] * 2
    trace = spark.createDataFrame(
        [(uuid, at(hour), at(9), vcpus, 1, 1) for uuid, hour, vcpus in sizes],
        "instance_uuid string, start_time timestamp_ntz, finish_time timestamp_ntz, "
        "vcpus long, memory_mb long, root_gb long",
    )
    flavors = [Flavor("one", 1, 1, 1), Flavor("two", 2, 1, 1)]
    assert_same_rows(
        popularity(trace, flavors), [("one", 31, 96.88, 1), ("two", 1, 3.12, 2)]
    )


def test_profile_uses_last_value_of_duplicate_json_key(spark, tmp_path):
    # Synthetic payloads; the last one is intentionally truncated.
    payloads = [
        '{"a": 1, "b": [], "a": "1"}',
        '{"a": false, "": {}}',
        '{"a": -0.5}',
        "{}",
        '{"a": 1',
    ]
    log = [
        audit_row(audit_id) | {"data": payload}
        for audit_id, payload in enumerate(payloads)
    ]
    raw_logs = read_validated_logs(
        spark, write_tables(tmp_path, audit_actions=log), ["audit_actions"]
    )
    key_types = [
        ("a", "string"),
        ("b", "array"),
        ("a", "boolean"),
        ("", "object"),
        ("a", "number"),
    ]
    assert_same_rows(
        profile_payloads(raw_logs).select("payload_key", "json_type", "share"),
        [(*key_type, 0.25) for key_type in key_types],
    )
