"""Test the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from tests.sample_cloud import OPTIONS
from tests.support import (
    at,
    audit_row,
    final_plan,
    count_shuffled_and_sorted_rows,
    write_tables,
)
from tracekiln import VM
from tracekiln.analytics import queries as reports
from tracekiln.analytics.neighbours import coresidency
from tracekiln.cloud import Cloud
from tracekiln.functions.literals import csv_cell
from tracekiln.functions.times import add_seconds, timestamp_literal
from tracekiln.jobs import queries as jobs
from tracekiln.operators.asof import asof_join
from tracekiln.operators.joins import salted_join
from tracekiln.operators.lifecycle import filter_valid_events
from tracekiln.operators.ordered import OrderedGroups, count_before
from tracekiln.operators.ordinal import with_ordinals
from tracekiln.operators.overlaps import BLOCK_SIZE, get_candidate_pairs
from tracekiln.operators.slices import SLICE_COLUMN, SliceBoundaries
from tracekiln.plans import instances
from tracekiln.sources.audit import EVENTS, AuditFolder
from tracekiln.storage import workspace

ROWS, TASKS = 120_000, 32


@pytest.fixture
def skewed(spark, settings):
    """Return rows spaced one minute apart, a third of which share a single hot key."""
    settings(
        {
            "spark.sql.shuffle.partitions": str(TASKS),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    time = add_seconds(timestamp_literal(at(0)), F.col("id") * 60).alias("time")
    return spark.range(ROWS).select("id", key, time)


def max_rows_per_task(df, column: str) -> int:
    """Return the row count of the largest partition in the stage that computes `column`."""
    partitions = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(column)).collect()
    )
    assert sum(partition[1] for partition in partitions) == ROWS
    return max(partition[1] for partition in partitions)


def test_ordered_operations_distribute_hot_key(skewed):
    groups = OrderedGroups.of(skewed, ["key"], "time")
    assert (
        max_rows_per_task(groups.running(place=count_before()).rows(), "place")
        < 1.5 * ROWS / TASKS
    )
    assert (
        max_rows_per_task(groups.previous(before="id").rows(), "before")
        < 1.5 * ROWS / TASKS
    )


def test_hot_key_within_one_hour_is_distributed(skewed):
    burst_df = skewed.withColumn(
        "time", add_seconds(timestamp_literal(at(0)), F.col("id") / 100)
    )
    numbered = OrderedGroups.of(burst_df, ["key"], "time").running(place=count_before())
    assert max_rows_per_task(numbered.rows(), "place") < 1.5 * ROWS / TASKS


def test_salted_join_distributes_hot_key_with_aggregated_lookup(skewed):
    lookup_df = skewed.groupBy("key").agg(F.min("id").alias("first"))
    joined_df = salted_join(skewed, lookup_df, ["key"], "id", rows_per_salt=200)
    assert max_rows_per_task(joined_df, "first") < 1.5 * ROWS / TASKS
    assert max_rows_per_task(skewed.join(lookup_df, "key"), "first") > ROWS / 3


def test_aqe_skew_join_splits_hot_action_id(spark, skewed, settings, data_dir):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    cloud = Cloud(spark, data_dir)
    *parent_logs, _ = cloud.logs(instances.TRACE_LOGS, VM)
    literals = {
        "site": "vm_east",
        "audit_event_type": "INSERT",
        "event": "",
        "result": "",
        "host": "",
    }
    events_df = skewed.withColumns(
        {name: F.lit(value) for name, value in literals.items()}
    ).withColumns(
        {"action_id": skewed.key, "start_time": skewed.time, "finish_time": skewed.time}
    )
    assert "skew=true" in final_plan(
        instances.build_audit_trace(*parent_logs, events_df, cloud.sites, OPTIONS)
    )


def test_instance_trace_parses_each_log_once_with_pushed_filters(
    spark, data_dir, stored_plans
):
    jobs.instance_trace_vm(spark, data_dir)
    plan = "".join(stored_plans)
    assert plan.count(",data#") == plan.count("from_json(ArrayType") == 3
    assert len(re.findall(r"PushedFilters: \[[^\]]*EqualTo\(site,vm_east\)", plan)) == 3
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


@pytest.fixture
def moves(settings, monkeypatch):
    """Return a function that counts the rows shuffled and sorted to compute a result.

    The counts include all materialized intermediate results.
    """
    settings({"spark.sql.adaptive.enabled": "false"})
    counts, original_store = [], workspace._store

    def spy_store(df, *args):
        stored_df = original_store(df, *args)
        counts.append(count_shuffled_and_sorted_rows(df))
        return stored_df

    monkeypatch.setattr(workspace, "_store", spy_store)
    return lambda df: [
        sum(metric)
        for metric in zip(*counts, count_shuffled_and_sorted_rows(df), strict=True)
    ]


def test_independent_steps_shuffle_all_rows_once(skewed, moves):
    steps = OrderedGroups.of(skewed, ["key"], "time").running(place=count_before())
    shuffled_rows, sorted_rows = moves(steps.previous(before="id").rows())
    # The hot key's third of the rows is also sorted by slice ID to find each slice's last row.
    assert ROWS <= shuffled_rows < 1.03 * ROWS and sorted_rows < 1.37 * ROWS


def test_dependent_step_recomputes_only_hot_key(skewed, moves):
    steps = OrderedGroups.of(skewed, ["key"], "time").running(place=count_before())
    shuffled_rows, sorted_rows = moves(
        steps.where(F.col("place") % 2 == 0).previous(before="id").rows()
    )
    assert shuffled_rows < 1.37 * ROWS and sorted_rows < 1.55 * ROWS


def test_asof_join_shuffles_and_sorts_left_rows_once(skewed, moves):
    right_df = skewed.where(F.col("id") % 100 == 0)
    joined_df = asof_join(
        skewed, right_df, ["key"], "time", "time", "id", {"latest": "id"}
    )
    assert all(ROWS < count < 1.04 * ROWS for count in moves(joined_df))


def test_asof_join_distributes_duplicate_rows_regardless_of_column_types(skewed):
    time = F.when(F.col("key") == 0, timestamp_literal(at(1))).otherwise(F.col("time"))
    duplicates_df = skewed.select(
        "key", time.alias("time"), F.create_map("key", "key").alias("tags")
    )
    right_df = skewed.where(F.col("id") % 30 == 0)
    joined_df = asof_join(
        duplicates_df, right_df, ["key"], "time", "time", "id", {"latest": "id"}
    )
    assert max_rows_per_task(joined_df, "latest") < 1.6 * ROWS / TASKS
    assert joined_df.where("key = 0").select("latest").distinct().collect() == [(60,)]


def test_lifecycle_shuffles_and_sorts_hot_key_rows_once(skewed, moves):
    event_types = F.lit(["CREATE", "UPDATE", "ENABLE", "DISABLE", "DELETE"])
    candidates_df = skewed.select(
        (F.col("id") % 3).alias("host"),
        F.col("time").alias("event_time"),
        F.get(event_types, F.pmod(F.hash("id"), F.lit(5))).alias("event"),
        F.struct(F.col("id") % 2).alias("properties"),
    )
    assert all(
        ROWS < count < 1.05 * ROWS
        for count in moves(filter_valid_events(candidates_df, ["host"]))
    )


def test_low_cardinality_ordinals_avoid_full_shuffle(skewed, moves):
    racks_df = skewed.withColumns(
        {"site": F.lit("a"), "rack": (F.col("key") % 40).cast("string")}
    )
    assert (
        max(moves(with_ordinals(racks_df, ["site"], "rack", "number", "id")))
        < ROWS / 100
    )


def test_slice_lookup_uses_codegen_with_bounded_plan_size(
    skewed, settings, thin_slices
):
    settings({"spark.sql.shuffle.partitions": "1024"})
    groups = OrderedGroups.of(
        skewed.withColumn("key", F.col("id") % 3), ["key"], "time"
    )
    steps = (
        groups.running(place=count_before())
        .previous(before="place")
        .following(after="before")
    )
    plan = steps.rows()._jdf.queryExecution().executedPlan().toString()
    assert groups.cuts.count > 10_000
    assert len(plan) < 300_000 and "lambda" not in plan


def test_slice_lookup_skips_unsplit_groups(skewed):
    boundaries = SliceBoundaries.sample(skewed, ROWS, ["key"], ["time"])
    is_hot = F.col("key") == 0
    guarded = F.when(is_hot, boundaries.place).otherwise(
        F.raise_error("searched for a whole group")
    )
    sliced_df = replace(boundaries, place=guarded).numbered(skewed)
    slice_counts = dict(
        sliced_df.groupBy(is_hot).agg(F.count_distinct(SLICE_COLUMN)).collect()
    )
    assert boundaries.count > 1 and slice_counts == {True: boundaries.count, False: 0}


def test_payload_field_casts_use_codegen(spark, tmp_path):
    event = audit_row(1, id=7, start_time="2024-01-01 00:00:00")
    folder = write_tables(tmp_path, audit_action_events=[event])
    df = AuditFolder(spark, folder).read(EVENTS).where("id = 7")
    plan = final_plan(df)
    (generate_node,) = (line for line in plan.splitlines() if "Generate" in line)
    assert (
        re.search(r"\*\(\d+\) Generate", generate_node)
        and "regexp" not in generate_node
    )
    assert plan.count("from_json(ArrayType") == 1
    assert [(row.id, row.start_time) for row in df.collect()] == [(7, at(0))]


def test_csv_cells_are_quoted_without_regex(spark):
    expected = {
        "é": "é",
        "": "",
        "a,": '"a,"',
        '"': '""""',
        "\r": '"\r"',
        "\n": '"\n"',
        None: None,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    quoted_df = df.select("text", csv_cell(F.col("text")).alias("cell"))
    assert dict(quoted_df.collect()) == expected
    assert "RLIKE" not in final_plan(quoted_df)


def test_filtering_hypervisor_events_needs_at_most_five_shuffles(
    spark, odd_dir, stored_plans
):
    cloud = Cloud(spark, odd_dir)
    plan = final_plan(
        filter_valid_events(cloud.machine_candidates(VM), ["host", "site"])
    )
    assert "".join([*stored_plans, plan]).count("Exchange hashpartitioning") <= 5


def test_dumps_are_scanned_once_without_shuffling_content(
    spark, data_dir, stored_plans
):
    jobs.machine_trace_baremetal_dumps(spark, data_dir)
    (unpack_plan,) = (plan for plan in stored_plans if "content#" in plan)
    assert unpack_plan.count("FileScan") == 1
    assert "Exchange" not in unpack_plan.partition("MapInArrow")[2]
    assert (
        "(table_name"
        in re.search(r"PartitionFilters: \[(\w.*)", "".join(stored_plans))[1]
    )


def test_slow_hosts_scans_events_once(spark, data_dir, stored_plans):
    plan = final_plan(reports.slow_hosts(spark, data_dir))
    assert (
        len(re.findall(r"FileScan[^\]]*result#", "".join([*stored_plans, plan]))) == 1
    )


def test_candidate_pairs_scale_linearly_with_overlaps(spark):
    intervals_df = spark.range(20_000).select(
        F.lit("host").alias("key"),
        F.col("id").alias("start"),
        (F.col("id") + 3).alias("end"),
    )
    points_df = intervals_df.select("key", F.col("start").alias("time"))
    pairs_df = get_candidate_pairs(
        intervals_df, points_df, ["key"], "start", "end", "time"
    )
    assert pairs_df.count() <= 20_000 * 2 * BLOCK_SIZE
    assert pairs_df.where("time >= start and time < end").count() == 3 * 20_000 - 3


def test_many_sequential_instances_on_one_host_have_no_coresidency(spark):
    instances_df = spark.range(200_000).select(
        F.lit("host").alias("host"),
        (F.col("id") % 2).cast("string").alias("project_id"),
        add_seconds(timestamp_literal(at(0)), F.col("id") / 4).alias("launched_at"),
        add_seconds(timestamp_literal(at(0)), (F.col("id") + 1) / 4).alias(
            "deleted_at"
        ),
    )
    assert coresidency(instances_df).isEmpty()


def test_live_table_trace_prunes_traceback_column(spark, data_dir):
    plan = final_plan(
        instances.cell_trace(Cloud(spark, data_dir).cell_tables(), OPTIONS)
    )
    assert "IsNotNull(finish_time)" in plan and "traceback" not in plan
