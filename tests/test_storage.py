"""Tests for the table store and temporary workspaces."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, count_scanned_rows
from tracekiln.functions.times import add_seconds, timestamp_literal
from tracekiln.storage import lookup
from tracekiln.storage import store as store_module
from tracekiln.storage.files import Location
from tracekiln.storage.store import StaleStoreError, Store, Table
from tracekiln.storage.workspace import (
    materialize,
    materialize_all,
    temporary_workspace,
)

ADDED = Table("added")
REPLACED = Table("replaced", replaced=True)
KEYED = Table("keyed", ("id",))


def test_compaction_preserves_append_overwrite_and_keyed_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGED_BATCHES", 2)
    for batch in range(7):
        store = Store(spark, tmp_path)
        df = spark.range(batch, batch + 4).withColumn("value", F.col("id") % 2 * batch)
        changes = KEYED.changes(store.read(KEYED, like=df), df)
        store.apply(
            f"odd name_/{batch}", {ADDED: df, REPLACED: df, KEYED: changes}.copy
        )

        assert_same_rows(store.read(KEYED), df.collect())
        assert_same_rows(store.read(REPLACED), df.collect())
        assert store.read(ADDED).count() == 4 * (batch + 1)
    assert Store(spark, tmp_path).applied == [
        f"odd name_/{batch}" for batch in range(7)
    ]
    for table in (ADDED, KEYED):
        assert len({Path(file).parent for file in store.read(table).inputFiles()}) == 3


def test_long_running_writer_cleans_up_its_compacted_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGED_BATCHES", 2)
    store = Store(spark, tmp_path)
    for batch in range(10):
        store.apply(str(batch), {ADDED: spark.range(batch, batch + 1)}.copy)
    assert_same_rows(
        Store(spark, tmp_path).read(ADDED), [(batch,) for batch in range(10)]
    )
    assert len(list((tmp_path / "batches").iterdir())) == 3


@pytest.mark.parametrize("by", ["id", "name", "time"])
def test_selective_lookup_scans_small_fraction_of_table(spark, tmp_path, settings, by):
    time = add_seconds(timestamp_literal(at(0)), F.col("id") * 60).alias("time")
    df = spark.range(500_000).select(
        "id", F.col("id").cast("string").alias("name"), time
    )
    store = Store(spark, tmp_path)
    table = Table("large", by=by)
    store.apply("history", {table: df}.copy)

    settings({"spark.sql.adaptive.enabled": "false"})
    recent_and_late = df.where(F.col("id").isin(499_998, 499_999, 17))
    actual = store.read(table, like=df, matching=recent_and_late.select(by))
    assert count_scanned_rows(actual) < 25_000
    assert_same_rows(actual, recent_and_late.collect())


def named(ids):
    return ids.select("id", F.concat(F.lit("instance-"), "id").alias("name"))


def test_bulk_string_key_lookup_scans_about_one_page_per_key(spark, tmp_path, settings):
    df = named(spark.range(4_000_000))
    expected = named(spark.range(0, 4_000_000, 2000))
    store = Store(spark, tmp_path)
    table = Table("large", by="name")
    store.apply("history", {table: df}.copy)

    settings({"spark.sql.adaptive.enabled": "false"})
    actual = store.read(table, like=df, matching=expected.select("name"))
    assert count_scanned_rows(actual) < 2000 * 300
    assert_same_rows(actual, expected.collect())


@pytest.mark.parametrize("case", ["more keys than are listed", "short hashes"])
def test_string_key_lookup_works_without_page_skipping(
    spark, tmp_path, monkeypatch, case
):
    df = named(spark.range(3000))
    expected = named(spark.range(0, 3000, 100))
    store = Store(spark, tmp_path)
    table = Table("large", by="name")
    with monkeypatch.context() as patch:
        if case == "short hashes":
            short_hash = F.pmod(F.xxhash64("name"), F.lit(1 << 16))
            patch.setattr(
                lookup,
                "with_place",
                lambda batch, _: batch.withColumn(lookup.LOOKUP_KEY_COLUMN, short_hash),
            )
        else:
            monkeypatch.setattr(lookup, "MAX_LISTED_PLACES", 5)
        store.apply("history", {table: df}.copy)
    actual = store.read(table, like=df, matching=expected.select("name"))
    assert_same_rows(actual, expected.collect())


def test_conflicting_writers_fail_without_modifying_store(spark, tmp_path, monkeypatch):
    get_changes = {ADDED: spark.range(3)}.copy
    stale_writer = Store(spark, tmp_path)
    racing_writer = Store(spark, tmp_path)
    original_move_to = Location.move_to

    def move_after_concurrent_commit(marker, destination):
        monkeypatch.undo()
        Store(spark, tmp_path).apply("one", get_changes)
        original_move_to(marker, destination)

    monkeypatch.setattr(Location, "move_to", move_after_concurrent_commit)
    for writer in (racing_writer, stale_writer):
        with pytest.raises(StaleStoreError):
            writer.apply("one", get_changes)
    assert Store(spark, tmp_path).applied == ["one"]
    assert_same_rows(Store(spark, tmp_path).read(ADDED), [(0,), (1,), (2,)])


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    df = spark.range(3)
    failing = df.select(
        F.when(df.id == 2, F.raise_error("stopped")).otherwise(0).alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        Store(spark, tmp_path).apply("one", lambda: {ADDED: df, REPLACED: failing})
    assert Store(spark, tmp_path).read(ADDED, like=df).isEmpty()

    for _ in range(2):
        Store(spark, tmp_path).apply("one", lambda: {ADDED: df, REPLACED: df})
    assert_same_rows(Store(spark, tmp_path).read(ADDED), [(0,), (1,), (2,)])


def test_materialized_results_stay_in_checkpoint_dir_until_workspace_exits(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with temporary_workspace(spark):
        temp_files = [
            get_first_input_file(df)
            for df in materialize_all([spark.range(3), spark.range(4)])
        ]
        assert all(file.exists() for file in temp_files)
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in [outer_file, *temp_files]
    )
    assert outer_file.exists() and not any(file.exists() for file in temp_files)
