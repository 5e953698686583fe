"""Detects masked identifiers that can be linked across releases despite different salts.

Rotating the salt gives no protection if the same event, with microsecond timestamps, appears in
both releases. This check uses only data available to a reader of both. Its output reverses the
salt rotation, so it must be kept as private as the salts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.storage.workspace import materialize, run_concurrently

FIELDS = ("instance_uuid", "instance_name", "user_id", "project_id", "host")


def linkage_risk(old_trace: DataFrame, new_trace: DataFrame) -> DataFrame:
    """Return the most likely `old_mask` and match strength for each `field_name` and `new_mask`.

    A row's fingerprint (`mark`) is its event, start time and finish time, including nulls. It is
    used only if it belongs to exactly one instance in each trace. `old_mask` is the mask that
    shares the most fingerprints with the new mask (the smallest on ties), and `shared_marks` is
    that count. The pair is `linked` if each is the other's unique best match. Empty masks, null
    masks and duplicate rows are ignored.

    Masks are long and repeat across many rows, so fingerprints are joined and counted using a
    surrogate key (`owner`) for each row's set of masks. The masks are joined back afterwards.
    """
    (old_fingerprints, old_owners), (new_fingerprints, new_owners) = run_concurrently(
        *(
            partial(_extract_fingerprints_and_owners, trace)
            for trace in (old_trace, new_trace)
        )
    )
    matched = _get_unique_fingerprints(old_fingerprints, "old").join(
        _get_unique_fingerprints(new_fingerprints, "new"), "mark"
    )
    match_groups = materialize(
        matched.groupBy("old", "new")
        .count()
        .withColumn("meeting", F.monotonically_increasing_id())
    )

    def get_matched_masks(side: str, owners: DataFrame, *extra_cols: str) -> DataFrame:
        matched_owners = match_groups.select(
            "meeting", *extra_cols, F.explode(side).alias("owner")
        )
        masks = _unpivot_masks(
            matched_owners.join(owners, "owner"), f"{side}_mask", "meeting", *extra_cols
        )
        return masks.repartition("meeting", "field_name").distinct()

    old_masks = get_matched_masks("old", old_owners)
    new_masks = get_matched_masks("new", new_owners, "count")
    pair_key = ["field_name", "new_mask", "old_mask"]
    mask_pairs = old_masks.join(new_masks, ["meeting", "field_name"])
    pair_counts = materialize(
        mask_pairs.groupBy(*pair_key).agg(F.sum("count").alias("count"))
    )

    reverse_matches = _get_best_matches(pair_counts, "old_mask", "new_mask").where(
        "is_sole"
    )
    best_matches = _get_best_matches(pair_counts, "new_mask", "old_mask").join(
        reverse_matches.select(*pair_key, F.lit(True).alias("is_returned")),
        pair_key,
        "left",
    )
    published_masks = _unpivot_masks(new_owners, "new_mask").distinct()
    scored = published_masks.join(best_matches, ["field_name", "new_mask"], "left")
    is_linked = all_not_null("is_returned") & F.col("is_sole")
    return scored.select(
        *pair_key,
        zero_if_null("count").alias("shared_marks"),
        is_linked.alias("linked"),
    )


def _extract_fingerprints_and_owners(trace: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints with `owner` and `instance` IDs, and an owner-to-masks lookup."""
    fingerprint = F.struct("finish_time", "start_time", "event").alias("mark")
    mask_cols = (F.coalesce(name, F.lit("")).alias(name) for name in FIELDS)
    events = materialize(trace.select(fingerprint, *mask_cols))
    mask_sets = events.select(*FIELDS).distinct()
    owners = materialize(mask_sets.withColumn("owner", F.monotonically_increasing_id()))
    instance_ids = owners.groupBy("instance_uuid").agg(F.min("owner").alias("instance"))
    fingerprints = events.join(owners.join(instance_ids, "instance_uuid"), list(FIELDS))
    return materialize(fingerprints.select("mark", "owner", "instance")), owners


def _get_unique_fingerprints(fingerprints: DataFrame, output_col: str) -> DataFrame:
    """Return fingerprints unique to one instance, with their sorted owner IDs in `output_col`."""
    is_unique = (F.min("instance") == F.max("instance")).alias("is_telling")
    unique_fingerprints = (
        fingerprints.groupBy("mark").agg(is_unique).where("is_telling")
    )
    owner_ids = F.sort_array(F.collect_set("owner")).alias(output_col)
    return (
        fingerprints.join(unique_fingerprints, "mark", "left_semi")
        .groupBy("mark")
        .agg(owner_ids)
    )


def _unpivot_masks(df: DataFrame, value_col: str, *id_cols: str) -> DataFrame:
    return df.unpivot(list(id_cols), list(FIELDS), "field_name", value_col).where(
        F.col(value_col) != ""
    )


def _get_best_matches(
    pair_counts: DataFrame, mask_col: str, match_col: str
) -> DataFrame:
    """Return each mask's top match by `count`. Ties pick the smallest and set `is_sole` false."""
    tie_groups = pair_counts.groupBy("field_name", mask_col, "count").agg(
        F.min(match_col).alias(match_col), (F.count("*") == 1).alias("is_sole")
    )
    best_match = F.max(F.struct("count", match_col, "is_sole")).alias("best")
    return (
        tie_groups.groupBy("field_name", mask_col)
        .agg(best_match)
        .select("field_name", mask_col, "best.*")
    )
