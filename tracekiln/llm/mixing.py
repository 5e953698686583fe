"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated and split into blocks with a fixed
word count. The mix is a sequence of slots, each holding one block. Slot `n` is assigned the `n`th
van der Corput point, whose position in the cumulative weights selects the source. Slots are then
ranked within each source, and the `k`th slot is joined to the `k`th block.

Every contiguous range of the mix therefore matches the target proportions to within a few blocks.
Because the first `2 ** m` points are evenly spaced, each source also gets exactly the number of
blocks its target requires.

No data is collected to the driver and no source is sorted in a single task, regardless of the
number or size of the sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null, all_not_null
from tracekiln.llm.corpus import null_to_empty
from tracekiln.operators.ordered import (
    OrderedGroups,
    count_before,
    forward_fill,
    group_aggregate,
    sum_before,
)
from tracekiln.storage.workspace import materialize, run_concurrently

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    Attributes:
        rows: `row_id`, `doc_id`, `source`, `size`, `source_size` and `target` of every document.
        pieces: the document segments in each `slot`: `n_words` starting at `first_word` of document
            `row_id`, in a given `epoch` of its source. Slot numbers define the mix order but are
            not consecutive. Segments within a slot are ordered by `offset`.
    """

    rows: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return `rows` with `taken`, the number of words sampled from each across all epochs."""
        totals = self.pieces.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
        return self.rows.join(totals, "row_id", "left").withColumn(
            "taken", zero_if_null("taken")
        )

    def documents(self, input_df: DataFrame) -> DataFrame:
        """Return the sampled rows of the plan's input in mix order, once per epoch that uses them.

        Documents are never split: one that crosses its source's target is included if at least half
        of it fits. Rows with the same id, source and text are interchangeable. After writing the
        result, use `stored_position` to recover its order.
        """
        samples = self.pieces.groupBy("row_id", "key", "size", "epoch", "offset").agg(
            F.min("slot").alias("slot"), F.sum("n_words").alias("n_words")
        )
        # Cast to the exact stored type so the join reuses the deduplication shuffle.
        join_key = (
            _document_join_key().cast(samples.schema["key"].dataType).alias("key")
        )
        contents = input_df.select(
            join_key, F.struct("*").alias("content")
        ).dropDuplicates(["key"])
        selected = samples.where(2 * F.col("n_words") >= F.col("size")).join(
            contents, "key"
        )
        return selected.orderBy("slot", "offset").select("content.*")


def stored_position(df: DataFrame) -> Column:
    """Return a unique, non-consecutive id that increases in a Parquet table's write order.

    Spark reads files in arbitrary order but numbers them on write. If `df` is not read directly
    from files, the id follows its current row order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    task_id, file_index = (
        F.regexp_extract(
            metadata["file_name"], r"\Apart-(\d+)-.*[-.]c(\d+)\.", group
        ).try_cast("long")
        for group in (1, 2)
    )
    position = (
        F.shiftleft(task_id, 42) + F.shiftleft(file_index, 30) + metadata["row_index"]
    )
    return F.coalesce(position, F.monotonically_increasing_id())


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling `pattern`, in code point order with nulls last."""
    sources = documents.select("source").distinct()
    ranked = OrderedGroups.of(sources, [], F.col("source").isNull(), "source")
    weights = F.array(*(F.lit(float(weight)) for weight in pattern))
    weight = F.get(weights, (F.col("rank") % len(pattern)).cast("int"))
    return (
        ranked.running(rank=count_before())
        .rows()
        .select("source", weight.alias("weight"))
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a deterministic mix with a budget of `total_share` times the corpus word count.

    The budget is allocated to sources by weight. Each target is capped at `max_epochs` times the
    source size, and the excess is redistributed until no source exceeds its cap. Each source
    contributes its target, rounded to a whole number of words.

    Null or empty texts have size 0 and are never sampled, and long texts span multiple blocks. Null
    is treated as a regular source. Every row counts, including duplicate rows and rows with null or
    duplicate ids. Extra columns are ignored, and empty input produces an empty mix.

    Args:
        weights: `source` and `weight`. Sources without a positive weight get a target of 0.
    """
    size = (
        F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row_id")
    doc_sizes = materialize(
        documents.select(row_id, _document_join_key(), _origin(), size)
    )
    sources = materialize(
        _allocate_source_quotas(
            doc_sizes, weights, total_share, max_epochs, block_words
        )
    )
    rows = doc_sizes.join(sources, "origin")
    blocks, slots = run_concurrently(
        lambda: _pack_blocks(rows, block_words, seed), lambda: _assign_slots(sources)
    )
    return MixPlan(
        rows.select(
            "row_id", "key.doc_id", "origin.source", "size", "source_size", "target"
        ),
        blocks.join(slots, ["block", "first_block"]).drop("block", "first_block"),
    )


def _document_join_key() -> Column:
    """Build a join key from the id and a content hash. The struct makes the join null-safe."""
    content_hash = F.xxhash64(F.col("source").isNull(), "source", "text").alias("hash")
    return F.struct("doc_id", content_hash).alias("key")


def _origin() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _allocate_source_quotas(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's `target`, word `quota` and block range (`first_block`, `n_blocks`).

    Uses water-filling, with sources sorted by when they reach their cap. Each source yields a
    candidate level: the remaining budget per unit of weight, assuming all preceding sources are
    capped. The highest candidate is the actual level.
    """
    source_weights = weights.groupBy(_origin()).agg(F.sum("weight").alias("weight"))
    totals = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    ordered_sources = OrderedGroups.of(
        totals.join(source_weights, "origin", "left"),
        [],
        F.try_divide(cap, weight),
        "origin",
    )
    remaining = F.col("all_words") * total_share - F.col("full_before")
    sources = (
        ordered_sources.running(
            full_before=sum_before(F.when(weight > 0, cap)),
            weight_before=sum_before(weight),
            all_words=group_aggregate(F.sum, "source_size"),
            all_weight=group_aggregate(F.sum, weight),
        )
        .with_columns(
            offer=F.try_divide(remaining, F.col("all_weight") - F.col("weight_before"))
        )
        .running(level=group_aggregate(F.max, "offer"))
        .with_columns(target=F.least(weight * zero_if_null("level"), cap))
        .with_columns(quota=F.round("target").cast("long"))
        .with_columns(n_blocks=F.ceil(F.col("quota") / block_words))
        .running(first_block=sum_before("n_blocks"))
    )
    return sources.rows().select(
        *totals.columns, "target", "quota", "n_blocks", "first_block"
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Map each `slot` to its source's `first_block` and its rank within that source (`block`)."""
    (total_blocks,) = sources.agg(zero_if_null(F.sum("n_blocks"))).first()
    bits = max(total_blocks - 1, 1).bit_length()
    # Reverse the slot's bits to get its van der Corput point, scaled by 2 ** bits.
    point = (
        F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10)
        .cast("long")
        .alias("point")
    )
    points = sources.sparkSession.range(1 << bits).select(
        F.col("id").alias("slot"), point
    )
    boundaries = sources.where(F.col("n_blocks") > 0).select(
        F.col("first_block").alias("point")
    )

    combined = points.where(F.col("point") < total_blocks).unionByName(
        boundaries, allowMissingColumns=True
    )
    boundary = F.when(~all_not_null("slot"), F.col("point"))
    assigned = OrderedGroups.of(combined, [], "point", "slot").running(
        first_block=forward_fill(boundary)
    )
    slots = assigned.where(all_not_null("slot")).rows().select("slot", "first_block")
    return (
        OrderedGroups.of(slots, ["first_block"], "slot")
        .running(block=count_before())
        .rows()
    )


def _pack_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Shuffle and pack documents into blocks, returning segments by `first_block` and `block`."""
    epochs = F.sequence(F.lit(0), F.ceil(F.col("quota") / F.col("source_size")) - 1)
    doc_epochs = documents.where((F.col("size") > 0) & (F.col("quota") > 0)).select(
        "row_id",
        "key",
        "size",
        "first_block",
        "quota",
        F.explode(epochs).alias("epoch"),
    )
    sort_key = F.xxhash64(F.lit(seed), "epoch", "key")
    shuffled = OrderedGroups.of(
        doc_epochs, ["first_block"], "epoch", sort_key, "row_id"
    )

    start = F.col("offset")
    end = F.least(start + F.col("size"), "quota")
    blocks = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    sampled = (
        shuffled.running(offset=sum_before("size")).where(start < F.col("quota")).rows()
    )
    segment_start = F.greatest(start, F.col("block") * block_words)
    segment_end = F.least(end, (F.col("block") + 1) * block_words)
    segments = sampled.withColumn("block", F.explode(blocks))
    return segments.withColumns(
        {"first_word": segment_start - start, "n_words": segment_end - segment_start}
    ).drop("quota")
