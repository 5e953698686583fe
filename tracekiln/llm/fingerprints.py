"""Document fingerprints and near-duplicate clustering by edit distance.

A fingerprint samples a randomised embedding of the whole text (`edit_embedding`). Its samples are
grouped into LSH bands, and texts that match on a full band are likely to be similar.
`banded_copies` joins texts on band keys (`edit_bands`) and verifies the candidates by edit
distance, so it can have false negatives. `near_copies` is exact (`edit_join`), but its run time is
quadratic in the corpus size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, as_column
from tracekiln.llm.batches import chunked_text_udf
from tracekiln.llm.corpus import to_valid_utf8
from tracekiln.llm.edit_bands import BANDS_SCHEMA, EditMatcher, describe
from tracekiln.llm.edit_embedding import EditEmbedding
from tracekiln.llm.edit_join import find_edit_distance_edges
from tracekiln.llm.tiles import TileJoin
from tracekiln.operators.components import connected_components
from tracekiln.operators.ordered import with_group_totals
from tracekiln.storage.workspace import (
    materialize,
    materialize_and_clean_up,
    releasing_shuffles,
)

DEFAULT_EMBEDDING = EditEmbedding()
# Use large chunks, because the longest text in a chunk determines its number of walk steps.
_CHUNK_BYTES = 32 << 20


def fingerprint(
    text: ColumnOrName, embedding: EditEmbedding = DEFAULT_EMBEDDING
) -> Column:
    """Compute a deterministic fingerprint of the text, with one byte per sample.

    Null or empty text gives all zeros, and long text is not truncated. Rows are processed
    independently, so other columns, ids and duplicate rows do not affect the result.
    """
    return chunked_text_udf(embedding.fingerprints, "binary", _CHUNK_BYTES)(
        to_valid_utf8(text)
    )


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching samples in two fingerprints (1 for identical texts)."""
    return _count_equal_parts(left, right, 1) / F.length(left)


def count_shared_bands(
    left: ColumnOrName,
    right: ColumnOrName,
    embedding: EditEmbedding = DEFAULT_EMBEDDING,
) -> Column:
    """Count the identical bands in two fingerprints. Unrelated texts rarely share a band."""
    return _count_equal_parts(left, right, embedding.band_samples)


def near_copies(documents: DataFrame, max_edit_percent: int = 5) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the minimum id in its near-duplicate cluster.

    Two texts match if their edit distance is at most `max_edit_percent` of the longer text's
    length, and clusters are the connected components of these matches. There are no false positives
    or false negatives. Identical texts always match, null is treated as empty, and long texts are
    not truncated.

    Each row is matched on its own text, even if its id is duplicated. `class_id` is null only if
    every id in the cluster is null. Other columns are ignored, and empty input gives empty output.
    """

    def label_clusters(distinct_texts: DataFrame) -> DataFrame:
        vertices = materialize(
            distinct_texts.withColumn("id", F.monotonically_increasing_id())
        )
        components = connected_components(
            find_edit_distance_edges(vertices, max_edit_percent), "one", "other"
        )
        labelled = vertices.join(components.toDF("id", "component"), "id", "left")
        return labelled.withColumn("label", F.coalesce("component", "id"))

    return _assign_class_ids(documents, label_clusters)


def banded_copies(
    documents: DataFrame,
    max_edit_percent: int = 5,
    embedding: EditEmbedding = DEFAULT_EMBEDDING,
) -> DataFrame:
    """Approximate `near_copies` by comparing only texts that share a band.

    There are no false positives. Nulls, empty and long texts, duplicate ids and rows, extra columns
    and empty input are handled as in `near_copies`. A skewed band key is split into tiles without
    dropping any of its texts.
    """

    def label_clusters(distinct_texts: DataFrame) -> DataFrame:
        payload = F.col("text").cast("binary")
        signature = chunked_text_udf(
            partial(describe, embedding), BANDS_SCHEMA, _CHUNK_BYTES
        )(payload)
        items = distinct_texts.select(
            "digest",
            "first_copy",
            F.greatest(F.length("text"), F.lit(1)).cast("long").alias("size"),
            signature.alias("signature"),
            payload.alias("payload"),
        ).withColumn("keys", F.col("signature.keys"))
        matcher = partial(EditMatcher, max_edit_percent)
        return TileJoin.of(items, matcher, 1 - max_edit_percent / 100).classes(
            in_bulk=True
        )

    return _assign_class_ids(documents, label_clusters)


def _assign_class_ids(
    documents: DataFrame, label_clusters: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assign each row a `class_id`, using `label_clusters` to add a `label` to distinct texts."""
    text = to_valid_utf8("text").cast("string")
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    hashed_docs = documents.select("doc_id", text.alias("text"), digest)

    def build() -> DataFrame:
        distinct_texts = hashed_docs.groupBy("digest", "text").agg(
            F.min("doc_id").alias("first_copy")
        )
        labelled = label_clusters(distinct_texts).select(
            "digest", "first_copy", "label"
        )
        class_ids = with_group_totals(labelled, ["label"], class_id=F.min("first_copy"))
        return hashed_docs.join(class_ids, "digest").select("doc_id", "class_id")

    with releasing_shuffles(documents.sparkSession):
        return materialize_and_clean_up(documents.sparkSession, build)


def _count_equal_parts(
    left: ColumnOrName, right: ColumnOrName, part_bytes: int
) -> Column:
    left_col = as_column(left)
    right_col = as_column(right)
    width = F.lit(part_bytes)
    starts = F.sequence(F.lit(1), F.length(left_col), width)
    return F.size(
        F.filter(
            starts,
            lambda pos: left_col.substr(pos, width) == right_col.substr(pos, width),
        )
    )
