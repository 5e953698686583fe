"""Mine (anchor, positive, hard negative) triplets for contrastive training.

A hard negative has a different label from the anchor but scores almost as high as the positive.
A candidate that outscores the positive is more likely a mislabeled positive, so the score window
excludes it.

Vectors are range-partitioned by label and first coordinate, and each partition is bulk-loaded into
R-trees of bounded size (`box_tree`). A skewed label or vector simply produces more trees. Blocks of
anchors then query every tree in two passes: one to find positives, and one to search the score
window of each positive. The trees are independent of the anchors, so a persisted `VectorIndex` can
be reused across runs.

Components are scaled and floored to integers, so scores are exact and the result matches a
brute-force search. Pruning works best on vectors of low intrinsic dimensionality; on
high-dimensional noise it does little more than filter by label.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.llm.batches import (
    to_single_row_list,
    rebatch_by_size,
    single_row_batches,
    iter_group_batches,
)
from tracekiln.llm.box_tree import NONE, BoxTree, SearchBatch
from tracekiln.llm.query_blocks import search_top_k, write_index_parts
from tracekiln.llm.ragged import concat_ranges, lengths_to_offsets
from tracekiln.storage.files import Location, join
from tracekiln.storage.workspace import materialize, create_scratch_dir

TREE_ROWS, TREE_BYTES = 4096, 8 << 20

_TREE_ARRAY_FIELDS = [field.name for field in fields(BoxTree)]
_TREE_SCHEMA = "ids array<long>, labels array<string>, " + ", ".join(
    f"{name} binary" for name in _TREE_ARRAY_FIELDS
)
_INT64_INFO = np.iinfo(np.int64)
_COMMIT_FILE = "scale.json"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to `positives` per anchor and up to `negatives` per positive.

    Attributes:
        low_percent: minimum score of a negative, as a percentage of the positive's score.
        high_percent: maximum score of a negative, as a percentage of the positive's score.
        scale: quantization factor; each component `x` becomes `floor(scale * x)`.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: float = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1 or not self.scale > 0:
            raise ValueError(
                "the numbers of positives and negatives, and the scale, must be positive"
            )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the window must lie between 0 and 100 percent")


DEFAULT_MINING_CONFIG = MiningConfig()


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = DEFAULT_MINING_CONFIG,
) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets with their scores.

    The output columns are `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and
    `negative_score`.

    Both inputs need `vec_id`, `label` and `embedding`. A row's score is its inner product with the
    anchor. Positives are the top-scoring rows with the anchor's label and a different id. Negatives
    are the top-scoring rows with other labels in a positive's score window, ranked from 1. Ties are
    broken by ascending id, nulls last. A positive that scores below 0 has an empty window.

    Rows with a null label, a null vector or a null or non-finite component are excluded. Vectors
    may have any length; shorter ones are zero-padded. Pairs whose score overflows 64 bits are
    skipped. Rows with null or duplicate ids are treated as separate rows. Other columns are
    ignored, and empty input produces empty output.
    """
    folder = create_scratch_dir(embeddings.sparkSession, "trees")
    return build_vector_index(embeddings, folder, config.scale).mine(anchors, config)


def build_vector_index(
    embeddings: DataFrame, folder: str, scale: float = DEFAULT_MINING_CONFIG.scale
) -> VectorIndex:
    """Index the valid rows (see `mine_hard_negatives`) in `folder`, which must be empty."""
    spark = embeddings.sparkSession
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    write_index_parts(
        _build_trees(_select_valid_vectors(embeddings, scale), scale),
        join(folder, "trees"),
    )
    Location(spark, join(folder, _COMMIT_FILE)).create(
        json.dumps({"scale": scale}).encode()
    )
    return VectorIndex(spark, folder)


class VectorIndex:
    """A persisted R-tree index committed by `build_vector_index`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not (commit_file := Location(spark, join(folder, _COMMIT_FILE))).exists():
            raise FileNotFoundError(f"{folder} holds no finished vector index")
        self.scale = json.loads(commit_file.read())["scale"]
        self._trees = spark.read.schema(_TREE_SCHEMA).parquet(join(folder, "trees"))

    def mine(
        self, anchors: DataFrame, config: MiningConfig = DEFAULT_MINING_CONFIG
    ) -> DataFrame:
        """Mine triplets from the indexed rows, as described in `mine_hard_negatives`."""
        if config.scale != self.scale:
            raise ValueError(f"the index was built for the scale {self.scale}")
        query_id = F.monotonically_increasing_id().alias("query")
        full_range = (
            F.lit(_INT64_INFO.min).alias("low"),
            F.lit(_INT64_INFO.max).alias("high"),
        )
        positive_queries = materialize(
            _select_valid_vectors(anchors, self.scale).select(
                query_id, "*", *full_range
            )
        )
        negative_queries = self._best(positive_queries, True, config.positives).select(
            query_id,
            "id",
            "label",
            "vector",
            F.ceil(_percent_of_score(config.low_percent)).cast("long").alias("low"),
            F.floor(_percent_of_score(config.high_percent)).cast("long").alias("high"),
            F.col("found_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
        return self._best(
            materialize(negative_queries), False, config.negatives
        ).select(
            F.col("id").alias("anchor_id"),
            "positive_id",
            "rank",
            F.col("found_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )

    def _best(self, queries: DataFrame, same_label: bool, keep: int) -> DataFrame:
        search = partial(_search_trees, self.scale, same_label, keep)
        hits = search_top_k(self._trees, queries, 8 * F.size("vector"), search, keep)
        return hits.withColumnRenamed("id", "found_id").join(queries, "query")


def _select_valid_vectors(df: DataFrame, scale: float) -> DataFrame:
    """Select `id`, `label` and `vector` from labeled rows whose scaled components are finite."""
    is_finite = F.forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < np.inf
    )
    return df.where(all_not_null("label") & is_finite).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("string"),
        F.col("embedding").alias("vector"),
    )


def _percent_of_score(percent: int) -> Column:
    return F.col("score").cast("decimal(19, 0)") * percent / 100


def _build_trees(df: DataFrame, scale: float) -> DataFrame:
    """Build one `_TREE_SCHEMA` row per tree. Each tree holds equal-length vectors, sorted by id."""

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "bytes", TREE_BYTES):
            for group in iter_group_batches([batch], "width"):
                yield _tree(group.sort_by("id"), scale)

    keyed_df = df.withColumns(
        {
            "width": F.size("vector"),
            "first": F.get("vector", 0),
            "origin": F.spark_partition_id(),
            "bytes": F.greatest(8 * F.size("vector"), F.lit(TREE_BYTES // TREE_ROWS)),
        }
    )
    sort_keys = ("width", "label", "first", "id", "origin")
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(build_partition_trees, _TREE_SCHEMA)


def _tree(batch: pa.RecordBatch, scale: float) -> pa.RecordBatch:
    labels = batch["label"].dictionary_encode()
    vectors = _quantize_vectors(batch["vector"], batch["width"][0].as_py(), scale)
    tree = BoxTree.pack(np.column_stack([labels.indices.to_numpy(), vectors]))
    list_columns = {
        "ids": to_single_row_list(batch["id"]),
        "labels": to_single_row_list(labels.dictionary),
    }
    return pa.record_batch(
        list_columns
        | {name: [_serialize_array(getattr(tree, name))] for name in _TREE_ARRAY_FIELDS}
    )


def _search_trees(
    scale: float, same_label: bool, keep: int, meetings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top `keep` hits per query for each (tree, query block) pair in `meetings`.

    Once a tree returns `keep` hits for a query, their lowest score becomes that query's lower
    bound for later trees.
    """
    lower_bounds_by_block: dict[int, np.ndarray] = {}
    for pair in single_row_batches(meetings):
        tree = BoxTree(
            *(np.load(BytesIO(pair[name][0].as_py())) for name in _TREE_ARRAY_FIELDS)
        )
        ids = pair["ids"].flatten()
        queries = pair["queries"].flatten()
        lower_bounds = lower_bounds_by_block.setdefault(
            pair["block"][0].as_py(), np.array(queries.field("low"))
        )
        search_batch = SearchBatch(
            _quantize_vectors(queries.field("vector"), tree.points.shape[1] - 1, scale),
            _lookup_indices(queries.field("label"), pair["labels"].flatten()),
            _lookup_indices(queries.field("id"), ids),
            lower_bounds,
            queries.field("high").to_numpy(),
            same_label,
        )
        hits = tree.search(search_batch, _lookup_indices(ids, ids), keep)
        is_kth = hits.ranks == keep
        lower_bounds[hits.searches[is_kth]] = hits.scores[is_kth]
        query_ids = queries.field("query").take(hits.searches)
        yield pa.record_batch(
            {"query": query_ids, "id": ids.take(hits.rows), "score": hits.scores}
        )


def _quantize_vectors(vectors: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """Truncate or zero-pad the vectors to `width`, then scale and floor their components."""
    lengths = vectors.value_lengths().to_numpy()
    clipped_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(vectors), width))
    components = vectors.flatten().cast(pa.float64()).to_numpy()
    matrix[np.arange(width) < clipped_lengths[:, None]] = components[
        concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return np.floor(matrix * scale)


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(NONE).to_numpy()


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()
