"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are compared in size-banded tiles (`tiles`), first by the bit counts of their signatures and
then by intersecting their sorted shingles (`shingles`). Identical sets are deduplicated first.

Comparing all pairs in a size band would be quadratic in corpus size, so the join uses prefix
filtering: with shingles ordered from rare to frequent, two similar sets must share one of their
first few. Shingle frequencies are counted over the whole corpus (`census`), and only those prefix
shingles are used as join keys.

Shingles are compared as 64-bit hashes. Barring collisions, there are no false positives or negatives.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import all_not_null
from tracekiln.llm.blocks import Blocks, restore_columns, get_block_texts
from tracekiln.llm.census import UNSHARED, KeyCounter, BlockKeys, SharedKeys
from tracekiln.llm.ragged import RaggedArray
from tracekiln.llm.shingles import JaccardMatcher, bitmap, build_shingle_sets
from tracekiln.llm.tiles import TileJoin
from tracekiln.operators.dedupe import keep_first
from tracekiln.operators.ordered import with_group_totals
from tracekiln.storage.workspace import (
    materialize,
    materialize_and_clean_up,
    releasing_shuffles,
)

_SHINGLE_SET_SCHEMA = (
    "doc_id long, block int, place long, n_shingles long, "
    "digest binary, keys array<long>, shingles binary, bitmap binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in `words`, and the minimum Jaccard similarity (`threshold`) for a match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold lies above 0 and up to 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_similarity_components(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `representative_id` and `component_id` for each row.

    `representative_id` is the smallest id with an identical shingle set, and `component_id` is the
    smallest id in the row's connected component of the similarity graph.

    Text that is null or has no words has no shingles and matches nothing. Long text is not
    truncated. Each row is compared on its own text, even if its id is duplicated. Rows with a null
    id match normally, but `component_id` is null only if every id in the component is. Other
    columns are ignored, and empty input produces empty output.
    """
    return _with_representative_rows(Blocks.of(documents), similarity).select(
        "doc_id",
        "n_shingles",
        F.col("first_copy.doc_id").alias("representative_id"),
        F.col("first_linked.doc_id").alias("component_id"),
    )


def similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return each matching pair of distinct sets as representative ids `one_id` and `other_id`."""

    def build() -> DataFrame:
        tile_join = _build_tile_join(
            _sets(Blocks.of(documents), similarity), similarity
        )
        representatives = tile_join.items.select("id", "first_copy")
        pairs = (
            tile_join.pairs()
            .join(representatives.toDF("one", "a"), "one")
            .join(representatives.toDF("other", "b"), "other")
        )
        first = F.least("a", "b")
        second = F.greatest("a", "b")
        return pairs.select(
            first["doc_id"].alias("one_id"), second["doc_id"].alias("other_id")
        )

    with releasing_shuffles(documents.sparkSession):
        return materialize_and_clean_up(documents.sparkSession, build)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the lowest-id row of each `find_similarity_components` component, with all columns."""
    blocks = Blocks.of(documents, carry_others=True)
    rows = _with_representative_rows(blocks, similarity)
    duplicates = rows.where(F.col("row") != F.col("first_linked")).select(
        "row.block", "row.place"
    )
    return restore_columns(
        blocks.apply_with(duplicates, _drop_rows, blocks.rows.schema), documents
    )


def _with_representative_rows(
    blocks: Blocks, similarity: SimilarityConfig
) -> DataFrame:
    """Return each `row` with the first row of its set (`first_copy`) and component (`first_linked`)."""

    def build() -> DataFrame:
        shingle_sets = _sets(blocks, similarity)
        components = (
            _build_tile_join(shingle_sets, similarity)
            .classes()
            .select("digest", "first_copy", "label")
        )
        representatives = with_group_totals(
            components, ["label"], first_linked=F.min("first_copy")
        )
        return shingle_sets.join(representatives, "digest", "left").select(
            "doc_id",
            "n_shingles",
            "row",
            *(
                F.coalesce(name, "row").alias(name)
                for name in ("first_copy", "first_linked")
            ),
        )

    with releasing_shuffles(blocks.rows.sparkSession):
        return materialize_and_clean_up(blocks.rows.sparkSession, build)


def _sets(blocks: Blocks, similarity: SimilarityConfig) -> DataFrame:
    """Run `_summarize_shingle_sets` and add a unique `row` key that sorts by id, nulls last."""
    key_counter = KeyCounter.sized_for(blocks)
    frequencies = key_counter.take(
        blocks, partial(_extract_shingle_keys, similarity.words), _clipped_frequency
    )
    summarize = partial(_summarize_shingle_sets, similarity, key_counter)
    shingle_sets = materialize(
        blocks.apply_with(frequencies, summarize, _SHINGLE_SET_SCHEMA)
    )
    has_null_id = F.col("doc_id").isNull().alias("is_anonymous")
    return shingle_sets.withColumn(
        "row", F.struct(has_null_id, "doc_id", "block", "place")
    )


def _build_tile_join(shingle_sets: DataFrame, similarity: SimilarityConfig) -> TileJoin:
    candidates = shingle_sets.where(all_not_null("keys")).select(
        "digest",
        F.col("row").alias("first_copy"),
        F.col("n_shingles").alias("size"),
        "keys",
        F.col("bitmap").alias("signature"),
        F.col("shingles").alias("payload"),
    )
    distinct_sets = keep_first(candidates, ["digest"], "first_copy")
    threshold = similarity.exact_threshold
    return TileJoin.of(
        distinct_sets, partial(JaccardMatcher, threshold), float(threshold)
    )


def _extract_shingle_keys(words: int, block: pa.Table) -> BlockKeys:
    shingle_sets = build_shingle_sets(get_block_texts(block), words)
    return BlockKeys(
        shingle_sets.values,
        shingle_sets.owners(),
        np.zeros(len(shingle_sets.values), np.uint8),
    )


def _clipped_frequency(shared: SharedKeys) -> np.ndarray:
    return np.minimum(shared.totals, np.iinfo(np.uint32).max)


def _summarize_shingle_sets(
    similarity: SimilarityConfig, census: KeyCounter, block: pa.Table, answers: pa.Table
) -> pa.Table:
    """Return each row's position in the block (`place`), shingle count and set `digest`.

    A set is a join candidate if its prefix of rarest shingles includes shared ones. Its first row
    in the block also gets those shingles as `keys`, along with the set's `shingles` and `bitmap`.
    """
    shingle_sets = build_shingle_sets(get_block_texts(block), similarity.words)
    frequencies = RaggedArray(
        census.look_up(answers, shingle_sets.values), shingle_sets.offsets
    )
    numerator, denominator = similarity.exact_threshold.as_integer_ratio()
    prefix_lengths = shingle_sets.lengths * (denominator - numerator) // denominator + 1
    unshared_counts = shingle_sets.count(frequencies.values == UNSHARED)

    digests = [
        hashlib.blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
    ]
    join_keys, serialized_sets, bitmaps = ([None] * len(shingle_sets) for _ in range(3))
    candidates = np.flatnonzero(
        unshared_counts < np.minimum(prefix_lengths, shingle_sets.lengths)
    )
    for row in {digests[row]: row for row in candidates[::-1]}.values():
        rarest_first = np.argsort(frequencies[row], kind="stable")
        join_keys[row] = shingle_sets[row][
            rarest_first[unshared_counts[row] : prefix_lengths[row]]
        ].view(np.int64)
        serialized_sets[row], bitmaps[row] = shingle_sets[row].tobytes(), bitmap(
            shingle_sets[row]
        )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "block": block["block"],
            "place": np.arange(len(shingle_sets)),
            "n_shingles": shingle_sets.lengths,
            "digest": digests,
            "keys": pa.array(join_keys, pa.list_(pa.int64())),
            "shingles": pa.array(serialized_sets, pa.binary()),
            "bitmap": pa.array(bitmaps, pa.binary()),
        }
    )


def _drop_rows(block: pa.Table, dropped: pa.Table) -> pa.Table:
    return block.take(np.delete(np.arange(len(block)), dropped["place"].to_numpy()))
