"""Exact substring deduplication: remove long substrings that occur in a text with a smaller id.

A single suffix array over the whole corpus would have to be built on one machine. Instead,
candidate windows are shuffled as short passages, using a partition key (`route`) that co-locates
equal windows (see `passages`). Each task groups its passages into bounded-size collections and
builds the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of each, column by
column (see `bwt`). Suffixes that share a full window are then adjacent, and all except those with
the smallest document id are repeats.

Hashes are used only for partitioning. Repeats are identified by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracekiln.llm.batches import make_struct_array
from tracekiln.llm.blocks import Blocks, restore_columns, get_block_texts
from tracekiln.llm.bwt import RoundFiles, SuffixIndex, build_suffix_indexes
from tracekiln.llm.census import KeyCounter
from tracekiln.llm.passages import MIN_WINDOW, WindowRouter
from tracekiln.llm.ragged import RaggedArray, changes, concat_ranges, merge_spans
from tracekiln.llm.words import is_continuation
from tracekiln.storage.files import Location
from tracekiln.storage.workspace import create_scratch_dir

COLLECTION_BYTES = 1 << 20
# Number of collections that share BWT round files. Only their passages are buffered in memory.
COLLECTIONS_AT_ONCE = 32
# Skew threshold: an anchor's windows are spread across all tasks if it occurs this many times, or
# if it alone produces about as many passages as a task would otherwise receive.
MAX_CROWD = 20_000
_TEXT_BYTES_PER_PASSAGE = 150

_PASSAGE_SCHEMA = (
    "route int, passage binary, doc_id long, block int, start int, windows int"
)
_REPEAT_SCHEMA = "block int, start int, windows int"
_DEDUPLICATED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, text binary"


def find_repeated_spans(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `spans` to remove and the `kept` bytes for each row.

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs in a text with
    a smaller id. Substrings are matched against the original input and never cross texts. Spans are
    maximal ranges `[start, end)` of removed UTF-8 bytes, and may start or end mid-character.

    Null text is treated as empty, and long texts are not truncated. Rows that share an id are not
    deduplicated against each other, and each gets its own result. Rows with a null id are excluded
    from matching. Other columns are ignored, and empty input yields empty output.
    """
    deduped_df = _remove_repeats(
        Blocks.of(documents), min_bytes, whole_characters=False
    )
    return deduped_df.select(
        "doc_id", "n_bytes", "spans", F.coalesce("text", F.lit(b"")).alias("kept")
    )


def remove_repeated_spans(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the spans reported by `find_repeated_spans`, preserving all columns.

    Spans are expanded to character boundaries. Rows whose entire text is removed are dropped.
    """
    deduped_df = _remove_repeats(
        Blocks.of(documents, carry_others=True), min_bytes, whole_characters=True
    )
    return restore_columns(
        deduped_df.where((F.size("spans") == 0) | (F.length("text") > 0)), documents
    )


def _remove_repeats(blocks: Blocks, window: int, whole_characters: bool) -> DataFrame:
    if window < MIN_WINDOW:
        raise ValueError(f"repeats must have at least {MIN_WINDOW} bytes")
    spark = blocks.rows.sparkSession
    skew_threshold = min(
        blocks.text_bytes // blocks.tasks // _TEXT_BYTES_PER_PASSAGE, MAX_CROWD
    )
    router = WindowRouter(window, skew_threshold, KeyCounter.sized_for(blocks))
    routes = router.census.take(blocks, router.anchors, router.route)
    passages_df = blocks.apply_with(
        routes, partial(_route_passages, router), _PASSAGE_SCHEMA
    )

    scratch = Location(spark, create_scratch_dir(spark, "transforms")).arrow_uri()
    search = partial(
        _find_repeated_windows,
        window=window,
        scratch=scratch,
        collection_bytes=COLLECTION_BYTES,
    )
    partitioned_df = passages_df.repartition(
        blocks.tasks, "route"
    ).sortWithinPartitions("route")
    repeats = partitioned_df.mapInArrow(search, _REPEAT_SCHEMA)

    passthrough_fields = [
        field for field in blocks.rows.schema if field.name == "others"
    ]
    schema = StructType(
        [*StructType.fromDDL(_DEDUPLICATED_SCHEMA), *passthrough_fields]
    )
    return blocks.apply_with(repeats, partial(_cut, window, whole_characters), schema)


def _route_passages(
    router: WindowRouter, block: pa.Table, routes: pa.Table
) -> pa.Table:
    """Route a block's passages, keeping each passage's bytes only for its smallest document id.

    Duplicates are emitted without their bytes under an arbitrary route, so a passage that occurs
    in every document reaches its task only once per block.
    """
    passages = router.passages(block, routes)
    is_duplicate = _is_duplicate_passage(passages)
    rebalanced = router.spread_crowds(passages.filter(~is_duplicate))
    is_new_duplicate = _is_duplicate_passage(rebalanced)

    duplicates = pa.concat_tables(
        [passages.filter(is_duplicate), rebalanced.filter(is_new_duplicate)]
    )
    duplicates = duplicates.sort_by("start")
    starts = duplicates["start"].to_numpy()
    ends = starts + duplicates["windows"].to_numpy()
    run_starts, ends = merge_spans(starts, ends, duplicates["doc_id"].to_numpy())
    runs = duplicates.take(np.searchsorted(starts, run_starts))
    columns = [
        run_starts,
        pa.nulls(len(runs)),
        runs["doc_id"],
        runs["block"],
        run_starts,
        ends - run_starts,
    ]
    return pa.concat_tables(
        [rebalanced.filter(~is_new_duplicate), pa.table(columns, schema=runs.schema)]
    )


def _find_repeated_windows(
    batches: Iterator[pa.RecordBatch], window: int, scratch: str, collection_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows. The input passages must be sorted by route."""
    pending, collections = [], []
    for batch in batches:
        passages = pa.concat_batches([*pending, batch])
        is_duplicate = _is_duplicate_passage(passages)
        yield passages.filter(is_duplicate).select(["block", "start", "windows"])
        passages = passages.filter(~is_duplicate)
        if passages["passage"].nbytes >= collection_bytes:
            routes = passages["route"].to_numpy()
            if last_route_start := np.searchsorted(routes, routes[-1]):
                collections.append(passages[:last_route_start])
                passages = passages[last_route_start:]
        pending = [passages] if len(passages) else []
        if len(collections) == COLLECTIONS_AT_ONCE:
            yield from _find_repeats_in_collections(collections, window, scratch)
            collections = []
    if collections := collections + pending:
        yield from _find_repeats_in_collections(collections, window, scratch)


def _find_repeats_in_collections(
    collections: list[pa.RecordBatch], window: int, scratch: str
) -> Iterator[pa.RecordBatch]:
    deduped = [_deduplicate_passages(passages) for passages in collections]
    with RoundFiles(scratch) as files:
        indexes = build_suffix_indexes(
            [RaggedArray.from_binary(texts) for texts, _, _ in deduped], files
        )
        for passages, dedup_result, suffix_index in zip(
            collections, deduped, indexes, strict=True
        ):
            yield _find_repeats(passages, *dedup_result, suffix_index, window)


def _find_repeats(
    passages: pa.RecordBatch,
    distinct_passages: pa.Array,
    passage_indices: np.ndarray,
    min_doc_ids: np.ndarray,
    suffix_index: SuffixIndex,
    window: int,
) -> pa.RecordBatch:
    """Return the runs of repeated windows in one collection."""
    strings = RaggedArray.from_binary(distinct_passages)
    group_starts = np.flatnonzero(suffix_index.common < window)
    group_min_ids = np.minimum.reduceat(
        np.repeat(min_doc_ids, strings.lengths)[suffix_index.starts], group_starts
    )
    suffix_min_ids = np.empty(len(strings.values), np.int64)
    suffix_min_ids[suffix_index.starts] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(suffix_min_ids))
    )

    counts = passages["windows"].to_numpy()
    window_min_ids = RaggedArray.from_lengths(
        suffix_min_ids[concat_ranges(strings.starts[passage_indices], counts)], counts
    )
    rows = window_min_ids.owners()
    is_repeat = window_min_ids.values < passages["doc_id"].to_numpy()[rows]
    bounds = np.flatnonzero(changes(rows, is_repeat))
    starts = (passages["start"].to_numpy() - window_min_ids.starts)[
        rows[bounds]
    ] + bounds
    runs = {
        "block": passages["block"].take(rows[bounds]),
        "start": starts.astype(np.int32),
        "windows": np.diff(bounds, append=len(rows)).astype(np.int32),
    }
    return pa.record_batch(runs).filter(is_repeat[bounds])


def _deduplicate_passages(
    passages: pa.Table | pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct passages, each row's index into them, and their minimum document ids."""
    texts = pa.chunked_array(passages["passage"]).combine_chunks()
    encoded = texts.dictionary_encode(null_encoding="encode")
    passage_indices = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, passage_indices, passages["doc_id"].to_numpy())
    return encoded.dictionary, passage_indices, min_doc_ids


def _is_duplicate_passage(passages: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Flag passages that also occur with a smaller id. Null passages are known duplicates."""
    _, passage_indices, min_doc_ids = _deduplicate_passages(passages)
    is_known_duplicate = passages["passage"].is_null().to_numpy(zero_copy_only=False)
    return is_known_duplicate | (
        min_doc_ids[passage_indices] < passages["doc_id"].to_numpy()
    )


def _cut(
    window: int, whole_characters: bool, block: pa.Table, repeats: pa.Table
) -> pa.Table:
    """Remove the bytes covered by repeated windows from a block's rows."""
    texts = RaggedArray.from_binary(get_block_texts(block))
    repeats = repeats.sort_by("start")
    starts = repeats["start"].to_numpy().astype(np.int64)
    ends = starts + repeats["windows"].to_numpy() + (window - 1)
    rows = texts.row_of(starts)
    if whole_characters:
        is_mid_char = np.append(is_continuation(texts.values), False)
        is_mid_char[texts.offsets] = False
        for _ in range(3):
            starts = starts - is_mid_char[starts]
            ends = ends + is_mid_char[ends]
    starts, ends = merge_spans(starts, ends, rows)

    bounds = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(texts.values)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    removed = RaggedArray(ends - starts, np.searchsorted(starts, texts.offsets))
    deduped = RaggedArray.from_lengths(
        texts.values[keep_mask], texts.lengths - removed.reduce(np.add)
    )
    text_starts = np.repeat(texts.starts, removed.lengths)
    spans = make_struct_array(start=starts - text_starts, end=ends - text_starts)
    columns = {
        "doc_id": block["doc_id"],
        "n_bytes": texts.lengths,
        "spans": pa.ListArray.from_arrays(pa.array(removed.offsets, pa.int32()), spans),
        "text": pc.if_else(block["text"].is_null(), None, deduped.to_binary()),
    }
    return pa.table(columns | {name: block[name] for name in block.column_names[3:]})
