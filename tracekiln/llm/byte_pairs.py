"""Byte-level BPE from a ranks file. Token IDs match tiktoken's, without special tokens.

Encoding uses tables of the last token of each prefix (`prefix_tokens`). If these tables are stored
with the corpus, the cost of an append, redaction or correction depends on the size of the edit
rather than the size of the text:

    tables_df = documents_df.withColumn("table", prefix_table("text", ranks))
    tables_df.select(edit("text", "table", "start", "end", F.lit("[removed]"), ranks)["ids"])

All functions are row-wise and need no shuffle, so other columns, IDs, ties and duplicate rows do
not affect the result, and empty input produces empty output. Null text is treated as empty, and
malformed UTF-8 is replaced with U+FFFD. Runtime is linear in text length, even for a single very
long word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, as_column
from tracekiln.llm.batches import chunk_slices, chunk_slices_by_size, make_struct_array
from tracekiln.llm.corpus import to_valid_utf8
from tracekiln.llm.ragged import RaggedArray
from tracekiln.llm.rank_codec import Edit, RankCodec, BytePairRanks, splice_edits

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "table": _IDS_TYPE,
        "ids": _IDS_TYPE,
        "n_computed": pa.int64(),
    }
)


def encode(text: ColumnOrName, ranks: BytePairRanks) -> Column:
    """Encode text as token IDs. Empty text produces an empty array."""

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = RankCodec(ranks)
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield codec.encode(RaggedArray.from_binary(texts[chunk])).to_lists()

    return encode_udf(to_valid_utf8(text))


def decode(token_ids: ColumnOrName, ranks: BytePairRanks) -> Column:
    """Decode token IDs to bytes.

    A null array decodes to empty bytes. An array with a null or unknown ID decodes to null.
    """

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = RankCodec(ranks)
        for id_lists in (batch.fill_null([]) for batch in batches):
            for chunk in chunk_slices_by_size(id_lists.value_lengths().to_numpy()):
                yield codec.decode(id_lists[chunk])

    return decode_udf(as_column(token_ids))


def round_trip(text: ColumnOrName, ranks: BytePairRanks) -> Column:
    """Encode and decode text in a single UDF, returning the token `ids` and `decoded` bytes."""

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = RankCodec(ranks)
        for texts in batches:
            for chunk in chunk_slices(texts):
                token_ids = codec.encode(
                    RaggedArray.from_binary(texts[chunk])
                ).to_lists()
                yield make_struct_array(ids=token_ids, decoded=codec.decode(token_ids))

    return round_trip_udf(to_valid_utf8(text))


def prefix_table(text: ColumnOrName, ranks: BytePairRanks) -> Column:
    """Return one token per byte: the last token of the pre-token prefix ending at that byte."""

    @F.arrow_udf("array<int>")
    def prefix_table_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = RankCodec(ranks)
        for texts in batches:
            for chunk in chunk_slices(texts):
                yield pa.array(map(codec.table, texts[chunk].to_pylist()), _IDS_TYPE)

    return prefix_table_udf(to_valid_utf8(text))


def edit(
    text: ColumnOrName,
    table: ColumnOrName,
    start: ColumnOrName,
    end: ColumnOrName,
    replacement: ColumnOrName,
    ranks: BytePairRanks,
) -> Column:
    """Replace the characters in [`start`, `end`) and return the new `text`, `table` and `ids`.

    The result matches a full re-encode, but only the `n_computed` entries near the edit are
    recomputed. Offsets are zero-based and clamped to the text. A null offset means the end of the
    text, and an `end` before `start` removes nothing. The table is rebuilt if it is null or its
    length does not match the text's byte length.
    """
    return _apply_edits(
        text, table, F.array(start), F.array(end), F.array(replacement), ranks
    )


def edit_all(
    text: ColumnOrName, table: ColumnOrName, edits: ColumnOrName, ranks: BytePairRanks
) -> Column:
    """Apply an array of (`start`, `end`, `replacement`) edits, such as redactions. See `edit`.

    All offsets refer to the original text. Edits are applied by start offset, with ties broken by
    array order. An edit that overlaps earlier ones removes only the remainder of its span. Null
    edits and a null array are no-ops.
    """
    edit_fields = (as_column(edits)[name] for name in ("start", "end", "replacement"))
    return _apply_edits(text, table, *edit_fields, ranks)


def _apply_edits(
    text: ColumnOrName,
    table: ColumnOrName,
    starts: Column,
    ends: Column,
    replacements: Column,
    ranks: BytePairRanks,
) -> Column:
    @F.arrow_udf("text string, table array<int>, ids array<int>, n_computed long")
    def edit_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = RankCodec(ranks)
        for batch in batches:
            for chunk in chunk_slices(batch.field("text")):
                yield pa.array(
                    [
                        _edit_and_retokenize(codec, **row)
                        for row in batch[chunk].to_pylist()
                    ],
                    _EDIT_RESULT_TYPE,
                )

    fields = {
        "text": to_valid_utf8(text),
        "table": as_column(table).cast("array<int>"),
        "starts": starts.cast("array<long>"),
        "ends": ends.cast("array<long>"),
        "replacements": replacements.cast("array<string>").cast("array<binary>"),
    }
    return edit_udf(F.struct(*(value.alias(name) for name, value in fields.items())))


def append(
    text: ColumnOrName, table: ColumnOrName, suffix: ColumnOrName, ranks: BytePairRanks
) -> Column:
    """Append `suffix` to the text and return the same struct as `edit`."""
    return edit(text, table, F.lit(None), F.lit(None), suffix, ranks)


def _edit_and_retokenize(
    codec: RankCodec,
    text: bytes,
    table: list[int] | None,
    starts: list[int | None] | None,
    ends: list[int | None] | None,
    replacements: list[bytes | None] | None,
) -> tuple[bytes, list[int], list[int], int]:
    edits = zip(starts, ends, replacements, strict=True) if starts else []
    computed_before = codec.tokens.computed
    byte_edits = list(_to_byte_edits(text.decode(), edits))
    if table is None or len(table) != len(text):
        table = codec.table(text)
    table = codec.edit_all(text, table, byte_edits)
    return (
        splice_edits(text, byte_edits),
        table,
        codec.tokens.ids(table),
        codec.tokens.computed - computed_before,
    )


def _to_byte_edits(text: str, edits: Iterable[tuple]) -> Iterator[Edit]:
    """Convert character edits to sorted, non-overlapping edits with UTF-8 byte offsets."""

    def clamp(position: int | None) -> int:
        return len(text) if position is None else min(max(position, 0), len(text))

    char_offset, byte_offset = 0, 0
    for raw_start, raw_end, replacement in sorted(edits, key=lambda e: clamp(e[0])):
        start = max(clamp(raw_start), char_offset)
        end = max(clamp(raw_end), start)
        byte_start = byte_offset + len(text[char_offset:start].encode())
        char_offset = end
        byte_offset = byte_start + len(text[start:end].encode())
        yield Edit(
            byte_start,
            byte_offset,
            (replacement or b"").decode(errors="replace").encode(),
        )
