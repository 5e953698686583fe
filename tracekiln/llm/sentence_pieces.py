"""SentencePiece encoding that tracks each piece's byte offsets in the source text.

Text is normalised here with the model's compiled character map, so that each normalised byte can be
traced to its source offset. The library then segments the normalised text, and cumulative piece
lengths map the pieces back to the original. Ids and spans match the library's own output.

Each text is processed independently in the task that reads it, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from io import BytesIO
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracekiln.functions.columns import ColumnOrName
from tracekiln.llm.batches import chunked_text_udf, make_struct_array
from tracekiln.llm.corpus import to_valid_utf8
from tracekiln.llm.piece_normalizer import SPACE_MARK, CharacterMap, Normalizer
from tracekiln.llm.ragged import RaggedArray, lengths_to_offsets
from tracekiln.llm.words import SPACE, WordTokenCache

_ENCODED_SCHEMA = "ids array<int>, offsets array<int>"

# Protobuf field numbers in the model file.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_WHITESPACE_AS_SUFFIX = 24
_CHARSMAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
# A normaliser spec with an empty character map, no dummy prefix and no whitespace removal.
# Appending it to a serialised model overrides the model's own settings.
_NO_NORMALISATION = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"


def encode(text: ColumnOrName, model: SentencePieceModel) -> Column:
    """Encode text as a struct of token `ids`, including the model's BOS and EOS, and `offsets`.

    Piece `i` covers the byte range `[offsets[i], offsets[i + 1])` of the UTF-8 text. The span is
    empty for BOS and EOS. When one character produces several pieces, all but the last have an
    empty span.

    Null or empty text yields only the BOS and EOS ids. Malformed UTF-8 is replaced with U+FFFD
    before encoding. Long texts are not truncated. Rows are encoded independently, so other columns,
    document ids and duplicate rows do not affect the result.
    """
    return chunked_text_udf(model.encode, _ENCODED_SCHEMA)(to_valid_utf8(text))


def decode(ids: ColumnOrName, model: SentencePieceModel) -> Column:
    """Decode token ids to text. Null ids are skipped, and a null array yields an empty string."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.decode, batches)

    non_null_ids = F.coalesce(F.array_compact(ids), F.array()).cast("array<int>")
    return F.arrow_udf(decode_batches, "string")(non_null_ids)


def round_trip(text: ColumnOrName, model: SentencePieceModel) -> Column:
    """Encode and decode text in one pass, returning the fields of `encode` plus `decoded`."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids, offsets = model.encode(texts).flatten()
        return make_struct_array(ids=ids, offsets=offsets, decoded=model.decode(ids))

    return chunked_text_udf(encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string")(
        to_valid_utf8(text)
    )


class SentencePieceModel:
    """A serialised SentencePiece model that is shipped with each job and loaded once per task."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    @classmethod
    def from_file(cls, path: Path | str) -> SentencePieceModel:
        return cls(Path(path).read_bytes())

    def __getstate__(self) -> dict:
        return {"_content": self._content}

    def encode(self, rows: pa.Array) -> pa.StructArray:
        """Encode valid UTF-8 texts as structs of `ids` and `offsets`."""
        texts = RaggedArray.from_binary(rows)
        aligned = self._normalizer.apply(texts)
        is_space = aligned.texts.values == SPACE
        word_starts = is_space & ~np.roll(is_space, 1) & self._keeps_words_apart
        pieces = self._memo.encode(aligned.texts, word_starts, self._segment)

        is_unknown = pieces.values < 0
        ids = np.where(is_unknown, np.int32(self._library.unk_id()), pieces.values)
        lengths = np.where(is_unknown, -pieces.values, self._piece_lengths[ids])
        source_offsets = aligned.sources[lengths_to_offsets(lengths)[:-1]]
        offsets = source_offsets - np.repeat(
            texts.starts.astype(np.int32), pieces.lengths
        )
        end = aligned.ends - texts.starts
        start = np.where(pieces.lengths > 0, np.append(offsets, 0)[pieces.starts], end)

        bos = [token for token in [self._library.bos_id()] if token >= 0]
        eos = [token for token in [self._library.eos_id()] if token >= 0]
        return make_struct_array(
            ids=_add_prefix_and_suffix(RaggedArray(ids, pieces.offsets), bos, eos),
            offsets=_add_prefix_and_suffix(
                RaggedArray(offsets, pieces.offsets),
                [start] * len(bos),
                [end] * (len(eos) + 1),
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        rows = RaggedArray.from_lengths(
            ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        )
        return pa.array(
            [self._library.decode(row) if len(row) else "" for row in rows], "string"
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content + _NO_NORMALISATION)

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache()

    @cached_property
    def _normalizer(self) -> Normalizer:
        specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
        for field_number, value in _fields(self._content):
            if field_number in specs:
                specs[field_number].update(_fields(value))
        spec = specs[_NORMALIZER_SPEC]
        if specs[_TRAINER_SPEC].get(_WHITESPACE_AS_SUFFIX) or not spec.get(
            _ESCAPE_WHITESPACES, 1
        ):
            raise ValueError(
                "only models whose pieces begin words with a space mark are supported"
            )
        return Normalizer(
            CharacterMap(spec.get(_CHARSMAP, b"")),
            adds_leading_space=bool(spec.get(_ADD_DUMMY_PREFIX, 1)),
            removes_extra_spaces=bool(spec.get(_REMOVE_EXTRA_WHITESPACES, 1)),
        )

    @cached_property
    def _spellings(self) -> list[bytes]:
        """The bytes that each piece represents in normalised text, indexed by id."""
        pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
        return [
            (
                bytes.fromhex(piece[3:-1])
                if piece.startswith("<0x") and self._library.is_byte(piece_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]

    @cached_property
    def _piece_lengths(self) -> np.ndarray:
        return np.array([len(piece) for piece in self._spellings], np.int32)

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """True if no piece crosses a word boundary, so words can be segmented independently."""
        return not any(b" " in piece.lstrip(b" ") for piece in self._spellings)

    def _segment(self, words: list[bytes]) -> RaggedArray:
        """Encode normalised words as ids, storing an unknown piece as its negated byte length."""
        rows = self._segmenter.encode(words, num_threads=1)
        flat_ids = np.fromiter(chain.from_iterable(rows), np.int32)
        ids = RaggedArray.from_lengths(flat_ids, [len(row) for row in rows])
        unk_id = self._segmenter.unk_id()
        for word_idx in np.flatnonzero(ids.count(flat_ids == unk_id)):
            pieces = self._segmenter.encode_as_pieces(words[word_idx].decode())
            lengths = np.array(
                [len(piece.replace(SPACE_MARK, " ").encode()) for piece in pieces]
            )
            np.copyto(ids[word_idx], -lengths, where=ids[word_idx] == unk_id)
        return ids


def _add_prefix_and_suffix(rows: RaggedArray, prefix: list, suffix: list) -> pa.Array:
    """Prepend and append values to each row. Each value is a scalar or a per-row array."""
    lengths = rows.lengths + len(prefix) + len(suffix)
    padded = RaggedArray.from_lengths(np.empty(lengths.sum(), np.int32), lengths)
    is_original = np.ones(len(padded.values), bool)
    positions = [padded.starts + offset for offset in range(len(prefix))]
    positions += [padded.ends + offset for offset in range(-len(suffix), 0)]
    for position, value in zip(positions, prefix + suffix, strict=True):
        padded.values[position], is_original[position] = value, False
    padded.values[is_original] = rows.values
    return padded.to_lists()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        size = {1: 8, 5: 4}.get(wire_type) or read_varint()
        yield field_number, size if wire_type == 0 else stream.read(size)
