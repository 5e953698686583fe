"""Quality rules that filter out short or repetitive texts.

Repeats are found with a word-level suffix array. An interval whose adjacent suffixes have a longest
common prefix (LCP) of at least `n` words represents an n-gram that occurs once per suffix in the
interval. The deepest interval containing a suffix gives the longest repeat starting there, which
is maximal unless the repeat starting at the previous word contains it. The spans of the maximal
repeats are merged, and the rules limit their coverage and the length of the longest repeat.

Each text is evaluated independently in the task that reads it, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName
from tracekiln.llm.batches import chunked_text_udf, make_struct_array
from tracekiln.llm.corpus import to_utf8
from tracekiln.llm.ragged import RaggedArray, lengths_to_offsets, merge_spans
from tracekiln.llm.suffix_array import build_suffix_array
from tracekiln.llm.words import Words, is_continuation, split_words

SYMBOLS = b"#*$%&|<>"

_PROFILE_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_chars long, longest_repeat long, "
    "repeat_spans array<struct<first_word: long, n_words: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a text must meet. The first two are the base rules.

    Attributes:
        max_repeat_word_percent: the maximum percentage of words inside repeats.
        max_repeat_char_percent: the equivalent for word characters; catches long repeated tokens.
        max_repeat_words: the maximum length of a single repeat, regardless of text length.
        min_repeat_words: shorter repeats are treated as ordinary language and ignored.
    """

    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_repeat_char_percent: int = 25
    max_repeat_words: int = 250
    min_repeat_words: int = 5

    def profile(self, text: ColumnOrName) -> Column:
        """Return a struct column of the text metrics described in `evaluate_quality`."""
        return chunked_text_udf(
            partial(_profile_texts, min_repeat=self.min_repeat_words), _PROFILE_SCHEMA
        )(to_utf8(text))

    def base_failed(self, profile: Column) -> Column:
        n_words = profile["n_words"]
        n_repeated = profile["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_word_percent * n_words
        )

    def keeps(self, profile: Column) -> Column:
        scaled_char_limit = self.max_repeat_char_percent * profile["word_chars"]
        return (
            ~self.base_failed(profile)
            & (100 * profile["repeat_chars"] <= scaled_char_limit)
            & (profile["longest_repeat"] <= self.max_repeat_words)
        )


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return `doc_id`, the text metrics, `base_failed` and `kept` for each row.

    The metrics are `n_words`; `word_chars`, the code points in words; `n_symbols`, the characters
    in `SYMBOLS`; `n_dup_lines`, the non-blank lines that duplicate an earlier line;
    `n_repeat_words` and `repeat_chars`, the coverage of repeats, including first occurrences;
    `longest_repeat` in words; and the merged `repeat_spans`.

    Null or empty text has all-zero metrics and fails the length check. Long text is not truncated.
    Null and duplicate IDs pass through, with one result per row. Other columns are ignored, and
    empty input produces empty output.
    """
    profile = F.col("profile")
    return documents.select("doc_id", rules.profile("text").alias("profile")).select(
        "doc_id",
        "profile.*",
        rules.base_failed(profile).alias("base_failed"),
        rules.keeps(profile).alias("kept"),
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, preserving all columns."""
    return documents.where(rules.keeps(rules.profile("text")))


def _profile_texts(rows: pa.Array, min_repeat: int) -> pa.StructArray:
    texts = RaggedArray.from_binary(rows)
    words = split_words(texts)
    char_counts = words.spellings.lengths - words.spellings.count(
        is_continuation(words.spellings.values)
    )
    chars_by_text = RaggedArray(char_counts, words.bounds)
    char_offsets = lengths_to_offsets(char_counts)

    starts, lengths = _find_maximal_repeats(words, chars_by_text.owners(), min_repeat)
    span_starts, span_ends = merge_spans(
        starts, starts + lengths, chars_by_text.row_of(starts)
    )
    span_offsets = np.searchsorted(span_starts, words.bounds)
    spans = make_struct_array(
        first_word=span_starts - words.bounds[chars_by_text.row_of(span_starts)],
        n_words=span_ends - span_starts,
    )
    raw_texts = rows.to_pylist()
    return make_struct_array(
        n_words=chars_by_text.lengths,
        word_chars=chars_by_text.reduce(np.add),
        n_symbols=[
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        n_dup_lines=[_count_duplicate_lines(text) for text in raw_texts],
        n_repeat_words=RaggedArray(span_ends - span_starts, span_offsets).reduce(
            np.add
        ),
        repeat_chars=RaggedArray(
            char_offsets[span_ends] - char_offsets[span_starts], span_offsets
        ).reduce(np.add),
        longest_repeat=RaggedArray(
            lengths, np.searchsorted(starts, words.bounds)
        ).reduce(np.maximum),
        repeat_spans=pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), spans
        ),
    )


def _find_maximal_repeats(
    words: Words, text_indices: np.ndarray, min_repeat: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeats not contained in another repeat, in text order."""
    word_ids = words.spellings.to_binary().dictionary_encode().indices.to_numpy()
    # Pack the text index into every symbol so that common prefixes never match across texts.
    suffix_array, lcp = build_suffix_array(text_indices << 32 | word_ids)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths >= min_repeat) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
