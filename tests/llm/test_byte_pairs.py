"""Test byte-pair encoding against tiktoken on synthetic text, including appends and edits."""

from __future__ import annotations

import base64
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import documents, edge_case_rows, random_text
from tests.support import assert_same_rows
from tracekiln.llm import byte_pairs
from tracekiln.llm.corpus import tokenizer_path
from tracekiln.llm.queries import BYTE_PAIR_RANKS_FILE
from tracekiln.llm.ragged import RaggedArray
from tracekiln.llm.rank_codec import STANDARD_PATTERN, Edit, RankCodec, BytePairRanks

TEXT_FRAGMENTS = [
    *"abst'é日😀1²=. \n\t\u00a0\u3000\x85\x1c\0",
    " the",
    "'ll",
    "  ",
    "<|endoftext|>",
    "=" * 140,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
SHORT_TEXTS = (
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=4).map("".join).map(str.encode)
)


def build_reference_encoding(ranks: BytePairRanks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own",
        pat_str=ranks.pattern,
        mergeable_ranks=ranks.by_spelling(),
        special_tokens={},
    )


def encode_texts(codec: RankCodec, texts: list[str]) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in codec.encode(RaggedArray.from_binary(pa.array(texts, pa.string())))
    ]


def make_ranks(tokens: list[str], pattern: str = STANDARD_PATTERN) -> BytePairRanks:
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank)
        for rank, token in enumerate(vocabulary)
    )
    return BytePairRanks(b"\n".join(lines), pattern)


@pytest.fixture(scope="module")
def ranks() -> BytePairRanks:
    return BytePairRanks.from_file(tokenizer_path(BYTE_PAIR_RANKS_FILE))


@pytest.fixture(scope="module")
def codec(ranks) -> RankCodec:
    return RankCodec(ranks)


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return build_reference_encoding(ranks)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_match_tiktoken(codec, library, texts):
    assert encode_texts(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab ", max_size=40),
    st.tuples(st.integers(0, 40), st.integers(0, 40), st.text("ab ", max_size=4)),
    st.sampled_from([STANDARD_PATTERN, r"(?s).{1,13}"]),
)
def test_encode_and_edit_support_arbitrary_ranks(tokens, text, edit, pattern):
    ranks = make_ranks(tokens, pattern)
    codec = RankCodec(ranks)
    assert encode_texts(codec, [text]) == [
        build_reference_encoding(ranks).encode_ordinary(text)
    ]
    original = text.encode()
    replacement = edit[2].encode()
    start, end = sorted(min(offset, len(original)) for offset in edit[:2])
    table = codec.edit(original, codec.table(original), start, end, replacement)
    assert table == codec.table(original[:start] + replacement + original[end:])


def test_unicode_pretokenization_matches_tiktoken():
    ranks = make_ranks([])
    bigrams = (
        first + bytes([byte]) for first in (b"a", b"1", b"=") for byte in range(256)
    )
    lines = (
        b"\n%s %d" % (base64.b64encode(token), rank)
        for rank, token in enumerate(bigrams, 256)
    )
    ranks = BytePairRanks(ranks.listing + b"".join(lines))
    codec = RankCodec(ranks)
    reference = build_reference_encoding(ranks)
    characters = [
        chr(point) for point in range(0x40000) if not 0xD800 <= point < 0xE000
    ]
    text = "=".join(characters)
    assert encode_texts(codec, [text]) == [reference.encode_ordinary(text)]


def test_multilingual_vocabulary_matches_tiktoken():
    ranks = BytePairRanks.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    texts = [
        random_text(1, 300),
        "Привет, мир! こんにちは世界。 مرحبا بالعالم 안녕하세요",
    ]
    assert encode_texts(RankCodec(ranks), texts) == build_reference_encoding(
        ranks
    ).encode_ordinary_batch(texts)


def test_prefix_table_stores_last_token_of_each_prefix(codec, library):
    word = " internationalisationsbemuehungen"
    expected = [
        library.encode_ordinary(word[: end + 1])[-1] for end in range(len(word))
    ]
    assert codec.table(word.encode()) == expected


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_recompute(codec, prefix, old, suffix, new):
    text = (prefix + old + suffix).encode()
    start = len(prefix.encode())
    table = codec.edit(
        text, codec.table(text), start, start + len(old.encode()), new.encode()
    )
    assert table == codec.table((prefix + new + suffix).encode())


def test_edit_and_append_recompute_only_nearby_entries(spark, ranks, library):
    texts = [random_text(1, 3000), "".join(Random(1).choices("etaoinshr", k=20_000))]
    df = documents(spark, list(enumerate(texts)))
    df = df.withColumn("table", byte_pairs.prefix_table("text", ranks))
    result_df = df.select(
        "text",
        byte_pairs.edit("text", "table", F.lit(9000), F.lit(9005), F.lit("new"), ranks),
        byte_pairs.append("text", "table", F.lit("ing"), ranks),
    )
    for text, edited, appended in result_df.collect():
        assert (edited.text, appended.text) == (
            f"{text[:9000]}new{text[9005:]}",
            f"{text}ing",
        )
        assert (
            edited.ids == library.encode_ordinary(edited.text)
            and edited.n_computed < 400
        )
        assert (
            appended.ids == library.encode_ordinary(appended.text)
            and appended.n_computed < 20
        )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.tuples(SHORT_TEXTS, SHORT_TEXTS, SHORT_TEXTS), max_size=6), SHORT_TEXTS
)
def test_batch_edits_match_full_recompute(codec, changes, suffix):
    text, expected, edits = b"", b"", []
    for unchanged, old, new in changes:
        edits.append(Edit(len(text + unchanged), len(text + unchanged + old), new))
        text = text + unchanged + old
        expected = expected + unchanged + new
    table = codec.edit_all(text + suffix, codec.table(text + suffix), edits)
    assert table == codec.table(expected + suffix)


def test_unordered_batch_edits_recompute_only_nearby_entries(spark, ranks, library):
    long_text = random_text(1, 9000)[:40_000]
    starts = range(0, len(long_text), 1000)
    redacted = "".join(f"[x]{long_text[start + 9 : start + 1000]}" for start in starts)
    cases = [
        (
            long_text,
            [(start, start + 9, "[x]") for start in reversed(starts)],
            redacted,
        ),
        ("héllo wörld", [(4, 8, "2"), None, (1, 6, "1"), (2, 3, None)], "h12rld"),
        ("ab", [(1, 1, "y"), (1, 1, "x"), (None, None, "!")], "ayxb!"),
        ("as it was", None, "as it was"),
        (None, [], ""),
    ]
    edits_type = "array<struct<start: int, end: int, replacement: string>>"
    df = spark.createDataFrame(cases, f"text string, edits {edits_type}, new string")
    df = df.withColumn("table", byte_pairs.prefix_table("text", ranks))
    result_df = df.select("new", byte_pairs.edit_all("text", "table", "edits", ranks))
    for expected_text, edited in result_df.collect():
        assert (edited.text, edited.ids) == (
            expected_text,
            library.encode_ordinary(expected_text),
        )
        assert edited.n_computed < 30 * len(starts)


def test_edit_handles_nulls_and_invalid_offsets(spark, ranks, library):
    cases = {
        (None, None, None, None): "",
        ("héllo", -3, 2, "J"): "Jllo",
        ("héllo", 4, 1, "!"): "héll!o",
        ("héllo", 2, None, None): "hé",
        ("héllo", 99, 100, " you"): "héllo you",
    }
    df = spark.createDataFrame(
        list(cases), "text string, start int, end int, new string"
    )
    result_df = df.select(
        byte_pairs.edit("text", F.lit(None), "start", "end", "new", ranks).alias("it")
    )
    expected = [(text, library.encode_ordinary(text)) for text in cases.values()]
    assert_same_rows(result_df.select("it.text", "it.ids"), expected)


def test_edge_case_rows_round_trip(spark, ranks, library):
    rows = edge_case_rows()
    result_df = documents(spark, rows).withColumn(
        "ids", byte_pairs.encode("text", ranks)
    )
    result_df = result_df.select("doc_id", "ids", byte_pairs.decode("ids", ranks))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_same_rows(
        result_df,
        [
            (doc_id, library.encode_ordinary(text), text.encode())
            for doc_id, text in texts
        ],
    )
    assert documents(spark, []).select(byte_pairs.encode("text", ranks)).collect() == []


def test_handles_invalid_utf8_and_unknown_token_ids(spark, ranks, library):
    malformed = F.lit(b"a\xffb").cast("string")
    ids = spark.range(1).select(byte_pairs.encode(malformed, ranks)).first()[0]
    assert ids == library.encode_ordinary("a\ufffdb")
    rows = [
        (None,),
        ([],),
        ([64, 127],),
        ([64, None],),
        ([-1],),
        ([50256],),
        ([10**6],),
    ]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        byte_pairs.decode("ids", ranks)
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"",
        b"",
        b"a\xc3",
        None,
        None,
        None,
        None,
    ]


def test_rejects_invalid_ranks_and_patterns(ranks):
    with pytest.raises(ValueError, match="every byte"):
        BytePairRanks(b"YQ== 0").by_spelling()
    with pytest.raises(ValueError, match="every character"):
        RankCodec(BytePairRanks(ranks.listing, r"\w+")).table(b"two words")
