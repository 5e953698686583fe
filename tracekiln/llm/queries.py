"""Queries that apply each text operator to a full table in a data directory and summarize each row.

Long outputs are replaced by digests, so that runs or implementations are easy to compare.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.llm import byte_pairs, sentence_pieces
from tracekiln.llm.batches import make_struct_array
from tracekiln.llm.corpus import (
    read_benchmark,
    read_documents,
    read_pages,
    tokenizer_path,
)
from tracekiln.llm.fingerprints import banded_copies, near_copies
from tracekiln.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tracekiln.llm.html_content import extract_main_text
from tracekiln.llm.jaccard import SimilarityConfig, find_similarity_components
from tracekiln.llm.lexical_search import build_lexical_index
from tracekiln.llm.license_templates import BASE_PHRASES, build_standard_templates
from tracekiln.llm.licenses import scan_licenses
from tracekiln.llm.mixing import MixPlan, plan_mix, assign_cyclic_weights
from tracekiln.llm.quality import evaluate_quality
from tracekiln.llm.ragged import RaggedArray
from tracekiln.llm.rank_codec import BytePairRanks
from tracekiln.llm.substring_dedup import find_repeated_spans
from tracekiln.llm.token_ids import Vocabulary
from tracekiln.llm.token_store import write_token_store
from tracekiln.llm.url_filters import ALLOW, BLOCK, evaluate_url_rules
from tracekiln.sources.tables import literal_table
from tracekiln.storage.workspace import create_scratch_dir

BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
BYTE_PAIR_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, with base phrase matches summarized separately."""
    scanned = scan_licenses(
        read_documents(spark, data_dir), build_standard_templates(spark)
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(*BASE_PHRASES)
    )

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels_col)), ",")

    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    texts = read_pages(spark, data_dir).select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes; return removal counts and a digest of each result."""
    return find_repeated_spans(read_documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through a token store and return their offsets and token ID checksums."""
    vocabulary = Vocabulary.from_file(tokenizer_path(BYTE_PAIR_VOCABULARY))
    store_dir = create_scratch_dir(spark, "tokens")
    store = write_token_store(
        read_documents(spark, data_dir), vocabulary, END_ID, store_dir
    )

    @F.arrow_udf("n_tokens long, ids_crc32 long")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(_as_uint32, batches):
            yield make_struct_array(
                n_tokens=ids.lengths, ids_crc32=[zlib.crc32(row) for row in ids]
            )

    digests_df = store.index.select(
        "doc_id", "start", compute_digests(store.ids()).alias("digests")
    )
    return digests_df.select("doc_id", "start", "digests.*")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece and return digests of the IDs and text."""
    model = sentence_pieces.SentencePieceModel.from_file(
        tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )

    @F.arrow_udf(
        "n_tokens long, ids_sha256 string, decoded_sha256 string, span_bytes long"
    )
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in batches:
            ids, offsets = _as_uint32(encoded.field("ids")), _as_uint32(
                encoded.field("offsets")
            )
            decoded = RaggedArray.from_binary(encoded.field("decoded"))
            yield make_struct_array(
                n_tokens=ids.lengths,
                ids_sha256=_sha256(ids),
                decoded_sha256=_sha256(decoded),
                span_bytes=[int(row[-1] - row[0]) for row in offsets],
            )

    digests_col = compute_digests(sentence_pieces.round_trip("text", model)).alias(
        "digests"
    )
    return (
        read_documents(spark, data_dir)
        .select("doc_id", digests_col)
        .select("doc_id", "digests.*")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 0.85 Jaccard similarity over four-word shingles."""
    config = SimilarityConfig(words=4, threshold=0.85)
    components = find_similarity_components(read_documents(spark, data_dir), config)
    return components.select(
        "doc_id", "n_shingles", "component_id", "representative_id"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_quality(read_documents(spark, data_dir)).drop("repeat_spans")


def edit_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with an edit distance of at most 5%."""
    return near_copies(read_documents(spark, data_dir))


def fingerprint_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster like `edit_near_copies`, using only verified pairs that share a fingerprint band."""
    return banded_copies(read_documents(spark, data_dir))


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 150% of all words, with source weights cycling 3, 1, 2 and at most two epochs."""
    weights = assign_cyclic_weights(documents, [3, 1, 2])
    return plan_mix(documents, weights, total_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix takes from each document."""
    allocations = plan_standard_mix(read_documents(spark, data_dir)).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL."""
    rules = literal_table(spark, ["host", "path", "verdict"], URL_RULES)
    return evaluate_url_rules(read_pages(spark, data_dir), rules).drop("url")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    documents = read_documents(spark, data_dir)
    index_dir = create_scratch_dir(spark, "index")
    index = build_lexical_index(
        documents, index_dir, saturation_tenths=12, length_percent=25
    )
    return index.search(read_benchmark(spark, data_dir), top=20, key="item_id")


def standard_triplets(embeddings: DataFrame) -> DataFrame:
    """For every 50th ID, mine five positives, each with three negatives at 50-95% of its score."""
    config = MiningConfig(
        positives=5, negatives=3, low_percent=50, high_percent=95, scale=256
    )
    return mine_hard_negatives(
        embeddings, embeddings.where(F.col("vec_id") % 50 == 0), config
    )


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through rank-based BPE and return digests of the IDs and bytes."""
    ranks = BytePairRanks.from_file(tokenizer_path(BYTE_PAIR_RANKS_FILE))

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, decoded in map(pa.StructArray.flatten, batches):
            id_strings = pc.binary_join(ids.cast(pa.list_(pa.string())), " ")
            yield make_struct_array(
                n_tokens=ids.value_lengths().cast(pa.int64()),
                ids_sha256=_sha256(RaggedArray.from_binary(id_strings)),
                decoded_sha256=_sha256(RaggedArray.from_binary(decoded)),
            )

    digests_col = compute_digests(byte_pairs.round_trip("text", ranks)).alias("digests")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", digests_col)
        .select("doc_id", "digests.*")
    )


def _sha256(rows: RaggedArray) -> list[str]:
    return [hashlib.sha256(row).hexdigest() for row in rows]


def _as_uint32(lists: pa.ListArray) -> RaggedArray:
    values = lists.flatten().to_numpy().astype("<u4")
    return RaggedArray.from_lengths(values, lists.value_lengths().to_numpy())
