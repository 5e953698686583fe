"""Exact BM25 search over an inverted index with posting lists split into blocks of similar documents.

    <folder>/scoring.json          the BM25 parameters the blocks were built for
    <folder>/shards/<attempt>/     Parquet, one row per few thousand documents (`posting_blocks`)
    <folder>/added/<name>.json     commit record naming an append's successful attempt, written last

The index is sharded by document, so common terms cause no skew, and neither texts nor postings are
ever shuffled. Each task searches its shards sequentially and prunes every block whose score upper
bound is below the current top-k threshold. Shards are independent, so documents are read once and
new ones can be appended without rewriting existing shards.

Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
Given `N` documents with `L` terms in total, a document of `n` terms scores the integer
`weight * impact` for each query term, including repeats:

    weight = floor(1000 * ln((2 * N + 2) / (2 * document frequency + 1)))
    impact = 10**9 * count // (1000 * count + saturation_tenths * m)
    m = 100 - length_percent + length_percent * n * N // L
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null
from tracekiln.llm.batches import rebatch_by_size, single_row_batches
from tracekiln.llm.corpus import to_valid_utf8
from tracekiln.llm.posting_blocks import (
    MAX_DOCUMENTS,
    SHARD_SCHEMA,
    CorpusSize,
    BM25Scorer,
    Shard,
    build_shard,
)
from tracekiln.llm.query_blocks import search_top_k, write_index_parts
from tracekiln.llm.ragged import RaggedArray
from tracekiln.operators.joins import broadcast_if_small
from tracekiln.storage.files import Location, join
from tracekiln.storage.workspace import materialize

TEXT_BYTES_PER_SHARD = 6 << 20

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BROADCAST_BYTES, _BYTES_PER_TERM = 32 << 20, 32


def build_lexical_index(
    documents: DataFrame,
    folder: str,
    saturation_tenths: int = 12,
    length_percent: int = 75,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> LexicalIndex:
    """Create an index in `folder`, which must be empty, and add `documents` as `initial`.

    Null texts and texts without terms are excluded from corpus statistics and never match. Long
    texts are not truncated. Each row is a separate document, including duplicate rows and rows with
    null or duplicate ids. Extra columns are ignored, and empty input produces an empty index.

    Args:
        saturation_tenths: BM25's k1 multiplied by 10.
        length_percent: BM25's b multiplied by 100.
    """
    spark = documents.sparkSession
    scoring = BM25Scorer(saturation_tenths, length_percent)
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    Location(spark, join(folder, "scoring.json")).create(
        json.dumps(asdict(scoring)).encode()
    )
    index = LexicalIndex(spark, folder)
    index.add(documents, "initial", text_bytes_per_shard)
    return index


class LexicalIndex:
    """An index created by `build_lexical_index`. Use `add` to complete an interrupted build."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        if not (scoring_file := self._location("scoring.json")).exists():
            raise FileNotFoundError(f"{folder} holds no lexical index")
        self.scoring = BM25Scorer(**json.loads(scoring_file.read()))

    def add(
        self,
        documents: DataFrame,
        name: str,
        text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    ) -> None:
        """Append documents to the index. Search results match those of a full rebuild.

        Appends are atomic and idempotent: an already committed `name` is skipped, so jobs are safe
        to retry. Edge cases are handled as in `build_lexical_index`.
        """
        commit_file = self._location("added", f"{quote(name, safe='')}.json")
        if commit_file.exists():
            return
        # Apply a minimum size per text to cap the number of documents in a shard.
        size = F.greatest(
            F.length("text"), F.lit(-(-text_bytes_per_shard // MAX_DOCUMENTS))
        )
        texts = documents.select(
            F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
        )
        build_fn = partial(_build_shards, self.scoring, text_bytes_per_shard)
        attempt_id = uuid.uuid4().hex
        shards = texts.withColumn("bytes", size).mapInArrow(build_fn, SHARD_SCHEMA)
        write_index_parts(shards, join(self._folder, "shards", attempt_id))
        staging_file = self._location("shards", attempt_id, "_record.json")
        staging_file.create(json.dumps({"attempt": attempt_id}).encode())
        staging_file.move_to(commit_file)

    def shards(self) -> DataFrame:
        """Read all committed shards as a DataFrame with `SHARD_SCHEMA`."""
        commits = (
            self._location("added", name) for name in self._location("added").names()
        )
        if not (
            attempt_ids := [json.loads(commit.read())["attempt"] for commit in commits]
        ):
            raise FileNotFoundError(
                f"the lexical index in {self._folder} was never finished"
            )
        paths = (join(self._folder, "shards", attempt_id) for attempt_id in attempt_ids)
        return self._spark.read.schema(SHARD_SCHEMA).parquet(*paths)

    def search(
        self,
        queries: DataFrame,
        top: int,
        key: str = "query_id",
        scoring: BM25Scorer | None = None,
    ) -> DataFrame:
        """Return the `top` documents for each query as `key`, `rank`, `doc_id` and `score`.

        `queries` needs the `key` and `text` columns; others are ignored. Only positive scores are
        returned, with ties broken by ascending `doc_id`, nulls last. Queries with null text or no
        indexed terms return no hits, and long queries are not truncated. Each row is searched
        independently, even if its key is null or duplicated.

        Overriding the index's `scoring` keeps results exact but makes block pruning less effective.
        """
        if top < 1:
            raise ValueError("ask for at least one document per query")
        lowercased = F.translate(
            to_valid_utf8("text").cast("string"), ascii_uppercase, ascii_lowercase
        )
        tokenized_queries = materialize(
            queries.select(
                F.monotonically_increasing_id().alias("query"),
                F.col(key).alias("key"),
                F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0).alias(
                    "terms"
                ),
            )
        )
        shards = self.shards()
        totals = shards.agg(
            zero_if_null(F.sum("n_documents")), zero_if_null(F.sum("n_terms"))
        )
        corpus = CorpusSize(*totals.first())
        weighted_queries = materialize(
            _with_term_weights(tokenized_queries, shards, corpus)
        )
        search_fn = partial(_search_shards, scoring or self.scoring, corpus, top)
        hits = search_top_k(shards, weighted_queries, F.col("bytes"), search_fn, top)
        return hits.join(tokenized_queries, "query").select(
            F.col("key").alias(key), "rank", F.col("id").alias("doc_id"), "score"
        )

    def _location(self, *names: str) -> Location:
        return Location(self._spark, join(self._folder, *names))


def _build_shards(
    scoring: BM25Scorer, text_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for documents in rebatch_by_size(batches, "bytes", text_bytes):
        yield from build_shard(documents, scoring)


def _with_term_weights(
    queries: DataFrame, shards: DataFrame, corpus: CorpusSize
) -> DataFrame:
    """Return each query's distinct `terms` and their weights, keeping only positive weights."""
    query_terms = queries.select("query", F.explode("terms").alias("term"))
    query_terms = query_terms.groupBy("query", "term").count()
    estimated_bytes = F.sum(F.octet_length("term") + _BYTES_PER_TERM)
    query_vocab = query_terms.select("term").distinct()
    (vocab_bytes,) = query_vocab.agg(zero_if_null(estimated_bytes)).first()
    query_vocab = broadcast_if_small(query_vocab, vocab_bytes, _BROADCAST_BYTES)
    doc_freqs = shards.select(F.inline(F.arrays_zip("terms", "list_lengths")))
    idf_ratio = F.lit(2.0 * corpus.documents + 2) / (2 * F.sum("n") + 1)
    by_term = (
        doc_freqs.toDF("term", "n")
        .join(query_vocab, "term", "left_semi")
        .groupBy("term")
    )
    weighted = query_terms.join(
        by_term.agg(F.floor(1000 * F.log(idf_ratio)).alias("weight")), "term"
    )
    term = F.struct("term", (F.col("count") * F.col("weight")).alias("weight"))
    by_query = weighted.where(F.col("weight") > 0).groupBy("query")
    return by_query.agg(
        F.collect_list(term).alias("terms"), estimated_bytes.alias("bytes")
    )


def _search_shards(
    scoring: BM25Scorer,
    corpus: CorpusSize,
    top: int,
    meetings: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the hits from each shard that enter their query's running top-k for this task."""
    top_scores = defaultdict(partial(np.zeros, top, np.int64))
    for batch in single_row_batches(meetings):
        shard, queries = Shard(batch, scoring, corpus), batch["queries"].flatten()
        query_terms, query_ids = (
            queries.field("terms"),
            queries.field("query").to_numpy(),
        )
        term_ids = (
            pc.index_in(query_terms.flatten().field("term"), shard.terms)
            .fill_null(-1)
            .to_numpy()
        )
        all_terms = RaggedArray.from_lengths(
            term_ids, query_terms.value_lengths().to_numpy()
        )
        all_weights = RaggedArray(
            query_terms.flatten().field("weight").to_numpy(), all_terms.offsets
        )
        hits = [
            shard.search(terms[terms >= 0], weights[terms >= 0], top_scores[query_id])
            for query_id, terms, weights in zip(
                query_ids.tolist(), all_terms, all_weights, strict=True
            )
        ]
        rows, scores = map(np.concatenate, zip(*hits, strict=True))
        hit_query_ids = np.repeat(query_ids, [len(hit_rows) for hit_rows, _ in hits])
        yield pa.record_batch(
            {"query": hit_query_ids, "id": shard.doc_ids.take(rows), "score": scores}
        )
