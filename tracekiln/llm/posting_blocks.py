"""A shard of a lexical index, with posting lists partitioned into blocks of similar documents.

The layout follows Bruch, Nardini, Rulli and Venturini, "Efficient inverted indexes for
approximate retrieval over learned sparse representations" (SIGIR 2024), without its approximations.
Each document is a vector of per-term impacts. The documents in a posting list are clustered around
centroids sampled from that list. Each resulting block has a summary: the maximum impact of each
term, quantized upward to one byte. The summary's score is an upper bound for the block's documents.

Term IDs are assigned by descending posting list length, and a search visits the query's lists
shortest first. An unvisited document therefore contains none of the rarer query terms, so a summary
only needs the term IDs up to its own, which keeps it small and its bound tight. A list that fits in
one block is scanned in full, because its summary would be larger than the list.

Impacts depend on the corpus's average document length, which is unknown when a shard is built and
changes as the index grows. A shard therefore stores raw term frequencies and document lengths, and
computes its summaries from its local average. At search time, each of the 256 quantization levels
is converted to a guaranteed upper bound under the corpus-wide scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tracekiln.llm.batches import to_single_row_list
from tracekiln.llm.ragged import RaggedArray, concat_ranges, lengths_to_offsets
from tracekiln.llm.words import split_words

BLOCK_DOCUMENTS = 32
# A shard uses 16-bit document indices and builds a full pairwise similarity matrix.
MAX_DOCUMENTS = 4096
# Only this many of a shard's longest posting lists are blocked; the rest are scanned in full.
MAX_BLOCKED_LISTS = 4096

_MAX_IMPACT = 1_000_000
_IMPACT_STEP = -(-_MAX_IMPACT // 255)
_SKETCH_WIDTH = 256
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_PACKED_DTYPES = {
    "lengths": np.int64,
    "summary_norms": np.int64,
    "holders": np.uint16,
    "counts": np.int32,
    "list_blocks": np.int32,
    "block_sizes": np.int32,
    "summaries": np.uint8,
}
_PLAIN_SCHEMA = (
    "n_documents long, n_terms long, doc_ids array<long>, terms array<string>"
)
SHARD_SCHEMA = ", ".join(
    [
        _PLAIN_SCHEMA,
        "list_lengths array<int>",
        *(f"{name} binary" for name in _PACKED_DTYPES),
    ]
)


class CorpusSize(NamedTuple):
    """The number of `documents` with at least one term, and their total `terms`, counting repeats."""

    documents: int
    terms: int


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 in integer arithmetic, so that scores do not depend on summation order.

    Attributes:
        saturation_tenths: BM25's k1 multiplied by 10.
        length_percent: BM25's b multiplied by 100.
    """

    saturation_tenths: int = 12
    length_percent: int = 75

    def __post_init__(self) -> None:
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ValueError(
                "the saturation cannot be negative, and the length counts 0 to 100 percent"
            )

    def norms(self, doc_lengths: np.ndarray, corpus: CorpusSize) -> np.ndarray:
        """Return each document's length norm: 1000 times the term frequency at half saturation."""
        b_percent = self.length_percent
        scale = self.length_percent * corpus.documents
        percents = [
            100 - b_percent + scale * length // corpus.terms
            for length in doc_lengths.tolist()
        ]
        return self.saturation_tenths * np.array(percents, np.int64)


def build_shard(
    documents: pa.RecordBatch, scoring: BM25Scorer
) -> Iterator[pa.RecordBatch]:
    """Yield one `SHARD_SCHEMA` row for a batch of documents, or nothing if they have no terms."""
    documents = documents.sort_by("doc_id")
    texts = RaggedArray.from_binary(documents["text"])
    lowercased = RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )
    tokens, doc_offsets = split_words(lowercased, _IS_TERM_BYTE[texts.values])
    if not len(tokens):
        return
    has_terms = np.diff(doc_offsets) > 0
    doc_lengths = np.diff(doc_offsets)[has_terms]
    terms = tokens.to_binary().dictionary_encode()
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) << 16 | doc_indices
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    positions = RaggedArray.from_lengths(
        np.arange(len(term_doc_keys)), np.bincount(term_doc_keys >> 16)
    )
    longest_first = np.argsort(-positions.lengths, kind="stable")
    positions = positions.take(longest_first)

    postings = RaggedArray(
        term_doc_keys[positions.values].astype(np.uint16), positions.offsets
    )
    shard_size = CorpusSize(len(doc_lengths), int(doc_lengths.sum()))
    term_freqs = term_freqs[positions.values]
    norms = np.maximum(scoring.norms(doc_lengths, shard_size), 1)
    n_blocked = min(
        np.count_nonzero(postings.lengths > BLOCK_DOCUMENTS), MAX_BLOCKED_LISTS
    )
    impact_bounds = _impacts(term_freqs, norms[postings.values]) + 1
    vectors = _vectors(postings, impact_bounds, n_blocked, len(norms))
    packed = _split_into_blocks(
        postings, RaggedArray(term_freqs, postings.offsets), vectors
    )
    packed |= {"lengths": doc_lengths, "summary_norms": norms}
    packed |= {"holders": postings.values, "counts": term_freqs}
    list_columns = {
        "doc_ids": documents["doc_id"].filter(has_terms),
        "terms": terms.dictionary.take(longest_first).cast(pa.string()),
        "list_lengths": pa.array(postings.lengths, pa.int32()),
    }
    yield pa.record_batch(
        {"n_documents": [shard_size.documents], "n_terms": [shard_size.terms]}
        | {name: to_single_row_list(values) for name, values in list_columns.items()}
        | {
            name: [np.asarray(packed[name], dtype).tobytes()]
            for name, dtype in _PACKED_DTYPES.items()
        }
    )


class Shard:
    """A deserialized `SHARD_SCHEMA` row, searchable using corpus-wide statistics.

    Attributes:
        scored: the number of documents scored across all searches of this shard.
    """

    def __init__(
        self, row: pa.RecordBatch, scoring: BM25Scorer, corpus: CorpusSize
    ) -> None:
        packed = {
            name: RaggedArray.from_binary(row[name], dtype).values
            for name, dtype in _PACKED_DTYPES.items()
        }
        self.doc_ids = row["doc_ids"].flatten()
        self.terms = row["terms"].flatten()
        self._lists = RaggedArray.from_lengths(
            packed["holders"], row["list_lengths"].flatten().to_numpy()
        )
        norms = scoring.norms(packed["lengths"], corpus)
        self._impacts = _impacts(packed["counts"], norms[packed["holders"]])
        self._level_bounds = compute_level_bounds(packed["summary_norms"], norms)
        self._block_sizes = RaggedArray.from_lengths(
            packed["block_sizes"], packed["list_blocks"]
        )
        widths = np.arange(len(self._block_sizes)) + 1
        self._summaries = RaggedArray.from_lengths(
            packed["summaries"], packed["list_blocks"] * widths
        )
        self.scored = 0

    def search(
        self, term_ids: np.ndarray, weights: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of documents that enter or tie with the current top k.

        Args:
            term_ids: the distinct shard-local IDs of the query terms.
            top_scores: the top-k scores found so far, in ascending order. Updated in place.
        """
        order = np.argsort(term_ids)
        term_ids, weights = term_ids[order], weights[order]
        n_blocked = np.searchsorted(term_ids, len(self._block_sizes))
        scores, visited = self._read_outright(term_ids[n_blocked:], weights[n_blocked:])
        term_ids, weights = term_ids[:n_blocked], weights[:n_blocked]

        def score_documents(rows: np.ndarray) -> None:
            scores[rows] += self._vectors[rows[:, None], term_ids] @ weights
            top_scores[:] = np.sort(np.append(top_scores, scores[rows]))[len(rows) :]
            self.scored += len(rows)

        score_documents(np.flatnonzero(visited))
        max_scores = lengths_to_offsets(weights * _MAX_IMPACT)
        for remaining in range(n_blocked, 0, -1):
            if max_scores[remaining] < top_scores[0]:
                break
            term_id = term_ids[remaining - 1]
            summaries = self._summaries[term_id].reshape(-1, term_id + 1)
            bounds = (
                self._level_bounds[summaries[:, term_ids[:remaining]]]
                @ weights[:remaining]
            )
            docs = self._lists[term_id]
            score_documents(
                docs[
                    np.repeat(bounds >= top_scores[0], self._block_sizes[term_id])
                    & ~visited[docs]
                ]
            )
            visited[docs] = True

        rows = np.flatnonzero(scores >= max(top_scores[0], 1))
        rows = rows[np.argsort(-scores[rows], kind="stable")[: len(top_scores)]]
        return rows, scores[rows]

    @cached_property
    def _vectors(self) -> np.ndarray:
        return _vectors(
            self._lists, self._impacts, len(self._block_sizes), len(self.doc_ids)
        )

    def _read_outright(
        self, term_ids: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan the terms' full posting lists and return partial document scores and a match mask."""
        scores = np.zeros(len(self.doc_ids), np.int64)
        visited = np.zeros(len(self.doc_ids), bool)
        lengths = self._lists.ends[term_ids] - self._lists.starts[term_ids]
        positions = concat_ranges(self._lists.starts[term_ids], lengths)
        docs = self._lists.values[positions]
        np.add.at(scores, docs, self._impacts[positions] * np.repeat(weights, lengths))
        visited[docs] = True
        return scores, visited


def compute_level_bounds(summary_norms: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return an upper bound on the impact under `norms` for each summary quantization level.

    An impact's odds are proportional to term frequency over norm, so they grow by at most the largest factor by which any norm has shrunk.
    """
    min_norm_ratio = (norms / summary_norms).min()
    level_maxima = np.minimum(np.arange(1, 256) * _IMPACT_STEP, _MAX_IMPACT)
    bounds = np.ceil(
        _MAX_IMPACT
        * level_maxima
        / (level_maxima + min_norm_ratio * (_MAX_IMPACT - level_maxima))
    )
    return np.append(0, bounds).astype(np.int64)


def _impacts(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    scaled = 1000 * term_freqs.astype(np.int64)
    return _MAX_IMPACT * scaled // (scaled + norms)


def _vectors(
    postings: RaggedArray, impacts: np.ndarray, n_terms: int, n_documents: int
) -> np.ndarray:
    """Build a dense document-term matrix of impacts for the first `n_terms` terms."""
    vectors = np.zeros((n_documents, n_terms), np.int32)
    end = postings.offsets[n_terms]
    vectors[
        postings.values[:end], np.repeat(np.arange(n_terms), postings.lengths[:n_terms])
    ] = impacts[:end]
    return vectors


def _split_into_blocks(
    postings: RaggedArray, term_freqs: RaggedArray, vectors: np.ndarray
) -> dict[str, np.ndarray]:
    """Sort the postings of the terms in `vectors` by block, in place, and return block metadata."""
    levels = ((vectors + (_IMPACT_STEP - 1)) // _IMPACT_STEP).astype(np.uint8)
    similarity = _cosine_similarities(levels)
    blocks_per_list = []
    block_sizes = []
    summaries = [np.empty(0, np.uint8)]
    for term_id in range(levels.shape[1]):
        docs = postings[term_id]
        nearest_centroid = similarity[docs[::BLOCK_DOCUMENTS]][:, docs].argmax(axis=0)
        order = np.argsort(nearest_centroid, kind="stable")
        docs[:], term_freqs[term_id][:] = docs[order], term_freqs[term_id][order]
        sizes = [size for size in np.bincount(nearest_centroid).tolist() if size]
        blocks_per_list.append(len(sizes))
        block_sizes += sizes
        blocks = RaggedArray.from_lengths(levels[docs, : term_id + 1], sizes)
        summaries += [block.max(axis=0) for block in blocks]
    return {
        "list_blocks": np.array(blocks_per_list),
        "block_sizes": np.array(block_sizes),
        "summaries": np.concatenate(summaries),
    }


def _cosine_similarities(levels: np.ndarray) -> np.ndarray:
    """Return pairwise cosine similarities of mean-centered, feature-hashed document vectors."""
    sketches = np.zeros((len(levels), _SKETCH_WIDTH), np.float32)
    for start in range(0, levels.shape[1], _SKETCH_WIDTH):
        chunk = levels[:, start : start + _SKETCH_WIDTH]
        sketches[:, : chunk.shape[1]] += chunk
    sketches -= sketches.mean(axis=0)
    sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1)
    return sketches @ sketches.T
