"""Store a corpus as compressed token ids, with random access by document.

    <folder>/dictionary      a zstandard dictionary, trained on sampled chunks of token ids
    <folder>/shards/*.zst    one frame per document, in ascending order of `doc_id`
    <folder>/index/          Parquet: doc_id, start, n_tokens, shard, offset, length
    <folder>/manifest.json   the id width and the dictionary and tokenizer hashes

Short documents compress poorly in isolation, so the dictionary provides shared context. The
manifest is written last and acts as the commit marker.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.columns import zero_if_null
from tracekiln.llm.batches import chunked_text_udf
from tracekiln.llm.corpus import to_valid_utf8
from tracekiln.llm.token_frames import IdSerializer, ShardStore, train_dictionary
from tracekiln.llm.token_ids import Vocabulary
from tracekiln.operators.ordered import OrderedGroups, sum_before
from tracekiln.storage.files import Location, join
from tracekiln.storage.workspace import materialize, temporary_workspace

LOG = logging.getLogger(__name__)

_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, length long"
)
_CHUNK_BYTES = 4096


def write_token_store(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    folder: str,
    text_bytes_per_shard: int = 64 << 20,
    sample_stretches: int = 4096,
    dictionary_bytes: int = 112 << 10,
    level: int = 3,
) -> TokenStore:
    """Tokenize each text, append `end_id`, and write the ids to `folder`, which must be empty.

    Texts are range-partitioned by `doc_id` in one shuffle. Each partition is streamed to one shard.

    Null or empty texts are stored as just `end_id`, and long texts are not truncated. No rows are
    dropped: null ids sort first, and duplicate ids are ordered by text hash. Other columns are
    ignored. Empty input produces an empty store.

    Args:
        sample_stretches: maximum number of chunks (up to 4 KiB each) used to train the dictionary,
            hash-sampled across all text positions and lengths. Affects only the size of the store.
            Training is skipped with a warning if the corpus has fewer than about 1,300 tokens.
    """
    spark = documents.sparkSession
    if Location(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    id_bytes = 2 if max(vocabulary.greatest_id, end_id) < 1 << 16 else 4
    serialize = IdSerializer(vocabulary, end_id, id_bytes)
    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    total_bytes, num_chunks = texts.agg(
        *(zero_if_null(F.sum(n)) for n in (F.length("text"), _count_chunks()))
    ).first()
    dictionary = train_dictionary(
        _sample_chunks(texts, num_chunks, serialize, sample_stretches), dictionary_bytes
    )
    if dictionary_bytes and not dictionary:
        LOG.warning(
            "too few ids to train a dictionary on; %s is written without one", folder
        )
    Location(spark, join(folder, "dictionary")).create(dictionary)

    shards = ShardStore(
        Location(spark, join(folder, "shards")).arrow_uri(), dictionary, id_bytes
    )
    min_shards = total_bytes // text_bytes_per_shard + 1
    sorted_texts = (
        texts.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(
            max(min_shards, spark.sparkContext.defaultParallelism), "doc_id", "tie"
        )
        .sortWithinPartitions("doc_id", "tie")
    )
    with temporary_workspace(spark):
        write_shard = partial(shards.write, serialize=serialize, level=level)
        entries = materialize(sorted_texts.mapInArrow(write_shard, _INDEX_SCHEMA))
        _with_global_offsets(entries).orderBy("start").write.parquet(
            join(folder, "index")
        )

    manifest = {
        "id_bytes": id_bytes,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": vocabulary.sha256,
    }
    Location(spark, join(folder, "manifest.json")).create(
        json.dumps(manifest, indent=2).encode()
    )
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a store committed by `write_token_store`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        manifest = Location(spark, join(folder, "manifest.json"))
        if not manifest.exists():
            raise FileNotFoundError(f"{folder} holds no finished token store")
        self.manifest = json.loads(manifest.read())
        dictionary = Location(spark, join(folder, "dictionary")).read()
        if hashlib.sha256(dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {folder} is not the one that its manifest names"
            )
        shards_uri = Location(spark, join(folder, "shards")).arrow_uri()
        self._shards = ShardStore(shards_uri, dictionary, self.manifest["id_bytes"])
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(join(folder, "index"))

    def ids(self) -> Column:
        """Return a column of token ids for `index` rows, reading only the selected rows' frames."""
        shards = self._shards

        def read_frames(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for entries in batches:
                yield from shards.read(entries)

        return F.arrow_udf(read_frames, "array<int>")(
            F.struct("shard", "offset", "length")
        )

    def read(self, *doc_ids: int) -> DataFrame:
        """Return `doc_id`, `start` (global token offset) and `ids` for `doc_ids` (default: all)."""
        entries = (
            self.index.where(F.col("doc_id").isin(*doc_ids)) if doc_ids else self.index
        )
        return entries.select("doc_id", "start", self.ids().alias("ids"))


def _count_chunks() -> Column:
    return F.ceil(F.length("text") / _CHUNK_BYTES).cast("int")


def _sample_chunks(
    texts: DataFrame, num_chunks: int, serialize: IdSerializer, limit: int
) -> list[bytes]:
    """Sample up to `limit` of the `num_chunks` text chunks and return their serialized ids."""
    sort_key = F.xxhash64("seed", "number")
    modulus = F.lit(max(num_chunks // (2 * limit), 1))
    indices = F.sequence(F.lit(0), _count_chunks() - 1)
    sampled_indices = F.filter(
        indices, lambda i: F.pmod(F.xxhash64("seed", i), modulus) == 0
    )
    chunk = F.substring("text", F.col("number") * _CHUNK_BYTES + 1, _CHUNK_BYTES)
    sample = (
        texts.where(F.length("text") > 0)
        .withColumn("seed", F.xxhash64("doc_id", "text"))
        .withColumn("number", F.explode(sampled_indices))
        .withColumn("text", to_valid_utf8(chunk))
    )
    encoded = chunked_text_udf(lambda batch: serialize(batch).to_binary(), "binary")(
        F.col("text")
    )
    return [
        bytes(ids)
        for (ids,) in sample.orderBy(sort_key).limit(limit).select(encoded).collect()
    ]


def _with_global_offsets(entries: DataFrame) -> DataFrame:
    """Convert `start` from a shard-relative token offset to a global one."""
    totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    offsets = (
        OrderedGroups.of(totals, [], "shard").running(base=sum_before("total")).rows()
    )
    rebased = entries.join(offsets, "shard").withColumn(
        "start", F.col("base") + F.col("start")
    )
    return rebased.select(*entries.columns)
