"""ORC storage for token ids, sorted by document id.

A store is a directory with two ORC tables. ``documents`` has one file per shard, each covering a sorted range of
document ids. ORC run-length encodes the token ids, lets tasks read stripes independently, and keeps a row index
and a Bloom filter on ``doc_id`` so that lookups can skip files, stripes and row groups. ``shards`` holds each
shard's start offset in the corpus-wide token stream; it is written last, so an incomplete store cannot be read.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from cardsieve.llm.batches import (
    to_little_endian_bytes,
    map_batches,
    slice_batches,
    select_id_and_text,
)
from cardsieve.llm.frames import join_by_size
from cardsieve.llm.tokenizing import TextEncoder
from cardsieve.operators.ordered import Ordering, RunningAggregate
from cardsieve.sources import files

STRIPE_BYTES = 32 << 20
# Use the smallest row group that ORC allows, since each row is a whole document.
ROW_INDEX_STRIDE = 1000
# How often the writer checks the stripe size; the default assumes small rows.
ROWS_PER_SIZE_CHECK = 128
SHARDS_PER_SLICE = 4096

DOCUMENTS_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
SHARDS_SCHEMA = "shard int, min_doc_id bigint, max_doc_id bigint, documents bigint, tokens bigint, shard_start bigint"


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write a new store at ``path``. Never overwrites.

    Texts are shuffled once, before tokenization, because they are smaller than their token ids. A null or empty
    text is stored as just ``end_id``. Rows with a null ``doc_id`` sort first, and rows with duplicate ids are all
    kept, ordered by text hash. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    encoder = TextEncoder(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_batches(batches, "text"):
            ids = encoder(batch["text"])
            lengths = ids.value_lengths().to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "start_in_shard": tokens_written + np.cumsum(lengths) - lengths,
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )
            tokens_written += lengths.sum()

    sort_keys = [col("doc_id"), xxhash64("text")]
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_SIZE_CHECK,
        "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
    }
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_df, encode_shard, DOCUMENTS_SCHEMA).write.options(
        **orc_options
    ).orc(files.join(path, "documents"))
    _compute_shard_stats(_read_stored_documents(spark, path)).write.orc(
        files.join(path, "shards")
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (the corpus-wide token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC files and their indexes.
    """
    shards = (
        spark.read.schema(SHARDS_SCHEMA)
        .orc(files.join(path, "shards"))
        .select("shard", "shard_start")
    )
    joined = join_by_size(_read_stored_documents(spark, path), shards, ["shard"])
    return joined.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def as_token_bytes(documents: DataFrame) -> DataFrame:
    """Pack the ``ids`` from ``read_token_store`` as little-endian uint32, the format that trainers memory-map."""

    def pack_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield batch.drop_columns("ids").append_column(
                "ids", to_little_endian_bytes(batch["ids"])
            )

    df = documents.select("doc_id", "start", "n_tokens", "ids")
    return map_batches(
        df, pack_ids, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_stored_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).orc(files.join(path, "documents"))


def _compute_shard_stats(documents: DataFrame) -> DataFrame:
    shards = documents.groupBy("shard").agg(
        F.min("doc_id").alias("min_doc_id"),
        F.max("doc_id").alias("max_doc_id"),
        count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    ordering = Ordering([], ["shard"], [expr(f"shard DIV {SHARDS_PER_SLICE}")])
    return ordering.accumulate(
        shards, shard_start=RunningAggregate("sum", col("tokens"))
    )
