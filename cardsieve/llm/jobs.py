"""Jobs that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from cardsieve.llm import bpe, packing, token_store
from cardsieve.llm.embedding_duplicates import group_similar_vectors
from cardsieve.llm.licenses import scan_licenses
from cardsieve.llm.line_dedup import dedup_lines
from cardsieve.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from cardsieve.llm.quality_classifier import score_documents, train_quality_classifier
from cardsieve.llm.quality_rules import evaluate_quality_rules
from cardsieve.llm.tokenizing import resolve_tokenizer_path
from cardsieve.session import create_scratch_dir
from cardsieve.sources import files

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
STORE_END_ID = 2
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(min_percent=85)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probabilities of being well formed and of being toxic, based on its text and site.

    The document's source is used as a proxy for its host, and its language as a proxy for the site section.
    """
    documents_df = read_table(spark, data_dir, "documents")
    return score_documents(
        documents_df,
        train_quality_classifier(documents_df, read_table(spark, data_dir, "labels")),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets the quality thresholds for its language and source."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the boilerplate lines repeated across many pages of its source."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors of the same label by cosine similarity, and flag the representative to keep in each group."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    decoded_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return decoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and position in the packed training sequences."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces_df = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_path, PACKING_END_ID
    )
    return packing.pack(pieces_df.drop("ids"))


def stored_token_checksums(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then read back each document's offset, token count and checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    store_path = store_dir or create_scratch_dir(spark, "tokens")
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"),
        store_path,
        tokenizer_path,
        STORE_END_ID,
    )
    stored_df = token_store.as_token_bytes(
        token_store.read_token_store(spark, store_path)
    )
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
