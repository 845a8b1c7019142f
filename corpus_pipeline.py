"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input columns, whatever
their names. Every stage processes texts without truncation, treats a null language or source as a regular group,
and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cardsieve.llm.jobs import BYTE_TOKENIZER, PACKING_END_ID, read_table
from cardsieve.llm.line_dedup import strip_boilerplate
from cardsieve.llm.near_duplicates import drop_near_duplicates
from cardsieve.llm.packing import split_into_pieces, pack
from cardsieve.llm.quality_classifier import filter_by_quality, train_quality_classifier
from cardsieve.llm.quality_rules import filter_by_quality_rules
from cardsieve.llm.tokenizing import resolve_tokenizer_path
from cardsieve.session import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely low-quality or toxic documents, using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as empty. A probability of exactly 0.5 passes, and duplicate rows get the same result.
    """
    classifier = train_quality_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, classifier)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source.

    Null and empty texts are dropped. A value exactly at a threshold passes, and duplicate rows get the same result.
    """
    return filter_by_quality_rules(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and recompute ``n_chars``.

    Documents containing only boilerplate are dropped. Null and empty texts are unchanged, and a line exactly at the
    threshold is kept. Duplicate rows are all retained but count as one page.
    """
    return strip_boilerplate(docs).withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by 80% similarity of five-word shingles.

    A single row with the lowest ID (nulls last) is kept, even among duplicate rows. Null and blank texts are all kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token IDs and its position in a training sequence.

    Null or empty text yields only the end token. Duplicate rows are all packed, and length ties are broken by ID.
    """
    return pack(
        split_into_pieces(docs, resolve_tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
