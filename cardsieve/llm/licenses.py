"""License notice detection using MinHash LSH for candidate retrieval and shingle containment for verification.

A notice is a tiny fraction of a long document, so documents are compared with templates in sliding windows, where
similarity is high. When a window shares an LSH band with a template window, the surrounding words become a candidate
span, which matches if it contains enough of the template's shingles. Only built-in DataFrame functions are used.
The template index is broadcast, so only candidates and document ids are shuffled.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsieve.llm.license_templates import RESTRICTED, TEMPLATES, LicenseTemplate
from cardsieve.llm.text import extract_words
from cardsieve.operators.keyed import BROADCAST_ROWS, lookup_join
from cardsieve.session import materialize

ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]+"
DOCUMENT_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class LicenseScanConfig:
    """Shingling, windowing and matching parameters for a license scan.

    Each window has ``window_shingles`` shingles and overlaps the next by one. Every shingle and every adjacent pair
    of shingles in a notice therefore falls within one window, whose Jaccard similarity to some template window is at
    least ``1 / window_shingles``. The number of bands keeps the false negative rate for such a window at or below
    ``miss_probability``. A notice three shingles longer than a window always has an identical window, so it is
    never missed.
    """

    min_containment: float = 0.8
    shingle_words: int = 3
    window_shingles: int = 4
    rows_per_band: int = 1
    miss_probability: float = 1e-4

    @property
    def bands(self) -> int:
        collision_probability = (1 / self.window_shingles) ** self.rows_per_band
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )


DEFAULT_SCAN_CONFIG = LicenseScanConfig()


def scan_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: LicenseScanConfig = DEFAULT_SCAN_CONFIG,
) -> DataFrame:
    """Detect license notices anywhere in each document's ``text``.

    Returns ``doc_id``, the sorted ``licenses``, their ``matches`` and ``is_restricted`` for each input row. Text is
    tokenized into lowercase alphanumeric words, so case, punctuation and line breaks are ignored. Each match has the
    ``license``, its ``terms`` and the ``containment``: the fraction of the template's shingles found in a single span
    of the text. Only the best matches in each license family are kept, including ties. Null, empty or unlicensed text
    yields empty arrays. Duplicate rows and rows with a null id are preserved; other columns are ignored.
    """
    templates_df = _build_template_table(documents_df.sparkSession, templates, config)
    keyed_df = documents_df.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    )
    candidates_df = _find_candidate_spans(
        keyed_df, _build_band_index(templates_df, config), config
    ).join(broadcast(templates_df.drop("words")), "template")

    containment = size(
        array_intersect("shingles", _build_shingles(col("stretch"), config))
    ) / size("shingles")
    verified_df = (
        candidates_df.groupBy(*DOCUMENT_KEY, "license", "family", "terms")
        .agg(F.max(containment).alias("containment"))
        .filter(col("containment") >= config.min_containment)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(
                collect_list(struct("license", "terms", "containment", "family"))
            ).alias("found")
        )
    )

    def is_best_in_family(match: Column) -> Column:
        family_matches = F.filter("found", lambda other: other.family == match.family)
        return match.containment == array_max(family_matches.containment)

    matches = transform(
        F.filter("found", is_best_in_family), lambda match: match.dropFields("family")
    )
    return (
        lookup_join(keyed_df.select(*DOCUMENT_KEY), verified_df, DOCUMENT_KEY)
        .withColumn("matches", coalesce(matches, array()))
        .select(
            "doc_id",
            col("matches.license").alias("licenses"),
            "matches",
            array_contains("matches.terms", RESTRICTED).alias("is_restricted"),
        )
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], config: LicenseScanConfig
) -> DataFrame:
    """Return the templates with ``words`` and ``shingles``. Their length is capped because the index is broadcast."""
    if (
        sum(len(template.text) // 2 + 1 for template in templates) * config.bands
        > 4 * BROADCAST_ROWS
    ):
        raise ValueError(
            "the templates are too long to broadcast; scan for them in several groups"
        )
    templates_json = json.dumps(
        [
            {"template": template_id, **template._asdict()}
            for template_id, template in enumerate(templates)
        ]
    )
    schema = "array<struct<template: int, license: string, family: string, terms: string, text: string>>"
    return (
        spark.range(1, numPartitions=1)
        .select(inline(from_json(lit(templates_json), schema)))
        .withColumn("words", _tokenize_words("text"))
        .withColumn("shingles", _build_shingles(col("words"), config))
        .drop("text")
    )


def _build_band_index(templates_df: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Index the LSH bands of template windows at every offset, so that any document window aligns with one of them."""
    bands_df = _with_bands(templates_df, config, stride=1)
    return materialize(
        bands_df.select(
            "band", "template", size("words").alias("template_words")
        ).distinct()
    )


def _find_candidate_spans(
    documents_df: DataFrame, index_df: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Return the distinct word spans around band collisions, wide enough for the template plus a few insertions."""
    bands_df = _with_bands(
        documents_df.select(*DOCUMENT_KEY, _tokenize_words("text").alias("words")),
        config,
        stride=config.window_shingles - 1,
    )
    # Round offsets down to a multiple of the template length, so a notice's many hits deduplicate to one or two spans.
    span_start = expr(
        "greatest(start - start % template_words - template_words - template_words DIV 4, 0)"
    )
    span = F.slice(
        "words",
        span_start.cast("int") + 1,
        4 * col("template_words") + config.window_shingles,
    )
    return (
        bands_df.join(broadcast(index_df), "band")
        .select(*DOCUMENT_KEY, "template", span.alias("stretch"))
        .distinct()
    )


def _with_bands(df: DataFrame, config: LicenseScanConfig, stride: int) -> DataFrame:
    """Explode ``words`` into one row per window (at ``start``) and LSH band. Every expression supports codegen."""
    last_shingle = size("words") - config.shingle_words
    last_start = greatest(last_shingle - config.window_shingles + stride, lit(0))

    def hash_shingle(offset: int) -> Column:
        # A window that extends past the end repeats the last shingle, which does not change its shingle set.
        shingle_start = least(col("start") + offset, last_shingle)
        return xxhash64(
            *(col("words")[shingle_start + i] for i in range(config.shingle_words))
        )

    shingle_cols = [f"shingle_{offset}" for offset in range(config.window_shingles)]
    shingle_hashes = struct(
        *(hash_shingle(offset).alias(name) for offset, name in enumerate(shingle_cols))
    )
    seeds = [
        col("band_number") * config.rows_per_band + row
        for row in range(config.rows_per_band)
    ]
    minhashes = [
        least(*(xxhash64(col(name).bitwiseXOR(seed)) for name in shingle_cols))
        for seed in seeds
    ]
    return (
        df.withColumn(
            "start",
            explode(when(last_shingle >= 0, sequence(lit(0), last_start, lit(stride)))),
        )
        # Emit the hashes from a generator so they are computed once per window rather than once per band.
        .select("*", inline(array(shingle_hashes)))
        .withColumn("band_number", explode(sequence(lit(0), lit(config.bands - 1))))
        .withColumn("band", xxhash64(*minhashes))
    )


def _tokenize_words(text_col: str) -> Column:
    return extract_words(lower(text_col), ALPHANUMERIC_PATTERN)


def _build_shingles(words: Column, config: LicenseScanConfig) -> Column:
    start_words = F.slice(
        words, 1, greatest(size(words) - config.shingle_words + 1, lit(0))
    )
    shingles = transform(
        start_words,
        lambda _, start: array_join(
            F.slice(words, start + 1, config.shingle_words), " "
        ),
    )
    return array_distinct(shingles)
