"""Tests that counts match a Python reference and thresholds adapt to each language and source."""

import random
import re
from collections import Counter

from cardsieve.llm.jobs import quality_rule_verdicts, read_table
from cardsieve.llm.quality_rules import (
    COUNT_COLUMNS,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tests.llm.corpus import (
    EDGE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    extract_words,
)
from tests.support import collect_sorted_rows


def counts(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    distinct_words = [f"w{i}" for i in range(75)]
    texts = [
        *EDGE_TEXTS,
        *("a a", "a a a", "a a a a", "x\nx\n\n\n \n \nx \nx\r\nx", "#*$%&|<> !?"),
        *(" ".join(distinct_words[:count]) for count in (49, 50)),
        *(" ".join(distinct_words + distinct_words[:count]) for count in (25, 26)),
        *("".join(rng.choices(["a ", "b ", "c\n", "d "], k=60)) for _ in range(20)),
        prose(0, 50_000),
        "again " * 50_000,
    ]
    rows = [(None, prose(1), None, None), (0, None), *enumerate(texts)]
    verdicts_table = evaluate_quality_rules(
        add_conflicting_columns(documents(spark, rows))
    ).toArrow()

    assert collect_sorted_rows(
        verdicts_table, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == [(row[0], *counts(row[1])) for row in rows]
    assert (True, True) not in collect_sorted_rows(
        verdicts_table, "base_failed", "kept"
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    def make_long_word_text(seed):
        return prose(seed, syllables=(4, 6))

    def make_symbol_heavy_text(seed):
        return prose(seed).replace(".", " $$")

    typical_rows = [
        *((prose(seed), "en", "news") for seed in range(300)),
        *((make_long_word_text(seed), "fi", "news") for seed in range(60)),
        *((make_symbol_heavy_text(seed), "en", None) for seed in range(60)),
        (make_long_word_text(1), "fi", "tiny site"),
        (prose(1), "rare language", "news"),
    ]
    outliers = {
        (make_long_word_text(1), "en", "news"): ["word_length"],
        (prose(1), "fi", "news"): ["word_length"],
        (prose(1), "fi", "tiny site"): ["word_length"],
        (make_symbol_heavy_text(1), "en", "news"): ["symbol_ratio"],
        (make_symbol_heavy_text(1), "rare language", "news"): ["symbol_ratio"],
        (prose(1).replace(". ", "\nshare\n"), "en", "news"): ["duplicate_line_ratio"],
        (f"{prose(1)} {prose(1, 20)}", "en", "news"): ["repeated_word_ratio"],
    }
    verdicts_df = evaluate_quality_rules(
        documents(
            spark,
            [(doc_id, *row) for doc_id, row in enumerate([*outliers, *typical_rows])],
        )
    )

    assert collect_sorted_rows(
        verdicts_df.where("NOT kept"), "doc_id", "failed_rules"
    ) == list(enumerate(outliers.values()))


def test_filter_preserves_all_columns(spark):
    input_df = add_conflicting_columns(
        documents(spark, [(1, prose(1)), (1, prose(1)), (2, "too short"), (3, None)])
    )

    assert (
        filter_by_quality_rules(input_df).collect()
        == input_df.where("doc_id = 1").collect()
    )


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality_rules(documents(spark, [])).collect() == []


def test_job_verdicts_agree_with_quality_labels(spark, sample_data):
    verdicts_df = quality_rule_verdicts(spark, sample_data).where("NOT base_failed")
    pass_rates = (
        verdicts_df.join(read_table(spark, sample_data, "labels"), "doc_id")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )

    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
