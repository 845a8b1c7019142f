"""Quality rules with limits derived from the corpus, per language and source.

No fixed cutoff for word length or symbol ratio suits every language and site. Instead, each group's limits are
interquartile range (IQR) fences, with quartiles estimated from KLL sketches. Quartiles are robust to up to 25% of
a group being outliers of one kind, and unlike tail quantiles, fences reject nothing in a clean group. Only
DataFrame functions are used, and no text is shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsieve.llm.frames import join_by_size, checkpoint_rows
from cardsieve.llm.text import (
    count_matching_chars,
    split_lines,
    share,
    strip_whitespace,
    extract_words,
)
from cardsieve.operators.keyed import lookup_join
from cardsieve.session import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GROUP_KEY = ("lang", "source")

# A sketch of this size has a rank error of about 0.3% at the quartiles.
SKETCH_SIZE = 800
# Number of salt buckets used to pre-merge a hot group's per-task sketches before the final merge.
SKETCH_MERGE_BUCKETS = 64


@dataclass(frozen=True)
class RatioRule:
    """A limit on the ratio ``part / whole``. ``tolerance`` is the minimum distance from a quartile to its fence."""

    name: str
    part: str
    whole: str
    tolerance: float
    has_lower_limit: bool = False

    @property
    def value(self) -> Column:
        # Round to two decimals so that the sketches' random error rarely changes a quartile.
        return F.round(share(self.part, self.whole), 2)

    @property
    def is_met(self) -> Column:
        """Whether the ratio is within its limits. Requires rows joined with ``compute_adaptive_limits`` output."""
        return self.value.between(col(self.name).lower, col(self.name).upper)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two global base rules and the per-group adaptive rules.

    A fence lies ``fence_width`` interquartile ranges beyond a quartile. A group with fewer than ``min_group_size``
    documents falls back to its language's limits, or to the corpus limits if the language is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence_width: float = 3.0
    min_group_size: int = 50
    adaptive: tuple[RatioRule, ...] = (
        RatioRule(
            "word_length", "word_chars", "n_words", tolerance=1.5, has_lower_limit=True
        ),
        RatioRule("symbol_ratio", "n_symbols", "n_words", tolerance=0.1),
        RatioRule("duplicate_line_ratio", "n_dup_lines", "n_lines", tolerance=0.3),
        RatioRule("repeated_word_ratio", "n_repeat_words", "n_words", tolerance=0.3),
    )


DEFAULT_RULES = QualityRules()


def evaluate_quality_rules(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the id, counts and rule results for each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the matches of
    SYMBOL_PATTERN, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in any repeated three-word window. ``base_failed`` flags short or highly repetitive texts, which are
    excluded when computing the limits. ``failed_rules`` lists the adaptive rules that failed, and ``kept`` is true
    if all base and adaptive rules pass.

    A null or empty text has zero counts and fails the base rules. A null language or source forms its own group.
    Limits are inclusive. Duplicate rows are counted and returned individually; other columns are ignored.
    """
    evaluated = _judge(documents, struct("doc_id"), rules)
    return evaluated.select(
        "carried.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def filter_by_quality_rules(
    documents: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that ``evaluate_quality_rules`` marks as kept, with all columns unchanged."""
    return _judge(documents, struct("*"), rules).filter("kept").select("carried.*")


def compute_text_stats(documents: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Return the ``passthrough`` columns plus the COUNT_COLUMNS and ``n_lines`` for each ``text``."""
    lines = F.filter(split_lines("text"), lambda line: strip_whitespace(line) != "")
    tokenized = documents.select(
        *passthrough, "text", extract_words("text").alias("words"), lines.alias("lines")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_matching_chars("text", SYMBOL_PATTERN),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(
            array_distinct(flatten(transform("repeats", _window_positions)))
        ),
    }
    with_counts = _with_repeats(tokenized).withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return with_counts.drop("text", "words", "lines", "repeats")


def compute_adaptive_limits(
    text_stats: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return a ``lower``/``upper`` struct per adaptive rule, language and source from ``compute_text_stats`` output."""
    rule_names = [rule.name for rule in rules.adaptive]

    def merge_sketches(sketches: DataFrame, *keys: Column | str) -> DataFrame:
        merge_exprs = [
            kll_merge_agg_double(name, SKETCH_SIZE).alias(name) for name in rule_names
        ]
        return sketches.groupBy(*keys).agg(
            F.sum("documents").alias("documents"), *merge_exprs
        )

    def compute_limits(
        partial_sketches: DataFrame, keys: Sequence[str], output_col: str, min_size: int
    ) -> DataFrame:
        fences = struct(
            *(
                _iqr_fences(rule, rules.fence_width).alias(rule.name)
                for rule in rules.adaptive
            )
        )
        return merge_sketches(partial_sketches, *keys).select(
            *keys, when(col("documents") >= min_size, fences).alias(output_col)
        )

    sketch_exprs = [
        kll_sketch_agg_double(rule.value, SKETCH_SIZE).alias(rule.name)
        for rule in rules.adaptive
    ]
    by_source = materialize(
        text_stats.filter(~_fails_base_rules(rules))
        .withColumns(
            {"corpus": lit(0), "lane": spark_partition_id() % SKETCH_MERGE_BUCKETS}
        )
        .groupBy("corpus", *GROUP_KEY, "lane")
        .agg(F.count("*").alias("documents"), *sketch_exprs)
    )
    group_limits = compute_limits(
        by_source, ["corpus", *GROUP_KEY], "own", rules.min_group_size
    )
    lang_limits = compute_limits(
        merge_sketches(by_source, "lang", "lane"),
        ["lang"],
        "of_language",
        rules.min_group_size,
    )
    corpus_limits = compute_limits(
        merge_sketches(by_source, "corpus", "lane"), ["corpus"], "of_corpus", 0
    )
    all_limits = lookup_join(
        lookup_join(group_limits, lang_limits, ["lang"]),
        broadcast(corpus_limits),
        ["corpus"],
    )
    return all_limits.select(
        *GROUP_KEY, coalesce("own", "of_language", "of_corpus").alias("best")
    ).select(*GROUP_KEY, "best.*")


def _judge(documents: DataFrame, passthrough: Column, rules: QualityRules) -> DataFrame:
    text_stats = checkpoint_rows(
        compute_text_stats(documents, passthrough.alias("carried"), *GROUP_KEY)
    )
    violations = [when(~rule.is_met, rule.name) for rule in rules.adaptive]
    return (
        join_by_size(
            text_stats,
            materialize(compute_adaptive_limits(text_stats, rules)),
            GROUP_KEY,
        )
        .withColumns(
            {
                "base_failed": _fails_base_rules(rules),
                "failed_rules": array_compact(array(*violations)),
            }
        )
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    return expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )


def _iqr_fences(rule: RatioRule, iqr_multiplier: float) -> Column:
    q1, q3 = (
        kll_sketch_get_quantile_double(rule.name, lit(rank)) for rank in (0.25, 0.75)
    )
    margin = greatest(iqr_multiplier * (q3 - q1), lit(rule.tolerance))
    lower = q1 - margin if rule.has_lower_limit else lit(0.0)
    return struct(
        F.round(lower, 4).alias("lower"), F.round(q3 + margin, 4).alias("upper")
    )


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``repeats``: the start positions in ``words`` of every window that occurs more than once.

    Sorting makes equal windows adjacent. A cheap first pass eliminates most windows by sorting integers that pack
    the window hash in the high bits and its position in the low bits. The remaining candidates are sorted by their
    words, so the result is exact.
    """
    words = col("words")
    position_mask = (1 << 32) - 1

    def get_window(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, WINDOW_WORDS)),
        ]

    def encode_window(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*get_window(start)), 32).bitwiseOR(start)

    def decode_window(entry: Column) -> Column:
        start = entry.bitwiseAND(position_mask)
        return struct(
            concat_ws(" ", *get_window(start)).alias("window"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    candidates = _filter_duplicate_keys(
        col("repeats"), lambda entry: shiftright(entry, 32)
    )
    return (
        df.withColumn("repeats", sort_array(transform(start_words, encode_window)))
        .withColumn("repeats", sort_array(transform(candidates, decode_window)))
        .withColumn(
            "repeats",
            _filter_duplicate_keys(col("repeats"), lambda entry: entry.window).start,
        )
    )


def _filter_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the entries of a sorted array that have the same key as an adjacent entry."""
    return F.filter(
        sorted_array,
        lambda entry, i: key(entry).isin(
            *(key(get(sorted_array, i + offset)) for offset in (-1, 1))
        ),
    )


def _window_positions(start: Column) -> Column:
    return sequence(start, start + WINDOW_WORDS - 1)
