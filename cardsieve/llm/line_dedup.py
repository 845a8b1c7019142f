"""Remove boilerplate lines that a site repeats across many pages, such as menus, footers and notices.

Lines are classified per host, by the fraction of that host's pages that contain them. A small site's footer is
therefore removed even though it is rare in the corpus, while a line that appears once on each of many sites is kept.
Only built-in DataFrame functions are used, and lines are counted by 64-bit hash to avoid shuffling their text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cardsieve.llm.text import split_lines, strip_whitespace
from cardsieve.operators.keyed import broadcast_if_small, lookup_join
from cardsieve.session import materialize


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if it appears on more than ``max_ratio`` and at least ``min_pages`` of a host's pages."""

    max_ratio: float = 0.01
    min_pages: int = 3


DEFAULT_BOILERPLATE_RULE = BoilerplateRule()


def dedup_lines(
    documents_df: DataFrame,
    host_col: Column | str = "source",
    rule: BoilerplateRule = DEFAULT_BOILERPLATE_RULE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` without its host's boilerplate, ``n_lines`` and ``n_dropped_lines``.

    Text is split on line feeds, and lines are compared with surrounding whitespace trimmed. Blank lines are always
    kept, and retained lines keep their order and content. A line is counted once per page. Duplicate pages, including
    duplicate rows, count as one page so that duplication alone does not make a text boilerplate; each still gets an
    output row. A line whose ratio equals ``max_ratio`` is kept. Null hosts are grouped as one host. Null text stays
    null; null or empty text has no lines and does not count as a page. Other columns are ignored. For web pages, pass
    ``url_host`` as ``host_col``.
    """
    cleaned_df = _remove_boilerplate_lines(
        documents_df, struct("doc_id"), host_col, rule
    )
    return cleaned_df.select("carried.doc_id", "text", "n_lines", "n_dropped_lines")


def strip_boilerplate(
    documents_df: DataFrame,
    host_col: Column | str = "source",
    rule: BoilerplateRule = DEFAULT_BOILERPLATE_RULE,
) -> DataFrame:
    """Clean ``text`` as in ``dedup_lines``, keeping all columns and dropping rows that contained only boilerplate."""
    cleaned_df = _remove_boilerplate_lines(documents_df, struct("*"), host_col, rule)
    updated_row = col("carried").withField("text", col("text"))
    return (
        cleaned_df.filter("NOT is_emptied")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_boilerplate_lines(
    documents_df: DataFrame,
    host_col: Column | str = "source",
    rule: BoilerplateRule = DEFAULT_BOILERPLATE_RULE,
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``pages`` and ``host_pages`` for each boilerplate line."""
    line_hashes = array_compact(transform(split_lines("text"), _line_hash))
    pages_df = documents_df.select(
        coalesce(host_col).alias("host"), line_hashes.alias("hashes")
    ).distinct()
    # Append a null sentinel hash to each page so the same aggregation also yields each host's total page count.
    hashes_with_sentinel = when(
        size("hashes") > 0,
        array_append(array_distinct("hashes"), lit(None).cast("bigint")),
    )
    page_counts_df = materialize(
        pages_df.select("host", explode(hashes_with_sentinel).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= rule.min_pages)
    )
    host_totals_df = page_counts_df.filter("line_hash IS NULL").selectExpr(
        "host", "pages AS host_pages"
    )
    line_counts_df = lookup_join(
        page_counts_df.filter("line_hash IS NOT NULL"),
        host_totals_df,
        ["host"],
        "inner",
    )
    return line_counts_df.filter(col("pages") / col("host_pages") > rule.max_ratio)


def _remove_boilerplate_lines(
    documents_df: DataFrame,
    passthrough: Column,
    host_col: Column | str,
    rule: BoilerplateRule,
) -> DataFrame:
    # Each host's blocklist has fewer than (mean lines per page / max_ratio) entries, regardless of its page count.
    blocklists_df = (
        find_boilerplate_lines(documents_df, host_col, rule)
        .groupBy("host")
        .agg(collect_list("line_hash").alias("banned"))
    )
    blocklists_df = materialize(blocklists_df)
    (hash_count,) = blocklists_df.agg(zeroifnull(F.sum(size("banned")))).first()

    pages_df = documents_df.select(
        passthrough.alias("carried"), coalesce(host_col).alias("host"), "text"
    )
    lines = when(col("text") != "", split_lines("text")).otherwise(array())

    def should_keep(line: Column) -> Column:
        return ~array_contains("found", _line_hash(line)).eqNullSafe(True)

    return (
        lookup_join(pages_df, broadcast_if_small(blocklists_df, hash_count), ["host"])
        .select(
            "carried", "banned", isnull("text").alias("is_null"), lines.alias("lines")
        )
        .withColumn(
            "found",
            _evaluate_once(array_intersect(transform("lines", _line_hash), "banned")),
        )
        .withColumn("staying", _evaluate_once(F.filter("lines", should_keep)))
        .select(
            "carried",
            when(~col("is_null"), array_join("staying", "\n")).alias("text"),
            size("lines").cast("bigint").alias("n_lines"),
            (size("lines") - size("staying")).cast("bigint").alias("n_dropped_lines"),
        )
        .withColumn(
            "is_emptied",
            (col("n_dropped_lines") > 0) & (strip_whitespace(col("text")) == ""),
        )
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so Spark does not inline and recompute it in downstream lambdas and filters."""
    return explode(array(expr))


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    return when(strip_whitespace(line) != "", xxhash64(strip_whitespace(line)))
