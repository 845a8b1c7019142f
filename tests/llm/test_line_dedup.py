"""Tests for removing boilerplate lines based on their per-host page frequency."""

from collections import Counter

import duckdb

from cardsieve.definitions import definition
from cardsieve.llm.jobs import read_table, texts_without_boilerplate
from cardsieve.llm.line_dedup import (
    DEFAULT_BOILERPLATE_RULE,
    BoilerplateRule,
    dedup_lines,
    strip_boilerplate,
)
from cardsieve.llm.text import ASCII_WHITESPACE, url_host
from tests.llm.corpus import EDGE_TEXTS, documents, add_conflicting_columns
from tests.support import assert_same_rows, frame, collect_sorted_rows

HALF_RATIO_CONFIG = BoilerplateRule(max_ratio=0.5, min_pages=2)


def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    pages = [
        ("https://a.example/1", "menu\nfirst\n\nhalf\nmenu", "first\n\nhalf"),
        ("https://www.a.example/2", " menu\r\nsecond\n\nhalf", "second\n\nhalf"),
        ("http://A.example/3", "third\n\nmenu\nMenu", "third\n\nMenu"),
        ("https://a.example/4", "own\nown\nown\nown", "own\nown\nown\nown"),
        ("https://b.example/1", "menu\nonly page", "menu\nonly page"),
        (None, "footer\none", "one"),
        ("not an address", "footer\ntwo", "two"),
    ]
    columns = {"doc_id": "bigint", "url": "string", "text": "string"}
    input_df = frame(
        spark,
        columns,
        [(doc_id, url, text) for doc_id, (url, text, _) in enumerate(pages)],
    )
    cleaned_rows = collect_sorted_rows(
        dedup_lines(input_df, url_host("url"), HALF_RATIO_CONFIG)
    )

    assert [text for _, text, _, _ in cleaned_rows] == [text for _, _, text in pages]
    assert cleaned_rows[0][2:] == (5, 2)


def test_duplicate_edge_case_and_long_texts_are_unchanged(spark):
    texts = [*EDGE_TEXTS, "\n".join(map(str, range(100_000)))]
    rows = [(None, "no id"), *sorted([*enumerate(texts)] * 3, key=lambda row: row[0])]
    cleaned_df = dedup_lines(add_conflicting_columns(documents(spark, rows)))

    assert collect_sorted_rows(cleaned_df) == [
        (doc_id, text, text.count("\n") + 1 if text else 0, 0) for doc_id, text in rows
    ]


def test_strip_boilerplate_preserves_columns_and_drops_boilerplate_only_rows(spark):
    input_df = add_conflicting_columns(
        documents(spark, [(1, "menu\nbody"), (2, "menu\n"), (3, None), (4, "")])
    )
    stripped_df = strip_boilerplate(input_df, rule=HALF_RATIO_CONFIG)

    assert stripped_df.columns == input_df.columns
    assert collect_sorted_rows(stripped_df, "doc_id", "text", "lines") == [
        (1, "body", "extra"),
        (3, None, "extra"),
        (4, "", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_job_matches_python_and_sql_references_on_sample_corpus(spark, sample_data):
    rows = collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "source", "text"
    )
    pages = {
        (
            host,
            tuple(
                filter(
                    None, (line.strip(ASCII_WHITESPACE) for line in text.split("\n"))
                )
            ),
        )
        for _, host, text in rows
    }
    pages_per_host = Counter(host for host, lines in pages if lines)
    pages_per_line = Counter(
        (host, line) for host, lines in pages for line in set(lines)
    )

    def should_keep(host, line):
        count = pages_per_line[host, line.strip(ASCII_WHITESPACE)]
        return (
            count < DEFAULT_BOILERPLATE_RULE.min_pages
            or count / pages_per_host[host] <= DEFAULT_BOILERPLATE_RULE.max_ratio
        )

    expected = [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(host, line)),
        )
        for doc_id, host, text in rows
    ]
    cleaned_table = texts_without_boilerplate(spark, sample_data).toArrow()
    assert collect_sorted_rows(cleaned_table, "doc_id", "text") == expected
    assert expected != [(doc_id, text) for doc_id, _, text in rows]

    corpus = duckdb.read_parquet(f"{sample_data}/documents.parquet")
    assert_same_rows(
        cleaned_table,
        corpus.query(
            "documents", definition("texts_without_boilerplate")
        ).to_arrow_table(),
    )
