"""Tests for classifier accuracy on held-out labels and for site priors weighted by page count."""

import math

import pytest

from cardsieve.llm.jobs import read_table
from cardsieve.llm.quality_classifier import (
    filter_by_quality,
    score_documents,
    train_quality_classifier,
)
from cardsieve.llm.text import url_host, url_section
from cardsieve.llm.text_classifier import LogisticModel, TextClassifier
from tests.llm.corpus import EDGE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import frame, collect_sorted_rows

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}

# Stub classifier with hard-coded weights for a few keywords.
KEYWORD_CLASSIFIER = TextClassifier(
    {
        "quality": LogisticModel(0.0, 0.0, [], {"good": 8.0, "bad": -8.0}),
        "toxic": LogisticModel(-5.0, -5.0, [], {"rude": 14.0}),
    }
)


def test_predicts_held_out_labels_with_production_settings(spark, data_root):
    corpus_df, labels_df = (
        read_table(spark, data_root / "sf0.1", name) for name in ("documents", "labels")
    )
    classifier = train_quality_classifier(corpus_df, labels_df.where("doc_id % 4 > 0"))
    holdout_df = labels_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "quality AS is_good", "toxic AS is_toxic"
    )
    scores = (
        score_documents(corpus_df.join(holdout_df, "doc_id"), classifier)
        .join(holdout_df, "doc_id")
        .toPandas()
    )

    assert ((scores.quality >= 0.5) == scores.is_good).mean() > 0.98
    assert ((scores.toxic > 0.5) == scores.is_toxic).mean() > 0.98
    assert scores.query("is_good == 1 and is_toxic == 0").kept.mean() > 0.99
    assert scores.query("is_toxic == 1").kept.mean() < 0.07


def test_training_set_is_capped_at_max_rows(spark):
    corpus_df = documents(spark, [(doc_id, prose(doc_id)) for doc_id in range(30)])
    labels_df = frame(spark, LABEL_COLUMNS, [(doc_id, 1, 0) for doc_id in range(30)])
    model = train_quality_classifier(corpus_df, labels_df, max_rows=10).models[
        "quality"
    ]

    assert model.base_log_odds == pytest.approx(math.log(10.5 / 0.5))


def test_ambiguous_text_uses_path_and_host_priors_and_sparse_sites_shrink_to_corpus_prior(
    spark,
):
    sites = {
        "https://www.fine.example/news/": ["good"] * 40,
        "https://fine.example/blog/": ["good"] * 40 + ["bad"],
        "https://fine.example/new/": [],
        "https://spam.example/a/": ["bad"] * 40 + ["good"],
        "https://spam.example/b/": ["bad"] * 40,
        "http://m.SPAM.example/new/": [],
        "https://mixed.example/wiki/": ["good"] * 40,
        "https://mixed.example/ads/": ["bad"] * 40,
        "https://sparse.example/": ["bad"],
        "https://unknown.example/": [],
    }
    pages = [
        (url + "page", text)
        for url, texts in sites.items()
        for text in [*texts, "unclear"]
    ]
    columns = {"doc_id": "bigint", "url": "string", "text": "string"}
    input_df = frame(
        spark, columns, [(doc_id, *page) for doc_id, page in enumerate(pages)]
    )
    scored_df = score_documents(
        input_df, KEYWORD_CLASSIFIER, url_host("url"), url_section("url")
    )
    quality_by_page = {
        pages[doc_id]: quality
        for doc_id, quality in collect_sorted_rows(scored_df, "doc_id", "quality")
    }
    ambiguous_scores = [quality_by_page[url + "page", "unclear"] for url in sites]
    news, _, new_on_fine, spam, _, new_on_spam, wiki, ads, sparse, unknown = (
        ambiguous_scores
    )

    assert unknown == pytest.approx(0.5, abs=0.01)
    assert spam < 0.1 < sparse < unknown and ads < 0.1 and min(wiki, news) > 0.9
    assert new_on_spam < 0.2 and new_on_fine > 0.8
    assert (
        quality_by_page["https://fine.example/blog/page", "bad"]
        < 0.5
        < quality_by_page["https://spam.example/a/page", "good"]
    )


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    rows = [
        *enumerate([*EDGE_TEXTS, prose(0, 50_000)]),
        (3, "one"),
        (None, "no id", None, None),
    ]
    input_df = add_conflicting_columns(documents(spark, rows))
    labels_df = frame(
        spark,
        LABEL_COLUMNS,
        [
            (0, 0, None),
            (3, 1, None),
            (3, 0, None),
            (9, 1, None),
            (None, 1, 1),
            (99, 1, 1),
        ],
    )
    scores = score_documents(
        input_df, train_quality_classifier(input_df, labels_df)
    ).toPandas()

    assert len(scores) == len(rows)
    assert scores.quality.between(0, 1).all() and (scores.toxic == 0.5).all()
    assert scores.set_index("doc_id").kept[[0, 9]].tolist() == [False, True]


def test_keeps_all_rows_without_labels_and_handles_empty_input(spark):
    classifier = train_quality_classifier(
        documents(spark, []), frame(spark, LABEL_COLUMNS, [])
    )

    assert (
        filter_by_quality(documents(spark, [(1, "any"), (2, None)]), classifier).count()
        == 2
    )
    assert score_documents(documents(spark, []), classifier).collect() == []


def test_filter_drops_low_quality_and_toxic_rows_and_preserves_columns(spark):
    input_df = add_conflicting_columns(
        documents(spark, [(1, "good"), (1, "good"), (2, "bad"), (3, "good but rude")])
    )

    assert (
        filter_by_quality(input_df, KEYWORD_CLASSIFIER).collect()
        == input_df.where("doc_id = 1").collect()
    )
