"""End-to-end tests that the packed sequences reflect the output of every pipeline stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from cardsieve.session import materialize
from tests.llm.corpus import (
    EDGE_TEXTS,
    documents,
    replace_words,
    prose,
    add_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows

FOOTER = "Subscribe to the made-up newsletter"
CLEAN_DOCS = {doc_id: prose(doc_id, 120) for doc_id in range(40)} | {
    40: prose(40, 20_000)
}
JUNK_DOCS = {
    doc_id: prose(doc_id).upper().replace(" ", "!! ") for doc_id in range(100, 120)
}
SHORT_DOCS = {200: prose(200, 20)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: replace_words(CLEAN_DOCS[2], 0, 1)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, f"{text}\n{FOOTER}")
        for doc_id, text in (
            CLEAN_DOCS | JUNK_DOCS | SHORT_DOCS | DUPLICATE_DOCS
        ).items()
    ]
    rows += [rows[3], (None, CLEAN_DOCS[4], None, None), *enumerate(EDGE_TEXTS, 400)]
    docs_df = add_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id not in JUNK_DOCS), 0)
        for doc_id in CLEAN_DOCS | JUNK_DOCS | SHORT_DOCS
        if doc_id % 2 == 0
    ]
    frame(
        spark, {"doc_id": "bigint", "quality": "int", "toxic": "int"}, labels
    ).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_removes_expected_content_and_clean_texts_are_packed(
    spark, folder, byte_tokenizer
):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    schema, stage_outputs = docs_df.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        rows = collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")
        stage_outputs[name] = {doc_id: text for doc_id, text, _ in rows}
        assert docs_df.schema == schema and all(
            text is None or len(text) == n_chars for _, text, n_chars in rows
        )

    assert (
        not stage_outputs["quality_classifier"].keys() & JUNK_DOCS.keys()
        and SHORT_DOCS.keys() <= stage_outputs["quality_classifier"].keys()
    )
    assert stage_outputs["quality_rules"].keys() == {None, *CLEAN_DOCS, *DUPLICATE_DOCS}
    assert stage_outputs["line_dedup"] == CLEAN_DOCS | DUPLICATE_DOCS | {
        None: CLEAN_DOCS[4]
    }
    assert stage_outputs["near_dedup"] == CLEAN_DOCS

    tokenizer = Tokenizer.from_file(byte_tokenizer)
    packed_ids = dict.fromkeys(CLEAN_DOCS, b"")
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.pack_sequences(spark, docs_df, folder), "doc_id", "piece", "ids"
    ):
        packed_ids[doc_id] += ids
    assert {
        doc_id: list(memoryview(ids).cast("I")) for doc_id, ids in packed_ids.items()
    } == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in CLEAN_DOCS.items()
    }


@pytest.mark.parametrize(
    "stage, expected_ids",
    [
        (corpus_pipeline.apply_quality_rules, [None, 3, 3, 4]),
        (corpus_pipeline.remove_boilerplate, [None, 1, 2, 3, 3, 4]),
        (corpus_pipeline.remove_near_duplicates, [None, 1, 2, 3, 4]),
        (corpus_pipeline.pack_sequences, [None, 1, 2, 3, 3, 4]),
    ],
)
def test_downstream_stage_handles_unfiltered_edge_case_rows(
    spark, folder, stage, expected_ids
):
    rows = [
        (None, CLEAN_DOCS[0], None, None),
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[3]),
        (3, CLEAN_DOCS[3]),
        (4, CLEAN_DOCS[40]),
    ]
    result_df = stage(spark, add_conflicting_columns(documents(spark, rows)), folder)
    if stage is corpus_pipeline.pack_sequences:
        result_df = result_df.filter("piece = 0")

    assert Counter(
        row.doc_id for row in result_df.select("doc_id").collect()
    ) == Counter(expected_ids)


def test_pipeline_runs_on_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
