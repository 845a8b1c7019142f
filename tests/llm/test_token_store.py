"""Tests that the token store round-trips token IDs through ORC files with stripes and indexes."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cardsieve.llm.jobs import read_table, stored_token_checksums
from cardsieve.llm.token_store import (
    ROW_INDEX_STRIDE,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import EDGE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def test_edge_case_documents_round_trip_in_order_across_shards(
    spark, word_tokenizer, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [*EDGE_TEXTS, prose(0, 50_000), *map(prose, range(40))]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    write_token_store(
        add_conflicting_columns(documents(session, rows[::-1])),
        tmp_path,
        word_tokenizer,
        end_id=2,
    )

    tokenizer = Tokenizer.from_file(word_tokenizer)
    token_ids = [[*tokenizer.encode(text or "").ids, 2] for _, text in rows]
    start_offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, _), ids in zip(start_offsets, rows, token_ids)
    ]
    assert (
        collect_sorted_rows(
            read_token_store(session, tmp_path), "start", "doc_id", "n_tokens", "ids"
        )
        == expected
    )

    shards = [
        orc.read_table(path)["doc_id"].to_pylist()
        for path in sorted(tmp_path.glob("documents/*.orc"))
    ]
    assert len(shards) > 1 and sum(shards, []) == [doc_id for doc_id, _ in rows]


def test_orc_files_use_stripes_rle_bloom_filter_and_predicate_pushdown(
    spark, word_tokenizer, tmp_path
):
    corpus_df = documents(
        spark, [(doc_id, prose(doc_id, 30)) for doc_id in range(3000)]
    )
    write_token_store(corpus_df, tmp_path, word_tokenizer, end_id=2, stripe_bytes=4096)

    (path,) = tmp_path.glob("documents/*.orc")
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getKind().name(), stream.getColumn())
        for stream in footer.getStreamsList()
    }

    assert (
        len(reader.getStripes()) > 1 and reader.getRowIndexStride() == ROW_INDEX_STRIDE
    )
    assert {("BLOOM_FILTER_UTF8", 1), ("ROW_INDEX", 1)} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )

    lookup_df = read_token_store(spark, tmp_path).filter("doc_id = 2500")
    assert collect_sorted_rows(lookup_df, "doc_id") == [
        (2500,)
    ] and "EqualTo(doc_id,2500)" in get_physical_plan(lookup_df)


def test_empty_input_writes_empty_store_that_cannot_be_overwritten(
    spark, word_tokenizer, tmp_path
):
    write_token_store(documents(spark, []), tmp_path, word_tokenizer, end_id=2)

    assert read_token_store(spark, tmp_path).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, [(1, "late")]), tmp_path, word_tokenizer, end_id=2
        )


def test_job_reports_offsets_and_checksums_for_sample_corpus(
    spark, sample_data, word_tokenizer
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    start = 0
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    ):
        ids = np.array([*tokenizer.encode(text).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)

    assert collect_sorted_rows(stored_token_checksums(spark, sample_data)) == expected
