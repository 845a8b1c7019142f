"""Tests that license notices are detected at any position and near misses are rejected."""

from cardsieve.llm.jobs import document_licenses, read_table
from cardsieve.llm.license_templates import TEMPLATES, LicenseTemplate
from cardsieve.llm.licenses import DEFAULT_SCAN_CONFIG, LicenseScanConfig, scan_licenses
from tests.llm.corpus import EDGE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def test_each_template_matches_only_its_license_at_every_alignment(spark):
    cases = [
        (
            f"{prose(seed, prefix_length)} {template.text} {prose(-seed, suffix_length)}",
            [template.license],
        )
        for seed, template in enumerate(TEMPLATES)
        for prefix_length in (0, 1, 2, 30, 31, 32)
        for suffix_length in (0, 1, 2, 30)
    ]
    result_df = scan_licenses(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )

    assert collect_sorted_rows(result_df, "doc_id", "licenses") == [
        (doc_id, licenses) for doc_id, (_, licenses) in enumerate(cases)
    ]
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("EvalPython", "InArrow", "NestedLoop")
    )


def test_containment_is_exact_and_limited_to_a_single_span(spark):
    # Synthetic license with 12 words, which gives 10 shingles.
    words = [f"term{i}" for i in range(12)]
    texts = [
        "\n* ".join(words).upper(),
        " ".join(words[:10]),
        " ".join([*words[:6], "inserted", *words[6:]]),
        " ".join(words[:9]),
        " ".join([*words[:7], prose(1, 300), *words[5:]]),
    ]
    template = LicenseTemplate("Own", "Own", "copyleft", " ".join(words))
    result_df = scan_licenses(documents(spark, enumerate(texts)), [template])

    assert [
        [match["containment"] for match in matches]
        for _, matches in collect_sorted_rows(result_df, "doc_id", "matches")
    ] == [
        [1.0],
        [0.8],
        [0.8],
        [],
        [],
    ]


def test_returns_one_row_per_edge_case_duplicate_and_long_document(spark):
    dual_license_text = "Under the GNU General Public License, version 2, or under the GNU General Public License, version 3."
    rows = [
        (None, "All rights reserved."),
        *enumerate(EDGE_TEXTS),
        *[(20, dual_license_text)] * 2,
        (20, "the same id without a notice"),
        (21, f"{prose(0, 50_000)}\nReleased under the MIT License."),
    ]
    result_df = scan_licenses(add_conflicting_columns(documents(spark, rows)))

    assert collect_sorted_rows(result_df, "doc_id", "licenses", "is_restricted") == [
        (None, ["All-Rights-Reserved"], True),
        *((doc_id, [], False) for doc_id in [*range(len(EDGE_TEXTS)), 20]),
        *[(20, ["GPL-2.0", "GPL-3.0"], False)] * 2,
        (21, ["MIT"], False),
    ]


def test_band_count_satisfies_configured_miss_probability():
    for config in (
        DEFAULT_SCAN_CONFIG,
        LicenseScanConfig(window_shingles=3, rows_per_band=2, miss_probability=0.01),
    ):
        assert (
            1 - config.window_shingles**-config.rows_per_band
        ) ** config.bands <= config.miss_probability


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_matches_substring_search_on_sample_corpus(spark, sample_data):
    notices = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "under the apache license version 2 0",
        "CC-BY-NC-4.0": "under cc by nc 4 0",
        "GPL-3.0": "under the gnu general public license version 3",
        "MIT": "under the mit license",
    }
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    ):
        normalized_text = " ".join(
            "".join(char if char.isalnum() else " " for char in text.lower()).split()
        )
        expected.append(
            (
                doc_id,
                [name for name, notice in notices.items() if notice in normalized_text],
            )
        )

    assert (
        collect_sorted_rows(document_licenses(spark, sample_data), "doc_id", "licenses")
        == expected
    )
