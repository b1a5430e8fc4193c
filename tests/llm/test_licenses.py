import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries
from starmill.llm.license_templates import get_standard_templates
from starmill.llm.licenses import TemplateIndex, align, scan_licenses
from starmill.llm.tables import read_table
from starmill.llm.words import word_splitter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir

SEQUENCES = st.lists(st.integers(1, 4), min_size=1, max_size=14)


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(get_standard_templates(), word_splitter())


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_alignment_matches_full_smith_waterman(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), dtype=int)
    for i, j in np.ndindex(len(template), len(words)):
        diagonal = scores[i, j] + (2 if template[i] == words[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    zero, end = np.array([0]), np.array([len(words)])
    assert (
        align(np.array(template), np.array(words), zero, zero, end, 15)[0]
        == scores.max()
    )


def test_identifies_each_template_with_correct_offsets(index):
    prefix = generate_text(30, 0) + "\n"
    for name, license_text in get_standard_templates():
        [[match]] = index.scan([f"{prefix}{license_text}\n{generate_text(30, 1)}"])
        assert match == (
            name,
            1.0,
            len(prefix),
            len(prefix) + len(license_text.rstrip("./")),
        )


def test_commented_and_edited_license_matches_with_lower_coverage(index):
    words = re.findall(r"\w+", get_standard_templates()[0][1])
    # A deliberately corrupted license: two words replaced, three deleted and four inserted.
    edited = [*words[:40], *words[43:60], *"abcd", *words[60:]]
    edited[10] = edited[30] = "other"
    text = " *\n# ".join(edited).upper()
    [[match], truncated_matches] = index.scan([text, " ".join(words[:40])])
    assert match == ("MIT", pytest.approx(1 - 5 / len(words)), 0, len(text))
    assert truncated_matches == []


def test_ignores_near_misses_and_notices_split_across_documents(index):
    texts = [
        "Released under the Acme License.",
        "All rights",
        "reserved.",
        "Licensed under CC.",
    ]
    assert index.scan(texts) == [[]] * len(texts)


def test_custom_templates_handle_edge_case_long_and_duplicate_rows(spark):
    notice = "Made-up terms of use apply"
    long_text = f"{notice}. {generate_text(200_000, 0)} {notice}"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    results = scan_licenses(docs_df, [("Own", notice), ("Same", notice)]).collect()
    assert (
        sorted(row.licenses for row in results)
        == [[]] * len(EDGE_CASE_TEXTS) + [["Own"]] * 2
    )
    assert [row.text[m.start : m.end] for row in results for m in row.matches] == [
        notice
    ] * 4
    assert_conflicting_columns_preserved(results)
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_report_lists_exactly_the_licenses_in_each_document(spark):
    notices = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "GPL-3.0": "this work is licensed under the gnu general public license version 3",
        "MIT": "released under the mit license",
    }
    data_dir, expected = get_data_dir("sf0.01"), {}
    for doc in read_table(spark, data_dir, "documents").collect():
        normalized = " ".join(re.findall(r"\w+", doc.text.lower()))
        expected[doc.doc_id] = [
            name for name, notice in notices.items() if notice in normalized
        ]
    report = queries.license_matches(spark, data_dir).collect()
    assert {row.doc_id: row.licenses for row in report} == expected
    assert {name for names in expected.values() for name in names} == set(notices)
