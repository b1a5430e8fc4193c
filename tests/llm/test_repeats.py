import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries, repeats
from starmill.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from starmill.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir


def remove_repeats_brute_force(texts, length, keep_first):
    """Return each text's removed spans and remaining bytes by counting all sliding windows."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    seen, results = set(), []
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            window = text[i : i + length]
            if window_counts[window] > 1:
                if window in seen or not keep_first:
                    removal_mask[i : i + length] = b"\1" * length
                seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, removed in zip(text, removal_mask) if not removed),
            )
        )
    return results


def found(docs_df, **options):
    rows = repeats.find_repeats(docs_df, **options).collect()
    rows.sort(key=lambda row: row.doc_id)
    return [
        ([tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=8, max_size=60), st.integers(1, 8)
)
def test_longest_previous_factors_match_brute_force(values, depth):
    data = bytes(values)
    starts = np.arange(len(values) - depth + 1)
    lengths, sources = longest_previous_factors(
        *build_suffix_array(np.frombuffer(data, np.uint8), starts, depth)
    )

    def common_prefix_length(left, right):
        return len(
            os.path.commonprefix(
                [data[left : left + depth], data[right : right + depth]]
            )
        )

    for start, length, source in zip(starts, lengths, sources):
        assert length == max(
            (common_prefix_length(start, prev) for prev in range(start)), default=0
        )
        assert length == 0 or (
            source < start and common_prefix_length(start, source) == length
        )


@pytest.mark.parametrize(
    "keep_first, bucket_windows", [(True, 2**18), (True, 150), (False, 150)]
)
def test_shared_passages_duplicates_and_periodic_text_match_brute_force(
    spark, keep_first, bucket_windows
):
    passage = generate_text(70, "passage")
    long_text = generate_text(30_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n)} {passage} {generate_text(30, -n)}"
            for n in range(1, 25)
        ),
        *[generate_text(90, "copied")] * 12,
        *(
            f"<{passage[:199]}>",
            f"[{passage[100:300]}]",
            passage[:120],
            passage[120:240],
        ),
        *("a" * 200, "b" * 201, "cd" * 5_000, "é" * 150, "ĩ" + "é" * 120, "\0" * 450),
        *(long_text, f"{long_text[65_400:65_900]} {long_text[-300:]}"),
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    actual = found(docs_df, keep_first=keep_first, bucket_windows=bucket_windows)
    assert actual == remove_repeats_brute_force(texts, 200, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_random_repeats_in_small_alphabet_match_brute_force(cluster, keep_first):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(60)]
    docs_df = documents(cluster, list(enumerate(texts)))
    actual = found(docs_df, min_bytes=16, keep_first=keep_first, bucket_windows=60)
    assert actual == remove_repeats_brute_force(texts, 16, keep_first)


def test_removal_preserves_first_occurrence_utf8_boundaries_and_other_columns(spark):
    passage = generate_text(60, 0)
    rows = [(5, f"é{passage}é"), (7, f"ĩ{passage}è"), (8, passage), (9, None), (10, "")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, f"x{passage}y"), (9, "same id")])
    )
    deduplicated = repeats.remove_repeats(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = deduplicated.collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        [rows[0], (7, "ĩè"), (9, None), (10, ""), (None, "xy"), (9, "same id")]
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_duplicate_rows_count_as_repeats(spark):
    docs_df = documents(spark, [(1, generate_text(60, 0))] * 2)
    assert [kept_bytes for _, kept_bytes in found(docs_df, keep_first=False)] == [
        b"",
        b"",
    ]


def test_report_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    docs = read_table(spark, data_dir, "documents").collect()
    expected = {
        (
            doc.doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, remove_repeats_brute_force([doc.text for doc in docs], 200, False)
        )
        for size in [len(doc.text.encode())]
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, data_dir).collect()))
        == expected
    )
