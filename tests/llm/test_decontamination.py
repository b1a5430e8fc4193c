import random
import re

import pytest

from starmill.llm import decontamination, queries
from starmill.llm.decontamination import OverlapRule, decontaminate, find_overlaps
from starmill.llm.tables import read_table
from starmill.llm.words import word_splitter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_data_dir


def benchmark(spark, texts):
    return documents(spark, list(enumerate(texts))).toDF("item_id", "text")


def find_overlapping_items(text, items):
    """Return the IDs of items that overlap the text, comparing all windows by brute force."""
    words = re.findall(r"\w+", (text or "").lower())
    matched_ids = set()
    for item_id, item in enumerate(items):
        item = item.split()
        width = min(13, len(item))
        for i in range(len(words) - width + 1):
            for start in range(len(item) - width + 1):
                mismatches = sum(
                    a != b for a, b in zip(words[i : i + width], item[start:])
                )
                if width >= 8 and mismatches <= (2 if width == 13 else 0):
                    matched_ids.add(item_id)
    return matched_ids


@pytest.mark.parametrize("filter_words", [2**22, 1])
def test_edited_passages_match_brute_force_regardless_of_filter_size(
    cluster, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(0)
    items = [generate_text(size, size) for size in (5, 8, 12, 13, 14, 25, 25)]
    texts = list(EDGE_CASE_TEXTS)
    for i in range(300):
        words = rng.choice(items).split()[rng.randint(0, 1) :]
        for _ in range(rng.randint(0, len(words) // 3)):
            words[rng.randrange(len(words))] = "changed"
        passage = ", ".join(words).title()
        texts.append(f"{generate_text(i % 4, -i)} {passage} {generate_text(i % 3, 0)}")

    docs = documents(cluster, list(enumerate(texts)))
    rows = find_overlaps(docs, benchmark(cluster, items)).collect()
    expected = [
        min(find_overlapping_items(text, items), default=None) for text in texts
    ]
    assert {row.doc_id: row.first_item for row in rows} == dict(enumerate(expected))
    assert all(row.contaminated == (row.first_item is not None) for row in rows)
    assert 50 < sum(row.contaminated for row in rows) < 250


def test_seed_extension_preserves_matched_items_and_spans(cluster, monkeypatch):
    rng = random.Random(0)
    base_words = generate_text(18, "stock").split()

    def make_variant(max_edits):
        words = base_words[rng.randint(0, 5) :][: rng.randint(7, 18)]
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(len(words))] = rng.choice(["this", "that"])
        return " ".join(words)

    items = [make_variant(3) for _ in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n % 3, n)} {make_variant(5)} {generate_text(n % 2, 0)}"
            for n in range(300)
        ),
    ]
    tables = documents(cluster, list(enumerate(texts))), benchmark(cluster, items)
    baseline = find_overlaps(*tables).toArrow()
    expected = [
        min(find_overlapping_items(text, items), default=None) for text in texts
    ]
    assert baseline.sort_by("doc_id")["first_item"].to_pylist() == expected
    for skew_threshold in (0, 5):
        monkeypatch.setattr(decontamination, "CROWDED_ROWS", skew_threshold)
        assert_rows_equal(find_overlaps(*tables), baseline)


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    candidate_count = spark.sparkContext.accumulator(0)
    verify = decontamination._verify

    def count_and_verify(batches, rule):
        for batch in batches:
            candidate_count.add(len(batch))
            yield from verify([batch], rule)

    monkeypatch.setattr(decontamination, "_verify", count_and_verify)
    phrase = generate_text(9, "phrase")
    items = [f"{phrase} {generate_text(8, i)}" for i in range(300)]
    texts = [
        items[5],
        *(f"{phrase} {generate_text(8, f'text {i}')}" for i in range(600)),
    ]
    overlaps = find_overlaps(
        documents(spark, list(enumerate(texts))), benchmark(spark, items)
    )
    assert_rows_equal(
        overlaps.filter("contaminated").select("doc_id", "first_item"), [(0, 5)]
    )
    assert 0 < candidate_count.value < len(items) + len(texts)


def test_spans_cover_overlapping_passages_in_long_text(spark):
    item = generate_text(30, "item")
    edited = " ".join(
        "other" if i % 7 == 3 else word for i, word in enumerate(item.split())
    )
    text = f"{generate_text(5, 0)} {item} {generate_text(250_000, 1)} {edited}"
    [row] = find_overlaps(
        documents(spark, [(1, text)]), benchmark(spark, [item])
    ).collect()
    assert [tuple(span) for span in row.overlaps] == [(5, 35), (250_035, 250_065)]
    assert row.overlap_words == 60


def test_drops_only_contaminated_rows_despite_null_or_duplicate_ids(spark):
    item = generate_text(20, 0)
    clean_text = generate_text(20, 1)
    rows = [
        (1, item),
        (1, clean_text),
        (None, item),
        (None, clean_text),
        (2, None),
        (2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = benchmark(spark, [item, item, None, ""]).replace(0, None)
    clean_rows = decontaminate(docs, with_conflicting_columns(items)).collect()
    assert sorted((row[:2] for row in clean_rows), key=str) == [
        rows[1],
        rows[4],
        rows[5],
        rows[3],
    ]
    assert_conflicting_columns_preserved(clean_rows)
    assert decontaminate(docs, benchmark(spark, [])).count() == len(rows)


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("1111111",))


def test_word_splitter_ignores_case_and_punctuation_and_splits_ideographs():
    words = word_splitter().split(["“Élan—VITAL”, 42", "", "élan vital 42 日本"])
    assert words.offsets.tolist() == [0, 3, 3, 8]
    assert words.hashes[:3].tolist() == words.hashes[3:6].tolist()
    assert list(zip(words.starts, words.ends))[:3] == [(1, 5), (6, 11), (14, 16)]


def test_report_flags_all_exact_matches_and_few_other_documents(spark):
    data_dir = get_data_dir("sf0.01")
    items = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    docs = read_table(spark, data_dir, "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    report = queries.benchmark_overlaps(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= len(verbatim_ids) + 3
    )
