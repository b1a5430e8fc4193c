import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmill.llm import queries
from starmill.llm.convnet import PADDING_ID, ByteConvNet, ConvNetConfig, ByteWindows
from starmill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from starmill.llm.quality import fit_quality_model, score_quality
from starmill.llm.sampling import SampleLimit, draw_balanced_sample
from starmill.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir

FAST_TRAINING_CONFIG = ConvNetConfig(steps=80)
ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ", "cyrillic": "абвгдежз"}


def test_windows_cover_every_receptive_field():
    config = ConvNetConfig(window_bytes=12)
    texts = [bytes(range(size)) for size in (0, 3, 12, 13, 20, 21, 200)]
    windows = ByteWindows(pa.array(texts), config)
    for text, rows in zip(
        texts, np.split(np.vstack([*windows.batches()]), windows.firsts[1:])
    ):
        unpadded = [bytes(row[row != PADDING_ID].tolist()) for row in rows]
        assert unpadded and all(window in text for window in unpadded)
        assert all(
            any(text[i : i + 5] in window for window in unpadded)
            for i in range(len(text))
        )


def test_gradients_match_finite_differences():
    network = ByteConvNet(
        3, ConvNetConfig(window_bytes=16, filters_per_width=3, embedding_size=4)
    )
    network._weights = [weights.astype(float) for weights in network._weights]
    windows = ByteWindows(pa.array(["a first window", "short"]), network.design)
    labels = np.array([2, 0])

    def loss():
        return -np.log(network.probabilities(windows)[[0, 1], labels]).mean()

    for weights, gradient in zip(
        network._weights, network.gradients(*windows.batches(), labels)
    ):
        step = np.random.default_rng(0).normal(scale=1e-7, size=weights.shape) * (
            gradient != 0
        )
        loss_before = loss()
        weights += step
        assert loss() - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(n, generate_text(20, n)) for n in range(2_000)]
    label = (F.col("doc_id") % 10 == 0).alias("label")

    def draw_sample(num_partitions, limit):
        docs = documents(spark, rows, num_partitions)
        return draw_balanced_sample(docs, docs.select("doc_id", label), limit)

    sample = draw_sample(2, SampleLimit(rows=200))
    assert sample == draw_sample(5, SampleLimit(rows=200))
    assert len(sample.labels) == 200 and 70 < sum(sample.labels) < 130
    assert sample.class_sizes == {True: 200, False: 1_800}
    assert (
        4_500
        < sum(map(len, draw_sample(2, SampleLimit(bytes=5_000)).texts.to_pylist()))
        <= 5_000
    )


def test_language_detection_uses_full_text_and_requires_letters(spark):
    names = list(ALPHABETS)
    rows = [
        (n, generate_text(40, n, ALPHABETS[names[n % 3]]), names[n % 3])
        for n in range(60)
    ]
    rows += [(None, "abc", "none"), (61, None, "none"), (62, "abc", None), rows[0]]
    train_docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(
        with_conflicting_columns(train_docs), design=FAST_TRAINING_CONFIG
    )
    assert model.languages == sorted(names)

    mostly_greek = f"{generate_text(2_000, 0, ALPHABETS['latin'])} {generate_text(20_000, 0, ALPHABETS['greek'])}"
    segments = (
        generate_text(500, 1, alphabet).encode()[:2_000]
        for alphabet in ALPHABETS.values()
    )
    mixed = b" ".join(segments).decode(errors="ignore")
    texts = [*EDGE_CASE_TEXTS[:3], "12 34 !!", mostly_greek, "АБВ ГДЕЖ ЗАБ", mixed]
    docs = with_conflicting_columns(
        documents(spark, list(enumerate(texts)))
    ).withColumn("score", F.lit("mine"))
    predictions = sorted(identify_languages(docs, model).collect())
    assert [row.lang_pred for row in predictions[:6]] == [
        *["und"] * 4,
        "greek",
        "cyrillic",
    ]
    assert [row.score for row in predictions[:4]] == [0] * 4 and 0.3 < predictions[
        -1
    ].score < 0.5
    filtered_rows = sorted(filter_by_language(docs, model).collect())
    assert [(row.doc_id, row.score) for row in filtered_rows] == [
        (4, "mine"),
        (5, "mine"),
    ]
    assert_conflicting_columns_preserved(filtered_rows)

    untrained_predictions = identify_languages(
        docs, fit_language_model(train_docs.limit(0))
    )
    assert {(row.lang_pred, row.score) for row in untrained_predictions.collect()} == {
        ("und", 0)
    }


def test_quality_score_uses_full_text(spark):
    junk_chars = "#$%!|"
    docs = documents(
        spark,
        [
            (n, generate_text(80, n) if n % 4 else generate_text(80, n, junk_chars))
            for n in range(80)
        ],
    )
    rows = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (999, 0),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )
    model = fit_quality_model(
        with_conflicting_columns(docs), labels, design=FAST_TRAINING_CONFIG
    )

    texts = [
        generate_text(30_000, 0),
        f"{generate_text(500, 0)} {generate_text(30_000, 1, junk_chars)}",
        *EDGE_CASE_TEXTS,
    ]
    test_docs = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    scored_rows = sorted(score_quality(test_docs, model).collect())
    clean_score, junk_score, null_score, empty_score, *other_scores = (
        row.score for row in scored_rows
    )
    assert clean_score > 0.9 and junk_score < 0.1 and null_score == empty_score
    assert all(0 <= score <= 1 for score in (null_score, *other_scores))
    assert_conflicting_columns_preserved(scored_rows)

    untrained_scores = score_quality(
        test_docs, fit_quality_model(docs.limit(0), labels.limit(0))
    )
    assert {row.score for row in untrained_scores.collect()} == {0.5}


def compute_held_out_recalls(report, labels, pred_col, fold, num_folds):
    """Return the per-class recall on the held-out documents."""
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % num_folds == fold) for r in report
    )
    pairs = [
        (labels[r.doc_id], r[pred_col])
        for r in report
        if r.held_out and r.doc_id in labels
    ]
    class_counts = Counter(label for label, _ in pairs)
    return [
        pairs.count((label, label)) / total for label, total in class_counts.items()
    ]


def test_language_classifier_has_high_held_out_recall(spark):
    data_dir = get_data_dir("sf0.1")
    labels = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "lang").collect()
    )
    report = queries.document_languages(spark, data_dir).collect()
    assert len(report) == len(labels)
    assert min(compute_held_out_recalls(report, labels, "lang_pred", 2, 4)) > 0.95


def test_quality_classifier_has_high_held_out_recall(spark):
    data_dir = get_data_dir("sf0.1")
    labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    report = queries.quality_scores(spark, data_dir).collect()
    assert min(compute_held_out_recalls(report, labels, "predicted", 0, 5)) > 0.95
