"""Check on a synthetic corpus that each pipeline stage affects only its target documents."""

import pytest

import corpus_pipeline
from starmill.llm import queries
from starmill.llm.corpus import checkpoint_step
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    library_encoding,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(30, "item")
PASSAGE = generate_text(80, "passage")
LONG = generate_text(30_000, "long")

CLEAN_DOCS = {
    **{n: generate_text(150, n) for n in range(20)},
    **{n: generate_text(150, n, "αβγδεζηθικλμ") for n in range(20, 40)},
    40: LONG,
    41: f"{generate_text(100, 41)}<{PASSAGE}>",
    None: generate_text(100, "no id"),
}
REJECTED_DOCS_BY_STAGE = {
    "language_id": {50: None, 51: "", 52: "12 + 34"},
    "simhash_near_dedup": {60: CLEAN_DOCS[0].upper(), 61: f"{LONG} and more"},
    "suffix_array_dedup": {70: PASSAGE},
    "decontamination": {80: f"{generate_text(100, 80)} {ITEM.title()}."},
}
DOCS_TO_TRIM = {71: f"{generate_text(100, 71)}[{PASSAGE}]"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = spark.createDataFrame(
        [(1, ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_stages_remove_target_documents_and_keep_clean_documents(spark, folder):
    texts = (
        CLEAN_DOCS
        | DOCS_TO_TRIM
        | {
            n: text
            for cases in REJECTED_DOCS_BY_STAGE.values()
            for n, text in cases.items()
        }
    )
    languages = dict.fromkeys(range(20), "latin") | dict.fromkeys(
        range(20, 40), "greek"
    )
    rows = [
        (n, text, languages.get(n), None, text and len(text) or 0)
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[1]], DOCUMENT_SCHEMA)
    )
    input_dtypes = docs_df.dtypes

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = checkpoint_step(stage(spark, docs_df, folder))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes
        assert_conflicting_columns_preserved(output_rows)
        assert (
            texts.keys() - {row.doc_id for row in output_rows}
            == REJECTED_DOCS_BY_STAGE[name].keys()
        )
        texts = {row.doc_id: row.text for row in output_rows}

    assert len(output_rows) == len(texts) and all(
        row.n_chars == len(row.text) for row in output_rows
    )
    assert texts == CLEAN_DOCS | {71: DOCS_TO_TRIM[71].replace(PASSAGE, "")}
    encoded = {row.doc_id: row for row in encode(spark, docs_df, folder).collect()}
    assert encoded.keys() == texts.keys() and all(
        row.round_trip_ok for row in encoded.values()
    )
    assert all(
        encoded[n].ids == library_encoding().encode_ordinary(texts[n]) for n in texts
    )


def test_pipeline_retains_most_sample_documents_without_duplicates(spark):
    encoded = corpus_pipeline.run(spark, get_data_dir("sf0.001")).collect()
    assert 160 < len({tuple(row.ids) for row in encoded}) == len(encoded) < 190


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "benchmark", "labels", "embeddings"):
        df = spark.read.parquet(f"{get_data_dir('sf0.001')}/{name}.parquet")
        df.limit(0).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.benchmark_overlaps,
        queries.repeated_passages,
        queries.quality_scores,
        queries.byte_pair_round_trip,
        queries.nearest_embeddings,
        queries.document_languages,
        queries.token_dataset,
        queries.license_matches,
        queries.near_duplicates,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []
