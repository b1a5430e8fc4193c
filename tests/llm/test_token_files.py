import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm import queries
from starmill.llm.document_tokenizer import DocumentTokenizer
from starmill.llm.tables import WORD_TOKENIZER_FILE, read_table, get_tokenizer_path
from starmill.llm.token_files import TokenReader, read_index, read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir

EDGE_CASE_FRAGMENTS = [
    *"as'.!,)1 \n\x0b\x1c\xa0\u0301\u0338éΣ",
    "The",
    "ll",
    "<|endoftext|>",
]


def encode_with_reference_tokenizer(name, texts, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.fixture(scope="module")
def by_word_and_whole():
    return [
        DocumentTokenizer(get_tokenizer_path(WORD_TOKENIZER_FILE), 2, by_word)
        for by_word in (True, False)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(by_word_and_whole, texts):
    per_word_output, full_text_output = (
        tokenizer.serialize(pa.array(texts, pa.string()))
        for tokenizer in by_word_and_whole
    )
    assert per_word_output == full_text_output


@pytest.mark.parametrize(
    "name, end_id, by_word",
    [(WORD_TOKENIZER_FILE, 2, True), ("byte_bpe_50k.json", 70_000, False)],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    cluster, tmp_path, name, end_id, by_word
):
    rows = [
        (-5, generate_text(20_000, 0)),
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "twice")] * 2,
        (None, "z"),
    ]
    tokenizer = DocumentTokenizer(get_tokenizer_path(name), end_id, by_word)
    output_dir = str(tmp_path / "token files")
    write_tokens(
        with_conflicting_columns(documents(cluster, rows)), output_dir, tokenizer
    )

    expected = encode_with_reference_tokenizer(name, [text for _, text in rows], end_id)
    start_offsets = accumulate(map(len, expected), initial=0)
    actual = sorted(
        read_tokens(cluster, output_dir).collect(), key=lambda row: row.start
    )
    assert list(map(tuple, actual)) == list(
        zip([doc_id for doc_id, _ in rows], start_offsets, expected)
    )

    filtered_index_df = read_index(cluster, output_dir).filter("doc_id in (3, 4, 8)")
    tokens_by_doc_id = {
        row.doc_id: row.ids
        for row in read_tokens(cluster, output_dir, filtered_index_df).collect()
    }
    assert tokens_by_doc_id == {doc_id: expected[doc_id + 1] for doc_id in (3, 4, 8)}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_text_needs_no_compression_dictionary(spark, tmp_path, rows):
    tokenizer = DocumentTokenizer(
        get_tokenizer_path(WORD_TOKENIZER_FILE), 2, by_word=True
    )
    write_tokens(documents(spark, rows), str(tmp_path), tokenizer)
    assert [row.ids for row in read_tokens(spark, str(tmp_path)).collect()] == [
        [2]
    ] * len(rows)
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), str(tmp_path), tokenizer)


def test_dataset_matches_reference_tokenizer_and_supports_random_access(
    spark, tmp_path
):
    data_dir = get_data_dir("sf0.001")
    docs = read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    expected = encode_with_reference_tokenizer(
        WORD_TOKENIZER_FILE, [doc.text for doc in docs], 2
    )
    report = sorted(
        queries.token_dataset(spark, data_dir, root=str(tmp_path)).collect()
    )
    assert list(map(tuple, report)) == [
        (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc, ids, start in zip(
            docs, expected, accumulate(map(len, expected), initial=0)
        )
    ]

    index = sorted(read_index(spark, str(tmp_path)).collect())
    assert sum(entry.length for entry in index) < 0.7 * 2 * sum(map(len, expected))
    entry = index[77]
    token_ids = TokenReader(str(tmp_path)).document(
        entry.shard, entry.offset, entry.length
    )
    assert token_ids.tolist() == expected[77]

    # Deliberately corrupt the compression dictionary.
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        TokenReader(str(tmp_path))
