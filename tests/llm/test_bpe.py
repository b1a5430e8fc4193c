import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import bpe, queries
from starmill.llm.perfect_hash import PerfectHash
from starmill.llm.piece_cache import PieceCache
from starmill.llm.pretokens import STANDARD_PATTERN, PatternSplitter, splitter_for
from starmill.llm.tables import BPE_RANKS_FILE, read_table, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    codec,
    documents,
    library_encoding,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("'' strevmldS1² \n\t \x1c.é日🙂", max_size=25), max_size=6
)


@settings(deadline=None)
@given(
    st.lists(st.binary(min_size=1, max_size=4), min_size=2, max_size=300, unique=True)
)
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(keys):
    count = len(keys) // 2
    table = PerfectHash(pa.array(keys[:count]))
    assert sorted(table.slots(pa.array(keys[:count]))) == list(range(count))
    assert table.find(pa.array(keys)).tolist() == [
        *range(count),
        *[-1] * (len(keys) - count),
    ]


@settings(deadline=None, max_examples=500)
@given(EDGE_CASE_TEXT_LISTS)
def test_standard_splitter_matches_regex_splitter(texts):
    texts = pa.array(texts, pa.string())
    expected = PatternSplitter(STANDARD_PATTERN).split(texts)
    assert (
        splitter_for(STANDARD_PATTERN).split(texts).to_pylist() == expected.to_pylist()
    )


@settings(deadline=None, max_examples=200)
@given(
    EDGE_CASE_TEXT_LISTS
    | st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"])), max_size=4)
)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    ids = codec().encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library_encoding().encode_ordinary(text) for text in texts
    ]
    assert codec().decode(ids).to_pylist() == [text.encode() for text in texts]


def test_codec_uses_custom_split_pattern():
    pattern = r"\p{N}{1,3}| ?\p{L}+|\s|\S"
    text = "In 1234567 words, it's done."
    custom_codec = bpe.load_codec(get_tokenizer_path(BPE_RANKS_FILE), pattern)
    expected = library_encoding(pattern).encode_ordinary(text)
    assert custom_codec.encode(pa.array([text])).to_pylist() == [expected]


def test_decode_raises_on_unknown_token_id():
    with pytest.raises(IndexError):
        codec().decode(pa.array([[codec().size]]))


def test_cache_returns_correct_ids_at_capacity():
    def tokenize(pieces):
        return pa.array(
            [list(piece) for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache = PieceCache(capacity_bytes=500)
    for seed in range(20):
        numbers = np.random.default_rng(seed).permutation(60)[:25]
        pieces = pa.array([b"%d" % number for number in numbers])
        assert cache.ids_of(pieces, tokenize) == tokenize(pieces)


def test_edge_case_long_and_duplicate_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "ab" * 20_000, " " * 5_000, generate_text(50_000, 0)]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    )
    rows = bpe.decode(bpe.encode(docs, codec()), codec()).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row.ids == library_encoding().encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert_conflicting_columns_preserved(rows)


def test_report_matches_tiktoken(spark):
    data_dir, expected = get_data_dir("sf0.01"), set()
    for doc in read_table(spark, data_dir, "documents").collect():
        ids = library_encoding().encode_ordinary(doc.text)
        digests = (
            hashlib.sha256(text.encode())
            for text in (",".join(map(str, ids)), doc.text)
        )
        expected.add(
            (doc.doc_id, len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert (
        set(map(tuple, queries.byte_pair_round_trip(spark, data_dir).collect()))
        == expected
    )
