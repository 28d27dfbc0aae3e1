"""Tests that encoding and decoding match the sentencepiece library exactly."""

import hashlib

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, rows, read_table_rows
from tillroll.llm import queries
from tillroll.llm.pieces import PieceModel, decode, encode
from tillroll.llm.texts import resolve_tokenizer_path

LONG_WORDS = [
    "a" * 5_001,
    " " * 3_000 + "x",
    "=-" * 700,
    prose(900, 1).replace(" ", ""),
    "見本" * 99,
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path("piece_bpe_32k.model"))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("  aaet=.\n▁", max_size=200), min_size=1, max_size=5)
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 275) | st.sampled_from([0, 1, 28705, 31999])),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(model, library, id_lists):
    actual = model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert actual == [library.decode(ids) if ids else "" for ids in id_lists]


def test_edge_case_long_and_duplicate_texts_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *LONG_WORDS,
        *(" " * n for n in range(40)),
        prose(50_000, 2),
    ]
    docs_df = documents(spark, texts)
    decoded_df = decode(
        with_conflicting_columns(encode(docs_df.union(docs_df), model)), model
    )
    assert row_multiset(decoded_df) == {
        (doc_id, tuple(library.encode(text or "")), (text or "").replace("▁", " ")): 2
        for doc_id, text in enumerate(texts)
    }


def test_decode_handles_null_arrays_invalid_ids_and_empty_input(spark, model):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, array(NULL, 99999)) AS t(doc_id, ids)"
    )
    assert sorted(rows(decode(ids_df, model).select("text"))) == [("",), (" ⁇  ⁇ ",)]
    assert rows(decode(encode(documents(spark, []), model), model)) == []


def test_documents_table_digests_match_sentencepiece(spark, small_dir, library):
    def compute_digests(text):
        ids = library.encode(text)
        payloads = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_table_rows(small_dir, "documents")
    ]
    assert sorted(rows(queries.piece_digests(spark, small_dir))) == sorted(expected)
