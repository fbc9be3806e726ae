"""Test token counts and SentencePiece IDs against the reference tokenizer libraries."""

import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starcast.llm import queries
from starcast.llm.arrays import lengths_to_offsets
from starcast.llm.pretokens import PreTokenizer
from starcast.llm.sentence_pieces import PieceModel, decode, encode
from starcast.llm.tables import tokenizer_path
from starcast.llm.token_counts import count_tokens
from tests.helpers import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    fast_hypothesis_settings,
    make_rows_with_bad_ids,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  ''\n\t\r\x85\xa0\x1c▁.a1é²s",
    "ll",
    "re",
    "the",
    "ing",
    "    ",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
    "".join
)
LONG_TEXTS = [
    generate_text(0, 150_000),
    " " * 20_000 + "a" * 20_000 + generate_text(1, 3_000).replace(" ", ""),
]


@pytest.fixture(scope="module")
def byte_file():
    return tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def byte_library(byte_file):
    return Tokenizer.from_file(byte_file)


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(
        tokenizer_path(queries.PIECE_TOKENIZER), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path(queries.PIECE_TOKENIZER))


@fast_hypothesis_settings
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_pretokens_match_reference(byte_library, texts):
    pretokens, offsets = PreTokenizer(["<|endoftext|>"]).split(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = []
        for segment in text.split("<|endoftext|>"):
            spans = byte_library.pre_tokenizer.pre_tokenize_str(segment)
            expected += [*(segment[a:b] for _, (a, b) in spans), "<|endoftext|>"]
        assert pretokens[start:end].to_pylist() == expected[:-1]


@pytest.mark.parametrize("frequent", [0, 50])
def test_token_counts_match_reference_on_edge_case_rows(
    documents, byte_file, byte_library, frequent
):
    texts = [*LONG_TEXTS, *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(make_rows_with_bad_ids(texts)), "n_tokens", "pretoken"
    )
    expected = [
        (n, len((t or "").encode()), len(byte_library.encode(t or "")))
        for n, t in enumerate(texts)
    ]
    assert_rows(count_tokens(docs, byte_file, frequent), expected)


def test_token_counts_match_reference_on_sample_data(
    spark, small_tables, sample_texts, byte_library
):
    counts = [len(byte_library.encode(text)) for text in sample_texts]
    expected = [
        (n, len(sample_texts[n].encode()), c, c > 1024) for n, c in enumerate(counts)
    ]
    assert_rows(queries.document_token_counts(spark, small_tables), expected)


def test_rejects_tokenizer_with_normalizer(documents):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(["a"]), tokenizer_path("word_bpe_49k.json"))


@fast_hypothesis_settings
@given(st.lists(TEXTS, min_size=1, max_size=4), st.sampled_from([1, 1, 40]))
def test_piece_ids_match_reference(model, piece_library, texts, repeats):
    texts = [text * repeats for text in texts]
    ids, offsets = model.encode(pa.array(texts))
    assert [
        sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
    ] == piece_library.encode(texts)


@fast_hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 300) | st.sampled_from([1, 2, 198, 172, 28705])))
)
def test_decoding_arbitrary_ids_matches_reference(model, piece_library, sequences):
    ids = np.array([i for sequence in sequences for i in sequence], int)
    texts = model.decode(ids, lengths_to_offsets(np.array([*map(len, sequences)], int)))
    assert texts.to_pylist() == [
        piece_library.decode(sequence) for sequence in sequences
    ]


def test_encodes_and_decodes_edge_case_rows_independently(
    documents, model, piece_library
):
    rows = make_rows_with_bad_ids([*LONG_TEXTS, *EDGE_CASE_TEXTS])
    encoded = encode(with_conflicting_columns(documents(rows), "ids", "n"), model)
    expected = [(doc_id, piece_library.encode(text or "")) for doc_id, text in rows]
    assert_rows(encoded, [(doc_id, len(ids), ids) for doc_id, ids in expected])
    assert_rows(
        decode(encoded, model), [(i, piece_library.decode(ids)) for i, ids in expected]
    )


def test_decode_skips_null_ids(table, model):
    encoded = table([(1, None), (2, [None, 272])], "doc_id bigint, ids array<int>")
    assert_rows(decode(encoded, model), [(1, ""), (2, "the")])


def test_digests_match_reference_on_sample_data(
    spark, small_tables, sample_texts, piece_library
):
    def compute_length_and_digests(ids):
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            piece_library.decode(ids).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (n, *compute_length_and_digests(ids))
        for n, ids in enumerate(piece_library.encode(sample_texts))
    ]
    assert_rows(queries.sentence_piece_digests(spark, small_tables), expected)


def test_handles_empty_input(documents, byte_file, model):
    assert_rows(count_tokens(documents([]), byte_file), [])
    assert_rows(decode(encode(documents([]), model), model), [])
