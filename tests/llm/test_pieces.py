"""Tests for SentencePiece encoding and decoding, checked against the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stationbook.llm.backtracking import BacktrackingEncoder
from stationbook.llm.pieces import PieceCodec, decode_documents, encode_documents
from stationbook.llm.queries import PIECE_MODEL, piece_digests
from stationbook.llm.tokenizer_files import read_tokenizer_file
from stationbook.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, text_lists
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

FRAGMENTS = [*" ▁\n\rae=-.é漢", "  ", "th", "ing", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def model():
    return read_tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


def apply_bpe_merges(text, scores):
    tokens = list(text)
    while merge_positions := [
        n for n in range(len(tokens) - 1) if tokens[n] + tokens[n + 1] in scores
    ]:
        best = max(merge_positions, key=lambda n: scores[tokens[n] + tokens[n + 1]])
        tokens[best : best + 2] = [tokens[best] + tokens[best + 1]]
    return tokens


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 4)),
    st.text("ab"),
)
def test_backtracking_matches_reference_bpe_for_any_scores_and_ties(scores, text):
    pieces = dict(enumerate({"a": 0, "b": 0, **scores}.items()))
    token_ids = BacktrackingEncoder(pieces).encode(text)
    assert [pieces[token_id][0] for token_id in token_ids] == apply_bpe_merges(
        text, scores
    )


def test_rejects_out_of_vocabulary_character():
    with pytest.raises(ValueError, match="no piece"):
        BacktrackingEncoder({0: ("a", 0), 1: ("aa", 1)}).encode("aaab")


@settings(deadline=None, database=None)
@given(text_lists(FRAGMENTS))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encodes_long_runs_of_one_character(codec, library):
    texts = [char * length for char in " =a" for length in (*range(70), 50_001)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_matches_sentencepiece(codec, library):
    rng = random.Random(3)
    id_pools = [
        range(3),
        range(3, 259),
        [229, 153, 132, 35],
        [259, 264, 28705],
        range(len(library)),
    ]
    sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randrange(7))]
        for _ in range(5_000)
    ]
    decoded = codec.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


def test_sample_corpus_digests_match_sentencepiece(spark, corpus_dir, corpus, library):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, library.encode(text))
        for doc_id, text in collect_rows(corpus, "doc_id", "text")
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    ]
    assert_same_rows(piece_digests(spark, corpus_dir), expected)


def test_edge_case_documents_round_trip(model, library, odd_docs, no_docs):
    encoded_df = encode_documents(odd_docs, model)
    assert collect_rows(encoded_df) == [
        (doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_rows(decode_documents(encoded_df, model)) == [
        (n, text or "") for n, text in EDGE_CASE_ROWS
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert encode_documents(no_docs, model).count() == 0


def test_decode_handles_null_and_out_of_range_ids(spark, model, library):
    rows = [(1, None), (2, [None, 264]), (3, [-1])]
    encoded_df = create_small_dataframe(spark, rows, "doc_id int, ids array<int>")
    unk_text = library.decode([library.unk_id()])
    assert collect_rows(decode_documents(encoded_df, model)) == [
        (1, ""),
        (2, "a"),
        (3, unk_text),
    ]
