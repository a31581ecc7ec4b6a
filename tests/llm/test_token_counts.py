"""Tests that token counts match the tokenizers library."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from stationbook.llm.pretokens import PreTokenizer
from stationbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_counts
from stationbook.llm.token_counts import count_tokens, build_pretoken_vocabulary
from stationbook.llm.tokenizer_files import read_tokenizer_file
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, text_lists
from tests.support.compare import assert_same_rows, collect_rows

FRAGMENTS = [
    " ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "\x85",
    "'",
    "s",
    "re",
    "ll",
    "S",
    "1",
    "²",
    "!",
    "é",
]
SPECIAL_TOKEN = "<|endoftext|>"
SPECIAL_TOKEN_CASES = [
    f"{prefix}{SPECIAL_TOKEN}{suffix}"
    for prefix in ("", "a", " ", "a  ", "'", "<|", SPECIAL_TOKEN)
    for suffix in ("", "a", " a", "  ", "'s", "|>")
]


@pytest.fixture(scope="module")
def tokenizer_json():
    return read_tokenizer_file(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer_json):
    return Tokenizer.from_buffer(tokenizer_json)


@pytest.fixture(scope="module")
def split(tokenizer_json):
    return PreTokenizer(tokenizer_json)


def compute_expected_counts(tokenizer, rows):
    texts = {(doc_id, text or "") for doc_id, text in rows}
    return [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(text_lists(FRAGMENTS))
def test_pretokens_match_reference_tokenizer(split, library, texts):
    pretokens = split(pa.array(texts))
    actual = pretokens.vocabulary.take(pretokens.codes).to_pylist()
    for text, (start, end) in zip(texts, pairwise(pretokens.offsets), strict=True):
        spans = library.pre_tokenizer.pre_tokenize_str(text)
        assert actual[start:end] == [
            text[span_start:span_end] for _, (span_start, span_end) in spans
        ]


def test_sample_corpus_counts_match_reference_tokenizer(
    spark, corpus_dir, corpus, library
):
    expected = compute_expected_counts(library, collect_rows(corpus, "doc_id", "text"))
    assert_same_rows(
        token_counts(spark, corpus_dir), [(*row, row[2] > 1024) for row in expected]
    )


@pytest.mark.parametrize("frequent", [0, 5, 100_000])
def test_edge_case_counts_match_reference_on_both_join_paths(
    spark, tokenizer_json, library, odd_docs, as_if_large, frequent
):
    extra_rows = list(
        enumerate(
            [*SPECIAL_TOKEN_CASES, SPECIAL_TOKEN[:5], SPECIAL_TOKEN[5:], "x" * 9_000],
            start=5,
        )
    )
    docs = odd_docs.unionByName(
        make_documents_df(spark, extra_rows), allowMissingColumns=True
    )
    counts_df = count_tokens(docs, tokenizer_json, frequent)
    assert_same_rows(
        counts_df, compute_expected_counts(library, EDGE_CASE_ROWS + extra_rows)
    )


def test_vocabulary_has_one_row_per_distinct_pretoken(spark, tokenizer_json, library):
    docs = make_documents_df(spark, [(1, "to zugzwang to zugzwang"), (2, " zugzwang")])
    rare_word_row = (" zugzwang", 3, len(library.encode(" zugzwang")))
    assert_same_rows(
        build_pretoken_vocabulary(docs, tokenizer_json),
        [("to", 1, 1), (" to", 1, 1), rare_word_row],
    )


def test_empty_input_returns_no_rows(tokenizer_json, no_docs):
    assert count_tokens(no_docs, tokenizer_json).count() == 0


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, read_tokenizer_file(WORD_TOKENIZER))
