"""Shared sample corpus and edge-case document fixtures for the training-data operator tests."""

import pytest

from stationbook.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus_dir(samples_dir):
    """The sample corpus directory: 1,000 realistic documents, some of them labelled."""
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="session")
def labels(spark, corpus_dir):
    return read_table(spark, corpus_dir, "labels")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, empty and very long texts, duplicates and conflicting column names."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
