"""Synthetic documents and embeddings, and reference implementations for operator tests."""

import random

import duckdb
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationbook.session import create_small_dataframe

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
_CONFLICTING_COLUMN_NAMES = (
    "score finding guess strength summary node root group tile load part shard ids start draw "
    "kept rank n_tokens component_id print_high _word _bits"
).split()


def generate_text(seed, num_words=60, syllables=_SYLLABLES):
    """Generate deterministic text of pseudo-words in ten-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 10]) for start in range(0, num_words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


LONG_TEXT = generate_text("long", 400_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "12 + 30 = 42!"),
    (5, generate_text("repeated")),
    (5, generate_text("repeated")),
    (6, generate_text("repeated")),
    (None, generate_text("no id")),
    (-(2**63), "Ünïcödé İ ß 漢字 😀 é \x00    \U0010ffff"),
    (2**63 - 1, LONG_TEXT),
]


def text_lists(fragments):
    """Return a Hypothesis strategy for lists of texts, arbitrary or built from ``fragments``."""
    fragment_texts = st.lists(st.sampled_from(fragments), max_size=40).map("".join)
    return st.lists(st.text() | fragment_texts, min_size=1)


def make_documents_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def make_embeddings_df(spark, rows):
    """Create an embeddings DataFrame from (id, vector) pairs. Vectors may be NumPy arrays."""
    converted_rows = [
        (vec_id, vec.tolist() if hasattr(vec, "tolist") else vec)
        for vec_id, vec in rows
    ]
    return create_small_dataframe(
        spark, converted_rows, "vec_id bigint, embedding array<float>"
    )


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the documents table in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create("documents")
        return connection.sql(sql).fetchall()
