"""Count tokens per document without tokenizing full documents.

Pre-tokens repeat heavily across a corpus, so each distinct pre-token is tokenized once and only
its piece count is stored. The counts are joined to each document's pre-token frequencies and
summed. Word frequencies make the join key highly skewed, so the join is split in two: a bounded
set of the most frequent pre-tokens is joined map-side, and only the remaining rare pre-tokens
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.llm.memory import releasing
from stationbook.llm.pretokens import PreTokenizer
from stationbook.llm.scratch import scratch_space
from stationbook.llm.text import hash_strings, text_slices
from stationbook.llm.tokenizer_files import load_tokenizer
from stationbook.session import checkpoint_dataframe

FREQUENT_PRETOKENS = 250_000

# Longer pre-tokens are treated as rare, keeping the lookup table sent to each task under 20 MB.
_MAX_FREQUENT_PRETOKEN_BYTES = 64
_HISTOGRAM_BINS_PER_DOUBLING = 8
# A task flushes its partial counts once it has buffered this many rows.
_COUNT_BUFFER_ROWS = 500_000

# The key of an input row, and the schema of the terms summed into its token count.
_DOCUMENT_KEY = ("doc_id", "text_hash")
_TERMS_SCHEMA = "doc_id bigint, text_hash bigint, pretoken string, times bigint, n_bytes bigint, tokens bigint"


def count_tokens(
    docs: DataFrame, tokenizer_json: bytes, frequent_pretokens: int = FREQUENT_PRETOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a byte-level tokenizer.

    No special tokens are added; any already in the text count as 1 each. Null text is treated as
    empty. Rows with a null ``doc_id`` are kept, and rows with the same id and text are deduplicated.
    ``frequent_pretokens`` affects the execution plan but not the counts.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    with scratch_space(docs.sparkSession, "token-counts") as scratch:
        vocabulary = scratch.table(build_pretoken_vocabulary(texts, tokenizer_json))
        frequent = _collect_frequent_pretokens(vocabulary, frequent_pretokens)
        to_terms = partial(
            _compute_document_terms, PreTokenizer(tokenizer_json), frequent
        )
        return checkpoint_dataframe(
            _sum_token_counts(
                scratch.table(texts.mapInArrow(to_terms, _TERMS_SCHEMA)), vocabulary
            )
        )


def build_pretoken_vocabulary(docs: DataFrame, tokenizer_json: bytes) -> DataFrame:
    """Return each distinct ``pretoken`` with its frequency (``uses``) and token count (``pieces``)."""

    @F.arrow_udf("bigint")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for pretokens in batches:
            tokenizer = tokenizer or load_tokenizer(tokenizer_json)
            encodings = tokenizer.encode_batch_fast(
                pretokens.to_pylist(), add_special_tokens=False
            )
            yield pa.array(map(len, encodings), pa.int64())

    return (
        docs.select("text")
        .mapInArrow(
            partial(_count_pretokens, PreTokenizer(tokenizer_json)),
            "pretoken string, uses bigint",
        )
        .groupBy("pretoken")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("pieces", count_pieces("pretoken"))
    )


def _collect_frequent_pretokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` pre-tokens with piece counts, using a frequency histogram cutoff."""
    candidates = vocabulary.filter(
        (F.octet_length("pretoken") <= _MAX_FREQUENT_PRETOKEN_BYTES)
        & (F.col("uses") > 1)
    )
    frequency_bin = F.floor(F.log2("uses") * _HISTOGRAM_BINS_PER_DOUBLING)
    histogram = sorted(
        candidates.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(bin_count for _, bin_count in histogram)
    cutoff_bin = next(
        (row[0] for row, total in zip(histogram, cumulative_counts) if total > limit), 0
    )
    return (
        candidates.filter(frequency_bin > cutoff_bin)
        .select("pretoken", "pieces")
        .toArrow()
    )


@releasing
def _count_pretokens(
    split: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial pre-token occurrence counts for one partition."""

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        by_pretoken = pa.concat_tables(partial_counts).group_by(
            "pretoken", use_threads=False
        )
        summed = by_pretoken.aggregate([("uses", "sum")])
        return summed.rename_columns({"uses_sum": "uses"}).to_batches()

    buffer: list[pa.Table] = []
    for batch in batches:
        for _, texts in text_slices(batch["text"]):
            words = split(texts)
            buffer.append(
                pa.table(
                    {"pretoken": words.vocabulary, "uses": np.bincount(words.codes)}
                )
            )
            if sum(map(len, buffer)) >= _COUNT_BUFFER_ROWS:
                yield from merge_counts(buffer)
                buffer.clear()
    if buffer:
        yield from merge_counts(buffer)


@releasing
def _compute_document_terms(
    split: PreTokenizer, frequent: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each document, yield a subtotal row for frequent pre-tokens and a row per rare one."""
    # The trailing 0 is a sentinel for pre-tokens missing from the lookup table.
    piece_lookup = np.append(frequent["pieces"].to_numpy(), 0)
    column_names = [*_DOCUMENT_KEY, "pretoken", "times", "n_bytes", "tokens"]
    for batch in batches:
        for rows, texts in text_slices(batch["text"]):
            words = split(texts)
            text_indices, codes, counts = words.frequencies()
            lookup_indices = (
                pc.index_in(words.vocabulary, frequent["pretoken"])
                .fill_null(-1)
                .to_numpy()
            )
            piece_counts = piece_lookup[lookup_indices][codes]
            key_columns = [
                batch["doc_id"][rows],
                pa.array(hash_strings(texts).view(np.int64)),
            ]

            token_counts = np.bincount(
                text_indices, counts * piece_counts, len(texts)
            ).astype(np.int64)
            byte_lengths = pc.binary_length(texts).cast(pa.int64())
            null_columns = [
                pa.nulls(len(texts), pa.string()),
                pa.nulls(len(texts), pa.int64()),
            ]
            yield pa.record_batch(
                [*key_columns, *null_columns, byte_lengths, token_counts], column_names
            )

            rare_indices = np.flatnonzero(piece_counts == 0)
            rare_keys = [
                column.take(text_indices[rare_indices]) for column in key_columns
            ]
            rare_pretokens = words.vocabulary.take(codes[rare_indices])
            nulls = pa.nulls(len(rare_indices), pa.int64())
            yield pa.record_batch(
                [*rare_keys, rare_pretokens, counts[rare_indices], nulls, nulls],
                column_names,
            )


def _sum_token_counts(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join rare pre-tokens to their piece counts and sum per document. Spark handles skew here."""
    frequent_counts = terms.filter(F.isnull("pretoken")).select(
        *_DOCUMENT_KEY, "tokens", "n_bytes"
    )
    rare_counts = terms.join(vocabulary, "pretoken").select(
        *_DOCUMENT_KEY, (F.col("times") * F.col("pieces")).alias("tokens")
    )
    totals = (
        frequent_counts.unionByName(rare_counts, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.max("n_bytes"), F.sum("tokens"), F.count("n_bytes"))
        .toDF(*_DOCUMENT_KEY, "n_bytes", "tokens", "repeats")
    )
    return totals.select(
        "doc_id", "n_bytes", F.expr("tokens div repeats").alias("n_tokens")
    )
