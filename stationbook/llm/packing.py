"""Pack documents into training sequences of several context sizes.

Each document is tokenized once and split into chunks no longer than the largest window. Chunks are
hash-partitioned into shards of bounded size, which mixes the sources and spreads very long
documents and heavily duplicated rows across many tasks. Within a shard, each chunk is assigned to
the smallest tier that fits it, tiers are packed from longest to shortest, and gaps are filled from
shorter tiers. Finally, the windows of each tier are grouped into training steps with equal token
counts and balanced attention cost. Token ids are shuffled once, and the result does not depend on
the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from stationbook.llm.memory import release_memory, releasing
from stationbook.llm.selection import split_by_bitmap
from stationbook.llm.text import text_slices
from stationbook.llm.tiers import balance_steps, fill_windows
from stationbook.llm.tokenizer_files import load_tokenizer
from stationbook.llm.tokens import build_text_encoder
from stationbook.session import checkpoint_dataframe

# Token ids are stored as unsigned 32-bit little-endian integers.
ID_TYPE = np.dtype("<u4")

# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
_ROW_BYTES = 32

_CHUNK_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, doc_tokens bigint, ids binary"
)
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, step_id bigint, window int, attention_cost bigint, ids binary, "
    "pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """End-of-document token id, context window sizes and tokens per training step."""

    end_id: int
    tiers: tuple[int, ...] = (512, 1024, 2048)
    step_tokens: int = 16_384
    # Approximate bytes of text per shard. Each shard leaves one window partially filled.
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError(
                f"tiers must be positive and ascending, but are {self.tiers}"
            )


def pack_documents(
    docs: DataFrame, tokenizer_json: bytes, plan: PackingConfig
) -> DataFrame:
    """Return one row per packed sequence, with its token ``ids`` and source document ``pieces``.

    ``window`` is the tier size, and sequences with the same ``step_id`` form one training step.
    Sequence and step ids are unique but not consecutive. A null or empty text yields only the
    end-of-document token. Every row is packed, including duplicates and rows with a null ``doc_id``.
    """
    texts, total_bytes = _measure_and_salt(
        docs.select(F.col("doc_id").cast("bigint"), "text"), plan
    )
    num_shards = max(math.ceil(total_bytes / plan.shard_bytes), 1)
    num_tasks = min(num_shards, _get_shuffle_partitions(docs))
    max_token_id = max(load_tokenizer(tokenizer_json).get_vocab_size() - 1, plan.end_id)
    shuffle_dtype = np.min_scalar_type(max_token_id).newbyteorder("<")

    def pack_shard(chunks: pa.Table) -> pa.Table:
        sequences = _pack_shard(chunks, plan, shuffle_dtype)
        release_memory()
        return sequences

    return (
        texts.mapInArrow(
            partial(_tokenize_and_chunk, tokenizer_json, plan, shuffle_dtype),
            _CHUNK_SCHEMA,
        )
        .withColumn(
            "shard",
            F.pmod(F.xxhash64("doc_id", "start", "ids", "copy"), F.lit(num_shards)),
        )
        .drop("copy")
        .withColumn("task", (F.col("shard") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "shard")
        .applyInArrow(pack_shard, _SEQUENCE_SCHEMA)
    )


def explode_document_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece, with its slice of the token ``ids``.

    ``start`` is the piece's token offset in the document, and ``offset`` is its token offset in the
    sequence.
    """
    piece_bytes = F.substring("ids", F.col("offset") * 4 + 1, F.col("length") * 4)
    pieces = sequences.select(
        "sequence_id", "step_id", "window", "ids", F.inline("pieces")
    )
    return pieces.withColumn("ids", piece_bytes)


def _measure_and_salt(texts: DataFrame, plan: PackingConfig) -> tuple[DataFrame, int]:
    """Return the rows and their total bytes, adding a ``copy`` salt to duplicates that cause skew."""
    keyed = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    row_bytes = F.zeroifnull(F.octet_length("text")) + _ROW_BYTES
    sizes = keyed.groupBy("row").agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    is_skewed = F.col("all") - F.col("one") > plan.shard_bytes // 8
    total_bytes, skewed_count = sizes.agg(
        F.zeroifnull(F.sum("all")), F.count_if(is_skewed)
    ).first()
    if not skewed_count:
        return texts.withColumn("copy", F.lit(None).cast("bigint")), total_bytes
    unskewed, maybe_skewed = split_by_bitmap(
        keyed, checkpoint_dataframe(sizes.filter(is_skewed).select("row")), "row"
    )
    return (
        unskewed.drop("row").unionByName(
            _number_duplicates(maybe_skewed), allowMissingColumns=True
        ),
        total_bytes,
    )


def _number_duplicates(texts: DataFrame) -> DataFrame:
    """Number identical rows in a ``copy`` column without shuffling them all to one task.

    Duplicates are counted with map-side aggregation, then regenerated in about sqrt(n) blocks of
    sqrt(n) rows each.
    """
    count = F.col("count")
    block_start = F.col("first")
    block_rows = F.ceil(F.sqrt(count))
    block_starts = F.sequence(F.lit(0).cast("bigint"), count - 1, block_rows)
    copy_ids = F.sequence(block_start, F.least(block_start + block_rows, count) - 1)
    return (
        texts.groupBy("doc_id", "text")
        .count()
        .withColumn("first", F.explode(block_starts))
        .repartition(_get_shuffle_partitions(texts), "doc_id", "text", block_start)
        .select("doc_id", "text", F.explode(copy_ids).alias("copy"))
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@releasing
def _tokenize_and_chunk(
    tokenizer_json: bytes,
    plan: PackingConfig,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode, max_length = None, plan.tiers[-1]
    for batch in batches:
        encode = encode or build_text_encoder(tokenizer_json)
        for rows, texts in text_slices(batch["text"]):
            ids, offsets = encode(texts)
            ids = np.insert(ids.astype(id_type), offsets[1:], plan.end_id)
            doc_tokens = np.diff(offsets) + 1
            chunk_offsets = lengths_to_offsets(-(-doc_tokens // max_length))
            doc_idx = offsets_to_run_ids(chunk_offsets)
            starts = (
                np.arange(chunk_offsets[-1]) - chunk_offsets[doc_idx]
            ) * max_length
            boundaries = np.append(
                lengths_to_offsets(doc_tokens)[doc_idx] + starts, len(ids)
            )
            columns = {
                "doc_id": batch["doc_id"][rows].take(doc_idx),
                "copy": batch["copy"][rows].take(doc_idx),
                "start": starts,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": _as_binary(ids, boundaries),
            }
            yield pa.record_batch(columns)


def _pack_shard(chunks: pa.Table, plan: PackingConfig, id_type: np.dtype) -> pa.Table:
    """Pack one shard into sequences. Chunks are sorted first so task retries are deterministic."""
    chunks = chunks.sort_by([(name, "ascending") for name in chunks.column_names])
    chunk_bytes = chunks["ids"].to_pylist()
    lengths = [len(data) // id_type.itemsize for data in chunk_bytes]
    steps = balance_steps(list(fill_windows(lengths, plan.tiers)), plan.step_tokens)
    windows = [window for step in steps for window in step]

    chunk_idx, span_starts, span_lengths = np.array(
        [span for window in windows for span in window.spans]
    ).T
    window_offsets = lengths_to_offsets([len(window.spans) for window in windows])
    token_offsets = lengths_to_offsets(span_lengths)
    pieces = {
        "doc_id": chunks["doc_id"].take(chunk_idx).combine_chunks(),
        "start": chunks["start"].to_numpy()[chunk_idx] + span_starts,
        "length": span_lengths,
        "doc_tokens": chunks["doc_tokens"].to_numpy()[chunk_idx],
        "offset": token_offsets[:-1]
        - token_offsets[window_offsets][offsets_to_run_ids(window_offsets)],
    }
    source_offsets = lengths_to_offsets(lengths)[chunk_idx] + span_starts
    ids = np.frombuffer(b"".join(chunk_bytes), id_type)[
        concat_ranges(source_offsets, source_offsets + span_lengths)
    ]
    base_id = chunks["shard"][0].as_py() << 32
    return pa.table(
        {
            "sequence_id": base_id + np.arange(len(windows)),
            "step_id": base_id
            + offsets_to_run_ids(lengths_to_offsets([len(step) for step in steps])),
            "window": pa.array([window.size for window in windows], pa.int32()),
            "attention_cost": [window.attention_cost for window in windows],
            "ids": _as_binary(ids.astype(ID_TYPE), token_offsets[window_offsets]),
            "pieces": to_list_array(
                pa.record_batch(pieces).to_struct_array(), window_offsets
            ),
        }
    )


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
