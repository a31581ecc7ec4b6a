"""Encode and decode documents with a SentencePiece BPE model.

The sentencepiece library loads the model file and normalises texts. Token ids come from
``BacktrackingEncoder`` and match the library's output. Texts are first split into segments wherever
two adjacent characters never occur as a pair in any piece, mostly at word boundaries. Each distinct
segment is encoded once per task. No shuffle is needed.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stationbook.llm.arrays import to_list_array, lengths_to_offsets, offsets_to_run_ids
from stationbook.llm.backtracking import BacktrackingEncoder
from stationbook.llm.text import Characters, WordEncoder, Words, text_slices

_SPACE_MARKER = "▁"
_PROBE_TEXT = (
    "Unquestionably, thermodynamics  interrelates 1,024 dièses\twith Straßenbahnen…"
)


def encode_documents(
    docs: DataFrame, model: bytes, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, without BOS or EOS tokens.

    ``model`` is a serialized model with byte fallback and no user-defined symbols.
    ``with_decoded`` adds a ``decoded`` column with the round-tripped text. Null texts are treated
    as empty. Duplicate rows and rows with a null ``doc_id`` are preserved.
    """
    PieceCodec(model).verify()
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        partial(_with_codec, model, partial(_encode_batch, with_decoded)), schema
    )


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null ids are skipped, null lists are treated as empty, and out-of-vocabulary ids map to the
    unknown token.
    """
    rows = encoded.select(
        F.col("doc_id").cast("bigint"), F.array_compact("ids").alias("ids")
    )
    return rows.mapInArrow(
        partial(_with_codec, model, _decode_batch), "doc_id bigint, text string"
    )


class PieceCodec:
    """Encodes and decodes Arrow columns using lookup tables built from a SentencePiece model."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        pieces = processor.id_to_piece(ids)
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        if processor.unk_id() in self._byte_ids:
            raise ValueError("expected a SentencePiece model with byte fallback")
        self._is_control = np.array(processor.is_control(ids))
        self._is_byte = np.isin(ids, self._byte_ids)
        is_normal = (
            ~self._is_control & ~self._is_byte & (np.array(ids) != processor.unk_id())
        )
        normal_ids = np.flatnonzero(is_normal).tolist()
        scored_ids = zip(normal_ids, processor.get_score(normal_ids), strict=True)

        self._encoder = BacktrackingEncoder(
            {id_: (pieces[id_], score) for id_, score in scored_ids}
        )
        self._alphabet = {pieces[id_] for id_ in normal_ids if len(pieces[id_]) == 1}
        self._letters, self._together = _build_adjacency_table(
            [pieces[id_] for id_ in normal_ids]
        )
        self._encode_stretches = WordEncoder(partial(map, self._encode_stretch))

        surfaces = [piece.replace(_SPACE_MARKER, " ").encode() for piece in pieces]
        for id_ in np.flatnonzero(~is_normal).tolist():
            surfaces[id_] = processor.decode([id_]).encode()
        for byte, id_ in enumerate(self._byte_ids):
            surfaces[id_] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        # Models that add a dummy prefix or trim whitespace drop one leading space when decoding.
        drops_space = (
            processor.normalize(" a") != f"{_SPACE_MARKER}a"
            or processor.normalize("a") != "a"
        )
        self._opens_word = np.array(
            [drops_space and piece[0] == _SPACE_MARKER for piece in pieces]
        )

    def verify(self) -> None:
        """Reject non-BPE models by encoding a probe text, as the type is not directly exposed."""
        if self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != self._library.encode(
            _PROBE_TEXT
        ):
            raise ValueError("expected a SentencePiece model of the BPE type")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        normalised = [self._library.normalize(text) for text in texts.to_pylist()]
        return to_list_array(
            *self._encode_stretches(self._stretches(Characters(normalised)))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list, dropping control tokens and replacing each invalid byte with U+FFFD."""
        flat_ids = ids.flatten().to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._library.unk_id(),
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(flat_ids), offsets), b""
        ).to_pylist()
        control_mask = np.zeros(len(ids), bool)
        control_mask[offsets_to_run_ids(offsets)[self._is_control[flat_ids]]] = True
        rows = zip(joined, pairwise(offsets), control_mask, strict=True)
        texts = (
            self._text(data, flat_ids[start:end], has_control)
            for data, (start, end), has_control in rows
        )
        return pa.array(texts, pa.string())

    def _stretches(self, characters: Characters) -> Words:
        char_ids = characters.classified(
            lambda char: self._letters.get(char, 0), np.int32
        )
        pairs = char_ids[:-1] * len(self._together) + char_ids[1:]
        boundaries = characters.text_borders()
        boundaries[1:-1] |= ~self._together.ravel()[pairs]
        return characters.cut(boundaries)

    def _encode_stretch(self, segment: str) -> bytes:
        if segment[0] in self._alphabet:
            return array("i", self._encoder.encode(segment)).tobytes()
        return array("i", [self._byte_ids[byte] for byte in segment.encode()]).tobytes()

    def _text(self, data: bytes, ids: np.ndarray, has_control: bool) -> str:
        if has_control:
            # A control token has no text, but the bytes on either side must be decoded separately.
            runs = (list(run) for _, run in groupby(ids, self._is_control.__getitem__))
            text = "".join(
                _decode_utf8_lenient(b"".join(self._surfaces.take(run).to_pylist()))
                for run in runs
            )
            ids = ids[~self._is_control[ids]]
        else:
            text = _decode_utf8_lenient(data)
        return text[1:] if len(ids) and self._opens_word[ids[0]] else text


def _build_adjacency_table(pieces: list[str]) -> tuple[dict[str, int], np.ndarray]:
    """Return 1-based ids for mergeable characters and a matrix of pairs adjacent in any piece."""
    pairs = {pair for piece in pieces for pair in pairwise(piece)}
    char_ids = {
        char: n
        for n, char in enumerate({char for pair in pairs for char in pair}, start=1)
    }
    adjacency = np.zeros((len(char_ids) + 1, len(char_ids) + 1), bool)
    for left, right in pairs:
        adjacency[char_ids[left], char_ids[right]] = True
    return char_ids, adjacency


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return escaped.translate(dict.fromkeys(range(0xDC80, 0xDD00), "�"))


def _with_codec(
    model: bytes,
    convert: Callable[[PieceCodec, pa.RecordBatch], Iterator[pa.RecordBatch]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codec = None
    for batch in batches:
        codec = codec or PieceCodec(model)
        yield from convert(codec, batch)


def _encode_batch(
    with_decoded: bool, codec: PieceCodec, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batch["text"]):
        columns = {"doc_id": batch["doc_id"][rows], "ids": codec.encode(texts)}
        if with_decoded:
            columns["decoded"] = codec.decode(columns["ids"])
        yield pa.record_batch(columns)


def _decode_batch(codec: PieceCodec, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
    )
