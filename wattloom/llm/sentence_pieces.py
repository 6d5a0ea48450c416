"""Encode text to SentencePiece ids and decode ids back to text."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from wattloom.llm.batches import (
    Kernel,
    counts_to_offsets,
    sanitize_text,
    with_kernel_columns,
)
from wattloom.llm.piece_search import PieceSearch, code_points
from wattloom.llm.vocabulary_files import read_vocabulary_file

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
# Each distinct word is segmented only once per slice of this many bytes.
ENCODING_SLICE_BYTES = 2 << 20
# The first code points that need two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)

# Field numbers and enum values of the model file, as defined in sentencepiece_model.proto.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
SPELLING, SCORE, KIND = 1, 2, 3
MODEL_TYPE, BLANK_AS_SUFFIX = 3, 24
ADDS_BLANK, TRIMS_BLANKS = 3, 4
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BYTE_PAIR = 1, 2


@dataclass(frozen=True)
class SentencePieceModel:
    """A unigram or BPE SentencePiece model. `pieces` holds each piece's text, score and type, indexed by id."""

    serialized: bytes
    pieces: list[tuple[str, float, int]]
    is_byte_pair: bool
    drops_first_blank: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentencePieceModel:
        serialized = read_vocabulary_file(spark, path)
        model = _fields(serialized)
        trainer, normalizer = (
            _parse_last_field_values(b"".join(model[field]))
            for field in (TRAINER, NORMALIZER)
        )
        pieces = [
            (
                piece[SPELLING].decode(),
                struct.unpack("<f", piece.get(SCORE, bytes(4)))[0],
                piece.get(KIND, NORMAL),
            )
            for piece in map(_parse_last_field_values, model[PIECES])
        ]
        model_type = trainer.get(MODEL_TYPE, UNIGRAM)
        if model_type not in (UNIGRAM, BYTE_PAIR) or trainer.get(BLANK_AS_SUFFIX):
            raise ValueError(
                f"{path} is not a unigram or byte-pair model with blanks before words."
            )
        if any(kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for _, _, kind in pieces):
            raise ValueError(
                f"{path} has user-defined or unused pieces, which are not supported."
            )
        strips_leading_space = bool(
            normalizer.get(ADDS_BLANK, True) or normalizer.get(TRIMS_BLANKS, True)
        )
        return cls(serialized, pieces, model_type == BYTE_PAIR, strips_leading_space)

    def encode(self, documents: DataFrame, *, text: str = "text") -> DataFrame:
        """Add `piece_ids` for the full text, without BOS/EOS tokens, and `round_trip`, true if they decode back to it.

        Null and empty texts produce no pieces. Out-of-vocabulary characters use byte fallback, or the unknown
        piece if the model has no byte pieces. Rows are encoded independently, without a shuffle.
        """
        scores = {piece: score for piece, score, kind in self.pieces if kind == NORMAL}
        # Broadcasts pickle classes by reference. cloudpickle ships them by value, so executors don't need the package.
        encoder_state = cloudpickle.dumps(
            (self.serialized, self.pieces, PieceSearch(scores, self.is_byte_pair))
        )
        broadcast = documents.sparkSession.sparkContext.broadcast(
            (encoder_state, self._surfaces())
        )

        def make_kernel() -> Kernel:
            encode = _make_encoder(*cloudpickle.loads(broadcast.value[0]))
            decode = _make_decoder(*broadcast.value[1])

            def encode_and_check(texts: pa.Array) -> tuple:
                (ids,) = encode(texts)
                (decoded,) = decode(ids)
                return ids, pc.equal(texts, pa.array(decoded, texts.type))

            return encode_and_check

        schema = "piece_ids array<int>, round_trip boolean"
        return with_kernel_columns(
            documents, sanitize_text(text), schema, make_kernel, ENCODING_SLICE_BYTES
        )

    def decode(self, df: DataFrame, *, ids: str = "piece_ids") -> DataFrame:
        """Decode the piece ids into a `decoded` text column.

        The result is the normalized input text, except that a literal U+2581 decodes to a space. It is null if the
        array is null or contains a null or out-of-vocabulary id. Invalid UTF-8 bytes become U+FFFD.
        """
        broadcast = df.sparkSession.sparkContext.broadcast(self._surfaces())
        return with_kernel_columns(
            df, col(ids), "decoded string", lambda: _make_decoder(*broadcast.value)
        )

    def _surfaces(self) -> tuple[list[bytes], list[bytes]]:
        """Return each id's surface form in the middle of a text and at the start of a text."""
        prefix = SPACE_MARKER if self.drops_first_blank else ""
        inner_forms = [_get_surface_form(piece, kind) for piece, _, kind in self.pieces]
        return inner_forms, [
            _get_surface_form(piece.removeprefix(prefix), kind)
            for piece, _, kind in self.pieces
        ]


def _make_encoder(
    serialized: bytes, pieces: list[tuple[str, float, int]], segmenter: PieceSearch
) -> Kernel:
    normalize = SentencePieceProcessor(model_proto=serialized).normalize
    ids_by_kind = defaultdict(dict)
    for piece_id, (piece, _, kind) in enumerate(pieces):
        ids_by_kind[kind][piece] = piece_id
    (unk_id,) = ids_by_kind[UNKNOWN].values()
    symbol_to_id = np.array(
        [ids_by_kind[NORMAL].get(symbol, unk_id) for symbol in segmenter.symbols],
        np.int32,
    )
    byte_to_id = (
        np.array([ids_by_kind[BYTE][f"<0x{byte:02X}>"] for byte in range(256)])
        if ids_by_kind[BYTE]
        else None
    )

    def encode_words(words: pa.Array) -> pa.ListArray:
        offsets = counts_to_offsets(pc.binary_length(words).to_numpy() // 4)
        characters = np.frombuffer(words.buffers()[2], "<u4", offsets[-1])
        symbols, positions = segmenter.segment(characters, offsets)
        ids = symbol_to_id[symbols]
        if byte_to_id is not None:
            oov_chars = characters[positions[ids == unk_id]]
            counts = np.ones(len(ids), np.int64)
            counts[ids == unk_id] += np.searchsorted(
                UTF8_LENGTH_THRESHOLDS, oov_chars, side="right"
            )
            ids = np.repeat(ids, counts)
            positions = np.repeat(positions, counts)
            ids[ids == unk_id] = byte_to_id[
                np.frombuffer(
                    oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8
                )
            ]
        return pa.ListArray.from_arrays(np.searchsorted(positions, offsets), ids)

    def encode(texts: pa.Array) -> tuple:
        normalized = [normalize(text) if text else "" for text in texts.to_pylist()]
        characters = code_points("".join(normalized))
        text_offsets = counts_to_offsets(np.array([*map(len, normalized)]))
        word_offsets = segmenter.word_offsets(characters, text_offsets)
        buffers = [None, pa.py_buffer(4 * word_offsets), pa.py_buffer(characters)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if byte_to_id is None:
            ids, offsets = _collapse_runs(unk_id, ids, offsets)
        return (pa.ListArray.from_arrays(offsets, ids),)

    return encode


def _collapse_runs(
    value: int, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of `value` within each list into a single element."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != value) | (ids[:-1] != value)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], counts_to_offsets(keep_mask[:-1])[offsets]


def _make_decoder(inner_forms: list[bytes], leading_forms: list[bytes]) -> Kernel:
    """Build a lookup-table decoder. The first non-empty piece of each text is looked up in `leading_forms`."""
    surfaces = pa.array(inner_forms + leading_forms, pa.binary())
    is_nonempty = np.array([bool(surface) for surface in inner_forms])

    def decode(id_lists: pa.Array) -> tuple:
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy().copy()
        invalid_positions = np.flatnonzero((ids < 0) | (ids >= len(inner_forms)))
        ids[invalid_positions] = 0
        null_mask = id_lists.is_null().to_numpy(zero_copy_only=False)
        null_mask[np.searchsorted(offsets, invalid_positions, side="right") - 1] = True

        nonempty_positions = np.append(np.flatnonzero(is_nonempty[ids]), len(ids))
        first_positions = nonempty_positions[
            np.searchsorted(nonempty_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += len(inner_forms)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces.take(ids)), b""
        ).to_pylist()
        return (
            [
                None if is_null else text.decode(errors="replace")
                for text, is_null in zip(texts, null_mask)
            ],
        )

    return decode


def _get_surface_form(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece[3:5])
    return {
        NORMAL: piece.replace(SPACE_MARKER, " "),
        UNKNOWN: UNKNOWN_TEXT,
        CONTROL: "",
    }[kind].encode()


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, bytes for other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _parse_last_field_values(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
