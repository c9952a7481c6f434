"""SentencePiece encoding with byte offsets that map each piece to the original text.

Texts are normalized here while tracking the source offset of each byte. They are then split into
words, and only the distinct words are segmented with the model's merges. Finally, piece boundaries
are mapped back to the original text through the source offsets.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rxlattice.llm.arrays import to_list_array, sizes_to_offsets
from rxlattice.llm.frames import add_computed_columns
from rxlattice.llm.piece_normalizer import SPACE_SYMBOL, Normalizer

# Protobuf field numbers in the model file: the model, its trainer spec and its normalizer spec.
_TRAINER, _NORMALIZER = 2, 3
_SPACE_AS_SUFFIX = 24
_USER_SYMBOLS = 31
_BYTE_FALLBACK = 35
_COMPILED_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4

# Serialized normalizer spec that clears those three settings when appended to a model.
_NO_NORMALIZATION = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"

# Larger chunks have a smaller fraction of distinct words to segment.
_ENCODING_CHUNK_BYTES = 2**22


def encode_pieces(
    docs: DataFrame, model: bytes, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` with a serialized model, adding ``ids`` and ``offsets`` without a shuffle.

    The ids match the sentencepiece library's output, without BOS and EOS ids. Piece i covers the
    UTF-8 bytes of ``text`` from ``offsets[i]`` to ``offsets[i + 1]``; if one character produces
    several pieces, the last one covers it. Null and empty texts have no ids. The package
    conventions for long texts, duplicate rows, extra columns and empty tables apply.
    ``with_decoded`` also adds the output of :func:`decode_pieces`, in the same Python process.

    Raises:
        ValueError: If the model lacks byte fallback, has user-defined symbols, or has spaces
            anywhere but at the start of its pieces.
    """
    _Encoder(model)
    tokenizer = _Tokenizer(model)
    schema = "ids ARRAY<INT>, offsets ARRAY<INT>"
    if with_decoded:
        schema += ", decoded STRING"

    def encode_batch(texts: pa.Array) -> dict:
        encoded = tokenizer.encode(texts)
        return encoded | tokenizer.decode(encoded["ids"]) if with_decoded else encoded

    return add_computed_columns(
        docs, encode_batch, schema, "text", chunk_bytes=_ENCODING_CHUNK_BYTES
    )


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null lists count as empty; null ids are skipped."""
    return add_computed_columns(
        encoded, _Tokenizer(model).decode, "decoded STRING", "ids"
    )


class _Tokenizer:
    """Tokenizer that is serialized as model bytes and lazily loaded once per task."""

    def __init__(self, model: bytes) -> None:
        self._model = model

    @cached_property
    def _encoder(self) -> _Encoder:
        return _Encoder(self._model)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def encode(self, texts: pa.Array) -> dict:
        return self._encoder.encode(texts.fill_null("").cast(pa.binary()).to_pylist())

    def decode(self, id_lists: pa.Array) -> dict:
        rows = (
            row.values.drop_null().to_numpy().tolist() for row in id_lists.fill_null([])
        )
        return {"decoded": [self._decoder.decode(ids) if ids else "" for ids in rows]}


class _Encoder:
    def __init__(self, model: bytes) -> None:
        trainer_spec = _parse_model_settings(model, _TRAINER)
        normalizer_spec = _parse_model_settings(model, _NORMALIZER)
        self._normalizer = Normalizer(
            normalizer_spec.get(_COMPILED_MAP, b""),
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
        )
        self._merges = SentencePieceProcessor(model_proto=model + _NO_NORMALIZATION)
        ids = list(range(len(self._merges)))
        pieces = [
            piece.replace(SPACE_SYMBOL, " ") for piece in self._merges.id_to_piece(ids)
        ]
        has_unsupported_options = (
            trainer_spec.get(_SPACE_AS_SUFFIX) or _USER_SYMBOLS in trainer_spec
        )
        has_cross_word_pieces = any(" " in piece.lstrip(" ") for piece in pieces)
        if (
            has_unsupported_options
            or has_cross_word_pieces
            or not trainer_spec.get(_BYTE_FALLBACK)
        ):
            raise ValueError(
                "Only models with byte fallback and pieces within words are supported"
            )
        sizes = [len(piece.encode()) for piece in pieces]
        self._piece_bytes = np.where(self._merges.is_byte(ids), 1, sizes).astype(
            np.int32
        )

    def encode(self, texts: list[bytes]) -> dict:
        normalized, offset_maps = zip(*map(self._normalizer.normalize, texts))
        text_boundaries = sizes_to_offsets(list(map(len, normalized)))
        ids = self._segment(b"".join(normalized), text_boundaries)
        piece_boundaries = sizes_to_offsets(self._piece_bytes[ids])
        first_piece = np.searchsorted(piece_boundaries, text_boundaries)
        offsets = [
            offset_map[piece_boundaries[start : end + 1] - piece_boundaries[start]]
            for offset_map, start, end in zip(offset_maps, first_piece, first_piece[1:])
        ]
        counts = np.diff(first_piece)
        offsets = np.concatenate(offsets)
        return {
            "ids": to_list_array(ids, counts),
            "offsets": to_list_array(offsets, counts + 1),
        }

    def _segment(self, normalized: bytes, text_boundaries: np.ndarray) -> np.ndarray:
        """Return the concatenated piece ids of all texts.

        Each word includes its leading spaces, and pieces never cross word boundaries.
        """
        is_space = np.frombuffer(normalized, np.uint8) == 0x20
        is_boundary = np.zeros(len(normalized) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_boundaries] = True
        word_boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(word_boundaries), pa.py_buffer(normalized)
        words = pa.StringArray.from_buffers(
            len(word_boundaries) - 1, *buffers
        ).dictionary_encode()
        piece_ids = self._merges.encode(
            words.dictionary.to_numpy(False).tolist(), num_threads=1
        )
        flat_ids = np.fromiter(itertools.chain.from_iterable(piece_ids), np.int32)
        ids_by_word = to_list_array(
            flat_ids, np.fromiter(map(len, piece_ids), np.int64)
        )
        return ids_by_word.take(words.indices).flatten().to_numpy()


def _parse_model_settings(model: bytes, spec_field: int) -> dict[int, int | bytes]:
    """Parse the fields of one model submessage; later values override earlier ones."""
    return dict(
        _iter_protobuf_fields(
            b"".join(
                value
                for number, value in _iter_protobuf_fields(model)
                if number == spec_field
            )
        )
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        value, pos = (
            ({1: 8, 5: 4}[wire_type], pos)
            if wire_type % 2
            else _read_varint(message, pos)
        )
        if wire_type:
            value, pos = message[pos : pos + value], pos + value
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
