"""Lossless SentencePiece encoding and decoding, using unigram Viterbi segmentation."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tablewright.functions.columns import ColumnOrName, col
from tablewright.llm.piece_trie import NO_VALUE, DoubleArrayTrie
from tablewright.llm.ragged import (
    batch_slices,
    counts_to_offsets,
    from_arrow,
    list_sums,
    concat_ranges,
    to_arrow,
)
from tablewright.llm.text_blocks import BLOCK_BYTES, map_text_blocks

WHITESPACE_MARKER = "▁"
# Penalty for each fallback byte of an out-of-vocabulary character, relative to the rarest piece's score.
FALLBACK_PENALTY = 10.0

_Piece = ModelProto.SentencePiece


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with log scores. Whitespace markers are stored as spaces to avoid rewriting the input text.

    ``surfaces`` holds the bytes that each id decodes to. ``prefix_ids[i, n]`` is the piece made of the first
    ``n + 1`` bytes of piece ``i``, so all matches at a position can be looked up from the longest one.
    """

    surfaces: pa.Array
    scores: np.ndarray
    prefix_ids: np.ndarray
    trie: DoubleArrayTrie
    unknown_id: int
    dummy_prefix: bool

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode the full text as its highest-scoring id sequence. Nulls are preserved; empty text yields no ids.

        Out-of-vocabulary characters and literal whitespace markers fall back to byte pieces. Ties between
        segmentations go to the shorter first piece. Special tokens such as ``<s>`` are treated as plain text.
        """
        return map_text_blocks(self.encode_texts, text, "array<int>")

    def encode_checked(self, text: ColumnOrName = "text") -> Column:
        """Run :meth:`encode` and a round-trip decoding check in one call, returning ``struct<ids, round_trip>``."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            round_trip_ok = pc.equal(
                self.decode_ids(ids), texts.cast(pa.binary())
            ).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, round_trip_ok], ["ids", "round_trip"]
            )

        return map_text_blocks(
            encode_and_verify, text, "ids array<int>, round_trip boolean"
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of ids to text, turning whitespace markers into spaces and stripping the dummy prefix.

        Null arrays stay null. Control pieces are skipped, null or out-of-range ids decode as the unknown
        piece, and byte pieces that form invalid UTF-8 become U+FFFD.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            sizes = np.asarray(pc.list_value_length(id_lists).fill_null(0))
            return pa.concat_arrays(
                [
                    self.decode_ids(id_lists[block])
                    for block in batch_slices(sizes, BLOCK_BYTES)
                ]
            )

        return F.make_valid_utf8(
            F.arrow_udf(decode_batch, "binary")(col(ids)).cast("string")
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode a block of texts as in :meth:`encode`, segmenting each distinct word only once."""
        inputs = texts.fill_null("")
        if self.dummy_prefix:
            inputs = pc.if_else(
                pc.equal(inputs, ""),
                inputs,
                pc.binary_join_element_wise("", inputs, " "),
            )
        text_offsets = counts_to_offsets(np.asarray(pc.binary_length(inputs)))
        data = np.frombuffer(b"".join(inputs.cast(pa.binary()).to_pylist()), np.uint8)

        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _binary_array(data, word_offsets).dictionary_encode()

        encoded = self._best_pieces(words.dictionary).take(words.indices)
        id_offsets = encoded.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(
            id_offsets, encoded.values, mask=texts.is_null()
        )

    def decode_ids(self, id_lists: pa.Array) -> pa.Array:
        """Decode a block of id lists as in :meth:`decode`, returning raw bytes."""
        ids = np.asarray(id_lists.flatten().fill_null(NO_VALUE))
        surfaces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        )
        decoded = pc.binary_join(to_arrow(surfaces, from_arrow(id_lists)[1]), b"")
        if self.dummy_prefix:
            decoded = pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, b""),
                decoded,
            )
        return pc.if_else(id_lists.is_null(), None, decoded)

    def _best_pieces(self, words: pa.Array) -> pa.ListArray:
        """Return each word's best segmentation. Searches in chunks, since text without spaces is one long word."""
        lengths = np.asarray(pc.binary_length(words), np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
        longest_ids = self.trie.longest_matches(data, -concat_ranges(-lengths, lengths))
        # End a chunk at each boundary that no piece crosses, since every segmentation must split there.
        positions = np.arange(len(data))
        max_ends = np.maximum.accumulate(
            positions + np.asarray(pc.binary_length(self.surfaces))[longest_ids]
        )
        best_ids, on_path = self._viterbi(
            longest_ids, np.append(0, max_ends[max_ends == positions + 1])
        )
        return to_arrow(best_ids[on_path], list_sums(on_path, lengths))

    def _viterbi(
        self, longest_ids: np.ndarray, chunk_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best piece id starting at each byte, and a mask of the positions on the best path.

        The search runs backwards through each chunk, one byte per step, vectorised across all chunks.
        """
        lengths = np.diff(chunk_offsets)
        max_piece_length = self.prefix_ids.shape[1]
        order = np.argsort(-lengths)
        ends = chunk_offsets[1:][order]
        steps = np.arange(lengths.max(initial=0))
        best_ids = np.zeros(len(longest_ids), np.int32)
        piece_lengths = np.zeros(len(longest_ids), np.intp)
        # Column n holds each chunk's best score for the suffix starting n + 1 bytes after the current position.
        suffix_scores = np.zeros((len(lengths), 1))
        for step, n_active in zip(steps, np.searchsorted(-lengths[order], -steps)):
            position = ends[:n_active] - 1 - step
            suffix_scores = suffix_scores[:n_active]
            chunks = np.arange(n_active)
            candidate_ids = self.prefix_ids[longest_ids[position], : step + 1]
            path_scores = self.scores[candidate_ids] + suffix_scores
            best = path_scores.argmax(axis=1)
            best_ids[position], piece_lengths[position] = (
                candidate_ids[chunks, best],
                best + 1,
            )
            suffix_scores = np.column_stack(
                [path_scores[chunks, best], suffix_scores[:, : max_piece_length - 1]]
            )

        on_path = np.zeros(len(longest_ids), bool)
        position = chunk_offsets[:-1]
        ends = chunk_offsets[1:]
        while len(position):
            on_path[position] = True
            position = position + piece_lengths[position]
            position, ends = position[position < ends], ends[position < ends]
        return best_ids, on_path


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model. It must have byte fallback, no normalisation and no pieces spanning two words.

    Unigram models provide their own log scores. BPE models only rank their pieces, so scores follow Zipf's law.
    BPE ids keep their usual meaning, but a word's segmentation may differ from the one the merge rules produce.
    """
    model = ModelProto.FromString(Path(path).read_bytes())
    normaliser = model.normalizer_spec
    piece_types = [piece.type for piece in model.pieces]
    surfaces = [
        _surface_bytes(piece, model.trainer_spec.unk_surface) for piece in model.pieces
    ]
    fallback_ids = {
        surfaces[i]: i for i, kind in enumerate(piece_types) if kind == _Piece.BYTE
    }
    regular_ids = {
        surfaces[i]: i
        for i, kind in enumerate(piece_types)
        if kind in (_Piece.NORMAL, _Piece.USER_DEFINED)
    }
    if (
        len(fallback_ids) < 256
        or normaliser.precompiled_charsmap
        or normaliser.remove_extra_whitespaces
    ):
        raise ValueError(
            f"{path} lacks byte fallback or normalises text, so it cannot encode without loss"
        )
    if any(b" " in surface.lstrip(b" ") for surface in regular_ids):
        raise ValueError(
            f"{path} has pieces that reach from a word into the white space after it"
        )

    scores = _log_scores(model, list(regular_ids.values()))
    vocab = fallback_ids | regular_ids
    prefix_ids = np.full((len(surfaces), max(map(len, vocab))), NO_VALUE, np.int32)
    for surface, piece_id in vocab.items():
        prefix_ids[piece_id, : len(surface)] = [
            vocab.get(surface[: n + 1], NO_VALUE) for n in range(len(surface))
        ]
    trie = DoubleArrayTrie.build(vocab)
    unknown_id = piece_types.index(_Piece.UNKNOWN)
    return PieceModel(
        pa.array(surfaces),
        scores,
        prefix_ids,
        trie,
        unknown_id,
        normaliser.add_dummy_prefix,
    )


def _surface_bytes(piece: _Piece, unk_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    if piece.type == _Piece.CONTROL:
        return b""
    return (
        unk_surface
        if piece.type == _Piece.UNKNOWN
        else piece.piece.replace(WHITESPACE_MARKER, " ")
    ).encode()


def _log_scores(model: ModelProto, regular_ids: list[int]) -> np.ndarray:
    """Return a log score per id, plus a trailing ``-inf`` for ``NO_VALUE``. Single precision keeps their sums exact."""
    if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
        regular_scores = np.array(
            [model.pieces[piece_id].score for piece_id in regular_ids]
        )
    else:
        frequencies = 1 / np.arange(1, len(regular_ids) + 1)
        regular_scores = np.log(frequencies / frequencies.sum())
    scores = np.full(
        len(model.pieces) + 1,
        regular_scores.min(initial=0) - FALLBACK_PENALTY,
        np.float32,
    )
    scores[regular_ids], scores[NO_VALUE] = regular_scores, -np.inf
    return scores


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
