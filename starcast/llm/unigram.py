"""SentencePiece encoding and decoding with a unigram model (Kudo, ACL 2018).

A double-array trie finds the pieces that occur in a text, and the Viterbi algorithm selects the
segmentation with the highest total log score. Out-of-vocabulary characters use byte fallback.
Texts are not normalised, so encoding and decoding round-trip losslessly.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import Ragged, to_binary_array, lengths_to_offsets, run_offsets
from starcast.llm.double_array import DoubleArrayTrie
from starcast.llm.frames import broadcast, make_text_udf, expand_struct
from starcast.llm.text import SPACE, to_space_prefixed_bytes

# SentencePiece's space marker, and its penalty for unknown characters relative to the lowest score.
SPACE_MARKER = "▁"
FALLBACK_PENALTY = 10.0

# Words are deduplicated within slices of this size, so each is segmented once per slice.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary with log scores. ``surfaces`` maps each token id to its bytes."""

    version: str
    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    fallback_score: float
    pieces_stay_in_words: bool

    @classmethod
    def of(
        cls, pieces: Sequence[str | None], scores: Sequence[float]
    ) -> "UnigramModel":
        """Build a model from pieces indexed by id, with None for control ids.

        All byte pieces from ``<0x00>`` to ``<0xFF>`` are required.
        """
        piece_to_byte = {f"<0x{byte:02X}>": byte for byte in range(256)}
        if not piece_to_byte.keys() <= set(pieces):
            raise ValueError(
                "the vocabulary lacks the 256 byte pieces that fallback needs"
            )
        surfaces = [b""] * len(pieces)
        surface_to_id = {}
        byte_ids = np.zeros(256, dtype=np.int32)
        for index, piece in enumerate(pieces):
            if piece in piece_to_byte:
                surfaces[index], byte_ids[piece_to_byte[piece]] = (
                    bytes([piece_to_byte[piece]]),
                    index,
                )
            elif piece:
                surfaces[index] = piece.replace(SPACE_MARKER, " ").encode()
                surface_to_id.setdefault(surfaces[index], index)
        scores = np.array(scores, dtype=np.float64)
        digest = hashlib.sha256(repr(surfaces).encode() + scores.tobytes()).hexdigest()
        return cls(
            f"unigram-{digest[:12]}",
            DoubleArrayTrie.build(surface_to_id),
            scores,
            pa.array(surfaces, pa.binary()),
            byte_ids,
            scores[list(surface_to_id.values())].min(initial=0) - FALLBACK_PENALTY,
            not any(b" " in surface.lstrip(b" ") for surface in surface_to_id),
        )

    @classmethod
    def load(cls, model_file: bytes) -> "UnigramModel":
        """Load a model from the contents of a SentencePiece ``.model`` file.

        Unigram scores are used unchanged. A BPE model stores integer ranks instead, which are
        converted to log scores using Zipf's law; the resulting ids are valid but do not match
        BPE's own segmentation.
        """
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        ids = list(range(model.get_piece_size()))
        is_special = map(
            any, zip(model.is_control(ids), model.is_unknown(ids), model.is_unused(ids))
        )
        pieces = [
            None if skip else piece
            for piece, skip in zip(model.id_to_piece(ids), is_special)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
            scores = -np.log(ranks * (1 / ranks).sum())
        return cls.of(pieces, scores)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Non-empty texts are prefixed with one space."""
        word_tokens, words = self._encode_words(texts)
        ids = Ragged.from_lists(word_tokens.to_lists().take(words.values))
        return Ragged(ids.values, ids.offsets[words.offsets])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        word_tokens, words = self._encode_words(texts)
        return words.holding(word_tokens.lengths[words.values]).sums()

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, removing the one-space prefix."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
        )
        pieces = self.surfaces.take(pc.if_else(in_vocab, flat_ids, None)).fill_null(b"")
        row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = to_binary_array(
            pieces.buffers()[2],
            lengths_to_offsets(pc.binary_length(pieces))[row_offsets],
        )
        texts = [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in joined.to_pylist()
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _encode_words(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return token ids per distinct word (with leading spaces) and word indices per text."""
        raw = to_space_prefixed_bytes(texts)
        is_start = np.zeros(len(raw.values) + 1, dtype=bool)
        if self.pieces_stay_in_words:
            is_space = raw.values == SPACE
            is_start[1:-1] = is_space[1:] > is_space[:-1]
        is_start[raw.offsets] = True
        starts = np.flatnonzero(is_start)
        dict_encoded = to_binary_array(raw.values, starts).dictionary_encode()
        offsets = lengths_to_offsets(pc.binary_length(dict_encoded.dictionary))
        data = np.frombuffer(
            dict_encoded.dictionary.buffers()[2] or b"", np.uint8, offsets[-1]
        )
        words = Ragged(
            dict_encoded.indices.to_numpy(), np.searchsorted(starts, raw.offsets)
        )
        has_text = np.repeat(raw.lengths > 1, words.lengths)
        return self._viterbi(data, offsets), words.at(np.flatnonzero(has_text))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return the (start, end, id, score) edges for all matched pieces and fallback bytes."""
        starts, ends, ids = self.trie.matches(data, offsets)
        is_lead_byte = data & 0xC0 != 0x80
        char_index = np.cumsum(is_lead_byte)
        is_piece = np.zeros(len(data) + 1, dtype=bool)
        first_char = char_index[starts]
        is_piece[first_char[first_char == char_index[ends - 1]]] = True
        oov_positions = np.flatnonzero(~is_piece[char_index])
        penalties = is_lead_byte[oov_positions] * self.fallback_score
        fallback_edges = (
            oov_positions,
            oov_positions + 1,
            self.byte_ids[data[oov_positions]],
            penalties,
        )
        return list(
            map(np.append, (starts, ends, ids, self.scores.take(ids)), fallback_edges)
        )

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> Ragged:
        """Return the token ids on the highest-scoring path through each word.

        The lattice splits into independent segments at positions that no piece spans. All segments
        advance together, one byte per step, so the step count is the longest segment's length.
        """
        starts, ends, ids, scores = self._lattice(data, offsets)
        size = len(data) + 1
        is_boundary = (
            np.cumsum(
                np.bincount(starts + 1, None, size) - np.bincount(ends, None, size)
            )
            == 0
        )
        step = ends - np.maximum.accumulate(np.arange(size) * is_boundary)[starts]
        order = step.astype(np.min_scalar_type(step.max(initial=0))).argsort(
            kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        scores = scores[order]
        best_scores = np.full(size, -np.inf)
        backpointers = np.zeros(size, dtype=np.int64)
        best_scores[0], sources = 0, starts * ~is_boundary[starts]
        for low, high in pairwise(run_offsets(step[order]).tolist()):
            path_scores = best_scores[sources[low:high]] + scores[low:high]
            targets = ends[low:high]
            np.maximum.at(best_scores, targets, path_scores)
            best_edges = (path_scores == best_scores[targets]).nonzero()[0]
            backpointers[targets[best_edges]] = low + best_edges
        on_path = np.zeros(size, dtype=bool)
        positions = np.flatnonzero(is_boundary)[1:]
        while len(positions):
            on_path[positions] = True
            positions = starts[backpointers[positions]]
            positions = positions[~is_boundary[positions]]
        path = np.flatnonzero(on_path)
        return Ragged(ids[backpointers[path]], np.searchsorted(path, offsets, "right"))


def encode(docs: DataFrame, model: UnigramModel, verify: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each row's full ``text``, without a shuffle.

    With ``verify``, a ``round_trip`` column reports whether the ids decode to the original text.
    Null text gives null ids and empty text gives an empty list; both have 0 tokens. A literal
    space marker is encoded as bytes so that it round-trips. Ties between segmentations go to the
    one with the longest final piece. Duplicate rows are encoded identically.
    """
    bc_model = broadcast(docs.sparkSession, model)

    def encode_batch(texts: pa.Array) -> dict:
        ids = bc_model.value.encode(texts)
        result = {"token_ids": ids.to_lists(texts.is_null()), "n_tokens": ids.lengths}
        if verify:
            decoded = bc_model.value.decode(result["token_ids"])
            result["round_trip"] = pc.equal(decoded, texts).fill_null(True)
        return result

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return expand_struct(docs, make_text_udf(encode_batch, schema, SLICE_BYTES)("text"))


def decode(df: DataFrame, model: UnigramModel) -> DataFrame:
    """Add a ``text`` column decoded from each row's ``token_ids``.

    Null ids give a null text. Control ids, unknown ids and null list elements are skipped, and
    invalid UTF-8 sequences are replaced with U+FFFD.
    """
    bc_model = broadcast(df.sparkSession, model)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return bc_model.value.decode(ids)

    return df.withColumn("text", F.arrow_udf(decode_batch, "string")("token_ids"))
