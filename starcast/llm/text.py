"""Vectorised tokenization, shingling and MinHash over Arrow text columns, for use on executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Process text in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18
_REUSED_BYTES = 1 << 23

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps every separator to a space."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Split words on ASCII whitespace, or on any non-alphanumeric ASCII character, respectively.
NON_SPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes, never splitting an individual text."""
    # After freeing a block this large, glibc reuses the memory of temporary arrays across slices
    # instead of returning it to the OS, which avoids repeated page faults.
    np.empty(_REUSED_BYTES, dtype=np.uint8)
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for start, stop in pairwise(run_offsets(starts // size).tolist()):
        yield texts.slice(start, stop - start)


def to_space_prefixed_bytes(texts: pa.Array) -> Ragged:
    """Return each text's UTF-8 bytes prefixed with one space. Nulls are treated as empty."""
    _, offsets, data = pc.binary_join_element_wise(
        "", texts.cast(pa.string()), " ", null_handling="replace"
    ).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
    return Ragged(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def to_code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    texts = texts.fill_null("")
    encoded = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return Ragged(
        np.frombuffer(encoded, np.uint32),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as word spans into the normalised byte buffer ``data``.

    Text ``i`` starts at byte ``text_starts[i]``, and its first word has index ``offsets[i]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into words using one of this module's translation tables."""
        raw = to_space_prefixed_bytes(texts)
        data = raw.values.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, raw.offsets),
            raw.offsets[:-1] + 1,
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of every word, computed in eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = self._hash_eight(self.starts, lengths, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
        chunk_hashes = self._hash_eight(
            self.starts[word_idx] + chunk_offsets,
            lengths[word_idx] - chunk_offsets,
            -chunk_offsets,
        )
        np.add.at(hashes, word_idx, chunk_hashes)
        return Ragged(hashes, self.offsets)

    def stems(self, n_bytes: int) -> Ragged:
        """Hash the first ``n_bytes`` (at most eight) of every word longer than ``n_bytes``."""
        starts = Ragged(self.starts, self.offsets)
        starts = starts.at(np.flatnonzero(self.ends - self.starts > n_bytes))
        length = np.array([n_bytes])
        return starts.holding(self._hash_eight(starts.values, length, -length))

    def phrase(self, start: int, n_words: int) -> bytes:
        """Return ``n_words`` consecutive words from index ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + n_words - 1]].split()
        )

    def _hash_eight(
        self, starts: np.ndarray, lengths: np.ndarray, salts: np.ndarray
    ) -> np.ndarray:
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        return mix64(chunks + salts.view(np.uint64) * GOLDEN_GAMMA)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window by recursively combining its halves."""
    if width == 1:
        return values * GOLDEN_GAMMA
    if width % 2:
        return (
            window_hashes(values[:-1], width - 1) + values[width - 1 :]
        ) * GOLDEN_GAMMA
    half = width // 2
    half_hashes = window_hashes(values, half)
    hashes = half_hashes[:-half] * np.uint64(pow(int(GOLDEN_GAMMA), half, 1 << 64))
    hashes += half_hashes[half:]
    return hashes


def shingles(tokens: Ragged, width: int) -> Ragged:
    """Hash each row's ``width``-token shingles. A shorter, non-empty row yields one shingle."""
    starts = tokens.offsets[:-1]
    lengths = tokens.lengths
    values = np.zeros(len(tokens.values) + width - 1, dtype=np.uint64)
    np.add(tokens.values, 1, out=values[: len(tokens.values)])
    hashes = window_hashes(values, width)
    for length in set(lengths[(lengths > 0) & (lengths < width)].tolist()):
        has_length = lengths == length
        row_values = values[concat_ranges(starts[has_length], lengths[has_length])]
        hashes[starts[has_length]] = window_hashes(row_values, length)[::length]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    is_valid = np.ones(len(hashes), dtype=bool)
    is_valid[concat_ranges(starts + counts, lengths - counts)] = False
    return Ragged(hashes[is_valid], lengths_to_offsets(counts))


def minhash_bands(sets: Ragged, n_bands: int, band_size: int) -> np.ndarray:
    """Return ``n_bands`` LSH band keys per row, each combining ``band_size`` MinHash values.

    Two sets with Jaccard similarity ``s`` match on a band with probability ``s ** band_size``. A
    reversed random permutation is also random, so each permutation serves two bands: one takes
    the minimum and the other the maximum.
    """
    halves = sets.values.view(np.uint32)
    hashes32 = halves[::2] ^ halves[1::2]
    non_empty = np.flatnonzero(sets.lengths)
    starts = sets.offsets[non_empty]
    permuted = np.empty_like(hashes32)
    seeds = mix64(np.arange(1, n_bands * band_size + 1, dtype=np.uint64))
    band_hashes = seeds[:n_bands, None]
    extrema = np.empty((n_bands, len(non_empty)), dtype=np.uint32)
    for multipliers in (seeds.astype(np.uint32) | 1).reshape(band_size, n_bands):
        for band in range(0, n_bands, 2):
            np.multiply(hashes32, multipliers[band], out=permuted)
            for reducer, output in zip((np.minimum, np.maximum), extrema[band:]):
                reducer.reduceat(permuted, starts, out=output)
        band_hashes = mix64(band_hashes + extrema)
    keys = np.zeros((len(sets), n_bands), dtype=np.uint64)
    keys[non_empty] = band_hashes.T
    return keys
