"""NumPy utilities for ragged arrays and 64-bit hashes, for use on executors."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of hashes at roughly the cost of the much faster ``sort``.

    Each index is packed into the low bits of its hash. A final pass over the nearly sorted hashes
    reorders the few whose high bits collide.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    return order[hashes[order].argsort(kind="stable")]


def to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as binary, which Spark transfers much faster than arrays."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return to_binary_array(matrix.ravel(), row_bytes * np.arange(len(matrix) + 1))


def binary_to_matrix(rows: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a matrix from one or more rows produced by :func:`matrix_to_binary`."""
    return np.frombuffer(b"".join(np.asarray(rows)), dtype).reshape(len(rows), -1)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow array of numeric lists. Nulls become empty rows."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_bytes(cls, rows: pa.Array | pa.ChunkedArray, dtype: type) -> "Ragged":
        """Deserialize rows produced by :meth:`to_bytes`."""
        values = np.frombuffer(b"".join(np.asarray(rows)), dtype)
        return cls(
            values,
            lengths_to_offsets(pc.binary_length(rows).to_numpy() // values.itemsize),
        )

    @classmethod
    def stack(cls, arrays: Iterable["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays, in order."""
        values, lengths = zip(*((array.values, array.lengths) for array in arrays))
        return cls(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def at(self, indices: np.ndarray) -> "Ragged":
        """Select the values at the given ascending flat indices, preserving row membership."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        boundaries = np.ones(len(values) + 1, dtype=bool)
        boundaries[1:-1] = values[1:] != values[:-1]
        boundaries[self.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return self.holding(values).at(boundaries[:-1]), np.diff(boundaries)

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        return self.counted()[0]

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def to_bytes(self) -> pa.Array:
        """Serialize each row as one binary value, for data that Spark only needs to transfer."""
        return to_binary_array(self.values, self.offsets * self.values.itemsize)

    def to_lists(self, null_mask: pa.Array | None = None) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes become int64, as Spark has no unsigned types."""
        is_hash = isinstance(self.values, np.ndarray) and self.values.dtype == np.uint64
        values = self.values.view(np.int64) if is_hash else self.values
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), values, mask=null_mask
        )


class HashSet:
    """An immutable set of well-mixed 64-bit hashes, optimized for bulk lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self.members = np.unique(hashes)
        prefix_bits = min(len(self.members).bit_length() + 6, 26)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, dtype=bool)
        self._occupied[self.members >> self._shift] = True

    def __len__(self) -> int:
        return len(self.members)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes in ``hashes`` and in ``members``."""
        query_indices = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        candidates = hashes[query_indices]
        member_indices = np.searchsorted(self.members[:-1], candidates)
        is_member = self.members[member_indices] == candidates
        return query_indices[is_member], member_indices[is_member]
