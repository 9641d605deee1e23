"""Conversions between Arrow columns and NumPy matrices, for use on executors."""

import numpy as np
import pyarrow as pa


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def lists_to_imputed_matrix(lists: pa.ListArray, fill_values: np.ndarray) -> np.ndarray:
    """Convert lists of doubles to a matrix, imputing null, NaN and infinite values per column."""
    values = (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), len(fill_values))
    )
    return np.where(np.isfinite(values), values, fill_values)


def split_into_lists(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into a column of consecutive lists with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of lists."""
    return split_into_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
