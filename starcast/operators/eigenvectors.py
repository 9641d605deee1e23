"""Leading eigenvectors of a sparse symmetric matrix stored as a DataFrame (LOBPCG; Knyazev, 2001).

The vectors are also a DataFrame, with one row per dimension. Each iteration runs one join with the
matrix and one sum of small Gram matrices; only that sum is collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.batches import matrix_to_lists, lists_to_matrix
from starcast.operators.skew import find_hot_keys, skew_join
from starcast.sources.storage import materialize, release

# An eigenvector's error is bounded by its residual norm divided by the eigengap. Iteration stops
# when that bound is below CONVERGENCE_TOLERANCE, or the relative residual is below
# ROUNDOFF_TOLERANCE.
CONVERGENCE_TOLERANCE = 1e-8
ROUNDOFF_TOLERANCE = 1e-11


def _to_state_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Stack the subspace vectors, their products with the sparse matrix, and ``shift``, in order."""
    return np.column_stack([lists_to_matrix(batch["state"]), batch["shift"]])


def _transform_state(state_df: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Replace the state with its product with each matrix in ``weights``, one column per key."""

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = {
                name: matrix_to_lists(_to_state_matrix(batch) @ matrix)
                for name, matrix in weights.items()
            }
            yield pa.record_batch(
                {"row": batch["row"], "shift": batch["shift"], **products}
            )

    array_fields = (f"{name} array<double>" for name in weights)
    return state_df.mapInArrow(
        multiply_batches, ", ".join(["row string, shift double", *array_fields])
    )


def _compute_gram_matrix(state_df: DataFrame) -> np.ndarray:
    """Compute the pairwise inner products of the state matrix's columns."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.ravel(
            sum((block.T @ block for block in map(_to_state_matrix, batches)), 0.0)
        )
        yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    cell_sums = (
        state_df.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    cells = cell_sums.toArrow().sort_by("cell")[1].to_numpy()
    return cells.reshape(round(len(cells) ** 0.5), -1)


def _rayleigh_ritz(gram: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest Ritz values and their vectors' weights, zero-padded to ``block_size``."""
    subspace_dim = len(gram) // 2
    projected = gram[:subspace_dim, subspace_dim:-1] - np.outer(
        gram[-1, :subspace_dim], gram[-1, :subspace_dim]
    )
    norms = np.sqrt(gram.diagonal()[:subspace_dim])
    scale = np.divide(1, norms, out=np.zeros(subspace_dim), where=norms > 1e-100)
    overlaps = gram[:subspace_dim, :subspace_dim]
    basis = np.zeros((subspace_dim, 0))
    # Orthonormalize the current Ritz vectors first, so only other directions are dropped as dependent.
    for block in np.hsplit(np.diag(scale), [block_size]):
        block = block - basis @ (basis.T @ overlaps @ block)
        eigvals, eigvecs = np.linalg.eigh(block.T @ overlaps @ block)
        basis = np.hstack(
            [
                basis,
                block @ eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6]),
            ]
        )
    ritz_values, rotation = np.linalg.eigh(basis.T @ projected @ basis)
    weights = np.pad(basis @ rotation[:, ::-1], ((0, 0), (0, block_size)))
    return (
        np.pad(ritz_values[::-1], (0, block_size))[:block_size],
        weights[:, :block_size],
    )


def _compute_next_subspace(
    gram: np.ndarray, block_size: int, k: int
) -> tuple[np.ndarray, dict]:
    """Return the top ``k`` eigenvalue estimates and the weights for each block of the next subspace.

    The subspace consists of the Ritz vectors, the previous search directions and, as the new
    ``vectors``, the residuals. On convergence, ``vectors`` is the only block and gives the
    eigenvectors.
    """
    ritz_values, weights = _rayleigh_ritz(gram, block_size)
    subspace_dim = len(weights)
    zeros = np.zeros((len(weights) + 1, 2 * block_size))
    residual_norms = np.sqrt(gram.diagonal()[subspace_dim - block_size : subspace_dim])
    eigengaps = np.minimum(
        -np.diff(ritz_values, prepend=np.inf), -np.diff(ritz_values, append=-np.inf)
    )
    tolerances = np.maximum(
        CONVERGENCE_TOLERANCE * eigengaps,
        ROUNDOFF_TOLERANCE * (ritz_values[0] + gram[-1, -1]),
    )
    if subspace_dim > block_size and (residual_norms <= tolerances)[:k].all():
        return ritz_values[:k], {"vectors": np.vstack([weights[:, :k], zeros[:, :k]])}
    retained_weights = np.hstack(
        [weights, weights * (np.arange(subspace_dim) >= block_size)[:, None]]
    )
    return ritz_values[:k], {
        "kept": np.vstack([retained_weights, zeros]),
        "vectors": np.vstack(
            [-weights * ritz_values, weights, -gram[-1, :subspace_dim] @ weights]
        ),
        "kept_images": np.vstack([zeros[1:], retained_weights, zeros[:1]]),
    }


def compute_top_eigenvectors(
    entries: DataFrame, vectors_df: DataFrame, k: int
) -> tuple[np.ndarray, DataFrame]:
    """Compute the top ``k`` eigenpairs of a matrix minus the outer product of ``shift``.

    ``entries`` is a materialized (row, column, value) table. ``vectors_df`` has (row, shift,
    vectors) with more than ``k`` initial guesses. Returns the eigenvalues, and ``vectors_df`` with
    the guesses replaced by the eigenvectors.
    """
    hot_keys = find_hot_keys(entries, ["column"])
    block_size = len(vectors_df.first()["vectors"])
    sum_exprs = ", ".join(
        f"sum(value * vectors[{index}])" for index in range(block_size)
    )
    stale_dfs = []
    while True:
        vectors_by_column = vectors_df.select(F.col("row").alias("column"), "vectors")
        products = skew_join(
            entries, vectors_by_column, ["column"], "inner", hot_keys
        ).groupBy("row")
        joined = vectors_df.join(
            products.agg(F.expr(f"array({sum_exprs}) AS images")), "row"
        )
        state = F.concat(*vectors_df.columns[2:], "images").alias("state")
        state_df = materialize(joined.select("row", "shift", state))
        release(*stale_dfs)
        eigenvalues, weights = _compute_next_subspace(
            _compute_gram_matrix(state_df), block_size, k
        )
        vectors_df = _transform_state(state_df, weights)
        stale_dfs = [state_df]
        if "kept" not in weights:
            return eigenvalues, materialize(vectors_df)
