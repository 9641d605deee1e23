"""IVF-PQ in NumPy: inverted lists with product-quantised residuals (Jegou et al., TPAMI 2011)."""

import math
from dataclasses import dataclass, replace

import numpy as np

SUBSPACE_DIMENSIONS = 8
N_CODEWORDS = 256
_TRAINING_ROWS_PER_CODEWORD = 24
_CALIBRATION_PAIRS = 2000
_BATCH_ROWS = 1024

# Tolerance for float32 rounding error when summing lookup table entries.
_ERROR_MARGIN = 1e-3


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow. Rows must be finite and non-zero."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    batches = np.array_split(points, -(-len(points) // _BATCH_ROWS))
    return np.concatenate(
        [(batch @ centres.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, k: int, n_iterations: int = 6) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first ``k`` points. The input must be shuffled."""
    centres = points[:k].copy()
    for _ in range(n_iterations):
        labels = _nearest_centroids(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centres)) for column in points.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass(frozen=True)
class ProductQuantiser:
    """Coarse centroids (``centres``) and one codebook per residual subspace (``codewords``).

    Each vector is assigned to the inverted list whose centroid has the highest cosine similarity,
    and probes the ``n_probes`` nearest lists.
    """

    centres: np.ndarray
    codewords: np.ndarray
    n_probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, min_cosine: float, target_recall: float
    ) -> "ProductQuantiser":
        """Train on shuffled unit vectors whose length is a multiple of ``SUBSPACE_DIMENSIONS``."""
        sample = sample.astype(np.float32)
        coarse = cls(_k_means(sample, n_lists), np.zeros(0), 1)
        sample = sample[: _TRAINING_ROWS_PER_CODEWORD * N_CODEWORDS]
        residuals = sample - coarse.centres[coarse.probes(sample)[:, 0]]
        subspaces = np.split(residuals, sample.shape[1] // SUBSPACE_DIMENSIONS, axis=1)
        codewords = np.array(
            [_k_means(subspace, N_CODEWORDS) for subspace in subspaces]
        )
        n_probes = coarse._sufficient_probes(
            sample[-_CALIBRATION_PAIRS:], min_cosine, target_recall
        )
        return replace(coarse, codewords=codewords, n_probes=n_probes)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the list ids to probe for each vector, starting with its assigned list."""
        list_ids = []
        for batch in np.array_split(vectors, -(-len(vectors) // _BATCH_ROWS)):
            distances = -self._affinity(batch)
            nearest = distances.argpartition(self.n_probes - 1, axis=1)[
                :, : self.n_probes
            ]
            order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
            list_ids.append(np.take_along_axis(nearest, order, axis=1))
        return np.concatenate(list_ids)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and its reconstruction error."""
        subspaces = np.split(
            vectors - self.centres[list_ids], len(self.codewords), axis=1
        )
        codes = np.column_stack(
            list(map(_nearest_centroids, subspaces, self.codewords))
        ).astype(np.uint8)
        return codes, np.linalg.norm(vectors - self.decode(list_ids, codes), axis=1)

    def decode(self, list_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their list ids and PQ codes."""
        residuals = self.codewords[np.arange(len(self.codewords)), codes]
        return self.centres[list_ids] + residuals.reshape(len(codes), -1)

    def asymmetric_distances(
        self, queries: np.ndarray, list_ids: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Return the (codes, queries) matrix of squared distances to unquantised unit queries.

        Each distance takes one table lookup per subspace.
        """
        queries = queries.astype(np.float32)
        unique_list_ids, inverse = np.unique(list_ids, return_inverse=True)
        products = (self.centres[unique_list_ids] @ queries.T)[inverse]
        for codebook, subqueries, subcodes in zip(
            self.codewords, np.split(queries.T, codes.shape[1]), codes.T
        ):
            products += (codebook @ subqueries).take(subcodes, axis=0)
        products *= -2
        return products + (
            1 + (self.decode(list_ids, codes) ** 2).sum(axis=1, keepdims=True)
        )

    @staticmethod
    def distance_limits(errors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return the largest squared distance at which each code can still reach ``min_cosine``.

        The bound follows from the triangle inequality and the reconstruction ``errors``.
        """
        return (math.sqrt(2 - 2 * min_cosine) + errors) ** 2 + _ERROR_MARGIN

    def _affinity(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(self.centres, axis=1).clip(1e-12)
        return vectors.astype(np.float32) @ self.centres.T / norms

    def _sufficient_probes(
        self, sample: np.ndarray, min_cosine: float, target_recall: float
    ) -> int:
        """Return the fewest probes that reach ``target_recall`` on pairs at exactly ``min_cosine``.

        Each pair is a sample vector and a copy rotated in a random direction. A pair is found if
        either vector probes the other's assigned list.
        """
        vectors = np.resize(sample, (_CALIBRATION_PAIRS, sample.shape[1]))
        noise = np.random.default_rng(0).normal(size=vectors.shape) * (
            sample.std(axis=0) + 1e-6
        )
        noise -= vectors * (noise * vectors).sum(axis=1, keepdims=True)
        rotated = min_cosine * vectors + math.sqrt(
            1 - min_cosine**2
        ) * normalize_rows(noise)
        scores = self._affinity(vectors), self._affinity(rotated)
        ranks = [
            (
                query
                >= np.take_along_axis(query, target.argmax(axis=1)[:, None], axis=1)
            ).sum(axis=1)
            for query, target in (scores, scores[::-1])
        ]
        return int(np.quantile(np.minimum(*ranks), target_recall, method="higher"))
