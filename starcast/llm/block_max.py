"""Exact top-k cosine search using a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from dataclasses import dataclass

import numpy as np

from starcast.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
_INITIAL_BATCH_SIZE = 8

# Round cosine scores so that floating-point summation order cannot affect tie-breaking.
_ROUND_DECIMALS = 12


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index of sparse vectors with positive weights, partitioned into blocks of slots.

    The postings for term ``t`` in block ``b`` start at ``first[t * n_blocks + b]``, and their
    maximum weight is ``maxima[t, b]``. ``rows`` maps each slot to its vector's row index.
    """

    rows: np.ndarray
    first: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    maxima: np.ndarray

    @classmethod
    def build(
        cls,
        terms: Ragged,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = BLOCK_SIZE,
    ) -> "BlockMaxIndex":
        """Build an index from non-empty vectors.

        Vectors are clustered by length and rarest term, which keeps the upper bounds of the other
        blocks low.
        """
        doc_freqs = np.bincount(terms.values)[terms.values]
        rarest_indices = np.lexsort((doc_freqs, terms.rows))[terms.offsets[:-1]]
        rows = np.lexsort(
            (weights[rarest_indices], terms.values[rarest_indices], terms.lengths)
        )
        slots = rows.argsort()[terms.rows]
        n_blocks = -(-len(terms) // block_size)
        term_block_ids = terms.values * n_blocks + slots // block_size
        maxima = np.zeros(n_terms * n_blocks)
        np.maximum.at(maxima, term_block_ids, weights)
        order = term_block_ids.argsort(kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=len(maxima))
        ).astype(np.int32)
        maxima = maxima.reshape(n_terms, n_blocks)
        return cls(rows, offsets, slots[order].astype(np.int32), weights[order], maxima)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row indices and scores of the top ``k`` positive dot products.

        Ties are broken by row index. Blocks are scored in batches of increasing size, in descending
        order of upper bound, until no remaining bound reaches the k-th best score.
        """
        upper_bounds = weights @ self.maxima[terms]
        blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = self.rows[:0]
        scores = np.zeros(0)
        batch_size = _INITIAL_BATCH_SIZE
        threshold = 0.0
        while len(blocks):
            slot_scores = self._score(terms, weights, blocks[:batch_size])
            slots = (slot_scores > threshold).nonzero()[0]
            rows = np.append(rows, self.rows[slots])
            scores = np.append(scores, slot_scores[slots])
            if len(rows) >= k:
                threshold = max(
                    np.partition(scores, -k)[-k] - 2 * 10.0**-_ROUND_DECIMALS, 0.0
                )
                rows = rows[scores > threshold]
                scores = scores[scores > threshold]
            blocks = blocks[batch_size:][upper_bounds[blocks[batch_size:]] > threshold]
            batch_size *= 4
        scores = scores.round(_ROUND_DECIMALS)
        top_k = np.lexsort((rows, -scores))[:k]
        return rows[top_k], scores[top_k]

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product for each slot in the given blocks. Other slots score 0."""
        term_block_ids = (terms[:, None] * self.maxima.shape[1] + blocks).ravel()
        lengths = self.first[term_block_ids + 1] - self.first[term_block_ids]
        postings = concat_ranges(self.first[term_block_ids], lengths)
        products = self.weights.take(postings) * weights.repeat(len(blocks)).repeat(
            lengths
        )
        return np.bincount(self.slots.take(postings), products)
