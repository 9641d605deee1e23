"""Find near-duplicate documents with MinHash and tensored LSH banding.

Standard banding needs four independent min-hashes per hash table. This module instead computes a
small set of half keys, of two min-hashes each, and uses every pair of them as the key of one table
(Andoni and Indyk, SODA 2006). The default 18 half keys give 153 tables from 36 min-hashes instead
of 612, and miss a pair at exactly 75% similarity with a probability of 8 in a million. Candidate
pairs are then verified against the full shingle sets.
"""

from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import Ragged
from starcast.llm.frames import unique_column_name
from starcast.llm.set_similarity import (
    SimilarityConfig,
    document_sort_key,
    find_canonical_positions,
)
from starcast.llm.text import NON_SPACE_TABLE, Words, shingles


@dataclass(frozen=True)
class TensoredLSHConfig:
    """LSH settings that link documents with at least ``percent`` word-shingle Jaccard similarity."""

    shingle_words: int = 5
    percent: int = 75
    n_half_keys: int = 18
    half_key_size: int = 2

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles after ASCII lower-casing and whitespace splitting."""
        return shingles(
            Words.of(texts, NON_SPACE_TABLE).hashes(), self.shingle_words
        ).distinct()

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair shares fewer than two half keys, so never collides."""
        p_match = similarity**self.half_key_size
        n = self.n_half_keys
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def similarity(self) -> SimilarityConfig:
        """Build a similarity config with one hash table per pair of half keys."""
        tables = tuple(combinations(range(self.n_half_keys), 2))
        signature_shape = self.n_half_keys, self.half_key_size
        return SimilarityConfig(
            self.shingle_sets, self.percent, *signature_shape, tables
        )


def _find_canonical_documents(docs: DataFrame, config: TensoredLSHConfig) -> DataFrame:
    return find_canonical_positions(
        docs.select(document_sort_key().alias("place"), "text"), config.similarity()
    )


def find_near_duplicates(
    docs: DataFrame, config: TensoredLSHConfig = TensoredLSHConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each input row of (doc_id, text).

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document
    with that id. A text shorter than a shingle forms one shingle. Null and blank texts have no
    shingles and are never linked. Long texts are not truncated. Duplicate rows get the same result,
    and different texts with the same id are evaluated separately. Null ids sort last. Other columns
    are ignored.
    """
    doc_id, component_id = (
        F.when(~F.col(f"{key_col}.is_unnamed"), F.col(f"{key_col}.doc_id"))
        for key_col in ("place", "first")
    )
    return _find_canonical_documents(docs, config).select(
        doc_id.alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: TensoredLSHConfig = TensoredLSHConfig()
) -> DataFrame:
    """Keep exactly one row per component of :func:`find_near_duplicates`, with all its columns.

    Ties on the smallest id are broken by the smallest text hash. Only one copy of a duplicate row
    is kept.
    """
    key_col = unique_column_name(docs, "place")
    canonical_keys = (
        _find_canonical_documents(docs, config)
        .filter("place = first")
        .select(F.col("place").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, document_sort_key()).dropDuplicates(
        [key_col]
    )
    return distinct_docs.join(canonical_keys.distinct(), key_col, "left_semi").drop(
        key_col
    )
