"""Remove exact and near-duplicate lines across a corpus.

Each line gets a MinHash signature of its character shingles. Lines that collide in any LSH band are
candidates, their Jaccard similarity is verified exactly, and union-find merges the verified pairs
into connected components. The default 16 bands of four hashes find a pair at exactly 80% similarity
with a probability of 99.98%.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import Ragged
from starcast.llm.frames import store, unique_column_name, replace_text
from starcast.llm.set_similarity import (
    SimilarityConfig,
    document_sort_key,
    find_canonical_positions,
)
from starcast.llm.text import to_code_points, shingles

# Every character starts a shingle, so less text fits in the CPU cache than with word shingles.
SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class LineLSHConfig:
    """LSH settings that link lines with at least ``percent`` character-shingle Jaccard similarity."""

    shingle_chars: int = 8
    percent: int = 80
    n_bands: int = 16
    band_size: int = 4

    def shingles(self, lines: pa.Array) -> Ragged:
        """Return each line's shingles after ASCII lower-casing and whitespace trimming."""
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        return shingles(to_code_points(normalized), self.shingle_chars)

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two lines of the given similarity collide in no band."""
        return (1 - similarity**self.band_size) ** self.n_bands

    def similarity(self) -> SimilarityConfig:
        """Build a similarity config with one hash table per band."""
        tables = tuple((band,) for band in range(self.n_bands))
        signature_shape = self.n_bands, self.band_size
        return SimilarityConfig(
            self.shingles, self.percent, *signature_shape, tables, SLICE_BYTES
        )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _find_duplicate_positions(docs: DataFrame, config: LineLSHConfig) -> DataFrame:
    """Return each duplicate line's position (``place``) and its canonical position (``first``)."""
    keyed_docs = docs.select(document_sort_key().alias("doc"), "text")
    lines = keyed_docs.select(
        "doc", F.posexplode(_split_lines()).alias("line_no", "text")
    )
    lines = lines.select(F.struct("doc", "line_no").alias("place"), "text")
    return find_canonical_positions(lines, config.similarity(), repeats_only=True)


def find_duplicate_lines(
    docs: DataFrame, config: LineLSHConfig = LineLSHConfig()
) -> DataFrame:
    """Return (doc_id, line_no, kept_doc_id, kept_line_no) for each line :func:`dedup_lines` removes.

    The ``kept_`` columns identify the line that is kept instead. Line numbers are zero-based.
    """
    columns = []
    for position_col, prefix in (("place", ""), ("first", "kept_")):
        doc_key = F.col(f"{position_col}.doc")
        columns.append(
            F.when(~doc_key["is_unnamed"], doc_key["doc_id"]).alias(f"{prefix}doc_id")
        )
        columns.append(F.col(f"{position_col}.line_no").alias(f"{prefix}line_no"))
    return _find_duplicate_positions(docs, config).select(*columns)


def dedup_lines(
    docs: DataFrame,
    config: LineLSHConfig = LineLSHConfig(),
    count_col: str = "n_lines_removed",
) -> DataFrame:
    """Return all rows with duplicate lines removed from ``text`` and counted in ``count_col``.

    Lines are split on line feeds. Each connected component keeps its earliest line in the document
    with the smallest ``doc_id``. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows count as one document and get the same result. Blank lines are
    always kept, a line shorter than a shingle forms one shingle, and long lines are not truncated.
    Null and empty texts are unchanged, and a text that loses every line becomes empty.
    """
    doc_key_col = unique_column_name(docs, "doc")
    removed_col = unique_column_name(docs, "gone")
    removals = store(
        _find_duplicate_positions(docs, config)
        .groupBy(F.col("place.doc").alias(doc_key_col))
        .agg(F.collect_set("place.line_no").alias(removed_col))
    )
    lines_col = unique_column_name(docs, "lines")
    joined = docs.withColumn(doc_key_col, document_sort_key()).join(
        removals.hint("shuffle_hash"), doc_key_col, "left"
    )
    # Without explode, a downstream filter on the text would inline the split and rerun it per line.
    joined = joined.withColumn(
        lines_col, F.explode(F.array(F.when(F.isnotnull(removed_col), _split_lines())))
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), removed_col
    )
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get(lines_col, line_no)), "\n"
    )
    deduped = replace_text(joined, F.coalesce(deduped_text, "text"))
    n_removed = F.zeroifnull(F.array_size(removed_col)).cast("long")
    return deduped.withColumn(count_col, n_removed).drop(
        doc_key_col, removed_col, lines_col
    )


def drop_duplicate_lines(
    docs: DataFrame, config: LineLSHConfig = LineLSHConfig()
) -> DataFrame:
    """Apply :func:`dedup_lines`, keeping the input columns and dropping documents it makes blank."""
    count_col = unique_column_name(docs, "count")
    deduped = dedup_lines(docs, config, count_col)
    return deduped.filter((F.col(count_col) == 0) | F.col("text").rlike(r"\S")).drop(
        count_col
    )
