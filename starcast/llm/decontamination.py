"""Detect benchmark contamination in training documents and remove the affected spans or documents.

The benchmark's word n-grams are normalised, hashed and broadcast. Tasks hash every n-gram in each
document and verify hash matches against the actual words. Documents are never shuffled. A benchmark
too large for a single broadcast is split into shards, with one scan per shard.

A word is a run of digits, ASCII letters (case-insensitive) and non-ASCII characters.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import HashSet
from starcast.llm.frames import (
    broadcast,
    store,
    make_text_udf,
    unique_column_name,
    expand_struct,
    replace_text,
)
from starcast.llm.text import ALPHANUMERIC_TABLE, Words, window_hashes

WINDOW_WORDS = 10

# The index for this much benchmark text uses about 100 MB of memory per task.
SHARD_BYTES = 2 << 20

_CONTAMINATION_SCHEMA = """
    n_words long, n_hit long, item_ids array<string>,
    spans array<struct<first_word: long, end_word: long, start: long, end: long>>"""


class BenchmarkNgramIndex:
    """An index of benchmark n-grams that supports lookup by hash and by text."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, ngram_size: int):
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        word_hashes = words.hashes()
        self.items: dict[bytes, list[str | None]] = {}
        hashes_by_size = defaultdict(list)
        for row in np.flatnonzero(word_hashes.lengths).tolist():
            size = min(ngram_size, len(word_hashes[row]))
            hashes_by_size[size].append(window_hashes(word_hashes[row], size))
            for start in range(words.offsets[row], words.offsets[row + 1] - size + 1):
                self.items.setdefault(words.phrase(start, size), []).append(
                    item_ids[row]
                )
        self.hashes = {
            size: HashSet(np.concatenate(arrays))
            for size, arrays in hashes_by_size.items()
        }

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, bytes]]:
        """Yield (row index, start word, end word, n-gram) for each verified match in a batch."""
        word_hashes = words.hashes().values
        for size, hash_set in self.hashes.items():
            positions, _ = hash_set.find(window_hashes(word_hashes, size))
            rows = np.searchsorted(words.offsets, positions, "right") - 1
            in_bounds = positions + size <= words.offsets[rows + 1]
            for row, position in zip(
                rows[in_bounds].tolist(), positions[in_bounds].tolist()
            ):
                if (ngram := words.phrase(position, size)) in self.items:
                    start = position - int(words.offsets[row])
                    yield row, start, start + size, ngram


def _merged(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _build_spans(words: Words, row: int, word_ranges: list[list[int]]) -> list[tuple]:
    """Convert one document's word ranges to spans with both word and character offsets."""
    first_words, end_words = np.array(word_ranges).T
    word_offset = words.offsets[row]
    text_start = words.text_starts[row]
    byte_offsets = np.array(
        [
            words.starts[first_words + word_offset],
            words.ends[end_words + word_offset - 1],
        ]
    )
    byte_offsets -= text_start
    text_bytes = np.frombuffer(words.data, np.uint8, byte_offsets.max(), text_start)
    starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(text_bytes & 0xC0 == 0x80), byte_offsets
    )
    return list(
        zip(*(column.tolist() for column in (first_words, end_words, starts, ends)))
    )


def _scan_shard(
    shard: Broadcast, texts: pa.Array, earlier: pa.Array | None = None
) -> dict:
    """Match texts against one shard and merge in the results from ``earlier`` shards."""
    words = Words.of(texts, ALPHANUMERIC_TABLE)
    hits = defaultdict(list)
    matched_ngrams = defaultdict(set)
    matched_ids = defaultdict(set)
    for row, start, end, ngram in shard.value.occurrences(words):
        hits[row].append((start, end))
        matched_ngrams[row].add(ngram)
    for row, previous in enumerate(earlier.to_pylist() if earlier is not None else []):
        if previous["spans"]:
            hits[row] += [
                (span["first_word"], span["end_word"]) for span in previous["spans"]
            ]
            matched_ids[row].update(previous["item_ids"])
    n_hit = [0] * len(texts)
    item_ids = [[]] * len(texts)
    spans = [[]] * len(texts)
    for row, intervals in hits.items():
        word_ranges = _merged(intervals)
        matched_ids[row].update(
            *(shard.value.items[ngram] for ngram in matched_ngrams[row])
        )
        n_hit[row] = sum(end - start for start, end in word_ranges)
        item_ids[row], spans[row] = sorted(matched_ids[row] - {None}), _build_spans(
            words, row, word_ranges
        )
    return {
        "n_words": np.diff(words.offsets),
        "n_hit": n_hit,
        "item_ids": item_ids,
        "spans": spans,
    }


def _iter_benchmark_shards(
    benchmark: DataFrame, ngram_size: int, shard_bytes: int
) -> Iterator[BenchmarkNgramIndex]:
    text = F.make_valid_utf8("text").alias("text")
    items_df = benchmark.select(F.col("item_id").cast("string"), text).distinct()
    n_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)
    for shard_id in range(n_shards):
        shard = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        ).toArrow()
        yield BenchmarkNgramIndex(
            shard["item_id"].to_pylist(), shard["text"].combine_chunks(), ngram_size
        )


def _with_contamination_struct(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of contamination results and return the DataFrame and column name."""
    result_col = unique_column_name(docs, "findings")
    for shard_id, shard in enumerate(
        _iter_benchmark_shards(benchmark, ngram_size, shard_bytes)
    ):
        scan_udf = make_text_udf(
            partial(_scan_shard, broadcast(docs.sparkSession, shard)),
            _CONTAMINATION_SCHEMA,
        )
        if shard_id:
            docs = store(docs).withColumn(result_col, scan_udf("text", result_col))
        else:
            docs = docs.withColumn(result_col, scan_udf("text"))
    return docs, result_col


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans``, computed from the full ``text``.

    ``benchmark`` has columns (item_id, text). An n-gram is ``ngram_size`` consecutive words of an
    item, or the whole item if it is shorter. ``n_hit`` counts the words covered by a matching
    n-gram, and ``spans`` holds the contiguous runs of those words as end-exclusive word and
    character offsets. ``item_ids`` lists the ids of the matched items as sorted strings.

    Null or empty documents and items have no words, and an empty benchmark matches nothing. Items
    with a null id still match but are omitted from ``item_ids``. Duplicate items are listed once,
    an n-gram shared by several items lists all of them, and duplicate documents get the same
    result.
    """
    docs, result_col = _with_contamination_struct(
        docs, benchmark, ngram_size, shard_bytes
    )
    return expand_struct(docs, F.col(result_col)).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, preserving the input schema."""
    docs, result_col = _with_contamination_struct(
        docs, benchmark, ngram_size, SHARD_BYTES
    )
    return docs.filter(F.col(result_col)["n_hit"] == 0).drop(result_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, keeping all rows."""
    docs, result_col = _with_contamination_struct(
        docs, benchmark, ngram_size, SHARD_BYTES
    )
    spans = F.col(result_col)["spans"]
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length("text").cast("long"))
    clean_segments = F.zip_with(
        starts, ends, lambda start, end: F.substring("text", start + 1, end - start)
    )
    clean_text = F.when(F.size(spans) > 0, F.array_join(clean_segments, "")).otherwise(
        F.col("text")
    )
    return replace_text(docs, clean_text).drop(result_col)
