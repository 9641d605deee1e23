"""Incrementally maintain token totals by source, language and tokenizer version.

An insert adds a document's count, a delete subtracts it, and an update does both. Each batch of
signed deltas is aggregated by group and upserted into the affected totals, so the cost scales with
the batch and the corpus is never rescanned. Commits are atomic and idempotent.
"""

import base64
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.llm.frames import broadcast, store, make_text_udf
from starcast.operators.batches import matrix_to_lists
from starcast.sources.keyed_table import KeyedTable

GROUP = ("source", "lang", "tokenizer")
METRIC_COLUMNS = ("n_docs", "n_tokens")

# Pre-tokenization pattern used by the GPT-2 family of byte-level BPE vocabularies.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's splitter overflows on a million consecutive spaces, so texts longer than this are
# pre-split with the same pattern.
_MAX_SAFE_CHARS = 400_000

# A struct join key keeps joins null-safe for groups with a null source or language.
_TOTALS_SCHEMA = "key struct<source: string, lang: string, tokenizer: string>, n_docs long, n_tokens long"


class Tokenizer(Protocol):
    """Interface for token counters. ``version`` must change whenever the counts would change."""

    version: str

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, or 0 for null."""


class BytePairTokenizer:
    """A byte-level BPE tokenizer built from the contents of a ``.tiktoken`` rank file."""

    def __init__(self, rank_file: bytes, pattern: str = GPT2_PATTERN):
        self.version = (
            f"bpe-{hashlib.sha256(rank_file + pattern.encode()).hexdigest()[:12]}"
        )
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = pattern
        self._whole, self._single = (
            tiktoken.Encoding(
                self.version,
                pat_str=split_pattern,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            for split_pattern in (pattern, "(?s).+")
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, treating special tokens as ordinary text."""
        return np.fromiter(
            (self._count(text or "") for text in texts.to_pylist()), np.int64
        )

    def _count(self, text: str) -> int:
        if len(text) <= _MAX_SAFE_CHARS:
            return len(self._whole.encode_ordinary(text))
        matches = regex.finditer(self._pattern, text)
        return sum(len(self._single.encode_ordinary(match[0])) for match in matches)


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return (doc_id, source, lang, tokenizer, n_tokens) per row and tokenizer, in a single scan.

    Texts are not truncated, and null or empty texts count as 0. Rows are not deduplicated. Nulls
    in ``doc_id``, ``source`` and ``lang`` are preserved, and extra columns are ignored.
    """
    bc_tokenizers = broadcast(docs.sparkSession, list(tokenizers))

    def count_batch(texts: pa.Array) -> dict:
        return {
            "counts": matrix_to_lists(
                np.column_stack(
                    [tokenizer.count(texts) for tokenizer in bc_tokenizers.value]
                )
            )
        }

    counted = make_text_udf(count_batch, "counts array<long>", 1 << 20)("text").alias(
        "counted"
    )
    versions = F.lit([tokenizer.version for tokenizer in tokenizers])
    counts = F.explode(F.map_from_arrays(versions, "counted.counts")).alias(
        "tokenizer", "n_tokens"
    )
    passthrough_cols = "doc_id", "source", "lang"
    return docs.select(*passthrough_cols, counted).select(*passthrough_cols, counts)


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    n_docs = F.lit(sign).cast("long")
    n_tokens = sign * F.zeroifnull("n_tokens").cast("long")
    return counts.select(*GROUP, n_docs.alias("n_docs"), n_tokens.alias("n_tokens"))


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas that add these document counts to the totals."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas that subtract these previously recorded document counts."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace ``before`` with ``after``, even if a document changes group."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


@dataclass(frozen=True)
class TokenLedger:
    """Token totals persisted in a folder on shared storage. Supports one writer at a time."""

    spark: SparkSession
    folder: str

    def has(self, batch_id: str | int) -> bool:
        """Return whether the batch with this id has been committed."""
        return self._table().has(self._change_id(batch_id))

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch of insert, delete and update deltas, and return whether it was new.

        An already committed batch id is skipped without reading the data, so interrupted runs are
        safe to retry and this method can be passed to ``foreachBatch``. An empty batch leaves the
        totals unchanged. A batch that would make a total negative is deleting data that was never
        inserted, so the entire batch is rejected with ``ValueError``.
        """
        if self.has(batch_id):
            return False
        table = self._table()
        table.create(StructType.fromDDL(_TOTALS_SCHEMA))
        key = F.struct(
            *(F.col(name).cast("string").alias(name) for name in GROUP)
        ).alias("key")
        sums = [F.sum(name).alias(name) for name in METRIC_COLUMNS]
        net_deltas = store(
            deltas.groupBy(*GROUP).agg(*sums).select(key, *METRIC_COLUMNS)
        )
        affected_totals = table.read().join(net_deltas, "key", "left_semi")
        totals = store(affected_totals.union(net_deltas).groupBy("key").agg(*sums))
        if (
            negative := totals.filter("n_docs < 0 OR n_tokens < 0").first()
        ) is not None:
            raise ValueError(
                f"batch {batch_id} would leave a negative total: {negative}"
            )
        table.upsert(totals, self._change_id(batch_id))
        return True

    def totals(self) -> DataFrame:
        """Return (source, lang, tokenizer, n_docs, n_tokens) for groups with a non-zero total.

        A null source or language is treated as a regular grouping value.
        """
        table = self._table()
        df = (
            table.read()
            if table.exists()
            else self.spark.createDataFrame([], _TOTALS_SCHEMA)
        )
        return df.filter("n_docs != 0 OR n_tokens != 0").select(
            "key.*", *METRIC_COLUMNS
        )

    def rollup(self) -> DataFrame:
        """Return the totals and per-tokenizer subtotals; ``level`` lists the grouping columns."""
        grouped_names = [F.when(F.grouping(name) == 0, name) for name in GROUP]
        grouping_sets = [
            GROUP,
            ("source", "tokenizer"),
            ("lang", "tokenizer"),
            ("tokenizer",),
        ]
        sums = [F.sum(name).alias(name) for name in METRIC_COLUMNS]
        level = F.concat_ws(",", *grouped_names).alias("level")
        return self.totals().groupingSets(grouping_sets, *GROUP).agg(*sums, level)

    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.folder, ["key"])

    @staticmethod
    def _change_id(batch_id: str | int) -> str:
        return f"batch-{hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]}"
