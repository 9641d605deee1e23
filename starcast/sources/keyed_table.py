"""Atomic, idempotent upserts on plain Parquet."""

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.sources import storage


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    An upsert writes only its own rows to a new part folder, then publishes a small commit file that
    lists the active parts. A run that fails before committing leaves the table unchanged. Newer
    parts take precedence on read, and parts are compacted once there are more than ``max_parts``.
    Files are never deleted, so readers of older commits are unaffected. If ``keys`` is empty, the
    table is append-only.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    max_parts: int = 8

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._is_committed(0)

    def has(self, change_id: str) -> bool:
        """Return whether the change with this id has already been applied."""
        if storage.exists(self.spark, self._receipt(change_id)):
            return True
        return self.exists() and self._head()["change"] == change_id

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(None, "created", schema, [])

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been committed in {self.folder}")
        head = self._head()
        return self._merged(head["parts"], StructType.fromJson(head["schema"]))

    def upsert(self, df: DataFrame, change_id: str) -> None:
        """Upsert ``df``, which must be unique by key. No-op if the change is already applied."""
        head = self._head() if self.exists() else None
        if self.has(change_id):
            return
        parts = [*(head["parts"] if head else []), self._write(df)]
        if len(parts) > self.max_parts:
            parts = self._folded(parts, df.schema)
        self._commit(head, change_id, df.schema, parts)

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version:010d}.json"

    def _receipt(self, change_id: str) -> str:
        return f"{self.folder}/applied/{change_id}"

    def _is_committed(self, version: int) -> bool:
        return storage.exists(self.spark, self._commit_path(version))

    def _head(self) -> dict:
        """Find the latest commit by binary search, as streaming creates too many commits to list."""
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        n_commits = bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not self._is_committed(version),
        )
        return storage.read_json(self.spark, self._commit_path(n_commits - 1))

    def _commit(
        self, head: dict | None, change_id: str, schema: StructType, parts: list[str]
    ) -> None:
        """Publish the next commit, failing if another writer already has. The head commit records
        the latest change id, so a marker file is written for that change before it is superseded.
        """
        if head and not storage.exists(self.spark, self._receipt(head["change"])):
            storage.publish_json(
                self.spark, self._receipt(head["change"]), head["number"]
            )
        version = head["number"] + 1 if head else 0
        commit = {
            "number": version,
            "change": change_id,
            "schema": schema.jsonValue(),
            "parts": parts,
        }
        storage.publish_json(self.spark, self._commit_path(version), commit)

    def _path(self, part: str) -> str:
        return f"{self.folder}/parts/{part}"

    def _write(self, df: DataFrame) -> str:
        part = uuid.uuid4().hex
        df.write.parquet(self._path(part))
        return part

    def _merged(self, parts: list[str], schema: StructType) -> DataFrame:
        """Merge parts, keeping the latest row for each key.

        The oldest part is usually by far the largest, so it is anti-joined rather than aggregated.
        """
        if not parts:
            return self.spark.createDataFrame([], schema)
        if not self.keys:
            return self.spark.read.schema(schema).parquet(*map(self._path, parts))
        base_df, *delta_dfs = (
            self.spark.read.schema(schema).parquet(self._path(p)) for p in parts
        )
        if not delta_dfs:
            return base_df
        updates_df = delta_dfs[0]
        if len(delta_dfs) > 1:
            deltas_with_age = (
                df.withColumn("_age", F.lit(-index))
                for index, df in enumerate(delta_dfs)
            )
            latest_values = [
                F.min_by(c, "_age").alias(c) for c in schema.names if c not in self.keys
            ]
            updates_df = (
                reduce(DataFrame.union, deltas_with_age)
                .groupBy(*self.keys)
                .agg(*latest_values)
            )
        unchanged_df = base_df.join(updates_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(updates_df).select(*schema.names)

    def _folded(self, parts: list[str], schema: StructType) -> list[str]:
        """Compact the newest parts into one, stopping at a part over twice their combined size."""
        sizes = [
            storage.get_size_and_mtime(self.spark, self._path(part))[0]
            for part in parts
        ]
        n_retained = len(parts) - 2
        while n_retained and sizes[n_retained - 1] <= 2 * sum(sizes[n_retained:]):
            n_retained -= 1
        return [
            *parts[:n_retained],
            self._write(self._merged(parts[n_retained:], schema)),
        ]
