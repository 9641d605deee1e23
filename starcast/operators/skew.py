"""Skew-aware joins for data in which one key holds a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which excludes the common "aggregate by id, then join back" pattern. Hot keys are therefore detected
from a sample and salted. The sample affects only how work is distributed, never the results.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from starcast.session import get_shuffle_partitions

# Inputs up to this many bytes cannot overload a task, so hot key detection is skipped.
SMALL_INPUT_SETTING = "spark.starcast.skew.smallInputBytes"
SMALL_INPUT_BYTES = 4 << 20
SAMPLE_SETTING = "spark.starcast.skew.sampleFraction"
SAMPLE_FRACTION = 0.01

# Number of salt buckets a hot key gets for each shuffle partition that it would fill.
SPLITS_PER_PARTITION = 8
ROWS_PER_TILE = 128

# A lookup table this many times larger than the other join side is prefiltered before the shuffle.
FEW_ROWS_RATIO = 100

# Maximum number of 64-bit words in the Bloom-style bitmap used to prefilter ids.
MARK_WORDS = 1 << 18


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that would each fill half a shuffle partition or more.

    ``pieces`` maps each hot key's hash to its number of salt buckets, a power of two. By definition
    there are fewer than twice as many hot keys as shuffle partitions.
    """

    keys: tuple[str, ...] = ()
    pieces: Mapping[int, int] = field(default_factory=dict)
    estimated_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._among(self.pieces)

    def salt_count(self) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless it is hot."""
        count = F.lit(1)
        for n_salts in sorted(set(self.pieces.values())):
            hashes = [
                key_hash
                for key_hash, key_salts in self.pieces.items()
                if key_salts == n_salts
            ]
            count = F.when(self._among(hashes), n_salts).otherwise(count)
        return count

    def _among(self, hashes: Iterable[int]) -> Column:
        """Build an IN predicate on the key hash, as SQL to pass thousands of values in one call."""
        columns = ", ".join(f"`{key}`" for key in self.keys)
        return F.expr(
            f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
        )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's inputs from plan statistics, without executing it."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(scans.apply(index)) for index in range(scans.size()))


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _is_small(rows: DataFrame) -> bool:
    threshold = rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    return get_input_bytes(rows) <= int(threshold)


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the auto-broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _estimated_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys from a sample of the key columns."""
    if _is_small(rows):
        return HotKeys()
    fraction = float(rows.sparkSession.conf.get(SAMPLE_SETTING, str(SAMPLE_FRACTION)))
    hot = find_weighted_hot_keys(
        rows.select(*keys).sample(fraction, seed=0), keys, F.lit(1)
    )
    return replace(hot, estimated_rows=int(hot.estimated_rows / fraction))


def find_weighted_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: Column | str
) -> HotKeys:
    """Detect the keys that will be hot once each input row has expanded to ``weight`` rows."""
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    totals = rows.rollup(F.xxhash64(*keys).alias("key")).agg(
        F.sum(weight).alias("weight")
    )
    counts = dict(
        totals.orderBy(F.desc("weight")).limit(2 * n_partitions + 1).collect()
    )
    rows_per_partition = counts.pop(None, 0) / n_partitions
    hot_counts = {
        key: n
        for key, n in sorted(counts.items())
        if n > max(rows_per_partition / 2, 1)
    }
    target_splits = {
        key: int(SPLITS_PER_PARTITION * n / rows_per_partition)
        for key, n in hot_counts.items()
    }
    salt_counts = {
        key: 1 << n_splits.bit_length() for key, n_splits in target_splits.items()
    }
    return HotKeys(tuple(keys), salt_counts, int(sum(hot_counts.values())))


def _salt(rows: DataFrame, hot: HotKeys) -> Column:
    atomic_cols = [
        column.name for column in rows.schema if isinstance(column.dataType, AtomicType)
    ]
    return F.when(
        hot.matches(), F.pmod(F.hash(*atomic_cols), hot.salt_count())
    ).otherwise(0)


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup_df`` with one or a few rows per key.

    Hot-key rows are salted with a hash of their content, which is deterministic across task
    retries, and the matching lookup rows are replicated to every salt. Salting is skipped if
    ``lookup_df`` is small enough to broadcast. Pass ``hot`` to reuse previously detected hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the salted copies of the table")
    if get_input_bytes(lookup_df) > FEW_ROWS_RATIO * get_input_bytes(
        rows
    ) and will_be_broadcast(rows):
        lookup_df = lookup_df.join(
            F.broadcast(rows.select(*keys).distinct()), list(keys), "left_semi"
        )
    if will_be_broadcast(lookup_df):
        hot = HotKeys()
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(lookup_df, list(keys), how)
    salted_df = rows.withColumn("_salt", _salt(rows, hot))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.salt_count() - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_users_and_businesses(
    pairs: DataFrame, users: DataFrame, businesses: DataFrame, how: str = "left"
) -> DataFrame:
    """Enrich each (user_id, business_id) row with its user and business columns."""
    hot_users = (
        HotKeys() if will_be_broadcast(users) else find_hot_keys(pairs, ["user_id"])
    )
    with_business = skew_join(pairs, businesses, ["business_id"], how)
    return skew_join(with_business, users, ["user_id"], how, hot_users)


def prefiltered_join(ids: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join a single column of distinct ``ids`` to a ``lookup_df`` with many other ids.

    A bounded-size, Bloom-style bitmap drops most non-matching rows before the shuffle, with no
    false negatives. ``ids`` is scanned twice, so it should be materialized.
    """
    (key,) = ids.columns
    word_index = F.pmod(F.hash(key), MARK_WORDS)
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return ids.join(lookup_df.join(F.broadcast(bitmap), might_match, "left_semi"), key)


def sum_wide_terms(
    rows: DataFrame, key: str, terms: Mapping[str, str], hot: HotKeys
) -> DataFrame:
    """Sum each SQL expression in ``terms`` by ``key``, for terms much wider than the input row.

    With high-cardinality keys, Spark would shuffle nearly one wide partial sum per row. This
    shuffles the narrow input rows instead. Hot keys are salted and aggregated in two stages.
    """
    sums = [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]
    if not hot:
        return rows.repartition(key).groupBy(key).agg(*sums)
    salted_df = rows.withColumn("_salt", _salt(rows, hot))
    partial_sums = salted_df.repartition(key, "_salt").groupBy(key, "_salt").agg(*sums)
    return partial_sums.groupBy(key).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in terms)
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out or an expensive per-row step.

    AQE sizes tasks by input bytes and would otherwise coalesce these rows into too few partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def join_in_tiles(
    split_df: DataFrame,
    replicated_df: DataFrame,
    key: str,
    group_size: str,
    divide_by: str,
) -> DataFrame:
    """Run a many-to-many inner join, splitting each large key into tiles.

    Both sides must have the key's ``group_size`` column. Each row of ``split_df`` is assigned to
    one tile by the hash of ``divide_by``. Rows of ``replicated_df`` go to every tile of their key.
    """
    max_tiles = SPLITS_PER_PARTITION * get_shuffle_partitions(split_df.sparkSession)
    n_tiles = F.least(F.ceil(F.col(group_size) / ROWS_PER_TILE), F.lit(max_tiles))
    split_df = split_df.withColumn("_tile", F.pmod(F.xxhash64(divide_by), n_tiles))
    replicated_df = replicated_df.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    left, right = (
        repartition_for_parallelism(side.drop(group_size), key, "_tile")
        for side in (split_df, replicated_df)
    )
    return left.join(right.hint("merge"), [key, "_tile"]).drop("_tile")
