"""Skew-safe row numbers, running totals and top-k that never send a large group to one task.

Large groups are range-partitioned into blocks. Window functions run within each block, and the
totals of the preceding blocks are added as an offset. The number of blocks scales with the
session's shuffle partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcast.operators.skew import HotKeys, find_hot_keys, skew_join
from starcast.session import get_shuffle_partitions
from starcast.sources.storage import materialize

BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 20


def get_block_count(df: DataFrame) -> int:
    """Return the number of blocks needed to give each shuffle partition a few."""
    return BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _bucket_index(value: Column, bounds: list) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.lit(bounds)

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return F.when(
            F.try_element_at(bounds_array, next_index) <= value, next_index
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _sample_bounds(df: DataFrame, order_col: str, hot_keys: HotKeys) -> list:
    """Sample ``order_col`` boundaries that split the hot-key rows into blocks of similar size."""
    sample_size = get_block_count(df) * SAMPLES_PER_BLOCK
    fraction = min(1.0, sample_size / hot_keys.estimated_rows)
    sample = df.filter(hot_keys.matches()).select(order_col).sample(fraction, seed=0)
    values = (
        sample.orderBy(order_col)
        .limit(4 * sample_size)
        .toArrow()[order_col]
        .to_pylist()
    )
    step = max(1, len(values) // get_block_count(df))
    return list(dict.fromkeys(values[step::step]))


def _window_sums(
    measures: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: F.coalesce(F.sum(measure).over(window), F.lit(0))
        for name, measure in measures.items()
    }


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _totals_by_block(
    blocked_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    block_window: WindowSpec,
) -> DataFrame:
    """Sum each measure over ``block_window`` and add the totals of the key's preceding blocks.

    A key with a null ``_block`` is not split. The block totals are materialized so that Spark
    broadcasts them only if they are small.
    """
    offset_cols = {f"_before_{name}": F.col(name) for name in measures}
    block_offsets = materialize(
        blocked_df.filter(F.col("_block").isNotNull())
        .groupBy(*keys, "_block")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumns(
            _window_sums(offset_cols, _preceding_rows_window(keys, ["_block"]))
        )
        .drop(*measures)
    )
    return (
        skew_join(
            blocked_df.withColumns(_window_sums(measures, block_window)),
            block_offsets,
            [*keys, "_block"],
        )
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_before_{name}") for name in measures}
        )
        .drop("_block", *offset_cols)
    )


def running_totals_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    block: Column,
) -> DataFrame:
    """Compute :func:`running_totals` for a few large keys, using the given ``block`` index.

    ``block`` must be non-decreasing in the sort order.
    """
    block_window = _preceding_rows_window([*keys, "_block"], order_by)
    return _totals_by_block(
        df.withColumn("_block", block), keys, measures, block_window
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a column per entry in ``measures`` with its sum over the key's preceding rows.

    The ``order_by`` columns must not be null. Hot keys are split into blocks on the first of them.
    """
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.withColumns(
            _window_sums(measures, _preceding_rows_window(keys, order_by))
        )
    block = _bucket_index(F.col(order_by[0]), _sample_bounds(df, order_by[0], hot_keys))
    return running_totals_in_blocks(
        df, keys, order_by, measures, F.when(hot_keys.matches(), block)
    )


def history_totals(
    df: DataFrame,
    time_col: str,
    row_id_col: str,
    measures_by_key: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """For each key column, add sums over that key's rows with a strictly earlier ``time_col``.

    ``time_col`` is a non-null integer column and may contain ties. A timestamp shared by many
    hot-key rows appears in the sampled bounds and gets its own block. Rows in such a block do not
    precede one another, so they are further partitioned by ``row_id_col``.
    """

    def preceding_time_window(*partition_by: Column | str) -> WindowSpec:
        window = Window.partitionBy(*partition_by).orderBy(time_col)
        return window.rangeBetween(Window.unboundedPreceding, -1)

    result = df
    for key, measures in measures_by_key.items():
        hot_keys = find_hot_keys(df, [key])
        if not hot_keys:
            result = result.withColumns(
                _window_sums(measures, preceding_time_window(key))
            )
            continue
        edges = [
            edge
            for bound in _sample_bounds(df, time_col, hot_keys)
            for edge in (bound, bound + 1)
        ]
        block = F.when(hot_keys.matches(), _bucket_index(F.col(time_col), edges))
        blocked_df = result.withColumn("_block", block)
        blocked_df = blocked_df.withColumn(
            "_tied", F.when(F.col("_block") % 2 == 1, F.col(row_id_col))
        )
        block_window = preceding_time_window(key, "_block", "_tied")
        result = _totals_by_block(blocked_df, [key], measures, block_window).drop(
            "_tied"
        )
    return result


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, across the whole DataFrame.

    The first ``order_by`` column must be numeric and non-null. ``df`` is scanned three times, so it
    should be materialized.
    """
    n_blocks = get_block_count(df)
    quantiles = [block / n_blocks for block in range(1, n_blocks)]
    bounds = (
        df.agg(F.percentile_approx(order_by[0], quantiles, 10 * n_blocks)).first()[0]
        or []
    )
    blocked_df = df.withColumn("_block", _bucket_index(F.col(order_by[0]), bounds))
    block_sizes = dict(blocked_df.groupBy("_block").count().collect())
    offsets = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(len(bounds))), initial=0
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy(*order_by)
    )
    offset = F.get(F.lit(offsets), "_block").cast("long")
    return blocked_df.withColumn(output_col, offset + local_row_number).drop("_block")


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows even for
    a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
