"""Partition each block of a join into task-sized tiles by salting the unbounded probe side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.skew import skew_join


def assign_tiles(df: DataFrame, weight: Column, target_weight: int) -> DataFrame:
    """Add a ``slice`` column to materialised (block, id, is_guest) rows.

    Each (block, slice) pair identifies a tile. A block's probe rows (``is_guest``) are
    hash-partitioned into slices of about ``target_weight``. Its build rows, which must be bounded
    in size, are replicated to every slice. Blocks without probe rows are dropped.
    """
    n_slices = F.ceil(F.sum(weight) / target_weight).alias("n_slices")
    slice_counts = df.filter("is_guest").groupBy("block").agg(n_slices)
    probe_slice = F.array(F.pmod(F.xxhash64("id", "block"), F.col("n_slices")))
    all_slices = F.sequence(F.lit(0).cast("long"), F.col("n_slices") - 1)
    joined = skew_join(df, slice_counts, ["block"], "inner")
    return joined.withColumn(
        "slice", F.explode(F.when(F.col("is_guest"), probe_slice).otherwise(all_slices))
    )
