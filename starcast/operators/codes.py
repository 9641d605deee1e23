"""Dictionary encoding of user and business ids as dense integers, in a table rather than memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import hash_to_unit_interval
from starcast.operators.ordering import get_block_count, running_totals_in_blocks
from starcast.operators.records import SIDE_ID_COLUMNS, explode_by_side
from starcast.operators.skew import find_hot_keys, skew_join, join_users_and_businesses
from starcast.sources.storage import materialize

CODE_COLUMNS = {"user": "uid", "business": "bid"}


def id_universe(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return (side, entity_id, train_rows, holdout_rows) for each id in the ratings or pairs."""
    id_occurrences = explode_by_side(ratings, F.lit(True).alias("trains")).unionByName(
        explode_by_side(pairs, F.lit(False).alias("trains"))
    )
    return id_occurrences.groupBy("side", "entity_id").agg(
        F.count_if("trains").alias("train_rows"),
        F.count_if(~F.col("trains")).alias("holdout_rows"),
    )


def _assign_id_codes(ids: DataFrame) -> DataFrame:
    """Assign consecutive codes from 0 to each side's ids, in hash order.

    Hashes are uniformly distributed for any ids, so block boundaries need no sampling, and the
    codes depend only on the set of ids, not on the cluster.
    """
    hashed = materialize(ids).withColumn("_hash", hash_to_unit_interval("entity_id"))
    block = F.floor(F.col("_hash") * get_block_count(ids))
    sort_cols = ["_hash", "entity_id"]
    return running_totals_in_blocks(
        hashed, ["side"], sort_cols, {"code": F.lit(1)}, block
    )


def build_codes(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build the user and business dictionaries: (side, entity_id, code, in_train, in_holdout)."""
    return _assign_id_codes(id_universe(ratings, pairs)).select(
        "side",
        "entity_id",
        "code",
        (F.col("train_rows") > 0).alias("in_train"),
        (F.col("holdout_rows") > 0).alias("in_holdout"),
    )


def build_codes_for_new_ids(codes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build dictionary rows for the unseen ids in ``pairs``, continuing each side's numbering."""
    unseen_ids = (
        explode_by_side(pairs)
        .distinct()
        .join(codes, ["side", "entity_id"], "left_anti")
    )
    code_offsets = codes.groupBy("side").agg(F.count("*").alias("taken"))
    return (
        _assign_id_codes(unseen_ids)
        .join(F.broadcast(code_offsets), "side", "left")
        .select(
            "side",
            "entity_id",
            (F.col("code") + F.zeroifnull("taken")).alias("code"),
            F.lit(False).alias("in_train"),
            F.lit(False).alias("in_holdout"),
        )
    )


def dictionary(codes: DataFrame, side: str) -> DataFrame:
    """Return the lookup table for one side: (user_id, uid) or (business_id, bid)."""
    return codes.filter(F.col("side") == side).select(
        F.col("entity_id").alias(SIDE_ID_COLUMNS[side]),
        F.col("code").alias(CODE_COLUMNS[side]),
    )


def encode_ids(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``uid`` and ``bid``; an id without a code gets null."""
    return join_users_and_businesses(
        pairs, dictionary(codes, "user"), dictionary(codes, "business")
    )


def decode_ids(encoded: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``business_id`` by looking up ``uid`` and ``bid``."""
    decoded = encoded
    for side, code_col in CODE_COLUMNS.items():
        hot_keys = find_hot_keys(encoded, [code_col])
        decoded = skew_join(decoded, dictionary(codes, side), [code_col], hot=hot_keys)
    return decoded
