"""Build the design matrix by joining each pair to its user and business id codes and features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import features
from starcast.operators.codes import (
    CODE_COLUMNS,
    build_codes,
    build_codes_for_new_ids,
    dictionary,
)
from starcast.operators.embedding import CategoryEmbedding, fit_embedding
from starcast.operators.records import PAIR_KEYS, SIDE_ID_COLUMNS
from starcast.operators.skew import (
    HotKeys,
    find_hot_keys,
    skew_join,
    prefiltered_join,
    will_be_broadcast,
)
from starcast.session import run_concurrently
from starcast.sources.storage import materialize, write_table
from starcast.sources.tables import Inputs

# The 51 predictors in model input order: two id codes, then 49 numeric features.
CODES = ["uid", "bid"]
MEASUREMENTS = [
    *features.USER_RATING_FEATURES,
    "u_tip",
    *features.USER_VOTE_FEATURES,
    *features.BUSINESS_FEATURES,
    *features.USER_SOCIAL_FEATURES,
]
FEATURES = [*CODES, *MEASUREMENTS]
LABEL = "star"


def _join_id_codes(features_df: DataFrame, codes: DataFrame, side: str) -> DataFrame:
    profiled = features_df.withColumn(f"{side}_profiled", F.lit(True))
    return dictionary(codes, side).join(profiled, SIDE_ID_COLUMNS[side], "full")


def _build_user_table(inputs: Inputs, codes: DataFrame) -> DataFrame:
    return _join_id_codes(
        features.user_features(*inputs.pick(features.USER_SOURCES)), codes, "user"
    )


def _build_business_table(
    inputs: Inputs, codes: DataFrame, embedding: CategoryEmbedding
) -> DataFrame:
    features_df = features.business_features(
        *inputs.pick(features.BUSINESS_SOURCES), embedding
    )
    return _join_id_codes(features_df, codes, "business")


def _upsert_by_key(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by ``key``, keeping only the columns of ``updates``.

    Avoids a union, as Spark 4.1 can fail to join one whose inputs are both shuffled by the key.
    """
    joined = existing.join(
        updates.select(key, F.struct("*").alias("_new")), key, "full"
    )
    merged_cols = (
        F.when(F.isnull("_new"), F.col(name)).otherwise(F.col("_new")[name]).alias(name)
        for name in updates.columns
        if name != key
    )
    return joined.select(key, *merged_cols)


@dataclass(frozen=True)
class FeatureTables:
    """User and business lookup tables, with one row for every id that has a code or features.

    ``folder`` holds both tables, plus the id dictionaries and category embedding they are built on.
    """

    folder: str
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def build(
        cls, inputs: Inputs, folder: str, known_codes: DataFrame | None = None
    ) -> "FeatureTables":
        """Build the codes, embedding and feature tables from ``inputs`` in a new folder.

        Ids in ``known_codes`` keep their codes; new ids are assigned the next available ones.
        """
        ratings = inputs.train_ratings
        pairs = inputs.holdout_pairs
        spark = ratings.sparkSession

        def write_codes() -> DataFrame:
            if known_codes is None:
                return write_table(build_codes(ratings, pairs), f"{folder}/codes")
            new_codes = build_codes_for_new_ids(
                known_codes, ratings.select(*PAIR_KEYS).union(pairs.select(*PAIR_KEYS))
            )
            return write_table(known_codes.unionByName(new_codes), f"{folder}/codes")

        encoding_jobs = [write_codes, lambda: fit_embedding(inputs.businesses)]
        codes, embedding = run_concurrently(spark, encoding_jobs)
        write_jobs = [
            lambda: write_table(_build_user_table(inputs, codes), f"{folder}/users"),
            lambda: write_table(
                _build_business_table(inputs, codes, embedding), f"{folder}/businesses"
            ),
            lambda: embedding.save(f"{folder}/embedding"),
        ]
        users, businesses, _ = run_concurrently(spark, write_jobs)
        return cls(folder, users, businesses)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureTables":
        """Load the tables written by :meth:`build`."""
        tables = (
            spark.read.parquet(f"{folder}/{name}") for name in ("users", "businesses")
        )
        return cls(folder, *tables)

    def codes(self) -> DataFrame:
        """Read the user and business id dictionaries."""
        return self.users.sparkSession.read.parquet(f"{self.folder}/codes")

    def refreshed(
        self,
        pairs: DataFrame,
        profiles: Mapping[str, DataFrame],
        totals: Mapping[str, DataFrame],
    ) -> "FeatureTables":
        """Return updated features for the ids in ``pairs``, reusing the saved codes and embedding.

        For each side, ``profiles`` holds the profile features received since the build, one row per
        id, and ``totals`` holds the running totals of all activity.
        """
        embedding = CategoryEmbedding.load(
            pairs.sparkSession, f"{self.folder}/embedding"
        )

        def refresh(side: str, existing: DataFrame) -> DataFrame:
            key = SIDE_ID_COLUMNS[side]
            profiled_col = f"{side}_profiled"
            ids = materialize(pairs.select(key).distinct())
            existing = prefiltered_join(ids, existing)
            updates, activity = (
                ids.join(table, key) for table in (profiles[side], totals[side])
            )
            if side == "business":
                updates = embedding.transform(updates).drop("n_unknown")
            current = features.join_activity(
                _upsert_by_key(existing.filter(profiled_col), updates, key),
                key,
                activity,
            )
            current = features.with_vote_means(current, side[0]).withColumn(
                profiled_col, F.lit(True)
            )
            with_codes = existing.select(key, CODE_COLUMNS[side]).join(
                current, key, "full"
            )
            return materialize(with_codes.select(existing.columns))

        jobs = [
            lambda: refresh("user", self.users),
            lambda: refresh("business", self.businesses),
        ]
        return FeatureTables(self.folder, *run_concurrently(pairs.sparkSession, jobs))

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add the 51 features, ``user_profiled`` and ``business_profiled`` to every row.

        An id without a code has a null code, and one without a profile has nulls in all its other
        features. No row is dropped or duplicated.

        Businesses are joined last because their floating-point features compress poorly. This keeps
        them out of the user shuffle, and rows that repeat them are adjacent in any later shuffle.
        """
        users, businesses = self.users, self.businesses
        hot_keys = (
            HotKeys()
            if will_be_broadcast(businesses)
            else find_hot_keys(pairs, ["business_id"])
        )
        joined = skew_join(
            skew_join(pairs, users, ["user_id"]),
            businesses,
            ["business_id"],
            hot=hot_keys,
        )
        columns = dict.fromkeys(
            [*PAIR_KEYS, *pairs.columns, *businesses.columns, *users.columns]
        )
        return joined.select(*columns).fillna(
            False, [f"{side}_profiled" for side in SIDE_ID_COLUMNS]
        )

    def scoring_matrix(self, pairs: DataFrame) -> DataFrame:
        """Return ``line_no``, both ids and the 51 features for every pair."""
        return self.attach(pairs.select("line_no", *PAIR_KEYS)).select(
            "line_no", *PAIR_KEYS, *FEATURES
        )

    def training_matrix(self, ratings: DataFrame) -> DataFrame:
        """Return the scoring matrix for rated pairs, with the unmodified ``stars`` as the label."""
        label = F.col("stars").alias(LABEL)
        return self.attach(ratings).select("line_no", *PAIR_KEYS, *FEATURES, label)
