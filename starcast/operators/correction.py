"""The additive baseline, corrected by a lasso regression on its residuals.

The user and business profile averages explain most of a rating. Deep trees need many rows to learn
that additive relationship, whereas a model that starts from it has little left to overfit.
"""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import clamp_stars, finite_or_null
from starcast.operators.boosting import TreeSettings, fit_trees
from starcast.operators.matrix import FEATURES, LABEL, FeatureTables
from starcast.operators.records import PAIR_KEYS, labelled

# Shrinkage prior: an average of n reviews gets weight n / (n + PRIOR_REVIEWS).
PRIOR_REVIEWS = 5


@dataclass(frozen=True)
class _Lasso(TreeSettings):
    penalty: float = 0.0

    def learner(self) -> LinearRegression:
        column_params = {
            "featuresCol": "_vector",
            "labelCol": LABEL,
            "predictionCol": "score",
        }
        return LinearRegression(
            regParam=self.penalty, elasticNetParam=1.0, **column_params
        )


def correct_baseline(
    tables: FeatureTables, ratings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return ``line_no``, ids, ``baseline``, ``correction`` and ``prediction`` for each pair.

    Besides the 51 features, the model uses the shrinkage of the user and business biases (their
    deviations from the global mean), which is larger with fewer reviews, and the amount removed by
    clamping the baseline to the star scale.
    """
    ratings = labelled(ratings)
    n_rows, global_mean = ratings.agg(F.count("*"), F.avg("stars")).first()
    if not n_rows:
        raise ValueError("there is no rating with finite stars to learn from")
    biases = {
        side: F.zeroifnull(finite_or_null(f"{side}_star") - global_mean)
        for side in "ub"
    }
    raw_baseline = global_mean + biases["u"] + biases["b"]
    extra_features = {
        "baseline": clamp_stars(raw_baseline),
        "cut_off": raw_baseline - clamp_stars(raw_baseline),
    }
    for side, bias in biases.items():
        n_reviews = F.greatest(F.col(f"{side}_rate_num").cast("double"), F.lit(0.0))
        extra_features[f"{side}_doubt"] = (
            bias * PRIOR_REVIEWS / (n_reviews + PRIOR_REVIEWS)
        )

    examples = tables.training_matrix(ratings).withColumns(extra_features)
    residuals = examples.withColumn(LABEL, F.col(LABEL) - F.col("baseline"))
    model = fit_trees(
        residuals, _Lasso(penalty=n_rows**-0.5), [*FEATURES, *extra_features], n_rows
    )
    correction = F.zeroifnull(finite_or_null("score"))
    return model.score(tables.scoring_matrix(pairs).withColumns(extra_features)).select(
        "line_no",
        *PAIR_KEYS,
        "baseline",
        correction.alias("correction"),
        clamp_stars(F.col("baseline") + correction).alias("prediction"),
    )
