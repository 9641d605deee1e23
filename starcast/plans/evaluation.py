"""Jobs that evaluate a scorer's output (``outside_scores``) against the holdout ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.numbers import clamp_stars, finite_or_null, root_mean_square
from starcast.operators import evaluation
from starcast.operators.categories import join_categories
from starcast.operators.evaluation import count_and_rmse, error_histogram, error_means
from starcast.operators.ordering import add_global_row_number
from starcast.operators.records import (
    PAIR_KEYS,
    labelled,
    get_latest_per_key,
    create_literal_df,
)
from starcast.operators.skew import join_users_and_businesses
from starcast.session import run_concurrently
from starcast.sources.delivery import load_file
from starcast.sources.layouts import RATINGS
from starcast.sources.prediction_file import (
    read_labels,
    read_predictions,
    write_predictions,
)
from starcast.sources.storage import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from starcast.sources.tables import read_table, read_tables

# Bands for the training rating count of a user or business, mapped to their lower bounds.
HISTORY_BANDS = {"100+": 100, "20-99": 20, "5-19": 5, "1-4": 1, "0": 0}
N_WORST_BUSINESSES = 100


def _load_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.residuals(
        *read_tables(spark, data_dir, "outside_scores", "holdout_pairs")
    )


def _aggregate_errors_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    error = F.col("error")
    return (
        _load_residuals(spark, data_dir)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(error).alias("sum_error"),
            F.sum(F.abs(error)).alias("sum_abs_error"),
            F.sum(error * error).alias("sum_sq_error"),
        )
    )


def export_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clamp the raw scores, write them to the prediction CSV in order, and read the file back."""
    path = resolve_output_folder(spark, "predictions", output)
    scores = read_table(spark, data_dir, "outside_scores")
    write_predictions(
        scores.withColumn("prediction", clamp_stars("score")).drop("score"), path
    )
    return read_predictions(spark, path).withColumnRenamed("line_no", "row_no")


def evaluate_files(
    spark: SparkSession, predictions_csv: str, labels_csv: str
) -> DataFrame:
    """Compare prediction and label files line by line, and return the RMSE and error histogram."""
    read_tasks = [
        lambda: read_predictions(spark, predictions_csv),
        lambda: read_labels(spark, labels_csv),
    ]
    return evaluation.compare_by_line(*run_concurrently(spark, read_tasks))


def evaluate_requests(
    spark: SparkSession, predictions_csv: str, pairs_file: str
) -> DataFrame:
    """Like :func:`evaluate_files`, but read the labels from the raw pairs file that was scored.

    Headers and malformed lines have no prediction, so they are skipped here too.
    """
    requests = load_file(spark, pairs_file, RATINGS, create_scratch_folder(spark))
    labels = add_global_row_number(
        requests.withColumnRenamed("line_no", "line"), ["line"], "line_no"
    )
    return evaluation.compare_by_line(read_predictions(spark, predictions_csv), labels)


def align_scores_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scores to labels on user and business id, for use when line order is unreliable."""
    tables = read_tables(spark, data_dir, "outside_scores", "holdout_pairs")
    return evaluation.align_by_pair(*tables)


def error_by_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error metrics by cold-start segment: whether the user or business has no profile."""

    def read_profile_keys(table: str, key: str, flag_col: str) -> DataFrame:
        return (
            read_table(spark, data_dir, table)
            .select(key, F.lit(False).alias(flag_col))
            .distinct()
        )

    segments = create_literal_df(
        spark, cold_user=[False, False, True, True], cold_business=[False, True] * 2
    )
    flagged = join_users_and_businesses(
        materialize(_load_residuals(spark, data_dir)),
        read_profile_keys("user_profiles", "user_id", "cold_user"),
        read_profile_keys("businesses", "business_id", "cold_business"),
    ).fillna(True, segments.columns)
    metrics = flagged.groupBy(*segments.columns).agg(
        *count_and_rmse(), *error_histogram()
    )
    return segments.join(metrics, segments.columns, "left").fillna(
        0, ["n", *evaluation.ERROR_BUCKETS]
    )


def error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the RMSE, MAE and mean error (bias) for each business category."""
    businesses = read_table(spark, data_dir, "businesses")
    return (
        join_categories(
            _aggregate_errors_by_business(spark, data_dir),
            businesses,
            one_row_each=True,
        )
        .groupBy("category")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_businesses"),
            F.sqrt(F.sum("sum_sq_error") / F.sum("n")).alias("rmse"),
            (F.sum("sum_abs_error") / F.sum("n")).alias("mae"),
            (F.sum("sum_error") / F.sum("n")).alias("mean_error"),
        )
    )


def error_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error metrics by the user's and the business's number of training ratings."""
    ratings = labelled(read_table(spark, data_dir, "train_ratings"))
    band = F.coalesce(
        *(
            F.when(F.count("*") >= min_count, name)
            for name, min_count in HISTORY_BANDS.items()
        )
    )
    band_cols = ["user_band", "business_band"]
    band_dfs = (
        ratings.groupBy(key).agg(band.alias(name))
        for key, name in zip(PAIR_KEYS, band_cols)
    )
    return (
        join_users_and_businesses(
            materialize(_load_residuals(spark, data_dir)), *band_dfs
        )
        .fillna("0", band_cols)
        .groupBy(*band_cols)
        .agg(*count_and_rmse(), *error_means())
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing mean predicted and actual stars in each half-star band."""
    metrics = (
        _load_residuals(spark, data_dir)
        .groupBy(F.floor(2 * F.col("prediction")).alias("half_stars"))
        .agg(
            F.count("*").alias("n"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("stars").alias("mean_stars"),
            root_mean_square("error").alias("rmse"),
        )
    )
    return (
        create_literal_df(spark, half_stars=range(2, 11))
        .join(metrics, "half_stars", "left")
        .fillna(0, ["n"])
        .withColumn("half_stars", F.col("half_stars").cast("int"))
    )


def worst_predicted_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 100 businesses that contribute most to the total squared error."""
    errors = materialize(_aggregate_errors_by_business(spark, data_dir))
    total_sq_error = errors.agg(F.sum("sum_sq_error")).scalar()
    sort_keys = [(-F.round("sum_sq_error", 8)).alias("rank"), F.col("business_id")]
    entry = F.struct(*sort_keys, "n", "sum_sq_error", "sum_error")
    top_errors = (
        errors.orderBy(*sort_keys)
        .limit(N_WORST_BUSINESSES)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries"))
        .select("pos", "col.*")
    )
    businesses = read_table(spark, data_dir, "businesses").select(
        "line_no", "business_id", "stars"
    )
    matched_businesses = businesses.join(
        F.broadcast(top_errors), "business_id", "left_semi"
    )
    return top_errors.join(
        get_latest_per_key(matched_businesses, ["business_id"]), "business_id", "left"
    ).select(
        "business_id",
        (F.col("pos") + 1).alias("place"),
        "n",
        "sum_sq_error",
        F.try_divide("sum_sq_error", total_sq_error).alias("error_share"),
        (F.col("sum_error") / F.col("n")).alias("mean_error"),
        F.col("stars").alias("b_star"),
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ranking quality using the discounted cumulative gain of each user's top five."""
    return evaluation.ranking_gain(_load_residuals(spark, data_dir))


def rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the RMSE, to distinguish improvements from noise."""
    return evaluation.bootstrap_rmse(_load_residuals(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four baseline predictors on the holdout pairs as a benchmark for fitted models."""
    ratings, holdout = map(
        labelled, read_tables(spark, data_dir, "train_ratings", "holdout_pairs")
    )
    global_mean = F.lit(ratings.agg(F.avg("stars")).first()[0]).cast("double")

    def read_profile_stars(
        table: str, key: str, stars_col: str, output_col: str
    ) -> DataFrame:
        profiles = get_latest_per_key(read_table(spark, data_dir, table), [key])
        return profiles.select(key, finite_or_null(stars_col).alias(output_col))

    def build_metrics(predictor: str, score: Column, is_fallback: Column) -> Column:
        error = F.when(global_mean.isNotNull(), clamp_stars(score) - F.col("stars"))
        return F.struct(
            F.lit(predictor).alias("predictor"),
            F.count("*").alias("n"),
            F.count_if(is_fallback).alias("n_fallback"),
            root_mean_square(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )

    joined = join_users_and_businesses(
        holdout,
        read_profile_stars("user_profiles", "user_id", "average_stars", "u_star"),
        read_profile_stars("businesses", "business_id", "stars", "b_star"),
    )
    user_mean = F.coalesce("u_star", global_mean)
    business_mean = F.coalesce("b_star", global_mean)
    predictor_metrics = F.array(
        build_metrics("global_mean", global_mean, F.lit(False)),
        build_metrics("user_average", user_mean, F.isnull("u_star")),
        build_metrics("business_stars", business_mean, F.isnull("b_star")),
        build_metrics(
            "additive",
            user_mean + business_mean - global_mean,
            F.isnull("u_star") | F.isnull("b_star"),
        ),
    )
    return joined.agg(predictor_metrics.alias("predictors")).select(
        F.inline("predictors")
    )
