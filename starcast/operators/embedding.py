"""PCA embedding of business categories, fitted on multi-hot category indicators.

MLlib's ``PCA`` neither centres its scores nor normalizes their signs, and is limited to 65,535
columns. Here Spark computes exact category co-occurrence counts once. The eigenproblem is solved
locally for a small vocabulary; a large one stays distributed, so vocabulary size is not limited.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.numbers import hash_to_unit_interval
from starcast.functions.text import split_categories
from starcast.operators.eigenvectors import compute_top_eigenvectors
from starcast.operators.skew import skew_join
from starcast.sources import storage

N_COMPONENTS = 8
MIN_VARIANCE = 1e-12
SIGN_TOLERANCE = 1e-9

# Maximum number of categories, by frequency, in the covariance matrix solved on the driver (32 MB).
MAX_DENSE_CATEGORIES = 2_000

# Loadings are quantized to multiples of this step so that their sums are exact in any order.
LOADING_QUANTIZATION_STEP = 2.0**-40


def score_columns(n_components: int = N_COMPONENTS) -> list[str]:
    """Return the score column names: cat1, cat2 and so on."""
    return [f"cat{number}" for number in range(1, n_components + 1)]


@dataclass(frozen=True)
class CategoryEmbedding:
    """A fitted PCA embedding. Components with negligible variance are all zeros.

    ``table`` has one row per ``category``, with its ``category_mean`` and its loading on every
    component. ``centre`` holds the projection of the mean record, used to centre the scores.
    """

    table: DataFrame
    centre: list[float]
    variances: list[float]
    total_variance: float

    @property
    def columns(self) -> list[str]:
        """The names of the score columns that :meth:`transform` adds."""
        return score_columns(len(self.variances))

    def transform(self, profiles: DataFrame) -> DataFrame:
        """Replace ``categories`` with its scores and ``n_unknown``, the out-of-vocabulary count.

        ``profiles`` must have one row per business.
        """
        group_cols = [name for name in profiles.columns if name != "categories"]
        exploded = profiles.select(
            *group_cols, F.explode(split_categories("categories")).alias("category")
        )
        return (
            skew_join(exploded, self.table, ["category"])
            .groupBy(*group_cols)
            .agg(
                F.count_if(F.col("category_mean").isNull()).alias("n_unknown"),
                *(
                    (F.zeroifnull(F.sum(name)) - offset).alias(name)
                    for name, offset in zip(self.columns, self.centre)
                ),
            )
        )

    def describe(self) -> DataFrame:
        """Return the loading and explained variance per non-zero component and category."""
        components = [
            F.struct(
                F.lit(number).alias("component"),
                F.col(name).alias("loading"),
                F.lit(variance).alias("variance"),
            )
            for number, (name, variance) in enumerate(
                zip(self.columns, self.variances), 1
            )
        ]
        variance_share = F.try_divide("variance", F.lit(self.total_variance)).alias(
            "variance_share"
        )
        return (
            self.table.select(
                "category", "category_mean", F.inline(F.array(*components))
            )
            .filter(F.col("variance") > 0)
            .select(
                "component",
                "category",
                "loading",
                "category_mean",
                "variance",
                variance_share,
            )
        )

    def save(self, folder: str) -> None:
        """Write the vocabulary, means and components to a new folder as a single table."""
        metadata = {
            name: getattr(self, name)
            for name in ("centre", "variances", "total_variance")
        }
        storage.write_table(self.table.withMetadata("category", metadata), folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CategoryEmbedding":
        """Load an embedding written by :meth:`save`."""
        table = spark.read.parquet(folder)
        return cls(table, **table.schema["category"].metadata)


def fit_embedding(
    businesses: DataFrame,
    n_components: int = N_COMPONENTS,
    max_dense: int = MAX_DENSE_CATEGORIES,
) -> CategoryEmbedding:
    """Fit centred, unscaled PCA on all business records, including superseded ones.

    If there are more than ``max_dense`` categories, the local fit on the most frequent ones only
    initializes a distributed iterative solver over the full vocabulary.
    """
    # Append a null sentinel category to each record to get the record count in the same pass.
    with_sentinel = F.array_append(
        split_categories("categories"), F.lit(None).cast("string")
    )
    category_counts = (
        businesses.select(F.explode(with_sentinel).alias("category"))
        .groupBy("category")
        .count()
    )
    top_categories = (
        category_counts.orderBy(F.desc("count"), "category")
        .limit(max_dense + 2)
        .collect()
    )
    top_counts = dict(top_categories[: max_dense + 1])
    n_records = top_counts.pop(None, 0)
    embedding = _fit_locally(businesses, top_counts, n_records, n_components)
    if len(top_categories) <= max_dense + 1:
        return embedding
    return _fit_distributed(
        businesses, storage.materialize(category_counts.dropna()), n_records, embedding
    )


def _fit_locally(
    businesses: DataFrame,
    category_counts: dict[str, int],
    n_records: int,
    n_components: int,
) -> CategoryEmbedding:
    categories = sorted(category_counts)
    counts = np.array([category_counts[name] for name in categories], dtype=float)
    means = counts / max(n_records, 1)
    dof = max(n_records - 1, 1)
    loadings = np.zeros((len(categories), n_components))
    variances = np.zeros(n_components)
    if categories:
        scatter = _compute_co_occurrence_matrix(businesses, categories) - np.outer(
            counts, means
        )
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        for component, index in enumerate(
            np.argsort(-eigenvalues, kind="stable")[:n_components]
        ):
            if eigenvalues[index] / dof >= MIN_VARIANCE:
                variances[component] = eigenvalues[index] / dof
                loadings[:, component] = _normalize_sign(eigenvectors[:, index])
    columns = {"category": pa.array(categories, pa.string()), "category_mean": means}
    table = pa.table(columns | dict(zip(score_columns(n_components), loadings.T)))
    return CategoryEmbedding(
        businesses.sparkSession.createDataFrame(table),
        (means @ loadings).tolist(),
        variances.tolist(),
        float(counts @ (1 - means)) / dof,
    )


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    """Make the largest-magnitude loading positive (ties go to the first category) and quantize."""
    magnitudes = np.abs(vector)
    pivot_index = np.argmax(magnitudes >= magnitudes.max() - SIGN_TOLERANCE)
    return (
        np.rint(vector * np.sign(vector[pivot_index]) / LOADING_QUANTIZATION_STEP)
        * LOADING_QUANTIZATION_STEP
        + 0.0
    )


def _compute_co_occurrence_matrix(
    businesses: DataFrame, categories: list[str]
) -> np.ndarray:
    """Count, for each pair of categories, the records that list both."""
    encoder = CountVectorizerModel.from_vocabulary(categories, "names", "indicators")
    encoded = encoder.transform(
        businesses.select(split_categories("categories").alias("names"))
    )
    mllib_vectors = MLUtils.convertVectorColumnsFromML(encoded.select("indicators"))
    return (
        RowMatrix(mllib_vectors, numCols=len(categories))
        .computeGramianMatrix()
        .toArray()
    )


def _fit_distributed(
    businesses: DataFrame,
    category_counts: DataFrame,
    n_records: int,
    initial_embedding: CategoryEmbedding,
) -> CategoryEmbedding:
    """Fit PCA on a vocabulary of any size, collecting only a few values per component."""
    score_cols = initial_embedding.columns
    dof = max(n_records - 1, 1)
    category_sets = businesses.groupBy(
        F.sort_array(split_categories("categories")).alias("names")
    ).count()
    co_occurrences = storage.materialize(
        category_sets.select(F.explode("names").alias("row"), "names", "count")
        .select("row", F.explode("names").alias("column"), "count")
        .groupBy("row", "column")
        .agg(F.sum("count").alias("value"))
    )
    padded_loadings = [
        *map(F.zeroifnull, score_cols),
        *[F.lit(0.0)] * (2 * len(score_cols)),
    ]
    initial_vectors = [
        loading + 1e-9 * (hash_to_unit_interval("category", F.lit(seed)) - 0.5)
        for seed, loading in enumerate(padded_loadings)
    ]
    initial_df = category_counts.join(
        initial_embedding.table, "category", "left"
    ).select(
        F.col("category").alias("row"),
        (F.col("count") / n_records**0.5).alias("shift"),
        F.array(*initial_vectors).alias("vectors"),
    )
    eigenvalues, eigenvectors = compute_top_eigenvectors(
        co_occurrences, initial_df, len(score_cols)
    )
    variances = np.where(
        eigenvalues / dof >= MIN_VARIANCE, eigenvalues / dof, 0.0
    ).tolist()

    raw_loadings = [F.col("vectors")[index] for index in range(len(score_cols))]
    max_magnitudes = eigenvectors.agg(
        *(F.max(F.abs(loading)) for loading in raw_loadings)
    ).first()
    sign_exprs = (
        F.min_by(
            F.signum(loading),
            F.when(F.abs(loading) >= max_abs - SIGN_TOLERANCE, F.col("row")),
        )
        for loading, max_abs in zip(raw_loadings, max_magnitudes)
    )
    signs = eigenvectors.agg(*sign_exprs).first()
    loadings = (
        (
            F.rint(loading * sign * int(variance > 0) / LOADING_QUANTIZATION_STEP)
            * LOADING_QUANTIZATION_STEP
            + 0.0
        ).alias(name)
        for name, loading, sign, variance in zip(
            score_cols, raw_loadings, signs, variances
        )
    )
    mean = (F.col("shift") / n_records**0.5).alias("category_mean")
    table = storage.materialize(
        eigenvectors.select(F.col("row").alias("category"), mean, *loadings)
    )
    weighted_loadings = (F.col("category_mean") * F.col(name) for name in score_cols)
    category_variance = (
        F.col("category_mean") * (1 - F.col("category_mean")) * n_records / dof
    )
    *centre, total_variance = table.agg(
        *map(F.sum, weighted_loadings), F.sum(category_variance)
    ).first()
    return CategoryEmbedding(table, centre, variances, total_variance)
