"""The rating model: MLlib's gradient-boosted regression trees on the design matrix."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starcast.functions.numbers import (
    clamp_stars,
    finite_or_null,
    is_finite,
    root_mean_square,
)
from starcast.operators import batches, tree_arrays
from starcast.operators.batches import lists_to_imputed_matrix
from starcast.operators.matrix import FEATURES, LABEL
from starcast.operators.tree_arrays import TreeArrays, iter_blocks
from starcast.session import (
    get_storage_memory_bytes,
    run_concurrently,
    wide_steps_apart,
)
from starcast.sources import storage

# Pickle these modules by value so that executors can score without the library installed.
cloudpickle.register_pickle_by_value(batches)
cloudpickle.register_pickle_by_value(tree_arrays)

# Shuffling a task's histograms costs about as much as aggregating this many extra rows.
TASK_COST_IN_ROWS = 500

# A checkpoint writes every row's residual, while skipping it means sending every task all trees
# built since the last one. The best checkpoint interval therefore grows with the row count.
TREES_PER_CHECKPOINT = 4
ROWS_PER_EXTRA_CHECKPOINT_TREE = 2_000_000
MAX_TREES_PER_CHECKPOINT = 20

# Each task shuffles megabytes of histograms per deep tree, regardless of its row count. Tasks
# beyond the base count therefore need enough rows to justify the overhead, and the configured
# limit is exceeded only to stay within MAX_ROWS_PER_TASK.
BASE_TASK_COUNT = 8
ROWS_PER_EXTRA_TASK = 125_000
TASK_COUNT_CONF_KEY = "spark.starcast.trees.tasks"
DEFAULT_TASK_COUNT = 12
MAX_ROWS_PER_TASK = 4_000_000

# Training memory per row: cached bins and residuals, plus working space.
FIT_BYTES_PER_ROW = 650

# Models with up to this many nodes fit in the CPU cache, so exporting them to arrays would not
# speed up scoring.
FEW_NODES = 5_000

# Most top-level splits use these features. Sorting by them sends adjacent rows down similar tree
# paths, which improves CPU cache locality.
_LEADING_FEATURES = ("b_star", "u_star")


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters. The defaults match the production model."""

    n_trees: int = 250
    max_depth: int = 9
    learning_rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 0.7
    min_leaf_rows: int = 4
    seed: int = 2
    max_bins: int = 32

    @property
    def step_size(self) -> float:
        """The weight of each tree after the first, halved as MLlib fits to twice the residual."""
        return self.learning_rate / 2

    def learner(self) -> GBTRegressor:
        """Build the estimator. Subclasses may return any Spark ML regressor to fit and score."""
        return GBTRegressor(
            featuresCol="_vector",
            labelCol=LABEL,
            predictionCol="score",
            lossType="squared",
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
            maxBins=self.max_bins,
            checkpointInterval=TREES_PER_CHECKPOINT,
        )


FULL_MODEL_SETTINGS = TreeSettings()
QUICK_MODEL_SETTINGS = TreeSettings(n_trees=20, max_depth=5, learning_rate=0.2)


def _impute_features(fill_values: dict[str, float]) -> Column:
    """Impute features in one loop; per-column code would be too large for the JVM to compile."""
    values = F.array(*fill_values).cast("array<double>")
    fill_array = F.lit(np.array(list(fill_values.values())))
    return F.zip_with(
        values,
        fill_array,
        lambda value, fill_value: F.coalesce(finite_or_null(value), fill_value),
    )


def _build_training_vector(rows: DataFrame, fill_values: dict[str, float]) -> Column:
    """Build the feature vector with a codegen-friendly equivalent of :func:`_impute_features`.

    Codegen pays off because MLlib scans the rows three times before building the first tree.
    Integer columns skip the NaN and infinity check, which keeps the generated method small enough.
    """
    integer_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    }

    def impute_column(name: str, fill_value: float) -> Column:
        value = F.col(name).cast("double")
        if name in integer_cols:
            return F.coalesce(value, F.lit(fill_value))
        return F.call_function("if", F.abs(value) < math.inf, value, F.lit(fill_value))

    return array_to_vector(
        F.array(*(impute_column(*item) for item in fill_values.items()))
    )


@dataclass
class RatingModel:
    """A fitted tree ensemble. ``fill_values`` maps each feature, in order, to its imputation value:
    the training mean, so that an unknown user is scored like an average one.
    """

    settings: TreeSettings
    fill_values: dict[str, float]
    _trees: GBTRegressionModel | None = None
    _folder: str | None = None
    _arrays: TreeArrays | None = None

    @property
    def trees(self) -> GBTRegressionModel:
        """The MLlib model. A saved model is loaded lazily on first access."""
        if self._trees is None:
            self._trees = GBTRegressionModel.load(f"{self._folder}/trees")
        return self._trees

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return all tree nodes with their weighted ``value``. MLlib exposes them only on save."""
        if self._folder is None:
            self.save(spark, storage.create_scratch_folder(spark))
        split = F.col("nodeData.split")
        tree_metadata = spark.read.parquet(f"{self._folder}/trees/treesMetadata")
        weights = F.broadcast(
            tree_metadata.toDF("treeID", "metadata", "weight").drop("metadata")
        )
        nodes = spark.read.parquet(f"{self._folder}/trees/data").join(weights, "treeID")
        return nodes.select(
            F.col("treeID").alias("tree"),
            F.col("nodeData.id").alias("node"),
            (F.col("weight") * F.col("nodeData.prediction")).alias("value"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.greatest(split["featureIndex"], F.lit(0)).alias("feature"),
            F.get(split["leftCategoriesOrThreshold"], 0).alias("threshold"),
        )

    def arrays(self, spark: SparkSession) -> TreeArrays:
        """Collect the nodes for use on executors. Their count is bounded by the settings alone."""
        if self._arrays is None:
            self._arrays = TreeArrays(self.nodes(spark).toArrow())
        return self._arrays

    @property
    def stand_ins(self) -> np.ndarray:
        """The fill values in feature order."""
        return np.array(list(self.fill_values.values()))

    def raw_inputs(self) -> Column:
        """Return :meth:`inputs` before imputation, for tasks that impute a whole batch at once."""
        return F.array(*(F.col(name).cast("double") for name in self.fill_values))

    def inputs(self) -> Column:
        """Return the imputed feature array for each row of the design matrix."""
        return _impute_features(self.fill_values)

    def _score_by_blocks(self, spark: SparkSession) -> Column:
        """Score batches tree by tree, avoiding the cache misses of MLlib's row-by-row scoring."""
        trees = self.arrays(spark)
        fill_array = self.stand_ins

        @F.arrow_udf("double")
        def score_batches(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in iter_blocks(rows):
                leaf_values = trees.leaf_values(
                    lists_to_imputed_matrix(block, fill_array)
                )
                # Unlike sum, cumsum rounds identically regardless of the block size.
                yield pa.array(leaf_values.cumsum(axis=1)[:, -1])

        return score_batches(self.raw_inputs())

    def score(self, matrix: DataFrame) -> DataFrame:
        """Add ``score``: the raw, unclamped model output for each row."""
        is_large_model = (
            isinstance(self._trees, GBTRegressionModel)
            and self.trees.totalNumNodes > FEW_NODES
        )
        if is_large_model or self._trees is None:
            return matrix.withColumn(
                "score", self._score_by_blocks(matrix.sparkSession)
            )
        scored = self.trees.transform(
            matrix.withColumn("_vector", array_to_vector(self.inputs()))
        )
        return scored.select(*matrix.columns, "score")

    def predict(self, matrix: DataFrame) -> DataFrame:
        """Add ``prediction``: the model score for each row, clamped to the star scale."""
        return self.score(matrix).select(
            *matrix.columns, clamp_stars("score").alias("prediction")
        )

    def judge(self, examples: DataFrame) -> tuple[int, float | None]:
        """Return the row count and RMSE for the output of :func:`prepare_training_examples`."""
        error = F.col("prediction") - F.col(LABEL)
        return tuple(
            self.predict(examples).agg(F.count("*"), root_mean_square(error)).first()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the trees, then the settings, feature order and fill values, to a new folder."""
        self.trees.write().save(f"{folder}/trees")
        metadata = {"settings": asdict(self.settings), "fill_values": self.fill_values}
        storage.publish_json(spark, f"{folder}/model.json", metadata)
        self._folder = folder

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RatingModel":
        """Load a model written by :meth:`save`."""
        metadata = storage.read_json(spark, f"{folder}/model.json")
        settings = TreeSettings(**metadata["settings"])
        return cls(settings, metadata["fill_values"], _folder=folder)


def prepare_training_examples(matrix: DataFrame) -> DataFrame:
    """Filter a training matrix to rows with a finite label and materialize them for reuse."""
    return storage.materialize(matrix.filter(is_finite(LABEL)))


def _num_training_partitions(spark: SparkSession, n_rows: int) -> int:
    """Choose a partition count that balances parallelism with task overhead and fits in memory.

    MLlib samples split points per partition, so the count must depend on the data, not the cluster.
    """
    balanced_count = 1 << max(
        math.isqrt(n_rows // TASK_COST_IN_ROWS).bit_length() - 1, 0
    )
    target_count = max(
        min(balanced_count, BASE_TASK_COUNT), n_rows // ROWS_PER_EXTRA_TASK
    )
    configured_limit = int(spark.conf.get(TASK_COUNT_CONF_KEY, str(DEFAULT_TASK_COUNT)))
    return max(
        min(target_count, configured_limit), math.ceil(n_rows / MAX_ROWS_PER_TASK)
    )


def _build_estimator(settings: TreeSettings, n_rows: int) -> GBTRegressor:
    """Build the estimator, scaling its checkpoint interval to ``n_rows``. Trees are unaffected."""
    estimator = settings.learner()
    if isinstance(estimator, GBTRegressor):
        interval = TREES_PER_CHECKPOINT + n_rows // ROWS_PER_EXTRA_CHECKPOINT_TREE
        estimator.setCheckpointInterval(min(interval, MAX_TREES_PER_CHECKPOINT))
    return estimator


def _sort_for_training(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    sort_cols = (name for name in _LEADING_FEATURES if name in features)
    return rows.sortWithinPartitions(*sort_cols, "line_no")


def repartition_for_training(
    examples: DataFrame, n_rows: int, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Repartition, sort and checkpoint the label and ``columns`` once, for reuse across fits."""
    spark = examples.sparkSession
    storage.get_shared_root(spark)
    rows = examples.repartition(_num_training_partitions(spark, n_rows), "line_no")
    with wide_steps_apart(spark):
        return (
            _sort_for_training(rows, columns)
            .select("line_no", LABEL, *columns)
            .checkpoint()
        )


def run_fits_concurrently(
    spark: SparkSession, fits: Iterable[Callable[[], object]], n_rows: int
) -> list:
    """Run fits of ``n_rows`` rows each, as many at once as memory allows, and return the results.

    A fit whose cached rows spill to disk would reread them for every level of every tree.
    """
    return run_concurrently(
        spark,
        fits,
        max(1, get_storage_memory_bytes(spark) // (FIT_BYTES_PER_ROW * n_rows + 1)),
    )


def _compute_fill_values(rows: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return the mean of each feature's finite values to six significant digits, or 0 if not finite.

    One average grouped by position is much faster than one per column, and still shuffles only
    partial sums.
    """
    values = F.array(*(F.col(name).cast("double") for name in features))
    exploded = rows.select(F.posexplode(values).alias("position", "value"))
    # Spark orders NaN above infinity, so this filter keeps only finite values.
    finite_values = exploded.filter(F.abs("value") < math.inf)
    mean_by_position = dict(
        finite_values.groupBy("position").agg(F.avg("value")).collect()
    )
    means = np.nan_to_num(
        [mean_by_position.get(i, 0.0) for i in range(len(features))], posinf=0, neginf=0
    )
    return {name: float(f"{mean:.6g}") for name, mean in zip(features, means)}


def fit_trees(
    examples: DataFrame,
    settings: TreeSettings = FULL_MODEL_SETTINGS,
    features: Sequence[str] = FEATURES,
    n_rows: int | None = None,
    dealt: bool = False,
) -> RatingModel:
    """Fit the model on rows with a finite label. If ``n_rows`` is given, they are read only once.

    Rows are partitioned by ``line_no`` and fill values are rounded to six significant digits, so
    the model is independent of the input partitioning and the cluster. The rows and, every few
    trees, the residuals are checkpointed to shared storage, so executor loss is cheap to recover
    from. Set ``dealt`` if the rows come from :func:`repartition_for_training`, possibly filtered,
    to skip repartitioning and checkpointing them again.
    """
    n_rows = examples.count() if n_rows is None else n_rows
    if not n_rows:
        raise ValueError("there is no rating with finite stars to learn from")
    rows = examples if dealt else repartition_for_training(examples, n_rows, features)
    if any(name in rows.columns and name not in features for name in _LEADING_FEATURES):
        rows = _sort_for_training(rows, features)
    fill_values = _compute_fill_values(rows, features)
    vectors = rows.select(
        LABEL, _build_training_vector(rows, fill_values).alias("_vector")
    )
    return RatingModel(
        settings, fill_values, _build_estimator(settings, n_rows).fit(vectors)
    )
