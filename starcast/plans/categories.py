"""Jobs that build the business category vocabulary, multi-hot matrix and embedding."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.categories import build_multi_hot_entries, vocabulary
from starcast.operators.embedding import CategoryEmbedding, fit_embedding, score_columns
from starcast.operators.nearest import nearest_neighbours
from starcast.operators.records import get_latest_per_key
from starcast.sources.delivery import read_stored_lines
from starcast.sources.layouts import BUSINESSES
from starcast.sources.storage import new_version, resolve_output_folder, require_version
from starcast.sources.tables import read_table


def _get_latest_categories(businesses: DataFrame) -> DataFrame:
    return get_latest_per_key(businesses, ["business_id"]).select(
        "business_id", "categories"
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every category with its column index in the multi-hot matrix and its frequency."""
    return vocabulary(read_table(spark, data_dir, "businesses"))


def category_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each business record's categories and return the non-zero entries."""
    return build_multi_hot_entries(read_table(spark, data_dir, "businesses"))


def category_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic eight-dimensional embedding of each business's categories."""
    businesses = read_table(spark, data_dir, "businesses")
    return (
        fit_embedding(businesses)
        .transform(_get_latest_categories(businesses))
        .drop("n_unknown")
    )


def category_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the embedding, and return each component's loadings and explained variance."""
    embedding = fit_embedding(read_table(spark, data_dir, "businesses"))
    with new_version(
        spark, resolve_output_folder(spark, "category_embedding", output)
    ) as folder:
        embedding.save(folder)
    return embedding.describe()


def embed_delivered_businesses(
    spark: SparkSession, data_dir: str, saved: str | None = None
) -> DataFrame:
    """Apply a saved embedding to the delivered businesses so that a saved model can score them.

    ``saved`` is the output folder of :func:`category_components`. If omitted, that job runs first.
    """
    if saved is None:
        saved = resolve_output_folder(spark, "category_embedding", None)
        category_components(spark, data_dir, saved)
    businesses = BUSINESSES.records(
        BUSINESSES.parse(read_stored_lines(spark, data_dir, BUSINESSES))
    )
    embedding = CategoryEmbedding.load(spark, require_version(spark, saved))
    return embedding.transform(_get_latest_categories(businesses))


def similar_businesses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business's ten nearest neighbours in the embedding, including unrated ones."""
    return nearest_neighbours(
        category_embedding(spark, data_dir), "business_id", score_columns()
    )
