"""From raw documents to token ids: toxicity, repeated lines, near copies, benchmarks, encoding.

Each stage takes a SparkSession, the output of the previous stage, and the corpus table directory.
All stages except the last preserve the input columns, regardless of their names. Texts are never
truncated. Rows with null or empty text pass all four filters, null ids sort last when choosing
which duplicate to keep, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import (
    decontamination,
    jobs,
    line_dedup,
    near_dedup,
    toxicity,
    unigram,
)
from starcast.session import build_session
from starcast.sources import storage
from starcast.sources.tables import inputs_fingerprint

INPUT_TABLES = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours.

    Duplicate rows get the same result.
    """
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first, and drop documents that become blank.

    Duplicate rows have the same lines removed and are deduplicated by the next stage.
    """
    return line_dedup.drop_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping one row with the lowest id per group."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Duplicate rows get the same result."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text yields null token ids."""
    return unigram.encode(docs, jobs.load_sentencepiece_model()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def _get_staging_dir(spark: SparkSession, sf_dir: str, output: str | None) -> str:
    """Return the directory for stage outputs, specific to the input files and vocabulary."""
    if output is None:
        return storage.create_scratch_folder(spark)
    return f"{output}/{inputs_fingerprint(spark, sf_dir, jobs.load_sentencepiece_model().version, INPUT_TABLES)}"


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    If ``output`` is set, stage outputs are persisted there and a rerun resumes after the last
    completed stage. If an input table or the vocabulary has changed, the run restarts in a sibling
    directory. Without ``output``, stages write to scratch tables. A stage's intermediate tables are
    deleted as soon as its output is written.
    """
    staging_dir = _get_staging_dir(spark, sf_dir, output)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if completed_path := storage.get_latest_version(spark, f"{staging_dir}/{name}"):
            docs = spark.read.parquet(completed_path)
        else:
            with storage.scratch_scope(spark):
                docs = storage.publish_table(
                    stage(spark, docs, sf_dir), f"{staging_dir}/{name}"
                )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    encoded_df = run(build_session(), args.tables, args.output)
    n_docs, n_tokens = encoded_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    output_dir = encoded_df.inputFiles()[0].rpartition("/")[0]
    print(f"{n_docs} documents, {n_tokens} tokens in {output_dir}")


if __name__ == "__main__":
    main()
