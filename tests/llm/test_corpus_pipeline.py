"""End-to-end tests for the corpus pipeline: stage outputs, edge cases and fault tolerance."""

import random
import shutil

import pytest

import corpus_pipeline
from starcast.llm import jobs, unigram
from starcast.sources import storage
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, losing_the_executor

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return the input directory and the expected (doc_id, text) rows. Toxic words are synthetic."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean = [" ".join(words(rng, 60)) for _ in range(60)]
    toxic = [" ".join([*words(rng, 60), "snarfle", "zonk"]) for _ in range(20)]
    question = " ".join(words(rng, 12))
    unique_line = " ".join(words(rng, 20))
    rewrapped = "\n".join(
        " ".join(clean[2].split()[start : start + 6]) for start in range(0, 60, 6)
    )
    retained_rows = [
        *enumerate(clean),
        (200, None),
        (201, ""),
        (202, EDGE_CASE_TEXTS[-1]),
        (None, "no id"),
    ]
    dropped_rows = [
        *enumerate(toxic, 100),
        (300, clean[1]),
        (301, rewrapped),
        (3, clean[3]),
    ]
    dropped_rows.append((302, f"{' '.join(words(rng, 50))} {question}"))
    rows = [
        (*row, None, None, None)
        for row in [*retained_rows, *dropped_rows, (303, f"{clean[0]}!\n{unique_line}")]
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in [*range(50), *range(100, 115)]]
    tables = {
        "documents": with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA)),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(spark, [(1, question)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), [*retained_rows, (303, unique_line)]


def test_filters_corpus_despite_executor_loss_and_resumes_on_rerun(
    spark, corpus, tmp_path, monkeypatch
):
    data_dir, expected = corpus
    with losing_the_executor(spark, every_seconds=3):
        encoded = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    expected_columns = [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMN_NAMES,
        "token_ids",
        "n_tokens",
    ]
    assert encoded.columns == expected_columns
    assert_same_rows(
        unigram.decode(encoded, jobs.load_sentencepiece_model()).select(
            "doc_id", "text"
        ),
        expected,
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, str(tmp_path)).count() == len(expected)


def test_rerun_detects_new_input_and_cleans_up_intermediate_tables(
    spark, corpus, tmp_path, monkeypatch
):
    data_dir = str(shutil.copytree(corpus[0], tmp_path / "tables"))
    output_dir = f"{tmp_path}/output"
    intermediate_tables = []

    def materialize_stage(spark, docs, sf_dir):
        intermediate_tables.append(storage.materialize(docs))
        return intermediate_tables[-1]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", materialize_stage), ("two", materialize_stage)],
    )
    n_docs = corpus_pipeline.run(spark, data_dir, output_dir).count()
    late_docs = with_conflicting_columns(
        create_df(spark, [(400, "late", None, None, None)], DOCUMENT_SCHEMA)
    )
    late_docs.write.mode("append").parquet(f"{data_dir}/documents.parquet")
    for target_dir in (output_dir, output_dir, None):
        assert corpus_pipeline.run(spark, data_dir, target_dir).count() == n_docs + 1
    assert [
        storage.exists(spark, table.inputFiles()[0]) for table in intermediate_tables
    ] == [False] * 6


def test_all_stages_handle_empty_input(spark, corpus):
    empty_df = create_df(spark, [], DOCUMENT_SCHEMA)
    results = [stage(spark, empty_df, corpus[0]) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 5
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
