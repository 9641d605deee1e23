"""Test block-max search against brute force, and toxicity accuracy on held-out documents."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import jobs, toxicity
from starcast.llm.arrays import Ragged, lengths_to_offsets
from starcast.llm.block_max import BlockMaxIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_df,
    with_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, collect_rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Return 200 random texts, with synthetic toxic words added to every fourth one."""
    rng = random.Random(5)
    toxic_words = ["grumblewort", "snarfle", "blorpish", "zonk"]
    return [
        " ".join(words(rng, 40) + rng.sample(toxic_words, 2 * (i % 4 == 0)))
        for i in range(200)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (200, 1), (201, 1), (999, 1)]
    docs = documents(spark, [*corpus, None, "..."])
    return toxicity.fit_toxicity_model(
        with_conflicting_columns(docs.union(docs)),
        with_conflicting_columns(create_df(spark, labels, LABEL_SCHEMA)),
    )


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 3, (3000, 60)) * (rng.random((3000, 60)) < 0.03)
    dense[:, 0] = 1
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    terms = Ragged(
        dense.nonzero()[1], lengths_to_offsets(np.count_nonzero(dense, axis=1))
    )
    index = BlockMaxIndex.build(terms, dense[dense > 0], 60, 16)
    scored_block_counts = []
    original_score = BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex,
        "_score",
        lambda *args: scored_block_counts.append(len(args[3])) or original_score(*args),
    )
    for query in dense[::20]:
        rows, cosines = index.search(query.nonzero()[0], query[query > 0], 10)
        exact_cosines = (dense @ query).round(12)
        assert rows.tolist() == np.argsort(-exact_cosines, kind="stable")[:10].tolist()
        assert cosines == pytest.approx(exact_cosines[rows])
    assert sum(scored_block_counts) < 0.6 * len(dense[::20]) * index.maxima.shape[1]


def test_evidence_matches_exact_nearest_neighbours(model, corpus):
    queries = ["a zonk and a Snarfle", "snarfles everywhere", "nothing of note"]
    terms, counts = toxicity.count_terms(
        model.vocabulary, pa.array([*corpus, *queries])
    )
    tfidf = np.zeros((len(terms), len(model.idf)))
    tfidf[terms.rows, terms.values] = 1 + np.log(counts)
    tfidf *= 1 + np.log(201 / (1 + np.count_nonzero(tfidf[:200], axis=0)))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    result = model.score(pa.array(queries))
    assert (result["score"] >= toxicity.TOXICITY_THRESHOLD).tolist() == [
        True,
        True,
        False,
    ]
    for cosines, evidence in zip(
        (tfidf[200:] @ tfidf[:200].T).round(12), result["evidence"]
    ):
        nearest = np.argsort(-cosines, kind="stable")[:3]
        assert evidence == [
            (doc_id, pytest.approx(cosines[doc_id]), doc_id % 4 == 0)
            for doc_id in nearest
        ]


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = jobs.toxicity_scores(spark, data_dir)
    assert "Exchange" not in get_physical_plan(scores)
    held_out = (
        scores.filter("held_out")
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .toArrow()
    )
    score, predicted, toxic = (
        held_out[name].to_numpy() for name in ("score", "predicted", "toxic")
    )
    # Allow for label noise: 5% of the texts labelled toxic in this dataset have no offensive word.
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.01
    assert (
        abs(score.mean() - toxic.mean()) < 0.01
        and ((score - toxic) ** 2).mean() < 0.015
    )


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "fine"),
        (None, EDGE_CASE_TEXTS[-1] + " zonk snarfle" * 40),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    scored = collect_sorted_by_id(toxicity.score_toxicity(docs, model))
    assert (
        all(0 <= row["score"] < 0.1 for row in scored[:-2])
        and scored[0]["evidence"] == []
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 1


def test_model_respects_size_limits(spark, corpus):
    labels = create_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)], LABEL_SCHEMA
    )
    settings = toxicity.ToxicitySettings(max_examples=120, max_terms=3, max_postings=90)
    small_model = toxicity.fit_toxicity_model(
        documents(spark, corpus), labels, settings
    )
    assert len(small_model.vocabulary) == 3 and 0 < len(small_model.index.weights) <= 90


def test_empty_tables(spark, model):
    assert collect_rows(toxicity.score_toxicity(documents(spark, []), model)) == []
    untrained_model = toxicity.fit_toxicity_model(
        documents(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert untrained_model.score(pa.array(["zonk", None]))["score"].tolist() == [0, 0]
