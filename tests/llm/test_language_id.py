"""Test language identification on held-out documents and mixtures with known proportions."""

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import jobs, language_id
from starcast.llm.arrays import Ragged, lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

TRAINING_SCHEMA = "text string, lang string"
SAMPLE_TEXTS = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft nicht zurück ",
    "en": "the quick brown fox jumps over the lazy dog while they watch from the window ",
    "ru": "быстрая бурая лиса прыгает через ленивую собаку и убегает в лес ",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text * 5, lang) for lang, text in SAMPLE_TEXTS.items()] * 2
    rows += [(None, "xx"), ("", "yy"), (SAMPLE_TEXTS["en"], None)]
    return language_id.fit_language_model(
        with_conflicting_columns(create_df(spark, rows, TRAINING_SCHEMA))
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = jobs.document_languages(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(predictions)
    docs = jobs.read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = collect_sorted_by_id(predictions.filter("held_out").join(docs, "doc_id"))
    assert (
        len(rows) > 200
        and np.mean([row["lang"] == row["lang_pred"] for row in rows]) > 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_recovers_mixture_proportions_and_omits_absent_languages(model):
    text_by_lang = {"en": SAMPLE_TEXTS["en"] * 30, "ru": SAMPLE_TEXTS["ru"] * 8}
    result = model.identify(
        pa.array(["".join(text_by_lang.values()), SAMPLE_TEXTS["de"] * 9 + "the"])
    )
    multilingual, monolingual = result["mixture"].to_pylist()
    total_bytes = len("".join(text_by_lang.values()).encode())
    assert multilingual == [
        {
            "lang": lang,
            "share": pytest.approx(len(text.encode()) / total_bytes, abs=0.02),
        }
        for lang, text in text_by_lang.items()
    ]
    assert monolingual == [{"lang": "de", "share": 1.0}]


def test_em_proportions_match_grid_search():
    likelihoods = np.random.default_rng(0).random((50, 2)) ** 4
    proportions, log_likelihood = language_id.estimate_proportions(
        Ragged(likelihoods, lengths_to_offsets([50])), np.ones((1, 2), dtype=bool)
    )
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0)
    assert (proportions[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=0.01
    )


def test_edge_case_texts_are_classified_independently(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 34", "語"] * 2
    rows = collect_sorted_by_id(
        language_id.identify_languages(
            with_conflicting_columns(documents(spark, texts)), model
        )
    )
    for row, text in zip(rows, texts, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (row["lang_pred"] in SAMPLE_TEXTS)
            == bool(row["mixture"])
            == (row["score"] > 0)
            == has_letter
        )
        assert row["score"] == pytest.approx(
            model.identify(pa.array([text], pa.string()))["score"][0]
        )
    assert (rows[-1]["lang_pred"], rows[-1]["score"]) == ("de", pytest.approx(1 / 3))


def test_empty_tables(spark, model):
    assert (
        collect_rows(language_id.identify_languages(documents(spark, []), model)) == []
    )
    untrained_model = language_id.fit_language_model(
        create_df(spark, [], TRAINING_SCHEMA)
    )
    predictions = language_id.identify_languages(
        documents(spark, ["words"]), untrained_model
    )
    assert collect_rows(predictions) == [(0, "words", "und", 0.0, [])]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        language_id.fit_language_model(
            create_df(spark, [("a", "x"), ("b", "y")], TRAINING_SCHEMA), 1
        )
