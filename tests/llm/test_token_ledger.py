"""Test that incremental token totals match a full recount, even after replays and failures."""

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import tokenizers

from starcast.llm import jobs
from starcast.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, stopping_at_commit

TOKEN_COUNT_SCHEMA = "source string, lang string, tokenizer string, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, source string, lang string, text string"


def compute_expected_counts(rows):
    n_docs = Counter(row[:3] for row in rows)
    n_tokens = Counter()
    for row in rows:
        n_tokens[row[:3]] += row[3] or 0
    return [(*group, n, n_tokens[group]) for group, n in n_docs.items()]


def test_token_counts_match_reference_tokenizer(spark):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "one", "\n" * 1_100_000 + "end"]
    docs = with_conflicting_columns(
        create_df(spark, [(None, None, "en", text) for text in texts], DOCUMENT_SCHEMA)
    )
    bpe_model, unigram_model = jobs.load_tokenizers()
    expected = [
        (bpe_model.version, len(reference_tokenizer.encode(text or "").ids))
        for text in texts
    ]
    expected += [
        (unigram_model.version, n)
        for n in unigram_model.encode(pa.array(texts)).lengths.tolist()
    ]
    assert_same_rows(
        count_tokens(docs, [bpe_model, unigram_model]),
        [(None, None, "en", *row) for row in expected],
    )
    assert (
        collect_rows(
            count_tokens(create_df(spark, [], DOCUMENT_SCHEMA), [unigram_model])
        )
        == []
    )


def test_inserts_deletes_and_updates_match_full_recount(spark, tmp_path):
    rng, ledger, current_rows = random.Random(10), TokenLedger(spark, str(tmp_path)), []

    def generate_rows(n):
        column_values = (
            ["web", "books", None],
            ["en", None],
            ["v1", "v2"],
            [None, *range(99)],
        )
        return [tuple(map(rng.choice, column_values)) for _ in range(n)]

    assert collect_rows(ledger.totals()) == []
    for batch_id in range(3):
        inserted, deleted, before, after = (
            generate_rows(40),
            current_rows[:15],
            current_rows[15:25],
            generate_rows(len(current_rows[15:25])),
        )
        inserted_df, deleted_df, before_df, after_df = (
            with_conflicting_columns(create_df(spark, rows, TOKEN_COUNT_SCHEMA))
            for rows in (inserted, deleted, before, after)
        )
        deltas = (
            build_insert_deltas(inserted_df)
            .union(build_delete_deltas(deleted_df))
            .union(build_update_deltas(before_df, after_df))
        )
        assert ledger.commit(deltas, batch_id) and not ledger.commit(deltas, 0)
        current_rows = [*current_rows[25:], *inserted, *after]
        assert_same_rows(ledger.totals(), compute_expected_counts(current_rows))
    tokenizer_totals = ledger.rollup().filter("level = 'tokenizer'").drop("level")
    assert_same_rows(
        tokenizer_totals,
        compute_expected_counts([(None, None, *row[2:]) for row in current_rows]),
    )
    ledger.commit(
        build_delete_deltas(create_df(spark, current_rows, TOKEN_COUNT_SCHEMA)),
        "all/of it",
    )
    ledger.commit(
        build_insert_deltas(create_df(spark, [], TOKEN_COUNT_SCHEMA)), "nothing"
    )
    assert collect_rows(ledger.totals()) == []


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_batch_is_applied_exactly_once_on_retry(
    spark, tmp_path, monkeypatch, after
):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [("web", "en", "v1", 5)] * 2
    with stopping_at_commit(monkeypatch, "batch-", after):
        ledger.commit(
            build_insert_deltas(create_df(spark, rows, TOKEN_COUNT_SCHEMA)), "crawl"
        )
    assert (
        ledger.commit(
            build_insert_deltas(create_df(spark, rows, TOKEN_COUNT_SCHEMA)), "crawl"
        )
        != after
    )
    assert collect_rows(ledger.totals()) == compute_expected_counts(rows)


def test_rejects_deletes_that_make_totals_negative(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    with pytest.raises(ValueError, match="negative"):
        ledger.commit(
            build_delete_deltas(
                create_df(spark, [("web", "en", "v1", 5)], TOKEN_COUNT_SCHEMA)
            ),
            1,
        )
    assert not ledger.has(1) and collect_rows(ledger.totals()) == []


def test_token_totals_job_is_idempotent(spark, sample_dir, tmp_path):
    initial_totals = collect_rows(jobs.token_totals(spark, sample_dir, str(tmp_path)))
    assert sum(n_docs for *_, n_docs, _ in initial_totals) == 2 * 1000
    assert_same_rows(
        jobs.token_totals(spark, sample_dir, str(tmp_path)), initial_totals
    )
