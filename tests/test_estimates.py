"""Tests that sketch and bootstrap estimates are within tolerance of the reference results."""

import numpy as np
import pytest

from starcast.definitions import render_sql
from starcast.plans import audits, evaluation
from tests.support import run_sql_definition, collect_rows, run_sql


def test_reports_all_heavy_hitters_and_no_infrequent_ids(spark, data_dir):
    heavy_hitters = {
        row[:3]: row[3:] for row in collect_rows(audits.heavy_ids(spark, data_dir))
    }
    for table in ("train_ratings", "reviews", "tips"):
        for entity_type in ("user", "business"):
            exact_query = f"SELECT {entity_type}_id, count(*) FROM {table} GROUP BY 1"
            counts = collect_rows(run_sql(data_dir, exact_query))
            total = sum(n for _, n in counts)
            for id_, n in counts:
                reported = heavy_hitters.pop((table, entity_type, id_), None)
                if reported is None:
                    assert n < 0.01 * total
                else:
                    assert n >= 0.005 * total
                    assert reported == (pytest.approx(n, abs=0.001 * total), total)
    assert not heavy_hitters


def test_approx_category_reach_is_within_five_percent(spark, data_dir):
    exact_query = f"""
        SELECT category, count(*), count(DISTINCT user_id)
        FROM train_ratings JOIN ({render_sql("current_categories")}) USING (business_id)
        WHERE isfinite(stars) GROUP BY 1"""
    expected = [
        (name, n, pytest.approx(n_users, rel=0.05, abs=2))
        for name, n, n_users in sorted(collect_rows(run_sql(data_dir, exact_query)))
    ]
    assert (
        sorted(collect_rows(audits.approx_category_reach(spark, data_dir))) == expected
    )


def test_rmse_interval_matches_user_level_bootstrap(spark, data_dir):
    errors = run_sql_definition(data_dir, "residuals").to_pandas()
    users = errors.groupby("user_id").sq_error.agg(["sum", "count"])
    draws = np.random.default_rng(0).multinomial(
        len(users), [1 / len(users)] * len(users), 20_000
    )
    low, high = np.percentile(
        np.sqrt(draws @ users["sum"] / (draws @ users["count"])), [2.5, 97.5]
    )

    (report,) = collect_rows(evaluation.rmse_interval(spark, data_dir))
    assert report[:3] == (
        len(errors),
        len(users),
        pytest.approx(errors.sq_error.mean() ** 0.5),
    )
    assert report[3:] == pytest.approx((low, high), abs=(high - low) / 10)
    assert collect_rows(evaluation.rmse_interval(spark, data_dir))[0][3:] == report[3:]


def test_estimates_handle_empty_tables(spark, empty_dir):
    assert audits.heavy_ids(spark, empty_dir).isEmpty()
    assert audits.approx_category_reach(spark, empty_dir).isEmpty()
    assert collect_rows(evaluation.rmse_interval(spark, empty_dir)) == [
        (0, 0, None, None, None)
    ]
