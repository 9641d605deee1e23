"""Tests for feature tables, design matrices and feature statistics against pandas references."""

from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from starcast.operators.feature_stats import compute_correlations
from starcast.operators.matrix import FEATURES, MEASUREMENTS
from starcast.plans import feature_checks, features, rating_matrix
from starcast.session import session_settings
from tests.brute_force import pandas_to_rows, design_matrix, embedding
from tests.support import (
    assert_same_rows,
    assert_scalable,
    run_sql_definition,
    with_line_numbers,
    get_physical_plan,
    collect_rows,
    write_tables,
)


def finite_feature_matrix(data_dir, table):
    matrix = design_matrix(data_dir, table)[[*MEASUREMENTS, "stars"]].astype(float)
    return matrix.where(np.isfinite(matrix))


def pearson(matrix, a, b):
    complete_rows = matrix[[a, b]].dropna()
    return len(complete_rows), (
        complete_rows[a].corr(complete_rows[b])
        if complete_rows.nunique().min() > 1
        else None
    )


def test_feature_column_order_is_stable():
    vote_columns = "useful_sum useful_avg funny_sum funny_avg cool_sum cool_avg".split()
    assert FEATURES == [
        *"uid bid u_star u_rate_num u_tip".split(),
        *(f"u_{name}" for name in vote_columns),
        *"b_star b_rate_num b_categories b_time b_checkin_sum b_checkin_avg b_tip b_photo".split(),
        *(f"b_{name}" for name in vote_columns),
        *(f"cat{i}" for i in range(1, 9)),
        *"u_since u_useful u_friend u_funny u_cool u_fans u_elite".split(),
        *(f"c{i}" for i in range(1, 12)),
    ]


def test_missing_activity_yields_zeros_and_missing_profile_yields_nulls(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        businesses=with_line_numbers(
            [("b1", "", 4.5, 10, "Cafes, Tea", {"Mon": None}), ("b2", "", 3.0, 2)]
        ),
        user_profiles=with_line_numbers(
            [("u1", 1.0), ("u1", 4.0, 12, "2022-03-01", "u2, u3", "None")]
        ),
        checkins=with_line_numbers(
            [("b1", {"Fri-20": 9}), ("b1", {"Mon-9": 2, "Tue-10": 5})]
        ),
        tips=[("u1", "b1"), ("u1", "b9"), ("u8", "b1")],
        reviews=[("r1", "u1", "b1", 5.0, 3), ("r2", "u8", "b1", 2.0, None)],
        train_ratings=with_line_numbers(
            [("u1", "b1", 5.0), ("u8", "b2", None), ("u1", "b9", 3.0)]
        ),
    )
    matrix = features.training_matrix(spark, data_dir).orderBy("line_no")
    user_df = matrix.select(
        "u_star", "u_since", "u_friend", "u_elite", "u_tip", "u_useful_avg", "c1"
    )
    expected_u1 = (4.0, 31, 2, 1, 2, 3.0, None)
    assert collect_rows(user_df) == [expected_u1, (None,) * 7, expected_u1]
    business_df = matrix.select(
        "b_categories", "b_time", "b_checkin_avg", "b_tip", "b_useful_avg"
    )
    assert collect_rows(business_df) == [(2, 1, 3.5, 2, 1.5), (0,) * 5, (None,) * 5]


def test_business_features_overwrite_saved_table(spark, data_dir, empty_dir, tmp_path):
    expected = run_sql_definition(
        data_dir, "business_features_without_embedding"
    ).to_pandas()
    expected = expected.join(embedding(data_dir), "business_id")
    actual = features.business_features(spark, data_dir, str(tmp_path))
    assert actual.columns == list(expected)
    assert_same_rows(actual, pandas_to_rows(expected))
    assert features.business_features(spark, empty_dir, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (features.training_matrix, "train_ratings"),
        (features.scoring_matrix, "holdout_pairs"),
    ],
)
def test_design_matrix_has_id_codes_and_features_for_every_row(
    spark, data_dir, job, table
):
    codes = {
        row[:2]: row[2] for row in collect_rows(rating_matrix.id_codes(spark, data_dir))
    }
    expected = design_matrix(data_dir, table).rename(columns={"stars": "star"})
    expected["uid"] = [codes["user", id_] for id_ in expected.user_id]
    expected["bid"] = [codes["business", id_] for id_ in expected.business_id]
    matrix = job(spark, data_dir).toArrow().to_pandas()
    assert_same_rows(pandas_to_rows(matrix), pandas_to_rows(expected[matrix.columns]))


def test_feature_plans_prune_columns_and_avoid_python_udfs(
    spark, sample_dir, stored_plans
):
    plans = [
        get_physical_plan(features.training_matrix(spark, sample_dir)),
        *stored_plans,
    ]
    assert_scalable(*plans)
    assert len(plans) > 3 and not any(
        "Arrow" in plan or "Python" in plan for plan in plans
    )


def test_leave_one_out_mean_is_numerically_stable_for_extreme_rating(spark, tmp_path):
    rows = with_line_numbers([("u", "a", 1e300), ("u", "b", 2.0), ("u", "c", 3.0)])
    means = features.leave_one_out_means(
        spark, write_tables(tmp_path, train_ratings=rows)
    )
    assert collect_rows(means.where("line_no = 1")) == [(1, "u", "a", 2, 2.5, 0, None)]


def test_point_in_time_features_ignore_session_time_zone(spark, tmp_path):
    dst_gap_timestamp = datetime(2021, 3, 14, 2, 30)
    timestamps = [
        dst_gap_timestamp,
        datetime(2021, 3, 14, 3, 15),
        datetime(2021, 3, 14, 3, 30),
    ]
    reviews = [
        (f"r{n}", "u", "b", 3.0, 0, 0, 0, timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        history = features.point_in_time_features(
            spark, write_tables(tmp_path, reviews=reviews)
        )
        assert_same_rows(
            history.select("review_id", "u_prior_n"), [(f"r{n}", n) for n in range(3)]
        )


def test_feature_summary_matches_reference(spark, data_dir):
    matrix = finite_feature_matrix(data_dir, "train_ratings")
    expected = [
        (name, int(x.count()), int(x.isna().sum()), x.mean(), x.std(), x.min(), x.max())
        + pearson(matrix, name, "stars")[1:]
        for name, x in matrix[MEASUREMENTS].items()
    ]
    assert_same_rows(feature_checks.feature_summary(spark, data_dir), expected)


def test_feature_quantiles_match_reference(spark, data_dir):
    expected = []
    for name, column in finite_feature_matrix(data_dir, "train_ratings")[
        MEASUREMENTS
    ].items():
        values = sorted(column.dropna())
        for p in (1, 5, 25, 50, 75, 95, 99):
            expected.append(
                (name, p, values[(p * len(values) - 1) // 100], len(values))
            )
    assert_same_rows(feature_checks.feature_quantiles(spark, data_dir), expected)


def test_feature_drift_matches_reference(spark, data_dir):
    matrices = finite_feature_matrix(data_dir, "train_ratings"), finite_feature_matrix(
        data_dir, "holdout_pairs"
    )
    expected = []
    for name in MEASUREMENTS:
        train, holdout = (matrix[name] for matrix in matrices)
        values = [np.sort(split.dropna().round(6)) for split in (train, holdout)]
        ecdfs = [
            np.searchsorted(v, np.concatenate(values), "right") / len(v) for v in values
        ]
        missing_rates = train.isna().mean(), holdout.isna().mean()
        ks_statistic = np.abs(ecdfs[0] - ecdfs[1]).max()
        expected.append(
            (name, *missing_rates, train.mean(), holdout.mean(), ks_statistic)
        )
    assert_same_rows(feature_checks.feature_drift(spark, data_dir), expected)


def test_feature_correlations_match_reference(spark, data_dir):
    matrix = finite_feature_matrix(data_dir, "train_ratings")
    expected = [
        (a, b, *pearson(matrix, a, b)) for a, b in combinations(MEASUREMENTS, 2)
    ]
    assert_same_rows(feature_checks.feature_correlations(spark, data_dir), expected)


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1e9 + n / 8, -float(n), 0.1) for n in range(99)] + [(1e18, None, 7.0)]
    actual = compute_correlations(
        spark.createDataFrame(rows, "a double, b double, c double"), list("abc")
    )
    expected = [("a", "b", 99, -1.0), ("a", "c", 100, 1.0), ("b", "c", 99, None)]
    assert_same_rows(actual, expected, tolerance=1e-7)


def test_statistics_include_every_feature_for_empty_matrix(spark, empty_dir):
    for job, n_keys, n_rows in (
        (feature_checks.feature_summary, 1, 49),
        (feature_checks.feature_drift, 1, 49),
        (feature_checks.feature_quantiles, 2, 343),
        (feature_checks.feature_correlations, 2, 1176),
    ):
        rows = collect_rows(job(spark, empty_dir))
        assert len(rows) == n_rows
        assert {value for row in rows for value in row[n_keys:]} <= {None, 0}
