"""Tests that prediction jobs avoid shuffling, materializing or parsing unnecessary data."""

import json
import re
from dataclasses import replace

import pytest

from starcast.operators import boosting, skew
from starcast.operators.matrix import FeatureTables
from starcast.operators.records import create_report_df
from starcast.session import session_settings
from starcast.sources import delivery
from starcast.sources.storage import materialize
from tests.support import (
    assert_same_rows,
    with_line_numbers,
    get_physical_plan,
    collect_rows,
)

STUMP = replace(boosting.QUICK_MODEL_SETTINGS, n_trees=1, max_depth=1)


@pytest.mark.usefixtures("as_if_large")
def test_rating_shuffles_exclude_business_feature_columns(spark):
    users = spark.range(9).selectExpr(
        "string(id) user_id", "id uid", "true user_profiled"
    )
    business_exprs = "string(id) business_id", "id / 2 b_star", "true business_profiled"
    tables = FeatureTables(
        "", materialize(users), materialize(spark.range(4).selectExpr(*business_exprs))
    )
    ids = [(n % 10, n % 5 if n % 3 else 0) for n in range(300)]
    rows = with_line_numbers((str(user), str(business)) for user, business in ids)
    ratings = create_report_df(
        spark, rows, "line_no bigint, user_id string, business_id string"
    )
    matrix = tables.attach(materialize(ratings))
    shuffles = re.findall(r"Exchange\nInput .*line_no.*", get_physical_plan(matrix))
    assert len(shuffles) == 2 and "b_star" not in "".join(shuffles)
    expected = [
        (
            str(u),
            str(b),
            n,
            b / 2 if b < 4 else None,
            b < 4,
            u if u < 9 else None,
            u < 9,
        )
        for n, u, b in with_line_numbers(ids)
    ]
    assert_same_rows(matrix, expected)


def test_prefiltered_join_is_exact_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(skew, "MARK_WORDS", 1)
    table = spark.range(2000).selectExpr("string(nullif(id % 1000, 0)) key", "id")
    ids = spark.range(0, 1500, 7).selectExpr("string(nullif(id, 0)) key")
    assert sorted(collect_rows(skew.prefiltered_join(ids, table))) == sorted(
        collect_rows(ids.join(table, "key"))
    )
