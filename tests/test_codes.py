"""Tests that integer ID codes are contiguous, deterministic and reversible."""

from starcast.plans import rating_matrix
from starcast.session import session_settings
from starcast.sources import storage
from tests.support import assert_same_rows, run_sql_definition, collect_rows, run_sql


def assert_contiguous_codes(codes):
    for entity_type in ("user", "business"):
        sorted_codes = sorted(row[2] for row in codes if row[0] == entity_type)
        assert sorted_codes == list(range(len(sorted_codes))) != []


def test_train_and_holdout_ids_get_unique_contiguous_codes(spark, data_dir):
    codes = collect_rows(rating_matrix.id_codes(spark, data_dir))
    all_ids = collect_rows(run_sql_definition(data_dir, "id_universe"))
    expected = [
        (entity_type, id_, train > 0, holdout > 0)
        for entity_type, id_, train, holdout in all_ids
    ]
    assert_same_rows([(*row[:2], *row[3:]) for row in codes], expected)
    assert_contiguous_codes(codes)


def test_codes_are_independent_of_shuffle_partition_count(spark, awkward_dir):
    baseline = collect_rows(rating_matrix.id_codes(spark, awkward_dir))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(rating_matrix.id_codes(spark, awkward_dir), baseline)


def test_ratings_round_trip_through_encoding(spark, data_dir, tmp_path):
    decoded = rating_matrix.encoded_ratings(spark, data_dir, str(tmp_path))
    original = run_sql(data_dir, "FROM train_ratings")
    assert_same_rows(decoded.select(original.column_names), original)
    version_path = storage.require_version(spark, str(tmp_path))
    assert spark.read.parquet(f"{version_path}/ratings").columns == [
        "line_no",
        "uid",
        "bid",
        "stars",
    ]
