"""Tests for parsing and evaluating prediction CSV files."""

import math

import pytest

from starcast.plans.evaluation import evaluate_files
from tests.support import assert_same_rows

SCHEMA = "line_no bigint, user_id string, business_id string, prediction double"
HEADER = "user_id, business_id, prediction"


def read_written_lines(output_dir):
    files = sorted(output_dir.glob("part-*.csv"))
    return [file.read_bytes().decode().split("\n")[:-1] for file in files]


def test_evaluate_files_compares_predictions_and_labels_by_line(spark, tmp_path):
    predictions = [
        "u3,b1,4.0",
        "u9,b1,0.2",
        "u1,b9,5.7",
        "u2,b3,4.0",
        "u2,b4,1.0",
        "u3,B1,3.5",
        "a,b,NaN",
    ]
    labels = [
        "u3,b1,4",
        "u9,b1,2",
        "u1,b9,3",
        "u2,b3,1",
        "u2,b4,5",
        "u3,b1,4",
        "a,b,1",
        "c,d,1",
    ]
    (tmp_path / "made.csv").write_text("\n".join([HEADER, *predictions]))
    (tmp_path / "asked.csv").write_text("\n".join(["who,where,stars", *labels]))
    report = evaluate_files(spark, f"{tmp_path}/made.csv", f"{tmp_path}/asked.csv")
    assert_same_rows(report, [(6, math.sqrt(30.25 / 6), 2, 1, 1, 1, 1, 1, 1, 1)])


def test_evaluate_files_clamps_infinite_scores_and_skips_invalid_numbers(
    spark, tmp_path
):
    values_by_file = {
        "scores": ["inf", "-Infinity", "3", "0x1p1", "nan"],
        "labels": ["4", "2", "4f", "2", "2"],
    }
    for name, values in values_by_file.items():
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(f"u,b,{value}" for value in values)])
        )
    report = evaluate_files(spark, f"{tmp_path}/scores", f"{tmp_path}/labels").first()
    assert (report.n, report.rmse, report.n_skipped) == (2, 1.0, 3)
