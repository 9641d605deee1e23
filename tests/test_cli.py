"""End-to-end CLI tests, from raw input files to the evaluation report."""

import json

import pytest

from starcast.cli import main
from tests.support import assert_matches_sql_definition


@pytest.mark.usefixtures("spark")
def test_predict_and_evaluate_with_custom_file_names_and_keys(tmp_path, capsys):
    businesses = [
        {"business_id": "good", "grade": 5},
        {"business_id": "bad", "grade": 1},
    ]
    businesses += [{"business_id": "new", "grade": 5}]
    ratings = [f"u{n},{business}" for n in range(8) for business in ("good,5", "bad,1")]
    files = {
        f"{name}.json": [] for name in ("user", "checkin", "tip", "photo", "review")
    }
    files["business.json"] = map(json.dumps, businesses)
    files["history.csv"] = ["user_id,business_id,stars", *ratings]
    files["asked.csv"] = [
        "cut",
        "u1,bad,1",
        "user_id,business_id,stars",
        "stranger,good,3",
    ]
    files["labels.csv"] = ["user_id,business_id,stars", "u1,bad,1", "stranger,good,3"]
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))

    pairs_path = f"{tmp_path}/asked.csv"
    output_dir = f"{tmp_path}/out"
    overrides = ["--file", "train_ratings=history.csv", "--key", "stars=grade"]
    missing_keys_pattern = "has categories in business.json, open_hours in business.json, review_count in \\S+"
    with pytest.raises(
        SystemExit, match=f"{missing_keys_pattern}, stars in business.json;"
    ):
        main(["check", str(tmp_path)])
    with pytest.warns(UserWarning, match=f"{missing_keys_pattern}$"):
        main(
            [
                "predict",
                str(tmp_path),
                pairs_path,
                output_dir,
                *overrides,
                "--set",
                "n_trees=2",
                "--report",
            ]
        )
    (output_file,) = (tmp_path / "out").glob("*.csv")
    lines = ["user_id, business_id, prediction", "u1,bad,1.0", "stranger,good,5.0"]
    assert output_file.read_text().splitlines() == lines

    main(["evaluate", output_dir, f"{tmp_path}/labels.csv"])
    assert capsys.readouterr().out.splitlines() == 2 * [
        f"RMSE: {2**0.5}",
        ">=0 and <1: 1",
        ">=1 and <2: 0",
        ">=2 and <3: 1",
        ">=3 and <4: 0",
        ">=4: 0",
    ]


def test_runs_job_by_name(spark, awkward_dir, tmp_path):
    main(["run", "cold_start_ids", awkward_dir, "--result", f"{tmp_path}/result"])
    assert_matches_sql_definition(
        spark.read.parquet(f"{tmp_path}/result"), awkward_dir, "cold_start_ids"
    )


@pytest.mark.parametrize(
    "arguments",
    [["cold_start_ids", "data", "--saved", "m"]],
)
def test_rejects_options_unsupported_by_job(arguments):
    with pytest.raises(SystemExit, match="unknown"):
        main(["run", *arguments])
