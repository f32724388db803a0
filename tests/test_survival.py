"""Tests for the survival job and the saved model, via the Python API and the CLI."""

import csv
from pathlib import Path

import pytest

from tabfit import cli
from tabfit.ml.forest import ForestSettings
from tabfit.plans.preparation import build_model_table
from tabfit.sources.tables import read_table
from tests.support import assert_rows, data_dir

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=10)


@pytest.fixture
def train(spark):
    return read_table(spark, data_dir("sf0.001"), "passengers_train")


@pytest.fixture
def test(spark):
    return read_table(spark, data_dir("sf0.001"), "passengers_test")


def read_single_csv_file(directory: Path) -> list[list[str]]:
    [path] = directory.glob("*.csv")
    with path.open(newline="") as csv_file:
        return list(csv.reader(csv_file))


def test_features_use_imputed_values_and_null_for_dropped_columns(table):
    df = table(
        "survived int, sex string, age double, parch int, sibsp int",
        [
            (1, "female", None, 1, 5),
            (0, None, None, 0, None),
            (None, "female", 40.0, 0, None),
        ],
    )
    prepared_df = build_model_table(df)
    assert "sibsp" not in prepared_df.columns
    expected = [(1, 40.0, "True", None, None), (0, 40.0, "False", None, None)]
    assert_rows(
        prepared_df.select("label", "age", "mother", "family_size", "title"), expected
    )


def test_cli_nulls_and_clean_commands(spark, tmp_path, capsys):
    input_path = tmp_path / "in.csv"
    input_path.write_text("a,b\n1,\n,\n4,x\n")
    cli.main(["nulls", str(input_path)])
    assert "0.666" in capsys.readouterr().out
    cli.main(
        ["clean", str(input_path), str(tmp_path / "out"), "--max-null-fraction", "0.5"]
    )
    assert sorted(read_single_csv_file(tmp_path / "out")) == [
        ["1"],
        ["2"],
        ["4"],
        ["a"],
    ]


def test_cli_query_command(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "stream_score_passengers" in capsys.readouterr().out
    cli.main(
        ["query", "assign_folds", data_dir("sf0.001"), "--output", f"{tmp_path}/folds"]
    )
    assert spark.read.parquet(f"{tmp_path}/folds").count() == 4
