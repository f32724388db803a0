"""Tests for the unfitted MLlib estimators, both as built and as customized by a caller."""

import hashlib

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import functions as F

from tabfit.core.workspace import materialize
from tabfit.ml.forest import ForestSettings
from tabfit.ml.pipeline import build_pipeline, probability_of
from tests.made_up import make_classification_df
from tests.support import (
    assert_rows,
    count_jobs,
    data_dir,
    compute_pairwise_auc,
    collect_sorted_rows,
)

SMALL_FOREST_SETTINGS = ForestSettings(max_bins=16, max_depth=4, num_trees=6)


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        make_classification_df(spark, 1200)
        .filter("answer IS NOT NULL")
        .drop("empty")
        .coalesce(1)
    )


@pytest.mark.parametrize("majority", [0, 1])
def test_tuner_selects_best_params_regardless_of_majority_class(rows, majority):
    rows = rows.withColumn(
        "answer", F.when(F.col("answer") == "yes", majority).otherwise(1 - majority)
    )
    _, tuner = build_pipeline(
        rows.schema,
        "answer",
        ["id"],
        [16],
        [0, 4],
        settings=SMALL_FOREST_SETTINGS,
        folds=2,
    )
    cv_model = tuner.fit(rows)
    assert cv_model.avgMetrics[0] == 0.5 and cv_model.avgMetrics[1] > 0.85
    scored_df = cv_model.transform(rows).select(
        probability_of(cv_model.bestModel, "1"), "answer"
    )
    assert (
        compute_pairwise_auc(*zip(*collect_sorted_rows(scored_df), strict=True)) > 0.85
    )


def test_pipeline_builds_lazily_fits_standalone_and_supports_mllib_persistence(
    spark, rows, tmp_path
):
    numeric_df = rows.drop("colour")
    assert (
        count_jobs(spark, lambda: build_pipeline(numeric_df.schema, "answer", ["id"]))
        == 0
    )
    pipeline, _ = build_pipeline(
        numeric_df.schema, "answer", ["id"], settings=SMALL_FOREST_SETTINGS
    )
    pipeline.fit(numeric_df).save(f"{tmp_path}/model")

    clear_positives_df = numeric_df.filter("size > 0.7").drop("answer")
    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(clear_positives_df)
    assert_rows(scored_df.select("predicted_label").distinct(), [("yes",)])
    with pytest.raises(ValueError, match="exactly two classes"):
        pipeline.fit(numeric_df.withColumn("answer", F.col("id") % 3))


def test_untuned_stages_are_fitted_once_per_fold(rows, monkeypatch, tmp_path):
    _, tuner = build_pipeline(
        rows.schema,
        "answer",
        ["id"],
        [16],
        [1, 3],
        settings=SMALL_FOREST_SETTINGS,
        folds=2,
    )
    reference_pipeline = Pipeline(stages=tuner.getEstimator().getStages())
    expected = tuner.copy().setEstimator(reference_pipeline).fit(rows).avgMetrics

    fit_calls, original_fit = [], MinMaxScaler.fit
    monkeypatch.setattr(
        MinMaxScaler, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    cv_model = tuner.fit(rows)
    assert len(fit_calls) == 3
    assert cv_model.avgMetrics == pytest.approx(expected, rel=1e-12)

    cv_model.save(f"{tmp_path}/tuned")
    assert (
        CrossValidatorModel.load(f"{tmp_path}/tuned").avgMetrics == cv_model.avgMetrics
    )


def compute_reference_logistic_scores(train_pdf, test_pdf, roles, reg_param):
    """Compute P(label = 1) in NumPy using indexing, scaling and L2-regularized logistic regression."""

    def build_features(pdf):
        columns = []
        for name in roles.categorical:
            counts = train_pdf[name].value_counts()
            categories = sorted(counts.index, key=lambda value: (-counts[value], value))
            columns.append(
                [
                    categories.index(value) if value in categories else len(categories)
                    for value in pdf[name]
                ]
            )
        return np.column_stack(
            [*columns, pdf[list(roles.numeric)], pdf.fare / pdf.family_size]
        )

    x_min = build_features(train_pdf).min(axis=0)
    x_max = build_features(train_pdf).max(axis=0)
    x_train, x_test = (
        np.insert((build_features(pdf) - x_min) / (x_max - x_min), 0, 1, axis=1)
        for pdf in (train_pdf, test_pdf)
    )
    weights = np.zeros(x_train.shape[1])
    ridge = reg_param * np.diag(np.arange(x_train.shape[1]) > 0)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-x_train @ weights))
        gradient = (
            x_train.T @ (probabilities - train_pdf.label) / len(train_pdf)
            + ridge @ weights
        )
        hessian = (
            x_train.T * (probabilities * (1 - probabilities)) @ x_train / len(train_pdf)
            + ridge
        )
        weights -= np.linalg.solve(hessian, gradient)
    return 1 / (1 + np.exp(-x_test @ weights))
