"""Queries that train, evaluate and inspect the default random forest model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.core.literals import create_literal_df
from tabfit.core.workspace import new_scratch_path
from tabfit.ml.forest import Classifier
from tabfit.operators.splits import MARKER_COLUMN, combine_train_test
from tabfit.plans.preparation import PreparedPair
from tabfit.plans.registry import ModelRegistry, promote_if_better
from tabfit.plans.survival import SurvivalModel
from tabfit.plans.threshold import ThresholdChoice, score_out_of_fold
from tabfit.sources.tables import read_table


def score_labelled_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the incremental batch, returning each row's votes, probabilities and prediction."""
    prepared = PreparedPair.of(
        read_table(spark, data_dir, "passengers_train"),
        read_table(spark, data_dir, "passengers_later"),
    )
    classifier = Classifier.fit(prepared.train, prepared.roles)
    return classifier.score(prepared.test).select(
        "passenger_id",
        F.col("label").alias("survived"),
        "votes_0",
        "votes_1",
        "probability_0",
        "probability_1",
        "prediction",
        "predicted_label",
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix on the incremental batch, grouped by raw passenger class."""
    train = read_table(spark, data_dir, "passengers_train")
    batch = read_table(spark, data_dir, "passengers_later")
    labelled = batch.withColumnRenamed("survived", "truth").filter("truth IS NOT NULL")
    scored = SurvivalModel.fit(train, pooled_with=batch).score(
        labelled, keep=["pclass", "truth"]
    )
    confusion_matrix = scored.groupBy("pclass", "truth").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("survived") == "0").alias("predicted_0"),
        F.count_if(F.col("survived") == "1").alias("predicted_1"),
    )
    return confusion_matrix.withColumnRenamed("truth", "survived")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set before and after a model save/load round trip."""
    model = SurvivalModel.fit(read_table(spark, data_dir, "passengers_train"))
    model_path = new_scratch_path(spark, "model")
    model.save(spark, model_path)

    test = read_table(spark, data_dir, "passengers_test")
    original_scores = model.score(test, keep=test.columns).withColumnRenamed(
        "probability", "probability_before_save"
    )
    reloaded_scores = SurvivalModel.load(spark, model_path).score(
        original_scores, keep=["passenger_id", "probability_before_save"]
    )
    return reloaded_scores.select(
        "passenger_id", "survived", "probability", "probability_before_save"
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold survival probability for each labelled training row."""
    return score_out_of_fold(read_table(spark, data_dir, "passengers_train"))


def choose_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify training and test rows using a saved threshold that maximizes out-of-fold F1."""
    tuning_result = ThresholdChoice.fit(read_table(spark, data_dir, "passengers_train"))
    model_path = new_scratch_path(spark, "model")
    tuning_result.model.save(spark, model_path)
    model = SurvivalModel.load(spark, model_path)

    train = tuning_result.scores.withColumn(
        "predicted_label", model.label_for(F.col("probability"))
    )
    test = model.score(read_table(spark, data_dir, "passengers_test"))
    test = test.withColumnRenamed("survived", "predicted_label")
    return combine_train_test(
        train.drop("fold"), test, "survived", placeholder=None
    ).select(
        MARKER_COLUMN,
        "passenger_id",
        "survived",
        "probability",
        "predicted_label",
        F.lit(model.threshold).alias("threshold"),
        F.lit(tuning_result.f1).alias("f1"),
    )


def promote_better_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the incremental batch and promote the candidate if it beats the current model.

    The models are compared on holdout passengers that neither was trained on.
    """
    train = read_table(spark, data_dir, "passengers_train")
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.publish(SurvivalModel.fit(train))
    comparison = promote_if_better(
        registry, train, read_table(spark, data_dir, "passengers_later")
    )
    return comparison.scored.withColumns(
        {
            "current_auc": F.lit(comparison.current_auc).cast("double"),
            "candidate_auc": F.lit(comparison.candidate_auc).cast("double"),
            "promoted": F.lit(comparison.promoted),
        }
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances and their ranks."""
    model = SurvivalModel.fit(read_table(spark, data_dir, "passengers_train"))
    importances = model.classifier.importances()
    ranked_features = sorted(importances, key=importances.get, reverse=True)
    rows = [
        (name, feature_index, importance, ranked_features.index(name) + 1)
        for feature_index, (name, importance) in enumerate(importances.items())
    ]
    schema = "feature_name string, slot int, importance double, importance_rank int"
    return create_literal_df(spark, rows, schema)
