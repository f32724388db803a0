"""Tests for random forest training and scoring with one scaled feature vector per row."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabfit.core.workspace import materialize
from tabfit.ml.forest import VECTOR_COLUMN, Classifier, ForestSettings, TrainingSet
from tabfit.ml.pipeline import SCALED_FEATURES_COLUMN, build_pipeline
from tabfit.operators.schema import ColumnRoles
from tabfit.plans.preparation import PreparedPair
from tests.made_up import make_classification_df
from tests.support import (
    assert_rows,
    data_dir,
    compute_pairwise_auc,
    read_passenger_tables,
    get_physical_plan,
    collect_sorted_rows,
)

SMALL_FOREST_SETTINGS = ForestSettings(max_bins=16, max_depth=4, num_trees=8)


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(make_classification_df(spark, 3000))


@pytest.fixture(scope="module")
def roles(rows):
    return ColumnRoles.of(rows, "answer", exclude=["id"])


@pytest.fixture(scope="module")
def classifier(rows, roles):
    return Classifier.fit(rows.filter("id >= 1000"), roles, SMALL_FOREST_SETTINGS)


def compute_classifier_auc(classifier, rows, label_col, positive_label):
    scored_df = classifier.score(rows.filter(F.col(label_col).isNotNull()))
    scores_and_labels = collect_sorted_rows(
        scored_df.select(
            classifier.probability_of(), F.col(label_col) == positive_label
        )
    )
    return compute_pairwise_auc(*zip(*scores_and_labels, strict=True))


def test_classifier_learns_when_positive_class_is_majority(rows, classifier):
    assert classifier.labels == ("yes", "no")
    assert (
        compute_classifier_auc(classifier, rows.filter("id < 1000"), "answer", "yes")
        > 0.85
    )


def test_votes_probabilities_and_labels_are_consistent(rows, classifier):
    for row in classifier.score(rows.drop("answer")).collect():
        assert row.votes_0 + row.votes_1 == pytest.approx(
            SMALL_FOREST_SETTINGS.num_trees
        )
        assert row.probability_1 == pytest.approx(
            row.votes_1 / SMALL_FOREST_SETTINGS.num_trees
        )
        assert row.probability_0 + row.probability_1 == pytest.approx(1)
        assert row.prediction == (row.votes_1 > row.votes_0)
        assert row.predicted_label == classifier.labels[row.prediction]


def test_scores_edge_case_rows_without_shuffle_or_python_udfs(table, classifier):
    edge_case_df = table(
        "colour string, size double, flag boolean, constant int, empty double",
        [(None, -1e300, True, 9, None), ("unseen", float("inf"), False, 0, 1.0)],
    )
    scored_df = classifier.score(edge_case_df)
    assert [0 <= row.probability_1 <= 1 for row in scored_df.collect()] == [True, True]
    assert "Exchange" not in get_physical_plan(
        scored_df
    ) and "Python" not in get_physical_plan(scored_df)


def test_importances_are_named_and_zero_for_uninformative_features(classifier):
    importances = classifier.importances()
    assert list(importances) == ["colour", "size", "flag", "constant", "empty"]
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["constant"] == importances["empty"] == 0
    assert max(importances, key=importances.get) == "size"


def test_save_and_load_preserve_scores_with_large_vocabulary(spark, rows, tmp_path):
    rows = rows.withColumn("town.name", (F.col("id") % 1500).cast("string"))
    original = Classifier.fit(
        rows, ColumnRoles.of(rows, "answer", ["id"]), SMALL_FOREST_SETTINGS
    )
    assert original.encoder.categories.large is not None

    original.save(spark, str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert loaded.settings == SMALL_FOREST_SETTINGS
    assert_rows(loaded.score(rows), collect_sorted_rows(original.score(rows)))


def test_forest_is_independent_of_input_row_order(rows, roles, classifier):
    refitted = Classifier.fit(
        rows.filter("id >= 1000").repartition(5), roles, SMALL_FOREST_SETTINGS
    )
    assert_rows(refitted.score(rows), collect_sorted_rows(classifier.score(rows)))


def test_vectorizes_all_labelled_rows_without_partition_skew(spark, roles):
    single_row_df = make_classification_df(spark, 2).filter("id = 1")
    duplicates_df = single_row_df.withColumn(
        "id", F.explode(F.array_repeat("id", 100_000))
    )
    skewed_df = make_classification_df(spark, 200_000).unionByName(duplicates_df)
    with TrainingSet(skewed_df, roles) as training_set:
        partition_sizes = [
            size
            for _, size in training_set.vectors.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == skewed_df.filter("answer IS NOT NULL").count()
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.01 * min(
        partition_sizes
    )
    assert not training_set.vectors.is_cached


def test_wide_row_encoding_limits_codegen_method_size_for_jit(spark):
    method_limit_key = "spark.sql.codegen.hugeMethodLimit"
    feature_exprs = [f"(id + {offset}) % 5 AS x{offset}" for offset in range(40)]
    wide_df = materialize(spark.range(5).selectExpr("id < 2 AS y", *feature_exprs))
    with TrainingSet(wide_df, ColumnRoles.of(wide_df, "y")) as training_set:
        for vectors_df in (training_set.vectors, training_set.vectors_of(wide_df)):
            actual = sorted(
                row[VECTOR_COLUMN].toArray().tolist() for row in vectors_df.collect()
            )
            assert actual == [
                [(n + offset) % 5 / 4 for offset in range(40)] for n in range(5)
            ]
            cached_plan = vectors_df._jdf.queryExecution().withCachedData().cachedPlan()
            assert cached_plan.conf().getConfString(method_limit_key) == "8000"
    assert spark.conf.get(method_limit_key, None) is None


def test_learns_rare_single_class_group_in_large_dataset(spark):
    df = spark.range(200_000).selectExpr(
        "int(id < 20) AS rare", "id < 20 OR id % 10 = 0 AS y"
    )
    classifier = Classifier.fit(df, ColumnRoles.of(df, "y"))
    assert classifier.score(df).select(classifier.probability_of()).first()[0] > 0.95


def test_scaled_vectors_and_auc_match_mllib_pipeline(spark):
    raw_train_df, later_df = read_passenger_tables(
        spark, data_dir("sf0.1"), "train", "later"
    )
    prepared = PreparedPair.of(raw_train_df, later_df)
    train_df = materialize(prepared.train.repartition(8))
    holdout_df = prepared.test.filter("label IS NOT NULL")
    model = Classifier.fit(train_df, prepared.roles, ForestSettings(25, 6, 20))

    feature_stages = build_pipeline(train_df.schema, "label", ["passenger_id"])[
        0
    ].getStages()[:-2]
    forest = RandomForestClassifier(
        featuresCol=SCALED_FEATURES_COLUMN, maxBins=25, maxDepth=6, numTrees=20, seed=1
    )
    mllib_df = (
        Pipeline(stages=[*feature_stages, forest]).fit(train_df).transform(holdout_df)
    )
    comparison_df = model.encoder.assemble(mllib_df, VECTOR_COLUMN)
    abs_diffs = F.zip_with(
        vector_to_array(VECTOR_COLUMN),
        vector_to_array(SCALED_FEATURES_COLUMN),
        lambda a, b: F.abs(a - b),
    )
    assert comparison_df.agg(F.max(F.array_max(abs_diffs))).first()[0] < 1e-12
    mllib_auc = BinaryClassificationEvaluator().evaluate(mllib_df)
    assert compute_classifier_auc(model, holdout_df, "label", 1) == pytest.approx(
        mllib_auc, abs=0.005
    )


def test_fit_requires_at_least_one_feature_column(rows):
    with pytest.raises(ValueError, match="no column"):
        Classifier.fit(rows, ColumnRoles("answer", (), ()))
