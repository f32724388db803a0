"""Tests that infinite values, which CSV files may contain, do not corrupt means or models."""

from math import inf, nan

from tabfit.ml.features import FeatureEncoder
from tabfit.ml.forest import Classifier, ForestSettings
from tabfit.operators.imputation import impute_missing, replace_inf_with_nan
from tabfit.operators.schema import ColumnRoles
from tests.support import assert_rows


def test_infinite_values_are_imputed_with_mean_of_finite_values(table):
    values = [1.0, 3.0, inf, -inf, nan, None]
    df = table(
        "wide double, narrow float, note string", [(v, v, "Infinity") for v in values]
    )
    imputed_df = impute_missing(replace_inf_with_nan(df))
    assert imputed_df.dtypes == df.dtypes
    assert_rows(
        imputed_df, [(v, v, "Infinity") for v in (1.0, 3.0, 2.0, 2.0, 2.0, 2.0)]
    )


def test_scaling_clips_infinite_values_to_finite_range(table):
    expected = {-inf: 0.0, 2.0: 0.0, 3.0: 0.25, 6.0: 1.0, inf: 1.0}
    df = table("size double, answer int", [(size, 0) for size in expected])
    encoder = FeatureEncoder.fit(df, ColumnRoles.of(df, "answer"))
    assert_rows(encoder.encode(df).select("size", *encoder.slots), expected.items())


def test_classifier_trains_on_infinite_values(table):
    samples = [(-inf, "no"), (1.0, "no"), (9.0, "yes"), (inf, "yes")]
    df = table("size double, answer string", 25 * samples)
    classifier = Classifier.fit(
        df, ColumnRoles.of(df, "answer"), ForestSettings(num_trees=5)
    )
    assert_rows(
        classifier.score(df).select("size", "predicted_label").distinct(), samples
    )
