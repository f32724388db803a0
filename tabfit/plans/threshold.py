"""Tune the decision threshold of the survival model."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.core.workspace import pin_as_parquet
from tabfit.ml.forest import DEFAULT_SETTINGS, ForestSettings
from tabfit.ml.validation import CrossValidation
from tabfit.operators.roc import find_best_f1, binarize_label
from tabfit.operators.splits import FOLD_COLUMN
from tabfit.plans.preparation import (
    LABEL,
    OUTCOME,
    PASSENGER_ID,
    infer_model_roles,
    build_model_table,
)
from tabfit.plans.survival import SurvivalModel


def score_out_of_fold(
    train_df: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ID, label, ``fold`` and out-of-fold ``probability`` of each labelled row."""
    prepared_df = build_model_table(train_df)
    cross_validation = CrossValidation(
        prepared_df, infer_model_roles(prepared_df), [settings], key=PASSENGER_ID
    )
    scores_df = cross_validation.out_of_fold_scores(settings)
    return scores_df.select(
        PASSENGER_ID, F.col(LABEL).alias(OUTCOME), FOLD_COLUMN, "probability"
    )


@dataclass(frozen=True)
class ThresholdChoice:
    """A model with a tuned threshold, its out-of-fold ``scores`` and the resulting ``f1``."""

    model: SurvivalModel
    scores: DataFrame
    f1: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
    ) -> "ThresholdChoice":
        """Select the threshold with the best out-of-fold F1, then fit on all of ``train_df``."""
        scores_df = pin_as_parquet(score_out_of_fold(train_df, settings))
        f1, threshold = find_best_f1(
            scores_df, "probability", binarize_label(F.col(OUTCOME))
        )
        return cls(
            replace(SurvivalModel.fit(train_df, settings), threshold=threshold),
            scores_df,
            f1,
        )
