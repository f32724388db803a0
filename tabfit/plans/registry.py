"""Track the current model and promote a candidate only if it performs better."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.core.files import Journal
from tabfit.core.workspace import pin_as_parquet
from tabfit.operators.merge import upsert
from tabfit.operators.roc import auc_by_column, binarize_label
from tabfit.operators.splits import split_by_key
from tabfit.plans.preparation import OUTCOME, PASSENGER_ID


@dataclass(frozen=True)
class ModelComparison:
    """Evaluation results for the current and candidate models on a holdout set unseen by both.

    ``scored`` has ``passenger_id``, the true ``survived`` label, ``current_probability`` and
    ``candidate_probability``. An AUC is ``None`` if the holdout set is missing a class.
    """

    scored: DataFrame
    current_auc: float | None
    candidate_auc: float | None

    @property
    def promoted(self) -> bool:
        """Whether the candidate's AUC is strictly higher than the current model's."""
        return self.current_auc is not None and self.candidate_auc > self.current_auc
