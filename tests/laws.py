"""Baselines and sanity checks for any survival model trained on the passenger tables."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from statistics import fmean

from tests.support import compute_pairwise_auc, collect_sorted_rows, run_sql


def compute_sex_baseline_auc(data_dir: str, table_name: str) -> float:
    """Compute the ROC AUC of predicting survival from sex alone on a table's labelled rows."""
    sql = f"SELECT coalesce(sex = 'female', false), survived FROM {table_name} WHERE survived IN (0, 1)"
    return compute_auc_from_pairs(collect_sorted_rows(run_sql(sql, data_dir)))


def compute_auc_from_pairs(pairs: Iterable[Sequence]) -> float:
    """Compute the ROC AUC of (score, label) pairs, ignoring null labels."""
    return compute_pairwise_auc(
        *zip(*(pair for pair in pairs if pair[1] is not None), strict=True)
    )


def assert_predictions_match_group_majority(
    data_dir: str, scored_table: str, key_column: str, predictions: dict[int, str]
) -> None:
    """Assert that most predictions in each large (sex, pclass) group match its majority label.

    Only groups with a clear majority in the training data are checked.
    """
    majority_sql = """
    SELECT sex, pclass, (avg(survived) > 0.5)::int::varchar FROM passengers_train GROUP BY 1, 2
    HAVING count(survived) >= 0.05 * (SELECT count(survived) FROM passengers_train)
       AND abs(avg(survived) - 0.5) >= 0.3
    """
    predictions_by_group = defaultdict(list)
    for row_id, *group in collect_sorted_rows(
        run_sql(f"SELECT {key_column}, sex, pclass FROM {scored_table}", data_dir)
    ):
        if row_id in predictions:
            predictions_by_group[tuple(group)].append(predictions[row_id])
    groups = collect_sorted_rows(run_sql(majority_sql, data_dir))
    assert groups
    for sex, pclass, majority_label in groups:
        assert (
            fmean(
                label == majority_label for label in predictions_by_group[sex, pclass]
            )
            > 0.5
        )
