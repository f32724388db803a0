"""Tests for the result invariants of queries that train random forests."""

import itertools
import math
from collections import Counter
from statistics import fmean

import pytest

from tabfit.queries import maintenance, models, streams
from tabfit.queries.splitting import ASSIGN_FOLDS_SQL
from tests.laws import (
    assert_predictions_match_group_majority,
    compute_sex_baseline_auc,
    compute_auc_from_pairs,
)
from tests.support import assert_rows, data_dir, collect_sorted_rows, run_sql

PARAM_GRID = set(itertools.product((25, 50, 75), (4, 6, 8)))


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_tables):
    return data_dir("sf0.001") if request.param == "sample" else odd_tables


@pytest.fixture
def sample():
    return data_dir("sf0.001")


def select(sql: str, input_dir: str) -> list[tuple]:
    return collect_sorted_rows(run_sql(sql, input_dir))


def setting(row) -> tuple[int, int]:
    return row.max_bins, row.max_depth


def assert_best_has_highest_mean(rows, input_dir) -> dict:
    assert Counter(map(setting, rows)) == dict.fromkeys(PARAM_GRID, 4)
    mean_aucs = {
        params: fmean(row.auc for row in rows if setting(row) == params)
        for params in sorted(PARAM_GRID)
    }
    assert {setting(row) for row in rows if row.is_best} == {
        max(mean_aucs, key=mean_aucs.get)
    }
    assert min(mean_aucs.values()) > compute_sex_baseline_auc(
        input_dir, "passengers_train"
    )
    return mean_aucs


def test_score_labelled_test_scores_all_rows_and_beats_baseline(spark, folder):
    scored_df = models.score_labelled_test(spark, folder)
    expected = select("SELECT passenger_id, survived FROM passengers_later", folder)
    assert_rows(scored_df.select("passenger_id", "survived"), expected)
    rows = scored_df.collect()
    assert [row.votes_0 + row.votes_1 for row in rows] == pytest.approx(
        [100] * len(rows)
    )
    [positive_index] = {row.prediction for row in rows if row.predicted_label == "1"}
    auc = compute_auc_from_pairs(
        (row[f"probability_{positive_index}"], row.survived) for row in rows
    )
    assert auc > compute_sex_baseline_auc(folder, "passengers_later")


def test_confusion_matrix_matches_label_counts_and_beats_majority_baseline(
    spark, folder
):
    matrix_df = models.evaluate_predictions(spark, folder)
    counts_sql = "SELECT pclass, survived, count(*) FROM passengers_later WHERE survived IS NOT NULL"
    assert_rows(
        matrix_df.select(matrix_df.columns[:3]),
        select(f"{counts_sql} GROUP BY ALL", folder),
    )
    rows = matrix_df.collect()
    assert all(row.predicted_0 + row.predicted_1 == row.row_count for row in rows)
    majority_count = max(
        sum(row.row_count for row in rows if row.survived == y) for y in (0, 1)
    )
    assert sum(row[f"predicted_{row.survived}"] for row in rows) > majority_count


def test_saved_model_reproduces_original_scores(spark, folder):
    rows = models.score_with_saved_model(spark, folder).collect()
    assert [(len(rows),)] == select("SELECT count(*) FROM passengers_test", folder)
    assert all(row.probability == row.probability_before_save for row in rows)
    assert all(row.survived == str(int(row.probability > 0.5)) for row in rows)
    predictions = {row.passenger_id: row.survived for row in rows}
    assert_predictions_match_group_majority(
        folder, "passengers_test", "passenger_id", predictions
    )


def test_out_of_fold_scores(spark, folder):
    rows = models.out_of_fold_scores(spark, folder).collect()
    fold_sizes = {fold: size for fold, size, *_ in select(ASSIGN_FOLDS_SQL, folder)}
    assert Counter(row.fold for row in rows) == fold_sizes
    assert len(set(rows)) == len({row.passenger_id for row in rows})
    auc = compute_auc_from_pairs((row.probability, row.survived) for row in set(rows))
    assert auc > compute_sex_baseline_auc(
        folder, "(SELECT DISTINCT * FROM passengers_train)"
    )


def test_decision_threshold_maximizes_f1_and_labels_every_row(spark, sample):
    rows = models.choose_decision_threshold(spark, sample).collect()
    train_rows = [row for row in rows if row.mark == "train"]
    counts_sql = "SELECT count(survived), (SELECT count(*) FROM passengers_test) FROM passengers_train"
    assert [(len(train_rows), len(rows) - len(train_rows))] == select(
        counts_sql, sample
    )

    def compute_f1(threshold):
        selected_labels = [
            row.survived for row in train_rows if row.probability >= threshold
        ]
        return 2 * sum(selected_labels) / (len(selected_labels) + positive_count)

    positive_count = sum(row.survived for row in train_rows)
    best = max(
        (compute_f1(threshold), threshold)
        for threshold in {row.probability for row in train_rows}
    )
    assert {(row.f1, row.threshold) for row in rows} == {best}
    assert all(
        row.predicted_label == str(int(row.probability >= best[1])) for row in rows
    )
    assert all(row.survived is None for row in rows if row.mark == "test")


def test_candidate_model_is_promoted_only_if_holdout_auc_improves(spark, folder):
    result_df = models.promote_better_model(spark, folder)
    holdout_sql = """
    SELECT passenger_id, survived
    FROM passengers_later ANTI JOIN passengers_train USING (passenger_id)
    WHERE survived IS NOT NULL AND ('0x' || md5('42:' || passenger_id)[:8])::bigint >= 0.7 * 2 ** 32
    """
    assert_rows(
        result_df.select("passenger_id", "survived"), select(holdout_sql, folder)
    )
    rows = result_df.collect()
    [(current_auc, candidate_auc, promoted)] = {row[4:] for row in rows}
    assert current_auc == pytest.approx(
        compute_auc_from_pairs((r.current_probability, r.survived) for r in rows)
    )
    assert candidate_auc == pytest.approx(
        compute_auc_from_pairs((r.candidate_probability, r.survived) for r in rows)
    )
    assert promoted == (candidate_auc > current_auc)


def test_feature_importances(spark, sample):
    rows = models.feature_importances(spark, sample).orderBy("slot").collect()
    names = "sex embarked title mother family pclass age sibsp parch fare family_size".split()
    assert [(row.slot, row.feature_name) for row in rows] == list(enumerate(names))
    assert sum(row.importance for row in rows) == pytest.approx(1)
    ranking = sorted(rows, key=lambda row: -row.importance)
    assert [row.importance_rank for row in ranking] == list(range(1, 12))
    assert ranking[0].feature_name in ("sex", "title")


def test_stream_scoring_uses_latest_message_per_passenger(spark, sample):
    scored_df = streams.stream_score_passengers(spark, sample)
    latest_messages_sql = (
        f"SELECT passenger_id, message_id FROM ({streams.STREAM_UPSERT_PASSENGERS_SQL})"
    )
    expected = select(f"{latest_messages_sql} WHERE message_id IS NOT NULL", sample)
    assert_rows(scored_df.select("passenger_id", "message_id"), expected)
    predictions = dict(collect_sorted_rows(scored_df.select("message_id", "survived")))
    assert_predictions_match_group_majority(
        sample, "boarding_feed", "message_id", predictions
    )


def test_retraining_on_new_rows_and_late_labels(spark, sample):
    rows = maintenance.retrain_and_upsert_predictions(spark, sample).collect()
    labelled_count_sql = f"""
    SELECT count(*) FROM ({maintenance.MERGE_LATER_DELIVERY_SQL}) WHERE survived IS NOT NULL
        OR passenger_id IN (SELECT passenger_id FROM outcome_reports WHERE survived IS NOT NULL)
    """
    assert {(row.training_rows,) for row in rows} == set(
        select(labelled_count_sql, sample)
    )
    assert all(row.changed == (row.first_prediction != row.survived) for row in rows)
    predictions = {row.passenger_id: row.survived for row in rows}
    [(passenger_count,)] = select("SELECT count(*) FROM passengers_test", sample)
    assert len(predictions) == len(rows) == passenger_count
    assert_predictions_match_group_majority(
        sample, "passengers_test", "passenger_id", predictions
    )
