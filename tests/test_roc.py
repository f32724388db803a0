"""Tests for ROC curves and AUC against their mathematical definitions."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tabfit.operators import roc
from tabfit.queries.roc import ROC_AUC_SQL, roc_auc_binned
from tests.support import (
    assert_rows,
    data_dir,
    compute_pairwise_auc,
    collect_sorted_rows,
    run_sql,
)


def is_positive():
    return roc.binarize_label(F.col("label"))


def test_auc_equals_fraction_of_correctly_ranked_pairs(table, as_if_large):
    rng = random.Random(5)
    scores = [-math.inf, -0.0, 0.0, math.inf, *(rng.random() for _ in range(40))]
    valid_rows = [
        (rng.choice(["hot", "hot", None]), rng.choice(scores), int(rng.random() < 0.8))
        for _ in range(900)
    ]
    invalid_rows = [
        ("hot", None, 1),
        ("hot", math.nan, 0),
        ("hot", 1.0, None),
        ("other", 1.0, 2),
    ]
    df = table(
        "segment string, score double, label int",
        [*valid_rows, *invalid_rows, ("pure", 1.0, 1)],
    )

    expected = [("pure", 1, 0, None)]
    for segment in ("hot", None):
        _, segment_scores, labels = zip(
            *(row for row in valid_rows if row[0] == segment), strict=True
        )
        expected.append(
            (
                segment,
                sum(labels),
                labels.count(0),
                compute_pairwise_auc(segment_scores, labels),
            )
        )
    assert_rows(roc.roc_auc(df, "score", is_positive(), ["segment"]), expected)


def test_false_positive_rate_is_null_without_negatives(table):
    df = table("score int, label int", [(1, 1), (2, 1), (2, 1), (3, None)])
    expected = [(1.0, 3, 0, 1.0, None), (2.0, 2, 0, 2 / 3, None)]
    assert_rows(roc.roc_curve(df, "score", is_positive()), expected)


def test_find_best_f1_breaks_ties_by_highest_threshold(table):
    df = table(
        "score int, label int", [(9, 1), (8, 0), (7, 0), (6, 1), (5, 0), (None, 1)]
    )
    assert roc.find_best_f1(df, "score", is_positive()) == (2 / 3, 9.0)
    with pytest.raises(ValueError, match="no row"):
        roc.find_best_f1(df.limit(0), "score", is_positive())


def test_binned_auc_handles_ties_heavy_tails_and_class_imbalance(table):
    rng = random.Random(6)
    labels = [int(rng.random() < 0.02) for _ in range(30_000)]
    scores = {
        "tied": [rng.choice([1.0, 1.0, 1 + rng.gauss(y, 1) / 1000]) for y in labels],
        "tail": [math.exp(40 * rng.gauss(y, 1)) for y in labels],
        "infinite": [
            rng.choice([-math.inf, math.inf, rng.gauss(y, 1)]) for y in labels
        ],
        "narrow": [0.7 + rng.random() / 10**6 if y else rng.random() for y in labels],
        "constant": [5.0] * len(labels),
    }
    schema = ", ".join(["label int", *(f"{name} double" for name in scores)])
    df = table(schema, zip(labels, *scores.values(), strict=True))

    actual = collect_sorted_rows(
        roc.binned_auc_by_column(df, list(scores), is_positive())
    )
    assert actual == [
        (
            name,
            sum(labels),
            labels.count(0),
            pytest.approx(compute_pairwise_auc(column_scores, labels), abs=0.0011),
        )
        for name, column_scores in sorted(scores.items())
    ]


def test_binned_auc_approximates_exact_auc_on_training_table(
    spark, odd_tables, empty_tables
):
    for input_dir in (data_dir("sf0.01"), odd_tables, empty_tables):
        exact = [
            row
            for row in collect_sorted_rows(run_sql(ROC_AUC_SQL, input_dir))
            if row[0] in ("age", "fare")
        ]
        expected = [(*counts, pytest.approx(auc, abs=0.0011)) for *counts, auc in exact]
        assert collect_sorted_rows(roc_auc_binned(spark, input_dir)) == expected
