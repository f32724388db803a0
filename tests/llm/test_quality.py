"""Tests for the quality filter on held-out labels. Low-quality texts are deliberately corrupted."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.llm.quality import (
    QualityFilter,
    Ranker,
    build_preference_pairs,
    extract_text_features,
)
from tabfit.llm.queries import quality_scores
from tabfit.sources.tables import read_table
from tests.llm.corpus import prose
from tests.support import (
    data_dir,
    compute_pairwise_auc,
    get_physical_plan,
    collect_sorted_rows,
)

LABEL_SCHEMA = "doc_id bigint, label int"


@pytest.fixture(scope="module")
def docs(table):
    """Return synthetic documents in which every fourth text is corrupted."""
    corruptions = (
        lambda t: t.upper().replace(" ", "!! "),
        lambda t: t[:9] * 90,
        " ### ".join,
    )
    texts = [prose(i, 40 + i) for i in range(240)]
    rows = [
        (i, text if i % 4 else corruptions[i % 3](text)) for i, text in enumerate(texts)
    ]
    return table("doc_id bigint, text string", rows)


@pytest.fixture(scope="module")
def labels(table):
    valid_rows = [(i, int(i % 4 > 0)) for i in range(240) if i % 5 < 3]
    return table(
        LABEL_SCHEMA,
        [*valid_rows, valid_rows[0], (None, 1), (3, None), (4, 7), (10**9, 0)],
    )


@pytest.fixture(scope="module")
def fitted(docs, labels):
    return QualityFilter.fit(extract_text_features(docs), labels)


def test_ranker_recovers_weights_from_noisy_preferences(table):
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    values = rng.normal(size=(300, 3))
    pairs = rng.integers(300, size=(12_000, 2))
    first_wins = (
        rng.logistic(size=len(pairs))
        < (values[pairs[:, 0]] - values[pairs[:, 1]]) @ weights
    )
    preferences = np.where(first_wins[:, None], pairs, pairs[:, ::-1]).tolist()
    features = table(
        "doc_id bigint, features array<double>", list(enumerate(values.tolist()))
    )
    ranker = Ranker.fit(features, table("winner bigint, loser bigint", preferences))
    assert ranker.weights == pytest.approx(weights, abs=0.1)


def test_preference_pairs_scale_linearly_and_cover_all_labelled_rows(spark):
    labels = spark.range(900).selectExpr("id AS doc_id", "int(id % 9 > 0) AS label")
    pairs = collect_sorted_rows(build_preference_pairs(labels, opponents=3))
    assert len(set(pairs)) == len(pairs) == 3 * 800
    assert {winner for winner, _ in pairs} == {i for i in range(900) if i % 9}
    assert {loser for _, loser in pairs} == set(range(0, 900, 9))
    assert build_preference_pairs(labels, max_labelled=10, opponents=3).count() == 30


def test_drops_unlabelled_corrupted_text_and_keeps_clean_text(docs, fitted):
    filtered_df = fitted.keep(docs)
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [
        i for i in range(240) if i % 4
    ]
    assert fitted.reject_share == 0.25 and "Exchange" not in get_physical_plan(
        filtered_df
    )


def test_rejects_configured_fraction_of_corpus(docs, labels):
    strict_filter = QualityFilter.fit(
        extract_text_features(docs), labels, reject_share=0.6
    )
    assert strict_filter.reject_share == pytest.approx(0.6, abs=0.03)
    assert strict_filter.keep(docs).count() == round(
        240 * (1 - strict_filter.reject_share)
    )


def test_scores_and_filters_edge_case_rows_consistently(fitted, odd_docs, odd_rows):
    scores = collect_sorted_rows(
        fitted.score(extract_text_features(odd_docs)).select("doc_id", "score")
    )
    assert len(scores) == len(odd_rows) and all(0 <= score <= 1 for _, score in scores)
    filtered_df = fitted.keep(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id, score in scores if score >= 0.3
    ]


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)]])
def test_keeps_all_rows_when_a_label_class_is_missing(table, docs, known):
    assert (
        QualityFilter.fit(extract_text_features(docs), table(LABEL_SCHEMA, known))
        .keep(docs)
        .count()
        == 240
    )


def test_handles_empty_table(no_docs, labels):
    features = extract_text_features(no_docs)
    assert not QualityFilter.fit(features, labels).score(features).collect()


def test_quality_scores_query_is_accurate_without_label_leakage(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    scored_df = quality_scores(spark, input_dir)
    labels = read_table(spark, input_dir, "labels")
    held_out = scored_df.join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.97
    assert (
        compute_pairwise_auc(
            [row.score for row in held_out], [row.quality for row in held_out]
        )
        >= 0.99
    )

    flipped_label = F.when(F.col("held_out"), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_df = scored_df.join(labels, "doc_id").select(
        "doc_id", flipped_label.alias("quality")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")
    rescored_df = quality_scores(spark, str(tmp_path))
    before, after = (
        dict(collect_sorted_rows(df.select("doc_id", "score")))
        for df in (scored_df, rescored_df)
    )
    assert after == pytest.approx(before, abs=1e-3)
