"""Tests for top-k inner product search against a brute-force reference."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tabfit.llm import search
from tabfit.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from tabfit.llm.search import quantise, find_top_k
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import assert_matches_sql, assert_rows, data_dir, get_physical_plan

SCHEMA = "vec_id bigint, embedding array<bigint>"
INT64_MAX = 2**63 - 1


def brute_force_top_k(queries, candidates, k):
    for query_id in dict(queries):
        query_vectors = [query for vec_id, query in queries if vec_id == query_id]
        scores = [
            (
                max(
                    -INT64_MAX,
                    min(INT64_MAX, sum(a * b for a, b in zip(query, vector))),
                ),
                candidate_id,
            )
            for query in query_vectors
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        yield from (
            (query_id, rank, candidate_id, score)
            for rank, (score, candidate_id) in enumerate(top_k, 1)
        )


def test_matches_brute_force_with_many_tiles_deep_merge_tree_and_ties(
    table, monkeypatch
):
    monkeypatch.setattr(search, "MERGE_FAN_IN", 3)
    rng = random.Random(5)
    rows = [
        (i, [rng.randint(-3, 3) if i % 3 else 2 for _ in range(4)])
        for i in range(-50, 550)
    ]
    result_df = find_top_k(
        table(SCHEMA, rows[::5]), table(SCHEMA, rows), 7, tile_bytes=1500
    )
    assert_rows(result_df, brute_force_top_k(rows[::5], rows, 7))
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


@pytest.mark.parametrize("size", [2**20, 2**30, 2**62])
def test_large_components_are_multiplied_exactly(table, size):
    rows = [(i, [size - i, (-1) ** i * size + 1, i]) for i in range(12)]
    assert_rows(
        find_top_k(table(SCHEMA, rows), table(SCHEMA, rows), 20),
        brute_force_top_k(rows, rows, 20),
    )


def test_handles_edge_case_rows(table):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [-1, -1, 5]),
        (5, [1] * 5000),
        (1, [9, 9]),
    ]
    rows = [*valid_rows, valid_rows[0], (None, [7, 7]), (6, None), (7, [1, None])]
    vectors = table(SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
    assert_rows(
        find_top_k(vectors, vectors, 10), brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_scores_every_distinct_vector_per_id(table):
    queries = table(SCHEMA, [(0, [1, 0]), (0, [0, 1])])
    candidates = table(SCHEMA, [(1, [1, 0]), (1, [9, 0]), (1, [9, 0]), (2, [5, 7])])
    expected = [(0, 1, 1, 9), (0, 2, 2, 7), (0, 3, 2, 5), (0, 4, 1, 1)]
    assert_rows(find_top_k(queries, candidates, 4), expected)


def test_handles_empty_inputs_and_self_matches(table):
    single_df = table(SCHEMA, [(1, [2])])
    empty_df = table(SCHEMA, [])
    for queries, candidates in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert not find_top_k(queries, candidates, 3).collect()
    assert_rows(find_top_k(single_df, single_df, 3, skip_own=False), [(1, 1, 1, 4)])


def test_quantises_floats_and_rejects_unquantised_vectors(table):
    vectors = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    float_df = table("vec_id int, embedding array<float>", list(enumerate(vectors)))
    result_df = float_df.select("vec_id", quantise(F.col("embedding"), 1024))
    assert_rows(result_df, enumerate([[512, -1], [], *[None] * 5]))
    with pytest.raises(TypeError, match="quantise"):
        find_top_k(float_df, float_df, 1)


def test_nearest_vectors_query_matches_sql(spark):
    input_dir = data_dir("sf0.1")
    assert_matches_sql(
        nearest_vectors(spark, input_dir), NEAREST_VECTORS_SQL, input_dir
    )
