"""Tests that forest training fits in executor memory and matches unconstrained training."""

import threading
import time

import pytest

from tabfit.core.settings import storage_memory
from tabfit.core.workspace import materialize
from tabfit.ml import forest
from tabfit.ml.forest import (
    DEFAULT_SETTINGS,
    Classifier,
    MemoryPlan,
    TrainingSet,
    build_settings_grid,
)
from tabfit.operators.schema import ColumnRoles
from tests.made_up import make_classification_df
from tests.support import assert_rows, collect_sorted_rows

PARAM_GRID = build_settings_grid(bins=[16], depths=[2, 4], num_trees=6)


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(make_classification_df(spark, 600))


@pytest.fixture(scope="module")
def roles(rows):
    return ColumnRoles.of(rows, "answer", exclude=["id"])


@pytest.fixture
def set_memory(monkeypatch):
    """Return a function that mocks the executors' storage memory, in bytes."""
    return lambda num_bytes: monkeypatch.setattr(
        forest, "storage_memory", lambda spark: num_bytes
    )


@pytest.fixture
def crowds(monkeypatch) -> list[int]:
    """Record the number of concurrent forest fits shortly after each fit starts."""
    concurrent_counts = []
    active_threads = set()
    original_fit = TrainingSet.fit

    def tracked_fit(*args):
        active_threads.add(threading.get_ident())
        time.sleep(0.5)
        concurrent_counts.append(len(active_threads))
        try:
            return original_fit(*args)
        finally:
            active_threads.remove(threading.get_ident())

    monkeypatch.setattr(TrainingSet, "fit", tracked_fit)
    return concurrent_counts


def test_memory_plan_reduces_parallelism_as_row_count_grows(spark, roles, set_memory):
    assert (
        0
        < storage_memory(spark)
        < spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    )
    set_memory(10**10)
    plans = [
        MemoryPlan.of(spark, n * 10**5, roles, DEFAULT_SETTINGS)
        for n in (1, 10, 50, 500)
    ]
    assert plans == [
        MemoryPlan(*plan) for plan in [(True, 34), (True, 3), (False, 2), (False, 1)]
    ]


def test_low_memory_disables_node_id_cache_without_changing_scores(
    rows, roles, set_memory
):
    default_model = Classifier.fit(rows, roles, PARAM_GRID[1])
    set_memory(50_000)
    low_memory_model = Classifier.fit(rows, roles, PARAM_GRID[1])
    assert (
        default_model.forest.getCacheNodeIds()
        and not low_memory_model.forest.getCacheNodeIds()
    )
    assert_rows(
        low_memory_model.score(rows), collect_sorted_rows(default_model.score(rows))
    )
