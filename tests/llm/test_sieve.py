"""Tests for splitting rows by key membership, using a Python set as the reference."""

import pytest
from pyspark.sql import functions as F

from tabfit.llm.sieve import MAX_BLOCKS, split_by_membership
from tests.support import assert_rows


def count_shuffled_rows(df):
    """Execute ``df`` and return the total shuffle records written by its final physical plan."""
    df.collect()
    records_written = 0
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        stack += (children.apply(i) for i in range(children.size()))
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else []
    return records_written


# Cover a large enough filter, one with many false positives, and no filter.
@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 3, 1])
def test_split_is_exact_regardless_of_filter_size(table, as_if_large, max_blocks):
    rows = [(key, key % 7, "mine", "mine") for key in range(-1000, 1000)]
    rows += [
        rows[0],
        rows[1],
        (None, 1, None, None),
        (None, 2, None, None),
        (1, None, "", ""),
    ]
    keys = {row[:2] for row in rows[:2000:6]} | {(None, 1), (10**12, 0)}
    unmatched_df, matched_df = split_by_membership(
        table("a bigint, b bigint, _hash string, _listed string", rows),
        F.struct("a", "b"),
        table("a bigint, b bigint", list(keys)).select(F.struct("a", "b")),
        max_blocks,
    )
    assert_rows(unmatched_df, [row for row in rows if row[:2] not in keys])
    assert_rows(matched_df, [row for row in rows if row[:2] in keys])


def test_shuffles_few_unmatched_rows(spark, as_if_large):
    unmatched_df, _ = split_by_membership(
        spark.range(20_000), F.col("id"), spark.range(0, 20_000, 20)
    )
    # Each side of the join contains the 1,000 matching keys.
    assert 2000 <= count_shuffled_rows(unmatched_df) < 2100
