"""Value frequencies: exact counts and modes, plus sketches for high-cardinality columns.

Values are compared exactly, as strings. All columns share one scan and one shuffle. Map-side
partial aggregation means that even a heavily skewed value shuffles only one row per task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.core.literals import create_literal_df
from tabfit.functions.columns import explode_records, column

# Sketches are pre-merged in this many groups so no single task merges one per input partition.
SKETCH_MERGE_GROUPS = 256

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``column_value``, retaining ``keep`` columns."""
    id_cols = [column(name) for name in keep]
    if not columns:
        null_str = F.lit(None).cast("string")
        long_df = df.select(
            *id_cols, null_str.alias("column_name"), null_str.alias("column_value")
        )
        return long_df.filter(F.lit(False))
    value_cols = [column(name).cast("string").alias(name) for name in columns]
    return df.unpivot(id_cols, value_cols, "column_name", "column_value")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and ``column_value``, including nulls."""
    long_df = unpivot_columns(df, columns)
    return long_df.groupBy("column_name", "column_value").agg(
        F.count("*").alias("row_count")
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and ``category``, excluding nulls."""
    return to_category_counts(value_counts(df, columns))


def to_category_counts(counts_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`value_counts` to the :func:`category_counts` format."""
    return counts_df.withColumnRenamed("column_value", "category").filter(
        F.col("category").isNotNull()
    )


def most_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most frequent values of each column, including ties and nulls."""
    counts_df = value_counts(df, columns)
    max_counts_df = counts_df.groupBy("column_name").agg(
        F.max("row_count").alias("row_count")
    )
    # Safe to broadcast: one row per column.
    modes_df = counts_df.join(F.broadcast(max_counts_df), ["column_name", "row_count"])
    return modes_df.select(*counts_df.columns)


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Build an aggregate for the most frequent non-null value, choosing the smallest on a tie."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``mode_value`` and ``mode_count`` per column (null and 0 if it has no values)."""
    defaults_df = column_names(df.sparkSession, columns).withColumn(
        "row_count", F.lit(0)
    )
    counts_df = category_counts(df, columns).unionByName(
        defaults_df, allowMissingColumns=True
    )
    return counts_df.groupBy("column_name").agg(
        mode_from_counts("category", "row_count").alias("mode_value"),
        F.max("row_count").alias("mode_count"),
    )


def column_names(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Create one ``column_name`` row per column, so reports can include columns with no values."""
    return create_literal_df(spark, [(name,) for name in columns], "column_name string")


def approx_category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact ``value_count`` and estimated cardinality, ``approx_categories``.

    Only fixed-size sketches are shuffled, never the raw values.
    """
    partial_aggs, final_aggs = [], []
    for i, name in enumerate(columns):
        # Hash the values first, because the sketch ignores empty strings.
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        partial_aggs += [
            F.count(column(name)).alias(f"count_{i}"),
            F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS).alias(f"sketch_{i}"),
        ]
        final_aggs.append(
            {
                "column_name": F.lit(name),
                "value_count": F.zeroifnull(F.sum(f"count_{i}")),
                "approx_categories": F.hll_sketch_estimate(
                    F.hll_union_agg(f"sketch_{i}")
                ),
            }
        )
    sketches_df = (
        _with_merge_group(df, columns).groupBy("_merge_group").agg(*partial_aggs)
    )
    return sketches_df.agg(explode_records(final_aggs))


def approx_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.004,
    max_error: float = 0.001,
) -> DataFrame:
    """Find values that account for at least ``min_share`` of their column's non-null count.

    The error in ``approx_count`` is at most ``max_error`` times that count. There are no false
    negatives, and every reported value has a share of at least ``min_share - 2 * max_error``.
    Only fixed-size sketches are shuffled, never the raw values.
    """
    if not 0 < 2 * max_error < min_share <= 1:
        raise ValueError("max_error must be positive and below half of min_share")
    # The sketch's error is at most 3.5 / max_tracked times its input count.
    max_tracked = math.ceil(4 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))

    long_df = unpivot_columns(
        _with_merge_group(df, columns), columns, keep=["_merge_group"]
    )
    sketches_df = (
        long_df.filter(F.col("column_value").isNotNull())
        .groupBy("column_name", "_merge_group")
        .agg(
            F.count("*").alias("cells"),
            F.expr(f"approx_top_k_accumulate(column_value, {max_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("cells").alias("cells"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        sketches_df.select(
            "column_name", "cells", estimates.alias("column_value", "approx_count")
        )
        .filter(F.col("approx_count") >= (min_share - max_error) * F.col("cells"))
        .drop("cells")
    )


def _with_merge_group(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    group_id = F.spark_partition_id() % SKETCH_MERGE_GROUPS
    return df.select(*map(column, columns), group_id.alias("_merge_group"))
