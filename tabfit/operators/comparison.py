"""Distribution comparisons: train versus test, and positive rates by feature value."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.columns import column
from tabfit.operators.frequencies import unpivot_columns
from tabfit.operators.profile import describe_columns
from tabfit.operators.splits import MARKER_COLUMN, TEST, TRAIN, union_with_marker


def compare_profiles(
    train: DataFrame, test: DataFrame, exclude: Collection[str] = ()
) -> DataFrame:
    """Profile the columns common to ``train`` and ``test``, with one row per column and split."""
    shared = [
        name for name in train.columns if name in test.columns and name not in exclude
    ]
    profiles_df = union_with_marker(
        describe_columns(train, shared), describe_columns(test, shared)
    )
    return profiles_df.select(MARKER_COLUMN, *profiles_df.drop(MARKER_COLUMN).columns)


def count_by_split(combined_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``train_count`` and ``test_count`` per group using the split marker column."""
    # Avoid count_if: it prevents Spark from reusing the shuffle when the result is read twice.
    count_exprs = [
        F.count(F.when(F.col(MARKER_COLUMN) == split, 1)).alias(f"{split}_count")
        for split in (TRAIN, TEST)
    ]
    return combined_df.groupBy(*map(column, by)).agg(*count_exprs)


def compute_category_shift(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute category counts and shares per split, flagging categories unseen in training."""
    combined_df = union_with_marker(
        train.select(*map(column, columns)), test.select(*map(column, columns))
    )
    long_df = unpivot_columns(
        combined_df, columns, keep=[MARKER_COLUMN]
    ).withColumnRenamed("column_value", "category")
    counts_df = count_by_split(
        long_df.filter(F.col("category").isNotNull()), ["column_name", "category"]
    )
    totals_df = counts_df.groupBy("column_name").agg(
        F.sum("train_count").alias("train_total"),
        F.sum("test_count").alias("test_total"),
    )
    # Safe to broadcast: one row per column.
    return counts_df.join(F.broadcast(totals_df), "column_name").select(
        *counts_df.columns,
        F.try_divide("train_count", "train_total").alias("train_share"),
        F.try_divide("test_count", "test_total").alias("test_share"),
        (F.col("train_count") == 0).alias("unseen"),
    )


def compute_positive_rates(
    df: DataFrame, columns: Sequence[str], is_positive: Column
) -> DataFrame:
    """Compute ``row_count``, ``positives`` and ``positive_rate`` per column and value.

    Nulls form their own group.
    """
    long_df = unpivot_columns(
        df.withColumn("_positive", is_positive), columns, keep=["_positive"]
    )
    counts_df = long_df.groupBy("column_name", "column_value").agg(
        F.count("*").alias("row_count"), F.count_if("_positive").alias("positives")
    )
    return counts_df.withColumn(
        "positive_rate", F.col("positives") / F.col("row_count")
    )
