"""Distributed running sums over groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.core.settings import get_shuffle_partitions
from tabfit.core.workspace import materialize
from tabfit.functions.columns import column


def with_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each expression in ``sums``.

    A plain window would sort each group in a single task. Instead, the data is range-partitioned,
    summed within each partition, and offset by the group's total from preceding partitions.
    ``order_by`` must have no ties within a group, and the summed values must not be null.
    """
    group_cols = [column(name) for name in by]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = df.repartitionByRange(num_partitions, *group_cols, *order_by)
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    # A struct join key makes the join null-safe on the group columns.
    join_key = F.struct(*group_cols, "_range")

    # This window processes one row per group and range partition, regardless of group size.
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            join_key.alias("_piece"),
            F.struct(
                *(F.sum(name).over(offset_window).alias(name) for name in sums)
            ).alias("_carried"),
            F.count("*").over(offset_window).alias("_earlier_ranges"),
        )
        .filter(F.col("_earlier_ranges") > 0)
    )

    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = [
        (
            F.sum(value).over(running_window) + F.zeroifnull(F.col("_carried")[name])
        ).alias(name)
        for name, value in sums.items()
    ]
    keyed_df = partitioned_df.repartitionById(num_partitions, "_range").withColumn(
        "_piece", join_key
    )
    # Safe to broadcast: at most one row per partition, as only its first group can have an offset.
    return keyed_df.join(F.broadcast(offsets_df), "_piece", "left").select(
        *map(column, df.columns), *running_sums
    )
