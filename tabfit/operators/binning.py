"""Quantile binning for numeric columns."""

import math
import sys
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame


def compute_bin_edges(quantiles: Iterable[float]) -> list[float]:
    """Compute edges with one bin per quantile value and one per interval between quantiles."""
    edges = {
        edge for value in quantiles for edge in (value, math.nextafter(value, math.inf))
    }
    return sorted({min(edge, sys.float_info.max) for edge in edges if edge > -math.inf})


def with_bin(
    df: DataFrame, value: Column, edges: Sequence[float], output_column: str
) -> DataFrame:
    """Add the bin index: the number of ``edges`` at or below ``value``. Nulls are preserved."""
    # Adding zero normalizes -0.0 to 0.0, which the JVM's binary search treats as distinct values.
    splits = [-math.inf, *(edge + 0.0 for edge in edges or [0.0]), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_number", outputCol=output_column)
    input_df = df.withColumn("_number", value + 0.0).drop(output_column)
    return bucketizer.transform(input_df).drop("_number")
