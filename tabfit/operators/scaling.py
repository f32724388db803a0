"""Min-max scaling using ranges fitted on the training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.columns import to_double

# Scaled value used for constant columns.
MIDPOINT = 0.5


@dataclass(frozen=True)
class Ranges:
    """The minimum and maximum of each column with at least one non-null, non-NaN value."""

    by_column: dict[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Ranges":
        """Compute the minimum and maximum of all ``columns`` in a single pass."""
        if not columns:
            return cls({})
        numeric_cols = [to_double(name) for name in columns]
        bounds = df.agg(
            *(F.array(F.min(value), F.max(value)) for value in numeric_cols)
        ).first()
        column_bounds = zip(columns, bounds, strict=True)
        return cls(
            {name: min_max for name, min_max in column_bounds if None not in min_max}
        )

    def scaled(self, name: str) -> Column:
        """Scale the column so its fitted range maps to [0, 1]. Out-of-range values are not clipped.

        Returns null for null and NaN inputs, and for all rows if the column has no fitted range.
        """
        if name not in self.by_column:
            return F.lit(None).cast("double")
        low, high = self.by_column[name]
        value = to_double(name)
        return (
            F.when(value.isNotNull(), MIDPOINT)
            if low == high
            else (value - low) / (high - low)
        )
