"""Missing value imputation: mean for numeric columns, mode for string and boolean columns."""

import math
from collections.abc import Collection
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
)

from tabfit.functions.columns import column, nan_to_null
from tabfit.operators.frequencies import column_modes
from tabfit.operators.schema import (
    get_discrete_columns,
    get_numeric_columns,
    require_columns,
)

FillValue = int | float | str


@dataclass(frozen=True)
class FillValues:
    """Per-column fill values, fitted once and applied to any batch or streaming DataFrame.

    Decimals and booleans are stored as strings so that ``by_column`` serializes to plain JSON.
    """

    by_column: dict[str, FillValue]

    @classmethod
    def fit(cls, df: DataFrame, exclude: Collection[str] = ()) -> "FillValues":
        """Compute all means in one job and all modes in another.

        Columns with an unsupported type or only missing values get no fill value.
        """
        means = _compute_means(df, get_numeric_columns(df, exclude))
        modes = _compute_modes(df, get_discrete_columns(df, exclude))
        return cls(means | modes)

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute nulls and NaNs, preserving column types and non-missing values."""
        require_columns(df, self.by_column)
        imputed_cols = {}
        for name, value in self.by_column.items():
            field = df.schema[name]
            imputed_cols[name] = F.coalesce(
                nan_to_null(field), F.lit(value).cast(field.dataType)
            )
        return df.withColumns(imputed_cols)


def impute_missing(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Impute missing values in ``df`` using its own column means and modes."""
    return FillValues.fit(df, exclude).apply(df)


def replace_inf_with_nan(df: DataFrame) -> DataFrame:
    """Replace infinite values with NaN so they do not distort a column's mean and range."""
    replacements = {}
    for field in df.schema:
        if isinstance(field.dataType, FloatType | DoubleType):
            value = column(field.name)
            nan = F.lit(math.nan).cast(field.dataType)
            replacements[field.name] = F.when(F.abs(value) == math.inf, nan).otherwise(
                value
            )
    return df.withColumns(replacements)


def _compute_means(df: DataFrame, columns: list[str]) -> dict[str, FillValue]:
    if not columns:
        return {}
    fields = [df.schema[name] for name in columns]
    stats = df.agg(*(_sum_and_count(field) for field in fields)).first()
    return {
        field.name: _compute_typed_mean(field.dataType, total, count)
        for field, (total, count) in zip(fields, stats, strict=True)
        if count
    }


def _sum_and_count(field: StructField) -> Column:
    value = nan_to_null(field)
    # Sum integers as decimals: a bigint sum can overflow, and a double sum loses precision.
    summand = (
        value.cast("decimal(28,0)")
        if isinstance(field.dataType, IntegralType)
        else value
    )
    return F.struct(F.sum(summand), F.count(value))


def _compute_typed_mean(
    data_type: DataType, total: Decimal | float, count: int
) -> FillValue:
    """Compute the mean in ``data_type``: integers truncate, decimals round half away from zero."""
    if isinstance(data_type, IntegralType):
        return math.trunc(Fraction(total) / count)
    if isinstance(data_type, DecimalType):
        unscaled = math.floor(
            abs(Fraction(total)) / count * 10**data_type.scale + Fraction(1, 2)
        )
        return format(Decimal(f"{unscaled}e-{data_type.scale}").copy_sign(total), "f")
    return total / count


def _compute_modes(df: DataFrame, columns: list[str]) -> dict[str, FillValue]:
    if not columns:
        return {}
    modes = column_modes(df, columns).collect()
    return {row.column_name: row.mode_value for row in modes if row.mode_count}
