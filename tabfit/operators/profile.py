"""Column profiling. Each profile takes a single pass, regardless of the number of columns."""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tabfit.core.literals import create_literal_df
from tabfit.functions.columns import explode_records, column, nan_to_null
from tabfit.operators.frequencies import category_counts
from tabfit.operators.schema import infer_column_role


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[StructField], dict[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the aggregates from ``build_aggs``, returning one row per column and ``by`` group.

    All columns are aggregated together, and only the aggregated result is exploded into rows.
    """
    records = [
        {"column_name": F.lit(name), **build_aggs(df.schema[name])} for name in columns
    ]
    return df.groupBy(*map(column, by)).agg(explode_records(records))


def profile_nulls(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``null_fraction`` per column.

    NaN is not counted as null. Supports streaming DataFrames, where the counts are running totals.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in by]
    counts_df = aggregate_columns(df, columns, _build_null_aggregates, by)
    return counts_df.withColumn(
        "null_fraction", F.try_divide("null_count", "row_count")
    )


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, adding ``null_columns`` and ``null_count``."""
    null_names = [F.when(column(name).isNull(), name) for name in columns]
    null_count = sum(column(name).isNull().cast("int") for name in columns)
    new_cols = {"null_columns": F.concat_ws(",", *null_names), "null_count": null_count}
    return df.filter(
        reduce(or_, (column(name).isNull() for name in columns))
    ).withColumns(new_cols)


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``value_count`` and ``mean`` per column, ignoring nulls and NaNs."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        value = numeric_or_null(field)
        return {"value_count": F.count(value), "mean": F.avg(value)}

    return aggregate_columns(df, columns, build_aggs)


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null counts per column, plus ``mean``, ``min_value`` and ``max_value`` if numeric."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        value = numeric_or_null(field)
        stats = {
            "mean": F.avg(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }
        return _build_null_aggregates(field) | stats

    return aggregate_columns(df, columns, build_aggs)


def describe_roles(
    df: DataFrame, label: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Report each column's position and role, plus the cardinality of categorical columns."""
    roles = [
        (field.name, position, infer_column_role(field, label, exclude))
        for position, field in enumerate(df.schema)
    ]
    categorical_cols = [name for name, _, role in roles if role == "categorical"]
    cardinality_df = (
        category_counts(df, categorical_cols).groupBy("column_name").count()
    )
    roles_df = create_literal_df(
        df.sparkSession,
        roles,
        "column_name string, column_position int, column_role string",
    )
    cardinality = F.when(F.col("column_role") == "categorical", F.zeroifnull("count"))
    return roles_df.join(cardinality_df, "column_name", "left").select(
        *roles_df.columns, cardinality.alias("category_count")
    )


def numeric_or_null(field: StructField) -> Column:
    """Cast a numeric field to double, returning null for NaN and for non-numeric fields."""
    value = (
        nan_to_null(field) if isinstance(field.dataType, NumericType) else F.lit(None)
    )
    return value.cast("double")


def _build_null_aggregates(field: StructField) -> dict[str, Column]:
    row_count = F.count("*")
    return {
        "row_count": row_count,
        "null_count": row_count - F.count(column(field.name)),
    }
