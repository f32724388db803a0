"""Select columns by data type and validate that DataFrames have the expected columns."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)


def get_numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the integer, floating-point and decimal columns, which support mean imputation."""
    return _get_columns_by_type(df, NumericType, exclude)


def get_discrete_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string and boolean columns, which support mode imputation."""
    return _get_columns_by_type(df, StringType | BooleanType, exclude)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"the table lacks the columns {missing}")


def require_same_columns(**dfs: DataFrame) -> None:
    """Raise ``ValueError`` unless the DataFrames have the same column names, ignoring order."""
    common_columns = set.intersection(*(set(df.columns) for df in dfs.values()))
    differences = [
        f"only {df_name} has {extra_columns}"
        for df_name, df in dfs.items()
        if (
            extra_columns := [name for name in df.columns if name not in common_columns]
        )
    ]
    if differences:
        raise ValueError("the columns differ: " + "; ".join(differences))


def infer_column_role(
    field: StructField, label_col: str, exclude: Collection[str] = ()
) -> str:
    """Infer a column's role in a model from the schema, without inspecting its values."""
    if field.name == label_col:
        return "label"
    if field.name in exclude:
        return "excluded"
    if isinstance(field.dataType, StringType):
        return "categorical"
    if isinstance(field.dataType, NumericType | BooleanType):
        return "numeric"
    return "unsupported"


@dataclass(frozen=True)
class ColumnRoles:
    """A model's label column and its categorical and numeric features, each in schema order."""

    label: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, label_col: str, exclude: Collection[str] = ()
    ) -> "ColumnRoles":
        """Treat all non-label columns not in ``exclude`` as features; reject unsupported types."""
        return cls.of_schema(df.schema, label_col, exclude)

    @classmethod
    def of_schema(
        cls, schema: StructType, label_col: str, exclude: Collection[str] = ()
    ) -> "ColumnRoles":
        """Like :meth:`of`, but takes a schema instead of a DataFrame."""
        if label_col not in schema.names:
            raise ValueError(f"the table lacks the columns {[label_col]}")

        def get_columns_by_role(role: str) -> tuple[str, ...]:
            return tuple(
                f.name
                for f in schema
                if infer_column_role(f, label_col, exclude) == role
            )

        if unsupported := get_columns_by_role("unsupported"):
            raise ValueError(
                f"convert or exclude the columns of unsupported type {unsupported}"
            )
        return cls(
            label_col,
            get_columns_by_role("categorical"),
            get_columns_by_role("numeric"),
        )

    @property
    def features(self) -> tuple[str, ...]:
        """Feature names in vector order: categorical first, then numeric."""
        return self.categorical + self.numeric


def _get_columns_by_type(
    df: DataFrame, data_type, exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]
