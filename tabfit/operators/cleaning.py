"""Dropping sparse columns, and the whole cleaning sequence: count nulls, drop, fill."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.columns import column
from tabfit.operators.imputation import FillValues
from tabfit.operators.schema import get_discrete_columns
from tabfit.operators.splits import require_fraction

log = logging.getLogger(__name__)

DEFAULT_MAX_NULL_FRACTION = 0.05


@dataclass(frozen=True)
class NullCounts:
    """How many rows a table has, and how many are null in each column. NaN is not null."""

    row_count: int
    by_column: dict[str, int]

    @classmethod
    def of(cls, table: DataFrame) -> "NullCounts":
        """Count all columns in one pass."""
        present = [F.count(column(name)) for name in table.columns]
        rows, *counts = table.agg(F.count("*"), *present).first()
        return cls(
            rows,
            {name: rows - n for name, n in zip(table.columns, counts, strict=True)},
        )

    def fraction(self, name: str) -> float | None:
        """The column's share of nulls; ``None`` for a table without rows."""
        return self.by_column[name] / self.row_count if self.row_count else None

    def sparse(
        self, max_null_fraction: float, exempt: Collection[str] = ()
    ) -> list[str]:
        """The columns outside ``exempt`` whose share of nulls is strictly above the limit."""
        require_fraction(max_null_fraction)
        return [
            name
            for name, nulls in self.by_column.items()
            if nulls and name not in exempt and self.fraction(name) > max_null_fraction
        ]


def drop_sparse_columns(
    table: DataFrame,
    max_null_fraction: float = DEFAULT_MAX_NULL_FRACTION,
    exempt: Collection[str] = (),
    nulls: NullCounts | None = None,
) -> DataFrame:
    """All rows of ``table`` without its sparse columns. Pass ``nulls`` if they are known."""
    nulls = nulls or NullCounts.of(table.drop(*exempt))
    return table.drop(*nulls.sparse(max_null_fraction, exempt))


@dataclass(frozen=True)
class Cleaning:
    """What was found in a table and how to clean it, or any later table like it."""

    nulls: NullCounts
    dropped: list[str]
    fill_values: FillValues

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        max_null_fraction: float = DEFAULT_MAX_NULL_FRACTION,
        exempt: Collection[str] = (),
        untouched: Collection[str] = (),
        for_later_rows: bool = True,
    ) -> "Cleaning":
        """Count the nulls, choose the sparse columns and learn fill values for the rest.

        ``exempt`` columns are filled however sparse they are. ``untouched`` ones, such as ids and
        the label, are neither dropped nor filled. If only ``table`` itself is to be cleaned, turn
        off ``for_later_rows``: that spares counting the values of columns that have no gap.
        """
        nulls = NullCounts.of(table)
        dropped = nulls.sparse(max_null_fraction, {*exempt, *untouched})
        log.info(
            "Nulls in %d rows: %s. Dropping %s",
            nulls.row_count,
            nulls.by_column,
            dropped,
        )
        unfilled = {*dropped, *untouched}
        if not for_later_rows:
            unfilled |= {
                name
                for name in get_discrete_columns(table)
                if not nulls.by_column[name]
            }
        return cls(nulls, dropped, FillValues.fit(table, exclude=unfilled))

    @classmethod
    def from_dict(cls, saved: dict) -> "Cleaning":
        """The inverse of :func:`dataclasses.asdict`."""
        nulls = NullCounts(**saved["nulls"])
        fill_values = FillValues(**saved["fill_values"])
        return cls(nulls, saved["dropped"], fill_values)

    def apply(self, table: DataFrame) -> DataFrame:
        """Drop and fill. This is a projection, so it runs no job and works on a stream."""
        return self.fill_values.apply(table.drop(*self.dropped))
