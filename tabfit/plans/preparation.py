"""From raw passenger lists to the table that a survival model learns from."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions import passengers
from tabfit.operators.cleaning import Cleaning
from tabfit.operators.schema import ColumnRoles, require_columns
from tabfit.operators.splits import (
    MARKER_COLUMN,
    TEST,
    combine_train_test,
    split_by_marker,
)

PASSENGER_ID = "passenger_id"
OUTCOME = "survived"
LABEL = "label"

# A column is dropped if more than half of it is null, but age and fare are always worth filling.
MAX_NULL_FRACTION = 0.5
PROTECTED_COLUMNS = ("age", "fare")


def add_derived_features(rows: DataFrame) -> DataFrame:
    """Add ``title``, ``mother``, ``family_size`` and ``family``.

    An input column that is absent, as after being dropped as sparse, reads as null. So does a
    value that is no number in a column that should hold numbers.
    """

    def value(name: str, data_type: str) -> Column:
        return (F.col(name) if name in rows.columns else F.lit(None)).try_cast(
            data_type
        )

    parch = value("parch", "int")
    size = passengers.family_size(value("sibsp", "int"), parch)
    return rows.withColumns(
        {
            "title": passengers.title_group(
                passengers.raw_title(value("full_name", "string"))
            ),
            "mother": passengers.is_mother(
                value("sex", "string"), value("age", "double"), parch
            ),
            "family_size": size,
            "family": passengers.family_bucket(size),
        }
    )


def fit_cleaning(rows: DataFrame, for_later_rows: bool = True) -> Cleaning:
    """Choose the sparse columns and the fill values of a passenger list."""
    untouched = (PASSENGER_ID, OUTCOME, MARKER_COLUMN)
    used = rows.drop("ticket")
    return Cleaning.fit(
        used, MAX_NULL_FRACTION, PROTECTED_COLUMNS, untouched, for_later_rows
    )


def prepare_rows(rows: DataFrame, cleaning: Cleaning) -> DataFrame:
    """Clean, derive features from the filled values, and drop the free text. Runs no job."""
    derived = add_derived_features(cleaning.apply(rows))
    return derived.drop("full_name", "ticket").withColumnRenamed(OUTCOME, LABEL)


def build_model_table(train: DataFrame, test: DataFrame | None = None) -> DataFrame:
    """The prepared, labelled training rows and, marked as such, all prepared test rows.

    Sparse columns and fill values come from all rows together, unlabelled ones included.
    """
    require_columns(train, [OUTCOME])
    rows = train if test is None else combine_train_test(train, test, OUTCOME)
    prepared = prepare_rows(rows, fit_cleaning(rows, for_later_rows=False))
    is_labelled = F.col(LABEL).isNotNull()
    return prepared.filter(
        is_labelled if test is None else is_labelled | (F.col(MARKER_COLUMN) == TEST)
    )


def infer_model_roles(prepared: DataFrame) -> ColumnRoles:
    """Every prepared column is a feature, apart from the id, the mark and the label."""
    return ColumnRoles.of(prepared, LABEL, exclude=(PASSENGER_ID, MARKER_COLUMN))


@dataclass(frozen=True)
class PreparedPair:
    """A training and a test table that were prepared together and then split again."""

    train: DataFrame
    test: DataFrame
    roles: ColumnRoles

    @classmethod
    def of(cls, train: DataFrame, test: DataFrame) -> "PreparedPair":
        """Prepare two raw passenger lists."""
        prepared = build_model_table(train, test)
        return cls(*split_by_marker(prepared), infer_model_roles(prepared))
