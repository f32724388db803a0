"""Features derived from a passenger's name and family."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabfit.functions.text import recode, remove_spaces, token

# Maps each known title, with spaces removed, to its group.
TITLE_GROUPS = {
    "Capt": "Officer",
    "Col": "Officer",
    "Major": "Officer",
    "Jonkheer": "Sir",
    "Don": "Sir",
    "Sir": "Sir",
    "Dr": "Mr",
    "Rev": "Mr",
    "Mr": "Mr",
    "theCountess": "Lady",
    "Dona": "Lady",
    "Lady": "Lady",
    "Mme": "Mrs",
    "Ms": "Mrs",
    "Mrs": "Mrs",
    "Mlle": "Miss",
    "Miss": "Miss",
    "Master": "Master",
}

# Exclusive lower bounds for a mother's age and a family's size.
ADULT_AGE = 18
COUPLE_SIZE = 2


def surname(full_name: Column) -> Column:
    """Extract the surname from ``Surname, Title. Given names``, with spaces removed."""
    return token(remove_spaces(full_name), ",", 0)


def raw_title(full_name: Column) -> Column:
    """Extract the raw title with spaces removed, or null if the name has no comma."""
    after_surname = F.substring_index(F.substring_index(full_name, ",", 2), ",", -1)
    return F.when(
        full_name.contains(","), remove_spaces(F.substring_index(after_surname, ".", 1))
    )


def title_group(title: Column) -> Column:
    """Map a raw title to its group, or to null if it is not in ``TITLE_GROUPS``."""
    return recode(title, TITLE_GROUPS)


def is_mother(sex: Column, age: Column, parch: Column) -> Column:
    """Return ``'True'`` for an adult woman with a parent or child aboard, else ``'False'``.

    Spark treats NaN as greater than any number, so NaN ages must be excluded explicitly.
    """
    is_adult = (age > ADULT_AGE) & ~F.isnan(age)
    return F.when((sex == "female") & is_adult & (parch > 0), "True").otherwise("False")


def family_size(sibsp: Column, parch: Column) -> Column:
    """Count the passenger plus their relatives aboard. Return null on null input or overflow."""
    return F.try_add(F.try_add(sibsp, parch), F.lit(1))


def family_bucket(size: Column) -> Column:
    """Return ``'Family'`` if ``size`` exceeds ``COUPLE_SIZE``, else ``'No_Family'``."""
    return F.when(size > COUPLE_SIZE, "Family").otherwise("No_Family")
