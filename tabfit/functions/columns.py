"""Expressions over columns whose names and types are only known at run time."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def column(name: str) -> Column:
    """Reference a column by its exact ``name``, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null, so that aggregates skip both."""
    value = column(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        return F.when(~F.isnan(value), value)
    return value


def to_double(name: str) -> Column:
    """Cast a numeric or boolean column to double, replacing NaN with null."""
    return F.nanvl(column(name).cast("double"), F.lit(None))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this sends all values to the JVM in one Py4J call."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that explodes each input row into one row per record.

    All records must have the same keys in the same order. The keys become the output column names.
    """
    structs = [
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))
