"""String expressions that propagate nulls and do not fail on any input."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabfit.functions.columns import literal_array


def remove_spaces(text: Column) -> Column:
    """Remove all spaces (U+0020), preserving tabs, non-breaking spaces and line breaks."""
    return F.replace(text, F.lit(" "), F.lit(""))


def token(text: Column, separator: str, position: int) -> Column:
    """Split ``text`` and return the trimmed token at zero-based ``position``, or null if out of range.

    ``separator`` is a regular expression.
    """
    return F.trim(F.get(F.split(text, separator), position))


def recode(
    value: Column, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up ``value`` in ``mapping`` by exact match, falling back to ``default``.

    The mapping is embedded in the query plan, which suits a few dozen entries. For a lookup
    table, use :func:`tabfit.operators.lookup.join_lookup_table`.
    """
    lookup_map = F.map_from_arrays(
        literal_array(list(mapping), "string"),
        literal_array(list(mapping.values()), "string"),
    )
    return F.coalesce(F.try_element_at(lookup_map, value), F.lit(default))
