"""Text and URL column expressions shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.columns import column

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def text_or_empty(name: str) -> Column:
    """Cast the column ``name`` to string, replacing null with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(_WORD_PATTERN))).cast("bigint")


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Host and path are empty if the URL has no ``://``."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def get_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
