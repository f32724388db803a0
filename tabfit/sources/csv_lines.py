"""Detect malformed CSV lines, which the permissive reader would otherwise pad with nulls."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tabfit.core.literals import to_struct_type
from tabfit.core.workspace import materialize
from tabfit.operators.lookup import lookup
from tabfit.sources.csv import (
    PLAIN_NUMBER,
    QUOTING,
    leaves_quote_open,
    outline,
    parse,
    text_schema,
)

_NON_BLANK_PATTERN = r"[^\x00-\x20]"


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header (its first line) and any blank lines.

    ``lines`` must have ``dataset``, ``file_id``, ``raw_line`` and a unique ``line_id`` that
    defines the line order.
    """
    first_lines = lines.groupBy("dataset", "file_id").agg(
        F.min("line_id").alias("line_id")
    )
    headers = materialize(first_lines.select("line_id", F.lit(True).alias("_header")))
    # Join on line_id rather than file_id to avoid data skew from very large files.
    flagged_lines = lookup(lines, headers, ["line_id"])
    is_record = F.col("_header").isNull() & F.col("raw_line").rlike(_NON_BLANK_PATTERN)
    return flagged_lines.filter(is_record).drop("_header")


def parse_and_validate_lines(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each ``raw_line`` into a typed ``record`` and add a ``reason`` for malformed lines.

    ``reason`` names the first failed check, in the order ``'open_quote'``, ``'field_count'``,
    ``'bad_number'``. It is null for valid lines.
    """
    schema = to_struct_type(schema)
    parsed = lines.withColumns(
        {
            "_fields": F.from_csv(
                "raw_line", text_schema(schema.names).toDDL(), QUOTING
            ),
            "_outline": outline(F.col("raw_line")),
        }
    )
    values = {
        f.name: parse(F.col("_fields")[f.name], f.dataType, PLAIN_NUMBER)
        for f in schema
    }
    record = F.struct(*(value.alias(name) for name, value in values.items()))
    reason = (
        F.when(leaves_quote_open(F.col("_outline")), "open_quote")
        .when(_count_commas(F.col("_outline")) != len(schema) - 1, "field_count")
        .when(_has_invalid_number(schema), "bad_number")
    )
    validated = parsed.withColumn("record", record).withColumn("reason", reason)
    return validated.drop("_fields", "_outline")


def _count_commas(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","), F.lit("")))


def _has_invalid_number(schema: StructType) -> Column:
    parse_failures = [
        F.col("_fields")[field.name].isNotNull() & F.col("record")[field.name].isNull()
        for field in schema
        if isinstance(field.dataType, NumericType)
    ]
    return reduce(or_, parse_failures, F.lit(False))
