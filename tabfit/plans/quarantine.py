"""Validate raw exports, load valid records into tables and quarantine malformed lines."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabfit.core.workspace import materialize
from tabfit.sources.csv_lines import parse_and_validate_lines, filter_record_lines
from tabfit.sources.stored import StoredTable

QUARANTINE = "quarantine"


def load_exports(
    lines_df: DataFrame, schemas: Mapping[str, StructType | str], output_dir: str
) -> dict[str, StoredTable]:
    """Validate each dataset's lines against its schema and write the results to ``output_dir``.

    Returns a typed table per dataset and a ``'quarantine'`` table of malformed lines with their
    rejection reasons. Each record of these datasets is written to exactly one table. A rerun
    overwrites all of the tables.
    """
    spark = lines_df.sparkSession
    tables = {
        name: StoredTable(spark, f"{output_dir}/{name}")
        for name in (*schemas, QUARANTINE)
    }
    records_df = filter_record_lines(lines_df)
    is_valid = F.col("reason").isNull()

    invalid_dfs = []
    for dataset, schema in schemas.items():
        parsed_df = parse_and_validate_lines(
            records_df.filter(F.col("dataset") == dataset), schema
        )
        # Materialize to parse each line only once. Raw text is only needed for invalid lines.
        parsed_df = materialize(
            parsed_df.withColumn("raw_line", F.when(~is_valid, F.col("raw_line")))
        )
        tables[dataset].replace(parsed_df.filter(is_valid).select("record.*"))
        invalid_dfs.append(parsed_df.filter(~is_valid).drop("record"))
    tables[QUARANTINE].replace(reduce(DataFrame.unionByName, invalid_dfs))
    return tables
