"""Key-based deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.columns import column
from tabfit.operators.lookup import lookup
from tabfit.operators.schema import require_same_columns

MERGE_ACTION_COLUMN = "merge_action"
KEPT = "kept"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    values = F.struct(*(column(name) for name in df.columns if name not in keys))
    latest = F.max_by(values, F.struct(*map(column, order_by))).alias("_latest")
    latest_df = df.groupBy(*map(column, keys)).agg(latest)
    return latest_df.select(*map(column, keys), "_latest.*").select(
        *map(column, df.columns)
    )


def upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``source_df`` into ``target_df`` on ``key``, matching columns by name.

    A source row replaces all target rows with the same key, even where its values are null. The
    added ``merge_action`` column marks each row as ``'replaced'``, ``'inserted'`` or ``'kept'``.
    Target rows are shuffled once, or not at all if the source keys can be broadcast.
    """
    require_same_columns(stored=target_df, delivery=source_df)
    _require_unique_key(source_df, key)

    def select_keys(df: DataFrame) -> DataFrame:
        return df.select(column(key), F.lit(True).alias("_in_both"))

    is_matched = F.col("_in_both").isNotNull()
    unchanged_df = lookup(target_df, select_keys(source_df), [key]).filter(~is_matched)
    upserted_df = source_df.join(select_keys(target_df).distinct(), key, "left")
    action = F.when(is_matched, "replaced").otherwise("inserted")
    return (
        unchanged_df.withColumn(MERGE_ACTION_COLUMN, F.lit(KEPT))
        .unionByName(upserted_df.withColumn(MERGE_ACTION_COLUMN, action))
        .drop("_in_both")
    )


def _require_unique_key(source_df: DataFrame, key: str) -> None:
    counts_df = source_df.groupBy(column(key).alias("key")).count()
    violation = counts_df.filter((F.col("count") > 1) | F.col("key").isNull()).first()
    if violation is not None:
        raise ValueError(
            f"the delivery's {key} must be unique and not null: {violation['key']!r}"
        )
