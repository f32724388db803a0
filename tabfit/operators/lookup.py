"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tabfit.core.settings import get_broadcast_threshold, get_shuffle_partitions
from tabfit.functions.columns import column
from tabfit.operators.frequencies import approx_frequent_values

# Keys that account for at least this fraction of rows are salted across multiple tasks.
HOT_KEY_FRACTION = 0.001

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 4

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class KeyProfile:
    """Precomputed join statistics: the lookup table's size and each hot key's ``xxhash64``."""

    entry_bytes: int
    hot_hashes: list[int]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Left-join ``df`` with ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if its estimated size is within the threshold. Otherwise both
    sides are shuffled, with hot keys and null keys salted across all tasks. ``lookup_df`` is read
    twice, so materialize it first if it is expensive to compute. Passing a ``profile`` skips
    collecting statistics, so no Spark job is triggered and ``df`` may be a streaming DataFrame.
    """
    value_cols = [name for name in lookup_df.columns if name not in on]
    if conflicting_cols := [name for name in value_cols if name in df.columns]:
        raise ValueError(f"the rows already have the columns {conflicting_cols}")
    threshold = get_broadcast_threshold(df.sparkSession)
    if profile.entry_bytes <= threshold if profile else can_broadcast(lookup_df):
        joined_df = df.join(F.broadcast(lookup_df), list(on), "left")
    else:
        joined_df = _salted_join(df, lookup_df, on, profile)
    return joined_df.select(*map(column, df.columns + value_cols))


def join_lookup_table(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Enrich ``df`` with the lookup table's non-key columns and a ``matched`` flag.

    ``matched`` distinguishes an unmatched key from a match whose value is null.
    """
    joined_df = lookup(df, lookup_df.withColumn("matched", F.lit(True)), [join_key])
    return joined_df.withColumn("matched", F.col("matched").isNotNull())


def can_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check if its estimated size is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold <= 0:
        return False
    return df.agg(estimate_total_bytes(df)).first()[0] <= threshold


def estimate_total_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of ``df`` when broadcast."""
    return F.zeroifnull(F.sum(sum(_estimate_field_bytes(field) for field in df.schema)))


def _find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    hashes_df = df.select(key_hash.alias("key_hash"))
    # No hot key is missed, and at most 2 / HOT_KEY_FRACTION keys are returned.
    hot_keys_df = approx_frequent_values(
        hashes_df, ["key_hash"], HOT_KEY_FRACTION, HOT_KEY_FRACTION / 4
    )
    return [int(row.column_value) for row in hot_keys_df.collect()]


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], profile: KeyProfile | None
) -> DataFrame:
    # Equal keys of different types hash differently, so cast both sides to the left side's types.
    key_hash = F.xxhash64(
        *(column(name).try_cast(df.schema[name].dataType) for name in on)
    )
    is_null = key_hash == F.xxhash64(F.lit(None))
    is_hot = is_null | key_hash.isin(
        profile.hot_hashes if profile else _find_hot_key_hashes(df, key_hash)
    )
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)

    # Salt by input partition ID, which spreads duplicate rows and is stable across task retries.
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    salted_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    # Force a sort-merge join so Spark does not broadcast based on the compressed file size.
    return salted_df.join(salted_lookup_df.hint("merge"), [*on, "_salt"], "left")


def _estimate_field_bytes(field: StructField) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value)).cast("bigint") + _BYTES_PER_FIELD
    if isinstance(field.dataType, AtomicType):
        return F.lit(_BYTES_PER_FIELD)
    # A nested value's string length is an upper bound on its number of fields.
    return (
        F.zeroifnull(F.length(value.cast("string"))).cast("bigint") + 1
    ) * _BYTES_PER_FIELD
