"""Split a DataFrame by key membership while avoiding a shuffle of most unmatched rows.

A plain join shuffles every row when the key set is too large to broadcast. This module first builds
a bounded-size Bloom filter from the keys. Definite non-matches skip the shuffle, and only possible
matches go through the exact join, so the filter affects performance but never the result.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.core.workspace import pin_as_parquet
from tabfit.llm.columns import get_unique_column_name
from tabfit.operators.lookup import can_broadcast

# Each Bloom filter block takes about 120 bytes when broadcast.
MAX_BLOCKS = 2**20

# A key sets one bit in each 64-bit word of its block. The false positive rate is about 0.1% at the
# target number of keys per block, and about one third at the maximum.
_WORDS_PER_BLOCK = 8
_TARGET_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 128


def split_by_membership(
    df: DataFrame, key: Column, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(unmatched, matched)`` by whether ``key`` appears in ``keys_df``.

    ``keys_df`` must have a single column of the key's type. It is read several times, so
    materialise it first. Null keys never match, but null fields within structs compare equal.
    Duplicate rows are preserved. Falls back to joining all rows if there are too many keys for a
    Bloom filter of ``max_blocks`` blocks to be selective.
    """
    key_column = get_unique_column_name(df, "listed")
    keys_df = keys_df.toDF(key_column)
    non_matches = df.limit(0)
    candidates = df
    if can_broadcast(keys_df):
        keys_df = F.broadcast(keys_df)
    elif 0 < (n_keys := keys_df.count()) <= max_blocks * _MAX_KEYS_PER_BLOCK:
        n_blocks = min(math.ceil(n_keys / _TARGET_KEYS_PER_BLOCK), max_blocks)
        non_matches, candidates = _split_by_bloom_filter(df, key, keys_df, n_blocks)
    join_condition = key == F.col(key_column)
    false_positives = candidates.join(keys_df, join_condition, "left_anti")
    return non_matches.union(false_positives), candidates.join(
        keys_df, join_condition, "left_semi"
    )


def _split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Probe a Bloom filter of ``keys_df`` and return (definite non-matches, possible matches)."""
    key_hash, block, words = (
        get_unique_column_name(df, stem) for stem in ("hash", "block", "words")
    )
    block_id = F.pmod(key_hash, F.lit(n_blocks))
    bit_positions = [
        F.shiftright(F.xxhash64(key_hash), 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    ]

    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    bloom = (
        keys_df.select(F.xxhash64(*keys_df.columns).alias(key_hash))
        .groupBy(block_id.alias(block))
        .agg(F.array(*map(F.bit_or, masks)).alias(words))
    )
    hashed = df.withColumn(key_hash, F.xxhash64(key))
    probed = hashed.join(
        F.broadcast(pin_as_parquet(bloom)), block_id == F.col(block), "left"
    )
    probed_bits = (
        F.getbit(F.get(words, word), pos) for word, pos in enumerate(bit_positions)
    )
    might_match = F.least(*probed_bits).eqNullSafe(1)
    splits = probed.filter(~might_match), probed.filter(might_match)
    return tuple(split.drop(key_hash, block, words) for split in splits)
