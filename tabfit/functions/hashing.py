"""Portable key hashing, reproducible in any system that supports MD5."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
HASH_RANGE = 2**32


def key_hash(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Hash ``key`` into ``[0, HASH_RANGE)`` using the first 8 hex digits of ``md5("<seed>:<key>")``.

    A null key is hashed as the empty string, so the result is never null.
    """
    digest = F.md5(F.concat_ws("", F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
