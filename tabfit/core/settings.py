"""Helpers for the Spark configuration that operators use to size their workloads."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from statistics import median_low

from pyspark.sql import SparkSession

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, parsing values like ``-1``, ``512b`` and ``10MB``."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** _BYTE_UNITS.index(unit)


def storage_memory(spark: SparkSession) -> int:
    """Estimate the total storage memory of the active executors, in bytes."""
    # PySpark's status tracker has no wrapper for this call.
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    sizes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # On a cluster, one entry is the driver, which caches no rows.
    return median_low(sizes or [0]) * max(len(sizes) - 1, 1)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
