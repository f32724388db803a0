"""Shared scratch directory for intermediate results.

Data stored here survives executor loss. Each Spark application gets its own subdirectory. The
library never deletes them, so expire old subdirectories with a storage lifecycle policy.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SETUP_LOCK = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tabfit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table``, freezing its rows and partitioning.

    Use this for results that are read several times, and for nondeterministic results that could
    change if a lost partition were recomputed.
    """
    get_scratch_dir(table.sparkSession)
    return table.checkpoint()


def pin_as_parquet(table: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but uses Parquet so that wide tables benefit from column pruning."""
    spark = table.sparkSession
    path = new_scratch_path(spark, "table")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
