"""Queries that union passenger datasets and assign train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators import splits
from tabfit.sources.tables import read_table

_ID_HASH_EXPR = "('0x' || substr(md5('42:' || passenger_id), 1, 8))::bigint"


def combine_unlabelled_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test sets, adding a split marker and placeholder test labels."""
    train = read_table(spark, data_dir, "passengers_train")
    return splits.combine_train_test(
        train, read_table(spark, data_dir, "passengers_test"), "survived"
    )


COMBINE_UNLABELLED_TEST_SQL = """
SELECT *, 'train' AS mark FROM passengers_train
UNION ALL BY NAME
SELECT *, 0 AS survived, 'test' AS mark FROM passengers_test
"""


def combine_labelled_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training set with the incremental batch, preserving the batch's labels."""
    train = read_table(spark, data_dir, "passengers_train")
    return splits.combine_train_test(
        train, read_table(spark, data_dir, "passengers_later"), "survived"
    )


COMBINE_LABELLED_TEST_SQL = """
SELECT *, 'train' AS mark FROM passengers_train
UNION ALL BY NAME
SELECT *, 'test' AS mark FROM passengers_later
"""


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the training rows 70/30, recording each row's split in ``side``."""
    passengers = read_table(spark, data_dir, "passengers_train")
    train, test = splits.split(passengers)
    return splits.union_with_marker(train, test, marker="side").select(
        "side", *passengers.columns
    )


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows 70/30 by passenger ID hash, reproducibly across runs and systems."""
    passengers = read_table(spark, data_dir, "passengers_train")
    train, test = splits.split_by_key(passengers, "passenger_id")
    return splits.union_with_marker(train, test, marker="side").select(
        "passenger_id", "survived", "side"
    )


SPLIT_BY_KEY_SQL = f"""
SELECT passenger_id, survived, if({_ID_HASH_EXPR} < 0.7 * 4294967296, 'train', 'test') AS side
FROM passengers_train
"""


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign four folds by passenger ID hash and return each fold's size and class balance."""
    labelled = read_table(spark, data_dir, "passengers_train").filter(
        "survived IS NOT NULL"
    )
    fold_assignments = splits.assign_folds_by_key(labelled, "passenger_id")
    return splits.compute_fold_balance(
        fold_assignments, is_positive=F.col("survived") == 1
    )


ASSIGN_FOLDS_SQL = f"""
WITH folded AS (
    SELECT {_ID_HASH_EXPR} % 4 AS fold, survived FROM passengers_train WHERE survived IS NOT NULL
)
SELECT fold::int AS fold, count(survived) AS validation_rows,
       (SELECT count(*) FROM folded) - count(survived) AS training_rows,
       count(*) FILTER (survived = 1) AS positives,
       positives / nullif(validation_rows, 0) AS positive_share
FROM range(4) AS folds(fold) LEFT JOIN folded USING (fold) GROUP BY folds.fold
"""
