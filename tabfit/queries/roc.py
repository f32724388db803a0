"""ROC queries that measure how well individual training columns predict survival."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators import roc
from tabfit.queries.common import (
    PASSENGER_NUMERIC_COLUMNS,
    sql_union_per_column,
    sql_nan_to_null,
)
from tabfit.sources.tables import read_table

# Compute AUC with the Mann-Whitney rank-sum formula; tied scores get their mean rank.
_RANK_SUM_AUC_EXPRS = """
count(*) FILTER (survived = 1) AS positives, count(*) FILTER (survived = 0) AS negatives,
(sum(mean_rank) FILTER (survived = 1) - positives * (positives + 1) / 2)
    / nullif(positives * negatives, 0) AS auc
"""


def _survived_flag() -> Column:
    return roc.binarize_label(F.col("survived"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC using each numeric column as the score."""
    train = read_table(spark, data_dir, "passengers_train")
    return roc.auc_by_column(train, PASSENGER_NUMERIC_COLUMNS, _survived_flag())


ROC_AUC_SQL = sql_union_per_column(
    PASSENGER_NUMERIC_COLUMNS,
    f"""SELECT '{{c}}' AS score_column, {_RANK_SUM_AUC_EXPRS} FROM (
            SELECT survived, rank() OVER (ORDER BY {{c}})
                       + (count(*) OVER (PARTITION BY {{c}}) - 1) / 2 AS mean_rank
            FROM passengers_train WHERE survived IN (0, 1) AND {sql_nan_to_null("{c}")} IS NOT NULL)""",
)


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for fare, grouped by embarkation port and passenger class."""
    train = read_table(spark, data_dir, "passengers_train")
    return roc.roc_auc(train, "fare", _survived_flag(), by=["embarked", "pclass"])


ROC_AUC_BY_SEGMENT_SQL = f"""
SELECT embarked, pclass, {_RANK_SUM_AUC_EXPRS} FROM (
    SELECT *, rank() OVER (PARTITION BY embarked, pclass ORDER BY fare)
               + (count(*) OVER (PARTITION BY embarked, pclass, fare) - 1) / 2 AS mean_rank
    FROM passengers_train WHERE survived IN (0, 1) AND {sql_nan_to_null("fare")} IS NOT NULL
) GROUP BY 1, 2
"""


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC for age and fare using at most 1,000 bins per column."""
    train = read_table(spark, data_dir, "passengers_train")
    return roc.binned_auc_by_column(train, ["age", "fare"], _survived_flag())


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve for fare, with one point per distinct value."""
    return roc.roc_curve(
        read_table(spark, data_dir, "passengers_train"), "fare", _survived_flag()
    )


ROC_CURVE_SQL = f"""
WITH counts AS (
    SELECT fare, count(*) FILTER (survived = 1) AS p, count(*) FILTER (survived = 0) AS n
    FROM passengers_train WHERE survived IN (0, 1) AND {sql_nan_to_null("fare")} IS NOT NULL GROUP BY 1
)
SELECT fare AS threshold,
       (sum(p) OVER (ORDER BY fare DESC))::bigint AS true_positives,
       (sum(n) OVER (ORDER BY fare DESC))::bigint AS false_positives,
       true_positives / nullif(sum(p) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(sum(n) OVER (), 0) AS false_positive_rate
FROM counts
"""
