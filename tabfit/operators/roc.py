"""ROC curves and area under the curve (AUC).

Rows are counted per distinct score, and the counts are accumulated in score order. This avoids
generating positive-negative pairs or sorting an unbounded group in a single task. ``is_positive``
is true for the positive class, false for the negative class, and null for rows to exclude. Rows
with a null or NaN score are also excluded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.functions.columns import to_double, column
from tabfit.operators.binning import compute_bin_edges, with_bin
from tabfit.operators.frequencies import column_names
from tabfit.operators.ordering import with_running_sums

DEFAULT_BINS = 1000


def binarize_label(label: Column, positive: object = 1, negative: object = 0) -> Column:
    """Build an ``is_positive`` expression that is null for labels other than the two given."""
    return F.when(label == positive, True).when(label == negative, False)


def roc_curve(df: DataFrame, score_col: str, is_positive: Column) -> DataFrame:
    """Compute true and false positive counts and rates at each distinct score ``threshold``."""
    return _count_by_threshold(df, score_col, is_positive).select(
        F.col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "totals.p").alias("true_positive_rate"),
        F.try_divide("false_positives", "totals.n").alias("false_positive_rate"),
    )


def find_best_f1(
    df: DataFrame, score_col: str, is_positive: Column
) -> tuple[float, float]:
    """Return the best F1 and its threshold, predicting positive for scores at or above it.

    Every distinct score is evaluated, and ties are broken by the highest threshold.
    """
    predicted_positives = F.col("true_positives") + F.col("false_positives")
    f1 = 2 * F.col("true_positives") / (predicted_positives + F.col("totals.p"))
    [best] = (
        _count_by_threshold(df, score_col, is_positive)
        .agg(F.max(F.struct(f1, "score")))
        .first()
    )
    if best is None:
        raise ValueError(f"no row has both a class and a value in {score_col!r}")
    return tuple(best)


def roc_auc(
    df: DataFrame, score_col: str, is_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group.

    AUC is the fraction of positive-negative pairs in which the positive row scores higher, with
    ties counting as half. It is null if either class is absent.
    """
    select_exprs = [*map(column, by), to_double(score_col).alias("score")]
    return _compute_auc_distributed(
        _with_class_indicators(df, is_positive, select_exprs), by
    )


def auc_by_column(
    df: DataFrame, score_cols: Sequence[str], is_positive: Column
) -> DataFrame:
    """Compute the exact AUC of each column in a single scan, with one row per ``score_column``."""
    scores_df = _unpivot_scores(
        df, {name: to_double(name) for name in score_cols}, is_positive
    )
    return _fill_missing_score_columns(
        _compute_auc_distributed(scores_df, ["score_column"]), score_cols
    )


def binned_auc_by_column(
    df: DataFrame,
    score_cols: Sequence[str],
    is_positive: Column,
    num_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Approximate :func:`auc_by_column` using at most ``num_bins`` bins per column.

    Each quantile of the negative class's scores gets its own bin, as does each interval between
    quantiles. Only pairs within an interval are miscounted, each by one half, so the error is at
    most about ``1.1 / num_bins`` regardless of ties, tails or class balance.
    """
    if num_bins < 4:
        raise ValueError(f"at least 4 bins are needed, not {num_bins}")
    bin_cols = {name: f"_bin_{position}" for position, name in enumerate(score_cols)}
    negatives_df = df.filter(~is_positive).select(
        [to_double(n).alias(bin_cols[n]) for n in score_cols]
    )
    num_intervals = num_bins // 2
    probabilities = [step / num_intervals for step in range(1, num_intervals)]
    quantiles = negatives_df.approxQuantile(
        negatives_df.columns, probabilities, 0.1 / num_bins
    )

    for name, values in zip(score_cols, quantiles, strict=True):
        df = with_bin(df, to_double(name), compute_bin_edges(values), bin_cols[name])
    scores_df = _unpivot_scores(
        df, {name: F.col(bin_cols[name]) for name in score_cols}, is_positive
    )
    return _fill_missing_score_columns(_compute_auc_windowed(scores_df), score_cols)


def _with_class_indicators(
    df: DataFrame, is_positive: Column, select_exprs: Sequence[Column]
) -> DataFrame:
    return df.filter(is_positive.isNotNull()).select(
        *select_exprs,
        is_positive.cast("int").alias("positives"),
        (~is_positive).cast("int").alias("negatives"),
    )


def _unpivot_scores(
    df: DataFrame, score_exprs: Mapping[str, Column], is_positive: Column
) -> DataFrame:
    select_exprs = [expr.alias(name) for name, expr in score_exprs.items()]
    return _with_class_indicators(df, is_positive, select_exprs).unpivot(
        ["positives", "negatives"], None, "score_column", "score"
    )


def _count_by_threshold(
    df: DataFrame, score_col: str, is_positive: Column
) -> DataFrame:
    """Count the rows of each class at or above each distinct score, and add class ``totals``."""
    scores_df = _with_class_indicators(
        df, is_positive, [to_double(score_col).alias("score")]
    )
    sums = {"true_positives": F.col("positives"), "false_positives": F.col("negatives")}
    cumulative_df = with_running_sums(
        _count_by_score(scores_df, by=[]), [], [F.desc("score")], sums
    )
    totals_df = cumulative_df.agg(
        F.struct(F.sum("positives").alias("p"), F.sum("negatives").alias("n"))
    )
    return cumulative_df.withColumn("totals", totals_df.scalar())


def _count_by_score(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    count_exprs = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return (
        scores_df.filter(F.col("score").isNotNull())
        .groupBy(*map(column, by), "score")
        .agg(*count_exprs)
    )


def _compute_auc_distributed(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    sums = {"negatives_so_far": F.col("negatives")}
    return _aggregate_auc(
        with_running_sums(_count_by_score(scores_df, by), by, [F.col("score")], sums),
        by,
    )


def _compute_auc_windowed(scores_df: DataFrame) -> DataFrame:
    """Compute AUC for unpivoted scores with few enough distinct values to use a plain window."""
    by = ["score_column"]
    running_sum = F.sum("negatives").over(Window.partitionBy(*by).orderBy("score"))
    return _aggregate_auc(
        _count_by_score(scores_df, by).withColumn("negatives_so_far", running_sum), by
    )


def _aggregate_auc(cumulative_df: DataFrame, by: Sequence[str]) -> DataFrame:
    # Count pairs as doubles, since the total can overflow a 64-bit integer.
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative_df.groupBy(*map(column, by)).agg(
        F.zeroifnull(F.sum("positives")).alias("positives"),
        F.zeroifnull(F.sum("negatives")).alias("negatives"),
        F.try_divide(F.sum(F.col("positives") * negatives_below), num_pairs).alias(
            "auc"
        ),
    )


def _fill_missing_score_columns(
    auc_df: DataFrame, score_cols: Sequence[str]
) -> DataFrame:
    names_df = column_names(auc_df.sparkSession, score_cols).toDF("score_column")
    # Safe to broadcast: one row per column.
    joined_df = names_df.join(F.broadcast(auc_df), "score_column", "left")
    return joined_df.fillna(0, ["positives", "negatives"])
