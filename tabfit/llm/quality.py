"""A quality filter that learns a ranking from pairwise preferences and drops the lowest quantile.

In the Bradley-Terry model, the probability of preferring one document to another is the logistic
function of their strength difference. Strength is linear in a few full-text statistics, so the
model is fitted by logistic regression on feature differences, without an intercept.
"""

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.core.workspace import materialize, pin_as_parquet
from tabfit.functions.columns import column
from tabfit.functions.hashing import DEFAULT_SEED
from tabfit.llm.columns import text_or_empty
from tabfit.llm.sieve import split_by_membership
from tabfit.llm.workers import map_texts, matrix_to_list_array

# Maximum number of documents sampled per label, and the number of pairs per sampled document.
MAX_DOCS_PER_LABEL = 20_000
PAIRS_PER_DOC = 4

QUALITY_THRESHOLD = 0.3
REGULARISATION = 1e-4

# Quantiles are exact at this bin resolution, which bounds the histogram size for any corpus.
_BINS_PER_UNIT = 32
_MAX_STRENGTH = 256

_BYTE_CLASSES = (
    *(chars.encode() for chars in (ascii_lowercase, ascii_uppercase, digits)),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()-/",
    b"#$%&*+<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES], float
)
_SHORT_WORD_BYTES = 3


def extract_text_features(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialize ``doc_id`` and ``features`` for every row. Null text is treated as empty."""
    features = _build_features_column(docs.sparkSession, text_column).alias("features")
    return pin_as_parquet(docs.select(column(id_column).alias("doc_id"), features))


def build_preference_pairs(
    labels: DataFrame,
    max_labelled: int = MAX_DOCS_PER_LABEL,
    opponents: int = PAIRS_PER_DOC,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build ``doc_id`` pairs of a ``winner`` (``label`` 1) and a ``loser`` (``label`` 0).

    A seeded sample of at most ``max_labelled`` documents per label is paired round-robin, so the
    pair count is linear in the sample size. Other labels are ignored. If only one class is
    present, the result is empty.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")

    def sample_with_index(label: int, name: str) -> DataFrame:
        ids_df = (
            labels.filter(F.col("label") == label).select("doc_id").dropna().distinct()
        )
        row_index = F.row_number().over(Window.orderBy(doc_hash, "doc_id")) - 1
        sample_df = ids_df.orderBy(doc_hash, "doc_id").limit(max_labelled)
        return materialize(
            sample_df.select(
                F.col("doc_id").alias(name), row_index.alias(f"{name}_seat")
            )
        )

    winners_df = sample_with_index(1, "winner")
    losers_df = sample_with_index(0, "loser")
    n_winners = max(winners_df.count(), 1)
    n_losers = max(losers_df.count(), 1)
    pairs_per_round = max(n_winners, n_losers)
    pair_index = F.col("id") % pairs_per_round
    round_index = F.floor(F.col("id") / pairs_per_round)
    indices_df = labels.sparkSession.range(opponents * pairs_per_round).select(
        (pair_index % n_winners).alias("winner_seat"),
        ((pair_index + round_index) % n_losers).alias("loser_seat"),
    )
    pairs_df = indices_df.join(F.broadcast(winners_df), "winner_seat").join(
        F.broadcast(losers_df), "loser_seat"
    )
    return pairs_df.select("winner", "loser")


@dataclass(frozen=True)
class Ranker:
    """A linear model that maps text features to a Bradley-Terry strength."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        preferences: DataFrame,
        regularisation: float = REGULARISATION,
    ) -> "Ranker":
        """Fit on ``winner`` and ``loser`` ids. If no pair has features, all strengths are 0."""
        # Import lazily: workers only need feature extraction, and MLlib takes a second to load.
        from pyspark.ml.classification import LogisticRegression
        from pyspark.ml.functions import array_to_vector

        preferences = materialize(preferences.select("winner", "loser"))
        ids_df = preferences.select(
            F.explode(F.array("winner", "loser")).alias("doc_id")
        )
        ids_df = ids_df.select(
            F.col("doc_id").try_cast(features.schema["doc_id"].dataType)
        )
        _, matched_df = split_by_membership(
            features, F.col("doc_id"), pin_as_parquet(ids_df.distinct())
        )
        matched_df = pin_as_parquet(
            matched_df.groupBy("doc_id").agg(F.min("features").alias("features"))
        )
        pairs_df = preferences.join(matched_df.toDF("winner", "high"), "winner")
        pairs_df = pairs_df.join(matched_df.toDF("loser", "low"), "loser")

        # Flip about half of the pairs: the loss is symmetric, but MLlib needs both classes.
        label = F.pmod(F.xxhash64("winner", "loser"), F.lit(2))
        feature_diff = F.zip_with(
            "high", "low", lambda winner, loser: (winner - loser) * (2 * label - 1)
        )
        train_df = pairs_df.select(
            array_to_vector(feature_diff).alias("features"), label.alias("label")
        )
        train_df = pin_as_parquet(train_df)
        if train_df.isEmpty():
            return cls(())
        model = LogisticRegression(fitIntercept=False, regParam=regularisation).fit(
            train_df
        )
        return cls(tuple(model.coefficients.toArray().tolist()))

    def strength(self, features: Column) -> Column:
        """Return the log odds that a text with these features is preferred to one of strength 0."""
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)), F.lit(0.0)
        )


@dataclass(frozen=True)
class QualityFilter:
    """A ranker with a strength threshold, ``cut``, at the corpus's ``reject_share`` quantile."""

    ranker: Ranker
    reject_share: float
    cut: float

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        reject_share: float | None = None,
        max_labelled: int = MAX_DOCS_PER_LABEL,
    ) -> "QualityFilter":
        """Fit on :func:`extract_text_features` output and ``labels`` (``doc_id``, ``label``).

        The quantile is computed over all documents. Unless ``reject_share`` is given, the
        threshold minimizes misclassified labels, with ties broken by the widest margin. Documents
        of equal strength always fall on the same side. If either class is missing, nothing is
        ranked or rejected.
        """
        labels = (
            labels.select("doc_id", "label")
            .filter(F.col("label").isin(0, 1))
            .distinct()
        )
        labels = pin_as_parquet(labels.join(features, "doc_id", "left_semi"))
        ranker = Ranker.fit(features, build_preference_pairs(labels, max_labelled))
        if not ranker.weights:
            return cls(ranker, 0.0, -1.0)

        # Compute strengths before the label join to shuffle a scalar instead of a feature array.
        strengths_df = features.select(
            "doc_id", ranker.strength(F.col("features")).alias("strength")
        )
        reject_shares, thresholds, margins = _compute_quantiles(strengths_df)
        if reject_share is None:
            labelled_df = pin_as_parquet(strengths_df.join(labels, "doc_id"))
            errors = _count_below_thresholds(
                labelled_df, 1, thresholds
            ) - _count_below_thresholds(labelled_df, 0, thresholds)
        else:
            errors = np.abs(reject_shares - reject_share)
        best_index = np.lexsort((-margins, errors))[0]
        return cls(
            ranker, float(reject_shares[best_index]), float(thresholds[best_index])
        )

    def score(
        self, features: DataFrame, threshold_score: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return ``doc_id``, ``strength`` and a 0-1 ``score`` (``threshold_score`` at ``cut``)."""
        strength = self.ranker.strength(F.col("features"))
        score = threshold_score / (
            threshold_score + (1 - threshold_score) * F.exp(self.cut - strength)
        )
        return features.select(
            "doc_id", strength.alias("strength"), score.alias("score")
        )

    def keep(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Keep rows at or above the threshold. Needs no shuffle, so it also supports streaming."""
        features = _build_features_column(docs.sparkSession, text_column)
        return docs.filter(self.ranker.strength(features) >= self.cut)


def _compute_histogram(strengths_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the midpoints and row counts of the non-empty strength bins, in ascending order."""
    clipped = F.least(
        F.greatest("strength", F.lit(-_MAX_STRENGTH)), F.lit(_MAX_STRENGTH)
    )
    bin_rows = (
        strengths_df.groupBy(F.floor(clipped * _BINS_PER_UNIT).alias("step"))
        .count()
        .collect()
    )
    bins, counts = np.array(sorted(bin_rows)).T
    return (bins + 0.5) / _BINS_PER_UNIT, counts


def _compute_quantiles(
    strengths_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the quantile level, midpoint and width of each gap between non-empty strength bins."""
    midpoints, counts = _compute_histogram(strengths_df)
    edges = np.concatenate([midpoints[:1] - 1, midpoints, midpoints[-1:] + 1])
    quantile_levels = np.cumulative_sum(counts, include_initial=True) / counts.sum()
    return quantile_levels, (edges[:-1] + edges[1:]) / 2, np.diff(edges)


def _count_below_thresholds(
    labelled_df: DataFrame, label: int, thresholds: np.ndarray
) -> np.ndarray:
    """Count the rows with ``label`` that each threshold would reject."""
    midpoints, counts = _compute_histogram(labelled_df.filter(F.col("label") == label))
    return np.cumulative_sum(counts, include_initial=True)[
        np.searchsorted(midpoints, thresholds)
    ]


def _build_features_column(spark: SparkSession, text_column: str) -> Column:
    def featurize_batch(texts: pa.LargeBinaryArray) -> pa.ListArray:
        return matrix_to_list_array(
            np.array([_compute_text_features(text) for text in texts.to_pylist()])
        )

    return map_texts(
        spark, text_or_empty(text_column), featurize_batch, pa.list_(pa.float64())
    )


def _compute_text_features(text: bytes) -> list[float]:
    """Compute composition, repetition and length features for any space-delimited language."""
    word_counts = Counter(text.split())
    lines = text.splitlines()
    n_bytes = max(len(text), 1)
    n_words = max(word_counts.total(), 1)
    ratios = [
        *(
            _BYTE_CLASS_MASKS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        sum(
            count
            for word, count in word_counts.items()
            if len(word) <= _SHORT_WORD_BYTES
        )
        / n_words,
        (word_counts.total() - len(word_counts)) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        max(len(text) - pa.compress(text, "lz4").size, 0) / n_bytes,
    ]
    length_features = [
        math.log(n_words),
        1 / math.sqrt(n_words),
        math.log(n_bytes / n_words),
    ]
    return [*ratios, *map(math.sqrt, ratios), *length_features]
