"""Training, scoring and persistence for the binary random forest classifier."""

import math
import threading
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.core.files import read_json, write_json
from tabfit.core.settings import (
    default_settings,
    get_shuffle_partitions,
    storage_memory,
)
from tabfit.functions.columns import column
from tabfit.functions.hashing import DEFAULT_SEED
from tabfit.ml.features import FeatureEncoder
from tabfit.operators.indexing import LabelIndex
from tabfit.operators.schema import ColumnRoles

VECTOR_COLUMN = "_vector"
LABEL_COLUMN = "_label"
VOTES_COLUMN = "_votes"

# Every task sends statistics for every tree node. With fewer rows, that overhead dominates.
MIN_ROWS_PER_TASK = 25_000

# Fraction of storage memory available for training. The rest is for cached vectors and shuffles.
FOREST_MEMORY_FRACTION = 0.6

# Number of tree levels for which MLlib retains per-row node ids when cacheNodeIds is enabled.
_CACHED_LEVELS = 3

# Up to this depth, traversing each tree from the root is as fast as caching node ids.
_SHALLOW_DEPTH = 5

# Whole-stage codegen encodes all features in one method, which exceeds the JVM's 8,000-byte JIT
# limit at about twenty features. This setting makes Spark fall back to smaller methods.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
_PLANNING_LOCK = threading.Lock()

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True, order=True)
class ForestSettings:
    """Random forest hyperparameters, ordered from simplest to most complex for tie-breaking."""

    max_bins: int = 100
    max_depth: int = 5
    num_trees: int = 100

    def as_params(self) -> dict[str, int]:
        """Return the settings keyed by their MLlib parameter names."""
        return {
            "maxBins": self.max_bins,
            "maxDepth": self.max_depth,
            "numTrees": self.num_trees,
        }


DEFAULT_SETTINGS = ForestSettings()

# Default grid search values for maxBins and maxDepth.
GRID_BINS = (25, 50, 75)
GRID_DEPTHS = (4, 6, 8)


def build_settings_grid(
    bins: Sequence[int] = GRID_BINS,
    depths: Sequence[int] = GRID_DEPTHS,
    num_trees: int = DEFAULT_SETTINGS.num_trees,
) -> tuple[ForestSettings, ...]:
    """Build settings for every combination of ``bins`` and ``depths``."""
    return tuple(
        ForestSettings(n_bins, depth, num_trees) for n_bins in bins for depth in depths
    )


DEFAULT_GRID = build_settings_grid()


@dataclass(frozen=True)
class MemoryPlan:
    """Caching and concurrency settings that fit executor storage memory. The model is unaffected.

    For each forest, MLlib caches its own binned copy of every row with one count per tree, and
    scans it once per level. Caching node ids avoids traversing from the root, but uses up to
    four times the memory and is slower overall once it spills to disk.
    """

    remember_nodes: bool
    forests_at_once: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        row_count: int,
        roles: ColumnRoles,
        settings: ForestSettings,
        alone: bool = False,
    ) -> "MemoryPlan":
        """Plan memory use for training forests with ``settings`` on ``row_count`` rows.

        If ``alone`` is true, a deep forest may cache node ids in the memory otherwise reserved
        for a second concurrent forest.
        """
        budget_per_row = int(FOREST_MEMORY_FRACTION * storage_memory(spark)) // max(
            row_count, 1
        )
        # Bytes per row: arrays of 32-bit values plus JVM object headers.
        tree_array_bytes = 16 + 4 * settings.num_trees
        base_bytes = 80 + 4 * len(roles.features) + tree_array_bytes
        bytes_with_node_ids = base_bytes + _CACHED_LEVELS * tree_array_bytes
        # Prefer a second concurrent forest over node id caching: it keeps cores busy between levels.
        target_concurrency = 1 if alone and settings.max_depth > _SHALLOW_DEPTH else 2
        cache_node_ids = target_concurrency * bytes_with_node_ids <= budget_per_row
        return cls(
            cache_node_ids,
            max(
                budget_per_row
                // (bytes_with_node_ids if cache_node_ids else base_bytes),
                1,
            ),
        )


def filter_labelled_rows(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the rows with a non-null label."""
    return rows.filter(column(roles.label).isNotNull())


class TrainingSet(ExitStack):
    """Context manager that caches one min-max scaled vector per labelled row for repeated fits.

    The rows must contain exactly two classes. Pass ``labels`` and ``row_count`` if already known.
    Set ``alone=False`` when training several forests concurrently.
    """

    def __init__(
        self,
        rows: DataFrame,
        roles: ColumnRoles,
        labels: LabelIndex | None = None,
        row_count: int | None = None,
        alone: bool = True,
    ):
        super().__init__()
        if not roles.features:
            raise ValueError("no column is left to learn from")
        rows = filter_labelled_rows(rows, roles)
        self.labels = labels or LabelIndex.fit_two_classes(rows, roles.label)
        self.encoder = FeatureEncoder.fit(rows, roles)

        self._alone = alone
        self._row_count = row_count or rows.count()
        max_partitions = math.ceil(self._row_count / MIN_ROWS_PER_TASK)
        n_partitions = min(max_partitions, get_shuffle_partitions(rows.sparkSession))
        repartitioned_df = self._encode(rows).repartition(n_partitions)
        # MLlib samples by row position, so a recomputed partition must have the same row order.
        self.vectors = self._cache(
            repartitioned_df.sortWithinPartitions(*repartitioned_df.columns)
        )

    def vectors_of(self, rows: DataFrame) -> DataFrame:
        """Encode and cache additional ``rows``, dropping those with a null or unseen label."""
        return self._cache(self._encode(rows).filter(F.col(LABEL_COLUMN).isNotNull()))

    def fit(self, settings: ForestSettings, seed: int = DEFAULT_SEED) -> "Classifier":
        """Train an MLlib random forest on the cached vectors."""
        spark = self.vectors.sparkSession
        plan = MemoryPlan.of(
            spark, self._row_count, self.encoder.roles, settings, self._alone
        )
        estimator = RandomForestClassifier(
            featuresCol=VECTOR_COLUMN,
            labelCol=LABEL_COLUMN,
            rawPredictionCol=VOTES_COLUMN,
            probabilityCol="",
            predictionCol="",
            seed=seed,
            cacheNodeIds=plan.remember_nodes,
            **settings.as_params(),
        )
        return Classifier(
            self.encoder, self.labels, settings, estimator.fit(self.vectors)
        )

    def _encode(self, rows: DataFrame) -> DataFrame:
        label = self.labels.encode(column(self.encoder.roles.label)).cast("double")
        indexed_label = label.alias(LABEL_COLUMN, metadata=_BINARY_LABEL_METADATA)
        return self.encoder.encode(rows).select(*self.encoder.slots, indexed_label)

    def _cache(self, encoded_df: DataFrame) -> DataFrame:
        vectors = self.encoder.pack(encoded_df, VECTOR_COLUMN)
        # Caching is lazy, but uses the Spark configuration in effect when persist() is called.
        with _PLANNING_LOCK, default_settings(
            vectors.sparkSession, _CODEGEN_LIMIT_CONF
        ):
            vectors.persist()
        self.callback(vectors.unpersist)
        return vectors


@dataclass(frozen=True)
class Classifier:
    """A fitted random forest with the feature encoder and label index needed for scoring."""

    encoder: FeatureEncoder
    label_index: LabelIndex
    settings: ForestSettings
    forest: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        roles: ColumnRoles,
        settings: ForestSettings = DEFAULT_SETTINGS,
        seed: int = DEFAULT_SEED,
    ) -> "Classifier":
        """Learn from all labelled ``rows``, which must hold exactly two classes."""
        with TrainingSet(rows, roles) as training_set:
            return training_set.fit(settings, seed)

    @property
    def labels(self) -> tuple[str, ...]:
        """The two labels as strings. Index 0 is the majority class in the training data."""
        return self.label_index.labels

    def score(self, rows: DataFrame) -> DataFrame:
        """Add prediction columns to ``rows``. Any label column is ignored.

        ``votes_0`` and ``votes_1`` are the raw predictions per class, summed over all trees, and
        ``probability_0`` and ``probability_1`` are their normalized values. ``prediction`` is the
        class index with more votes (0 on a tie), and ``predicted_label`` is its label.
        """
        scored_df = self.forest.transform(self.encoder.assemble(rows, VECTOR_COLUMN))
        scored_df = scored_df.withColumn(VOTES_COLUMN, vector_to_array(VOTES_COLUMN))

        votes = F.col(VOTES_COLUMN)[0], F.col(VOTES_COLUMN)[1]
        prediction = (votes[1] > votes[0]).cast("int")
        output_columns = {
            "votes_0": votes[0],
            "votes_1": votes[1],
            "probability_0": votes[0] / (votes[0] + votes[1]),
            "probability_1": votes[1] / (votes[0] + votes[1]),
            "prediction": prediction,
            "predicted_label": self.label_index.decode(prediction),
        }
        return scored_df.withColumns(output_columns).drop(VOTES_COLUMN, VECTOR_COLUMN)

    def auc(self, vectors: DataFrame) -> float:
        """Compute exact ROC AUC on :meth:`TrainingSet.vectors_of` output with both classes."""
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=VOTES_COLUMN, labelCol=LABEL_COLUMN, numBins=0
        )
        return evaluator.evaluate(self.forest.transform(vectors))

    def probability_of(self, label: str | None = None) -> Column:
        """Return the probability column for ``label`` in the output of :meth:`score`.

        The default is the label that sorts last, such as ``'1'``, ``'yes'`` or ``'true'``.
        """
        label = max(self.labels) if label is None else label
        if label not in self.labels:
            raise ValueError(f"the labels are {self.labels}, not {label!r}")
        return F.col(f"probability_{self.labels.index(label)}")

    def importances(self) -> dict[str, float]:
        """Return the normalized Gini importance of each feature, in slot order."""
        importances = self.forest.featureImportances.toArray().tolist()
        return dict(zip(self.encoder.roles.features, importances, strict=True))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        self.encoder.save(spark, f"{path}/encoder")
        self.forest.save(f"{path}/forest")
        metadata = {"labels": self.labels, "settings": asdict(self.settings)}
        write_json(spark, f"{path}/classifier.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/classifier.json")
        return cls(
            FeatureEncoder.load(spark, f"{path}/encoder"),
            LabelIndex(tuple(metadata["labels"])),
            ForestSettings(**metadata["settings"]),
            RandomForestClassificationModel.load(f"{path}/forest"),
        )
