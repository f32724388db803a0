"""The model as plain, unfitted MLlib objects, for callers who want to change it.

The stages are MLlib's own, so a fitted model is saved and loaded by MLlib. Its indexer keeps every
vocabulary in memory, so exclude ids and free text; ``ml.forest`` has no such limit.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    IndexToString,
    MinMaxScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tabfit.functions.hashing import DEFAULT_SEED
from tabfit.ml.forest import DEFAULT_SETTINGS, GRID_BINS, GRID_DEPTHS, ForestSettings
from tabfit.ml.validation import DEFAULT_PARALLELISM
from tabfit.operators.schema import ColumnRoles
from tabfit.operators.splits import DEFAULT_FOLDS

LABEL_INDEX_COLUMN = "label_index"
SCALED_FEATURES_COLUMN = "scaled_features"


class LabelDecoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns from the fitted label indexer how to turn ``prediction`` into ``predicted_label``."""

    def _fit(self, dataset: DataFrame) -> IndexToString:
        labels = dataset.schema[LABEL_INDEX_COLUMN].metadata["ml_attr"]["vals"]
        if len(labels) != 2:
            raise ValueError(
                f"the label must have exactly two classes, not {len(labels)}"
            )
        return IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=labels
        )


class TunablePipeline(Pipeline):
    """A pipeline whose stages before the first tuned one are fitted once for all settings."""

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, PipelineModel]]:
        """Each setting's position and model, from an iterator that threads may share."""
        stages = self.getStages()
        positions = {stage.uid: position for position, stage in enumerate(stages)}
        # A parameter of no listed stage may belong to one nested in any, so nothing is shared.
        tuned = [
            positions.get(param.parent, 0) for params in paramMaps for param in params
        ]
        first_tuned = min(tuned, default=0)
        shared = Pipeline(stages=stages[:first_tuned]).fit(dataset)
        rest = Pipeline(stages=stages[first_tuned:])
        fits = rest.fitMultiple(shared.transform(dataset), paramMaps)
        return map(
            lambda fit: (fit[0], PipelineModel([*shared.stages, *fit[1].stages])), fits
        )


def build_pipeline(
    schema: StructType,
    label: str,
    exclude: Collection[str] = (),
    bins: Sequence[int] = GRID_BINS,
    depths: Sequence[int] = GRID_DEPTHS,
    *,
    settings: ForestSettings = DEFAULT_SETTINGS,
    folds: int = DEFAULT_FOLDS,
    fold_column: str = "",
    seed: int = DEFAULT_SEED,
) -> tuple[Pipeline, CrossValidator]:
    """Stages that index, assemble, scale, classify and decode, and a tuner around them.

    Either is fitted to labelled rows without gaps in their numbers. The tuner goes by the exact
    area under ROC of the indexed label, which is right whichever class is the majority. Its folds
    are random unless ``fold_column`` names them. No job runs here.
    """
    roles = ColumnRoles.of_schema(schema, label, {*exclude, fold_column})
    indexes = [f"{name}_index" for name in roles.categorical]
    categories = StringIndexer(
        inputCols=roles.categorical, outputCols=indexes, handleInvalid="keep"
    )
    forest = RandomForestClassifier(**settings.as_params(), seed=seed)
    stages = [
        *([categories] if indexes else []),
        StringIndexer(inputCol=label, outputCol=LABEL_INDEX_COLUMN),
        VectorAssembler(inputCols=[*indexes, *roles.numeric], outputCol="features"),
        MinMaxScaler(inputCol="features", outputCol=SCALED_FEATURES_COLUMN),
        forest,
        LabelDecoder(),
    ]
    tuner = CrossValidator(
        estimator=TunablePipeline(stages=stages),
        evaluator=BinaryClassificationEvaluator(labelCol=LABEL_INDEX_COLUMN, numBins=0),
        numFolds=folds,
        foldCol=fold_column,
        parallelism=DEFAULT_PARALLELISM,
        seed=seed,
    )
    replace_classifier(tuner, forest, {"maxBins": bins, "maxDepth": depths})
    return tuner.getEstimator(), tuner


def add_feature(pipeline: Pipeline, stage: Estimator | Transformer, name: str) -> None:
    """Run ``stage`` before the features are assembled, and append its column ``name`` to them."""
    *before, assembler, scaler, classifier, decoder = pipeline.getStages()
    assembler.setInputCols([*assembler.getInputCols(), name])
    pipeline.setStages([*before, stage, assembler, scaler, classifier, decoder])


def replace_classifier(
    tuner: CrossValidator, classifier: Estimator, grid: Mapping[str, Sequence]
) -> None:
    """Put ``classifier`` into the tuner's pipeline, and tune the parameters that ``grid`` names.

    Of settings that tie, the one that is listed first wins.
    """
    pipeline = tuner.getEstimator()
    builder = ParamGridBuilder()
    *before, _, decoder = pipeline.getStages()
    classifier.setFeaturesCol(SCALED_FEATURES_COLUMN).setLabelCol(LABEL_INDEX_COLUMN)
    pipeline.setStages([*before, classifier, decoder])
    for name, values in grid.items():
        builder.addGrid(classifier.getParam(name), values)
    tuner.setEstimatorParamMaps(builder.build())


def probability_of(model: PipelineModel, label: str) -> Column:
    """The chance of ``label`` in the rows that a fitted pipeline returns."""
    return vector_to_array("probability")[model.stages[-1].getLabels().index(label)]
