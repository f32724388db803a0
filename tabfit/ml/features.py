"""Feature encoding: category indexing, min-max scaling and vector assembly."""

import math
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.core.files import read_json, write_json
from tabfit.core.workspace import materialize
from tabfit.functions.columns import to_double, column, literal_array
from tabfit.operators.frequencies import to_category_counts, value_counts
from tabfit.operators.imputation import replace_inf_with_nan
from tabfit.operators.indexing import CategoryIndex
from tabfit.operators.scaling import MIDPOINT, Ranges
from tabfit.operators.schema import ColumnRoles, require_columns

FEATURES_COLUMN = "features"


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes each feature as a double, using indexes and ranges fitted on the training data.

    Ranges are fitted on finite values only. Scaling clips infinite values to the nearest bound.
    """

    roles: ColumnRoles
    categories: CategoryIndex
    ranges: Ranges | None

    @classmethod
    def fit(
        cls, df: DataFrame, roles: ColumnRoles, scale: bool = True
    ) -> "FeatureEncoder":
        """Fit the category indexes and, if ``scale`` is true, the feature ranges."""
        if not scale:
            return cls(roles, CategoryIndex.fit(df, roles.categorical), None)
        categories, index_ranges = _fit_category_index_and_ranges(df, roles)
        numeric_ranges = Ranges.fit(replace_inf_with_nan(df), roles.numeric)
        return cls(
            roles, categories, Ranges(index_ranges.by_column | numeric_ranges.by_column)
        )

    @property
    def slots(self) -> list[str]:
        """The names of the columns that :meth:`encode` adds, in vector order."""
        return list(_get_slot_names(self.roles).values())

    def encode(self, df: DataFrame) -> DataFrame:
        """Add one double column per feature. Categories may be null or unseen."""
        require_columns(df, self.roles.features)
        return self.categories.apply(df, _get_slot_names(self.roles)).withColumns(
            self._values
        )

    def pack(
        self, encoded_df: DataFrame, output_column: str = FEATURES_COLUMN
    ) -> DataFrame:
        """Replace the columns added by :meth:`encode` with a single MLlib vector.

        Numeric features must be imputed first: a null or NaN fails the job with an error that
        names the column.
        """
        values = F.array(*map(column, self.slots)).cast("array<double>")
        nan_position = F.array_position(column(output_column), math.nan).cast("int")
        nan_feature = F.element_at(
            literal_array(self.roles.features, "string"), nan_position
        )
        error = F.raise_error(
            F.format_string("the feature '%s' is null or NaN", nan_feature)
        )
        vector = F.when(nan_position > 0, error).otherwise(
            array_to_vector(column(output_column))
        )

        attributes = [
            {"idx": i, "name": name} for i, name in enumerate(self.roles.features)
        ]
        metadata = {
            "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(attributes)}
        }
        packed_df = encoded_df.withColumn(output_column, values).drop(*self.slots)
        return packed_df.withColumn(
            output_column, vector.alias(output_column, metadata=metadata)
        )

    def assemble(
        self, df: DataFrame, output_column: str = FEATURES_COLUMN
    ) -> DataFrame:
        """Encode the features and add them as a vector column."""
        return self.pack(self.encode(df), output_column)

    def unpack(self, assembled_df: DataFrame, key: str) -> DataFrame:
        """Explode vectors into ``key``, ``slot``, ``feature_name`` and ``feature_value`` rows."""
        values = F.posexplode(vector_to_array(F.col(FEATURES_COLUMN))).alias(
            "slot", "feature_value"
        )
        feature_name = F.get(
            literal_array(self.roles.features, "string"), F.col("slot")
        )
        return assembled_df.select(column(key), values).select(
            column(key), "slot", feature_name.alias("feature_name"), "feature_value"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a new directory."""
        self.categories.save(spark, f"{path}/categories")
        ranges = self.ranges and self.ranges.by_column
        write_json(
            spark,
            f"{path}/encoder.json",
            {"roles": asdict(self.roles), "ranges": ranges},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load an encoder written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/encoder.json")
        if metadata.get("edges"):
            raise ValueError(
                f"{path} holds a model of version 0.1 on binned numbers; fit it again"
            )
        roles = metadata["roles"]
        ranges = metadata["ranges"]
        return cls(
            ColumnRoles(
                roles["label"], tuple(roles["categorical"]), tuple(roles["numeric"])
            ),
            CategoryIndex.load(spark, f"{path}/categories"),
            None if ranges is None else Ranges(ranges),
        )

    @cached_property
    def _values(self) -> dict[str, Column]:
        source_columns = _get_slot_source_columns(self.roles)
        return {
            slot: self._value(source_columns[name])
            for name, slot in _get_slot_names(self.roles).items()
        }

    def _value(self, source_column: str) -> Column:
        if self.ranges is None:
            value = to_double(source_column)
        elif source_column in self.ranges.by_column:
            raw_value = to_double(source_column)
            clipped_inf = F.when(
                F.abs(raw_value) == math.inf, (raw_value > 0).cast("double")
            )
            value = clipped_inf.otherwise(self.ranges.scaled(source_column))
        else:
            # The feature had no values in training, so it carries no signal. Use a constant.
            return F.lit(MIDPOINT)
        return F.coalesce(value, F.lit(math.nan))


def _get_slot_names(roles: ColumnRoles) -> dict[str, str]:
    return {name: f"_slot_{position}" for position, name in enumerate(roles.features)}


def _get_slot_source_columns(roles: ColumnRoles) -> dict[str, str]:
    """Map each feature to its unscaled source column. Category indexes use the slot column."""
    return _get_slot_names(roles) | {name: name for name in roles.numeric}


def _fit_category_index_and_ranges(
    df: DataFrame, roles: ColumnRoles
) -> tuple[CategoryIndex, Ranges]:
    """Fit the category indexes and their ranges in one scan of the categorical columns.

    Each range runs from 0 to the last category index, plus one if the column contains nulls.
    """
    if not roles.categorical:
        return CategoryIndex.fit(df, ()), Ranges({})
    counts = materialize(value_counts(df, roles.categorical))
    categories = CategoryIndex.of_counts(to_category_counts(counts), roles.categorical)
    columns_with_nulls = {
        row.column_name for row in counts.filter(F.isnull("column_value")).collect()
    }

    slots = _get_slot_names(roles)
    cardinalities = {
        slots[name]: size + (name in columns_with_nulls)
        for name, size in categories.sizes.items()
    }
    return categories, Ranges(
        {slot: [0.0, count - 1.0] for slot, count in cardinalities.items() if count}
    )
