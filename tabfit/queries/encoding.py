"""Queries that index categories and labels, scale numeric columns and assemble feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.ml.features import FeatureEncoder
from tabfit.operators.frequencies import category_counts
from tabfit.operators.indexing import CategoryIndex, LabelIndex, rank_categories
from tabfit.operators.scaling import Ranges
from tabfit.operators.splits import split_by_marker, union_with_marker
from tabfit.plans.any_table import vectorise
from tabfit.plans.preparation import infer_model_roles, build_model_table
from tabfit.queries.common import (
    SURVEY_ANSWER_TYPES,
    SURVEY_CATEGORICAL_COLUMNS,
    SURVEY_BOOLEAN_TYPES,
    SURVEY_ID_COLUMNS,
    SURVEY_LABEL_COLUMN,
    SURVEY_NUMERIC_TYPES,
    SURVEY_DATETIME_COLUMNS,
    PASSENGER_NUMERIC_COLUMNS,
    sql_impute_columns,
    sql_unpivot,
    sql_union_per_column,
    sql_nan_to_null,
)
from tabfit.queries.features import PREPARE_MODEL_TABLE_SQL
from tabfit.queries.splitting import COMBINE_UNLABELLED_TEST_SQL
from tabfit.sources.tables import read_table

INDEXED_COLUMNS = ("sex", "embarked", "cabin", "ticket")


def _sql_category_index(table: str, columns: tuple[str, ...]) -> str:
    return f"""
    SELECT column_name, column_value AS category, count(*) AS row_count,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) - 1
               AS category_index
    FROM ({sql_unpivot(table, columns)}) WHERE column_value IS NOT NULL GROUP BY 1, 2
    """


def fit_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical survey column by descending frequency."""
    surveys_df = read_table(spark, data_dir, "voyage_surveys")
    return rank_categories(category_counts(surveys_df, SURVEY_CATEGORICAL_COLUMNS))


FIT_CATEGORY_INDEX_SQL = _sql_category_index(
    "voyage_surveys", SURVEY_CATEGORICAL_COLUMNS
)


def apply_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode training and test rows with a category index fitted on the training set."""
    train_df, test_df = (
        read_table(spark, data_dir, name).select("passenger_id", *INDEXED_COLUMNS)
        for name in ("passengers_train", "passengers_test")
    )
    indexed_df = CategoryIndex.fit(train_df, INDEXED_COLUMNS).apply(
        union_with_marker(train_df, test_df)
    )
    return indexed_df.select(
        "mark", "passenger_id", *(f"{name}_index" for name in INDEXED_COLUMNS)
    )


_CATEGORY_INDEX_EXPRS = ",\n".join(
    f"""coalesce(
        (SELECT category_index FROM known WHERE column_name = '{name}' AND category = {name}),
        (SELECT count(*) FROM known WHERE column_name = '{name}')) AS {name}_index"""
    for name in INDEXED_COLUMNS
)
APPLY_CATEGORY_INDEX_SQL = f"""
WITH known AS ({_sql_category_index("passengers_train", INDEXED_COLUMNS)})
SELECT mark, passenger_id, {_CATEGORY_INDEX_EXPRS} FROM ({COMBINE_UNLABELLED_TEST_SQL})
"""


def index_and_decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each non-null survey label as a class index and decode it back to a string."""
    surveys_df = read_table(spark, data_dir, "voyage_surveys").filter(
        F.col(SURVEY_LABEL_COLUMN).isNotNull()
    )
    label_index = LabelIndex.fit(surveys_df, SURVEY_LABEL_COLUMN)
    indexed_df = surveys_df.select(
        "response_id",
        label_index.encode(F.col(SURVEY_LABEL_COLUMN)).alias("label_index"),
    )
    return indexed_df.withColumn(
        "decoded_label", label_index.decode(F.col("label_index"))
    )


INDEX_AND_DECODE_LABEL_SQL = f"""
SELECT response_id, category_index::int AS label_index, would_return AS decoded_label
FROM voyage_surveys JOIN ({_sql_category_index("voyage_surveys", (SURVEY_LABEL_COLUMN,))})
    ON would_return = category
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the test set's numeric columns using ranges fitted on the training set."""
    ranges = Ranges.fit(
        read_table(spark, data_dir, "passengers_train"), PASSENGER_NUMERIC_COLUMNS
    )
    scaled_columns = [
        ranges.scaled(name).alias(f"{name}_scaled")
        for name in PASSENGER_NUMERIC_COLUMNS
    ]
    return read_table(spark, data_dir, "passengers_test").select(
        "passenger_id", *scaled_columns
    )


def _sql_minmax_scale(name: str) -> str:
    value_expr = sql_nan_to_null(name)
    min_expr, max_expr = (
        f"(SELECT {agg_func}({value_expr}) FROM passengers_train)"
        for agg_func in ("min", "max")
    )
    return f"""CASE WHEN {value_expr} IS NULL THEN NULL WHEN {min_expr} = {max_expr} THEN 0.5
                    ELSE ({value_expr} - {min_expr}) / ({max_expr} - {min_expr}) END AS {name}_scaled"""


MINMAX_SCALE_SQL = f"""
SELECT passenger_id, {", ".join(map(_sql_minmax_scale, PASSENGER_NUMERIC_COLUMNS))} FROM passengers_test
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled feature vector of each prepared test passenger, one row per feature."""
    prepared_df = build_model_table(
        read_table(spark, data_dir, "passengers_train"),
        read_table(spark, data_dir, "passengers_test"),
    )
    train_df, _ = split_by_marker(prepared_df)
    encoder = FeatureEncoder.fit(train_df, infer_model_roles(prepared_df), scale=False)
    _, test_vectors_df = split_by_marker(encoder.assemble(prepared_df))
    return encoder.unpack(test_vectors_df, "passenger_id")


_CATEGORICAL_FEATURES = ("sex", "cabin", "embarked", "title", "mother", "family")
_NUMERIC_FEATURES = (*PASSENGER_NUMERIC_COLUMNS, "family_size")
_DROPPED_COLUMNS_SUBQUERY = sql_union_per_column(
    ("sex", "cabin", "embarked", "pclass", "sibsp", "parch"),
    "SELECT '{c}' FROM prepared HAVING count({c}) = 0",
)
ASSEMBLE_FEATURES_SQL = f"""
WITH prepared AS ({PREPARE_MODEL_TABLE_SQL}),
train AS (SELECT * FROM prepared WHERE mark = 'train'),
test AS (SELECT * FROM prepared WHERE mark = 'test'),
known AS ({_sql_category_index("train", _CATEGORICAL_FEATURES)}),
cells AS ({sql_unpivot("test", _CATEGORICAL_FEATURES + _NUMERIC_FEATURES, "passenger_id")})
SELECT passenger_id,
       (dense_rank() OVER (ORDER BY list_position({list(_CATEGORICAL_FEATURES + _NUMERIC_FEATURES)}, c.column_name))
           - 1)::int AS slot,
       c.column_name AS feature_name,
       CASE WHEN c.column_name IN {_NUMERIC_FEATURES} THEN try_cast(column_value AS double)
            ELSE coalesce(category_index,
                          (SELECT count(*) FROM known WHERE column_name = c.column_name))
       END AS feature_value
FROM cells c LEFT JOIN known k ON k.column_name = c.column_name AND category = column_value
WHERE c.column_name NOT IN ({_DROPPED_COLUMNS_SUBQUERY})
"""


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled feature vector of each survey response, one row per feature."""
    surveys_df = read_table(spark, data_dir, "voyage_surveys")
    vectors_df, encoder = vectorise(
        surveys_df,
        SURVEY_LABEL_COLUMN,
        exclude=[*SURVEY_ID_COLUMNS, *SURVEY_DATETIME_COLUMNS, "remarks"],
    )
    return encoder.unpack(vectors_df, "response_id").withColumnRenamed(
        "feature_value", "scaled_value"
    )


_SURVEY_FEATURES = (
    *SURVEY_CATEGORICAL_COLUMNS,
    *SURVEY_NUMERIC_TYPES,
    *SURVEY_BOOLEAN_TYPES,
)
_SURVEY_NUMERIC_SUBQUERY = sql_union_per_column(
    SURVEY_NUMERIC_TYPES | SURVEY_BOOLEAN_TYPES,
    f"SELECT response_id, '{{c}}', {sql_nan_to_null('{c}')} AS x FROM filled WHERE x IS NOT NULL",
)
SCALED_FEATURE_VECTORS_SQL = f"""
WITH filled AS (
    SELECT response_id, {sql_impute_columns(SURVEY_ANSWER_TYPES, "voyage_surveys")} FROM voyage_surveys
), encoded AS (
    SELECT response_id, c.column_name AS feature_name, category_index::double AS x
    FROM ({sql_unpivot("filled", SURVEY_CATEGORICAL_COLUMNS, "response_id")}) c
    JOIN ({_sql_category_index("filled", SURVEY_CATEGORICAL_COLUMNS)}) k
        ON k.column_name = c.column_name AND category = column_value
    UNION ALL
    {_SURVEY_NUMERIC_SUBQUERY}
)
SELECT response_id,
       (dense_rank() OVER (ORDER BY list_position({list(_SURVEY_FEATURES)}, feature_name)) - 1)::int
           AS slot,
       feature_name,
       coalesce((x - min(x) OVER feature) / nullif(max(x) OVER feature - min(x) OVER feature, 0),
                0.5) AS scaled_value
FROM encoded WINDOW feature AS (PARTITION BY feature_name)
"""
