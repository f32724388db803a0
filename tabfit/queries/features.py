"""Feature engineering queries for names, families and occupations, plus the model input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.core.literals import to_struct_type
from tabfit.functions.passengers import raw_title, surname, title_group
from tabfit.functions.text import remove_spaces
from tabfit.operators.comparison import count_by_split, compute_positive_rates
from tabfit.operators.lookup import join_lookup_table
from tabfit.operators.splits import split_by_marker, union_with_marker
from tabfit.plans.preparation import add_derived_features, build_model_table
from tabfit.queries.common import (
    PASSENGER_TYPES,
    sql_unpivot,
    sql_impute_column,
    sql_nan_to_null,
)
from tabfit.queries.splitting import COMBINE_UNLABELLED_TEST_SQL
from tabfit.sources.tables import read_table

MODEL_TABLE_SCHEMA = (
    "passenger_id bigint, label int, pclass int, sex string, age double, sibsp int, parch int, "
    "fare double, cabin string, embarked string, mark string, "
    "title string, mother string, family_size int, family string"
)
DISCRETE_FEATURES = (
    "pclass",
    "sex",
    "embarked",
    "title",
    "mother",
    "family_size",
    "family",
)

_RAW_TITLE_EXPR = (
    "string_split(string_split(replace(full_name, ' ', ''), ',')[2], '.')[1]"
)
_TITLE_EXPR = f"""
CASE WHEN {_RAW_TITLE_EXPR} IN ('Capt', 'Col', 'Major') THEN 'Officer'
     WHEN {_RAW_TITLE_EXPR} IN ('Jonkheer', 'Don', 'Sir') THEN 'Sir'
     WHEN {_RAW_TITLE_EXPR} IN ('Dr', 'Rev', 'Mr') THEN 'Mr'
     WHEN {_RAW_TITLE_EXPR} IN ('theCountess', 'Dona', 'Lady') THEN 'Lady'
     WHEN {_RAW_TITLE_EXPR} IN ('Mme', 'Ms', 'Mrs') THEN 'Mrs'
     WHEN {_RAW_TITLE_EXPR} IN ('Mlle', 'Miss') THEN 'Miss'
     WHEN {_RAW_TITLE_EXPR} = 'Master' THEN 'Master' END AS title
"""
_FAMILY_EXPRS = f"""
if(sex = 'female' AND {sql_nan_to_null("age")} > 18 AND parch > 0, 'True', 'False') AS mother,
sibsp + parch + 1 AS family_size,
if(sibsp + parch + 1 > 2, 'Family', 'No_Family') AS family
"""
DERIVED_FEATURE_EXPRS = f"{_TITLE_EXPR}, {_FAMILY_EXPRS}"


def parse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spaces from each name and extract the surname and raw title."""
    name = F.col("full_name")
    return read_table(spark, data_dir, "passengers_train").select(
        "passenger_id",
        remove_spaces(name).alias("compact_name"),
        surname(name).alias("surname"),
        raw_title(name).alias("raw_title"),
    )


PARSE_NAMES_SQL = f"""
SELECT passenger_id, replace(full_name, ' ', '') AS compact_name,
       string_split(compact_name, ',')[1] AS surname, {_RAW_TITLE_EXPR} AS raw_title
FROM passengers_train
"""


def recode_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each passenger's raw title to its title group."""
    train = read_table(spark, data_dir, "passengers_train")
    return add_derived_features(train).select("passenger_id", "title")


RECODE_TITLES_SQL = f"SELECT passenger_id, {_TITLE_EXPR} FROM passengers_train"


def title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw titles in the training and test sets; ``title`` is null for unmapped values."""
    train = read_table(spark, data_dir, "passengers_train").select("full_name")
    test = read_table(spark, data_dir, "passengers_test").select("full_name")
    titles = union_with_marker(train, test).withColumn(
        "raw_title", raw_title(F.col("full_name"))
    )
    return count_by_split(titles, ["raw_title"]).select(
        "raw_title",
        title_group(F.col("raw_title")).alias("title"),
        "train_count",
        "test_count",
    )


TITLE_COVERAGE_SQL = f"""
SELECT {_RAW_TITLE_EXPR} AS raw_title, {_TITLE_EXPR},
       count(*) FILTER (mark = 'train') AS train_count,
       count(*) FILTER (mark = 'test') AS test_count
FROM ({COMBINE_UNLABELLED_TEST_SQL}) GROUP BY 1, 2
"""


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each passenger's mother flag, family size and family bucket without imputation."""
    train = read_table(spark, data_dir, "passengers_train")
    return add_derived_features(train).select(
        "passenger_id", "mother", "family_size", "family"
    )


FAMILY_FEATURES_SQL = f"SELECT passenger_id, {_FAMILY_EXPRS} FROM passengers_train"


def recode_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each survey response's occupation to a sector by joining a lookup table."""
    surveys = read_table(spark, data_dir, "voyage_surveys")
    sectors = read_table(spark, data_dir, "occupation_groups")
    return join_lookup_table(surveys, sectors, "occupation").select(
        "response_id", "sector", "matched"
    )


RECODE_BY_LOOKUP_SQL = """
SELECT response_id, sector, g.occupation IS NOT NULL AS matched
FROM voyage_surveys v LEFT JOIN occupation_groups g ON v.occupation = g.occupation
"""


def prepare_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table with a fixed schema; columns dropped as too sparse are all null."""
    train = read_table(spark, data_dir, "passengers_train")
    test = read_table(spark, data_dir, "passengers_test")
    return build_model_table(train, test).to(to_struct_type(MODEL_TABLE_SCHEMA))


_CLEANED_ATTRIBUTE_EXPRS = ",\n".join(
    f"""CASE WHEN '{name}' IN ('age', 'fare') OR (SELECT 2 * count({name}) >= count(*) FROM stacked)
             THEN {sql_impute_column(name, sql_type, "stacked")} END AS {name}"""
    for name, sql_type in PASSENGER_TYPES.items()
)
PREPARE_MODEL_TABLE_SQL = f"""
WITH stacked AS ({COMBINE_UNLABELLED_TEST_SQL}),
cleaned AS (SELECT passenger_id, survived AS label, {_CLEANED_ATTRIBUTE_EXPRS}, mark FROM stacked)
SELECT * EXCLUDE (full_name, ticket), {DERIVED_FEATURE_EXPRS} FROM cleaned WHERE label IS NOT NULL
"""


def survival_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate for each value of the model table's low-cardinality features."""
    train, _ = split_by_marker(prepare_model_table(spark, data_dir))
    rates = compute_positive_rates(
        train, DISCRETE_FEATURES, is_positive=F.col("label") == 1
    )
    return rates.toDF(
        "feature_name", "feature_value", "row_count", "survivors", "survival_rate"
    )


SURVIVAL_BY_FEATURE_SQL = f"""
WITH train AS (SELECT * FROM ({PREPARE_MODEL_TABLE_SQL}) WHERE mark = 'train')
SELECT column_name AS feature_name, column_value AS feature_value, count(*) AS row_count,
       count(*) FILTER (label = 1) AS survivors, survivors / row_count AS survival_rate
FROM ({sql_unpivot("train", DISCRETE_FEATURES, "label")}) GROUP BY 1, 2
"""
