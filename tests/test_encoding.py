"""Tests for category and label indexing, scaling and feature vector assembly."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabfit.ml.features import FeatureEncoder
from tabfit.operators.indexing import MAX_INLINE_BYTES, CategoryIndex, LabelIndex
from tabfit.operators.scaling import Ranges
from tabfit.operators.schema import ColumnRoles
from tabfit.plans.preparation import PreparedPair
from tabfit.streaming.runtime import StreamConfig, append_to_parquet
from tests.support import (
    assert_rows,
    count_jobs,
    data_dir,
    read_passenger_tables,
    collect_sorted_rows,
)


def test_unseen_and_null_categories_are_indexed_last(table):
    train_df = table(
        "x string, empty string",
        [(value, None) for value in ("c", "c", "b", "a", None)],
    )
    test_df = table(
        "x string, empty string",
        [(value, value) for value in ("c", "a", "b", "z", None)],
    )
    indexed_df = (
        CategoryIndex.fit(train_df, train_df.columns).apply(test_df).drop("empty")
    )
    assert_rows(
        indexed_df, [("c", 0, 0), ("a", 1, 0), ("b", 2, 0), ("z", 3, 0), (None, 3, 0)]
    )


def test_large_vocabularies_are_not_inlined_and_can_be_saved(
    spark, as_if_large, tmp_path
):
    id_col = F.col("id")
    df = spark.range(6000).select(
        id_col,
        F.when(id_col < 4000, F.format_string("%04d", id_col))
        .otherwise("hot")
        .alias("many"),
        F.when(id_col == 0, F.repeat(F.lit("x"), MAX_INLINE_BYTES + 1)).alias("long"),
        F.lit("one").alias("few"),
    )
    index = CategoryIndex.fit(df.filter(id_col != 3999), ["many", "long", "few"])
    assert index.inline == {"few": ["one"]}

    index.save(spark, str(tmp_path))
    indexed_df = CategoryIndex.load(spark, str(tmp_path)).apply(df)
    expected = [(n, n + 1 if n < 4000 else 0, min(n, 1), 0) for n in range(6000)]
    assert_rows(
        indexed_df.select("id", "many_index", "long_index", "few_index"), expected
    )


def test_large_vocabulary_indexing_is_lazy_and_supports_streaming(
    spark, as_if_large, tmp_path
):
    df = spark.range(4500).selectExpr(
        "id", "if(id < 3000, string(id), 'hot') a", "string(nullif(id % 1500, 0)) b"
    )
    index = CategoryIndex.fit(df, ["a", "b"])
    assert [len(index.profiles[name].hot_hashes) for name in "ab"] == [1, 0]
    assert count_jobs(spark, lambda: index.apply(df)) == 0

    df.write.parquet(f"{tmp_path}/feed")
    indexed_stream = index.apply(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/feed")
    )
    config = StreamConfig(f"{tmp_path}/checkpoint")
    append_to_parquet(indexed_stream, f"{tmp_path}/out", config).awaitTermination()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"), collect_sorted_rows(index.apply(df))
    )
    assert index.apply(df).filter("a_index = 0").count() == 1500


def test_majority_label_gets_index_0(table):
    df = table("y int", [(1,), (1,), (0,), (None,)])
    label_index = LabelIndex.fit_two_classes(df, "y")
    encoded_label = label_index.encode(df.y)
    expected = [(1, 0, "1"), (1, 0, "1"), (0, 1, "0"), (None, None, None)]
    assert_rows(
        df.select("y", encoded_label, label_index.decode(encoded_label)), expected
    )


@pytest.mark.parametrize("classes", [0, 1, 3, 5000])
def test_label_index_requires_exactly_two_classes(spark, classes):
    with pytest.raises(ValueError, match="'id'"):
        LabelIndex.fit_two_classes(spark.range(classes), "id")


def test_scaling_neither_clips_nor_divides_by_zero(table):
    schema = "wide int, constant double, empty double"
    train_df = table(schema, [(0, 7.0, None), (10, math.nan, math.nan)])
    ranges = Ranges.fit(train_df, train_df.columns)
    test_df = table(schema, [(20, 9.0, 1.0), (-5, math.nan, None), (None, None, None)])
    scaled_df = test_df.select([ranges.scaled(name) for name in test_df.columns])
    assert_rows(scaled_df, [(2.0, 0.5, None), (-0.5, None, None), (None, None, None)])


@pytest.mark.parametrize("gap", [None, math.nan])
@pytest.mark.parametrize("scale", [True, False])
def test_missing_numeric_value_raises_with_column_name(table, gap, scale):
    df = table("y int, height double", [(0, 1.0), (1, gap)])
    encoder = FeatureEncoder.fit(df, ColumnRoles.of(df, "y"), scale)
    with pytest.raises(PySparkException, match="'height' is null or NaN"):
        encoder.assemble(df).collect()


def test_encoder_fit_evaluates_category_once_per_row(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def get_category(row_id):
        udf_calls.add(1)
        return ("a", "b", None)[row_id % 3]

    df = spark.range(30).select(
        "id", get_category("id").alias("kind"), (F.col("id") < 9).alias("y")
    )
    encoder = FeatureEncoder.fit(df, ColumnRoles.of(df, "y"))
    assert list(encoder.ranges.by_column.values()) == [[0, 2], [0, 29]]
    assert udf_calls.value == 30


@pytest.mark.parametrize(
    ("values", "expected"),
    [([], []), ([None], [[0, 0]]), (["", "a"], [[0, 1]]), (["", "a", None], [[0, 2]])],
)
def test_index_range_includes_null_only_if_seen_in_training(table, values, expected):
    df = table("y int, kind string", [(0, value) for value in values])
    encoder = FeatureEncoder.fit(df, ColumnRoles.of(df, "y"))
    assert list(encoder.ranges.by_column.values()) == expected


def test_feature_vectors_match_mllib_pipeline(spark):
    train_df, test_df = read_passenger_tables(
        spark, data_dir("sf0.001"), "train", "test"
    )
    prepared = PreparedPair.of(train_df, test_df)
    roles = prepared.roles
    index_cols = [f"{name}_index" for name in roles.categorical]
    stages = [
        StringIndexer(
            inputCols=roles.categorical, outputCols=index_cols, handleInvalid="keep"
        ),
        VectorAssembler(inputCols=[*index_cols, *roles.numeric], outputCol="unscaled"),
        MinMaxScaler(inputCol="unscaled", outputCol="features"),
    ]
    mllib_df = Pipeline(stages=stages).fit(prepared.train).transform(prepared.test)
    actual_df = FeatureEncoder.fit(prepared.train, roles).assemble(prepared.test)

    comparison_cols = ["passenger_id", F.posexplode(vector_to_array("features"))]
    assert_rows(
        actual_df.select(comparison_cols),
        collect_sorted_rows(mllib_df.select(comparison_cols)),
    )
