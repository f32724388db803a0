"""Tests for stored tables, the shared scratch directory and table maintenance jobs."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabfit.core.workspace import new_scratch_path, get_scratch_dir
from tabfit.ml.forest import ForestSettings
from tabfit.operators.summary import compute_column_statistics
from tabfit.plans import maintenance
from tabfit.sources import stored
from tabfit.sources.stored import KeyedTable, StoredTable
from tabfit.sources.tables import read_table
from tests.support import (
    assert_rows,
    data_dir,
    read_passenger_tables,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_scratch_dir_has_no_local_fallback_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_reading_missing_table_raises(store):
    assert not store.exists()
    with pytest.raises(FileNotFoundError, match="no table"):
        store.read()


def test_replace_is_atomic_and_readers_keep_their_snapshot(spark, store):
    store.replace(spark.range(3))
    snapshot_df = store.read()
    failing_expr = F.when(snapshot_df.id < 2, 9).otherwise(
        F.raise_error("stopped halfway")
    )
    with pytest.raises(PySparkException, match="stopped halfway"):
        store.replace(snapshot_df.withColumn("id", failing_expr))
    assert_rows(store.read(), [(0,), (1,), (2,)])

    store.replace(snapshot_df.filter("id > 1"))
    assert_rows(store.read(), [(2,)])
    assert snapshot_df.count() == 3


def test_upserts_are_idempotent_and_order_independent(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MERGE_WIDTH", 2)
    schema = "key int, version int, value string"
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    keyed_table.replace(table(schema, [(1, None, "start"), (2, None, "start")]))
    [base_dir] = keyed_table.folders()

    for change in [
        (1, 5, None),
        (1, 4, "late"),
        (3, 1, "new"),
        (1, 5, None),
        (3, 2, "newer"),
    ]:
        keyed_table.upsert(table(schema, [change]).select("value", "version", "key"))
    expected = [(1, 5, None), (2, None, "start"), (3, 2, "newer")]
    assert_rows(keyed_table.read(), expected)
    assert keyed_table.folders()[0] == base_dir and len(keyed_table.folders()) <= 3

    keyed_table.compact()
    assert_rows(keyed_table.read(), expected)
    assert "Exchange" not in get_physical_plan(keyed_table.read())


def test_compaction_is_deferred_until_deltas_are_large(spark, tmp_path):
    def make_versioned_df(version, num_rows):
        return spark.range(num_rows).selectExpr(
            "nullif(id, 0) AS key", f"{version} AS version", "md5(string(id)) AS value"
        )

    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    keyed_table.replace(make_versioned_df(1, 20_000))
    keyed_table.absorb(make_versioned_df(2, 10))
    assert len(keyed_table.folders()) == 2
    assert_rows(keyed_table.read().groupBy("version").count(), [(1, 19_990), (2, 10)])
    assert "LeftAnti, BuildRight" in get_physical_plan(keyed_table.read())

    keyed_table.absorb(make_versioned_df(3, 9000))
    assert len(keyed_table.folders()) == 1
    assert_rows(keyed_table.read().groupBy("version").count(), [(1, 11_000), (3, 9000)])


def test_merge_rewrites_only_files_with_matching_keys(spark, table, store):
    store.replace(
        spark.range(0, 40, numPartitions=4).selectExpr("id", "'old' AS value")
    )
    original_files = set(store.read().inputFiles())
    merged_df = store.merge(
        table("value string, id int", [(None, 3), ("new", 77)]), "id"
    )
    unchanged_rows = [(key, "old", "kept") for key in range(40) if key != 3]
    assert_rows(
        merged_df, [*unchanged_rows, (3, None, "replaced"), (77, "new", "inserted")]
    )
    assert len(original_files & set(store.read().inputFiles())) == 3

    merged_df = store.merge(table("id int, value string", [(78, "newer")]), "id")
    assert_rows(
        merged_df,
        [
            *unchanged_rows,
            (3, None, "kept"),
            (77, "new", "kept"),
            (78, "newer", "inserted"),
        ],
    )
    assert_rows(store.read(), collect_sorted_rows(merged_df.drop("merge_action")))


def test_merge_delivery_is_idempotent_and_rejects_schema_mismatch(
    spark, odd_tables, store
):
    updates_df = read_table(spark, odd_tables, "passengers_later")
    store.replace(read_table(spark, odd_tables, "passengers_train"))
    maintenance.merge_delivery(store, updates_df)
    first_merge_rows = collect_sorted_rows(store.read().drop("merge_action"))
    maintenance.merge_delivery(store, updates_df)
    assert_rows(store.read().drop("merge_action"), first_merge_rows)

    with pytest.raises(ValueError, match=r"\['cabin'\].*\['berth'\]"):
        maintenance.merge_delivery(
            store, updates_df.withColumnRenamed("cabin", "berth")
        )


def test_merge_reports_updates_only_labels_and_is_idempotent(spark, odd_tables, store):
    train_df = read_table(spark, odd_tables, "passengers_train")
    reports_df = read_table(spark, odd_tables, "outcome_reports")
    store.replace(train_df)

    audit_df = maintenance.merge_reports(store, reports_df)
    assert_rows(store.read(), collect_sorted_rows(audit_df.select(*train_df.columns)))
    assert_rows(
        store.read().drop("survived"), collect_sorted_rows(train_df.drop("survived"))
    )
    assert (
        maintenance.merge_reports(store, reports_df)
        .filter("NOT old_label <=> survived")
        .isEmpty()
    )
    assert (
        maintenance.apply_latest_labels(train_df, reports_df).columns
        == train_df.columns
    )


def test_add_to_summary_is_idempotent_and_does_not_reread_source_files(
    spark, table, tmp_path, store
):
    columns = ["n", "s"]
    first_batch_path = str(tmp_path / "first")
    table("n int, s string", [(1, "a"), (2, "a"), (None, "b")]).write.parquet(
        first_batch_path
    )
    maintenance.add_to_summary(
        store, spark.read.parquet(first_batch_path), columns, "first"
    )
    assert not any(first_batch_path in path for path in store.read().inputFiles())

    for _ in range(2):
        second_batch_df = table(
            "s string, n int", [("b", 6), ("b", None), (None, None)]
        )
        maintenance.add_to_summary(store, second_batch_df, columns, "second")
    expected = [("n", 6, 3, 3.0, None, 0), ("s", 6, 1, None, "b", 3)]
    assert_rows(compute_column_statistics(store.read(), columns), expected)


def test_refresh_predictions_replaces_only_rescored_rows(spark, store):
    train_df, test_df = read_passenger_tables(
        spark, data_dir("sf0.001"), "train", "test"
    )
    settings = ForestSettings(num_trees=5)
    should_rescore = F.col("passenger_id") % 2 == 0
    maintenance.refresh_predictions(store, train_df, test_df, settings)
    initial_predictions = collect_sorted_rows(
        store.read().select("passenger_id", "survived")
    )

    flipped_labels_df = train_df.withColumn("survived", 1 - F.col("survived"))
    maintenance.refresh_predictions(
        store, flipped_labels_df, test_df.filter(should_rescore), settings
    )
    is_changed = F.col("survived") != F.col("previous_prediction")
    expected = [
        (passenger_id, label, passenger_id % 2 == 0)
        for passenger_id, label in initial_predictions
    ]
    assert_rows(
        store.read().select("passenger_id", "previous_prediction", is_changed), expected
    )
