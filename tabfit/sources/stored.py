"""Updatable Parquet tables with snapshot isolation for readers and atomic commits."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabfit.core.files import Journal, get_size_in_bytes
from tabfit.functions.columns import column
from tabfit.operators.lookup import can_broadcast
from tabfit.operators.merge import KEPT, MERGE_ACTION_COLUMN, get_latest_per_key, upsert
from tabfit.operators.schema import require_same_columns

# Number of delta folders merged into one at each compaction tier.
MERGE_WIDTH = 16

# Compact a table once its deltas exceed this fraction of the base size, which bounds the
# amortized write cost per row.
COMPACTION_RATIO = 0.25


class StoredTable:
    """A table backed by the Parquet folders and files listed in its latest commit.

    Each write creates a new data folder, then commits it with one small metadata file. Data is
    never overwritten, so a write can read from the table it replaces, and an interrupted write
    leaves the table unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Journal(spark, f"{path}/commits")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return len(self._commits) > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commits.append(
                {"schema": schema.jsonValue(), "folders": [], "tags": []}
            )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        commit = self._latest()
        return self._scan(commit, commit["folders"])

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with ``rows``, recording ``tag`` in the same commit."""
        tags = self.tags() + ([] if tag is None else [tag])
        folders = [self._write(rows)]
        self._commits.append(
            {"schema": rows.schema.jsonValue(), "folders": folders, "tags": tags}
        )

    def merge(self, delivery: DataFrame, key: str) -> DataFrame:
        """Upsert ``delivery`` into the table, rewriting only the files that contain matching keys.

        Returns all rows of the merged table with their ``merge_action``.
        """
        commit = self._latest()
        target = self._scan(commit, commit["folders"])
        require_same_columns(stored=target, delivery=delivery)
        file_keys = target.select(
            column(key), F.col("_metadata.file_path").alias("_file")
        ).distinct()
        matched_files = (
            file_keys.join(delivery, key, "left_semi").select("_file").distinct()
        )
        files_to_rewrite = {
            _get_relative_path(file) for (file,) in matched_files.collect()
        }
        unchanged_files = sorted(
            set(map(_get_relative_path, target.inputFiles())) - files_to_rewrite
        )

        merged = upsert(self._scan(commit, sorted(files_to_rewrite)), delivery, key)
        schema = target.schema.toNullable().add(MERGE_ACTION_COLUMN, "string")
        folder = self._write(merged.to(schema))
        self._commits.append(commit | {"folders": [*unchanged_files, folder]})
        rewritten = self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")
        return (
            self._scan(commit, unchanged_files)
            .withColumn(MERGE_ACTION_COLUMN, F.lit(KEPT))
            .union(rewritten)
        )

    def tags(self) -> list[str]:
        """Return the tags of all committed writes, so reruns can skip completed work."""
        commit = self._commits.latest()
        return commit["tags"] if commit else []

    def folders(self) -> list[str]:
        """Return the active Parquet folders and files.

        Anything else under ``<path>/data`` is eligible for cleanup.
        """
        return [f"{self.path}/{folder}" for folder in self._latest()["folders"]]

    def _latest(self) -> dict:
        commit = self._commits.latest()
        if commit is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return commit

    def _scan(self, commit: dict, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _write(self, rows: DataFrame) -> str:
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        return folder


class KeyedTable(StoredTable):
    """A merge-on-read table that keeps the latest row per ``key``, as determined by ``order``.

    An upsert writes only the incoming rows, regardless of table size, and readers deduplicate by
    key. Upserts are therefore idempotent and order-independent, so a restarted stream can safely
    replay batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], order: Sequence[str]
    ):
        super().__init__(spark, path)
        self.key = key
        self.order = order

    def read(self) -> DataFrame:
        """Read the current snapshot.

        Unchanged rows are not shuffled if the changed keys are small enough to broadcast.
        """
        commit = self._latest()
        base_folders = commit["folders"][:1]
        delta_folders = commit["folders"][1:]
        base, deltas = super()._scan(commit, base_folders), super()._scan(
            commit, delta_folders
        )
        key = F.struct(*map(column, self.key))
        changed_keys = deltas.select(key.alias("_changed"))
        if not delta_folders or not can_broadcast(changed_keys.select("_changed.*")):
            return self._scan(commit, commit["folders"])
        unchanged_rows, matched_rows = (
            base.join(F.broadcast(changed_keys), key == F.col("_changed"), join_type)
            for join_type in ("left_anti", "left_semi")
        )
        return unchanged_rows.union(
            get_latest_per_key(matched_rows.union(deltas), self.key, self.order)
        )

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with the latest row per key in ``rows``."""
        super().replace(get_latest_per_key(rows, self.key, self.order), tag)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, superseding older stored rows with the same key."""
        commit = self._latest()
        schema = StructType.fromJson(commit["schema"]).toNullable()
        delta = get_latest_per_key(rows, self.key, self.order).to(schema)
        folders = [*commit["folders"], self._write(delta)]

        # Tiered compaction: merge every MERGE_WIDTH folders of a tier into one in the next tier.
        # This keeps both the folder count and write amplification low.
        upsert_count = tier_writes = commit.get("upserts", 0) + 1
        while tier_writes % MERGE_WIDTH == 0:
            folders[-MERGE_WIDTH:] = [
                self._write(self._scan(commit, folders[-MERGE_WIDTH:]))
            ]
            tier_writes //= MERGE_WIDTH
        self._commits.append(commit | {"folders": folders, "upserts": upsert_count})

    def absorb(self, rows: DataFrame) -> None:
        """Upsert a streaming micro-batch, then compact if ``COMPACTION_RATIO`` is exceeded."""
        self.upsert(rows)
        base_size, *delta_sizes = (
            get_size_in_bytes(self.spark, folder) for folder in self.folders()
        )
        if sum(delta_sizes) > COMPACTION_RATIO * base_size:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table into a single folder so it can be read without a shuffle."""
        commit = self._latest()
        super().replace(self._scan(commit, commit["folders"]))

    def _scan(self, commit: dict, folders: Sequence[str]) -> DataFrame:
        rows = super()._scan(commit, folders)
        return (
            get_latest_per_key(rows, self.key, self.order) if len(folders) > 1 else rows
        )


def _get_relative_path(file: str) -> str:
    """Return the table-relative path ``data/<folder>/<name>`` for a full file URI."""
    return "/".join(file.split("/")[-3:])
