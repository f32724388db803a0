"""Zero-based category and label indexing by descending frequency, then ascending code point."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabfit.core.files import read_json, write_json
from tabfit.core.workspace import materialize
from tabfit.functions.columns import column, literal_array
from tabfit.operators.frequencies import category_counts
from tabfit.operators.lookup import (
    HOT_KEY_FRACTION,
    KeyProfile,
    lookup,
    estimate_total_bytes,
)
from tabfit.operators.ordering import with_running_sums

# Vocabularies within both limits are inlined in the query plan. Larger ones use a lookup table.
MAX_INLINE_CATEGORIES = 1000
MAX_INLINE_BYTES = 256 * 1024

# Maximum number of distinct values allowed in a label column.
MAX_CLASSES = 1000


def rank_categories(counts_df: DataFrame) -> DataFrame:
    """Add ``category_index`` to the output of ``category_counts`` using a distributed ranking."""
    order_by = [F.desc("row_count"), F.col("category")]
    ranked_df = with_running_sums(
        counts_df, ["column_name"], order_by, {"category_index": F.lit(1)}
    )
    return ranked_df.withColumn("category_index", F.col("category_index") - 1)


@dataclass(frozen=True)
class CategoryIndex:
    """Category-to-index mappings for multiple columns of any cardinality.

    ``sizes`` holds each column's vocabulary size. Small vocabularies are listed in ``inline`` in
    index order. The rest are stored in the ``large`` lookup table, and ``profiles`` holds the
    statistics needed to plan joins against it.
    """

    sizes: dict[str, int]
    inline: dict[str, list[str]]
    large: DataFrame | None
    profiles: dict[str, KeyProfile]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryIndex":
        """Fit vocabularies for all ``columns`` in a single scan."""
        if not columns:
            return cls({}, {}, None, {})
        return cls.of_counts(materialize(category_counts(df, columns)), columns)

    @classmethod
    def of_counts(cls, counts_df: DataFrame, columns: Sequence[str]) -> "CategoryIndex":
        """Build the index from the materialized ``category_counts`` of ``columns``."""
        stats_df = counts_df.groupBy("column_name").agg(
            F.count("*"),
            F.sum("row_count"),
            estimate_total_bytes(counts_df.drop("column_name")),
        )
        sizes = dict.fromkeys(columns, 0)
        profiles = {}
        should_collect = F.lit(True)
        for name, size, row_count, entry_bytes in stats_df.collect():
            sizes[name] = size
            if size > MAX_INLINE_CATEGORIES or entry_bytes > MAX_INLINE_BYTES:
                profiles[name] = KeyProfile(entry_bytes, [])
                is_hot = F.col("row_count") >= HOT_KEY_FRACTION * row_count
                should_collect &= (F.col("column_name") != name) | is_hot

        # For each large vocabulary, collect only the hot key hashes (at most 1 / HOT_KEY_FRACTION).
        is_large = F.col("column_name").isin(*profiles)
        selected_df = counts_df.filter(should_collect).withColumn(
            "hash", F.xxhash64("category")
        )
        selected_df = selected_df.withColumn(
            "category", F.when(is_large, "").otherwise(F.col("category"))
        )
        inline = {name: [] for name in columns if name not in profiles}
        for row in sorted(selected_df.collect(), key=_category_sort_key):
            if row.column_name in profiles:
                profiles[row.column_name].hot_hashes.append(row.hash)
            else:
                inline[row.column_name].append(row.category)
        large_df = (
            materialize(rank_categories(counts_df.filter(is_large)))
            if profiles
            else None
        )
        return cls(sizes, inline, large_df, profiles)

    def apply(
        self, df: DataFrame, output_cols: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add each column's index as ``output_cols[column]``, by default ``<column>_index``.

        Null and unseen values get an index equal to the vocabulary size. This triggers no Spark
        job and supports streaming DataFrames.
        """
        index_exprs = {}
        for name, size in self.sizes.items():
            output_col = output_cols[name] if output_cols else f"{name}_index"
            if name in self.inline:
                index = F.pmod(_index_of(self.inline[name], column(name)), size + 1)
            else:
                df = self._look_up(df, name, output_col)
                index = column(output_col)
            index_exprs[output_col] = F.coalesce(index, F.lit(size))
        return df.withColumns(index_exprs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new directory."""
        if self.large is not None:
            self.large.write.parquet(f"{path}/large")
        profiles = {name: asdict(profile) for name, profile in self.profiles.items()}
        metadata = {"sizes": self.sizes, "inline": self.inline, "profiles": profiles}
        write_json(spark, f"{path}/index.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryIndex":
        """Load an index written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/index.json")
        all_inline = metadata["sizes"].keys() == metadata["inline"].keys()
        large_df = None if all_inline else spark.read.parquet(f"{path}/large")
        profiles = {
            name: KeyProfile(**data)
            for name, data in metadata.get("profiles", {}).items()
        }
        return cls(metadata["sizes"], metadata["inline"], large_df, profiles)

    def _look_up(self, df: DataFrame, name: str, output_col: str) -> DataFrame:
        lookup_df = self.large.filter(F.col("column_name") == name).select(
            F.col("category").alias("_category"),
            F.col("category_index").alias(output_col),
        )
        keyed_df = df.withColumn("_category", column(name).cast("string"))
        return lookup(keyed_df, lookup_df, ["_category"], self.profiles.get(name)).drop(
            "_category"
        )


@dataclass(frozen=True)
class LabelIndex:
    """Class labels as strings in index order, with the majority class first."""

    labels: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame, label: str) -> "LabelIndex":
        """Fit the index on the non-null values of the ``label`` column."""
        class_counts = category_counts(df, [label]).take(MAX_CLASSES + 1)
        if len(class_counts) > MAX_CLASSES:
            raise ValueError(
                f"{label!r} has over {MAX_CLASSES} values, so it is no class label"
            )
        return cls(
            tuple(row.category for row in sorted(class_counts, key=_category_sort_key))
        )

    @classmethod
    def fit_two_classes(cls, df: DataFrame, label: str) -> "LabelIndex":
        """Like :meth:`fit`, but raise ``ValueError`` unless there are exactly two classes."""
        index = cls.fit(df, label)
        if len(index.labels) != 2:
            raise ValueError(
                f"{label!r} must have exactly two classes, not {len(index.labels)}"
            )
        return index

    def encode(self, label: Column) -> Column:
        """Map a label to its index, returning null for null or unseen labels."""
        return F.nullif(_index_of(self.labels, label), F.lit(-1)).cast("int")

    def decode(self, index: Column) -> Column:
        """Map an index back to its label string."""
        return F.get(literal_array(self.labels, "string"), index)


def _index_of(vocabulary: Sequence[str], value: Column) -> Column:
    """Return the zero-based index of ``value`` in ``vocabulary``, or -1 if it is not found.

    The most frequent values come first, which keeps the linear search short.
    """
    return (
        F.array_position(literal_array(vocabulary, "string"), value.cast("string")) - 1
    )


def _category_sort_key(entry: Row) -> tuple[int, str]:
    return -entry.row_count, entry.category
