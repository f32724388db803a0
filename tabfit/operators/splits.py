"""Union and split training and test data, and assign cross-validation folds."""

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabfit.core.workspace import materialize, pin_as_parquet
from tabfit.functions.columns import explode_records, column
from tabfit.functions.hashing import DEFAULT_SEED, HASH_RANGE, key_hash
from tabfit.operators.schema import require_columns, require_same_columns

MARKER_COLUMN = "mark"
TRAIN = "train"
TEST = "test"
FOLD_COLUMN = "fold"

DEFAULT_TRAIN_FRACTION = 0.7
DEFAULT_FOLDS = 4


def mark(df: DataFrame, source: str, marker: str = MARKER_COLUMN) -> DataFrame:
    """Add a literal marker column identifying the source of the rows."""
    return _add_column(df, marker, F.lit(source))


def union_with_marker(
    train_df: DataFrame, test_df: DataFrame, marker: str = MARKER_COLUMN
) -> DataFrame:
    """Union two DataFrames with the same column names, marking rows ``'train'`` or ``'test'``.

    A column that is a string in only one input is cast to string. Otherwise Spark would
    implicitly cast the strings to the other type and fail on the first invalid value.
    """
    train_df, test_df = mark(train_df, TRAIN, marker), mark(test_df, TEST, marker)
    require_same_columns(train=train_df, test=test_df)
    string_casts = {
        name: column(name).cast("string")
        for name in _get_string_columns(train_df) ^ _get_string_columns(test_df)
    }
    return train_df.withColumns(string_casts).unionByName(
        test_df.withColumns(string_casts)
    )


def combine_train_test(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    marker: str = MARKER_COLUMN,
    placeholder: object = 0,
) -> DataFrame:
    """Union training and test rows so that both can be cleaned consistently.

    If ``test_df`` has no label column, it is added and filled with ``placeholder``.
    """
    require_columns(train_df, [label_col])
    if label_col not in test_df.columns:
        test_df = test_df.withColumn(
            label_col, F.lit(placeholder).cast(train_df.schema[label_col].dataType)
        )
    return union_with_marker(train_df, test_df, marker)


def split(
    df: DataFrame,
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
    marker: str = MARKER_COLUMN,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets by the marker column if present, otherwise randomly."""
    if marker in df.columns:
        return split_by_marker(df, marker)
    return random_split(df, train_fraction, seed)


def split_by_marker(
    df: DataFrame, marker: str = MARKER_COLUMN
) -> tuple[DataFrame, DataFrame]:
    """Reverse :func:`union_with_marker`. Rows with any other marker value are dropped."""
    train_df, test_df = (
        df.filter(column(marker) == split_name).drop(marker)
        for split_name in (TRAIN, TEST)
    )
    return train_df, test_df


def random_split(
    df: DataFrame,
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row to the training set with probability ``train_fraction``.

    Duplicates are assigned independently. The assignment is materialized: if it were recomputed
    per split or after executor loss, a change in row order could put rows in both sets or neither.
    """
    require_fraction(train_fraction)
    assigned_df = materialize(
        _add_column(df, "_in_train", _seeded_rand("split", seed) < train_fraction)
    )
    train_df, test_df = _split_by_condition(assigned_df, F.col("_in_train"))
    return train_df.drop("_in_train"), test_df.drop("_in_train")


def split_by_key(
    df: DataFrame,
    key_col: str,
    train_fraction: float = DEFAULT_TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split deterministically into training and test sets by a hash of ``key_col``."""
    require_fraction(train_fraction)
    return _split_by_condition(
        df, key_hash(column(key_col), seed) < train_fraction * HASH_RANGE
    )


def random_sample(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a materialized Bernoulli sample. Duplicate rows are sampled independently."""
    require_fraction(fraction)
    return materialize(df.filter(_seeded_rand("sample", seed) < fraction))


def assign_random_folds(
    df: DataFrame, num_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add and materialize a random ``fold``. Sizes are roughly equal even with many duplicates."""
    fold = F.floor(_seeded_rand("folds", seed) * num_folds).cast("int")
    return pin_as_parquet(_add_column(df, FOLD_COLUMN, fold))


def assign_folds_by_key(
    df: DataFrame,
    key_col: str,
    num_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a deterministic ``fold`` by hashing ``key_col``, so that equal keys share a fold."""
    return _add_column(
        df, FOLD_COLUMN, (key_hash(column(key_col), seed) % num_folds).cast("int")
    )


def compute_fold_balance(
    df: DataFrame, is_positive: Column, num_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Compute the row counts and positive class fraction of each fold, including empty folds."""
    fold_counts_df = df.agg(
        explode_records(
            {
                FOLD_COLUMN: F.lit(fold),
                "validation_rows": F.count_if(F.col(FOLD_COLUMN) == fold),
                "training_rows": F.count_if(F.col(FOLD_COLUMN) != fold),
                "positives": F.count_if((F.col(FOLD_COLUMN) == fold) & is_positive),
            }
            for fold in range(num_folds)
        )
    )
    return fold_counts_df.withColumn(
        "positive_share", F.try_divide("positives", "validation_rows")
    )


def require_fraction(fraction: float) -> None:
    """Raise ``ValueError`` unless ``fraction`` is between 0 and 1, inclusive."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction must lie from 0 to 1, not {fraction}")


def _seeded_rand(salt: str, seed: int) -> Column:
    """Return a uniform random column. Salting the seed keeps chained operations independent."""
    return F.rand(zlib.crc32(f"{salt}:{seed}".encode()))


def _split_by_condition(df: DataFrame, is_train: Column) -> tuple[DataFrame, DataFrame]:
    return df.filter(is_train), df.filter(~is_train)


def _add_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    if name.lower() in (existing.lower() for existing in df.columns):
        raise ValueError(f"the table already has a column {name!r}")
    return df.withColumn(name, value)


def _get_string_columns(df: DataFrame) -> set[str]:
    return {field.name for field in df.schema if isinstance(field.dataType, StringType)}
