"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards of bounded size, so neither side is
broadcast or has to fit in memory. Each (block, shard) pair is a tile, which computes one matrix
product and emits only the top k per query. A tree aggregation with bounded fan-in merges these
partial results. Vectors are integer-valued, so the result does not depend on the tiling.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabfit.core.settings import get_shuffle_partitions
from tabfit.core.workspace import pin_as_parquet
from tabfit.functions.columns import column
from tabfit.llm.workers import distribute_library

# Target size of a block or shard as a dense matrix.
TILE_BYTES = 32 * 1024**2
MERGE_FAN_IN = 32

_SCORE_BATCH_SIZE = 2**21
_INT64_MAX = 2**63 - 1
# The negated score is the first field, so an ascending sort orders by score descending, then by id.
_TOP_K_SCHEMA = (
    "query_id bigint, branch bigint, best array<struct<negated bigint, id bigint>>"
)


def quantise(vector: Column, scale: float) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null if any is null or non-finite."""
    components = vector.cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(scale * x)))


def find_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own: bool = True,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, 1-based ``rank``, id and ``score``.

    Both inputs must have integer ids and integer vectors; see :func:`quantise`. Ties are broken by
    ascending id, and ``skip_own`` excludes candidates with the same id as the query. Rows with a
    null id, vector or component are dropped, and the rest are deduplicated on (id, vector). All
    remaining rows are scored: a candidate id can appear once per vector, and vectors with the same
    query id share one ranking. Shorter vectors are zero-padded, and scores are clipped to
    +/-(2**63 - 1). The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = queries.sparkSession
    distribute_library(spark)
    inputs = [
        _prepare_vectors(df, id_column, vector_column) for df in (queries, candidates)
    ]
    shapes = [df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in inputs]
    row_bytes = 8 * (1 + max(dim or 0 for _, dim in shapes))
    n_blocks, n_shards = (
        max(1, math.ceil(n_rows * row_bytes / tile_bytes)) for n_rows, _ in shapes
    )
    n_shards = max(n_shards, math.ceil(get_shuffle_partitions(spark) / n_blocks))
    # Salt vectors that share a query id (the "lane" column) to keep the merge fan-in bounded.
    n_salts = inputs[0].groupBy("id").count().agg(F.max("count")).first()[0] or 1

    def search_tile(tile_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids, tile_top_k = _compute_tile_top_k(block, shard, k, skip_own)
        branch = (
            block["lane"].to_numpy()[: len(query_ids)] * n_shards + tile_key[1].as_py()
        )
        return pa.table({"query_id": query_ids, "branch": branch, "best": tile_top_k})

    query_blocks = inputs[0].withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "shard": _explode_partition_ids(n_shards),
        }
    )
    query_blocks = query_blocks.withColumn(
        "lane", F.pmod(F.xxhash64("vector"), F.lit(n_salts))
    )
    candidate_shards = inputs[1].withColumns(
        {
            "block": _explode_partition_ids(n_blocks),
            "shard": _hash_partition_id(n_shards),
        }
    )
    tiles = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    top_k = tiles.applyInArrow(search_tile, _TOP_K_SCHEMA)
    n_branches = n_salts * n_shards
    while n_branches > 1:
        n_branches = math.ceil(n_branches / MERGE_FAN_IN)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent = (F.col("branch") % n_branches).alias("branch")
        top_k = top_k.groupBy("query_id", parent).agg(merged.alias("best"))

    return top_k.select(
        "query_id", F.posexplode("best").alias("place", "found")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("found.id").alias(id_column),
        (-F.col("found.negated")).alias("score"),
    )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector_id = column(id_column).cast("bigint")
    vectors = df.select(vector_id.alias("id"), column(vector_column).alias("vector"))
    if not isinstance(vectors.schema["vector"].dataType.elementType, IntegralType):
        raise TypeError(f"'{vector_column}' must hold integers; quantise it first")
    non_null = vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    widened = non_null.withColumn("vector", F.col("vector").cast("array<bigint>"))
    return pin_as_parquet(widened.distinct())


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _compute_tile_top_k(
    block: pa.Table, shard: pa.Table, k: int, skip_own: bool
) -> tuple[np.ndarray, pa.ChunkedArray]:
    list_type = pa.list_(pa.struct({"negated": pa.int64(), "id": pa.int64()}))
    if not len(block) or not len(shard):
        return np.empty(0, np.int64), pa.chunked_array([], list_type)
    query_ids, queries = _to_ids_and_matrix(block)
    candidate_ids, candidates = _to_ids_and_matrix(shard.sort_by("id"))
    queries, candidates = _cast_to_exact_dtype(queries, candidates)

    chunks = []
    batch_size = max(1, _SCORE_BATCH_SIZE // len(candidate_ids))
    for start in range(0, len(query_ids), batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(-_INT64_MAX, _INT64_MAX)
        scores = scores.astype(np.int64, copy=False)
        if skip_own:
            scores[query_ids[start : start + batch_size, None] == candidate_ids] = (
                -_INT64_MAX - 1
            )
        rows, cols = _find_top_k_indices(scores, k)
        hits = pa.StructArray.from_arrays(
            [-scores[rows, cols], candidate_ids[cols]], ["negated", "id"]
        )
        offsets = np.searchsorted(rows, np.arange(len(scores) + 1)).astype(np.int32)
        chunks.append(pa.ListArray.from_arrays(offsets, hits))
    return query_ids, pa.chunked_array(chunks, list_type)


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows["id"].to_numpy(), matrix


def _cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Truncate matrices to a common width and cast to the fastest dtype with an exact product."""
    width = min(matrix.shape[1] for matrix in matrices)
    max_abs = (
        max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    bound = width * math.prod(max_abs)
    exact_dtype = (
        np.float64 if bound <= 2**53 else np.int64 if bound <= _INT64_MAX else object
    )
    return [matrix[:, :width].astype(exact_dtype) for matrix in matrices]


def _find_top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores.

    Within a row, results are sorted by descending score, with ties broken by lowest column index.
    """
    kth = max(scores.shape[1] - k, 0)
    threshold = np.maximum(np.partition(scores, kth, axis=1)[:, kth, None], -_INT64_MAX)
    above = scores > threshold
    tied = scores == threshold
    max_ties = k - above.sum(axis=1, keepdims=True)
    rows, cols = np.nonzero(
        above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= max_ties))
    )
    order = np.lexsort((-scores[rows, cols], rows))
    return rows[order], cols[order]
