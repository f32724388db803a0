"""SimHash near-duplicate detection using a byte-position inverted index with count filtering.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
bytes. The index maps each (position, byte) to a posting list of distinct fingerprints. Within a
list, pairs with at least that many matching bytes become candidates and are verified by Hamming
distance. Each task emits only a spanning forest of the edges it finds.

Posting lists are never truncated. A list that is too long for one task is split by intersecting it
with the lists for later positions. If it is still too long after using all ``8 - d`` guaranteed
matching bytes, it is processed in tiles.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tabfit.core.workspace import pin_as_parquet
from tabfit.functions.columns import column
from tabfit.llm.columns import get_unique_column_name, text_or_empty
from tabfit.llm.components import connected_components
from tabfit.llm.sieve import split_by_membership
from tabfit.llm.workers import map_texts, distribute_library
from tabfit.operators.lookup import lookup

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

# Up to this length, comparing all pairs in a list is cheaper than shuffling it into shorter lists.
MAX_POSTING_LIST_LENGTH = 2048

_FINGERPRINT_BYTES = 8
_ROW_BATCH_SIZE = 64
_HASH_BATCH_SIZE = 2**15


def compute_fingerprints(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's id and the 64-bit SimHash ``fingerprint`` of its full text.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. A text with fewer than ``shingle_words`` words forms a single shingle.
    Null texts and texts with no words have fingerprint 0.
    """

    def hash_batch(texts: pa.LargeBinaryArray) -> list[int]:
        return [_compute_simhash(text, shingle_words) for text in texts.to_pylist()]

    fingerprint = map_texts(
        docs.sparkSession, text_or_empty(text_column), hash_batch, pa.int64()
    )
    return docs.select(column(id_column), fingerprint.alias("fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of every row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    minimum id in the row's connected component. Rows with null ids form edges as usual but are
    ignored for the minimum. Null and empty texts share fingerprint 0, so they form one group.
    """
    texts = docs.select(column(id_column), column(text_column)).toDF("id", "text")
    fingerprints = pin_as_parquet(
        compute_fingerprints(texts, "id", "text", shingle_words)
    )
    # Deduplicate by fingerprint so that any number of exact copies collapses to one row.
    distinct = pin_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )

    roots = connected_components(find_spanning_edges(distinct, max_distance))
    connected = pin_as_parquet(
        distinct.join(roots.toDF("fingerprint", "root"), "fingerprint")
    )
    min_ids = pin_as_parquet(
        connected.groupBy("root").agg(F.min("first_id").alias("smallest"))
    )
    component_ids = connected.join(min_ids, "root").select("fingerprint", "smallest")
    groups = distinct.join(component_ids, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first_id").alias("component_id")
    )
    grouped = lookup(fingerprints, pin_as_parquet(groups), ["fingerprint"])
    return grouped.toDF(id_column, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each group from :func:`find_near_duplicate_groups`.

    Ties on id are broken by a hash of the text. Rows are dropped by key; see
    :func:`split_by_membership` for which rows this shuffles. All copies of an exact duplicate row
    are dropped too, and one copy is restored if that row is its group's representative.
    """
    key = get_unique_column_name(docs, "row")
    doc_id = column(id_column)
    key_fields = doc_id.isNull(), doc_id, F.xxhash64(text_or_empty(text_column))
    keyed = docs.withColumn(
        key, F.struct(*map(Column.alias, key_fields, ("no_id", "id", "text")))
    )
    groups = find_near_duplicate_groups(
        keyed, key, text_column, shingle_words, max_distance
    )
    is_first = (F.col(key) == F.col("component_id")).alias("is_first")
    keys_to_drop = pin_as_parquet(
        groups.groupBy(key, is_first).count().filter("NOT is_first OR count > 1")
    )
    keys_to_restore = pin_as_parquet(keys_to_drop.filter("is_first").select(key))

    unique, _ = split_by_membership(keyed, F.col(key), keys_to_drop.select(key))
    _, duplicates = split_by_membership(keyed, F.col(key), keys_to_restore)
    return unique.union(duplicates.dropDuplicates([key])).select(
        *map(column, docs.columns)
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_list_length: int = MAX_POSTING_LIST_LENGTH,
) -> DataFrame:
    """Return ``left``, ``right`` edges that preserve the near-duplicate graph's connectivity."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"the distance must be from 0 to {_FINGERPRINT_BYTES - 1}, not {max_distance}"
        )
    distribute_library(distinct_fingerprints.sparkSession)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posting_lists = (members.values.to_numpy() for members in batch["members"])
            forests = [
                _build_spanning_forest(np.sort(members), max_distance)
                for members in posting_lists
            ]
            yield pa.record_batch(list(np.hstack(forests)), names=["left", "right"])

    tiles = _index(distinct_fingerprints, max_distance, max_list_length).groupBy(
        "list", "tile"
    )
    members = tiles.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    return members.filter(F.size("members") > 1).mapInArrow(
        build_edges, "left bigint, right bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _index(
    distinct_fingerprints: DataFrame, max_distance: int, max_list_length: int
) -> DataFrame:
    """Build the inverted index as (``list``, ``tile``, ``fingerprint``) postings.

    Every near-duplicate pair shares at least one tile. A posting list is keyed by a mask of byte
    positions and the bytes at those positions. A pair's n-th matching byte always falls within the
    first ``max_distance + n`` positions, so later positions are not indexed at that level.
    """
    postings = distinct_fingerprints.select(
        "fingerprint",
        F.lit(-1).alias("position"),
        F.lit(0).cast("bigint").alias("mask"),
    )
    index_parts = []
    for level in range(_FINGERPRINT_BYTES - max_distance):
        next_positions = F.sequence(F.col("position") + 1, F.lit(max_distance + level))
        postings = (
            postings.select(
                "fingerprint", "mask", F.explode(next_positions).alias("position")
            )
            .withColumn("mask", F.expr("mask | shiftleft(255L, 8 * position)"))
            .withColumn(
                "list", F.struct("mask", F.expr("fingerprint & mask").alias("bytes"))
            )
        )
        n_blocks = F.ceil(F.count("*") / max_list_length).alias("blocks")
        oversized_lists = pin_as_parquet(
            postings.groupBy("list").agg(n_blocks).filter("blocks > 1")
        )
        if oversized_lists.isEmpty():
            index_parts.append(_assign_tile(postings, F.lit(0)))
            break
        postings = pin_as_parquet(lookup(postings, oversized_lists, ["list"]))
        index_parts.append(
            _assign_tile(postings.filter(F.col("blocks").isNull()), F.lit(0))
        )
        postings = postings.filter(F.col("blocks").isNotNull())
    else:
        block = F.pmod(F.xxhash64("fingerprint"), "blocks")
        other_block = F.col("other")
        paired = postings.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        tile = F.least(block, other_block) * F.col("blocks") + F.greatest(
            block, other_block
        )
        index_parts.append(_assign_tile(paired.filter(block != other_block), tile))
    return reduce(DataFrame.unionByName, index_parts)


def _assign_tile(postings: DataFrame, tile: Column) -> DataFrame:
    return postings.select("list", tile.cast("bigint").alias("tile"), "fingerprint")


def _build_spanning_forest(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a (2, n) array of edges from each non-root member to its component's minimum."""
    bits = members.view(np.uint64)
    roots = np.arange(len(members))
    for start in range(0, len(members), _ROW_BATCH_SIZE):
        differences = bits[start : start + _ROW_BATCH_SIZE, None] ^ bits[start:]
        matching_bytes = np.bitwise_count(
            (differences.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= _FINGERPRINT_BYTES - max_distance)
        distances = np.bitwise_count(differences.ravel()[candidates])
        verified = candidates[(distances > 0) & (distances <= max_distance)]
        if len(verified):
            left, right = np.divmod(verified, differences.shape[1])
            roots = _union_components(roots, start + left, start + right)
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return np.stack([members[non_roots], members[roots[non_roots]]])


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
