"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum of its pre-tokens' token counts. Frequent pre-tokens are looked up
in a compact broadcast hash table; misses fall back to a per-worker cache and then the tokenizer.
No texts or pre-token occurrences are shuffled, and the table's contents affect only performance.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.functions.columns import column
from tabfit.llm.columns import text_or_empty
from tabfit.llm.encoding import TextEncoder
from tabfit.llm.id_cache import hash_to_slots, build_padded_keys
from tabfit.llm.workers import map_texts, distribute_library, iter_text_slices

# The broadcast table takes at most 68 bytes per entry of capacity.
MAX_TABLE_ENTRIES = 2**17
MERGE_FAN_IN = 8

# Only pre-tokens shorter than this are stored in the table.
_KEY_BYTES = 16
_SUMMARY_SCHEMA = "pre_tokens array<binary>, numbers array<bigint>"


class TokenCountTable:
    """An open-addressing hash table mapping short pre-tokens to their token counts."""

    def __init__(self, pre_tokens: pa.LargeBinaryArray, lengths: np.ndarray):
        self._bits = max(1, (2 * len(pre_tokens) - 1).bit_length())
        self._keys = np.zeros((2**self._bits, 2), np.uint64)
        self._lengths = np.zeros(2**self._bits, np.uint8)

        keys = build_padded_keys(pre_tokens, _KEY_BYTES)
        slots = hash_to_slots(keys, self._bits)
        while len(keys):
            _, first_per_slot = np.unique(slots, return_index=True)
            inserts = first_per_slot[self._keys[slots[first_per_slot], 1] == 0]
            self._keys[slots[inserts]], self._lengths[slots[inserts]] = (
                keys[inserts],
                lengths[inserts],
            )
            keys, lengths, slots = (
                np.delete(arr, inserts, 0) for arr in (keys, lengths, slots)
            )
            slots = (slots + 1) % len(self._keys)

    def lookup(self, pre_tokens: pa.LargeBinaryArray) -> np.ndarray:
        """Return each pre-token's token count, or -1 if it is not in the table."""
        keys = build_padded_keys(pre_tokens, _KEY_BYTES)
        lengths = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = hash_to_slots(keys, self._bits)
        while len(pending):
            stored_keys = self._keys[slots]
            hit = (stored_keys == keys[pending]).all(axis=1)
            lengths[pending[hit]] = self._lengths[slots[hit]]
            collision = ~hit & (stored_keys[:, 1] != 0)
            pending = pending[collision]
            slots = (slots[collision] + 1) % len(self._keys)
        return lengths


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer with a lookup table of frequent pre-tokens. Reusable on any corpus once fit."""

    encoder: Broadcast
    table: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary_path: str,
        text_column: str = "text",
        table_entries: int = MAX_TABLE_ENTRIES,
    ) -> "TokenCounter":
        """Build a counter from the most frequent pre-tokens across all ``docs``.

        Each task produces one frequency summary of at most ``table_entries`` entries, and the
        summaries are merged by tree aggregation.
        """
        distribute_library(docs.sparkSession)
        sc = docs.sparkSession.sparkContext
        encoder = sc.broadcast(TextEncoder(vocabulary_path))
        texts = docs.select(text_or_empty(text_column).cast("binary"))

        frequent = _precompute_token_counts(texts, encoder, table_entries).toArrow()
        pre_tokens, lengths = (
            col.combine_chunks().flatten() for col in frequent.columns
        )
        table = TokenCountTable(pre_tokens.cast(pa.large_binary()), lengths.to_numpy())
        return cls(encoder, sc.broadcast(table))

    def count(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_bytes`` and ``n_tokens`` of every row, including duplicate rows.

        Null texts are treated as empty and have zero tokens. Long texts are never truncated.
        """
        encoder, table = self.encoder, self.table

        def count_tokens(texts: pa.LargeBinaryArray) -> np.ndarray:
            pre_tokens = encoder.value.split(texts)
            lengths = table.value.lookup(pre_tokens.distinct)
            misses = np.flatnonzero(lengths < 0)
            lengths[misses] = encoder.value.lengths(pre_tokens.distinct.take(misses))
            prefix_sums = np.cumulative_sum(
                lengths[pre_tokens.order], include_initial=True
            )
            return np.diff(prefix_sums[pre_tokens.bounds])

        text = text_or_empty(text_column)
        return docs.select(
            column(id_column),
            F.octet_length(text).cast("bigint").alias("n_bytes"),
            map_texts(docs.sparkSession, text, count_tokens, pa.int64()).alias(
                "n_tokens"
            ),
        )


def _precompute_token_counts(
    texts: DataFrame, encoder: Broadcast, max_entries: int
) -> DataFrame:
    """Return at most one row with the most frequent short pre-tokens and their token counts."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for _, text_slice in iter_text_slices(batch.column(0)):
                pre_tokens = encoder.value.split(text_slice)
                is_short = pc.less(pc.binary_length(pre_tokens.distinct), _KEY_BYTES)
                yield pre_tokens.distinct.filter(is_short), pc.filter(
                    np.bincount(pre_tokens.order), is_short
                )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _build_summary_batch(
            *_merge_top_counts(count_pre_tokens(batches), max_entries)
        )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = ([col.flatten() for col in batch.columns] for batch in batches)
        yield _build_summary_batch(*_merge_top_counts(partial_counts, max_entries))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pre_tokens = batch.column(0).flatten()
            lengths = encoder.value.lengths(pre_tokens.cast(pa.large_binary()))
            yield _build_summary_batch(pre_tokens, pa.array(lengths, pa.int64()))

    summaries = texts.mapInArrow(summarise, _SUMMARY_SCHEMA)
    n_tasks = texts.rdd.getNumPartitions()
    while n_tasks > MERGE_FAN_IN:
        n_tasks = math.ceil(n_tasks / MERGE_FAN_IN)
        repartitioned = summaries.withColumn(
            "task", F.spark_partition_id()
        ).repartitionById(n_tasks, "task")
        summaries = repartitioned.drop("task").mapInArrow(merge, _SUMMARY_SCHEMA)
    return summaries.repartition(1).mapInArrow(
        lambda batches: count_tokens(merge(batches)), _SUMMARY_SCHEMA
    )


def _merge_top_counts(
    partial_counts: Iterable[tuple], max_entries: int
) -> list[pa.Array]:
    """Sum counts by pre-token, evicting the least frequent whenever the buffer grows too large."""

    def sum_and_prune(table: pa.Table) -> pa.Table:
        summed = table.group_by("pre_token", use_threads=False).aggregate(
            [("count", "sum")]
        )
        top_indices = np.argsort(-summed["count_sum"].to_numpy(), kind="stable")[
            :max_entries
        ]
        return summed.take(top_indices).rename_columns(table.column_names)

    buffer = pa.schema({"pre_token": pa.binary(), "count": pa.int64()}).empty_table()
    for counts in partial_counts:
        buffer = pa.concat_tables(
            [buffer, pa.table(list(counts), schema=buffer.schema)]
        )
        if len(buffer) > 4 * max_entries:
            buffer = sum_and_prune(buffer)
    return [col.combine_chunks() for col in sum_and_prune(buffer).columns]


def _build_summary_batch(pre_tokens: pa.Array, counts: pa.Array) -> pa.RecordBatch:
    list_arrays = [
        pa.ListArray.from_arrays([0, len(arr)], arr) for arr in (pre_tokens, counts)
    ]
    return pa.record_batch(list_arrays, names=["pre_tokens", "numbers"])
