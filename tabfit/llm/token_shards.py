"""Sharded token id storage that supports reading, counting and searching without a separate index.

Each shard is one Zstandard-compressed file holding the wavelet matrix of consecutive, complete
documents. It is stored as a single-record Parquet file, so Spark's commit protocol excludes output
from the task attempts of lost executors on any file system. ``corpus.json`` is written last.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabfit.core.files import read_json, write_json
from tabfit.core.settings import default_settings
from tabfit.functions.columns import column, literal_array
from tabfit.llm.columns import text_or_empty
from tabfit.llm.encoding import TextEncoder
from tabfit.llm.id_cache import ID_BYTES
from tabfit.llm.wavelet import BitPlane, WaveletMatrix
from tabfit.llm.workers import (
    SLICE_BYTES,
    unflatten_binary_array,
    distribute_library,
    iter_text_slices,
)

# Building or decoding a shard takes about 20 bytes of memory per token.
SHARD_TOKENS = 2**22

# Keep Arrow batches small: each is buffered several times before the worker slices it anyway.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}

# One record per shard. ``offset`` is the number of tokens in earlier shards from the same task.
_SHARD_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "alphabet": pa.list_(pa.int64()),
        "planes": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class Shard:
    """Contents of a shard file. Document ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def of(cls, records: pa.RecordBatch | pa.Table, row: int = 0) -> "Shard":
        """Load a shard from a record, e.g. ``Shard.of(pq.read_table(path))`` in training code."""
        planes = [BitPlane(packed) for packed in records["planes"][row].as_py()]
        alphabet = records["alphabet"][row].values.to_numpy()
        lengths = records["doc_lengths"][row].values.to_numpy()
        return cls(
            records["doc_ids"][row].values,
            np.cumulative_sum(lengths, include_initial=True),
            WaveletMatrix(alphabet, planes, records["n_tokens"][row].as_py()),
        )


class TokenShards:
    """A directory of token shards. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        distribute_library(spark)
        task_starts = read_json(spark, f"{folder}/corpus.json")["task_starts"]
        records = spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            f"{folder}/shards"
        )
        task_start = F.get(literal_array(task_starts, "bigint"), F.col("task"))
        self.n_tokens = task_starts[-1]
        self._records = records.withColumn("start", task_start + F.col("offset"))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        vocabulary_path: str,
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenShards":
        """Encode all rows and write them as shards to a new directory, sorted by integer id.

        The EOS token ``end_id`` is appended to each document, so a null or empty text encodes to
        just that token. Duplicate rows are preserved, ties on id are broken by a hash of the text,
        and null ids sort last. A shard is closed once it reaches ``shard_tokens``, but documents
        are never split, so it can exceed that size. Empty input produces no shards.
        """
        spark = docs.sparkSession
        distribute_library(spark)
        encoder = spark.sparkContext.broadcast(TextEncoder(vocabulary_path))

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            offset = 0
            for documents in _pack_shards(
                _encode(batches, encoder.value, end_id), shard_tokens
            ):
                record = _build_shard_record(
                    documents, TaskContext.get().partitionId(), offset
                )
                offset += record["n_tokens"]
                yield pa.RecordBatch.from_pylist([record], _SHARD_SCHEMA)

        schema = from_arrow_schema(_SHARD_SCHEMA)
        records = _sort_by_id(docs, id_column, text_column).mapInArrow(
            build_shards, schema
        )
        writer = records.write.option("maxRecordsPerFile", 1)
        with default_settings(spark, _SMALL_BATCH_CONF):
            writer.parquet(f"{folder}/shards", compression="zstd")

        # Collecting one total per write task is enough to derive every shard's global offset.
        written = spark.read.schema(schema).parquet(f"{folder}/shards")
        tokens_by_task = dict(written.groupBy("task").sum("n_tokens").collect())
        sizes = (
            tokens_by_task.get(task, 0)
            for task in range(max(tokens_by_task, default=-1) + 1)
        )
        metadata = {
            "vocabulary": Path(vocabulary_path).name,
            "end_id": end_id,
            "task_starts": list(accumulate(sizes, initial=0)),
        }
        write_json(spark, f"{folder}/corpus.json", metadata)
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

        ``ids`` holds the token ids packed as little-endian 32-bit integers.
        """

        def read_documents(shard: Shard, shard_start: int) -> Iterator[dict]:
            token_ids = unflatten_binary_array(
                shard.tokens.decode(), ID_BYTES * shard.bounds
            )
            starts = shard_start + shard.bounds
            lengths = np.diff(shard.bounds)
            for rows, ids_slice in iter_text_slices(token_ids):
                yield {
                    "doc_id": shard.doc_ids[rows],
                    "start": starts[rows],
                    "n_tokens": lengths[rows],
                    "ids": ids_slice.cast(pa.binary()),
                }

        return self._scan(
            F.lit(True),
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``token`` and ``n_occurrences`` for each of ``tokens`` present in the corpus.

        Uses only wavelet matrix rank queries, without decoding the shards.
        """
        tokens = sorted(set(tokens))

        def count_in_shard(shard: Shard, _: int) -> Iterator[dict]:
            yield {
                "token": tokens,
                "found": [shard.tokens.count(token) for token in tokens],
            }

        has_any_token = F.arrays_overlap("alphabet", literal_array(tokens, "bigint"))
        counts = self._scan(
            has_any_token, count_in_shard, "token long, found long"
        ).where("found > 0")
        return counts.groupBy("token").agg(F.sum("found").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of ``token``, with its ``doc_id`` and in-document ``offset``."""

        def locate(shard: Shard, shard_start: int) -> Iterator[dict]:
            for positions in shard.tokens.locate(token):
                doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
                yield {
                    "position": shard_start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.bounds[doc_indices],
                }

        has_token = F.array_contains("alphabet", token)
        return self._scan(has_token, locate, "position long, doc_id long, offset long")

    def window(self, start: int, length: int) -> DataFrame:
        """Return ``position`` and ``token`` for ``length`` tokens from ``start``, e.g. a sample."""

        def read_window(shard: Shard, shard_start: int) -> Iterator[dict]:
            positions = np.arange(
                max(start - shard_start, 0),
                min(start + length - shard_start, shard.bounds[-1]),
            )
            yield {
                "position": shard_start + positions,
                "token": shard.tokens.access(positions),
            }

        overlaps = (F.col("start") < start + length) & (
            F.col("start") + F.col("n_tokens") > start
        )
        return self._scan(overlaps, read_window, "position long, token long")

    def _scan(
        self,
        predicate: Column,
        read_shard: Callable[[Shard, int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in batches:
                for row, shard_start in enumerate(records["start"].to_pylist()):
                    yield from map(
                        pa.record_batch, read_shard(Shard.of(records, row), shard_start)
                    )

        return self._records.where(predicate).mapInArrow(scan, schema)


def _sort_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = text_or_empty(text_column).cast("binary")
    # Salt by input partition id to spread duplicate rows across tasks; their order is irrelevant.
    salted = docs.select(
        column(id_column).cast("bigint").alias("id"),
        text.alias("text"),
        F.xxhash64(text).alias("tie"),
        F.spark_partition_id().alias("salt"),
    )
    sort_keys = [F.asc_nulls_last("id"), "tie"]
    return (
        salted.repartitionByRange(*sort_keys, "salt")
        .sortWithinPartitions(*sort_keys)
        .select("id", "text")
    )


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            token_ids, bounds = encoder.encode(texts)
            ids_with_eos = np.insert(token_ids, bounds[1:], end_id)
            ends = bounds[1:] + np.arange(1, len(bounds))
            yield from zip(
                batch["id"][rows].to_pylist(),
                np.split(ids_with_eos, ends[:-1]),
                strict=True,
            )


def _pack_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard, n_tokens = [], 0
    for doc_id, token_ids in documents:
        shard.append((doc_id, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _build_shard_record(documents: list[tuple], task: int, offset: int) -> dict:
    doc_ids, token_ids = zip(*documents, strict=True)
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    return {
        "task": task,
        "offset": offset,
        "n_tokens": matrix.length,
        "doc_ids": doc_ids,
        "doc_lengths": list(map(len, token_ids)),
        "alphabet": matrix.alphabet,
        "planes": [plane.packed for plane in matrix.planes],
    }
