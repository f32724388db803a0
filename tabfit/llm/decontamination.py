"""Detect benchmark passages in a corpus using spaced seeds, tolerating word substitutions.

A seed is the hash of the words selected by a mask such as ``11001111``, where 0 marks an ignored
position. Corpus seeds are joined with benchmark seeds, and each hit is verified by comparing the
surrounding words. The masks are validated to be lossless: every qualifying overlap produces a hit.

Everything runs in the JVM. The benchmark is broadcast in batches of bounded size, with one corpus
scan per batch, so corpus texts and seeds are never shuffled.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.core.workspace import pin_as_parquet
from tabfit.functions.columns import column
from tabfit.llm.columns import text_or_empty
from tabfit.llm.sieve import split_by_membership
from tabfit.operators.lookup import can_broadcast

log = logging.getLogger(__name__)

# Each seed takes about 250 bytes, including its context words.
MAX_BROADCAST_SEEDS = 500_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeedScheme:
    """Overlap criteria and the seed masks used to detect overlaps.

    A document overlaps an item if they have an aligned run of ``window`` words with at most
    ``substitutions`` mismatches. Short items, those with at most ``needed`` words, are compared in
    full, with the allowed substitutions scaled to their length and rounded down. Items shorter
    than the masks require an exact match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self):
        if {(len(mask), mask[0], mask[-1]) for mask in self.masks} != {
            (self.span, "1", "1")
        }:
            raise ValueError("the masks must have one length, and start and end with 1")
        seeds = [
            {start + offset for offset in offsets}
            for offsets in map(_get_mask_offsets, self.masks)
            for start in range(self.reach + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in seeds):
                raise ValueError(
                    f"no mask finds a window whose words {mismatches} are replaced"
                )

    @property
    def span(self) -> int:
        """The mask length, in words."""
        return len(self.masks[0])

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend past either end of a seed it contains."""
        return self.window - self.span

    @property
    def needed(self) -> int:
        """The minimum number of matching words in a window."""
        return self.window - self.substitutions

    def short_substitutions(self, length: int) -> int:
        """Return the number of substitutions allowed in a short item of ``length`` words."""
        return self.substitutions * length // self.window if length >= self.span else 0

    def short_mask(self, length: int) -> str:
        """Build a mask with more disjoint placements in a short item than allowed substitutions."""
        gap = self.short_substitutions(length)
        return ("0" * gap).join("1" * max(1, min(length, self.span) // (gap + 1)))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    scheme: SpacedSeedScheme = SpacedSeedScheme(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per overlapping pair of document and ``benchmark`` item (``item_id``, ``text``).

    ``doc_id`` and ``text_hash`` identify the document. ``first_word`` and ``end_word`` bound its
    verified hits, and ``equal_words`` is the highest match count in any window. Words are runs of
    letters and digits, compared in lowercase. A passage shared by several items is reported for
    each of them. Texts with no words never match; see :func:`unsearched_items`.
    """
    overlaps, owner_items = _find_passage_overlaps(
        docs, benchmark, id_column, text_column, scheme, max_broadcast_seeds
    )
    return _aggregate_hits_by_document(
        overlaps.join(_materialize_for_join(owner_items), "owners"), "item_id"
    )


def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """Return the ``benchmark`` rows whose text has no words. The search skips only these rows."""
    return benchmark.filter(~text_or_empty("text").rlike(_WORD_PATTERN))


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    scheme: SpacedSeedScheme = SpacedSeedScheme(),
) -> DataFrame:
    """Return the id, ``contaminated``, ``n_items`` and nullable ``first_item_id`` for every row.

    Each row is evaluated on its own text, even if ids are null or duplicated.
    """
    overlaps = find_overlaps(docs, benchmark, id_column, text_column, scheme)
    overlap_stats = overlaps.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("n_items"), F.min("item_id").alias("first_item_id")
    )
    doc_keys = docs.select(
        column(id_column), F.xxhash64(text_or_empty(text_column))
    ).toDF("id", "hash")
    join_condition = F.col("id").eqNullSafe(F.col("doc_id")) & (
        F.col("hash") == F.col("text_hash")
    )
    return doc_keys.join(
        _materialize_for_join(overlap_stats), join_condition, "left"
    ).select(
        F.col("id").alias(id_column),
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "first_item_id",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    scheme: SpacedSeedScheme = SpacedSeedScheme(),
) -> DataFrame:
    """Drop documents that overlap any benchmark item. If the benchmark is empty, keep all rows."""
    overlaps, _ = _find_passage_overlaps(
        docs, benchmark, id_column, text_column, scheme, MAX_BROADCAST_SEEDS
    )
    contaminated_keys = pin_as_parquet(
        overlaps.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    )
    text_hash = F.xxhash64(text_or_empty(text_column)).alias("text_hash")
    clean_docs, _ = split_by_membership(
        docs, F.struct(column(id_column).alias("doc_id"), text_hash), contaminated_keys
    )
    return clean_docs


def _find_passage_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    text_column: str,
    scheme: SpacedSeedScheme,
    max_broadcast_seeds: int,
) -> tuple[DataFrame, DataFrame]:
    """Return overlaps per document and ``owners``, and a mapping from ``owners`` to ``item_id``.

    ``owners`` identifies the set of items that share a passage, so the passage is compared only once.
    """
    items = pin_as_parquet(
        benchmark.select("item_id", _hash_words(text_or_empty("text")).alias("words"))
    )
    short_lengths = _collect_short_item_lengths(items, scheme)
    seed_index = pin_as_parquet(_build_benchmark_seeds(items, short_lengths, scheme))
    seeds = seed_index.drop("items")
    owner_items = seed_index.select("owners", F.inline("items")).distinct()
    num_batches = max(1, math.ceil(seeds.count() / max_broadcast_seeds))
    text = text_or_empty(text_column)
    hashed_docs = docs.select(column(id_column), F.xxhash64(text), _hash_words(text))
    masks = sorted({*scheme.masks, *map(scheme.short_mask, short_lengths)})
    corpus_seeds = _generate_seeds(
        hashed_docs.toDF("doc_id", "text_hash", "words"), masks
    )

    batch_overlaps = [
        _verify_seed_matches(
            corpus_seeds,
            seeds.filter(F.pmod(F.xxhash64("around"), F.lit(num_batches)) == batch),
            scheme,
        )
        for batch in range(num_batches)
    ]
    return (
        reduce(DataFrame.unionByName, map(pin_as_parquet, batch_overlaps)),
        owner_items,
    )


def _hash_words(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _collect_short_item_lengths(
    items: DataFrame, scheme: SpacedSeedScheme
) -> list[int]:
    lengths = items.select(F.size("words").alias("length")).filter(
        F.col("length") <= scheme.needed
    )
    counts = dict(lengths.groupBy("length").count().collect())
    if num_empty := counts.pop(0, 0):
        log.warning(
            "%d benchmark items have no word to look for; see unsearched_items",
            num_empty,
        )
    return sorted(counts)


def _generate_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Return one row per ``seed``, with the text's hashed ``words`` and the seed's ``start`` offset.

    Whole-stage codegen shares ``words`` across a text's seeds, so long texts are not copied per seed.
    """
    last_start = F.size("words") - min(map(len, masks))
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    hashes = [
        F.xxhash64(F.lit(mask), *map(_word_at, _get_mask_offsets(mask)))
        for mask in masks
    ]
    exploded = texts.withColumn("start", F.explode(starts))
    return exploded.withColumn("seed", F.explode(F.array(*hashes)))


def _word_at(offset: int) -> Column:
    return F.get("words", F.col("start") + offset)


def _context_words(scheme: SpacedSeedScheme) -> list[Column]:
    return [_word_at(offset) for offset in range(-scheme.reach, scheme.window)]


def _build_benchmark_seeds(
    items: DataFrame, short_lengths: Sequence[int], scheme: SpacedSeedScheme
) -> DataFrame:
    def build_seeds(
        condition: Column, masks: Sequence[str], min_matches: int
    ) -> DataFrame:
        match_criteria = {"needed": F.lit(min_matches), "span": F.lit(len(masks[0]))}
        return _generate_seeds(items.filter(condition), masks).withColumns(
            match_criteria
        )

    seeds = build_seeds(F.size("words") > scheme.needed, scheme.masks, scheme.needed)
    for length in short_lengths:
        min_matches = length - scheme.short_substitutions(length)
        seeds = seeds.union(
            build_seeds(
                F.size("words") == length, [scheme.short_mask(length)], min_matches
            )
        )
    context = F.array(*_context_words(scheme)).alias("around")
    # Preserve null ids: collect_set would skip them without the struct, and xxhash64 without to_json.
    item_ids = F.sort_array(F.collect_set(F.struct("item_id"))).alias("items")
    grouped_seeds = seeds.groupBy("seed", context, "needed", "span").agg(item_ids)
    return grouped_seeds.withColumn("owners", F.xxhash64(F.to_json("items")))


def _verify_seed_matches(
    corpus_seeds: DataFrame, benchmark_seeds: DataFrame, scheme: SpacedSeedScheme
) -> DataFrame:
    # One bit per context word, set where the document and the benchmark item match.
    match_bitmask = sum(
        F.when(word == F.get("around", position), 1 << position).otherwise(0)
        for position, word in enumerate(_context_words(scheme))
    )
    window_masks = [
        (2**scheme.window - 1) << shift for shift in range(scheme.reach + 1)
    ]
    match_counts = [
        F.bit_count(F.col("agreement").bitwiseAND(mask)) for mask in window_masks
    ]
    start = F.when(F.col("equal_words") >= F.col("needed"), F.col("start"))
    hits = (
        corpus_seeds.join(F.broadcast(benchmark_seeds), "seed")
        .withColumn("agreement", match_bitmask)
        .withColumn("equal_words", F.greatest(F.lit(0), *match_counts))
        .withColumns({"first_word": start, "end_word": start + F.col("span")})
    )
    # Filter after aggregating. Otherwise the predicate is pushed down into the join, where the
    # word comparison would be repeated for every window.
    return _aggregate_hits_by_document(hits, "owners").filter(
        F.col("first_word").isNotNull()
    )


def _aggregate_hits_by_document(hits: DataFrame, key: str) -> DataFrame:
    return hits.groupBy("doc_id", "text_hash", key).agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.max("equal_words").alias("equal_words"),
    )


def _materialize_for_join(df: DataFrame) -> DataFrame:
    materialized_df = pin_as_parquet(df)
    return (
        F.broadcast(materialized_df)
        if can_broadcast(materialized_df)
        else materialized_df
    )
