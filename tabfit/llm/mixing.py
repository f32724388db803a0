"""Mix sources to target weights, where a document may belong to several sources.

Document sizes are aggregated by source set, and a minimum-cost flow determines how many tokens
each set contributes to each of its sources. A set's documents are ordered by a seeded hash and
repeated for as many epochs as needed, and each source takes a contiguous segment of that sequence.
A mix is therefore a few segment boundaries per source set, and applying it shuffles no text.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tabfit.core.literals import create_literal_df
from tabfit.core.workspace import pin_as_parquet
from tabfit.functions.columns import column
from tabfit.functions.hashing import DEFAULT_SEED
from tabfit.llm.columns import get_unique_column_name
from tabfit.llm.flow import SourceSet, Source, solve_min_cost_flow, allocate_budget
from tabfit.operators.ordering import with_running_sums

# Bounds the flow graph and the broadcast segments table, which have one entry per source set.
MAX_SOURCE_SETS = 100_000

_SEGMENTS_SCHEMA = (
    "array<struct<source string, passes int, last_draw bigint, filler bigint>>"
)


@dataclass(frozen=True)
class SourceQuota:
    """A source's size, target token count and the token count allocated by the flow solver."""

    size: int
    target: float
    routed: int


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan defining how many times each document is sampled, and for which source.

    ``stretches`` maps each source set to its sources' segment boundaries. A boundary holds the
    number of full epochs (``passes``), the sampling hash of the last document (``last_draw``) and
    the hash of one extra document that best fills the remaining gap (``filler``).
    """

    quotas: dict[Source, SourceQuota]
    stretches: dict[str, list[dict]]
    id_column: str
    source_column: str
    seed: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        size: Column,
        weights: Mapping[Source, float] | Sequence[float],
        budget: float = 1.0,
        max_repeats: int = 2,
        id_column: str = "doc_id",
        source_column: str = "source",
        seed: int = DEFAULT_SEED,
        max_source_sets: int = MAX_SOURCE_SETS,
    ) -> "SourceMix":
        """Plan a mix of ``budget`` times the total ``size`` of ``docs``.

        The source column holds one name or an array of names; null counts as a separate source.
        ``weights`` is either a mapping by source or a sequence cycled over the sources in code
        point order, nulls last. No document is sampled more than ``max_repeats`` times, so each
        target is capped at that multiple of its source's size and the excess is redistributed.

        Documents are never split, so a segment boundary may be off by part of a document. A null
        or negative size counts as 0. Rows with the same sources and id, including nulls, are
        sampled or dropped together. Empty input produces a mix that samples nothing.
        """
        keyed_df = docs.select(
            _source_set_key(docs, source_column).alias("pattern"),
            _sampling_hash(id_column, seed).alias("draw"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        )
        doc_sizes_df = pin_as_parquet(
            keyed_df.groupBy("pattern", "draw").agg(F.sum("size").alias("size"))
        )
        totals = sorted(
            doc_sizes_df.groupBy("pattern")
            .sum("size")
            .limit(max_source_sets + 1)
            .collect()
        )
        if len(totals) > max_source_sets:
            raise ValueError(
                f"the documents have over {max_source_sets} combinations of sources"
            )

        set_keys = {tuple(json.loads(set_key)): set_key for set_key, _ in totals}
        sizes = dict(zip(set_keys, (total for _, total in totals), strict=True))
        quotas, flow = _allocate_tokens(sizes, weights, budget, max_repeats)
        boundaries = []
        for source_set, set_key in set_keys.items():
            sources = [source for source in source_set if flow[source][source_set]]
            lengths = [flow[source][source_set] for source in sources]
            next_lengths = [*lengths[1:], sizes[source_set]]
            for source, end_offset, next_length in zip(
                sources, accumulate(lengths), next_lengths
            ):
                boundaries.append(
                    (
                        set_key,
                        source,
                        *divmod(end_offset, sizes[source_set]),
                        next_length,
                    )
                )
        return cls(
            quotas,
            _find_segments(doc_sizes_df, boundaries),
            id_column,
            source_column,
            seed,
        )

    def assign(self, docs: DataFrame, output_column: str = "taken_for") -> DataFrame:
        """Add ``output_column``, an array with the source of each sampled copy of the document.

        The array is empty for unsampled documents. An existing column of that name is replaced.
        """
        key_column = get_unique_column_name(docs, "pattern")
        segments_column = get_unique_column_name(docs, "stretches")
        schema = f"{key_column} string, {segments_column} {_SEGMENTS_SCHEMA}"
        segments_df = create_literal_df(
            docs.sparkSession, self.stretches.items(), schema
        )
        doc_hash = _sampling_hash(self.id_column, self.seed)

        def append_copies(acc: Column, segment: Column) -> Column:
            in_last_epoch = (doc_hash <= segment["last_draw"]) | (
                doc_hash == segment["filler"]
            )
            total_copies = segment["passes"] + F.when(in_last_epoch, 1).otherwise(0)
            return F.concat(
                acc, F.array_repeat(segment["source"], total_copies - F.size(acc))
            )

        empty_array = F.array().cast("array<string>")
        join_condition = _source_set_key(docs, self.source_column) == F.col(key_column)
        return (
            docs.join(F.broadcast(segments_df), join_condition, "left")
            .withColumn(
                output_column,
                F.coalesce(
                    F.aggregate(segments_column, empty_array, append_copies),
                    empty_array,
                ),
            )
            .drop(key_column, segments_column)
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy of each document."""
        copies_column = get_unique_column_name(docs, "taken_for")
        return (
            self.assign(docs, copies_column)
            .withColumn(copies_column, F.explode(copies_column))
            .drop(copies_column)
        )


def _source_set_key(docs: DataFrame, source_column: str) -> Column:
    """Return the row's sorted, distinct sources as a JSON string."""
    sources = column(source_column)
    if not isinstance(docs.select(sources).schema[0].dataType, ArrayType):
        sources = F.array(sources)
    source_names = F.coalesce(sources.cast("array<string>"), F.array(F.lit(None)))
    return F.to_json(F.sort_array(F.array_distinct(source_names)))


def _sampling_hash(id_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column(id_column))


def _allocate_tokens(
    sizes: Mapping[SourceSet, int],
    weights: Mapping[Source, float] | Sequence[float],
    budget: float,
    max_repeats: int,
) -> tuple[dict[Source, SourceQuota], dict[Source, Counter]]:
    available = Counter()
    for source_set, size in sizes.items():
        available.update(dict.fromkeys(source_set, size))
    sources = sorted(available, key=lambda source: (source is None, source))
    if not isinstance(weights, Mapping):
        weights = dict(zip(sources, cycle(weights)))
    if min(budget, max_repeats, *weights.values()) < 0:
        raise ValueError("weights, budget and repeats cannot be negative")

    caps = {source: max_repeats * available[source] for source in sources}
    targets = allocate_budget(Fraction(budget) * sum(sizes.values()), weights, caps)
    flow = solve_min_cost_flow(
        sizes, {source: round(targets[source]) for source in sources}, max_repeats
    )
    quotas = {
        source: SourceQuota(
            available[source], float(targets[source]), flow[source].total()
        )
        for source in sources
    }
    return quotas, flow


def _find_segments(
    doc_sizes_df: DataFrame, boundaries: Sequence[tuple]
) -> dict[str, list[dict]]:
    """Resolve each boundary's token offset to the hashes of its last document and its filler.

    The filler is chosen within ``room`` tokens after the boundary, so that the next segment also
    stays correctly sized.
    """
    spark = doc_sizes_df.sparkSession
    cumulative_df = with_running_sums(
        doc_sizes_df, ["pattern"], [F.col("draw")], {"end": F.col("size")}
    )
    cumulative_df = pin_as_parquet(cumulative_df)
    schema = "pattern string, source string, passes int, offset bigint, room bigint"

    def aggregate_by_boundary(
        rows: list[tuple], row_schema: str, condition: str, agg_expr: str
    ) -> dict:
        joined_df = cumulative_df.join(
            F.broadcast(create_literal_df(spark, rows, row_schema)), "pattern"
        )
        result_df = (
            joined_df.filter(condition)
            .groupBy("pattern", "source")
            .agg(F.expr(agg_expr))
        )
        return {
            (set_key, source): value for set_key, source, value in result_df.collect()
        }

    last_docs = defaultdict(lambda: (0, None))
    last_docs |= aggregate_by_boundary(
        boundaries, schema, "end <= offset", "max(struct(end, draw))"
    )
    fillers = aggregate_by_boundary(
        [
            (*boundary, boundary[3] - last_docs[boundary[:2]][0])
            for boundary in boundaries
        ],
        f"{schema}, gap bigint",
        "end > offset AND end <= offset + room AND abs(size - gap) < gap",
        "min_by(draw, struct(abs(size - gap), draw))",
    )
    segments = defaultdict(list)
    for set_key, source, epochs, _, _ in boundaries:
        hashes = {
            "last_draw": last_docs[set_key, source][1],
            "filler": fillers.get((set_key, source)),
        }
        segments[set_key].append({"source": source, "passes": epochs, **hashes})
    return dict(segments)
