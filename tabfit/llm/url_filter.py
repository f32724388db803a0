"""URL filtering with manual rules and association rules mined from labelled URLs.

Frequent token itemsets in blocked URLs are mined with FP-growth. Long URLs use level-wise (Apriori)
counting instead, because FP-growth would enumerate every subset of their tokens. Itemsets with
enough support and confidence become rules, which are matched through an inverted index from
tokens to rules. Everything runs in the JVM.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.core.workspace import pin_as_parquet
from tabfit.functions.columns import column
from tabfit.llm.columns import get_unique_column_name, text_or_empty, url_host, url_path
from tabfit.operators.lookup import can_broadcast, lookup

ALLOW = "allow"
BLOCK = "block"

# Larger baskets use level-wise counting instead of FP-growth. This does not affect the mined rules.
SHORT_BASKET_SIZE = 12

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class ManualRule:
    """An allow or block rule for ``host`` and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule has at most ``max_rule_tokens`` tokens. It must match at least a ``min_support`` fraction
    of the blocked URLs and at least ``min_count`` of them. Of the labelled URLs it matches, at
    least a ``min_confidence`` fraction must be blocked.
    """

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.9
    max_rule_tokens: int = 3


@dataclass(frozen=True)
class MinedRules:
    """Mined block rules, with columns ``rule``, ``tokens``, ``support`` and ``confidence``."""

    rules: DataFrame

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        url_column: str = "url",
        blocked_column: str = "blocked",
        settings: MiningSettings = MiningSettings(),
    ) -> "MinedRules":
        """Mine rules from rows with a non-null boolean ``blocked_column``, including duplicates.

        Supersets of another rule are omitted. If no rows are blocked, the rule set is empty.
        """
        tokens = tokenize_url(text_or_empty(url_column)).alias("tokens")
        df = labelled_df.select(tokens, column(blocked_column).alias("blocked"))
        df = _with_surrogate_key(df.filter(F.col("blocked").isNotNull()), "row")
        n_blocked = df.filter("blocked").count()
        min_count = max(
            1, settings.min_count, math.ceil(settings.min_support * n_blocked)
        )
        blocked_flag = F.col("blocked").cast("bigint")
        df = df.select(
            "row",
            "tokens",
            blocked_flag.alias("right"),
            (1 - blocked_flag).alias("wrong"),
        )

        confidence = F.col("right") / (F.col("right") + F.col("wrong"))
        is_confident = confidence >= settings.min_confidence
        levels = _mine_itemsets_by_size(
            df, min_count, is_confident, settings.max_rule_tokens
        )
        itemsets = reduce(DataFrame.unionByName, levels)
        rules = itemsets.filter(
            is_confident & (F.size("tokens") <= settings.max_rule_tokens)
        ).select(
            F.array_join("tokens", " ").alias("rule"),
            "tokens",
            (F.col("right") / n_blocked).alias("support"),
            confidence.alias("confidence"),
        )
        return cls(pin_as_parquet(rules))

    def match(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        """Set ``mined_rule`` to the highest-confidence matching rule, or null if none matches."""
        row_key = get_unique_column_name(pages, "row")
        pages = _with_surrogate_key(pages.drop("mined_rule"), row_key)
        tokens_df = pages.select(row_key, tokenize_url(text_or_empty(url_column))).toDF(
            "row", "tokens"
        )
        signatures = _with_signature(tokens_df, self.rules)
        baskets = _with_surrogate_key(
            signatures.select("signature").distinct(), "basket"
        )
        sort_key = F.struct(-F.col("confidence"), -F.col("support"), "rule")
        best_rules = (
            _match_rules(baskets, self.rules)
            .groupBy("basket")
            .agg(F.min_by("rule", sort_key).alias("mined_rule"))
        )
        best_rules = pin_as_parquet(baskets.join(best_rules, "basket").drop("basket"))
        matches = lookup(signatures, best_rules, ["signature"]).filter(
            F.col("mined_rule").isNotNull()
        )
        matches = matches.select(F.col("row").alias(row_key), "mined_rule")
        return pages.join(matches, row_key, "left").drop(row_key)


def tokenize_url(url: Column) -> Column:
    """Split a URL into distinct lowercase tokens prefixed by ``host:``, ``path:`` or ``query:``."""

    def tokenize_component(prefix: str, text: Column) -> Column:
        words = F.array_remove(F.split(F.lower(text), _SEPARATOR_PATTERN), "")
        return F.transform(
            F.array_distinct(words), lambda word: F.concat(F.lit(f"{prefix}:"), word)
        )

    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    components = {"host": url_host(url), "path": url_path(url), "query": query}
    return F.concat(
        *(tokenize_component(prefix, text) for prefix, text in components.items())
    )


def apply_manual_rules(
    pages: DataFrame,
    rules: Sequence[ManualRule],
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return ``id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    The longest matching rule applies, with ties broken by input order. If no rule matches,
    ``rule`` and ``verdict`` are null.
    """
    url = text_or_empty(url_column)
    host = F.col("host")
    path = F.col("path")
    parsed_df = pages.select(column(id_column), url, url_host(url), url_path(url))
    match_exprs = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule string, verdict string>")
    )
    classified_df = parsed_df.toDF("id", "url", "host", "path").withColumn(
        "longest", longest_match
    )
    return classified_df.select("id", "url", "host", "path", "longest.*")


def classify_urls(
    pages: DataFrame,
    manual_rules: Sequence[ManualRule],
    mined_rules: MinedRules | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for each page.

    The longest matching manual rule takes precedence. If none matches, a URL is blocked when a
    mined rule matches. By default, rules are mined from the manual verdicts, generalizing them
    to similar URLs. A null URL, or one without ``://``, has an empty host and path.
    Duplicate rows are preserved.
    """
    classified_df = apply_manual_rules(pages, manual_rules, id_column, url_column)
    mined_rules = mined_rules or MinedRules.fit(
        classified_df.withColumn("blocked", F.col("verdict") == BLOCK)
    )
    fallback = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return mined_rules.match(classified_df).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", fallback).alias("verdict"),
        "mined_rule",
    )


def _with_surrogate_key(df: DataFrame, key_column: str) -> DataFrame:
    return pin_as_parquet(df.withColumn(key_column, F.monotonically_increasing_id()))


def _materialize_for_join(df: DataFrame) -> DataFrame:
    materialized_df = pin_as_parquet(df)
    return (
        F.broadcast(materialized_df)
        if can_broadcast(materialized_df)
        else materialized_df
    )


def _with_signature(df: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``signature``, the sorted subset that occurs in ``itemsets``.

    Rows with no such tokens are dropped.
    """
    vocabulary = itemsets.select(F.explode("tokens").alias("token")).distinct()
    exploded_df = df.withColumn("token", F.explode("tokens"))
    matches = exploded_df.join(_materialize_for_join(vocabulary), "token", "left_semi")
    signature = F.sort_array(F.collect_list("token")).alias("signature")
    return pin_as_parquet(matches.groupBy(*df.drop("tokens").columns).agg(signature))


def _sum_class_counts(df: DataFrame, group_key: str) -> DataFrame:
    return df.groupBy(group_key).agg(
        F.sum("right").alias("right"), F.sum("wrong").alias("wrong")
    )


def _mine_itemsets_by_size(
    df: DataFrame, min_count: int, is_confident: Column, max_size: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets that are candidate minimal rules, one DataFrame per size.

    ``right`` and ``wrong`` count the blocked and allowed URLs that contain all of ``tokens``.
    """
    is_frequent = F.col("right") >= min_count
    frequent_tokens = _sum_class_counts(
        df.withColumn("tokens", F.explode("tokens")), "tokens"
    ).filter(is_frequent)
    itemsets = pin_as_parquet(frequent_tokens.withColumn("tokens", F.array("tokens")))
    yield itemsets
    frontier = itemsets.filter(~is_confident)
    if max_size < 2 or frontier.isEmpty():
        return

    signatures = _with_signature(df, frontier).filter(F.size("signature") > 1)
    baskets = pin_as_parquet(_sum_class_counts(signatures, "signature"))
    is_blocked = F.col("right") > 0
    is_short = F.size("signature") <= SHORT_BASKET_SIZE
    n_short, n_long = (
        signatures.filter(is_blocked)
        .agg(*map(F.count_if, (is_short, ~is_short)))
        .first()
    )
    if n_short + n_long < min_count:
        return
    # An itemset below both thresholds cannot reach min_count in short and long baskets combined.
    min_short_count = max(1, min_count * n_short // (n_short + n_long))
    min_long_count = min_count - min_short_count + 1
    short_basket_itemsets = frontier.select("tokens").limit(0)
    if n_short:
        # FP-growth rounds its threshold up, so subtract 0.5 to guard against floating-point error.
        fp_growth = FPGrowth(
            itemsCol="signature", minSupport=(min_short_count - 0.5) / n_short
        )
        fp_itemsets = fp_growth.fit(
            signatures.filter(is_blocked & is_short)
        ).freqItemsets
        fp_itemsets = fp_itemsets.select(F.sort_array("items").alias("tokens"))
        short_basket_itemsets = pin_as_parquet(
            fp_itemsets.filter(F.size("tokens") <= max_size)
        )

    for size in range(2, max_size + 1):
        candidates = short_basket_itemsets.filter(F.size("tokens") == size)
        if n_long >= min_long_count:
            extended_df = _extend_itemsets(
                _find_contained_itemsets(
                    baskets.filter(is_blocked & ~is_short), frontier, size - 1
                )
            )
            long_basket_itemsets = _sum_class_counts(extended_df, "tokens").filter(
                F.col("right") >= min_long_count
            )
            candidates = candidates.union(
                long_basket_itemsets.select("tokens")
            ).distinct()
        candidates = pin_as_parquet(_prune_candidates(candidates, frontier, size))
        if candidates.isEmpty():
            return
        class_counts = _sum_class_counts(
            _find_contained_itemsets(baskets, candidates, size), "tokens"
        ).filter(is_frequent)
        itemsets = pin_as_parquet(class_counts.join(candidates, "tokens"))
        yield itemsets.drop("wrong_of_part")
        # A token that removes no false positives is redundant in this itemset and every superset.
        frontier = itemsets.filter(
            ~is_confident & (F.col("wrong") < F.col("wrong_of_part"))
        )


def _prune_candidates(
    candidates: DataFrame, frontier: DataFrame, size: int
) -> DataFrame:
    """Keep candidates whose subsets of ``size - 1`` tokens are all in ``frontier``.

    ``wrong_of_part`` holds the minimum ``wrong`` count among those subsets.
    """
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    frontier_lookup = _materialize_for_join(
        frontier.select(F.col("tokens").alias("part"), "wrong")
    )
    matches = candidates.withColumn("part", F.explode(subsets)).join(
        frontier_lookup, "part"
    )
    subset_stats = matches.groupBy("tokens").agg(
        F.count("*").alias("parts"), F.min("wrong").alias("wrong_of_part")
    )
    return subset_stats.filter(F.col("parts") == size).drop("parts")


def _find_contained_itemsets(
    baskets: DataFrame, itemsets: DataFrame, size: int
) -> DataFrame:
    """Return one row per basket and contained itemset (``tokens``) of length ``size``."""
    matches = baskets.withColumn("tokens", F.array().cast("array<string>"))
    for length in range(1, size + 1):
        prefixes = itemsets.select(
            F.slice("tokens", 1, length).alias("tokens")
        ).distinct()
        matches = _extend_itemsets(matches).join(
            _materialize_for_join(prefixes), "tokens", "left_semi"
        )
    return matches


def _extend_itemsets(df: DataFrame) -> DataFrame:
    """Extend ``tokens`` by each signature token that sorts after them, one row per extension."""
    last_token = F.coalesce(F.try_element_at("tokens", F.lit(-1)), F.lit(""))
    extensions = df.withColumn("token", F.explode("signature")).filter(
        F.col("token") > last_token
    )
    return extensions.withColumn("tokens", F.concat("tokens", F.array("token"))).drop(
        "token"
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to the rules whose tokens are all in its ``signature``."""
    rule_columns = ["rule", "support", "confidence"]
    rule_size = F.size("tokens").alias("needs")
    inverted_index = _materialize_for_join(
        rules.select(F.explode("tokens").alias("token"), *rule_columns, rule_size)
    )
    matches = baskets.select("basket", F.explode("signature").alias("token")).join(
        inverted_index, "token"
    )
    match_counts = matches.groupBy("basket", *rule_columns, "needs").count()
    return match_counts.filter(F.col("count") == F.col("needs")).drop("count", "needs")
