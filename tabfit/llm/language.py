"""Bayesian language identification for web pages, combining four signals.

The posterior of a language is the product of

- the likelihood of the page's text under a byte trigram model,
- the likelihood of the language declared in the HTML, learned from how often it is correct,
- an odds multiplier for languages associated with the URL's country-code TLD, and
- the host prior, smoothed hierarchically towards its domain, its TLD and the whole crawl.

Priors are leave-one-out sums of text likelihoods (votes), so a page's own text counts only once.
The text likelihood dominates for long texts, and the priors dominate for short ones.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.core.workspace import pin_as_parquet
from tabfit.functions.columns import column, literal_array
from tabfit.llm.columns import text_or_empty, url_host
from tabfit.llm.workers import (
    flatten_binary_array,
    map_texts,
    matrix_to_list_array,
    distribute_library,
    iter_text_slices,
)
from tabfit.operators.lookup import lookup

# The model has one weight per language and bucket, so these limits bound its broadcast size.
MAX_LANGUAGES = 256
BUCKET_BITS = 16

# Smoothing strength: the pseudo-count, in pages, that each prior level takes from its parent.
PRIOR_PAGES = 5.0
# Prior probability that a declared language is correct, before updating on the crawl.
DECLARED_LANG_CONFIDENCE = 0.9
SUFFIX_ODDS = 8.0

# Country-code TLDs associated with each language.
LANGUAGE_TLDS = {
    "de": ("at", "ch", "de"),
    "en": ("au", "ca", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("be", "ca", "ch", "fr"),
    "it": ("ch", "it"),
    "nl": ("be", "nl"),
    "pt": ("br", "pt"),
}

_POOLED_WEIGHT = 0.05
_MIN_LIKELIHOOD = 1e-12

# As in a browser, an unclosed script, style or comment extends to the end of the page.
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^<>]*+>|\z)|<!--.*?(?:-->|\z)"
)
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*+>|&#?\w++;"
_BOILERPLATE_TAGS = ("nav", "footer", "aside")
# If the same tag is nested deeper than this, the text of the outer elements is not removed.
_MAX_NESTING_DEPTH = 8
_DECLARED_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]++)"""

# Lowercase ASCII letters, keep non-ASCII bytes and map everything else to a space.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).islower() else 32
        for byte in bytes(range(256)).lower()
    ],
    np.uint32,
)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios per language and trigram bucket, relative to all languages pooled."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, text_column: str = "text", language_column: str = "lang"
    ) -> "TextModel":
        """Fit on trigram counts from the full text of every document with a non-null language."""
        distribute_library(docs.sparkSession)
        language = column(language_column).cast("string")
        labelled_df = docs.filter(language.isNotNull())
        language_rows = labelled_df.select(language).distinct().take(MAX_LANGUAGES + 1)
        languages = sorted(name for (name,) in language_rows)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"'{language_column}' has over {MAX_LANGUAGES} languages")

        lang_index = F.array_position(literal_array(languages, "string"), language) - 1
        texts_df = labelled_df.select(
            lang_index, _pad_with_spaces(text_or_empty(text_column)).cast("binary")
        )
        partial_counts_df = texts_df.toDF("place", "text").mapInArrow(
            _count, "place long, bucket long, n long"
        )
        lang_indices, buckets, totals = (
            partial_counts_df.groupBy("place", "bucket").sum("n").toArrow().columns
        )
        counts = np.zeros((len(languages), 2**BUCKET_BITS), np.float32)
        counts[lang_indices.to_numpy(), buckets.to_numpy()] = totals.to_numpy()

        expected = np.outer(
            counts.sum(axis=1), counts.sum(axis=0) / max(counts.sum(), 1)
        )
        ratios = np.divide(
            counts, expected, out=np.ones_like(counts), where=expected > 0
        )
        # Divide by 3 because each byte is part of three trigrams.
        return cls(tuple(languages), np.log1p((1 - _POOLED_WEIGHT) * (ratios - 1)) / 3)

    def likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return per-language likelihoods that sum to 1, or all zeros if no trigram is known."""
        weights = spark.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.LargeBinaryArray) -> pa.ListArray:
            buckets, offsets = _hash_trigrams(texts)
            log_scores = np.zeros((len(texts), len(weights.value)))
            for lang_index, lang_weights in enumerate(weights.value):
                log_scores[:, lang_index] = np.add.reduceat(
                    lang_weights[buckets], offsets[:-1], dtype=np.float64
                )
            odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
            return matrix_to_list_array(
                odds / odds.sum(axis=1, keepdims=True) * log_scores.any(axis=1)[:, None]
            )

        return map_texts(
            spark, _pad_with_spaces(text), score_batch, pa.list_(pa.float64())
        )


def extract_visible_text(html: Column) -> Column:
    """Extract page text, stripping tags, entities, scripts, navigation, asides and footers.

    For an unclosed ``nav``, ``aside`` or ``footer``, only the tag itself is removed.
    """
    markup_pattern = "(?i)" + "|".join(
        [*map(_build_element_pattern, _BOILERPLATE_TAGS), _TAG_OR_ENTITY_PATTERN]
    )
    return F.regexp_replace(
        F.regexp_replace(html, _HIDDEN_CONTENT_PATTERN, " "), markup_pattern, " "
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    language_tlds: Mapping[str, Sequence[str]] = LANGUAGE_TLDS,
) -> DataFrame:
    """Return the id, ``host``, ``declared_lang``, ``text_lang``, ``lang`` and its ``probability``.

    Every row is classified, including duplicates, and ties go to the language that sorts first.
    Signals that are null, empty or unknown to the model are ignored: a page without usable text
    has a null ``text_lang`` and falls back on its priors. Pages without a URL are grouped as one
    host. A model with no languages yields null. Plain text is accepted in place of HTML.
    """
    html = text_or_empty(html_column)
    host = F.regexp_replace(
        url_host(text_or_empty(url_column)), r"(?s)^.*@|:[0-9]*+$", ""
    )
    declared_lang = F.nullif(
        F.lower(F.regexp_extract(html, _DECLARED_LANG_PATTERN, 1)), F.lit("")
    )
    df = pages.select(
        column(id_column), host, declared_lang, extract_visible_text(html)
    )
    df = df.toDF("id", "host", "declared_lang", "text")
    languages = literal_array(model.languages, "string")

    if model.languages:
        signal_columns = {
            "own": model.likelihoods(pages.sparkSession, F.col("text")),
            "declared": F.zeroifnull(
                F.array_position(languages, F.col("declared_lang"))
            ).cast("int"),
        }
        df = pin_as_parquet(df.withColumns(signal_columns).drop("text"))
        df = _with_posterior(df, model.languages, language_tlds)
    else:
        null_scores = F.lit(None).cast("array<double>")
        df = df.withColumns({"own": null_scores, "posterior": null_scores})

    def get_top_language(name: str) -> Column:
        position = F.array_position(name, F.array_max(name)).cast("int")
        return F.when(F.array_max(name) > 0, F.get(languages, position - 1))

    posterior_sum = F.aggregate("posterior", F.lit(0.0), _add)
    return df.select(
        F.col("id").alias(id_column),
        "host",
        "declared_lang",
        get_top_language("own").alias("text_lang"),
        get_top_language("posterior").alias("lang"),
        (F.array_max("posterior") / posterior_sum).alias("probability"),
    )


def _build_element_pattern(name: str) -> str:
    """Build an element regex, capped at ``_MAX_NESTING_DEPTH`` to stay linear on unclosed tags."""
    flat_content = content = rf"[^<]++|<(?!/?{name}[\s/>])"
    for _ in range(_MAX_NESTING_DEPTH):
        element = rf"<{name}(?=[\s/>])(?:{content})*+</{name}(?=[\s/>])[^<>]*+>"
        content = f"{flat_content}|{element}"
    return element


def _with_posterior(
    df: DataFrame, languages: Sequence[str], language_tlds: Mapping[str, Sequence[str]]
) -> DataFrame:
    n_languages = len(languages)
    # One row per declared language; row 0 is for missing or unrecognized declarations.
    votes_by_declared = np.zeros((n_languages + 1, n_languages))
    for declared_index, votes in _votes(
        df, "own", F.col("declared"), n_languages
    ).collect():
        votes_by_declared[declared_index] = votes
    crawl_votes = _exclude_own_vote(
        literal_array(votes_by_declared.sum(axis=0).tolist(), "double")
    )

    df = lookup(df, _aggregate_host_votes(df, n_languages), ["host"])
    tld = F.substring_index("host", ".", -1)
    tld_matches = F.array(
        *(tld.isin(*language_tlds.get(name, ())) for name in languages)
    )
    crawl_prior = _smooth_votes(crawl_votes, F.array_repeat(F.lit(1.0), n_languages))
    tld_odds = F.transform(
        tld_matches, lambda is_match: F.when(is_match, SUFFIX_ODDS).otherwise(1.0)
    )
    df = df.withColumn(
        "prior", F.zip_with(crawl_prior, tld_odds, lambda prior, factor: prior * factor)
    )
    for level in ("suffix_votes", "domain_votes", "host_votes"):
        df = df.withColumn(
            "prior", _smooth_votes(_exclude_own_vote(F.col(level)), F.col("prior"))
        )

    declared_votes = F.get(
        literal_array(votes_by_declared.tolist(), "array<double>"), F.col("declared")
    )
    df = df.withColumns(
        {"crawl": crawl_votes, "alike": _exclude_own_vote(declared_votes)}
    )

    def compute_posterior(prior: Column, lang_index: Column) -> Column:
        error_prob = (1 - DECLARED_LANG_CONFIDENCE) / max(n_languages - 1, 1)
        declared_prior = F.when(
            F.col("declared") == lang_index + 1, DECLARED_LANG_CONFIDENCE
        ).otherwise(error_prob)
        joint_count = F.get("alike", lang_index)
        lang_count = F.get("crawl", lang_index)
        declared_likelihood = (joint_count + PRIOR_PAGES * declared_prior) / (
            lang_count + PRIOR_PAGES
        )
        text_likelihood = F.get("own", lang_index) + _MIN_LIKELIHOOD
        return (
            prior
            * text_likelihood
            * F.when(F.col("declared") > 0, declared_likelihood).otherwise(1.0)
        )

    return df.withColumn("posterior", F.transform("prior", compute_posterior))


def _aggregate_host_votes(df: DataFrame, n_languages: int) -> DataFrame:
    """Sum text likelihoods at the host, domain and TLD levels, returning one row per ``host``."""
    hosts_df = pin_as_parquet(
        _votes(df, "own", F.col("host"), n_languages).toDF("host", "host_votes")
    )
    for level, n_labels in (("domain", 2), ("suffix", 1)):
        key = F.substring_index("host", ".", -n_labels)
        level_df = pin_as_parquet(
            _votes(hosts_df, "host_votes", key, n_languages).toDF(
                level, f"{level}_votes"
            )
        )
        hosts_df = pin_as_parquet(
            lookup(hosts_df.withColumn(level, key), level_df, [level]).drop(level)
        )
    return hosts_df


def _votes(df: DataFrame, name: str, key: Column, n_languages: int) -> DataFrame:
    return df.groupBy(key).agg(
        F.array(*(F.sum(F.get(name, i)) for i in range(n_languages)))
    )


def _exclude_own_vote(votes: Column) -> Column:
    return F.zip_with(
        votes, "own", lambda total, own_vote: F.greatest(total - own_vote, F.lit(0.0))
    )


def _smooth_votes(votes: Column, parent: Column) -> Column:
    """Add ``PRIOR_PAGES`` pseudo-counts to ``votes``, distributed in proportion to ``parent``."""

    def add_pseudo_counts(total: Column) -> Column:
        return F.zip_with(
            votes, parent, lambda vote, weight: vote + PRIOR_PAGES * weight / total
        )

    return F.aggregate(parent, F.lit(0.0), _add, add_pseudo_counts)


def _add(so_far: Column, value: Column) -> Column:
    return so_far + value


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _hash_trigrams(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each byte of the padded texts; spaces map to bucket 0."""
    data, offsets = flatten_binary_array(texts)
    folded = _CASE_FOLD_TABLE[np.pad(data, 1)]
    trigrams = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    buckets = trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
    return (buckets * (folded[1:-1] != ord(" "))).astype(np.int64), offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(int)
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            lang_indices = batch["place"][rows].to_numpy()
            for lang_index in np.unique(lang_indices).tolist():
                buckets, _ = _hash_trigrams(texts.filter(lang_indices == lang_index))
                counts[lang_index] += np.bincount(buckets, minlength=2**BUCKET_BITS)
    for lang_index, lang_counts in counts.items():
        nonzero = np.flatnonzero(lang_counts[1:]) + 1
        yield pa.record_batch(
            {
                "place": np.full(len(nonzero), lang_index),
                "bucket": nonzero,
                "n": lang_counts[nonzero],
            }
        )
