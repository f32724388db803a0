"""Corpus operators with production settings, run on a directory of ``<table>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding). Queries expressible in SQL have a DuckDB equivalent in a constant next to the function.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.core.literals import create_literal_df
from tabfit.core.workspace import new_scratch_path, pin_as_parquet
from tabfit.llm.columns import word_count
from tabfit.llm.decontamination import build_contamination_report
from tabfit.llm.encoding import get_tokenizer_path
from tabfit.llm.language import TextModel, identify_languages
from tabfit.llm.mixing import SourceMix
from tabfit.llm.personal_data import CORE_RECOGNIZERS, detect_pii
from tabfit.llm.quality import QUALITY_THRESHOLD, QualityFilter, extract_text_features
from tabfit.llm.search import quantise, find_top_k
from tabfit.llm.simhash import find_near_duplicate_groups
from tabfit.llm.token_counts import TokenCounter
from tabfit.llm.token_shards import TokenShards
from tabfit.llm.url_filter import ALLOW, BLOCK, ManualRule, classify_urls
from tabfit.sources.tables import read_table

log = logging.getLogger(__name__)

# Weights are assigned to sources round-robin. Their total budget is a multiple of the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_RATIO = 1.5
MAX_REPEATS = 2

COUNTING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TRAINING_VOCABULARY = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0

VECTOR_SCALE = 1024
QUERY_ID_STRIDE = 100
NUM_NEIGHBOURS = 10

HOLDOUT_MODULUS = 5

URL_RULES = (
    ManualRule(ALLOW, "com"),
    ManualRule(BLOCK, "example.com", "/en/"),
    ManualRule(ALLOW, "www.example.com", "/en/"),
    ManualRule(BLOCK, "net", "/es/"),
    ManualRule(BLOCK, "net", "/fr/"),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    size = word_count(F.col("text")).alias("size")
    docs = pin_as_parquet(
        read_table(spark, data_dir, "documents").select("doc_id", "source", size)
    )
    mix = fit_source_mix(docs, F.col("size"))
    quotas = create_literal_df(
        spark,
        [(source, quota.size, quota.target) for source, quota in mix.quotas.items()],
        "quota_source string, source_size bigint, target double",
    )
    join_condition = F.col("source").cast("string").eqNullSafe(F.col("quota_source"))
    copies = F.size("taken_for")
    return (
        mix.assign(docs)
        .join(F.broadcast(quotas), join_condition)
        .withColumns({"taken": F.col("size") * copies, "copies": copies})
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core PII types."""
    detections = detect_pii(read_table(spark, data_dir, "documents"))
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = TokenCounter.fit(docs, get_tokenizer_path(COUNTING_VOCABULARY)).count(docs)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using its markup, its URL and a model fit on the documents."""
    model = TextModel.fit(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th id, excluding self-matches."""
    vector = quantise(F.col("embedding"), VECTOR_SCALE).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return find_top_k(
        vectors.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor({VECTOR_SCALE} * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % {QUERY_ID_STRIDE} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    features = extract_text_features(read_table(spark, data_dir, "documents"))
    scored = QualityFilter.fit(features, load_training_labels(spark, data_dir)).score(
        features
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "strength"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs as allowed or blocked using the manual rules and rules mined from them."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read them back and report on each document."""
    return write_and_verify_shards(read_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def fit_source_mix(docs: DataFrame, size: Column) -> SourceMix:
    """Fit a source mix on ``docs`` using the production settings."""
    return SourceMix.fit(docs, size, SOURCE_WEIGHTS, MIX_BUDGET_RATIO, MAX_REPEATS)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels, excluding the 20% held out for evaluating the filter."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def write_and_verify_shards(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token shards and read them back, returning each document's position and checksum.

    ``folder`` defaults to a new path in the shared scratch directory.
    """
    folder = folder or new_scratch_path(docs.sparkSession, "tokens")
    shards = TokenShards.write(
        docs, folder, get_tokenizer_path(TRAINING_VOCABULARY), EOS_TOKEN_ID
    )
    log.info("Wrote %d tokens to %s", shards.n_tokens, folder)
    return shards.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
