"""Five-stage pipeline that turns raw documents into token shards for training.

Each stage takes a SparkSession, the output of the previous stage, and the table directory. Its
output is written to the shared scratch directory and read back, so losing an executor recomputes at
most part of one stage. See each operator's docstring for how it handles null and empty texts,
duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.core.workspace import pin_as_parquet
from tabfit.llm.columns import word_count
from tabfit.llm.decontamination import decontaminate
from tabfit.llm.quality import QualityFilter, extract_text_features
from tabfit.llm.queries import (
    fit_source_mix,
    load_training_labels,
    write_and_verify_shards,
)
from tabfit.llm.simhash import drop_near_duplicates
from tabfit.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality ranker trained on ``labels``. Without labels, keep all."""
    return QualityFilter.fit(
        extract_text_features(docs), load_training_labels(spark, sf_dir)
    ).keep(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document of each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    return fit_source_mix(docs, word_count(F.col("text"))).apply(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids and return its location and checksum, read back from the shards."""
    return write_and_verify_shards(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin_as_parquet(stage(spark, docs, sf_dir))
    return docs
