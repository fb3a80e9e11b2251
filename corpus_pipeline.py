"""Build training shards from raw documents: identify languages, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output and the directory of the input tables.
Stages accept the same input as their underlying operators and pass extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession

from opslake.llm.decontamination import drop_contaminated
from opslake.llm.language import fit_language_classifier
from opslake.llm.minhash import MinHash
from opslake.llm.mixing import sample_mixture
from opslake.llm.near_duplicates import drop_near_duplicates
from opslake.llm.queries import SHARDS, read_table, plan_default_mixture
from opslake.llm.sharding import assign_shards
from opslake.runtime import keeps_only_result, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on ``lang`` and drop texts that are null, have no letters or match no known language."""
    return fit_language_classifier(docs).keep_identified(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle similarity), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in 13-grams from ``benchmark``. Empty documents are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample every source, including null, to its target. Each row appears at most twice and keeps its id."""
    return sample_mixture(docs, plan_default_mixture(docs))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Each upsampled copy of a row gets its own position."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Only the final result is retained.
    """
    *upstream_transforms, final_transform = (transform for _, transform in STAGES)
    docs = read_table(spark, sf_dir)
    for transform in upstream_transforms:
        docs = stage(transform(spark, docs, sf_dir))
    return final_transform(spark, docs, sf_dir)
