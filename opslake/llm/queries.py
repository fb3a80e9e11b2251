"""Per-document reports. Each applies one operator to the full ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm import licenses, mixing
from opslake.llm.columns import in_fold, text_or_empty, token_count
from opslake.llm.decontamination import benchmark_overlap
from opslake.llm.language import fit_language_classifier
from opslake.llm.language_model import fit_language_model
from opslake.llm.minhash import MinHash
from opslake.llm.near_duplicates import near_duplicate_components
from opslake.llm.pii import detect_pii
from opslake.llm.quality import fit_quality_classifier
from opslake.llm.sharding import assign_shards
from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.joins import broadcast_if_small
from opslake.runtime import stage

SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIN_QUALITY_SCORE = 0.3
# PII types that can be identified by format alone.
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def plan_default_mixture(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan a mixture of 1.5 corpus epochs, weighted by ``SOURCE_WEIGHTS`` and capped at two epochs per source."""
    sources = mixing.assign_round_robin_weights(
        mixing.source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.plan_mixture(sources, epochs=1.5, max_epochs=2)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and flag documents with at least 5% overlap."""
    overlap = benchmark_overlap(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's size, checksum and position in 16 source-stratified shards with equal row counts."""
    text_bytes = text_or_empty().cast("binary")
    return assign_shards(read_table(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mixture samples from each document, with its source's size and target."""
    doc_sizes = read_table(spark, data_dir).select(
        "doc_id", "source", token_count().alias("size")
    )
    doc_sizes = stage(
        with_sql_columns(doc_sizes, row_number="monotonically_increasing_id()")
    )
    plan = plan_default_mixture(doc_sizes, F.col("size"))
    sampled_sizes = summarize(
        mixing.sample_mixture(doc_sizes, plan), ["row_number"], taken="sum(size)"
    )
    targets = broadcast_if_small(
        plan.selectExpr("source AS planned_source", "source_size", "target")
    )
    return (
        doc_sizes.join(sampled_sizes, "row_number", "left")
        .join(targets, F.expr("source <=> planned_source"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails, IP addresses, card numbers and phone numbers in each document, and list all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detect_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("pii").alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license name positions, all matched licenses and the highest containment score."""

    def concat_labels(matches_column: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_column}.label)), ',')"

    license_names = [template.label for template in licenses.LICENSE_NAMES]
    scanned = licenses.scan_licenses(read_table(spark, data_dir))
    return scanned.withColumn(
        "named",
        F.filter(
            "matches", lambda match: match.verbatim & match.label.isin(license_names)
        ),
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.start) AS first_word",
        "array_max(named.start) AS last_word",
        f"{concat_labels('named')} AS base_labels",
        f"{concat_labels('matches')} AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is marked ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    classifier = fit_language_classifier(docs.where("NOT held_out"))
    return classifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality. One of five folds is marked ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(0, 5)
    classifier = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return classifier.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability. One of seven folds is marked ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 7)
    model = fit_language_model(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of word bigrams, and flag each component's representative."""
    return near_duplicate_components(
        read_table(spark, data_dir), MinHash(shingle_words=2, min_percent=80)
    ).drop("doc")
