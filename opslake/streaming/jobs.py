"""Jobs that replay the raw tables through a streaming load and return its output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import BAGGAGE, BOOKINGS, CHANGE_FEED_ENTITIES, PAYMENTS
from opslake.functions.dates import utc_date
from opslake.operators.frames import summarize
from opslake.sinks.lake import Lake
from opslake.sources.raw import RawZone
from opslake.streaming.flows import (
    UpsertFlow,
    DailyCountFlow,
    DeduplicationFlow,
    FileIngestFlow,
    LateDataFlow,
    PaymentMatchFlow,
)
from opslake.streaming.replay import replay

# Number of batches to split history into for flows that are not replayed one day at a time.
REPLAY_BATCH_COUNT = 3


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    deliveries: int = REPLAY_BATCH_COUNT,
) -> DataFrame:
    """Ingest each booking file exactly once as it lands, and count its loaded, invalid and malformed records."""
    flow = FileIngestFlow(Lake.open(spark, output_root), BOOKINGS)
    listing = (
        RawZone(spark, data_dir)
        .landing_files()
        .where(f"contains(file_path, '_{BOOKINGS.token}_')")
    )
    replay(flow, [listing], deliveries, arrival=utc_date("landed_at"))
    records = flow.loaded().unionByName(flow.rejected(), allowMissingColumns=True)
    return summarize(
        records.withColumnRenamed("ingestion_date", "extract_date"),
        ["file_path", "extract_date"],
        loaded="count_if(reject_reasons IS NULL)",
        invalid="count_if(reject_reasons != 'malformed')",
        malformed="count_if(reject_reasons = 'malformed')",
        fare_total="coalesce(sum(fare_amount), 0)",
    )


def stream_dedup(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate booking versions within files, across reruns and across extract dates."""
    flow = DeduplicationFlow(Lake.open(spark, output_root), BOOKINGS)
    replay(flow, [RawZone(spark, data_dir).stored(BOOKINGS)])
    return flow.versions.read()


def stream_upsert(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    deliveries: int = REPLAY_BATCH_COUNT,
) -> DataFrame:
    """Upsert payment changes into a current-state table and quarantine invalid rows as they arrive."""
    flow = UpsertFlow(Lake.open(spark, output_root), PAYMENTS)
    replay(flow, [RawZone(spark, data_dir).stored(PAYMENTS)], deliveries)
    return flow.current.read().drop(
        "payment_ts", "method", "created_at", "ingestion_timestamp"
    )


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    deliveries: int = REPLAY_BATCH_COUNT,
) -> DataFrame:
    """Maintain running daily counts of total and invalid rows for each change feed."""
    raw = RawZone(spark, data_dir)
    flow = DailyCountFlow(Lake.open(spark, output_root), CHANGE_FEED_ENTITIES)
    replay(flow, [raw.stored(entity) for entity in CHANGE_FEED_ENTITIES], deliveries)
    return flow.counts.read()


def stream_late_rows(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    allowed_lateness: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Route baggage events that arrive behind the watermark to a late data table instead of dropping them."""
    flow = LateDataFlow(Lake.open(spark, output_root), BAGGAGE, allowed_lateness)
    replay(flow, [RawZone(spark, data_dir).stored(BAGGAGE)])
    return flow.late().selectExpr(
        "baggage_id", "batch_id", "extract_date", "updated_at", "watermark_ts"
    )


def stream_booking_payment_match(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    max_wait: timedelta = timedelta(minutes=90),
) -> DataFrame:
    """Match bookings to payments captured within ``max_wait``, regardless of which arrives first."""
    raw = RawZone(spark, data_dir)
    flow = PaymentMatchFlow(Lake.open(spark, output_root), max_wait)
    replay(flow, [raw.stored(BOOKINGS), raw.stored(PAYMENTS)])
    return flow.matches.read()
