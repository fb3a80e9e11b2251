"""Streaming loads. Each takes streaming DataFrames from any source and writes its tables to a lake.

A run processes the available data and stops; the next run resumes from the checkpoint. Writes are keyed by
micro-batch number, so retrying a batch after a failure neither loses nor duplicates rows.
"""

import threading
from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from opslake.entities import (
    BOOKINGS,
    LINEAGE_COLUMNS,
    PAYMENTS,
    RECENCY_COLUMNS,
    Entity,
)
from opslake.functions.sql import literal
from opslake.operators.canonical import (
    split_accepted_rejected,
    filter_valid,
    reject_reasons,
    to_canonical,
)
from opslake.operators.dedup import newest, newest_valid
from opslake.operators.frames import with_sql_columns, summarize, union_all
from opslake.operators.history import compare_with_stored
from opslake.operators.joins import semi_join, lookup_join
from opslake.runtime import (
    materialize,
    observe_metrics,
    is_local_mode,
    run_concurrently,
)
from opslake.session import settings
from opslake.sinks.lake import Lake
from opslake.sinks.tables import AppendTable, FirstSeenTable, UpsertTable
from opslake.sources.landing import get_text_extracts
from opslake.sources.raw import stored_schema
from opslake.sources.records import to_validated_rows, parse_file_records

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_query_start_lock = threading.Lock()


class Flow(ABC):
    """A streaming query whose checkpoint and output tables share one lake directory."""

    output_mode = "append"

    def __init__(self, lake: Lake, name: str):
        self.lake = Lake(lake.spark, lake.path("streams", name))

    def start(self, *streams: DataFrame) -> StreamingQuery:
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = writer.option(
            "checkpointLocation", self.lake.path("checkpoint")
        ).trigger(availableNow=True)
        # A query copies the session config when it starts.
        with _query_start_lock, settings(self.lake.spark, self.query_settings()):
            return writer.start()

    def query_settings(self) -> dict[str, str]:
        """Cap shuffle partitions at the core count in local mode, since each has its own state store files."""
        spark = self.lake.spark
        if not is_local_mode(spark):
            return {}
        return {
            _SHUFFLE_PARTITIONS_SETTING: str(
                min(
                    int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
                    spark.sparkContext.defaultParallelism,
                )
            )
        }

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the query's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""


class FileIngestFlow(Flow):
    """Ingests an entity's extract files from a stream of landing zone listings."""

    def __init__(self, lake: Lake, entity: Entity):
        super().__init__(lake, f"{entity.name}_files")
        self.entity = entity

    def transform(self, listing: DataFrame) -> DataFrame:
        return to_validated_rows(
            parse_file_records(get_text_extracts(listing, self.entity)), self.entity
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        valid_rows, invalid_rows = split_accepted_rejected(
            materialize(with_sql_columns(batch, micro_batch=str(batch_no)))
        )
        partition_columns = ["ingestion_date", "micro_batch"]
        run_concurrently(
            self.lake.spark,
            lambda: self.lake.write_partitions(
                self.entity.name, valid_rows.drop("record_text"), partition_columns
            ),
            lambda: self.lake.write_partitions(
                "rejected", invalid_rows.drop(*self.entity.columns), partition_columns
            ),
        )

    def loaded(self) -> DataFrame:
        return self.lake.read(
            self.entity.name,
            f"ingestion_date date, file_path string, {self.entity.schema}",
        )

    def rejected(self) -> DataFrame:
        schema = "ingestion_date date, file_path string, record_no int, reject_reasons string, record_text string"
        return self.lake.read("rejected", schema)


class DeduplicationFlow(Flow):
    """Appends each distinct valid version of an entity's rows once, no matter how late duplicates arrive.

    Uses a stateful aggregation rather than ``dropDuplicates``: duplicates are combined before the shuffle, and the
    first extract date is correct even when a micro-batch spans several dates.
    """

    output_mode = "update"

    def __init__(self, lake: Lake, entity: Entity):
        super().__init__(lake, f"{entity.name}_versions")
        self.entity = entity
        self.versions = FirstSeenTable(
            self.lake, "versions", f"{entity.schema}, first_extract_date date"
        )

    def query_settings(self) -> dict[str, str]:
        """Keep the unbounded version state off-heap in RocksDB, unless the session configures another provider."""
        return {
            **super().query_settings(),
            _STATE_PROVIDER_SETTING: self.lake.spark.conf.get(
                _STATE_PROVIDER_SETTING, _ROCKSDB_PROVIDER
            ),
        }

    def transform(self, raw_stream: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
        valid_rows = with_sql_columns(
            filter_valid(to_canonical(raw_stream, self.entity)),
            batch_time="current_timestamp()",
        )
        return summarize(
            valid_rows,
            self.entity.columns,
            first_extract_date="min(extract_date)",
            is_new="min(batch_time) = max(batch_time)",
            is_earliest="min(struct(extract_date, batch_time)).batch_time = max(batch_time)",
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.versions.rewrite(batch_no, batch.where("is_earliest"))


class UpsertFlow(Flow):
    """Upserts the latest valid row per key and quarantines each invalid row once per source batch."""

    def __init__(self, lake: Lake, entity: Entity):
        super().__init__(lake, f"{entity.name}_current")
        self.entity = entity
        self.current = UpsertTable(
            self.lake, "current", entity.versioned_schema, [entity.key]
        )
        self.rejected = AppendTable(
            self.lake, "rejected", f"{stored_schema(entity)}, reject_reasons string"
        )

    def transform(self, raw_stream: DataFrame) -> DataFrame:
        df = to_canonical(
            raw_stream, self.entity, [*LINEAGE_COLUMNS, "struct(*) AS sent"]
        )
        return with_sql_columns(df, sent="if(is_valid, NULL, sent)")

    def store(self, batch: DataFrame, batch_no: int) -> None:
        df, key = materialize(batch), self.entity.key
        invalid_rows = df.where("NOT is_valid").selectExpr(
            "sent.*", f"{reject_reasons(self.entity)} AS reject_reasons"
        )
        new_rejects = invalid_rows.distinct().join(
            self.rejected.read(), [self.entity.stored_key, "batch_id"], "left_anti"
        )
        valid_rows = df.where("is_valid")
        existing_rows = self.current.read(valid_rows.select(key)).select(
            key, *RECENCY_COLUMNS
        )
        upserts = compare_with_stored(
            newest(valid_rows, [key]), existing_rows, key
        ).where("is_newer")
        run_concurrently(
            self.lake.spark,
            lambda: self.rejected.write(batch_no, new_rejects),
            lambda: self.current.write(batch_no, upserts),
        )


class DailyCountFlow(Flow):
    """Counts total and invalid rows per entity and UTC ingestion day."""

    output_mode = "update"

    def __init__(self, lake: Lake, entities: tuple[Entity, ...]):
        super().__init__(lake, "daily_counts")
        self.entities = entities
        schema = "entity string, window_start timestamp, row_count bigint, invalid_rows bigint, last_arrival timestamp"
        self.counts = UpsertTable(
            self.lake, "counts", schema, ["entity", "window_start"]
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        incoming_rows = union_all(
            to_canonical(raw_stream, entity).selectExpr(
                f"'{entity.name}' AS entity", "ingestion_timestamp", "is_valid"
            )
            for entity, raw_stream in zip(self.entities, streams, strict=True)
        )
        return summarize(
            with_sql_columns(
                incoming_rows, window_start="window(ingestion_timestamp, '1 day').start"
            ),
            ["entity", "window_start"],
            row_count="count(*)",
            invalid_rows="count_if(NOT is_valid)",
            last_arrival="max(ingestion_timestamp)",
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.counts.rewrite(batch_no, batch)


class LateDataFlow(Flow):
    """Routes valid rows that arrive behind the event-time watermark to a late data table.

    Spark's built-in watermark would drop them, so the maximum ``updated_at`` per extract date is tracked in a
    table instead. A date's watermark is the maximum over all earlier dates, minus the allowed lateness.
    An out-of-order file may advance the watermarks of later dates, so those dates are then reclassified.
    """

    def __init__(self, lake: Lake, entity: Entity, allowed_lateness: timedelta):
        super().__init__(lake, f"{entity.name}_lateness")
        self.entity = entity
        self.allowed_lateness = allowed_lateness
        self._schema = f"{entity.schema}, batch_id string, extract_date date"
        self.counted = AppendTable(self.lake, "counted", self._schema)
        self.high_marks = AppendTable(
            self.lake, "high_marks", "extract_date date, updated_at timestamp"
        )

    def transform(self, raw_stream: DataFrame) -> DataFrame:
        return to_canonical(raw_stream, self.entity)

    def store(self, batch: DataFrame, batch_no: int) -> None:
        incoming_rows, observation = observe_metrics(
            newest_valid(batch, [self.entity.key, "batch_id"]),
            first_day="min(extract_date)",
        )
        self.counted.rewrite(batch_no, incoming_rows)
        event_times = (
            self.counted.read_last()
            .select("extract_date", "updated_at")
            .union(self.high_marks.read_last())
        )
        self.high_marks.write(
            batch_no,
            summarize(event_times, ["extract_date"], updated_at="max(updated_at)"),
        )

        prior_max_expr = "max(updated_at) OVER (ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        watermark_expr = f"timestamp_micros(unix_micros({prior_max_expr}) - {_to_micros(self.allowed_lateness)})"
        watermarks = self.high_marks.read_last().selectExpr(
            "extract_date", f"{watermark_expr} AS watermark_ts"
        )
        is_affected = f"extract_date >= {literal(observation.get['first_day'])}"
        watermarked_rows = lookup_join(
            self.counted.read().where(is_affected), watermarks, "extract_date"
        )
        is_late = "(updated_at < watermark_ts) IS TRUE"
        partition_columns = ["extract_date"]
        affected_dates = watermarks.where(is_affected)
        run_concurrently(
            self.lake.spark,
            lambda: self.lake.write_partitions(
                "late", watermarked_rows.where(is_late), partition_columns
            ),
            # Watermarks only advance, so only partitions of the "timely" table can become empty.
            lambda: self.lake.replace_partitions(
                "timely",
                watermarked_rows.where(f"NOT ({is_late})"),
                partition_columns,
                covering=affected_dates,
            ),
        )

    def timely(self) -> DataFrame:
        return self.lake.read("timely", f"{self._schema}, watermark_ts timestamp")

    def late(self) -> DataFrame:
        return self.lake.read("late", f"{self._schema}, watermark_ts timestamp")


class PaymentMatchFlow(Flow):
    """Joins the booking and payment streams: a payment captured within ``max_wait`` after its booking confirms it.

    Either side may arrive days before the other, so events can never be evicted. The distinct events are
    therefore stored in a table instead of the state of a stream-stream join, which could neither deduplicate
    before its shuffle nor split a skewed booking key with many payment attempts.
    """

    _EVENT = ["is_payment", "event_id", "booking_id", "event_ts"]

    def __init__(self, lake: Lake, max_wait: timedelta):
        super().__init__(lake, "payment_matches")
        self.max_wait = max_wait
        event_schema = "is_payment boolean, event_id bigint, booking_id bigint, event_ts timestamp, seen_on date"
        match_schema = "booking_id bigint, payment_id bigint, booking_ts timestamp, payment_ts timestamp, matched_on date"
        self.events = AppendTable(self.lake, "events", event_schema)
        self.matches = FirstSeenTable(self.lake, "matches", match_schema)

    def transform(self, bookings: DataFrame, payments: DataFrame) -> DataFrame:
        valid_bookings = filter_valid(to_canonical(bookings, BOOKINGS))
        captured_payments = filter_valid(to_canonical(payments, PAYMENTS)).where(
            "status = 'captured'"
        )
        event_streams = [
            valid_bookings.selectExpr(
                "false", "booking_id", "booking_id", "booking_ts", "extract_date"
            ),
            captured_payments.selectExpr(
                "true", "payment_id", "booking_id", "payment_ts", "extract_date"
            ),
        ]
        return union_all(
            stream.toDF(*self._EVENT, "seen_on") for stream in event_streams
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        batch_events = materialize(
            summarize(batch, self._EVENT, seen_on="min(seen_on)")
        )
        existing_events = semi_join(
            self.events.read(before=batch_no), batch_events.select("booking_id")
        )
        events = summarize(
            with_sql_columns(existing_events, stored_on="seen_on").unionByName(
                batch_events, allowMissingColumns=True
            ),
            self._EVENT,
            seen_on="min(seen_on)",
            is_new="min(stored_on) IS NULL",
            is_earliest="min(seen_on) IS DISTINCT FROM min(stored_on)",
        )
        events = materialize(events)
        changed_events = events.where("is_earliest")
        unchanged_events = events.where("NOT is_earliest")
        run_concurrently(
            self.lake.spark,
            lambda: self.events.write(batch_no, changed_events),
            lambda: self.matches.rewrite(
                batch_no,
                self._pairs(changed_events, events).union(
                    self._pairs(unchanged_events, changed_events)
                ),
            ),
        )

    def _pairs(self, booking_events: DataFrame, payment_events: DataFrame) -> DataFrame:
        """Join on ``booking_id`` and a time bucket, so a payment is only compared with booking versions close in time."""
        max_wait_micros = _to_micros(self.max_wait)
        event_micros = "unix_micros(event_ts)"
        bookings = booking_events.where("NOT is_payment").selectExpr(
            "booking_id",
            f"explode(sequence({event_micros} DIV {max_wait_micros}, ({event_micros} + {max_wait_micros}) DIV {max_wait_micros})) AS slot",
            "event_ts AS booking_ts",
            "struct(seen_on, is_new) AS booked",
        )
        payments = payment_events.where("is_payment").selectExpr(
            "booking_id",
            f"{event_micros} DIV {max_wait_micros} AS slot",
            "event_id AS payment_id",
            "event_ts AS payment_ts",
            "struct(seen_on, is_new) AS paid",
        )
        candidate_pairs = bookings.join(payments, ["booking_id", "slot"])
        matched_pairs = candidate_pairs.where(
            f"unix_micros(payment_ts) - unix_micros(booking_ts) BETWEEN 1 AND {max_wait_micros}"
        )
        matched_on_expr = "greatest(booked.seen_on, paid.seen_on)"
        return with_sql_columns(
            matched_pairs,
            matched_on=matched_on_expr,
            is_new="booked.is_new OR paid.is_new",
        )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
