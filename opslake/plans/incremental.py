"""Daily incremental loads into lake tables. Each run resumes after the last completed extract date."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import (
    BOOKINGS,
    CHANGE_FEED_ENTITIES,
    CUSTOMERS,
    FLIGHTS,
    RECENCY_COLUMNS,
    TRACKED_CUSTOMER_COLUMNS,
    Entity,
)
from opslake.functions.sql import first_matching_label, literal
from opslake.operators.dedup import newest
from opslake.operators.frames import with_sql_columns, summarize, union_all
from opslake.operators.history import compare_with_stored, build_scd2_upserts
from opslake.operators.joins import lookup_join, filter_new_keys
from opslake.operators.keys import assign_keys
from opslake.runtime import (
    map_concurrently,
    materialize,
    observe_metrics,
    scratch_scope,
    run_concurrently,
)
from opslake.sinks.lake import Lake, split_by_day
from opslake.sinks.progress import ProgressTracker
from opslake.sinks.tables import AppendTable, UpsertTable
from opslake.sources.raw import RawZone

_WATERMARK_LOG_SCHEMA = """
    entity string, extract_date date, watermark_before timestamp, staged_rows bigint, skipped_rows bigint,
    missed_new_ids bigint, watermark_after timestamp
"""


@scratch_scope()
def upsert_flights(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert each day's flight changes into the target table, ignoring stale updates."""
    audit_schema = "inserted_on date, updates_applied bigint, updates_ignored bigint"
    schema = f"{FLIGHTS.versioned_schema}, {audit_schema}"
    table = UpsertTable(
        Lake.open(spark, output_root), "merged/flights", schema, [FLIGHTS.key]
    )
    columns = [*FLIGHTS.columns, "ingestion_timestamp", "batch_id"]

    for day, updates in split_by_day(
        RawZone(spark, data_dir).daily_clean(FLIGHTS), table.last_load()
    ).items():
        merged = compare_with_stored(
            updates, table.read(updates.select(FLIGHTS.key)), FLIGHTS.key
        ).selectExpr(
            *(
                f"if(is_newer, {column}, stored.{column}) AS {column}"
                for column in columns
            ),
            "coalesce(stored.inserted_on, extract_date) AS inserted_on",
            "coalesce(stored.updates_applied + int(is_newer), 0) AS updates_applied",
            "coalesce(stored.updates_ignored + int(NOT is_newer), 0) AS updates_ignored",
        )
        table.write(day, merged)
    return table.read().selectExpr(
        "flight_id",
        "status",
        "delay_minutes",
        "actual_arrival_ts",
        "updated_at",
        "batch_id",
        "inserted_on",
        "updates_applied",
        "updates_ignored",
    )


def watermark_incremental_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Load the change feeds using an ``updated_at`` watermark, and count the late-arriving rows it skips.

    Rows above the stored watermark go to ``staged/`` and ``target/``. New IDs that arrive at or below it are
    not loaded into the target; they are recorded in ``missed/`` so that they can be recovered.
    """
    raw = RawZone(spark, data_dir)
    lake = Lake.open(spark, output_root)
    return union_all(
        map_concurrently(
            spark,
            CHANGE_FEED_ENTITIES,
            lambda entity: WatermarkLoader(lake, entity).catch_up(raw),
        )
    )


class WatermarkLoader:
    """Incremental loader that manages the output tables and watermark of one change feed."""

    def __init__(self, lake: Lake, entity: Entity):
        self.entity = entity
        self.progress = ProgressTracker(lake, f"watermark_{entity.name}")
        self.staged = AppendTable(
            lake, f"staged/{entity.name}", entity.versioned_schema
        )
        self.target = UpsertTable(
            lake, f"target/{entity.name}", entity.schema, [entity.key]
        )
        self.missed = AppendTable(lake, f"missed/{entity.name}", f"{entity.key} bigint")

    @scratch_scope()
    def catch_up(self, raw: RawZone) -> DataFrame:
        """Load the extract dates after the last completed one, and return the log of all loads."""
        pending_batches = split_by_day(
            raw.valid_versions(self.entity), self.progress.last().get("extract_date")
        )
        for day, batch_df in pending_batches.items():
            self.load(day, batch_df)
        return self.progress.read(_WATERMARK_LOG_SCHEMA)

    def load(self, day: date, batch_df: DataFrame) -> None:
        key = self.entity.key
        watermark = self.progress.last().get("watermark_after")
        is_after_watermark = (
            f"updated_at > TIMESTAMP'{watermark}'" if watermark else "true"
        )
        observed_df, batch_observation = observe_metrics(
            batch_df,
            delivered="count(*)",
            fresh=f"count_if({is_after_watermark})",
            newest="unix_micros(max(updated_at))",
        )
        # Every previously seen key was either staged or recorded as missed on the day it first arrived.
        seen_keys = union_all(
            table.read(before=day).select(key) for table in (self.staged, self.missed)
        )
        late_keys = summarize(batch_df, [key], updated_at="max(updated_at)").where(
            f"NOT {is_after_watermark}"
        )
        missed_keys, missed_observation = observe_metrics(
            filter_new_keys(late_keys, seen_keys, key), ids="count(*)"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.staged.rewrite(day, observed_df.where(is_after_watermark)),
            # Rows above the watermark are newer than all stored rows, so no target lookup is needed.
            lambda: self.target.rewrite(
                day, newest(batch_df.where(is_after_watermark), [key])
            ),
            lambda: self.missed.rewrite(day, missed_keys),
        )
        metrics = batch_observation.get
        max_updated_at = datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=metrics["newest"]
        )
        self.progress.record(
            day,
            entity=self.entity.name,
            watermark_before=watermark,
            staged_rows=metrics["fresh"],
            skipped_rows=metrics["delivered"] - metrics["fresh"],
            missed_new_ids=missed_observation.get["ids"],
            watermark_after=max_updated_at if metrics["fresh"] else watermark,
        )


@scratch_scope()
def late_parent_retry(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Defer bookings that arrive before their customer or flight, and release them once both parents exist.

    Each booking is written to ``released/bookings`` at most once; the latest load of ``pending/bookings`` holds
    those still missing a parent. Returns every booking that was ever deferred.
    """
    raw = RawZone(spark, data_dir)
    lake = Lake.open(spark, output_root)
    schema = f"{BOOKINGS.schema}, arrived_on date, waiting_for string, released_on date"
    released = AppendTable(lake, "released/bookings", schema)
    pending = AppendTable(lake, "pending/bookings", schema)

    def get_first_seen_dates(entity: Entity, output_column: str) -> DataFrame:
        return materialize(
            summarize(
                raw.canonical(entity),
                [entity.key],
                **{output_column: "min(extract_date)"},
            )
        )

    bookings_by_day, customers, flights, extract_dates = run_concurrently(
        spark,
        lambda: split_by_day(raw.daily_clean(BOOKINGS), pending.last_load()),
        lambda: get_first_seen_dates(CUSTOMERS, "customer_since"),
        lambda: get_first_seen_dates(FLIGHTS, "flight_since"),
        lambda: raw.extract_dates([BOOKINGS, CUSTOMERS, FLIGHTS]),
    )
    for day in extract_dates:
        if pending.has_reached(day):
            continue
        candidates = pending.read_last()
        if day in bookings_by_day:
            seen_bookings = released.read(before=day).unionByName(candidates)
            new_bookings = filter_new_keys(
                bookings_by_day[day], seen_bookings, BOOKINGS.key
            )
            new_bookings = new_bookings.selectExpr(
                *BOOKINGS.columns, "extract_date AS arrived_on"
            )
            candidates = candidates.unionByName(new_bookings, allowMissingColumns=True)
        with_parents = lookup_join(
            lookup_join(candidates, customers, "customer_id"), flights, "flight_id"
        )
        with_release_status = materialize(_try_release(with_parents, day))
        # Writing the pending table marks the date as complete, so it must be written last.
        released.rewrite(day, with_release_status.where("released_on IS NOT NULL"))
        pending.write(day, with_release_status.where("released_on IS NULL"))

    deferred_bookings = (
        released.read()
        .unionByName(pending.read_last())
        .where("waiting_for IS NOT NULL")
    )
    return deferred_bookings.selectExpr(
        "booking_id",
        "customer_id",
        "flight_id",
        "arrived_on",
        "waiting_for",
        "released_on",
        "datediff(released_on, arrived_on) AS wait_days",
    )


def _try_release(candidates: DataFrame, day: date) -> DataFrame:
    is_missing = {
        parent: f"({parent}_since <= {literal(day)}) IS NOT TRUE"
        for parent in ("customer", "flight")
    }
    missing_parent_expr = first_matching_label(
        {"both": " AND ".join(is_missing.values()), **is_missing}
    )
    return with_sql_columns(
        candidates,
        waiting_for=f"coalesce(waiting_for, {missing_parent_expr})",
        released_on=f"if({missing_parent_expr} IS NULL, {literal(day)}, NULL)",
    )


@scratch_scope()
def surrogate_keys(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Add gap-free surrogate keys for each day's new bookings to the stored key map. Assigned keys never change."""
    schema = "booking_id bigint, booking_sk bigint, assigned_on date"
    key_map = AppendTable(Lake.open(spark, output_root), "keys/bookings", schema)
    booking_ids = (
        RawZone(spark, data_dir)
        .stored(BOOKINGS)
        .select("booking_id", "extract_date")
        .distinct()
    )
    for day, daily_ids in split_by_day(booking_ids, key_map.last_load()).items():
        new_ids = filter_new_keys(daily_ids, key_map.read(), "booking_id")
        unkeyed = new_ids.selectExpr(
            "booking_id", "bigint(NULL) AS booking_sk", "extract_date AS assigned_on"
        )
        keyed, last_key = assign_keys(
            unkeyed,
            "booking_sk",
            ["booking_id"],
            key_map.last_note().get("last_key", 0),
        )
        key_map.note(day, last_key=last_key)
        key_map.write(day, keyed)
    return key_map.read()


@scratch_scope()
def scd2_apply(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    tracked: Sequence[str] = TRACKED_CUSTOMER_COLUMNS,
) -> DataFrame:
    """Apply each day's customer changes to an SCD Type 2 dimension, using load dates as effective dates.

    The closed version and its successor are written in the same load, so they take effect together.
    """
    attributes = ", ".join(
        f"{column} {CUSTOMERS.field(column).reading.sql_type}" for column in tracked
    )
    schema = f"""customer_id bigint, version_no int, {attributes}, valid_from date, valid_to date,
        updated_at timestamp, ingestion_timestamp timestamp, batch_id string"""
    table = UpsertTable(
        Lake.open(spark, output_root),
        "history/customers",
        schema,
        ["customer_id", "version_no"],
    )
    for day, updates in split_by_day(
        RawZone(spark, data_dir).daily_clean(CUSTOMERS), table.last_load()
    ).items():
        current_versions = table.read(updates.select("customer_id")).where(
            "valid_to IS NULL"
        )
        table.write(
            day,
            build_scd2_upserts(current_versions, updates, "customer_id", tracked, day),
        )
    return with_sql_columns(table.read(), is_current="valid_to IS NULL").drop(
        *RECENCY_COLUMNS
    )
