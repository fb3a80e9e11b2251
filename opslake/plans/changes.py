"""Change data capture (CDC) jobs: point-in-time replay, change classification and snapshot diffs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import (
    BAGGAGE,
    BOOKINGS,
    RECENCY_COLUMNS,
    SNAPSHOT_ENTITIES,
    Entity,
)
from opslake.functions.sql import first_matching_label, concat_matching_labels, literal
from opslake.operators.canonical import filter_valid
from opslake.operators.frames import with_sql_columns, summarize, union_all
from opslake.operators.joins import lookup_join
from opslake.sources.raw import RawZone


def replay_changes(df: DataFrame, entity: Entity, as_of: date) -> DataFrame:
    """Return each key's latest valid row extracted by ``as_of``, with its first extract date and batch count."""
    valid_df = filter_valid(df.where(f"extract_date <= {literal(as_of)}"))
    latest_df = summarize(
        valid_df,
        [entity.key],
        winner=f"max_by(struct({', '.join(entity.columns[1:])}, extract_date), struct({', '.join(RECENCY_COLUMNS)}))",
        first_extract_date="min(extract_date)",
        deliveries="count(DISTINCT batch_id)",
    )
    return latest_df.selectExpr(
        entity.key, "winner.*", "first_extract_date", "deliveries"
    )


def cdc_replay_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 8, 25)
) -> DataFrame:
    """Rebuild the baggage table as of a past date from the full and incremental loads."""
    return replay_changes(
        RawZone(spark, data_dir).canonical(BAGGAGE), BAGGAGE, as_of
    ).drop("tag_number", "created_at")


def classify_changes(daily_df: DataFrame, entity: Entity) -> DataFrame:
    """Classify each row against the key's previous row, detecting changes by content rather than ``updated_at``.

    ``daily_df`` has one row per key and extract date, so the number of dates bounds each window partition.
    """
    content_columns = [
        column
        for column in entity.columns
        if column not in ("created_at", "updated_at")
    ]
    row = f"struct({', '.join(content_columns)}, updated_at, extract_date)"
    paired = daily_df.selectExpr(
        entity.key,
        f"{row} AS new",
        f"lag({row}) OVER (PARTITION BY {entity.key} ORDER BY extract_date) AS old",
    )
    compared = with_sql_columns(
        paired,
        changed_columns=f"if(old IS NULL, NULL, {_changed_columns(content_columns)})",
    )
    change_conditions = {
        "insert": "old IS NULL",
        "unchanged": "changed_columns IS NULL",
        "silent_update": "new.updated_at <=> old.updated_at",
        "update": "old.updated_at IS NULL OR new.updated_at > old.updated_at",
    }
    return compared.selectExpr(
        entity.key,
        "new.extract_date",
        "old.extract_date AS previous_date",
        f"{first_matching_label(change_conditions, 'stale')} AS change_type",
        "changed_columns",
    )


def change_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's booking rows by content, which reveals changes made without a new ``updated_at``."""
    return classify_changes(RawZone(spark, data_dir).daily(BOOKINGS), BOOKINGS)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed of added, removed and changed records from the daily master data snapshots."""
    raw = RawZone(spark, data_dir)
    snapshot_dates = (
        raw.deliveries(SNAPSHOT_ENTITIES).select("entity", "extract_date").distinct()
    )
    window = "OVER (PARTITION BY entity ORDER BY extract_date)"
    calendar = with_sql_columns(
        snapshot_dates,
        day_before=f"lag(extract_date) {window}",
        day_after=f"lead(extract_date) {window}",
    )
    record_history = lookup_join(
        union_all(
            _compare_adjacent_snapshots(raw.daily(entity), entity)
            for entity in SNAPSHOT_ENTITIES
        ),
        calendar,
        ["entity", "extract_date"],
    )
    # A record was added or removed wherever its previous or next date differs from the adjacent snapshot date.
    events_expr = """array(
        if(seen_before <=> day_before, NULL, struct(extract_date AS day, 'added' AS kind, string(NULL) AS columns)),
        if(seen_before = day_before AND columns IS NOT NULL,
            struct(extract_date AS day, 'changed' AS kind, columns), NULL),
        if(seen_after <=> day_after, NULL, struct(day_after AS day, 'removed' AS kind, string(NULL) AS columns)))"""
    changes = record_history.selectExpr(
        "entity", "record_id", f"explode({events_expr}) AS event"
    ).where("event IS NOT NULL")
    return changes.selectExpr(
        "entity",
        "event.day AS extract_date",
        "record_id",
        "event.kind AS change_type",
        "event.columns AS changed_columns",
    )


def _compare_adjacent_snapshots(daily_df: DataFrame, entity: Entity) -> DataFrame:
    """Return, per key and date, the key's previous and next extract dates and the columns changed since the former."""
    row = f"struct({', '.join(entity.columns)})"
    window = f"OVER (PARTITION BY {entity.key} ORDER BY extract_date)"
    paired = daily_df.selectExpr(
        f"'{entity.name}' AS entity",
        f"{entity.key} AS record_id",
        "extract_date",
        f"lag(extract_date) {window} AS seen_before",
        f"lead(extract_date) {window} AS seen_after",
        f"lag({row}) {window} AS old",
        f"{row} AS new",
    )
    return paired.selectExpr(
        "* EXCEPT (old, new)", f"{_changed_columns(entity.columns)} AS columns"
    )


def _changed_columns(columns: Iterable[str]) -> str:
    """Build SQL listing the fields that differ between the ``old`` and ``new`` structs, or null if none do."""
    return concat_matching_labels(
        {column: f"old.{column} IS DISTINCT FROM new.{column}" for column in columns}
    )
