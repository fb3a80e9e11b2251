"""Rule-based repairs for duplicates, missing codes, invalid aircraft assignments and inconsistent flight states."""

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import (
    AIRCRAFT,
    BAGGAGE,
    BOOKINGS,
    FLIGHTS,
    PAYMENTS,
    RECENCY_COLUMNS,
)
from opslake.functions import codes
from opslake.functions.aviation import IS_LATE, IS_OPERATED
from opslake.functions.dates import add_minutes
from opslake.operators.dedup import find_uniqueness_violations
from opslake.operators.frames import (
    with_sql_columns,
    summarize,
    union_all,
    filter_or_keep_all,
)
from opslake.operators.joins import lookup_join, with_membership_flag
from opslake.operators.ordering import with_position
from opslake.runtime import materialize
from opslake.sources.raw import RawZone

# Minutes of a late flight's delay assumed to occur in the air; the remainder counts as gate delay.
IN_FLIGHT_DELAY_MINUTES = 3

_REFERENCE_CODES = {
    BOOKINGS: ("booking_ref", codes.booking_ref),
    PAYMENTS: ("transaction_ref", codes.transaction_ref),
    BAGGAGE: ("tag_number", codes.bag_tag),
}


def dedup_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bookings by id, then by booking reference, and count the duplicates of each retained booking."""
    booking_columns = "booking_id, booking_ref, customer_id, flight_id, fare_amount, booking_status, updated_at"
    latest_by_id = summarize(
        RawZone(spark, data_dir).canonical(BOOKINGS),
        ["booking_id"],
        booking=f"max_by(struct({booking_columns}), struct({', '.join(RECENCY_COLUMNS)}))",
        raw_rows="count(*)",
        batches="count(DISTINCT batch_id)",
    )
    current_bookings = latest_by_id.selectExpr(
        "booking.*",
        "raw_rows",
        "raw_rows - batches AS exact_copies",
        "if(booking.booking_ref IS NULL, booking_id, NULL) AS lone_id",
    )
    # Bitwise NOT reverses the id order without overflow, so ties go to the lowest id.
    latest_by_ref = summarize(
        current_bookings,
        ["booking_ref", "lone_id"],
        booking=f"max_by(struct({booking_columns}, raw_rows, exact_copies), struct(updated_at, ~booking_id))",
        displaced_ids="count(*) - 1",
    )
    return latest_by_ref.selectExpr("booking.*", "displaced_ids")


def reference_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the standard code of each booking, payment and bag, fill missing codes and flag collisions."""
    raw = RawZone(spark, data_dir)
    records = materialize(
        union_all(
            with_sql_columns(
                raw.current(entity), derived_code=derive_code(entity.key)
            ).selectExpr(
                f"'{entity.name}' AS entity",
                f"{entity.key} AS record_id",
                "derived_code",
                f"coalesce({code_column}, derived_code) AS final_code",
            )
            for entity, (code_column, derive_code) in _REFERENCE_CODES.items()
        )
    )
    duplicate_codes = find_uniqueness_violations(
        records, ["entity", "final_code"], "record_id"
    ).select("entity", "final_code")
    return with_membership_flag(records, "collides", duplicate_codes).selectExpr(
        *records.columns, "collides"
    )


def fleet_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a deterministic substitute from the airline's fleet for each flight whose aircraft is not in it."""
    raw = RawZone(spark, data_dir)
    usable_aircraft = filter_or_keep_all(raw.clean(AIRCRAFT), "status != 'retired'")
    fleet = with_position(
        usable_aircraft.selectExpr("airline_id", "aircraft_id", "tail_number"),
        "position",
        ["airline_id"],
        ["aircraft_id"],
    )
    flights = raw.clean(FLIGHTS).selectExpr("flight_id", "airline_id", "aircraft_id")
    unmatched_flights = lookup_join(
        flights, fleet, ["airline_id", "aircraft_id"], "left_anti"
    )
    with_fleet_size = lookup_join(
        unmatched_flights,
        summarize(fleet, ["airline_id"], fleet_size="count(*)"),
        "airline_id",
    )
    substitutes = fleet.withColumnsRenamed(
        {"aircraft_id": "substitute_id", "tail_number": "substitute_tail"}
    )
    assignments = lookup_join(
        with_sql_columns(with_fleet_size, position="pmod(flight_id, fleet_size) + 1"),
        substitutes,
        ["airline_id", "position"],
    )
    return assignments.fillna(0, ["fleet_size"]).select(
        *flights.columns, "fleet_size", "substitute_id", "substitute_tail"
    )


def reconcile_flight_state(flights: DataFrame) -> DataFrame:
    """Reconcile the status, delay and actual times of canonical flights, flagging changed rows as ``repaired``."""
    gate_delay = f"greatest(delay_minutes, {IN_FLIGHT_DELAY_MINUTES}) - {IN_FLIGHT_DELAY_MINUTES}"
    departure = f"coalesce(actual_departure_ts, {add_minutes('scheduled_departure_ts', gate_delay)})"
    reconciled_columns = {
        "status": f"if(status IN ('cancelled', 'diverted'), status, if({IS_LATE}, 'delayed', 'arrived'))",
        "delay_minutes": f"if({IS_OPERATED}, delay_minutes, 0)",
        "actual_departure_ts": f"if({IS_OPERATED}, {departure}, NULL)",
        "actual_arrival_ts": f"if({IS_OPERATED}, coalesce(actual_arrival_ts, scheduled_arrival_ts), NULL)",
    }
    is_changed = " OR ".join(
        f"{column} IS DISTINCT FROM {value}"
        for column, value in reconciled_columns.items()
    )
    return with_sql_columns(flights, **reconciled_columns, repaired=is_changed)


def repair_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each clean flight's status, delay and actual times, and cap ``updated_at`` at the ingestion time."""
    return reconcile_flight_state(RawZone(spark, data_dir).clean(FLIGHTS)).selectExpr(
        "flight_id",
        "status",
        "delay_minutes",
        "actual_departure_ts",
        "actual_arrival_ts",
        "repaired",
        "least(updated_at, ingestion_timestamp) AS updated_at",
    )
