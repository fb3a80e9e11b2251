"""Impact of schedule changes on aircraft rotations and previously loaded facts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import (
    BOOKINGS,
    ENTITIES_BY_NAME,
    CUSTOMERS,
    FLIGHTS,
    TRACKED_CUSTOMER_COLUMNS,
)
from opslake.functions.aviation import IS_OPERATED
from opslake.functions.dates import date_key, minutes_between, utc_date
from opslake.functions.sql import literal
from opslake.operators.frames import with_sql_columns, unpivot, union_all
from opslake.operators.history import build_scd2_history
from opslake.operators.joins import (
    semi_join,
    as_of_join,
    broadcast_if_small,
    lookup_join,
)
from opslake.operators.ordering import OrderedGroups
from opslake.runtime import map_concurrently, materialize, run_concurrently
from opslake.sources.raw import RawZone

# All schedule attributes that the flight and booking facts depend on.
_FLIGHT_STATE = f"""struct(
    route_id,
    {utc_date("scheduled_departure_ts")} AS departure_date,
    {utc_date("scheduled_arrival_ts")} AS arrival_date,
    {minutes_between("scheduled_departure_ts", "scheduled_arrival_ts")} AS minutes)"""


def aircraft_rotation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an aircraft's flights that overlap in time or do not depart from the previous flight's destination.

    Reschedules are applied, cancelled flights are excluded, and missing actual times fall back to scheduled times.
    An overlap is reported against the earlier flight with the latest arrival. Each flight is compared with a running
    aggregate of the preceding flights, so the cost is not quadratic in the number of flights per aircraft.
    """
    flights = RawZone(spark, data_dir).clean_schedule().where(IS_OPERATED)
    legs = flights.selectExpr(
        "flight_id",
        "aircraft_id",
        "coalesce(actual_departure_ts, scheduled_departure_ts) AS departure_ts",
        "origin_airport_id",
        "struct(coalesce(actual_arrival_ts, scheduled_arrival_ts) AS moment, flight_id, dest_airport_id) AS arrival",
    )
    rotations = (
        OrderedGroups.of(legs, ["aircraft_id"], ["departure_ts", "flight_id"])
        .with_previous("previous", "arrival")
        .with_greatest_before("latest", "arrival")
    )
    is_wrong_airport = "origin_airport_id != previous.dest_airport_id"
    checks = [
        {
            "conflict": "'overlap'",
            "other": "latest",
            "applies": "departure_ts < latest.moment",
        },
        {
            "conflict": "'wrong_airport'",
            "other": "previous",
            "applies": is_wrong_airport,
        },
    ]
    conflicts = unpivot(rotations.rows(), legs.columns, checks).where("applies")
    return conflicts.selectExpr(
        "flight_id",
        "conflict",
        "aircraft_id",
        "departure_ts",
        "origin_airport_id",
        "other.flight_id AS other_flight_id",
        "other.moment AS other_arrival_ts",
        "other.dest_airport_id AS other_dest_airport_id",
    )


def fact_restatement(
    spark: SparkSession, data_dir: str, load_date: date = date(2026, 8, 25)
) -> DataFrame:
    """List the fact values loaded through ``load_date`` that later customer versions or flight schedules change.

    A booking's own attributes stay as loaded. Facts not loaded by that date, and values that changed and then
    reverted, are excluded.
    """
    raw = RawZone(spark, data_dir)
    raw_at_load = raw.through(load_date)
    foreign_keys = [field.name for field in FLIGHTS.foreign_keys]
    flights, bookings = map_concurrently(
        spark,
        [
            raw_at_load.clean_schedule().selectExpr(
                "flight_id", *foreign_keys, f"{_FLIGHT_STATE} AS old"
            ),
            raw_at_load.clean(BOOKINGS).select(
                "booking_id", "customer_id", "flight_id", "booking_ts"
            ),
        ],
        materialize,
    )
    return union_all(
        run_concurrently(
            spark,
            lambda: _find_flight_restatements(raw, raw_at_load, flights, bookings),
            lambda: _find_customer_restatements(
                raw, load_date, lookup_join(bookings, flights, "flight_id", "left_semi")
            ),
        )
    )


def _find_flight_restatements(
    raw: RawZone, raw_at_load: RawZone, flights: DataFrame, bookings: DataFrame
) -> DataFrame:
    current_flights = raw.clean_schedule().selectExpr(
        "flight_id", f"{_FLIGHT_STATE} AS new"
    )
    changed_flights = materialize(
        flights.join(current_flights, "flight_id").where("old != new")
    )

    loaded_flights = changed_flights
    for field in FLIGHTS.foreign_keys:
        parent = ENTITIES_BY_NAME[field.parent]
        parent_ids = raw_at_load.clean(parent).selectExpr(
            f"{parent.key} AS {field.name}"
        )
        loaded_flights = lookup_join(
            loaded_flights, parent_ids, field.name, "left_semi"
        )
    affected_bookings = bookings.join(
        broadcast_if_small(changed_flights.select("flight_id", "old", "new")),
        "flight_id",
    )
    loaded_bookings = lookup_join(
        affected_bookings,
        raw_at_load.clean(CUSTOMERS).select("customer_id"),
        "customer_id",
        "left_semi",
    )

    common_columns = {"departure_date_key": date_key("{0}.departure_date")}
    flight_columns = {
        "arrival_date_key": date_key("{0}.arrival_date"),
        "scheduled_minutes": "{0}.minutes",
    }
    booking_columns = {
        "route_id": "{0}.route_id",
        "lead_days": f"datediff({{0}}.departure_date, {utc_date('booking_ts')})",
    }
    return _find_changed_cells(
        loaded_flights,
        "fact_flight",
        "flight_id",
        "flight",
        common_columns | flight_columns,
    ).union(
        _find_changed_cells(
            loaded_bookings,
            "fact_booking",
            "booking_id",
            "flight",
            common_columns | booking_columns,
        )
    )


def _find_customer_restatements(
    raw: RawZone, load_date: date, bookings: DataFrame
) -> DataFrame:
    """Compare SCD2 versions for customers with rows after ``load_date``, as no others can have changed."""
    customers = raw.canonical(CUSTOMERS)
    is_after_load = f"extract_date > {literal(load_date)}"
    updated_ids = customers.where(is_after_load).select("customer_id")
    customers = materialize(semi_join(customers, updated_ids))
    bookings = semi_join(bookings, updated_ids)
    for state, customer_rows in {
        "old": customers.where(f"NOT {is_after_load}"),
        "new": customers,
    }.items():
        versions = with_sql_columns(
            build_scd2_history(customer_rows, "customer_id", TRACKED_CUSTOMER_COLUMNS),
            holds_since="if(version_no = 1, NULL, valid_from)",
            **{state: "struct(version_no, loyalty_tier)"},
        )
        bookings = as_of_join(
            bookings,
            versions,
            "customer_id",
            at="booking_ts",
            since="holds_since",
            values=[state],
        )
    columns = {"customer_version": "{0}.version_no", "loyalty_tier": "{0}.loyalty_tier"}
    return _find_changed_cells(
        bookings, "fact_booking", "booking_id", "customer", columns
    )


def _find_changed_cells(
    facts: DataFrame, table: str, key: str, cause: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per column value that differs between a fact's ``old`` and ``new`` state.

    ``columns`` maps names to SQL templates in which ``{0}`` is the state column. A fact with a null ``old`` state
    was never loaded and is excluded.
    """
    cells = [
        {"column_name": literal(name), "cause": literal(cause)}
        | {
            f"{state}_value": f"string({template.format(state)})"
            for state in ("old", "new")
        }
        for name, template in columns.items()
    ]
    return unpivot(
        facts, [f"'{table}' AS table_name", f"{key} AS record_id"], cells
    ).where("old_value != new_value")
