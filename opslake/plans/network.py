"""Seat maps, load factors and route network analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from opslake.entities import AIRCRAFT, AIRLINES, AIRPORTS, BOOKINGS, FLIGHTS, ROUTES
from opslake.functions.aviation import IS_RELEASED, MIN_ROUTE_KM, block_minutes
from opslake.functions.codes import seat_label, seat_ordinal
from opslake.operators.frames import with_sql_columns, summarize, filter_or_keep_all
from opslake.operators.graph import find_shortest_paths
from opslake.operators.joins import lookup_join
from opslake.plans.views import operated_flights, with_geometry
from opslake.sources.raw import RawZone

# Seats are generated in sections of this size to bound array length, even for an unrealistically large capacity.
_SECTION_SEATS = 10_000


def load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's load factor, and flag the flights booked beyond their aircraft's capacity."""
    raw = RawZone(spark, data_dir)
    booking_counts = summarize(
        raw.clean(BOOKINGS),
        ["flight_id"],
        bookings="count(*)",
        seats_held=f"count_if(NOT {IS_RELEASED})",
    )
    flights = (
        raw.clean(FLIGHTS)
        .select("flight_id", "aircraft_id")
        .join(booking_counts, "flight_id", "left")
        .fillna(0)
    )
    return lookup_join(
        flights, raw.clean(AIRCRAFT).select("aircraft_id", "capacity"), "aircraft_id"
    ).selectExpr(
        "flight_id",
        "capacity",
        "bookings",
        "seats_held",
        "if(capacity > 0, bookings / capacity, NULL) AS load_factor",
        "if(capacity > 0, seats_held / capacity, NULL) AS held_factor",
        "bookings > capacity AS over_capacity",
    )


def seat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seat of each operated flight, with the number of bookings holding it and the earliest one.

    Occupied seats are joined at section level before exploding, so the full seat map is never shuffled.
    """
    raw = RawZone(spark, data_dir)
    aircraft = (
        raw.clean(AIRCRAFT).where("capacity > 0").select("aircraft_id", "capacity")
    )
    flights = lookup_join(
        operated_flights(raw, "aircraft_id"), aircraft, "aircraft_id", "inner"
    )
    sections = flights.selectExpr(
        "*", f"explode(sequence(0L, capacity - 1, {_SECTION_SEATS})) AS first_seat"
    )
    section_occupancy = sections.join(
        _aggregate_occupied_seats(raw.clean(BOOKINGS)),
        ["flight_id", "first_seat"],
        "left",
    )

    # Each range is a run of free seats followed by one occupied seat. A section's last range has no occupied seat.
    seat_ranges = with_sql_columns(
        section_occupancy.selectExpr(
            "*",
            "posexplode(concat(coalesce(taken, array()), array(NULL))) AS (place, seat)",
        ),
        start="coalesce(get(taken, place - 1).ordinal + 1, first_seat)",
        end=f"least(seat.ordinal, first_seat + {_SECTION_SEATS} - 1, capacity - 1)",
    )
    seats = seat_ranges.where("start <= end").selectExpr(
        "*", "explode(sequence(start, end)) AS seat_ordinal"
    )
    return seats.selectExpr(
        "flight_id",
        "seat_ordinal",
        f"{seat_label('seat_ordinal')} AS seat_number",
        "if(seat_ordinal = seat.ordinal, seat.claims, 0) AS claims",
        "if(seat_ordinal = seat.ordinal, seat.booking_id, NULL) AS booking_id",
    )


def route_reachability(
    spark: SparkSession, data_dir: str, origins: Sequence[int] | None = None
) -> DataFrame:
    """Find each connected airport pair's minimum number of legs, and the shortest distance with that many legs.

    The result has one row per connected pair, so pass ``origins`` to limit its size on a large network.
    """
    legs = (
        RawZone(spark, data_dir)
        .clean(ROUTES)
        .select("origin_airport_id", "dest_airport_id", "distance_km")
    )
    return find_shortest_paths(legs, origins).toDF(
        "origin_airport_id", "dest_airport_id", "min_legs", "distance_km"
    )


def return_route_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a return route for each airport pair that an active airline flies in one direction only.

    If no airline is active, all are considered. Pairs less than ``MIN_ROUTE_KM`` apart are excluded.
    ``competitors`` counts the airlines that already fly the proposed direction.
    """
    raw = RawZone(spark, data_dir)
    route_keys = ["origin_airport_id", "dest_airport_id"]
    existing_routes = raw.clean(ROUTES).select("airline_id", *route_keys).distinct()
    active_airlines = filter_or_keep_all(
        raw.clean(AIRLINES), "status = 'active'"
    ).select("airline_id")
    reversed_routes = lookup_join(
        existing_routes, active_airlines, "airline_id", "left_semi"
    ).toDF("airline_id", *reversed(route_keys))
    missing_routes = reversed_routes.join(
        existing_routes, existing_routes.columns, "left_anti"
    )
    candidates = with_geometry(missing_routes, raw.clean(AIRPORTS)).where(
        f"great_circle_km >= {MIN_ROUTE_KM}"
    )
    return lookup_join(
        candidates,
        summarize(existing_routes, route_keys, competitors="count(*)"),
        route_keys,
    ).selectExpr(
        *existing_routes.columns,
        "great_circle_km AS distance_km",
        f"{block_minutes('great_circle_km')} AS block_minutes",
        "crosses_border AS is_international",
        "coalesce(competitors, 0) AS competitors",
    )


def _aggregate_occupied_seats(bookings: DataFrame) -> DataFrame:
    """Collect occupied seats into a sorted ``taken`` array per flight and section. Double-booked seats appear once."""
    active_bookings = with_sql_columns(
        bookings.where(f"NOT {IS_RELEASED}"), ordinal=seat_ordinal("seat_number")
    )
    seats = summarize(
        active_bookings,
        ["flight_id", "ordinal"],
        claims="count(*)",
        booking_id="min(struct(booking_ts, booking_id)).booking_id",
    )
    return summarize(
        with_sql_columns(seats, first_seat=f"ordinal - ordinal % {_SECTION_SEATS}"),
        ["flight_id", "first_seat"],
        taken="sort_array(collect_list(struct(ordinal, claims, booking_id)))",
    )
