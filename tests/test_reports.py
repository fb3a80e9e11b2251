"""Tests for marts and reports, using small inputs and hand-calculated expected results."""

from datetime import date

import pytest

from opslake.entities import (
    AIRCRAFT,
    AIRLINES,
    AIRPORTS,
    BOOKINGS,
    FEEDBACK,
    FLIGHTS,
    ROUTES,
)
from opslake.plans import network
from opslake.plans.customers import nps_by_delay
from opslake.plans.estimates import fare_model
from tests.builders import moment, make_raw_row, write_raw_zone
from tests.comparison import assert_rows

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)
END_OF_JANUARY = moment("2026-01-31 23:59:59.999999")
START_OF_FEBRUARY = moment("2026-02-01")


def test_double_booked_seat_breaks_tie_by_lowest_booking_id(spark, tmp_path):
    bookings = [
        make_raw_row(BOOKINGS, n, seat_number=seat)
        for n, seat in {5: "1A", 4: "1A", 6: "2A", 7: "2B"}.items()
    ]
    tables = {
        AIRCRAFT: [make_raw_row(AIRCRAFT, 1, capacity=7)],
        FLIGHTS: [
            make_raw_row(FLIGHTS, 1),
            make_raw_row(FLIGHTS, 2, status="cancelled"),
        ],
        BOOKINGS: [
            *bookings,
            make_raw_row(BOOKINGS, 8, seat_number="1B", booking_status="cancelled"),
        ],
    }
    empty_seats = [
        (1, ordinal, f"1{letter}", 0, None)
        for ordinal, letter in enumerate("BCDEF", start=1)
    ]
    seats_df = network.seat_map(spark, write_raw_zone(tmp_path, tables))
    assert_rows(seats_df, [(1, 0, "1A", 2, 4), *empty_seats, (1, 6, "2A", 1, 6)])


@pytest.mark.parametrize("section_seats", [1, 3, 100])
def test_seat_map_requires_exact_label_match_for_any_section_size(
    spark, tmp_path, monkeypatch, section_seats
):
    monkeypatch.setattr(network, "_SECTION_SEATS", section_seats)
    labels = [
        "1C",
        "1D",
        "2B",
        "2C",
        "01A",
        "1a",
        "1G",
        "0F",
        " 1B",
        "1E\n",
        "A",
        f"{10**30}A",
    ]
    tables = {
        AIRCRAFT: [make_raw_row(AIRCRAFT, 1, capacity=8)],
        FLIGHTS: [make_raw_row(FLIGHTS, 1), make_raw_row(FLIGHTS, 2)],
        BOOKINGS: [
            make_raw_row(BOOKINGS, booking_id, seat_number=label)
            for booking_id, label in enumerate(labels, start=1)
        ],
    }
    booking_by_seat = {(1, 2): 1, (1, 3): 2, (1, 7): 3}
    all_seats = [(flight_id, ordinal) for flight_id in (1, 2) for ordinal in range(8)]
    seats_df = network.seat_map(spark, write_raw_zone(tmp_path, tables)).drop(
        "seat_number"
    )
    assert_rows(
        seats_df,
        [
            (*seat, int(seat in booking_by_seat), booking_by_seat.get(seat))
            for seat in all_seats
        ],
    )


def test_full_flight_is_not_over_capacity(spark, tmp_path):
    tables = {
        AIRCRAFT: [
            make_raw_row(AIRCRAFT, 1, capacity=2),
            make_raw_row(AIRCRAFT, 2, capacity=0),
        ],
        FLIGHTS: [make_raw_row(FLIGHTS, n, aircraft_id=n) for n in (1, 2, 3)],
        BOOKINGS: [
            make_raw_row(BOOKINGS, 1),
            make_raw_row(BOOKINGS, 2, booking_status="refunded"),
            make_raw_row(BOOKINGS, 3, flight_id=2),
        ],
    }
    assert_rows(
        network.load_factor(spark, write_raw_zone(tmp_path, tables)),
        [
            (1, 2, 2, 1, 1.0, 0.5, False),
            (2, 0, 1, 1, None, None, True),
            (3, None, 0, 0, None, None, None),
        ],
    )


def test_return_route_candidates_require_active_airline_and_valid_distance(
    spark, tmp_path
):
    legs = [(1, 1, 2), (1, 1, 2), (1, 1, 3), (1, 2, 3), (1, 3, 2), (2, 2, 1)]
    tables = {
        AIRLINES: [
            make_raw_row(AIRLINES, 1),
            make_raw_row(AIRLINES, 2, status="inactive"),
        ],
        AIRPORTS: [
            make_raw_row(AIRPORTS, n, latitude=0, longitude=lon, country=n)
            for n, lon in enumerate([0, 90, 1], 1)
        ],
        ROUTES: [
            make_raw_row(
                ROUTES,
                route_id,
                airline_id=airline_id,
                origin_airport_id=origin,
                dest_airport_id=dest,
            )
            for route_id, (airline_id, origin, dest) in enumerate(legs)
        ],
    }
    candidates_df = network.return_route_candidates(
        spark, write_raw_zone(tmp_path, tables)
    )
    assert_rows(candidates_df, [(1, 2, 1, 10007.543398, 800, True, 1)])


def test_nps_promoters_start_at_nine_and_detractors_end_at_six(spark, tmp_path):
    responses = [(1, 5, 9), (1, 4, 8), (2, 3, 7), (2, 1, 6), (2, 1, 11)]
    tables = {
        FLIGHTS: [
            make_raw_row(FLIGHTS, 1, delay_minutes=14),
            make_raw_row(FLIGHTS, 2, delay_minutes=180),
        ],
        FEEDBACK: [
            make_raw_row(
                FEEDBACK,
                feedback_id,
                flight_id=flight_id,
                rating=rating,
                nps_score=score,
            )
            for feedback_id, (flight_id, rating, score) in enumerate(responses)
        ],
    }
    assert_rows(
        nps_by_delay(spark, write_raw_zone(tmp_path, tables)),
        [
            (1, "on_time", 2, 4.5, 1, 0, 50.0, 4.0),
            (1, "severe", 2, 2.0, 0, 1, -50.0, 2.0),
        ],
    )


def test_fare_model_trains_per_cabin_on_departures_before_cutoff(spark, tmp_path):
    flights = {
        1: (100.0, "01-01"),
        2: (300.0, "06-30 23:59:59"),
        3: (500.0, "07-01"),
        4: (10.0, "07-02"),
    }
    training_rows = [
        (1, "economy", 100),
        (2, "economy", 300),
        (2, "economy", 0),
        (1, "business", 600),
        (1, "business", 800),
    ]
    scoring_rows = [
        (3, "economy", 9999),
        (4, "economy", 1),
        (3, "business", 1),
        (3, "first", 1),
    ]
    tables = {
        FLIGHTS: [
            make_raw_row(
                FLIGHTS,
                flight_id,
                distance_km=km,
                scheduled_departure_ts=moment(f"2026-{departure}"),
            )
            for flight_id, (km, departure) in flights.items()
        ],
        BOOKINGS: [
            make_raw_row(
                BOOKINGS,
                booking_id,
                flight_id=flight_id,
                cabin_class=cabin,
                fare_amount=fare,
            )
            for booking_id, (flight_id, cabin, fare) in enumerate(
                scoring_rows + training_rows
            )
        ],
    }
    predictions_df = fare_model(spark, write_raw_zone(tmp_path, tables)).select(
        "booking_id", "predicted_fare"
    )
    assert_rows(predictions_df, enumerate([500.0, 49.0, 700.0, None]))
