"""Tests for rule checks and change reports, using small inputs and hand-calculated expected results."""

from opslake.entities import AIRLINES, BAGGAGE, BOOKINGS, FEEDBACK, FLIGHTS, PAYMENTS
from opslake.plans.changes import change_classify, snapshot_diff
from opslake.plans.integrity import state_consistency, temporal_violations
from opslake.plans.monitoring import landing_lateness, missing_extracts
from opslake.plans.repair import dedup_bookings
from opslake.plans.schedule import aircraft_rotation_conflicts, fact_restatement
from tests.builders import day, make_listing_row, moment, make_raw_row, write_raw_zone
from tests.comparison import assert_rows


def test_state_consistency_ignores_null_statuses_and_missing_parents(spark, tmp_path):
    bookings = {
        1: (1, "no_show"),
        2: (2, "confirmed"),
        3: (2, "refunded"),
        4: (2, None),
    }
    responses = {1: (1, 1), 2: (2, 2), 3: (2, 1), 4: (None, 1)}
    tables = {
        FLIGHTS: [
            make_raw_row(FLIGHTS, 1),
            make_raw_row(FLIGHTS, 2, status="cancelled"),
        ],
        BOOKINGS: [
            make_raw_row(BOOKINGS, n, flight_id=flight, booking_status=status)
            for n, (flight, status) in bookings.items()
        ],
        BAGGAGE: [
            make_raw_row(BAGGAGE, 10 + booking, booking_id=booking)
            for booking in (1, 3, 4, 404)
        ],
        FEEDBACK: [
            make_raw_row(FEEDBACK, n, booking_id=booking, flight_id=flight)
            for n, (booking, flight) in responses.items()
        ],
    }
    assert_rows(
        state_consistency(spark, write_raw_zone(tmp_path, tables)),
        [
            ("live_booking_on_cancelled_flight", 2, 2),
            ("bag_on_ineligible_booking", 13, 3),
            ("feedback_on_ineligible_booking", 1, 1),
            ("feedback_on_cancelled_flight", 2, 2),
            ("feedback_without_booking", 3, 2),
        ],
    )


def test_event_at_parent_timestamp_is_temporal_violation(spark, tmp_path):
    just_before = moment("2025-12-31 23:59:59.999999")
    just_after = moment("2026-01-01 00:00:00.000001")
    tables = {
        FLIGHTS: [
            make_raw_row(FLIGHTS, 1),
            make_raw_row(FLIGHTS, 2, updated_at=just_before),
        ],
        BOOKINGS: [
            make_raw_row(BOOKINGS, 1),
            make_raw_row(BOOKINGS, 2, booking_ts=just_before),
        ],
        PAYMENTS: [
            make_raw_row(PAYMENTS, 1),
            make_raw_row(PAYMENTS, 2, booking_id=2),
            make_raw_row(PAYMENTS, 3, payment_ts=None),
        ],
        FEEDBACK: [
            make_raw_row(FEEDBACK, 1),
            make_raw_row(FEEDBACK, 2, submitted_ts=just_after),
        ],
    }
    assert_rows(
        temporal_violations(spark, write_raw_zone(tmp_path, tables)).select(
            "entity", "record_id", "rule_name"
        ),
        [
            ("flights", 2, "updated_before_created"),
            ("bookings", 1, "booked_after_departure"),
            ("payments", 1, "paid_before_booking"),
            ("customer_feedback", 1, "feedback_before_arrival"),
        ],
    )


def test_duplicate_booking_ref_breaks_tie_by_lowest_id(spark, tmp_path):
    bookings = [
        *[make_raw_row(BOOKINGS, 1, booking_ref="OLD")] * 2,
        *(
            make_raw_row(BOOKINGS, n, on=2, booking_ref=ref)
            for n, ref in enumerate(["AB ", "AB", "ab", None, ""], 1)
        ),
    ]
    deduplicated_df = dedup_bookings(
        spark, write_raw_zone(tmp_path, {BOOKINGS: bookings})
    )
    assert_rows(
        deduplicated_df.select(
            "booking_id", "booking_ref", "raw_rows", "exact_copies", "displaced_ids"
        ),
        [
            (1, "AB", 3, 1, 1),
            (3, "ab", 1, 0, 0),
            (4, None, 1, 0, 0),
            (5, None, 1, 0, 0),
        ],
    )


def test_snapshot_diff_compares_canonical_values_and_skips_missing_dates(
    spark, tmp_path
):
    airlines = [
        *(
            make_raw_row(AIRLINES, 1, on=day_num, iata_code=code)
            for day_num, code in {1: "NL", 2: " NL", 4: "NL\t"}.items()
        ),
        make_raw_row(AIRLINES, 2),
        *(
            make_raw_row(AIRLINES, 2, on=day_num, country=None, alliance="other")
            for day_num in (2, 4)
        ),
        *(make_raw_row(AIRLINES, 3, on=day_num) for day_num in (1, 4)),
    ]
    assert_rows(
        snapshot_diff(spark, write_raw_zone(tmp_path, {AIRLINES: airlines})).drop(
            "entity"
        ),
        [
            (day(2), 2, "changed", "country,alliance"),
            (day(2), 3, "removed", None),
            (day(4), 3, "added", None),
        ],
    )


def test_changes_are_classified_by_content_then_update_time(spark, tmp_path):
    history = [("10", "02"), ("$10.0", "03"), ("11", "04"), (None, "04"), ("12", "01")]
    bookings = [
        make_raw_row(
            BOOKINGS,
            1,
            on=day_num,
            fare_amount=fare,
            updated_at=moment(f"2026-{month}-01"),
        )
        for day_num, (fare, month) in enumerate(history, 1)
    ]
    changes_df = change_classify(spark, write_raw_zone(tmp_path, {BOOKINGS: bookings}))
    expected_types = ["insert", "unchanged", "update", "silent_update", "stale"]
    assert_rows(
        changes_df.select("extract_date", "change_type"),
        [(day(n), kind) for n, kind in enumerate(expected_types, 1)],
    )


def test_monitoring_flags_missing_site_extracts_and_arrivals_after_deadline(
    spark, tmp_path
):
    files = [
        make_listing_row(BOOKINGS, None, on=1),
        make_listing_row(BOOKINGS, "", on=2, late=0.5),
        make_listing_row(FLIGHTS, None, on=1, late=-0.5),
    ]
    data_dir = write_raw_zone(tmp_path, {}, files)
    lateness_df = landing_lateness(spark, data_dir).select(
        "lateness_seconds", "is_late"
    )
    assert_rows(lateness_df, [(0, False), (0, True), (-1, False)])
    assert_rows(
        missing_extracts(spark, data_dir).select(
            "entity", "extract_date", "last_delivered"
        ),
        [
            ("flights", day(2), day(1)),
            ("baggage", day(1), None),
            ("baggage", day(2), None),
        ],
    )


def test_long_flight_overlaps_all_departures_before_its_arrival(spark, tmp_path):
    def make_leg(
        flight_id: int,
        departure_time: str,
        arrival_time: str,
        origin: int,
        dest: int,
        **overrides,
    ) -> dict:
        departure_ts = moment(f"2026-03-01 {departure_time}")
        arrival_ts = moment(f"2026-03-01 {arrival_time}")
        overrides |= {
            "scheduled_departure_ts": departure_ts,
            "scheduled_arrival_ts": arrival_ts,
        }
        return make_raw_row(
            FLIGHTS,
            flight_id,
            origin_airport_id=origin,
            dest_airport_id=dest,
            **overrides,
        )

    flights = [
        make_leg(
            1, "08:00", "09:00", 1, 2, actual_arrival_ts=moment("2026-03-01 12:00")
        ),
        make_leg(2, "09:00", "10:00", 2, 3),
        make_leg(3, "11:00", "13:00", 9, 4),
        make_leg(4, "13:00", "14:00", 4, 1),
        make_leg(5, "08:30", "20:00", 7, 7, status="cancelled"),
        make_leg(6, "09:30", "10:30", 1, 2),
    ]
    data_dir = write_raw_zone(
        tmp_path, {FLIGHTS: flights}, reschedules=[make_leg(6, "14:00", "15:00", 1, 2)]
    )
    assert_rows(
        aircraft_rotation_conflicts(spark, data_dir).select(
            "flight_id", "conflict", "other_flight_id"
        ),
        [(2, "overlap", 1), (3, "overlap", 1), (3, "wrong_airport", 2)],
    )
