"""Tests for quality gate outputs and the invariants that hold across them."""

from pathlib import Path

import pytest

from opslake.entities import (
    AIRCRAFT,
    AIRLINES,
    AIRPORTS,
    BOOKINGS,
    ENTITIES_BY_NAME,
    CUSTOMERS,
    ENTITIES,
    FLIGHTS,
    PAYMENTS,
    ROUTES,
)
from opslake.plans.integrity import integrity_validation
from opslake.plans.plausibility import fare_band_check, payment_reconciliation
from opslake.plans.quarantine import (
    duplicate_emails,
    quality_gate_audit,
    quarantine_bookings,
    quarantine_cascade,
)
from opslake.plans.repair import fleet_pick, reconcile_flight_state
from opslake.sources.raw import RawZone
from tests.builders import day, make_raw_row, write_raw_zone
from tests.comparison import assert_rows, fetch_duckdb_rows, collect_sorted_rows


def test_validation_reports_all_missing_datasets(spark, awkward_data, tmp_path):
    for entity in ENTITIES:
        if entity not in (ROUTES, PAYMENTS):
            (tmp_path / f"{entity.table}.parquet").symlink_to(
                Path(awkward_data) / f"{entity.table}.parquet"
            )
    with pytest.raises(FileNotFoundError, match="routes, payments"):
        integrity_validation(spark, str(tmp_path))


def test_quality_gate_writes_curated_rejected_and_alerts_idempotently(
    spark, lake, tmp_path
):
    bookings = [
        *[make_raw_row(BOOKINGS, 1)] * 3,
        make_raw_row(BOOKINGS, 1, on=2, fare_amount="$7"),
        *[
            make_raw_row(
                BOOKINGS,
                1,
                on=3,
                fare_amount="N/A",
                cabin_class="Hold",
                customer_id=9999999,
            )
        ]
        * 2,
    ]
    tables = {entity: [make_raw_row(entity, 1)] for entity in ENTITIES} | {
        BOOKINGS: bookings
    }
    data_dir = write_raw_zone(tmp_path / "raw", tables)
    first_run_rows = collect_sorted_rows(quality_gate_audit(spark, data_dir, lake.root))
    assert [row[1:] for row in first_run_rows if row[0] == "bookings"] == [
        (day(1), "duplicate", 2),
        (day(1), "superseded", 1),
        (day(2), "accepted", 1),
        (day(3), "duplicate", 1),
        (day(3), "incomplete", 1),
    ]
    assert_rows(quality_gate_audit(spark, data_dir, lake.root), first_run_rows)

    assert_rows(
        spark.read.parquet(lake.path("curated/bookings")).select("fare_amount"),
        [(7.0,)],
    )
    assert_rows(
        spark.read.parquet(lake.path("rejected/quality_gate/bookings")).select(
            "cabin", "fare_usd", "reasons"
        ),
        [
            (
                "Hold",
                "N/A",
                "missing_fare_amount,out_of_domain_cabin_class,orphan_customer_id",
            )
        ],
    )
    alerts_df = spark.read.json(lake.path("alerts/quality_gate"))
    assert_rows(
        alerts_df.select("entity", "extract_date", "rejected_rows"),
        [("bookings", "2026-08-25", 1)],
    )


def test_each_ingested_booking_is_either_accepted_or_rejected(
    spark, awkward_data, lake
):
    rejected_df = quarantine_bookings(spark, awkward_data, lake.root).select(
        "booking_id", "batch_id"
    )
    accepted_df = spark.read.parquet(lake.path("accepted/bookings")).select(
        "booking_id", "batch_id"
    )
    source_keys = fetch_duckdb_rows(
        awkward_data, "SELECT DISTINCT booking_id, batch_id FROM pss_bookings"
    )
    assert_rows(accepted_df.union(rejected_df), source_keys)
    totals_df = spark.read.parquet(lake.path("audit/booking_checks")).where(
        "reason = 'any_reason'"
    )
    assert_rows(
        totals_df.selectExpr("sum(passed)", "sum(rejected)"),
        [(accepted_df.count(), rejected_df.count())],
    )


def test_duplicate_emails_quarantines_all_but_first_customer(spark, lake, tmp_path):
    emails = {
        3: "A@example.test",
        2: "a@example.test",
        4: "a@example.test ",
        5: "",
        6: "",
    }
    customers = [
        make_raw_row(CUSTOMERS, customer_id, email=email)
        for customer_id, email in emails.items()
    ]
    duplicate_emails(
        spark, write_raw_zone(tmp_path / "raw", {CUSTOMERS: customers}), lake.root
    )
    rejected_df = spark.read.parquet(lake.path("rejected/duplicate_emails"))
    assert_rows(
        rejected_df.select("customer_id", "kept_customer_id", "reason"),
        [(3, 2, "duplicate_email")],
    )


def test_quarantine_cascades_from_invalid_airline_to_all_descendants(spark, tmp_path):
    tables = {
        entity: [make_raw_row(entity, 1)]
        for entity in (AIRPORTS, AIRCRAFT, ROUTES, CUSTOMERS, FLIGHTS, BOOKINGS)
    }
    tables[AIRLINES] = [make_raw_row(AIRLINES, 1, founded_year="19xx")]
    tables[PAYMENTS] = [
        make_raw_row(PAYMENTS, 1),
        make_raw_row(PAYMENTS, 2, booking_id=404),
    ]
    assert_rows(
        quarantine_cascade(spark, write_raw_zone(tmp_path, tables)),
        [
            ("airlines", 1, 0, "invalid", None),
            ("aircraft", 1, 1, "parent", "airline_id"),
            ("routes", 1, 1, "parent", "airline_id"),
            ("flights", 1, 1, "parent", "airline_id"),
            ("bookings", 1, 2, "parent", "flight_id"),
            ("payments", 1, 3, "parent", "booking_id"),
            ("payments", 2, 0, "orphan", "booking_id"),
        ],
    )


def test_quarantine_cascade_enforces_referential_integrity(spark, awkward_data, lake):
    quarantine_cascade(spark, awkward_data, lake.root)
    valid_tables = {
        entity: lake.read(f"consistent/{entity.name}", entity.schema).toArrow()
        for entity in ENTITIES
    }
    for entity, table in valid_tables.items():
        assert table.num_rows > 0
        for field in entity.foreign_keys:
            parent = ENTITIES_BY_NAME[field.parent]
            assert set(table[field.name].to_pylist()) <= set(
                valid_tables[parent][parent.key].to_pylist()
            )


def test_amount_tolerance_bounds_are_inclusive(spark, tmp_path):
    fares = {1: "90.195", 2: "90.194", 3: "148.505", 4: "148.506"}
    charges = {11: "97.995", 12: "97.994", 13: "106.005", 14: "106.006"}
    all_fares = fares | dict.fromkeys(charges, "100")
    tables = {
        FLIGHTS: [make_raw_row(FLIGHTS, 1, distance_km=1000.0)],
        BOOKINGS: [
            make_raw_row(BOOKINGS, booking_id, fare_amount=fare)
            for booking_id, fare in all_fares.items()
        ],
        PAYMENTS: [
            make_raw_row(PAYMENTS, n, booking_id=n, amount=amount, currency="usd")
            for n, amount in charges.items()
        ],
    }
    data_dir = write_raw_zone(tmp_path, tables)
    assert_rows(
        fare_band_check(spark, data_dir).select("booking_id", "side"),
        [(2, "low"), (4, "high")],
    )
    assert_rows(
        payment_reconciliation(spark, data_dir)
        .where("attempts > 0")
        .select("booking_id", "verdict"),
        [(11, "ok"), (12, "amount_mismatch"), (13, "ok"), (14, "amount_mismatch")],
    )


def test_fleet_pick_falls_back_to_retired_aircraft(spark, tmp_path):
    tables = {
        AIRCRAFT: [
            make_raw_row(AIRCRAFT, aircraft_id, status="retired")
            for aircraft_id in (10, 20, 30)
        ],
        FLIGHTS: [
            make_raw_row(FLIGHTS, -1),
            make_raw_row(FLIGHTS, 2, aircraft_id=10),
            make_raw_row(FLIGHTS, 3, airline_id=2),
        ],
    }
    substitutes_df = fleet_pick(spark, write_raw_zone(tmp_path, tables))
    assert_rows(
        substitutes_df.select("flight_id", "fleet_size", "substitute_id"),
        [(-1, 3, 30), (3, 0, None)],
    )


def test_reconcile_flight_state_is_idempotent(spark, awkward_data):
    reconciled_df = reconcile_flight_state(RawZone(spark, awkward_data).clean(FLIGHTS))
    assert not reconciled_df.where("repaired").isEmpty()
    assert reconcile_flight_state(reconciled_df).where("repaired").isEmpty()
