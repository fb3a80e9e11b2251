"""Tests for landing ingestion on handwritten files. The truncated and malformed inputs are synthetic."""

import json

import pytest

from opslake.entities import BAGGAGE, BOOKINGS, CUSTOMERS, PAYMENTS
from opslake.plans.landing import (
    landing_ingest,
    read_csv_extracts,
    read_envelope_extracts,
    read_ndjson_extracts,
)
from opslake.plans.raw_intake import landing_to_raw
from tests.builders import day, make_listing_row, moment, write_raw_zone
from tests.comparison import assert_rows, collect_sorted_rows

HEADER = "BOOKING_ID,PNR,PAX_ID,FLT_ID,BOOKED_AT,CABIN,SEAT,FARE_USD,PNR_STATUS,CREATED_AT,UPDATED_AT"
NEW_YEAR = "2026-01-01 00:00:00"


def booking(
    booking_id: int | str, fare: str = "$10", updated_at: str = NEW_YEAR
) -> str:
    return f"{booking_id},ABC ,1,1,{NEW_YEAR},ECONOMY,1A,{fare},Confirmed,{NEW_YEAR},{updated_at}"


@pytest.fixture
def zone(tmp_path) -> str:
    lines = [
        HEADER,
        booking(1),
        booking(1, "$20", "2026-01-02 00:00:00"),
        booking(2, "free"),
        booking(""),
        '3,"torn',
    ]
    files = [
        make_listing_row(BOOKINGS, "\n".join([HEADER, booking(99)]), batch="Z"),
        make_listing_row(BOOKINGS, "\r\n".join(lines), batch="A", late=60),
        make_listing_row(
            PAYMENTS, '{"record_count": 1, "transactions": [{"paymentId": 1}', site="S1"
        ),
        make_listing_row(
            PAYMENTS,
            json.dumps({"record_count": 2, "transactions": [{"paymentId": 2}]}),
            site="S2",
        ),
        make_listing_row(PAYMENTS, "", site="S3"),
        make_listing_row(BOOKINGS, None) | {"file_path": "s1/notes.txt"},
    ]
    return write_raw_zone(tmp_path / "raw", {}, files)


def test_landing_ingest_reconciles_records_and_files_and_is_idempotent(
    spark, zone, lake
):
    first_run = collect_sorted_rows(landing_ingest(spark, zone, lake.root))
    assert first_run == [
        ("bookings", day(8), 1, 0, 5, 3, 1, 1, moment("2026-01-02")),
        ("payments", day(8), 3, 2, 0, 0, 0, 0, None),
    ]
    assert_rows(landing_ingest(spark, zone, lake.root), first_run)

    def read_table(table: str):
        return spark.read.parquet(lake.path(table))

    assert read_table("bookings").columns == [*BOOKINGS.columns, "ingestion_date"]
    assert_rows(
        read_table("bookings").select("booking_id", "booking_ref", "fare_amount"),
        [(1, "ABC", 20.0)],
    )
    assert_rows(
        read_table("rejected/records/bookings").select("reject_reasons", "record_text"),
        [
            ("fare_amount", booking(2, "free")),
            ("booking_id", booking("")),
            ("malformed", '3,"torn'),
        ],
    )
    assert_rows(
        read_table("rejected/refused_files").select("reason"),
        [("count_mismatch",), ("unreadable",)],
    )
    assert_rows(
        read_table("rejected/misfiled").select("file_path", "reason"),
        [("s1/notes.txt", "bad_name")],
    )
    assert read_table("audit/files").count() == 4


def test_envelope_reader_reports_truncated_files_but_allows_count_mismatch(
    spark, zone, lake
):
    assert_rows(
        read_envelope_extracts(spark, zone, lake.root).select(
            "record_count", "payment_id"
        ),
        [(2, 2)],
    )
    rejected_df = spark.read.parquet(lake.path("rejected", "unreadable", "payments"))
    assert_rows(
        rejected_df.select("file_path"),
        [(make_listing_row(PAYMENTS, "")["file_path"],)],
    )


def test_json_readers_keep_last_duplicate_key_and_parse_scientific_notation(
    spark, tmp_path
):
    payments = '{"paymentId": 9, "paymentId": 1, "amount": 1e3}, {"paymentId": 2, "amount": 1.5e7}'
    files = [
        make_listing_row(
            PAYMENTS, f'{{"record_count": 2, "transactions": [{payments}]}}'
        ),
        make_listing_row(BAGGAGE, '{"bagId": 9, "bagId": 1, "weightKg": 2.5E-5}'),
    ]
    raw_path = write_raw_zone(tmp_path, {}, files)
    assert_rows(
        read_envelope_extracts(spark, raw_path).select("payment_id", "amount"),
        [(1, 1e3), (2, 1.5e7)],
    )
    assert_rows(
        read_ndjson_extracts(spark, raw_path).select("baggage_id", "weight_kg"),
        [(1, 2.5e-5)],
    )


def test_csv_reader_preserves_raw_values(spark, tmp_path):
    text = '\ufeffPhone,channel,LastName,CustomerID\r\n\r\n0012-3,web," O""Neil, Jr ",007\r\n1,2,3\r\n,,"",8'
    df = read_csv_extracts(
        spark, write_raw_zone(tmp_path, {}, [make_listing_row(CUSTOMERS, text)])
    )
    assert_rows(
        df.select("malformed", "customer_id", "last_name", "phone", "email"),
        [
            (False, "007", ' O"Neil, Jr ', "0012-3", None),
            (True, *[None] * 4),
            (False, "8", None, None, None),
        ],
    )


def test_undeclared_json_fields_are_stored_in_residual_column(spark, tmp_path):
    text = '{"bagId": "1", "rush": true, "handler": null, "batch_id": "B"}\n{"bagId": 2.0}\n[3]\n'
    df = read_ndjson_extracts(
        spark, write_raw_zone(tmp_path, {}, [make_listing_row(BAGGAGE, text)])
    )
    assert_rows(
        df.select("malformed", "baggage_id", "residual"),
        [(False, 1, "handler=;rush=true"), (False, 2, None), (True, None, None)],
    )
