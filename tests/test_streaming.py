"""Tests for streaming crash recovery, backlog processing and redelivered records."""

from datetime import timedelta

import pytest

from opslake.entities import BAGGAGE, BOOKINGS, PAYMENTS
from opslake.runtime import map_concurrently
from opslake.sources.raw import RawZone
from opslake.streaming import flows, jobs
from opslake.streaming.replay import replay
from tests.builders import day, moment, make_raw_row, write_raw_zone
from tests.comparison import assert_matches_sql, assert_rows, fetch_duckdb_rows
from tests.crashes import crash_on

FLOWS = {
    jobs.stream_file_ingest: flows.FileIngestFlow,
    jobs.stream_dedup: flows.DeduplicationFlow,
    jobs.stream_upsert: flows.UpsertFlow,
    jobs.stream_daily_counts: flows.DailyCountFlow,
    jobs.stream_late_rows: flows.LateDataFlow,
    jobs.stream_booking_payment_match: flows.PaymentMatchFlow,
}


@pytest.mark.parametrize("job", FLOWS)
def test_crash_between_write_and_commit_does_not_duplicate_batch(
    spark, awkward_data, lake, job
):
    with crash_on(
        FLOWS[job],
        "store",
        lambda flow, batch_df, batch_id: batch_id == 1,
        afterwards=True,
    ):
        job(spark, awkward_data, lake.root)
    assert_matches_sql(job(spark, awkward_data, lake.root), job, awkward_data)


def test_resuming_with_late_sites_and_rerun_extracts_matches_fresh_run(
    spark, incomplete_data, awkward_data, lake
):
    def resume_and_compare(job) -> None:
        job(spark, incomplete_data, lake.root)
        assert_matches_sql(job(spark, awkward_data, lake.root), job, awkward_data)

    map_concurrently(spark, FLOWS, resume_and_compare)


def test_first_seen_dates_are_correct_for_single_batch_backlog(
    spark, awkward_data, lake
):
    flow = flows.DeduplicationFlow(lake, BOOKINGS)
    conf_before = spark.conf.getAll
    replay(flow, [RawZone(spark, awkward_data).stored(BOOKINGS)], deliveries=1)
    assert_matches_sql(flow.versions.read(), jobs.stream_dedup, awkward_data)
    assert spark.conf.getAll == conf_before


def test_each_baggage_event_in_backlog_is_either_on_time_or_late(
    spark, awkward_data, lake
):
    flow = flows.LateDataFlow(lake, BAGGAGE, timedelta(hours=24))
    replay(flow, [RawZone(spark, awkward_data).stored(BAGGAGE)], deliveries=1)
    late_df = flow.late().select(
        "baggage_id", "batch_id", "extract_date", "updated_at", "watermark_ts"
    )
    assert_matches_sql(late_df, jobs.stream_late_rows, awkward_data)
    assert_rows(
        flow.timely().union(flow.late()).select("baggage_id", "batch_id"),
        fetch_duckdb_rows(
            awkward_data,
            "SELECT DISTINCT baggage_id, batch_id FROM baggage_rows WHERE faults = ''",
        ),
    )


def test_upserts_are_order_independent_and_idempotent(spark, awkward_data, lake):
    flow = flows.UpsertFlow(lake, PAYMENTS)
    payments_df = RawZone(spark, awkward_data).stored(PAYMENTS)
    replay(flow, [payments_df], arrival="DATE'2026-09-30' - dayofmonth(extract_date)")
    replay(flow, [payments_df], arrival="DATE'2026-10-01'")

    assert flow.current.changes(after=flow.current.loads()[-2]).isEmpty()
    current_df, rejected_df = (
        table.read().select("payment_id", "batch_id")
        for table in (flow.current, flow.rejected)
    )
    assert_rows(
        current_df,
        fetch_duckdb_rows(
            awkward_data, "SELECT payment_id, batch_id FROM payments_clean"
        ),
    )
    invalid_keys = fetch_duckdb_rows(
        awkward_data,
        "SELECT DISTINCT payment_id, batch_id FROM payments_rows WHERE faults != ''",
    )
    assert_rows(rejected_df, invalid_keys)


def test_payment_arriving_before_booking_matches_only_within_join_window(
    spark, tmp_path
):
    payment_times = {
        1: "1969-12-31 23:00",
        2: "1969-12-31 23:00:00.000001",
        3: "1970-01-01 00:30",
        4: "1970-01-01 00:30:00.000001",
    }
    tables = {
        PAYMENTS: [
            make_raw_row(PAYMENTS, payment_id, payment_ts=moment(ts))
            for payment_id, ts in payment_times.items()
        ],
        BOOKINGS: [
            make_raw_row(BOOKINGS, 1, on=5, booking_ts=moment(payment_times[1]))
        ],
    }
    matches_df = jobs.stream_booking_payment_match(
        spark, write_raw_zone(tmp_path, tables)
    )
    assert_rows(
        matches_df.select("payment_id", "matched_on"), [(2, day(5)), (3, day(5))]
    )
