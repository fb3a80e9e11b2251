"""Tests for daily incremental loads, including crash recovery and idempotent reruns."""

import pytest

from opslake.entities import BOOKINGS, CUSTOMERS, FLIGHTS
from opslake.plans.incremental import (
    WatermarkLoader,
    late_parent_retry,
    scd2_apply,
    surrogate_keys,
    upsert_flights,
)
from opslake.sinks.progress import ProgressTracker
from opslake.sinks.tables import LoadPartitionedTable
from opslake.sources.raw import RawZone
from tests.builders import (
    copy_tables_as_of,
    day,
    get_file_mtimes,
    moment,
    make_raw_row,
    write_raw_zone,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.crashes import crash_on


@pytest.mark.parametrize(
    "job", [upsert_flights, surrogate_keys, scd2_apply, late_parent_retry]
)
def test_subsequent_runs_process_only_new_dates(
    spark, awkward_data, lake, tmp_path, job
):
    job(spark, copy_tables_as_of(awkward_data, day(1), tmp_path / "earlier"), lake.root)
    first_run_mtimes = get_file_mtimes(lake.root)
    assert_matches_sql(job(spark, awkward_data, lake.root), job, awkward_data)
    second_run_mtimes = get_file_mtimes(lake.root)
    assert first_run_mtimes.items() < second_run_mtimes.items()

    assert_matches_sql(job(spark, awkward_data, lake.root), job, awkward_data)
    assert get_file_mtimes(lake.root) == second_run_mtimes


def test_late_parent_retry_releases_booking_exactly_once_after_crash(
    spark, lake, tmp_path
):
    tables = {
        BOOKINGS: [make_raw_row(BOOKINGS, n, customer_id=n) for n in (1, 2, 3)]
        + [make_raw_row(BOOKINGS, 3, on=2)],
        CUSTOMERS: [
            make_raw_row(CUSTOMERS, 1),
            make_raw_row(CUSTOMERS, 2, on=4, email=None),
        ],
        FLIGHTS: [make_raw_row(FLIGHTS, 1)],
    }
    raw_path = write_raw_zone(tmp_path / "raw", tables)
    with crash_on(
        LoadPartitionedTable, "write", lambda table, load_date, df: load_date == day(4)
    ):
        late_parent_retry(spark, raw_path, lake.root)

    deferred_df = late_parent_retry(spark, raw_path, lake.root).select(
        "booking_id", "waiting_for", "wait_days"
    )
    assert_rows(deferred_df, [(2, "customer", 3), (3, "customer", None)])
    released_df = spark.read.parquet(lake.path("released/bookings"))
    assert_rows(
        released_df.select("booking_id", "released_on"), [(1, day(1)), (2, day(4))]
    )


def test_watermark_advances_only_after_successful_load(spark, lake, tmp_path):
    march, april, may = (moment(f"2026-{month}-01") for month in ("03", "04", "05"))
    bookings = [
        make_raw_row(BOOKINGS, 1, updated_at=april),
        make_raw_row(BOOKINGS, 1, on=2, updated_at=may),
        make_raw_row(BOOKINGS, 2, on=2, updated_at=april),
        make_raw_row(BOOKINGS, 2, on=3, updated_at=march),
    ]
    raw = RawZone(spark, write_raw_zone(tmp_path / "raw", {BOOKINGS: bookings}))
    loader = WatermarkLoader(lake, BOOKINGS)
    with crash_on(
        ProgressTracker,
        "record",
        lambda tracker, load_date, **metadata: load_date == day(2),
    ):
        loader.catch_up(raw)
    assert loader.progress.last()["watermark_after"] == april.isoformat()

    assert_rows(
        loader.catch_up(raw).drop("entity"),
        [
            (day(1), None, 1, 0, 0, april),
            (day(2), april, 1, 1, 1, may),
            (day(3), may, 0, 1, 0, may),
        ],
    )
    assert_rows(
        loader.staged.read().select("booking_id", "updated_at"), [(1, april), (1, may)]
    )
    assert_rows(loader.target.read().select("booking_id", "updated_at"), [(1, may)])
    assert_rows(loader.missed.read(), [(2,)])


def test_scd2_ignores_untracked_changes_and_stale_rows(spark, tmp_path):
    history = [
        (1, "01", "north", "gold"),
        (2, "05", "north", "silver"),
        (3, "03", "stale", "gold"),
        (4, "06", "south", "gold"),
    ]
    customers = [
        make_raw_row(
            CUSTOMERS,
            1,
            on=load_day,
            updated_at=moment(f"2026-{month}-01"),
            nationality=nationality,
            loyalty_tier=tier,
        )
        for load_day, month, nationality, tier in history
    ]
    assert_rows(
        scd2_apply(
            spark,
            write_raw_zone(tmp_path, {CUSTOMERS: customers}),
            tracked=["nationality"],
        ),
        [(1, 1, "north", day(1), day(4), False), (1, 2, "south", day(4), None, True)],
    )
