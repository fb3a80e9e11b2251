"""Tests for the on-disk output and rerun behavior of lake jobs."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from opslake.entities import (
    AIRLINES,
    BOOKINGS,
    CUSTOMERS,
    ENTITIES,
    FEEDBACK,
    FLIGHTS,
    PAYMENTS,
    ROUTES,
)
from opslake.operators.canonical import ContractError
from opslake.plans.ingest import ingest_audit, ingest_bookings, ingest_date
from opslake.plans.lake_upkeep import (
    Backfill,
    catalog_register,
    lake_partition_replace,
    read_lake,
    register_table,
    write_lake,
)
from opslake.plans.lake_validation import validate_lake
from opslake.sources.raw import RawZone
from tests.builders import day, get_file_mtimes, moment, make_raw_row, write_raw_zone
from tests.comparison import assert_rows, collect_sorted_rows

# Synthetic feedback comments with characters that a naive CSV writer would drop or corrupt.
EDGE_CASE_TEXTS = [
    " a ",
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "a\r",
    "\\",
    '\\"',
    "#",
    "\N{BOM}a",
    "a\0",
    "\\N",
    "😀",
]


@pytest.mark.parametrize("output_format", ["parquet", "csv"])
def test_write_lake_round_trips_and_is_idempotent(
    spark, awkward_data, lake, output_format
):
    tables = RawZone(spark, awkward_data).clean_tables(ENTITIES)
    for _run in range(2):
        write_lake(lake, tables, day(1), output_format)

    manifest = json.loads(Path(lake.path("_batch_manifest.json")).read_text())
    assert (manifest["ingestion_date"], manifest["output_format"]) == (
        "2026-08-23",
        output_format,
    )
    manifest_paths = {
        path.removeprefix("file:")
        for paths in manifest["files"].values()
        for path in paths
    }
    assert manifest_paths == set(get_file_mtimes(lake.root))
    for entity, df in tables.items():
        expected = collect_sorted_rows(df)
        assert_rows(
            read_lake(lake, entity, day(1), output_format), expected, tolerance=0
        )
        assert manifest["row_counts"][entity.name] == len(expected)


def test_csv_round_trips_special_characters_and_empty_tables(spark, lake, tmp_path):
    feedback = [
        make_raw_row(FEEDBACK, feedback_id, comments=text)
        for feedback_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    raw = RawZone(spark, write_raw_zone(tmp_path / "raw", {FEEDBACK: feedback}))
    write_lake(lake, raw.clean_tables([FEEDBACK, ROUTES]), day(1), "csv")

    assert_rows(
        read_lake(lake, FEEDBACK, day(1), "csv").select("feedback_id", "comments"),
        enumerate(EDGE_CASE_TEXTS),
    )
    routes_df = read_lake(lake, ROUTES, day(1), "csv")
    assert (
        routes_df.isEmpty() and dict(routes_df.dtypes)["is_international"] == "boolean"
    )


def test_write_lake_writes_nothing_on_invalid_format_or_schema(
    spark, awkward_data, lake
):
    raw = RawZone(spark, awkward_data)
    airlines_df = raw.clean(AIRLINES).select(*AIRLINES.columns)
    with pytest.raises(ValueError, match="orc"):
        write_lake(lake, {AIRLINES: airlines_df}, day(1), "orc")
    with pytest.raises(ContractError, match="bookings"):
        write_lake(lake, {AIRLINES: airlines_df, BOOKINGS: raw.clean(BOOKINGS)}, day(1))
    assert not Path(lake.root).exists()


def test_ingest_stores_lineage_separately_and_overwrites_only_affected_partitions(
    spark, lake, tmp_path
):
    def ingest(run_name: str, rows: list) -> list:
        result_df = ingest_bookings(
            spark, write_raw_zone(tmp_path / run_name, {BOOKINGS: rows}), lake.root
        )
        return collect_sorted_rows(
            result_df.select("booking_id", "ingestion_date", "reject_reasons")
        )

    invalid_row = make_raw_row(BOOKINGS, 2, on=2, fare_amount="NaN", cabin_class="hold")
    first_run = ingest("first", [make_raw_row(BOOKINGS, 1), invalid_row])
    assert first_run == [(1, day(1), None), (2, day(2), "cabin_class,fare_amount")]
    first_day_mtimes = get_file_mtimes(
        lake.path("bookings", "ingestion_date=2026-08-23")
    )
    assert [pq.read_schema(path).names for path in first_day_mtimes] == [
        BOOKINGS.columns
    ]

    assert ingest("rerun", [make_raw_row(BOOKINGS, 2, on=2, batch="B")]) == [
        (1, day(1), None),
        (2, day(2), None),
    ]
    assert (
        get_file_mtimes(lake.path("bookings", "ingestion_date=2026-08-23"))
        == first_day_mtimes
    )
    audit_df = spark.read.parquet(lake.path("audit", "deliveries"))
    assert_rows(
        audit_df.select("batch_id", "lineage_ok"),
        [("RUN20260823-S1A", True), ("RUN20260824-S1B", True)],
    )


def test_reruns_and_late_arriving_sites_overwrite_only_affected_partitions(
    spark, lake, tmp_path
):
    initial_rows = [
        make_raw_row(BOOKINGS, 1),
        make_raw_row(BOOKINGS, 2, on=2),
        make_raw_row(BOOKINGS, 3, on=2, site="S2"),
    ]
    initial_rows.append(make_raw_row(BOOKINGS, 5, on=3))
    lake_partition_replace(
        spark, write_raw_zone(tmp_path / "first", {BOOKINGS: initial_rows}), lake.root
    )
    first_day_mtimes = get_file_mtimes(
        lake.path("bookings", "ingestion_date=2026-08-23")
    )

    late_rows = [
        make_raw_row(BOOKINGS, 4, on=2, batch="B"),
        make_raw_row(BOOKINGS, 6, on=3, site="S2"),
    ]
    rerun_path = write_raw_zone(
        tmp_path / "rerun", {BOOKINGS: initial_rows + late_rows}
    )
    for _run in range(2):
        assert_rows(
            lake_partition_replace(spark, rerun_path, lake.root).select("booking_id"),
            zip([1, 3, 4, 5, 6]),
        )
    assert (
        get_file_mtimes(lake.path("bookings", "ingestion_date=2026-08-23"))
        == first_day_mtimes
    )


def test_ingest_date_leaves_other_partitions_unchanged(spark, lake, tmp_path):
    bookings = [
        make_raw_row(BOOKINGS, 1),
        *[make_raw_row(BOOKINGS, 1, on=2)] * 2,
        make_raw_row(BOOKINGS, 2, on=2, customer_id=2),
        make_raw_row(BOOKINGS, 3, on=2, fare_amount=None),
        make_raw_row(BOOKINGS, 4, on=3),
    ]
    customers = [make_raw_row(CUSTOMERS, 1, on=2), make_raw_row(CUSTOMERS, 2, on=3)]
    tables = {
        BOOKINGS: bookings,
        CUSTOMERS: customers,
        FLIGHTS: [make_raw_row(FLIGHTS, 1, on=2)],
    }
    raw = RawZone(spark, write_raw_zone(tmp_path / "raw", tables))
    with pytest.raises(ValueError):
        ingest_date(raw, lake, "2026-02-30")
    ingest_bookings(
        spark, write_raw_zone(tmp_path / "earlier", {BOOKINGS: bookings[:1]}), lake.root
    )
    first_day_mtimes = get_file_mtimes(lake.root)

    counts = {
        row[0]: row[2:] for row in collect_sorted_rows(ingest_date(raw, lake, day(2)))
    }
    assert (
        len(counts) == 10
        and counts["bookings"] == (4, 1, 1, 2, 1, 1, 3)
        and counts["payments"] == (0,) * 7
    )
    assert first_day_mtimes.items() <= get_file_mtimes(lake.root).items()


@pytest.mark.parametrize("output_format", ["parquet", "csv"])
def test_validate_lake_checks_files_on_disk(spark, lake, tmp_path, output_format):
    tables = {entity: [make_raw_row(entity, 1)] for entity in ENTITIES} | {
        FLIGHTS: [make_raw_row(FLIGHTS, 1, status="cancelled")],
        BOOKINGS: [
            make_raw_row(BOOKINGS, 1, customer_id=2),
            make_raw_row(BOOKINGS, 2, created_at=moment("2026-01-02")),
        ],
    }
    clean_tables = RawZone(
        spark, write_raw_zone(tmp_path / "raw", tables)
    ).clean_tables(ENTITIES)
    with pytest.raises(
        FileNotFoundError, match="customer_feedback, the batch manifest"
    ):
        validate_lake(lake, day(1), output_format)
    write_lake(lake, clean_tables, day(1), output_format)
    reversed_columns_writer = (
        clean_tables[PAYMENTS].select(PAYMENTS.columns[::-1]).write.options(header=True)
    )
    reversed_columns_writer.save(
        lake.path("payments", "ingestion_date=2026-08-23"), output_format, "append"
    )
    mtimes_before = get_file_mtimes(lake.root)

    results = {
        name: tuple(result)
        for name, *result in collect_sorted_rows(
            validate_lake(lake, day(1), output_format)
        )
    }
    expected = {
        "columns:payments": (2, 2, False),
        "columns:bookings": (2, 0, True),
        "manifest:payments": (2, 1, False),
        "watermark:bookings": (2, 1, False),
        "watermark:flights": (1, 0, True),
        **dict.fromkeys(
            ["cancelled_without_reason", "over_capacity", "feedback_without_booking"],
            (1, 1, False),
        ),
    }
    assert len(results) == 59 and {name: results[name] for name in expected} == expected
    assert get_file_mtimes(lake.root) == mtimes_before


def test_ingest_audit_is_idempotent(spark, awkward_data, lake):
    first_run = collect_sorted_rows(ingest_audit(spark, awkward_data, lake.root))
    assert_rows(ingest_audit(spark, awkward_data, lake.root), first_run)


def test_backfill_restart_skips_completed_dates_and_overwrites_partial_output(
    spark, lake, tmp_path
):
    payments = [make_raw_row(PAYMENTS, n, on=n) for n in (1, 2, 3)]
    backfill = Backfill(
        RawZone(spark, write_raw_zone(tmp_path / "raw", {PAYMENTS: payments})),
        lake,
        PAYMENTS,
    )
    backfill.run([day(1)])
    completed_mtimes = get_file_mtimes(lake.root)
    backfill.write(day(2))
    for uncommitted_path in get_file_mtimes(
        lake.path("payments", "ingestion_date=2026-08-24")
    ):
        shutil.copy(
            uncommitted_path,
            Path(uncommitted_path).with_name("part-from-a-crashed-attempt.parquet"),
        )

    assert backfill.due_dates() == [day(2), day(3)]
    backfill.run()
    assert backfill.due_dates() == []
    assert completed_mtimes.items() <= get_file_mtimes(lake.root).items()
    assert_rows(
        spark.read.parquet(lake.path("payments")).select("payment_id"),
        [(1,), (2,), (3,)],
    )


def test_catalog_registration_is_idempotent_and_supports_partition_pruning(
    spark, awkward_data, lake
):
    catalog_register(spark, awkward_data, lake.root, database="registered")
    rows_before = collect_sorted_rows(spark.table("registered.bookings"))
    mtimes_before = get_file_mtimes(lake.root)
    assert register_table(lake, "registered", BOOKINGS) == "registered.bookings"
    assert_rows(spark.table("registered.bookings"), rows_before)
    assert get_file_mtimes(lake.root) == mtimes_before

    for path in get_file_mtimes(lake.path("bookings", "ingestion_date=2026-08-23")):
        Path(path).write_bytes(b"ruined for this test, so that reading it would fail")
    partition_df = spark.table("registered.bookings").where(
        "ingestion_date = DATE'2026-08-26'"
    )
    assert_rows(partition_df, [row for row in rows_before if row[-1] == day(4)])
