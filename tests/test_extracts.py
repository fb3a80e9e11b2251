"""Tests for extract file formats, manifests and ingestion back into raw tables."""

import csv
import json
import re
import shutil
from pathlib import Path

import pandas as pd
import pytest

from opslake.entities import (
    BAGGAGE,
    BOOKINGS,
    ENTITIES,
    FEEDBACK,
    FLIGHTS,
    PAYMENTS,
    ROUTES,
    SOURCE_LINEAGE_COLUMNS,
    Entity,
)
from opslake.functions.sql import literal
from opslake.operators.canonical import ContractError, from_source_format
from opslake.plans import source_extracts
from opslake.plans.landing import ingest_landing_folder
from opslake.plans.monitoring import manifest_reconcile
from opslake.plans.raw_intake import build_raw_zone
from opslake.plans.source_extracts import (
    export_payment_envelopes,
    last_extract_date,
    resume_extracts,
    run_extracts,
)
from opslake.runtime import map_concurrently
from opslake.session import settings
from opslake.sinks import extracts
from opslake.sinks.extracts import Batch, write_extract
from opslake.sinks.lake import Lake
from opslake.sources.as_emitted import read_extract
from opslake.sources.extracts import read_declared_fields
from opslake.sources.landing import (
    get_extract_files,
    get_text_extracts,
    scan_landing_zone,
    with_extract_texts,
)
from opslake.sources.raw import RawZone
from opslake.sources.records import to_canonical_rows, parse_file_records
from tests.builders import day, get_file_mtimes, moment, make_raw_row, write_raw_zone
from tests.comparison import assert_rows

BATCH = Batch("PROD", day(1))


@pytest.fixture(scope="module")
def tables(spark, awkward_data):
    return RawZone(spark, awkward_data).clean_tables(ENTITIES)


@pytest.fixture(scope="module")
def landing(spark, tables, tmp_path_factory) -> Lake:
    """Return a landing zone holding a full extract, with the larger tables split across multiple files."""
    landing = Lake(spark, str(tmp_path_factory.mktemp("landing") / "prod"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(extracts, "RECORDS_PER_DOCUMENT", 30)
        patch.setattr(extracts, "RECORDS_PER_TEXT_FILE", 30)
        run_extracts(landing, tables, "full", ["2026-08-23"])
    return landing


def texts(landing: Lake, entity: Entity) -> list[str]:
    return [
        Path(path).read_text(encoding="utf-8")
        for path in get_file_mtimes(landing.path(BATCH.file_path(entity)))
    ]


def document(landing: Lake, *path_parts: str) -> dict:
    return json.loads(Path(landing.path(*path_parts)).read_text())


@pytest.mark.parametrize("entity", ENTITIES, ids=repr)
def test_source_formats_round_trip_losslessly(spark, landing, tables, entity):
    actual_df = from_source_format(
        read_declared_fields(spark, landing.path(BATCH.file_path(entity))), entity
    )
    assert_rows(actual_df.select(*entity.columns), tables[entity], tolerance=0)
    lineage = (
        entity.system.name,
        entity.system.due_on(day(1)),
        BATCH.batch_id,
        BATCH.file_name(entity),
    )
    assert_rows(actual_df.drop(*entity.columns).distinct(), [lineage])


@pytest.mark.parametrize(
    "entity, column",
    [(BOOKINGS, "fare_amount"), (BAGGAGE, "weight_kg"), (PAYMENTS, "amount")],
)
def test_extreme_numeric_values_round_trip(spark, tables, lake, entity, column):
    numbers = [
        None,
        0.0,
        100.0,
        1e7,
        12345678.9,
        -0.00012345678901234567,
        1.5e30,
        1.7976931348623157e308,
        5e-324,
    ]
    values_sql = ", ".join(
        f"double({literal(None if number is None else repr(number))})"
        for number in numbers
    )
    template_df = tables[entity].limit(1).drop(entity.key, column)
    source_df = template_df.selectExpr(
        "*", f"posexplode(array({values_sql})) AS ({entity.key}, {column})"
    )
    write_extract(source_df, entity, BATCH, lake.root)

    strict_df = from_source_format(
        read_declared_fields(spark, lake.path(BATCH.file_path(entity))), entity
    )
    listing_df = with_extract_texts(scan_landing_zone(spark, lake.root))
    permissive_df = to_canonical_rows(
        parse_file_records(get_text_extracts(listing_df)), entity, keep=[]
    )
    for actual_df in (strict_df, permissive_df):
        assert_rows(
            actual_df.select(entity.key, column), enumerate(numbers), tolerance=0
        )


def test_source_formats_preserve_undeclared_fields(spark, tables, lake):
    def assert_round_trip(entity: Entity) -> None:
        source_df = tables[entity].selectExpr("*", "'007' AS stationCode")
        write_extract(source_df, entity, BATCH, lake.root)
        actual_df = from_source_format(
            read_extract(spark, lake.path(BATCH.file_path(entity))), entity
        )
        assert_rows(actual_df.select(source_df.columns), source_df, tolerance=0)

    map_concurrently(
        spark, [ROUTES, FLIGHTS, BAGGAGE, FEEDBACK, PAYMENTS], assert_round_trip
    )


def test_extracts_are_readable_by_standard_parsers(landing, tables):
    path_pattern = (
        r"mdm/extract_date=2026-08-23/PROD_MDM_ROUTES_20260823_[0-9A-F]{8}\.csv"
    )
    assert re.fullmatch(path_pattern, BATCH.file_path(ROUTES))
    routes = [
        record
        for text in texts(landing, ROUTES)
        for record in csv.DictReader(text.splitlines())
    ]
    assert list(routes[0]) == ROUTES.wire_names and {
        route["INTL_FLAG"] for route in routes
    } == {"Y", "N"}

    bags = [
        json.loads(line)
        for text in texts(landing, BAGGAGE)
        for line in text.splitlines()
    ]
    assert list(bags[0]) == BAGGAGE.wire_names and all(
        bag["updatedAt"].endswith("+00:00") for bag in bags
    )
    assert any(
        record["comments"] is None
        for text in texts(landing, FEEDBACK)
        for record in json.loads(text)
    )

    envelopes = [json.loads(text) for text in texts(landing, PAYMENTS)]
    assert len(envelopes) > 1
    assert all(
        envelope["record_count"] == len(envelope["transactions"])
        for envelope in envelopes
    )


def test_run_writes_manifests_and_cdc_state(landing, tables):
    (batch,) = document(landing, "_run_manifest.json")["batches"]
    assert batch["row_counts"] == {
        entity.name: df.count() for entity, df in tables.items()
    }
    manifest = document(
        landing, "fos", "extract_date=2026-08-23", "_extract_manifest.json"
    )
    assert (manifest["extract_mode"], manifest["batch_id"]) == (
        "full",
        batch["batch_id"],
    )
    assert [file["file_name"] for file in manifest["files"]] == [
        BATCH.file_name(FLIGHTS),
        BATCH.file_name(BAGGAGE),
    ]
    assert document(landing, "_cdc_state.json")["last_extract_date"] == "2026-08-23"


def test_raw_zone_built_from_landing_matches_source_tables(
    spark, landing, tables, tmp_path
):
    build_raw_zone(spark, str(Path(landing.root).parent), str(tmp_path))
    for entity, df in RawZone(spark, str(tmp_path)).clean_tables(ENTITIES).items():
        assert_rows(df, tables[entity], tolerance=0)
    assert_rows(
        manifest_reconcile(spark, str(tmp_path)).groupBy("verdict").count(),
        [("match", 10)],
    )


def test_ingests_parquet_extracts_written_by_pandas(spark, tmp_path):
    flight = make_raw_row(FLIGHTS, 7, updated_at=moment("2026-01-02 03:04:05.000006"))
    source_record = {field.wire: flight[field.stored] for field in FLIGHTS.fields}
    source_record |= {name: str(flight[name]) for name in SOURCE_LINEAGE_COLUMNS} | {
        "GATE": "B7"
    }
    partition_dir = tmp_path / "landing" / "fos" / "extract_date=2026-08-23"
    partition_dir.mkdir(parents=True)
    pd.DataFrame([source_record]).astype(
        {"UPDATED_TS": "datetime64[ns, UTC]"}
    ).to_parquet(partition_dir / flight["file_name"])
    (partition_dir / "S2_FOS_FLIGHTS_20260823_A.parquet").write_bytes(
        b"PAR1, cut off for this test"
    )

    build_raw_zone(spark, str(tmp_path / "landing"), str(tmp_path / "raw"))
    assert_rows(
        RawZone(spark, str(tmp_path / "raw")).stored(FLIGHTS), [flight.values()]
    )
    (skipped,) = spark.read.parquet(
        str(tmp_path / "raw/rejected/skipped/flights")
    ).collect()
    assert skipped.verdict == "unreadable" and skipped.file_path.endswith(
        "S2_FOS_FLIGHTS_20260823_A.parquet"
    )
    extract_df = read_extract(spark, str(partition_dir / flight["file_name"]))
    assert_rows(
        extract_df.select("UPDATED_TS", "CXL_REASON", "GATE"),
        [(flight["updated_ts"], None, "B7")],
    )


def test_landing_ingest_rejects_entire_extract_with_corrupt_part(
    landing, tables, lake, tmp_path
):
    root = shutil.copytree(landing.root, tmp_path / "landing" / "prod")
    part_files = sorted((root / BATCH.file_path(PAYMENTS)).glob("part-*"))
    part_files[1].write_text('{"transactions": ["cut off for this test')
    next_day_path = root / Batch("PROD", day(2)).file_path(BAGGAGE)
    next_day_path.parent.mkdir()
    next_day_path.touch()

    counts_df = ingest_landing_folder(str(root.parent), lake, [day(1)])
    expected = [
        (entity.name, 1, 0, 0, tables[entity].count())
        for entity in ENTITIES
        if entity is not PAYMENTS
    ]
    assert_rows(
        counts_df.select(
            "entity", "file_count", "refused_files", "quarantined", "loaded"
        ),
        [*expected, ("payments", 1, 1, 0, 0)],
    )


def test_multipart_extract_is_listed_once(spark, landing):
    assert get_extract_files(scan_landing_zone(spark, landing.root)).count() == 10


def test_zero_byte_extract_reads_as_empty_and_invalid_structure_raises(spark, tmp_path):
    empty_path, invalid_path = (
        tmp_path / BATCH.file_path(entity) for entity in (BAGGAGE, PAYMENTS)
    )
    for path, text in {empty_path: "", invalid_path: "[1]"}.items():
        path.parent.mkdir(parents=True)
        path.write_text(text)
    files_df = get_extract_files(scan_landing_zone(spark, str(tmp_path)))
    assert_rows(
        files_df.select("entity", "size_bytes"), [("baggage", 0), ("payments", 3)]
    )
    extract_df = read_extract(spark, str(empty_path))
    assert extract_df.columns == BAGGAGE.wire_names and extract_df.isEmpty()
    with pytest.raises(ValueError, match="shape"):
        read_extract(spark, str(invalid_path))


def test_missing_landing_directory_returns_empty_listing(spark, tmp_path):
    assert scan_landing_zone(spark, str(tmp_path / "nowhere")).isEmpty()


def test_json_documents_are_chunked_within_partitions(spark, tables, lake, monkeypatch):
    monkeypatch.setattr(extracts, "RECORDS_PER_DOCUMENT", 4)
    template_df = tables[PAYMENTS].drop(PAYMENTS.key).limit(1).hint("broadcast")
    ids_df = (
        spark.range(0, 18, 1, 3)
        .where("id >= 6")
        .selectExpr(f"18 - id AS {PAYMENTS.key}")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert write_extract(ids_df.join(template_df), PAYMENTS, BATCH, lake.root) == 12
    ids_per_file = [
        [record["paymentId"] for record in json.loads(text)["transactions"]]
        for text in texts(lake, PAYMENTS)
    ]
    assert sorted(ids_per_file) == [[], [1, 2], [3, 4, 5, 6], [7, 8], [9, 10, 11, 12]]


def test_empty_extracts_preserve_file_structure(tables, lake):
    for entity in (BOOKINGS, FEEDBACK, PAYMENTS):
        assert (
            write_extract(tables[entity].where("false"), entity, BATCH, lake.root) == 0
        )
    assert texts(lake, BOOKINGS) == [",".join(BOOKINGS.wire_names) + "\n"]
    assert [json.loads(text) for text in texts(lake, FEEDBACK)] == [[]]
    assert [json.loads(text)["record_count"] for text in texts(lake, PAYMENTS)] == [0]


@pytest.mark.parametrize(
    ("mode", "dates", "site"),
    [
        ("delta", [day(1)], "PROD"),
        ("full", [], "PROD"),
        ("full", ["2026-02-30"], "PROD"),
        ("full", [day(1)], "a_b"),
    ],
)
def test_run_extracts_rejects_invalid_arguments(tables, lake, mode, dates, site):
    with pytest.raises(ValueError):
        run_extracts(lake, tables, mode, dates, site)
    assert not Path(lake.root).exists()


def test_rejects_missing_columns_and_unknown_extracts(spark, tables, lake):
    with pytest.raises(ContractError, match="fare_amount"):
        run_extracts(
            lake,
            tables | {BOOKINGS: tables[BOOKINGS].drop("fare_amount")},
            "full",
            [day(1)],
        )
    assert not Path(lake.root).exists()
    with pytest.raises(ValueError, match="known extract"):
        read_extract(spark, "PROD_PSS_FARES_20260823_A.csv")


def test_resume_retries_failed_date_and_skips_completed_dates(
    tables, lake, monkeypatch
):
    source_tables = {entity: tables[entity] for entity in (BOOKINGS, PAYMENTS)}
    with pytest.raises(FileNotFoundError):
        resume_extracts(lake, source_tables, day(3))

    def fail_on_second_day(df, entity, batch, root):
        if entity is PAYMENTS and batch.day == day(2):
            raise OSError("connection lost")
        return write_extract(df, entity, batch, root)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(source_extracts, "write_extract", fail_on_second_day)
        run_extracts(lake, source_tables, "incremental", [day(1), day(2)])
    assert last_extract_date(lake) == day(1)

    first_day_mtimes = get_file_mtimes(lake.path("pss", "extract_date=2026-08-23"))
    assert resume_extracts(lake, source_tables, day(3)) == [day(2), day(3)]
    assert resume_extracts(lake, source_tables, day(3)) == []
    assert (
        get_file_mtimes(lake.path("pss", "extract_date=2026-08-23")) == first_day_mtimes
    )
    assert lake.partitions("pay", "extract_date") == [
        "2026-08-23",
        "2026-08-24",
        "2026-08-25",
    ]


def test_envelopes_are_chunked_in_payment_id_order(spark, lake, tmp_path, tiny_slices):
    payments = [
        make_raw_row(PAYMENTS, payment_id, amount="20000000.5")
        for payment_id in reversed(range(25))
    ]
    raw_path = write_raw_zone(tmp_path / "raw", {PAYMENTS: payments})
    assert_rows(
        export_payment_envelopes(spark, raw_path, lake.root, envelope_size=10).drop(
            "extract_date"
        ),
        [
            (1, 10, 0, 9, 200000005.0),
            (2, 10, 10, 19, 200000005.0),
            (3, 5, 20, 24, 100000002.5),
        ],
    )
    for path in get_file_mtimes(lake.path("pay", "extract_date=2026-08-23")):
        envelope = json.loads(Path(path).read_text())
        transactions = envelope.pop("transactions")
        assert envelope.pop("record_count") == len(transactions)
        assert envelope["ingestion_timestamp"] == "2026-08-23T03:05:00.000000+00:00"
        assert all(
            list(txn) == PAYMENTS.wire_names and envelope.items() <= txn.items()
            for txn in transactions
        )
