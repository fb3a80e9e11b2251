"""Test the CLI in-process using the shared Spark session."""

from opslake.cli import main
from opslake.entities import AIRPORTS, BOOKINGS, ENTITIES, FLIGHTS, ROUTES
from tests.builders import moment, make_raw_row, write_raw_zone


def test_validate_fails_only_on_invalid_data(spark, awkward_data, tmp_path):
    schedule = {
        "scheduled_departure_ts": moment("2026-02-01"),
        "scheduled_arrival_ts": moment("2026-02-02"),
    }
    valid_tables = {entity: [make_raw_row(entity, 1)] for entity in ENTITIES} | {
        AIRPORTS: [make_raw_row(AIRPORTS, 1), make_raw_row(AIRPORTS, 2)],
        ROUTES: [make_raw_row(ROUTES, 1, dest_airport_id=2)],
        FLIGHTS: [make_raw_row(FLIGHTS, 1, dest_airport_id=2, **schedule)],
    }
    assert (
        main(["validate", "--data", write_raw_zone(tmp_path, valid_tables)], spark) == 0
    )
    assert main(["validate", "--data", awkward_data], spark) == 1


def test_extracts_can_be_resumed_ingested_and_written_to_lake(spark, lake, tmp_path):
    bookings = [
        make_raw_row(BOOKINGS, 1),
        make_raw_row(BOOKINGS, 2, created_at=moment("2026-08-24 12:00")),
    ]
    data_dir = write_raw_zone(tmp_path / "data", {BOOKINGS: bookings})
    landing_dir = lake.path("landing")
    raw_dir = lake.path("raw")
    commands = [
        [
            "extract",
            "--data",
            data_dir,
            "--output",
            landing_dir,
            "--dates",
            "2026-08-23",
        ],
        [
            "resume",
            "--data",
            data_dir,
            "--output",
            landing_dir,
            "--until",
            "2026-08-24",
        ],
        ["intake", "--landing", landing_dir, "--data", raw_dir],
        [
            "lake",
            "--data",
            raw_dir,
            "--output",
            lake.path("csv"),
            "--date",
            "2026-08-24",
            "--format",
            "csv",
        ],
    ]
    assert [main(command, spark) for command in commands] == [0, 0, 0, 0]
    assert (
        lake.storage.read_json(lake.path("csv", "_batch_manifest.json"))["row_counts"][
            "bookings"
        ]
        == 2
    )
