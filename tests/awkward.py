"""Generator for a small raw zone with a high rate of edge cases.

Values are drawn from small pools, so that ties, duplicate codes, backdated changes and boundary values occur
frequently. All data is synthetic, including the contact details and the deliberately corrupted files.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

from opslake.entities import BAGGAGE, ENTITIES, FLIGHTS, Entity, Field
from tests.builders import (
    Row,
    to_stored_value,
    day,
    make_listing_row,
    lineage,
    moment,
    write_raw_zone,
)

# Day 3 has no extracts at all.
DAYS = (1, 2, 4)
_ID_COUNTS = {
    "airlines": 3,
    "airports": 6,
    "aircraft": 6,
    "routes": 10,
    "customers": 14,
    "flights": 24,
    "bookings": 90,
}

_TIMESTAMPS = [
    moment(start) + timedelta(minutes=minutes)
    for start in ("2026-05-31 23:30", "2026-06-30 22:30", "2026-08-23 23:59:59.999999")
    for minutes in (0, 45, 90, 91, 1500)
]
_TEXTS = [
    "Ann",
    "o'Hara, Jr.",
    'say "hi"',
    " padded ",
    "Zoë 😀",
    "back\\slash",
    "#1",
    "NULL",
    "007",
]
_VALUE_POOLS: dict[str, list[Any]] = {
    "email": [f"{name}@example.test" for name in "abcdefghijklmnopqrstuvwxyzABCDE"],
    "phone": [
        f"0{number}{separator}0100"
        for number in range(40)
        for separator in ("", "-", " ")
    ],
    "date_of_birth": ["1990-02-28", "02/29/2000", " 1970-01-01\t", "12/31/1969"],
    "country": ["Norland", "norland", "Sudland"],
    "latitude": ["0", "0.5", "-33.9", "51.47", "89.9"],
    "longitude": ["0", "0.9", "-179.9", "179.9", "103.99"],
    "capacity": [0, 1, 7, 13, -1],
    "delay_minutes": [-28, -27, 0, 2, 14, 15, 59, 60, 63, 153, 180, 400],
    "distance_km": [100.0, 1000.0, 1234.5, 5003.8],
    "seat_number": ["1A", "1B", "2A", "1a", "99Z"],
    "fare_amount": [
        "100",
        "$90.195",
        "90.194",
        " 148.505",
        "148.506",
        "48.995",
        "0",
        "-5.5",
        "$2000.00",
    ],
    "amount": ["100", "97.995", "97.994", "106.005", "106.006", "0.0", "-3"],
    "currency": ["USD", "USD", "usd", "EUR"],
    "is_international": ["Y", "N", " y", "n\t"],
    "comments": [
        *_TEXTS,
        "two\nlines",
        "dos\r\nbreak",
        "lone\rreturn",
        " ",
        '"',
        "long, " * 3000,
    ],
}
_LATENESS = [-0.5, 0, 0.5, 90]
_UNDECLARED_FIELDS = [
    ("rush", True),
    ("handler", None),
    ("belt", 3.0),
    ("Via", [1, "a"]),
]
_UNPARSEABLE_VALUES = {
    "whole": ["19xx", "1.5", "+1", "1e3", "9223372036854775808"],
    "number": ["NaN", "1,5", ".5", "5.", "1e3", "Infinity"],
    "fare": ["$$5", "$ 5", "5$", "1,204.50"],
    "flag": ["yes", "1"],
    "day": ["02/30/2001", "1990-2-3", "2001-02-29"],
    "time": [
        "n/a",
        "2026-08-23",
        "2026-02-30 00:00:00",
        "2026-08-23 24:00:00",
        "2026-08-23T00:00:00.1234567",
    ],
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(random.Random(seed))
    tables = {entity: generator.table(entity) for entity in ENTITIES}
    return write_raw_zone(
        output_dir,
        tables,
        generator.listing(),
        generator.manifests(tables),
        generator.table(FLIGHTS)[::4],
    )


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.dice = rng

    def chance(self, probability: float) -> bool:
        return self.dice.random() < probability

    def table(self, entity: Entity) -> list[Row]:
        rows = []
        for record_id in _ids(entity.name):
            values = self.values(entity, record_id)
            # Id 1 is a hot key: it appears in many batches per day.
            for day_number in DAYS:
                for batch in "ABCDEFGHIJ" if record_id == 1 else "AB":
                    if self.chance(0.75 if batch == "A" or record_id == 1 else 0.15):
                        new_values = self.values(entity, record_id)
                        values = {
                            name: new_values[name] if self.chance(0.3) else value
                            for name, value in values.items()
                        }
                        num_copies = (
                            1
                            if entity.system.sends_snapshots
                            else self.dice.choice([1, 1, 1, 1, 3])
                        )
                        rows += [
                            values
                            | self.lineage(
                                entity, day_number, f"S{record_id % 2}", batch
                            )
                        ] * num_copies
        self.dice.shuffle(rows)
        return rows

    def lineage(self, entity: Entity, day_number: int, site: str, batch: str) -> Row:
        row = lineage(entity, day(day_number), site, batch)
        row["ingestion_timestamp"] += timedelta(hours={"C": -3, "D": 5}.get(batch, 0))
        if self.chance(0.03):
            row[self.dice.choice(["file_name", "source_system"])] = "other"
        return row

    def values(self, entity: Entity, record_id: int) -> Row:
        values = {
            field.stored: to_stored_value(field, self.value(field))
            for field in entity.fields
        }
        extra_fields = (
            {"station_code": self.dice.choice([None, "", "XYZ"])}
            if entity is BAGGAGE
            else {}
        )
        return values | extra_fields | {entity.stored_key: record_id}

    def value(self, field: Field) -> Any:
        is_string = field.reading.stored_type == "string"
        if field.optional and self.chance(0.3):
            return None
        if self.chance(0.015):
            return self.dice.choice(self.bad_values(field))
        if field.parent:
            return self.dice.choice(
                [1, 1, 1, *self.dice.choices(_ids(field.parent), k=7)]
            ) + 999 * self.chance(0.03)
        if field.domain:
            value = self.dice.choice([field.domain[0], *field.domain])
            return (
                value.upper()
                if field.reading.name == "lower" and self.chance(0.2)
                else value
            )
        if field.name in _VALUE_POOLS:
            return self.dice.choice(_VALUE_POOLS[field.name])
        if field.reading.sql_type == "timestamp":
            timestamp = self.dice.choice(_TIMESTAMPS)
            return self.spelled(timestamp) if is_string else timestamp
        if field.unique:
            return f"C{self.dice.randrange(40)}" + self.dice.choice(
                ["", "", "", " ", "\t"]
            )
        if field.reading.sql_type == "string":
            return self.dice.choice(_TEXTS)
        return self.dice.choice(
            ["45", "107.0", " 1958.00"] if is_string else [1, 2, 23]
        )

    def bad_values(self, field: Field) -> list[Any]:
        if field.reading.stored_type == "string":
            return [
                None,
                "",
                " ",
                *_UNPARSEABLE_VALUES.get(field.reading.name, ["-", " active"]),
            ]
        return [
            None,
            *{"double": [float("nan"), float("inf")], "bigint": [11]}.get(
                field.reading.stored_type, []
            ),
        ]

    def spelled(self, timestamp: datetime) -> str:
        localized = timestamp.astimezone(
            timezone(timedelta(minutes=self.dice.choice([-480, 330])))
        )
        naive = timestamp.replace(tzinfo=None)
        return self.dice.choice(
            [
                str(timestamp),
                localized.isoformat(),
                f"{naive.isoformat()}Z",
                f" {naive}\t",
            ]
        )

    def listing(self) -> list[Row]:
        files = [
            make_listing_row(
                entity,
                self.text(entity, day_number, site, batch),
                day_number,
                site,
                batch,
                self.dice.choice(_LATENESS),
            )
            for entity in ENTITIES
            for day_number in (7, 8, 10)
            for site in ("S0", "S1", "S2")
            for batch in "AB"
            if self.chance(0.7 if batch == "A" else 0.3)
        ]
        partition_dir = "s1/pss/extract_date=2026-08-30"
        name = "S1_PSS_BOOKINGS_20260830_X.csv"
        edge_case_paths = [
            *(
                f"{partition_dir}/{basename}"
                for basename in (
                    "_SUCCESS",
                    "",
                    name.lower(),
                    f"{name}\n",
                    f" {name}",
                    f"{name}.tmp",
                )
            ),
            *(
                f"{partition_dir}/{name.replace(*replacement)}"
                for replacement in [
                    ("BOOKINGS", "FARES"),
                    ("PSS", "CRM"),
                    ("csv", "json"),
                ]
            ),
            *(
                f"{prefix}{name}"
                for prefix in (
                    "",
                    "xpss/extract_date=2026-08-30/",
                    "pss/extract_date=2026-08-31/",
                )
            ),
            f"{partition_dir}/{name.replace('0830', '0230')}",
            f"pss/extract_date=2026-08-30/{name}",
        ]
        return files + [
            {**files[0], "file_path": path, "file_text": None}
            for path in edge_case_paths
        ]

    def text(
        self, entity: Entity, day_number: int, site: str, batch: str
    ) -> str | None:
        if entity.wire_form == "parquet" or self.chance(0.1):
            return None
        if self.chance(0.1):
            return self.dice.choice(["", " \r\n"])
        header = {
            name: str(value)
            for name, value in lineage(entity, day(day_number), site, batch).items()
        }
        del header["extract_date"]
        records = [self.record(entity) | header for _ in range(self.dice.randrange(7))]
        text = (
            self.csv_text(entity, records)
            if entity.wire_form == "csv"
            else self.json_text(entity, records, header)
        )
        return (
            text[: self.dice.randrange(len(text) // 2, len(text) + 1)]
            if self.chance(0.2)
            else text
        )

    def record(self, entity: Entity) -> Row:
        stored_values = self.values(entity, self.dice.choice([None, *range(12)]))
        values = {field.wire: stored_values[field.stored] for field in entity.fields}
        return {
            name: str(value) if isinstance(value, float) else value
            for name, value in values.items()
        }

    def csv_text(self, entity: Entity, records: list[Row]) -> str:
        columns = [
            name
            for name in [*entity.wire_names, "channel"]
            if self.chance(0.3 if name == "channel" else 0.99)
        ]
        self.dice.shuffle(columns)
        line_terminator = self.dice.choice(["\n", "\r\n", "\n \n"])
        quoting = self.dice.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            columns,
            extrasaction="ignore",
            lineterminator=line_terminator,
            quoting=quoting,
        )
        writer.writeheader()
        writer.writerows(records)
        return (
            self.dice.choice(["", "\ufeff"])
            + buffer.getvalue()
            + self.dice.choice(["", "", '1,"torn', "," * 20])
        )

    def json_text(self, entity: Entity, records: list[Row], header: Row) -> str:
        for record in records:
            if self.chance(0.3):
                record.update(self.dice.sample(_UNDECLARED_FIELDS, 2))
            if self.chance(0.1):
                del record[self.dice.choice(entity.wire_names)]
            if record.get("amount") == "100":
                record["amount"] = 12345678.9
        if entity.wire_form == "ndjson":
            invalid_lines = self.dice.sample(
                ["", "[1]", "null", '{"bagId": 1}{"bagId"', "{'bagId': 1}", "{}"], 2
            )
            return self.dice.choice(["\n", "\r\n"]).join(
                [*map(json.dumps, records), *invalid_lines]
            )
        elements = [*records, *self.dice.choice([[], [], [None, 5, [{}]]])]
        declared_count = self.dice.choice(
            [len(records), len(records), len(records), str(len(records)), 99, None]
        )
        envelope = header | {"record_count": declared_count, "transactions": elements}
        document = elements if entity.wire_form == "records" else envelope
        invalid_document = self.dice.choice(
            [{"transactions": None}, {"error": "timeout"}, "text"]
        )
        suffix = "]" if self.chance(0.1) else "\n"
        return (
            json.dumps(invalid_document if self.chance(0.1) else document, indent=1)
            + suffix
        )

    def manifests(self, tables: dict[Entity, list[Row]]) -> list[Row]:
        manifests = []
        for entity, rows in tables.items():
            for day_number in (*DAYS, 5):
                metadata = lineage(entity, day(day_number))
                actual_count = sum(
                    row["file_name"] == metadata["file_name"] for row in rows
                )
                entries = [
                    {
                        "entity": entity.name,
                        "file_name": metadata["file_name"],
                        "row_count": declared_count,
                    }
                    for declared_count in self.dice.sample(
                        [
                            actual_count,
                            actual_count,
                            actual_count - 1,
                            actual_count + 1,
                            None,
                        ],
                        2,
                    )
                ]
                declared_files = self.dice.choice(
                    [entries, entries, [*entries, None, {"row_count": 1}], [], None]
                )
                manifests.append(
                    metadata
                    | {
                        "manifest_path": f"{entity.name}/{day_number}",
                        "source_system_code": entity.system.code,
                        "extract_mode": self.dice.choice(
                            ["full", "incremental", "incremental", "Full"]
                        ),
                        "declared_files": declared_files,
                    }
                )
        return manifests


def _ids(entity_name: str) -> list[int]:
    return [-7, 5_000_000_000_000, *range(1, _ID_COUNTS.get(entity_name, 70) + 1)]
