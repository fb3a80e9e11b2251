"""Tests for scalar expressions, with expected values computed by hand or with the standard library."""

import csv
import hashlib
import io
import json
import random
from datetime import date
from fractions import Fraction

import pytest

from opslake.functions import aviation, codes, dates, readings, text_formats
from opslake.functions.money import compare_as_decimals
from opslake.functions.sql import literal
from tests.builders import moment


def evaluate(spark, build_expr, values, sql_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {sql_type}")
    return (
        df.orderBy("place")
        .selectExpr(build_expr("value"))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def assert_cases(spark, build_expr, cases: dict, sql_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, build_expr, cases, sql_type))) == cases


def unreadable(*invalid_inputs: str) -> dict:
    return dict.fromkeys([None, "", *invalid_inputs])


PARSING_CASES = {
    readings.TEXT: {" a ": " a ", " ": " "} | unreadable(),
    readings.TRIM: {" \ta b\r\n": "a b", "\u00a0a": "\u00a0a"} | unreadable(" \t"),
    readings.LOWER: {" ÉTÉ ": " été "} | unreadable(),
    readings.UPPER: {"usd": "USD", "straße": "STRASSE"} | unreadable(),
    readings.PHONE: {"032-699 1023": "0326991023", "+1\t2": "+1\t2"}
    | unreadable("- -"),
    readings.NUMBER: {" -1.50\n": -1.5, "007": 7.0}
    | unreadable("1.", ".5", "+1", "1e3", "NaN", "1,5", "٣", "9" * 400),
    readings.FARE: {"$12.30": 12.3, " $-5 ": -5.0, "7": 7.0}
    | unreadable("$$1", "-$1", "$ 1", "1,204.50", "1\u2028"),
    readings.WHOLE_NUMBER: {"1958.00": 1958, " -3\t": -3, "9007199254740993": 2**53 + 1}
    | unreadable("1.5", str(2**63)),
    readings.FLAG: {" y ": True, "N": False} | unreadable("yes", "0", " "),
    readings.DAY: {
        "2000-02-29": date(2000, 2, 29),
        " 12/24/1999\r\n": date(1999, 12, 24),
    }
    | unreadable(
        "2001-02-29",
        "24/12/1999",
        "1999-1-2",
        "1999",
        "0000-01-01",
        "1999-12-24 00:00:00",
    ),
    readings.TIME: {
        "2026-08-23 01:02:03": moment("2026-08-23 01:02:03"),
        "2026-09-27T03:00:00+00:00": moment("2026-09-27 03:00:00"),
        "1500-03-01 00:00:01+00:00": moment("1500-03-01 00:00:01"),
        "\t2026-08-23T01:02:03.000004Z\r\n": moment("2026-08-23 01:02:03.000004"),
        "2026-08-23 01:02:03.5+05:30 ": moment("2026-08-22 19:32:03.5"),
    }
    | unreadable(
        "2026-08-23", "2026-08-23 01:02", "2026-08-23 24:00:00", "2026-08-23 00:00:60"
    )
    | unreadable(
        "2026-02-30 00:00:00+00:00",
        "2026-08-23 24:00:00+00:00",
        "2026-08-23 00:00:60+00:00",
    )
    | unreadable(
        "2026-02-30 00:00:00",
        "2026-08-23 01:02:03.1234567",
        "2026-08-23 01:02:03 UTC",
        "now",
    ),
}


@pytest.mark.parametrize("reading", PARSING_CASES, ids=lambda parser: parser.name)
def test_parses_text_values(spark, reading):
    assert_cases(spark, reading.from_text, PARSING_CASES[reading])


def test_non_finite_doubles_become_null(spark):
    values = [1.5, float("nan"), float("-inf"), None]
    assert evaluate(
        spark, lambda x: readings.DOUBLE.read(x, "double"), values, "double"
    ) == [1.5, None, None, None]


def test_literal_escapes_quotes_and_backslashes(spark):
    text = "it's \\ a \\' test"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_dates_use_utc_regardless_of_session_timezone(spark):
    month_end = moment("2026-08-31 23:59:59.999999")
    before_epoch = moment("1969-12-31 23:59:59.5")
    assert_cases(
        spark,
        dates.utc_date,
        {month_end: date(2026, 8, 31), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    assert_cases(spark, dates.utc_month, {month_end: date(2026, 8, 1)}, "timestamp")
    assert_cases(spark, dates.utc_hour, {month_end: 23, before_epoch: 23}, "timestamp")


def test_minutes_between_floors_positive_and_negative_intervals(spark):
    start = literal(moment("2026-01-01 12:00"))
    cases = {
        moment("2026-01-01 12:01:59.999999"): 1,
        moment("2026-01-01 11:59:59.999999"): -1,
        None: None,
    }
    assert_cases(
        spark, lambda end: dates.minutes_between(start, end), cases, "timestamp"
    )


def test_formats_reference_codes_and_seat_labels(spark):
    booking_refs = {
        0: "AAAAAA",
        1: "AAAAAB",
        26: "AAAAA0",
        36: "AAAABA",
        36**6 + 1: "AAAAAB",
        -1: "999999",
    }
    assert_cases(spark, codes.booking_ref, booking_refs, "bigint")
    assert_cases(
        spark,
        codes.transaction_ref,
        {7: "PAY000000000007", -7: "PAY-00000000007"},
        "bigint",
    )
    assert_cases(
        spark, codes.bag_tag, {7: "BAG0000000007", 10**11: "BAG100000000000"}, "bigint"
    )
    assert_cases(
        spark, codes.seat_label, {0: "1A", 5: "1F", 7: "2B", 599: "100F"}, "bigint"
    )


def test_deterministic_hash_matches_sha256(spark):
    def compute_hash(key: int) -> int:
        return (
            int.from_bytes(
                hashlib.sha256(f"42|bookings|{key}".encode()).digest()[:8], "little"
            )
            % 2**32
        )

    expected = {key: compute_hash(key) for key in range(-5, 60)}
    assert_cases(
        spark,
        lambda key: codes.deterministic_hash(42, "bookings", key),
        expected,
        "bigint",
    )


def test_expected_rating_rounds_half_to_even(spark):
    def compute_rating(delay: int) -> int:
        return min(5, max(1, round(Fraction("4.2") - Fraction(min(delay, 180), 90))))

    assert_cases(
        spark,
        aviation.expected_rating,
        {delay: compute_rating(delay) for delay in range(-200, 250)},
        "bigint",
    )


def test_great_circle_distance_and_block_minutes(spark):
    equator_distances = evaluate(
        spark,
        lambda lon: aviation.great_circle_km("0", "0", "0", lon),
        [0, 90, 180],
        "int",
    )
    assert equator_distances == pytest.approx([0, 10007.543, 20015.087], abs=1e-3)
    assert_cases(
        spark,
        aviation.block_minutes,
        {0.0: 45, 780.0: 90, 786.5: 90, 799.5: 92},
        "double",
    )


def test_amounts_compare_as_decimals_with_overflow_fallback(spark):
    def exceeds_threshold(amount: str) -> str:
        return compare_as_decimals(lambda value: f"{value} + 0.2 > 0.3", amount)

    assert_cases(
        spark,
        exceeds_threshold,
        {0.1: False, 0.100001: True, 1e300: True, -1e300: False},
        "double",
    )


def test_csv_fields_parses_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a,"\\ é😀\t', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records.append(['a ""long"", field' * 20_000, "", "", "end"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate(spark, text_formats.csv_fields, buffer.getvalue().split("\n")[:-1])
        == records
    )


def test_csv_fields_returns_null_for_unclosed_quote(spark):
    assert_cases(
        spark, text_formats.csv_fields, {'1,"torn': None, '"a""': None, ",": ["", ""]}
    )


def test_parses_json_document_exceeding_variant_size_limit(spark):
    def count_parsed_elements(count: str) -> str:
        json_expr = f"""concat('[', repeat(concat('"', repeat('x', {2**20}), '",'), {count} - 1), '0]')"""
        return f"array_size({text_formats.parse_json_document(json_expr, 'array<variant>')})"

    assert_cases(spark, count_parsed_elements, {131: 131}, "int")


def test_json_must_be_exactly_one_value(spark):
    texts = [
        '{"a": [1]}',
        " 5 ",
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1',
        "{'a': 1}",
        "",
    ]
    parsed = evaluate(
        spark, lambda text: f"to_json({text_formats.parse_json_variant(text)})", texts
    )
    assert [json.loads(text) for text in parsed[:2]] == [{"a": [1]}, 5]
    assert parsed[2:] == [None] * 6
