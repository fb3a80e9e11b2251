"""Parsers that convert source strings to canonical values.

Parsers never raise: empty or malformed input becomes null, which the data quality rules then report.
Each cast is guarded by a regex, because Spark would otherwise accept ``1e3``, ``NaN`` or a bare year.
"""

from collections.abc import Callable
from dataclasses import dataclass

PADDING = " \t\r\n"

_NUMBER = r"-?\d+(?:\.\d+)?"
_ISO_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_US_DAY = r"(\d\d)/(\d\d)/(?!0000)(\d{4})"
_LOCAL_TIME = _ISO_DAY + r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONED_TIME = _LOCAL_TIME + r"(?:Z|[+-]\d\d:\d\d)"
_COMMON_UTC_TIME = r"^[12]\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d\+00:00\z"


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, '{PADDING}')"


def is_blank(text: str) -> str:
    return f"({trim_whitespace(text)} = '')"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^[ \t\r\n]*{pattern}[ \t\r\n]*\z'"


def _null_if_empty(text: str) -> str:
    return f"if({text} = '', NULL, {text})"


def _finite_or_null(number: str) -> str:
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def _to_double(text: str) -> str:
    # Only strings of over 308 digits can overflow, so shorter ones are cast once instead of twice.
    number = f"try_cast({text} AS double)"
    return f"if(octet_length({text}) < 309, {number}, {_finite_or_null(number)})"


def _parse_number(text: str) -> str:
    return f"if({_matches_pattern(text, _NUMBER)}, {_to_double(text)}, NULL)"


def _parse_fare(text: str) -> str:
    amount_text = f"replace({text}, '$', '')"
    return f"if({_matches_pattern(text, '[$]?' + _NUMBER)}, {_to_double(amount_text)}, NULL)"


def _parse_integer(text: str) -> str:
    is_integer = _matches_pattern(text, r"-?\d+(?:\.0+)?")
    return (
        f"if({is_integer}, try_cast(substring_index({text}, '.', 1) AS bigint), NULL)"
    )


def _parse_flag(text: str) -> str:
    trimmed = trim_whitespace(text)
    return f"CASE WHEN {trimmed} IN ('Y', 'y') THEN true WHEN {trimmed} IN ('N', 'n') THEN false END"


def _parse_date(text: str) -> str:
    return f"""try_cast(CASE
        WHEN {_matches_pattern(text, _ISO_DAY)} THEN {text}
        WHEN {_matches_pattern(text, _US_DAY)} THEN regexp_replace({text}, r'{_US_DAY}', '$3-$1-$2')
    END AS date)"""


def _parse_timestamp(text: str) -> str:
    # Nearly all timestamps are whole seconds in UTC. The fast path skips time zone parsing, which dominates cast cost.
    timestamp_ntz = f"try_cast(substring_index({text}, '+', 1) AS timestamp_ntz)"
    fast_path = (
        f"timestamp_seconds(bigint({timestamp_ntz} - TIMESTAMP_NTZ'1970-01-01'))"
    )
    fallback = f"""try_cast(CASE
        WHEN {_matches_pattern(text, _ZONED_TIME)} THEN {text}
        WHEN {_matches_pattern(text, _LOCAL_TIME)} THEN concat({trim_whitespace(text)}, 'Z')
    END AS timestamp)"""
    return f"if({text} RLIKE r'{_COMMON_UTC_TIME}', {fast_path}, {fallback})"


@dataclass(frozen=True)
class FieldParser:
    """Converts a field to its canonical type. ``stored_type`` is the column type in the raw tables."""

    name: str
    sql_type: str
    from_text: Callable[[str], str]
    stored_type: str = "string"

    def read(self, value: str, value_type: str) -> str:
        """Return the canonical form of ``value``, which is either a string or already of the canonical type."""
        if value_type == "string":
            return self.from_text(value)
        cast_expr = f"cast({value} AS {self.sql_type})"
        return _finite_or_null(cast_expr) if self.sql_type == "double" else cast_expr


TEXT = FieldParser("text", "string", _null_if_empty)
TRIM = FieldParser("trim", "string", lambda text: _null_if_empty(trim_whitespace(text)))
LOWER = FieldParser("lower", "string", lambda text: f"lower({_null_if_empty(text)})")
UPPER = FieldParser("upper", "string", lambda text: f"upper({_null_if_empty(text)})")
PHONE = FieldParser(
    "phone",
    "string",
    lambda text: _null_if_empty(f"replace(replace({text}, '-', ''), ' ', '')"),
)
NUMBER = FieldParser("number", "double", _parse_number)
FARE = FieldParser("fare", "double", _parse_fare)
WHOLE_NUMBER = FieldParser("whole", "bigint", _parse_integer)
FLAG = FieldParser("flag", "boolean", _parse_flag)
DAY = FieldParser("day", "date", _parse_date)
TIME = FieldParser("time", "timestamp", _parse_timestamp)

# Parsers for columns that are typed in the raw tables and are strings only in CSV and JSON extracts.
BIGINT = FieldParser("whole", "bigint", _parse_integer, stored_type="bigint")
DOUBLE = FieldParser("number", "double", _parse_number, stored_type="double")
TIMESTAMP = FieldParser("time", "timestamp", _parse_timestamp, stored_type="timestamp")
