"""Detect and mask personally identifiable information (PII).

A single Aho-Corasick pass finds anchors: at-signs, digits, URL schemes and keywords. A small parser for each PII type
then expands the anchor to the full value and validates it. Text far from any anchor needs no further processing.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.batches import map_texts

Span = tuple[str, int, int]

# Takes the lowercased text, the anchor's start and end, and the offset consumed so far. Returns the value's bounds.
Parser = Callable[[str, int, int, int], tuple[int, int] | None]

_MAILBOX_CHARACTERS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_HOUSE_AND_STREET = re.compile(
    r"(?<![\w.,])[0-9]{1,5}[a-z]?(?: [^\W\d][\w.'-]{0,19}){1,3}\Z"
)
_LONGEST_STREET_NAME = 70
# Separator allowed between a keyword and its value, as in 'account no.: ' or 'token = "'.
_KEYWORD_SEPARATOR = r"""(?:[ _]?(?:number|no\.?|#))?["']? {0,3}[:=]? {0,3}["']?"""
_ASSIGNMENT = r"""["']? {0,3}[:=] {0,3}["']?"""


def _parse_email(
    text: str, start: int, end: int, consumed: int
) -> tuple[int, int] | None:
    mailbox_start = start
    while mailbox_start > consumed and text[mailbox_start - 1] in _MAILBOX_CHARACTERS:
        mailbox_start -= 1
    domain = _DOMAIN.match(text, end)
    return (mailbox_start, domain.end()) if domain and mailbox_start < start else None


def _parse_street_address(
    text: str, start: int, end: int, consumed: int
) -> tuple[int, int] | None:
    if text[end : end + 1].isalnum():
        return None
    match = _HOUSE_AND_STREET.search(
        text, max(consumed, start - _LONGEST_STREET_NAME), start
    )
    return (match.start(), end) if match else None


def _make_anchored_parser(pattern: str) -> Parser:
    """Build a parser for values that start with their anchor."""
    match_pattern = re.compile(pattern).match
    return lambda text, start, end, consumed: (
        match.span() if (match := match_pattern(text, start)) else None
    )


def _make_keyword_parser(pattern: str, separator: str = _KEYWORD_SEPARATOR) -> Parser:
    """Build a parser for values that follow a keyword. The keyword must not be the suffix of a longer word."""
    match_pattern = re.compile(f"{separator}({pattern})(?![a-z0-9])").match

    def parse(text: str, start: int, end: int, consumed: int) -> tuple[int, int] | None:
        match = (
            None if start and text[start - 1].isalnum() else match_pattern(text, end)
        )
        return match.span(1) if match else None

    return parse


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(number // 10 + number % 10 for number in weighted) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. A parsed value is consumed even if it fails validation."""

    kind: str
    anchors: Sequence[str]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


RECOGNIZERS = (
    Recognizer("email", ["@"], _parse_email),
    # Consume the whole number even if it does not start an IP address, so its other digits are not retried as anchors.
    Recognizer(
        "ip",
        string.digits,
        _make_anchored_parser(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
        _is_ip_address,
    ),
    Recognizer(
        "card",
        string.digits,
        _make_anchored_parser(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    Recognizer(
        "phone",
        ["+"],
        _make_anchored_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
    Recognizer(
        "url",
        ["http://", "https://", "ftp://", "sftp://", "ssh://"],
        _make_anchored_parser(r"""[a-z]+://[\w\[][^\s<>"']*[\w/=]"""),
    ),
    Recognizer(
        "address",
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
        _parse_street_address,
    ),
    Recognizer(
        "local_phone",
        ["phone", "telephone", "tel", "tel.", "mobile", "fax"],
        _make_keyword_parser(r"\(?[0-9][ ().0-9-]{5,18}[0-9]"),
        lambda value: 7 <= len(_extract_digits(value)) <= 12,
    ),
    Recognizer(
        "iban",
        ["iban"],
        _make_keyword_parser(
            r"[a-z]{2}[0-9]{2} ?[a-z0-9]{4}(?: ?(?=[a-z]{0,3}[0-9])[a-z0-9]{1,4}+){2,7}"
        ),
        _is_iban,
    ),
    Recognizer(
        "account", ["account", "acct"], _make_keyword_parser(r"[0-9](?:-?[0-9]){5,16}")
    ),
    Recognizer(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_parser(
            r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}"
        ),
    ),
    Recognizer(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
            "secret_key",
        ],
        _make_keyword_parser(r"""[^\s"',;]{8,}+""", _ASSIGNMENT),
        lambda value: not value.rstrip(".").isalpha(),
    ),
)


class PiiScanner:
    """Reusable scanner that finds PII spans in one text at a time."""

    def __init__(self, recognizers: Sequence[Recognizer] = RECOGNIZERS):
        self._recognizers = recognizers
        indices_by_anchor = defaultdict(list)
        for index, recognizer in enumerate(recognizers):
            for anchor in recognizer.anchors:
                indices_by_anchor[anchor].append(index)
        self._automaton = ahocorasick.Automaton()
        for anchor, recognizer_indices in indices_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), recognizer_indices))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        # Lowercasing bytes only affects A-Z, so character offsets are preserved.
        text = text.encode().lower().decode()
        consumed = [0] * len(self._recognizers)
        matches = []
        for last_pos, (anchor_length, recognizer_indices) in self._automaton.iter(text):
            anchor_start = last_pos + 1 - anchor_length
            for index in recognizer_indices:
                recognizer = self._recognizers[index]
                cursor = consumed[index]
                if anchor_start >= cursor and (
                    bounds := recognizer.parse(text, anchor_start, last_pos + 1, cursor)
                ):
                    start, consumed[index] = bounds
                    if recognizer.is_valid(text[start : consumed[index]]):
                        matches.append((start, index, consumed[index]))
        return [
            (self._recognizers[index].kind, start, end)
            for start, index, end in sorted(matches)
        ]

    def masked(self, text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def detect_pii(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Add a ``pii`` column with the ``kind``, ``start`` and ``end`` (code points, end exclusive) of each PII span.

    Spans are sorted by start, then by ``recognizers`` order. Spans of the same kind never overlap; the leftmost is
    kept. Null or empty texts have no spans. Rows are scanned independently, regardless of id, with no shuffle.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )

    def detect_batch(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner(recognizers)
        return pa.array([scanner.spans(text.as_py()) for text in texts], spans_type)

    return docs.withColumn(
        "pii",
        map_texts(detect_batch, "array<struct<kind: string, start: int, end: int>>"),
    )


def mask_pii(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Replace PII in ``text`` with tags such as ``<EMAIL>``. Overlapping spans get one tag, and nulls are preserved."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner(recognizers)
        return pa.array([scanner.masked(text.as_py()) for text in texts], pa.string())

    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), map_texts(mask_batch, "string"))
    )
