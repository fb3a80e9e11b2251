"""Test anchor-based PII detection against reference regexes. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

import pytest

from opslake.llm.pii import PiiScanner, detect_pii, mask_pii
from opslake.llm.queries import personal_data_report
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, make_edge_case_df, read_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "card":
        luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return (
            14 <= len(digits) <= 19 and (sum(digits[::-2]) + luhn_doubled_sum) % 10 == 0
        )
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_spans_by_regex(text: str) -> list[tuple]:
    candidates = [
        (pii_type, match)
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in candidates
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_scanner_spans_match_reference_regexes():
    fragments = [
        *"..@@+- ()aZé😀٣10",
        "25",
        "256",
        "0007",
        "1.2.",
        "a@b.c",
        "4111 1111 1111 1111",
        "+1 555",
        "010-0199",
    ]
    rng = random.Random(0)
    scanner = PiiScanner()
    detected_types = set()
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        spans = [span for span in scanner.spans(text) if span[0] in PATTERNS]
        assert spans == find_spans_by_regex(text), text
        detected_types.update(span[0] for span in spans)
    assert detected_types == set(PATTERNS)


@pytest.mark.parametrize(
    "text, masked",
    [
        ("See HTTPS://example.com/u/ann?id=7.", "See <URL>."),
        ("ftp://ann:pw@example.com/x", "<URL>"),
        ("Lives at 12b Long Oak Street, upstairs", "Lives at <ADDRESS>, upstairs"),
        ("Tel.: (555) 010-0199.", "Tel.: <LOCAL_PHONE>."),
        ("IBAN: GB82 WEST 1234 5698 7654 32 for rent", "IBAN: <IBAN> for rent"),
        ("Account no. 0012-345678", "Account no. <ACCOUNT>"),
        ("SSN 123-45-6789", "SSN <SSN>"),
        ('api_key = "made-up-0123"', 'api_key = "<SECRET>"'),
        (
            "IBAN GB83 WEST 1234 5698 7654 33, hotel 5550100199, 3 old roadsters, the secret: patience.",
            None,
        ),
    ],
)
def test_masks_values_identified_by_context_keywords_and_url_schemes(text, masked):
    assert PiiScanner().masked(text) == (masked or text)


def test_scans_long_character_runs_in_linear_time():
    text = " ".join(
        [
            "9" * 200_000 + ".1.1.1",
            "a" * 200_000,
            "@" * 100_000,
            "+1" + "(" * 200_000,
            "x@example.com",
        ]
    )
    assert PiiScanner().spans(text) == [("email", len(text) - 13, len(text))]


def test_edge_case_rows_have_no_pii_and_are_unchanged_by_masking(spark):
    docs = make_edge_case_df(spark)
    assert_rows(
        detect_pii(docs).select("doc_id", "pii"),
        [(row[0], []) for row in EDGE_CASE_ROWS],
    )
    masked_df = mask_pii(
        docs.unionByName(make_df(spark, [(9, "é a@b.cd")]), allowMissingColumns=True)
    )
    assert_rows(
        masked_df.select(docs.columns[:4]),
        [*EDGE_CASE_ROWS, (9, "é <EMAIL>", None, None)],
    )


def test_report_contains_span_counts_and_digests(spark, medium_data):
    def build_expected_row(document: dict) -> tuple:
        spans = find_spans_by_regex(document["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            document["doc_id"],
            *(sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS),
            digest,
        )

    assert_rows(
        personal_data_report(spark, medium_data).drop("spans"),
        map(build_expected_row, read_rows(medium_data)),
    )
