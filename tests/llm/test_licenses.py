"""Test the license scan's filtered join against a brute-force comparison of every block with every template."""

import random

from opslake.llm.licenses import LICENSE_NAMES, LICENSE_NOTICES, scan_licenses
from opslake.llm.queries import license_report
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    make_edge_case_df,
    generate_text,
    split_words,
    write_corpus,
)

PHRASES = {
    template: split_words(template.text) for template in LICENSE_NAMES + LICENSE_NOTICES
}
STRIDE = max(map(len, PHRASES.values()))


def find_all_matches(words: list[str]) -> set[tuple]:
    matches = set()
    for template, phrase in PHRASES.items():
        for start in range(0, len(words), 1 if template.verbatim else STRIDE):
            overlap = len(set(phrase) & set(words[start : start + 2 * STRIDE]))
            is_exact_match = words[start : start + len(phrase)] == phrase
            if (
                is_exact_match
                if template.verbatim
                else 5 * overlap >= 4 * len(set(phrase))
            ):
                matches.add(
                    (
                        start,
                        template.label,
                        overlap / len(set(phrase)),
                        template.verbatim,
                    )
                )
    return matches


def test_filtered_join_matches_brute_force(spark):
    rng, tokenized_docs = random.Random(0), []
    for doc_id in range(300):
        words = generate_text(doc_id, rng.randrange(150)).split()
        for phrase in rng.choices(list(PHRASES.values()), k=2):
            position = rng.randrange(len(words) + 1)
            words[position:position] = [word for word in phrase if rng.random() < 0.82]
        tokenized_docs.append(words)
    matches_df = scan_licenses(
        make_df(spark, enumerate(map(" ".join, tokenized_docs)))
    ).selectExpr("doc_id", "inline(matches)")
    expected = [
        (doc_id, *match)
        for doc_id, words in enumerate(tokenized_docs)
        for match in find_all_matches(words)
    ]
    assert sum(match[3] < 1 for match in expected) > 100
    assert_rows(matches_df, expected)


def test_report_counts_license_names_and_includes_notices(spark, tmp_path):
    texts = [
        "x " * (STRIDE - 1) + "MIT-License; CC BY-NC, cc by",
        "License: MIT",
        "This is free, unencumbered software, released to the public domain.",
        generate_text(0, 30_000) + " apache license",
        None,
    ]
    assert_rows(
        license_report(spark, write_corpus(tmp_path, enumerate(texts))),
        [
            (
                0,
                STRIDE + 6,
                3,
                STRIDE - 1,
                STRIDE + 4,
                "cc-by,mit",
                "cc-by,cc-by-nc,mit",
                1.0,
            ),
            (1, 2, 0, None, None, "", "", 0.0),
            (2, 10, 0, None, None, "", "unlicense", 9 / 11),
            (3, 30_002, 1, 30_000, 30_000, "apache", "apache", 1.0),
            (4, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_edge_case_rows_yield_one_result_per_distinct_document(spark):
    assert_rows(
        scan_licenses(make_edge_case_df(spark)),
        [(row[0], len(split_words(row[1])), []) for row in set(EDGE_CASE_ROWS)],
    )
