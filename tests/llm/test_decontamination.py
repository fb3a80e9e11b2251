"""Tests of phrase search against a brute-force scan, and of the contamination rule's boundary cases."""

import random

import pytest

from opslake.llm.decontamination import benchmark_overlap, drop_contaminated
from opslake.llm.positional_index import PositionalIndex
from opslake.llm.queries import contamination_report
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_ROWS,
    make_df,
    make_edge_case_df,
    generate_text,
    split_words,
)


@pytest.mark.parametrize("slack", [0, 1])
def test_search_matches_brute_force_scan(spark, tmp_path, slack):
    rng = random.Random(slack)
    tokenized_docs = [rng.choices("aaabbcd", k=rng.randrange(40)) for _ in range(20)]
    phrases = [
        *(rng.choices("abcd", k=rng.randint(1, 6)) for _ in range(25)),
        [],
        ["a", "unseen"],
        ["a", ""],
    ]

    def matches_at(phrase: list[str], tokens: list[str], start: int) -> bool:
        windows = (
            tokens[max(start + offset - slack, 0) : start + offset + slack + 1]
            for offset in range(len(phrase))
        )
        return phrase[:1] == [tokens[start]] and all(
            term in window for term, window in zip(phrase, windows)
        )

    PositionalIndex.build(
        make_df(spark, enumerate(map(" ".join, tokenized_docs))),
        str(tmp_path / "index"),
    )
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id long, terms array<string>"
    )
    matches_df = PositionalIndex.open(spark, str(tmp_path / "index")).search(
        phrases_df, slack
    )
    expected = [
        (phrase_id, doc_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, tokens in enumerate(tokenized_docs)
        for start in range(len(tokens))
        if matches_at(phrase, tokens, start)
    ]
    assert_rows(matches_df.select("phrase_id", "doc.doc_id", "start"), expected)


def test_overlap_counts_words_once_and_flags_contamination_at_five_percent(spark):
    item_words = [f"w{i}" for i in range(15)]
    benchmark = [
        (10, " ".join(item_words)),
        (9, "Short, item!"),
        (9, "Short, item!"),
        (None, "nameless"),
        (3, ""),
        (4, None),
    ]
    docs = [
        (1, " ".join(item_words[:13] + ["x"] * 247)),
        (2, " ".join(item_words[:13] + ["x"] * 248)),
        (3, " ".join(item_words[:12] + ["x"] + item_words[12:])),
        (4, "; ".join(item_words).upper() + " SHORT-item"),
        (5, "nameless"),
        (5, "nameless"),
        (5, "short"),
        (None, "short item short item"),
        (6, None),
    ]
    overlap_df = benchmark_overlap(
        make_df(spark, docs), make_df(spark, benchmark, BENCHMARK_SCHEMA)
    )
    assert_rows(
        overlap_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [
            (1, 260, 13, [10], True),
            (2, 261, 13, [10], False),
            (3, 16, 0, [], False),
            (4, 17, 17, [9, 10], True),
            *[(5, 1, 1, [], True)] * 2,
            (5, 1, 0, [], False),
            (None, 4, 4, [9], True),
            (6, 0, 0, [], False),
        ],
    )


def test_drops_only_contaminated_rows_from_edge_case_data(spark):
    contaminated_texts = [generate_text(2, 60, "bb"), generate_text(8, 30, "bb")]
    short_excerpt = " ".join(split_words(generate_text(7, 40_000))[-20:])
    docs_df = make_edge_case_df(spark)
    clean_df = drop_contaminated(
        docs_df,
        make_df(
            spark, enumerate([*contaminated_texts, short_excerpt]), BENCHMARK_SCHEMA
        ),
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select(docs_df.columns[:4]),
        [row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts],
    )


def test_contamination_report_matches_reference_sql(spark, small_data):
    report_df = contamination_report(spark, small_data)
    assert_matches_sql(report_df, contamination_report, small_data)
    assert not report_df.where("contaminated").isEmpty()
