"""Test connected components against brute-force clustering, and MinHash estimates against exact Jaccard similarity."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from opslake.llm.minhash import MinHash
from opslake.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from opslake.llm.queries import near_duplicate_report
from opslake.operators.frames import summarize
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    make_edge_case_df,
    generate_text,
    tokens_of,
)


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def cluster_by_brute_force(texts: list[str], width: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(tokens_of, texts)
    ]
    components = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[i] and 5 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (i, len(shingle_sets[i]), component, i == component)
        for i, component in enumerate(components)
    ]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_estimate_is_unbiased_and_pairs_at_threshold_pass_candidate_filter(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    similarities = {5: 0.8, 15: 0.5, 45: 0.0}
    shifts = list(similarities) * 200

    def build_sketches(starts: list[int]) -> pa.Array:
        return minhash.sketches(
            pa.array(
                [
                    make_numbered_words(start, start + 45, f"p{n}w")
                    for n, start in enumerate(starts)
                ]
            )
        )

    pairs_df = spark.createDataFrame(
        pa.table(
            {
                "shift": shifts,
                "a": build_sketches([0] * len(shifts)),
                "b": build_sketches(shifts),
            }
        )
    )
    summary_df = summarize(
        pairs_df,
        ["shift"],
        words="max(size(a.signature))",
        estimate=f"avg({minhash.estimate('a.signature', 'b.signature')})",
        passing=f"avg(int({minhash.may_link('a.signature', 'b.signature')} AND arrays_overlap(a.bands, b.bands)))",
    )
    for shift, signature_words, estimate, pass_rate in collect_sorted_rows(summary_df):
        assert signature_words == 256 * bits // 64 and estimate == pytest.approx(
            similarities[shift], abs=0.015
        )
        assert pass_rate == 1 if similarities[shift] == 0.8 else pass_rate < 0.2


def test_large_shingle_sets_are_linked_only_at_or_above_threshold():
    texts = [
        make_numbered_words(0, 90_000),
        make_numbered_words(10_000, 100_000),
        make_numbered_words(10_001, 100_001),
        "",
        "",
    ]
    left, right = np.nonzero(
        np.triu(MinHash(shingle_words=1).links(pa.array(texts)), 1)
    )
    assert list(zip(left, right)) == [(0, 1), (1, 2)]


@pytest.mark.parametrize("width, block_nodes", [(2, 128), (5, 5)])
def test_components_match_brute_force(spark, width, block_nodes):
    rng = random.Random(width)
    base_words = generate_text(0, 30 * width).split()

    def make_variant() -> str:
        edit_positions = rng.sample(range(len(base_words)), rng.choice([1, 2, 2, 3, 9]))
        return " ".join(
            f"edit{rng.random()}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [
        *(make_variant() for _ in range(70)),
        *(make_numbered_words(start, start + 100) for start in range(0, 120, 8)),
        *(f"{generate_text(1, 80)} {generate_text(100 + i, 25)}" for i in range(30)),
        *(make_numbered_words(0, size + width - 1, "edge") for size in (8, 10, 13)),
        *[
            generate_text(2, 40),
            generate_text(2, 40).upper().replace(" ", "\n\t"),
            "one",
            "ONE",
            "one one",
            "",
            "",
        ],
    ]
    rng.shuffle(texts)
    components_df = near_duplicate_components(
        make_df(spark, enumerate(texts)), MinHash(width), block_nodes
    )
    assert_rows(components_df.drop("doc"), cluster_by_brute_force(texts, width))


def test_deduplicates_edge_case_rows_to_one_per_component(spark):
    duplicates_df = make_df(
        spark, [(None, generate_text(1, 60)), (8, generate_text(7, 39_000))]
    )
    docs = make_edge_case_df(spark).unionByName(duplicates_df, allowMissingColumns=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select(docs.columns[:4]),
        {row for row in EDGE_CASE_ROWS if row[0] != 2},
    )


def test_report_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        near_duplicate_report(spark, medium_data), near_duplicate_report, medium_data
    )
