"""Tests of fingerprint collision rates against the exact weighted Jaccard similarity."""

import random
from collections import Counter

import numpy as np

from opslake.llm.fingerprints import as_hex, fingerprint, estimate_similarity
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, make_edge_case_df


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rng, term_counts = random.Random(0), []
    for pair_id in range(400):
        terms = [f"p{pair_id}t{i}" for i in range(rng.choice([1, 3, 30, 300]))]
        # In every other pair, both texts have the same vocabulary and differ only in term frequencies.
        term_counts += [
            Counter(
                {term: rng.choice([pair_id % 2, 1, 1, 2, 9]) for term in terms}
                | {"the": 1}
            )
            for _ in range(2)
        ]
    docs_df = make_df(
        spark,
        [
            (doc_id, " ".join(counts.elements()))
            for doc_id, counts in enumerate(term_counts)
        ],
    )
    fingerprints = np.array(
        [samples for _, samples in collect_sorted_rows(fingerprint(docs_df))]
    )

    estimated = (fingerprints[0::2] == fingerprints[1::2]).mean(axis=1)
    exact = np.array(
        [
            (left & right).total() / (left | right).total()
            for left, right in zip(term_counts[0::2], term_counts[1::2])
        ]
    )
    variances = exact * (1 - exact) / 64
    assert abs((estimated - exact).sum()) < 3.5 * variances.sum() ** 0.5
    assert 0.75 < ((estimated - exact) ** 2).sum() / variances.sum() < 1.3


def test_edge_case_fingerprints_match_iff_words_match(spark):
    fingerprints_df = fingerprint(
        make_edge_case_df(spark), samples=8, keys=["doc_id", "text", "term"]
    )
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = collect_sorted_rows(fingerprints_df.select("text", as_hex("fingerprint")))
    assert len(rows) == len(set(EDGE_CASE_ROWS)) and {
        len(digest) for _, digest in rows
    } == {64}
    pairs = {((text or "").strip(), digest) for text, digest in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_similarity_is_fraction_of_matching_samples(spark):
    pair_df = spark.sql("SELECT array(1, 2, 3, -1) AS one, array(1, 3, 2, -1) AS other")
    assert_rows(
        pair_df.select(estimate_similarity("one", "other"), as_hex("one")),
        [(0.5, "000000010000000200000003FFFFFFFF")],
    )
