"""Test mixture planning against hand-computed targets, and the resulting sample counts."""

from collections import Counter

import pytest

from opslake.llm.mixing import sample_mixture, plan_mixture
from opslake.llm.queries import mixture_report, plan_default_mixture
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, make_edge_case_df, write_corpus


@pytest.mark.parametrize(
    "epochs, targets",
    [(0.1, [18, 12, 6, 0, 0]), (1, [20, 100, 240, 0, 0]), (5, [20, 100, 400, 0, 0])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, epochs, targets):
    sources = [
        ("a", 10, 3.0),
        ("b", 50, 2.0),
        ("c", 200, 1.0),
        ("d", 0, 9.0),
        ("e", 100, None),
    ]
    plan = plan_mixture(
        spark.createDataFrame(
            sources, "source string, source_size long, weight double"
        ),
        epochs,
        2,
    )
    assert_rows(plan.select("source", "target"), zip("abcde", map(float, targets)))


def test_copy_counts_use_seeded_stochastic_rounding_of_rate(spark):
    docs = make_df(
        spark,
        [
            (doc_id, "x", None, ["a", None, "unplanned"][doc_id % 3])
            for doc_id in range(6000)
        ],
    )
    plan = spark.createDataFrame(
        [("a", 2.25), (None, 0.5)], "source string, rate double"
    )
    sampled_rows = collect_sorted_rows(sample_mixture(docs, plan))
    copies_by_id = Counter(row[0] for row in sampled_rows)
    for first_id, allowed_counts, rate in [
        (0, {2, 3}, 2.25),
        (1, {0, 1}, 0.5),
        (2, {0}, 0),
    ]:
        counts = [copies_by_id[doc_id] for doc_id in range(first_id, 6000, 3)]
        assert set(counts) == allowed_counts and sum(counts) / 2000 == pytest.approx(
            rate, abs=0.04
        )
    assert (
        sampled_rows
        == collect_sorted_rows(sample_mixture(docs.repartition(3), plan))
        != collect_sorted_rows(sample_mixture(docs, plan, seed=1))
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sizes = {"Z": 10, "a": 40, "é": 50, None: 100}
    rows = [(size, "w\t" * size, None, source) for source, size in sizes.items()]
    report = mixture_report(
        spark, write_corpus(tmp_path, [*rows, (0, None, None, "a")])
    ).toArrow()
    assert_rows(
        report.select(["doc_id", "size", "source_size", "target"]),
        [
            (0, 0, 40, 280 / 6),
            (10, 10, 10, 20.0),
            (40, 40, 40, 280 / 6),
            (50, 50, 50, 280 / 3),
            (100, 100, 100, 140.0),
        ],
    )
    assert all(
        sampled_size in (size, 2 * size)
        for size, sampled_size in collect_sorted_rows(report.select(["size", "taken"]))
    )


def test_sampling_preserves_columns_of_edge_case_rows(spark):
    docs = make_edge_case_df(spark)
    sampled_df = sample_mixture(docs, plan_default_mixture(docs))
    assert sampled_df.columns == docs.columns
    expected = [row for row in EDGE_CASE_ROWS if row[3] in ("web", None)] * 2
    assert_rows(
        sampled_df.where("source IS DISTINCT FROM 'books'").select(docs.columns[:4]),
        expected,
    )
