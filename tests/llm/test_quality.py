"""Test the hinge-loss solver against a known optimum, and the quality classifier on held-out labels."""

import numpy as np
import pytest

from opslake.llm.quality import fit_hinge, fit_quality_classifier
from opslake.llm.queries import quality_report
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    make_df,
    make_edge_case_df,
    generate_text,
    read_rows,
    write_corpus,
)


@pytest.mark.parametrize("cost, weight", [(10.0, 0.5), (0.05, 0.2)])
def test_solver_finds_soft_margin_optimum(cost, weight):
    feature_indices = [np.array([0])] * 3
    values = [np.array([2.0]), np.array([-2.0]), np.array([30.0])]
    weights, bias = fit_hinge(
        feature_indices, values, np.array([1.0, -1.0, 1.0]), np.full(3, cost), 1
    )
    assert (weights[0], bias) == pytest.approx((weight, 0), abs=0.03)


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_data, "labels")}
    report = collect_sorted_rows(quality_report(spark, medium_data))
    held_out_preds = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in report
        if held_out and doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, predicted in held_out_preds.items()
                    if labels[doc_id] == label
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_preds else label)
        for doc_id, label in labels.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        [(row["doc_id"], row["text"]) for row in read_rows(medium_data)],
        labels=flipped_labels,
    )
    assert_rows(quality_report(spark, data_dir), report)


def test_classifier_learns_from_bounded_sample(spark):
    docs = make_df(
        spark,
        [
            (
                n,
                (
                    generate_text(n, 30)
                    if n % 2
                    else generate_text(n, 30).replace(" ", " $$$ ")
                ),
            )
            for n in range(200)
        ],
    )
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(150)], LABELS_SCHEMA
    )
    scored_df = fit_quality_classifier(
        docs, labels_df, sample_rows=40, sample_features=1500
    ).predict(docs)
    assert scored_df.where("int(score > 0.5) != doc_id % 2").isEmpty()


@pytest.mark.parametrize(
    "labels, low, high",
    [
        (
            [(1, 1), (1, 1), (3, 0), (6, 0), (-7, 1), (2, None), (None, 0), (404, 1)],
            0,
            1,
        ),
        ([(1, 1), (2, 0), (2, 1)], 0.9, 1),
        ([], 0.5, 0.5),
    ],
)
def test_edge_case_rows_and_labels_yield_valid_scores(spark, labels, low, high):
    docs = make_edge_case_df(spark)
    scored_rows = collect_sorted_rows(
        fit_quality_classifier(docs, make_df(spark, labels, LABELS_SCHEMA))
        .predict(docs)
        .select("text", "score")
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        low <= score <= high for _, score in scored_rows
    )
    assert len(set(scored_rows)) == len({text for text, _ in scored_rows})
