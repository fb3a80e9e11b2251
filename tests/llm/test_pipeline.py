"""Test the pipeline stages in sequence on synthetic cases, and the pipeline and reports on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from opslake.llm import queries
from opslake.llm.fingerprints import fingerprint
from opslake.runtime import stage
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import make_df, make_edge_case_df, generate_text, write_corpus

REPORTS = [
    queries.contamination_report,
    queries.shard_manifest,
    queries.mixture_report,
    queries.personal_data_report,
    queries.license_report,
    queries.language_report,
    queries.quality_report,
    queries.likelihood_report,
    queries.near_duplicate_report,
    corpus_pipeline.run,
]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    question = generate_text(500, 20)
    synthetic_rows = [
        *(
            (100 + i, generate_text(100 + i, 200), "aa", f"site{i % 3}")
            for i in range(30)
        ),
        (200, generate_text(100, 197), "aa", "web"),
        (201, f"{generate_text(201, 100)} {question}", "aa", "web"),
    ]
    data_dir = write_corpus(tmp_path, [], benchmark=[(1, question)])
    results = [
        make_edge_case_df(spark).unionByName(
            make_df(spark, synthetic_rows), allowMissingColumns=True
        )
    ]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], data_dir)))
    assert all(result.columns == results[0].columns for result in results[:-1])

    original, identified, deduplicated, decontaminated, mixed, sharded = (
        Counter(df.toArrow()["doc_id"].to_pylist()) for df in results
    )
    assert original - identified == Counter([3, 4, 5, 6, None])
    assert identified - deduplicated == Counter([1, 2, 200])
    assert deduplicated - decontaminated == Counter([201])
    assert (
        mixed <= decontaminated + decontaminated
        and mixed.total() > decontaminated.total()
    )
    assert (
        sharded == mixed
        and len(set(collect_sorted_rows(results[-1].select("shard", "slot"))))
        == mixed.total()
    )


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_yield_empty_results(spark, tmp_path, report):
    assert_rows(report(spark, write_corpus(tmp_path, [])), [])


def test_empty_input_yields_no_fingerprints(spark):
    assert_rows(fingerprint(make_df(spark, []), samples=2), [])
