"""Test the GRU's gradients and probability normalization, and the model's scores against a unigram baseline."""

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from opslake.llm.gru import END, PADDING, Network
from opslake.llm.language_model import fit_language_model, get_top_tokens
from opslake.llm.queries import likelihood_report
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df,
    make_edge_case_df,
    generate_text,
    read_rows,
    tokens_of,
)

NETWORK = Network(np.array([0, 1, 3, 6]), width=3)
VECTOR = np.random.default_rng(0).normal(size=NETWORK.size)
PACKED_SEQUENCES = np.array(
    [[3, 1, 5, END, 2, 4, END], [4, 4, 2, 1, END, PADDING, PADDING]]
).T


def unigram_scores(train_docs: list, documents: list) -> list[tuple]:
    counts = Counter(
        token for _, text in train_docs for token in [*tokens_of(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    scores = []
    for doc_id, text in documents:
        freqs = [counts[token] for token in [*tokens_of(text), None]]
        scores.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((c + 1) / denominator) for c in freqs),
            )
        )
    return scores


def test_gradients_match_finite_differences():
    def loss(weights: np.ndarray) -> float:
        return -NETWORK.log_likelihoods(weights, PACKED_SEQUENCES, 7).sum()

    (gradient,) = NETWORK.gradients(VECTOR, PACKED_SEQUENCES, 7)
    deltas = 1e-6 * np.eye(NETWORK.size)
    assert np.allclose(
        gradient,
        [(loss(VECTOR + delta) - loss(VECTOR - delta)) / 2e-6 for delta in deltas],
        atol=1e-6,
    )


def test_sequence_probabilities_sum_to_one():
    sequences = np.array(list(itertools.product(range(6), repeat=3))).T
    assert np.exp(
        NETWORK.log_likelihoods(VECTOR, sequences, 2).sum(axis=0)
    ).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents():
    single_window = NETWORK.log_likelihoods(VECTOR, PACKED_SEQUENCES, 7)
    assert np.allclose(
        NETWORK.log_likelihoods(VECTOR, PACKED_SEQUENCES, 2), single_window
    )
    assert np.allclose(
        NETWORK.log_likelihoods(VECTOR, PACKED_SEQUENCES[4:, :1], 7),
        single_window[4:, :1],
    )


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, medium_data):
    documents = [(row["doc_id"], row["text"]) for row in read_rows(medium_data)]
    train_docs = [
        document
        for document in documents
        if zlib.crc32(str(document[0]).encode()) % 7 != 2
    ]
    report = likelihood_report(spark, medium_data).toArrow()
    assert_rows(
        report.select(["doc_id", "n_tokens", "n_known", "base_score"]),
        unigram_scores(train_docs, documents),
    )
    assert set(report["train_tokens"].to_pylist()) == {
        sum(len(tokens_of(text)) + 1 for _, text in train_docs)
    }
    held_out_totals = report.filter(report["held_out"]).to_pandas().sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.1


def test_top_tokens_are_exact_regardless_of_ties_and_partitioning(spark):
    counts_df = spark.range(3000).selectExpr(
        "string(id) AS token", "greatest(500 DIV (id + 1), 1) AS count"
    )
    all_tokens = get_top_tokens(counts_df, 10**6)
    assert_rows(all_tokens, counts_df)
    assert all_tokens["count"].to_pylist() == [
        max(500 // rank, 1) for rank in range(1, 3001)
    ]
    for limit in (1, 200, 1500):
        assert get_top_tokens(counts_df.repartition(5), limit).equals(
            all_tokens.slice(0, limit)
        )


def test_model_learns_word_order(spark):
    phrase = "one two three four five six seven eight "
    model = fit_language_model(
        make_df(spark, [(doc_id, phrase * 20) for doc_id in range(300)])
    )
    scores_df = model.score(
        make_df(spark, [(1, phrase * 3), (2, " ".join(reversed((phrase * 3).split())))])
    )
    (*_, baseline, forward_score), (*_, reversed_baseline, reversed_score) = (
        collect_sorted_rows(scores_df)
    )
    assert (
        baseline == pytest.approx(reversed_baseline)
        and forward_score > baseline + 10
        and reversed_score < baseline
    )


def test_edge_case_scores_match_between_lexicon_and_count_table_lookups(spark):
    docs = make_edge_case_df(spark)
    unseen_row = (9, generate_text(99, 30) + " never-seen")
    eval_df = docs.unionByName(make_df(spark, [unseen_row]), allowMissingColumns=True)
    table_scores, lexicon_scores = (
        fit_language_model(docs, named_tokens=20, listed_tokens=n)
        .score(eval_df)
        .toArrow()
        for n in (20, 10**5)
    )
    assert_rows(table_scores, lexicon_scores, tolerance=1e-5)
    rows = [row[:2] for row in EDGE_CASE_ROWS]
    assert_rows(
        table_scores.drop_columns("score"), unigram_scores(rows, [*rows, unseen_row])
    )


def test_model_scores_documents_with_empty_training_set(spark):
    scores_df = fit_language_model(make_df(spark, [])).score(
        make_df(spark, [(1, "a b")])
    )
    assert_rows(scores_df, [(1, 3, 0, 0.0, 3 * math.log10(0.5))], tolerance=1e-6)
