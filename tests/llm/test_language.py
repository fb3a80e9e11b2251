"""Test the string kernel against n-gram sets, and the language classifier on held-out texts."""

import numpy as np
import pyarrow as pa

from opslake.llm.language import NgramMatrix, fit_language_classifier
from opslake.llm.queries import language_report
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_df,
    make_edge_case_df,
    generate_text,
    read_rows,
    write_corpus,
)


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set[bytes]:
        data = f" {text.lower()}    ".encode()
        starts = [
            start for start in range(len(data) - 3) if data[start : start + 2] != b"  "
        ]
        return {
            data[start : start + length] for start in starts for length in (1, 2, 3, 4)
        }

    texts = ["abab ab", "Ärger", "ärgern", "b", generate_text(0, 50)]
    matrix = NgramMatrix.of(pa.array(texts))
    vocabulary, columns = np.unique(matrix.grams, return_inverse=True)
    incidence = np.zeros((len(vocabulary), len(texts)))
    incidence[columns, matrix.rows] = matrix.scales()[matrix.rows]
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    assert np.allclose(matrix.times(vocabulary, incidence), expected)


def test_classifies_held_out_texts_without_label_leakage(spark, small_data, tmp_path):
    documents = read_rows(small_data)
    report = collect_sorted_rows(language_report(spark, small_data))
    labels = {document["doc_id"]: document["lang"] for document in documents}
    correct = {
        doc_id: predicted == labels[doc_id]
        for doc_id, held_out, predicted, _ in report
        if held_out
    }
    assert sum(correct.values()) >= 0.95 * len(correct) > 0

    relabelled = [
        (row["doc_id"], row["text"], "xx" if row["doc_id"] in correct else row["lang"])
        for row in documents
    ]
    assert_rows(
        language_report(spark, write_corpus(tmp_path, relabelled)),
        report,
        tolerance=1e-6,
    )


def test_learns_rare_language_despite_class_imbalance(spark):
    languages = ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 3
    docs = make_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 40, lang), lang)
            for doc_id, lang in enumerate(languages)
        ],
    )
    classifier = fit_language_classifier(docs, rows_per_language=30, landmarks=24)
    unseen_rows = [
        (doc_id, generate_text(-1000, 15, lang), lang)
        for doc_id, lang in enumerate(SYLLABLES)
    ]
    identified_df = classifier.predict(
        classifier.keep_identified(
            make_df(spark, [*unseen_rows, (9, "これは別の言語です", "ja")])
        )
    )
    assert_rows(identified_df.select("doc_id", "lang_pred"), enumerate(SYLLABLES))


def test_edge_case_rows_without_letters_are_undetermined(spark):
    docs = make_edge_case_df(spark)
    classifier = fit_language_classifier(docs)
    languages = "aa aa bb aa und und und und aa bb und aa".split()
    expected = [
        (row[0], lang, lang != "und")
        for row, lang in zip(EDGE_CASE_ROWS, languages, strict=True)
    ]
    assert_rows(
        classifier.predict(docs).selectExpr(
            "doc_id", "lang_pred", "score > 0 AND score <= 1"
        ),
        expected,
    )
    assert classifier.keep_identified(docs).columns == docs.columns


def test_classifier_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = make_df(spark, [(1, "some text"), (2, "42")])
    classifier = fit_language_classifier(docs)
    assert_rows(
        classifier.predict(classifier.keep_identified(docs)).select(
            "doc_id", "lang_pred"
        ),
        [(1, "und")],
    )
