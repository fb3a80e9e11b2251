"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the byte n-grams (one to four bytes) shared by two texts, normalised so that a text has similarity 1
with itself. It is approximated with a small set of landmark texts (the Nystroem method), and a one-vs-rest regression
is fitted for each language.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.batches import (
    iter_chunks,
    make_chunked,
    map_texts,
    to_struct_array,
    sum_over_partitions,
    sanitized_text,
    deduplicate_sorted,
)
from opslake.llm.columns import uniform, unique_column_name, expand_struct
from opslake.operators.joins import broadcast_if_small
from opslake.runtime import stage

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# Longer texts are used as landmarks only if there are too few shorter ones, since the model stores all their n-grams.
_LANDMARK_BYTES = 8192
# These limits bound the size of the dense text-by-n-gram matrix that a task multiplies at once.
_CHUNK_LIMITS = {"max_bytes": 2**17, "max_rows": 64}
# ASCII digits, punctuation and whitespace carry little language signal, so they are all mapped to a space.
_LETTER_OR_BLANK = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class NgramMatrix:
    """A sparse binary matrix of n-gram presence per text, stored as (row, n-gram) coordinates."""

    text_count: int
    rows: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        padded = [
            b" " + text + b"   "
            for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        ]
        data = b"".join([*padded, b"   "]).translate(_LETTER_OR_BLANK)
        rows = np.repeat(
            np.arange(len(texts), dtype=np.int64) << 32, [len(text) for text in padded]
        )
        windows = np.ndarray(len(rows), ">u4", data, strides=1).astype(np.uint32)
        # Skip windows that start with two spaces; only those can cross into the next text.
        keys = np.sort((rows | windows)[windows >> 16 != int.from_bytes(b"  ")])
        # Masking the trailing bytes of sorted n-grams yields the shorter n-grams and preserves the sort order.
        keys_by_length = []
        for dropped_bytes in range(_MAX_NGRAM_LENGTH):
            keys = deduplicate_sorted(keys & (-1 << 8 * dropped_bytes))
            keys_by_length.append(keys)
        all_keys = np.concatenate(keys_by_length)
        return cls(len(texts), all_keys >> 32, all_keys.astype(np.uint32))

    def scales(self) -> np.ndarray:
        """Return the L2 normalisation factor for each row."""
        return 1 / np.sqrt(
            np.maximum(np.bincount(self.rows, minlength=self.text_count), 1)
        )

    def times(self, ngrams: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        """Multiply the L2-normalised rows by ``matrix``, which has one row for each of the sorted ``ngrams``."""
        indices = np.minimum(np.searchsorted(ngrams, self.grams), len(ngrams) - 1)
        is_known = ngrams[indices] == self.grams
        indices = indices[is_known]
        is_used = np.zeros(len(ngrams), bool)
        is_used[indices] = True
        presence = np.zeros((self.text_count, is_used.sum()), np.float32)
        presence[self.rows[is_known], (np.cumsum(is_used) - 1)[indices]] = 1
        return presence @ matrix[is_used] * self.scales()[:, None]


@dataclass(frozen=True)
class LanguageClassifier:
    """A one-vs-rest classifier whose landmark coefficients are expanded into one weight per n-gram and language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the highest-scoring language, and ``score``, its regression output clipped to [0, 1].

        Each prediction depends only on the row's text. Ties are broken alphabetically. A text that is null or has no
        letters gets ``und`` with score 0, as does every text if the classifier had no training data.
        """
        return expand_struct(docs, self._verdict())

    def keep_identified(self, docs: DataFrame, min_score: float = 0.25) -> DataFrame:
        """Keep rows classified as a known language with a score of at least ``min_score``, preserving all columns.

        A classifier that had no training data drops only the texts without letters.
        """
        if not self.languages:
            return docs.where(_has_letter())
        prediction_col = unique_column_name(docs, "verdict")
        is_identified = (F.col(prediction_col).lang_pred != UNDETERMINED) & (
            F.col(prediction_col).score >= min_score
        )
        return (
            docs.withColumn(prediction_col, self._verdict())
            .where(is_identified)
            .drop(prediction_col)
        )

    def _verdict(self) -> Column:
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        prediction = map_texts(
            make_chunked(self._best, **_CHUNK_LIMITS), "lang_pred string, score double"
        )
        return F.when(_has_letter(), prediction).otherwise(undetermined)

    def _best(self, texts: pa.Array) -> pa.Array:
        # Round off floating-point noise, which varies with the other texts in the chunk.
        scores = NgramMatrix.of(texts).times(self.grams, self.weights).round(9)
        return to_struct_array(
            lang_pred=pa.array(self.languages).take(scores.argmax(1)),
            score=scores.max(1).clip(0, 1),
        )


def fit_language_classifier(
    docs: DataFrame,
    rows_per_language: int = 4000,
    landmarks: int = 256,
    reg_param: float = 0.01,
    seed: int = 0,
) -> LanguageClassifier:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with no language label or no letters.

    Training uses a seeded stratified sample of about ``rows_per_language`` whole texts per language, or all if there
    are fewer. The ``landmarks`` are split evenly across languages; allow a few dozen for each. Only the landmark texts
    are collected to the driver. Executors compute the kernel and accumulate the normal equations.
    """
    labelled = docs.where(F.col("lang") != UNDETERMINED).select(
        "doc_id", "lang", sanitized_text().alias("text")
    )
    with_counts = labelled.join(
        broadcast_if_small(labelled.groupBy("lang").count()), "lang"
    )
    # Approximate each row's rank in a random ordering within its language, which avoids a sort.
    ranked = with_counts.select(
        "lang", "text", (uniform(seed, "doc_id", "text") * F.col("count")).alias("turn")
    )
    sample = stage(ranked.where((F.col("turn") < rows_per_language) & _has_letter()))
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageClassifier([], np.zeros(0, np.uint32), np.zeros((0, 0)))

    candidates = sample.orderBy(
        F.greatest(F.octet_length("text"), F.lit(_LANDMARK_BYTES)), "turn", "text"
    )
    landmark_texts = pa.array(
        [row.text for row in candidates.select("text").take(landmarks)]
    )
    landmark_matrix = NgramMatrix.of(landmark_texts)
    size = len(landmark_texts)
    ngrams, ngram_indices = np.unique(landmark_matrix.grams, return_inverse=True)
    incidence = np.zeros((len(ngrams), size), np.uint8)
    scales = landmark_matrix.scales()
    incidence[ngram_indices, landmark_matrix.rows] = 1

    def compute_kernel(texts: pa.Array) -> np.ndarray:
        blocks = [
            NgramMatrix.of(texts[chunk]).times(ngrams, incidence)
            for chunk in iter_chunks(texts, **_CHUNK_LIMITS)
        ]
        return np.vstack(blocks) * scales

    def sum_normal_equations(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((size, size + len(languages)))
        for batch in batches:
            kernel_matrix = compute_kernel(batch["text"])
            one_hot_labels = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            sums += kernel_matrix.T @ np.hstack([kernel_matrix, one_hot_labels])
        return sums.ravel()

    sums = sum_over_partitions(
        sample, sum_normal_equations, size * (size + len(languages))
    ).reshape(size, -1)
    coefs = (
        _solve_ridge(
            compute_kernel(landmark_texts), sums[:, :size], sums[:, size:], reg_param
        )
        * scales[:, None]
    )
    weights = [
        np.bincount(ngram_indices, language_coefs[landmark_matrix.rows])
        for language_coefs in coefs.T
    ]
    return LanguageClassifier(languages, ngrams, np.column_stack(weights))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _solve_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, moments: np.ndarray, reg_param: float
) -> np.ndarray:
    """Solve for landmark coefficients per language, dropping near-zero eigenvalues caused by duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > 1e-8 * eigenvalues[-1]
    projection = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    system = projection.T @ gram @ projection + reg_param * np.eye(is_nonzero.sum())
    return projection @ np.linalg.solve(system, projection.T @ moments)
