"""Text quality classification using a linear SVM with naive Bayes features (NBSVM).

Features follow Wang and Manning, "Baselines and Bigrams" (2012), applied to token and token-shape n-grams.
The solver follows Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

import warnings
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.batches import (
    iter_chunks,
    hash_tokens,
    make_chunked,
    to_list_array,
    map_texts,
    mix64,
    split_tokens,
    sum_over_partitions,
    sanitized_text,
    deduplicate_sorted,
)
from opslake.llm.columns import uniform
from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.joins import broadcast_if_small
from opslake.runtime import stage

FEATURE_BITS = 20
FEATURES = 2**FEATURE_BITS

# The solver stops when no example violates its optimality condition by more than the tolerance.
_TOLERANCE = 0.05
_MAX_EPOCHS = 1000
# Scales margins to log odds: a margin of 1 corresponds to odds of about 20 to 1.
_LOG_ODDS_PER_MARGIN = 3.0


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted NBSVM model with a log-count ratio (good vs. bad texts) and a weight for each hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 (bad) to 1 (good), with 0.5 at the decision boundary.

        Each score depends only on the row's text. Null or empty texts are scored using only the bias.
        """
        return docs.withColumn(
            "score",
            map_texts(make_chunked(self._scores), "double", _separate_punctuation()),
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        row_ids, features = _extract_ngram_features(texts)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(row_ids, values * values, len(texts)))
        margins = np.bincount(
            row_ids, values * self.weights[features], len(texts)
        ) / np.where(norms, norms, 1)
        return pa.array(
            0.5 + 0.5 * np.tanh(0.5 * _LOG_ODDS_PER_MARGIN * (margins + self.bias))
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    sample_rows: int = 10_000,
    sample_features: int = 12_000_000,
    seed: int = 0,
) -> QualityClassifier:
    """Train a classifier on documents whose ``doc_id`` has a ``quality`` of 1 (good) or 0 (bad) in ``labels``.

    Log-count ratios are computed over all labelled texts. The SVM is trained in memory on a seeded sample of
    whole texts, limited to ``sample_rows`` texts and ``sample_features`` n-grams in total. ``cost`` is the
    penalty for margin violations (the SVM's C parameter), scaled by balanced class weights.

    Null ids, null labels and ids with conflicting labels are ignored. If only one class is present, all scores
    are biased towards that class. If there are no labels, every score is 0.5.
    """
    label_bounds = summarize(
        labels.where("quality IN (0, 1)"),
        ["doc_id"],
        low="min(quality)",
        high="max(quality)",
    )
    consistent_labels = stage(
        label_bounds.where("low = high").selectExpr("doc_id", "int(low) AS label")
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(consistent_labels), "doc_id"
    )
    examples = labelled.select(
        "label",
        _separate_punctuation().alias("text"),
        uniform(seed, "doc_id").alias("turn"),
    )

    counts = sum_over_partitions(
        examples.drop("turn"), _count_by_class, 2 * (FEATURES + 1)
    ).reshape(2, -1)
    texts_per_class, counts = counts[:, -1], counts[:, :-1]
    if not texts_per_class.all():
        zeros = np.zeros(FEATURES, np.float32)
        return QualityClassifier(
            zeros, zeros, float(np.sign(texts_per_class[1] - texts_per_class[0]))
        )
    totals = (counts + 1).sum(axis=1, keepdims=True)

    sampled = examples.where(F.col("turn") < sample_rows / texts_per_class.sum())
    features, signs = _collect_examples(sampled, sample_rows, sample_features)
    # Use leave-one-out counts: an example's own n-grams would leak its label, which cannot happen for unseen texts.
    values = [
        _log_ratios(counts[:, row] - [[sign < 0], [sign > 0]], totals)
        for row, sign in zip(features, signs)
    ]
    for row in values:
        row /= np.linalg.norm(row) or 1
    class_costs = [
        cost * len(signs) / (2 * max(np.sum(signs == sign), 1)) for sign in (-1, 1)
    ]
    weights, bias = fit_hinge(
        features, values, signs, np.where(signs < 0, *class_costs), FEATURES, seed
    )
    return QualityClassifier(
        _log_ratios(counts, totals), weights.astype(np.float32), bias
    )


def fit_hinge(
    features: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    signs: np.ndarray,
    costs: np.ndarray,
    num_features: int,
    seed: int = 0,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising half their squared L2 norm plus weighted hinge loss on sparse examples."""
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(signs))
    hessian_diag = [float(row @ row) + 1 for row in values]
    shuffle = np.random.default_rng(seed).permutation
    active_indices = all_indices = np.arange(len(signs))
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in shuffle(active_indices):
            gradient = signs[i] * (weights[features[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), costs[i])
            if step := (dual - duals[i]) * signs[i]:
                weights[features[i]] += step * values[i]
                duals[i], bias, max_violation = (
                    dual,
                    bias + step,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < _TOLERANCE and len(active_indices) == len(all_indices):
            break
        # Most examples end up far from the margin, so shrink the active set to the support vectors until they converge.
        active_indices = (
            all_indices if max_violation < _TOLERANCE else np.flatnonzero(duals)
        )
    else:
        warnings.warn(
            f"the quality classifier has not converged in {_MAX_EPOCHS} epochs",
            stacklevel=2,
        )
    return weights, float(bias)


def _separate_punctuation() -> Column:
    """Make each punctuation run in ``text`` a separate token. Case and punctuation are kept as quality signals."""
    return F.regexp_replace(sanitized_text(), r"\p{Punct}+", " $0 ")


def _log_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute good-to-bad log-count ratios with add-one smoothing. N-grams absent from both classes get 0."""
    bad_rates, good_rates = (counts + 1) / totals
    return (np.log(good_rates / bad_rates) * counts.any(axis=0)).astype(np.float32)


def _extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, feature hash) pairs for n-grams of 1-2 tokens and of 2-4 token shapes."""
    tokens, row_ids = split_tokens(texts)
    token_hashes, pairs = hash_tokens(tokens), []
    for items, lengths in (
        (token_hashes, (1, 2)),
        (_shapes(tokens, token_hashes, row_ids), (2, 3, 4)),
    ):
        ngram_hashes = np.full(len(items) + 1, lengths[0], np.uint64)
        for length in range(1, lengths[-1] + 1):
            ngram_hashes = mix64(ngram_hashes[:-1] + items[length - 1 :])
            if length in lengths:
                end_row_ids = row_ids[length - 1 :]
                keys = end_row_ids << FEATURE_BITS | (
                    ngram_hashes >> (64 - FEATURE_BITS)
                ).view(np.int64)
                pairs.append(keys[end_row_ids == row_ids[: len(end_row_ids)]])
    distinct_pairs = deduplicate_sorted(np.sort(np.concatenate(pairs)))
    return distinct_pairs >> FEATURE_BITS, distinct_pairs & (FEATURES - 1)


def _shapes(tokens: pa.Array, hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Encode each token's shape: a repeat of one of the previous two tokens, lower, title or upper case, or digits.

    Tokens that match none of these shapes keep their hash.
    """
    is_repeat = np.zeros(len(hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            row_ids[lag:] == row_ids[:-lag]
        )
    predicates = (
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
        pc.utf8_is_digit,
    )
    shape_masks = [
        is_repeat,
        *(predicate(tokens).to_numpy(zero_copy_only=False) for predicate in predicates),
    ]
    return np.select(shape_masks, np.arange(len(shape_masks), dtype=np.uint64), hashes)


def _feature_lists(texts: pa.Array) -> pa.Array:
    row_ids, features = _extract_ngram_features(texts)
    return to_list_array(
        features.astype(np.int32), np.bincount(row_ids, minlength=len(texts))
    )


def _count_by_class(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """For each class, return the document frequency of every feature, followed by the class's document count."""
    counts = np.zeros(2 * (FEATURES + 1), np.int64)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            class_offsets = batch["label"][chunk].to_numpy() * (FEATURES + 1)
            row_ids, features = _extract_ngram_features(batch["text"][chunk])
            np.add.at(
                counts,
                np.concatenate(
                    [class_offsets[row_ids] + features, class_offsets + FEATURES]
                ),
                1,
            )
    return counts


def _collect_examples(
    examples: DataFrame, max_rows: int, max_features: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect features and -1/+1 labels of distinct examples in ``turn`` order, up to the row and feature limits."""
    features = map_texts(make_chunked(_feature_lists), "array<int>")
    featurized = stage(
        examples.select("turn", "label", features.alias("features")).distinct()
    )
    sizes = (
        featurized.selectExpr("turn", "size(features) AS size")
        .orderBy("turn")
        .limit(max_rows + 1)
    )
    totals = with_sql_columns(
        sizes,
        row_count="count(*) OVER (ORDER BY turn)",
        total="sum(size) OVER (ORDER BY turn)",
    )
    over_limit = totals.where(f"row_count > {max_rows} OR total > {max_features}")
    cutoff = over_limit.selectExpr("coalesce(min(turn), 1D)").first()[0]

    sample = featurized.where(F.col("turn") < cutoff).toArrow()
    order = np.argsort(sample["turn"].to_numpy(), kind="stable")
    feature_arrays = [row.values.to_numpy() for row in sample["features"]]
    return [feature_arrays[i] for i in order], 2.0 * sample["label"].to_numpy()[
        order
    ] - 1
