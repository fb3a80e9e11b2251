"""Logistic regression on a few numeric features and one-hot encoded ID columns of any cardinality.

MLlib always scales features to unit variance inside its optimiser. With an L2 penalty on the unscaled weights, rare
IDs then make the problem ill-conditioned, and the optimiser needs more iterations as the table grows. Here each weight
is preconditioned by its own curvature instead. Spark aggregates each training pass; the driver updates the weights.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.joins import lookup_join

MAX_ITERATIONS = 500
GRADIENT_TOLERANCE = 1e-10

_LBFGS_HISTORY_SIZE = 20
_SUFFICIENT_DECREASE = 1e-4
# Near the optimum, the improvement per step is smaller than the rounding error of the summed loss.
_LOSS_ROUNDING = 1e-12


class _Loss(NamedTuple):
    """A loss value with its gradient and Hessian diagonal (``curvature``)."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. ``weights`` holds the intercept, then coefficients for ``numbers`` and the sorted ``ids``."""

    numbers: Sequence[str]
    ids: Mapping[str, np.ndarray]
    weights: np.ndarray

    def with_probability(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the predicted probability, joining IDs to weights to avoid feature vectors. Unseen IDs get weight 0."""
        weights = iter(self.weights.tolist())
        scored = with_sql_columns(
            df,
            _odds=" + ".join(
                f"{next(weights)!r}D * {feature}" for feature in ("1", *self.numbers)
            ),
        )
        for column, ids in self.ids.items():
            id_weights = df.sparkSession.createDataFrame(
                zip(ids.tolist(), weights), f"{column} bigint, _weight double"
            )
            scored = with_sql_columns(
                lookup_join(scored, id_weights, column),
                _odds="_odds + coalesce(_weight, 0)",
            ).drop("_weight")
        return with_sql_columns(
            scored, **{output_column: "1 / (1 + exp(-_odds))"}
        ).drop("_odds")


def fit_logistic(
    train_df: DataFrame,
    numeric_columns: Sequence[str],
    id_columns: Sequence[str],
    l2_penalty: float,
) -> LogisticModel:
    """Minimise the mean log loss plus ``l2_penalty`` times the sum of squared weights, excluding the intercept.

    ``train_df`` must be materialized, contain no nulls, and have a ``label`` (0 or 1) and a sample ``weight`` column.
    """
    ids = {
        column: np.sort(train_df.select(column).distinct().toArrow()[column].to_numpy())
        for column in id_columns
    }
    (total_weight,) = train_df.selectExpr("sum(weight)").first()
    penalties = np.append(
        0.0, np.full(len(numeric_columns) + sum(map(len, ids.values())), l2_penalty)
    )

    def objective(weights: np.ndarray) -> _Loss:
        loss = _summed_log_loss(train_df, numeric_columns, ids, weights)
        return _Loss(
            loss.value / total_weight + penalties @ weights**2,
            loss.gradient / total_weight + 2 * penalties * weights,
            loss.curvature / total_weight + 2 * penalties,
        )

    return LogisticModel(
        numeric_columns, ids, _minimise_lbfgs(objective, np.zeros(len(penalties)))
    )


def _summed_log_loss(
    train_df: DataFrame,
    numeric_columns: Sequence[str],
    ids: Mapping[str, np.ndarray],
    weights: np.ndarray,
) -> _Loss:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        value, gradient, curvature = sums = np.zeros((3, len(weights)))
        for batch in batches:
            ones = np.ones(len(batch))
            label = batch["label"].to_numpy()
            sample_weight = batch["weight"].to_numpy()
            dense = [ones, *(batch[feature].to_numpy() for feature in numeric_columns)]
            features, offset = [
                (np.full(len(batch), index), x) for index, x in enumerate(dense)
            ], len(dense)
            for column, sorted_ids in ids.items():
                features.append(
                    (
                        offset + np.searchsorted(sorted_ids, batch[column].to_numpy()),
                        ones,
                    )
                )
                offset += len(sorted_ids)
            log_odds = sum(weights[indices] * x for indices, x in features)
            log_normaliser = np.logaddexp(0, log_odds)
            probability = np.exp(log_odds - log_normaliser)
            value[0] += np.sum(sample_weight * (log_normaliser - label * log_odds))
            for indices, x in features:
                np.add.at(gradient, indices, sample_weight * (probability - label) * x)
                np.add.at(
                    curvature,
                    indices,
                    sample_weight * probability * np.exp(-log_normaliser) * x**2,
                )
        nonzero = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero, *(row[nonzero] for row in sums)],
            ["place", "value", "gradient", "curvature"],
        )

    partial_sums = train_df.mapInArrow(
        aggregate_partition,
        "place bigint, value double, gradient double, curvature double",
    )
    summed = summarize(
        partial_sums, ["place"], **{name: f"sum({name})" for name in _Loss._fields}
    ).toArrow()
    totals = np.zeros((3, len(weights)))
    totals[:, summed["place"].to_numpy()] = [
        summed[name].to_numpy() for name in _Loss._fields
    ]
    return _Loss(totals[0, 0], totals[1], totals[2])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], _Loss], weights: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search, starting from ``weights``."""
    loss = objective(weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _iteration in range(MAX_ITERATIONS):
        if np.linalg.norm(loss.gradient) <= GRADIENT_TOLERANCE:
            return weights
        step = _compute_search_direction(loss, history)
        max_loss = loss.value + _LOSS_ROUNDING
        while (
            new_loss := objective(weights + step)
        ).value > max_loss + _SUFFICIENT_DECREASE * (loss.gradient @ step):
            step /= 2
        if step @ (gradient_delta := new_loss.gradient - loss.gradient) > 0:
            history.append((step, gradient_delta))
        weights, loss = weights + step, new_loss
    raise ArithmeticError(
        f"the logistic regression has not converged in {MAX_ITERATIONS} iterations"
    )


def _compute_search_direction(
    loss: _Loss, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion, using the Hessian diagonal as the preconditioner."""
    direction, alphas = -loss.gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    direction /= loss.curvature
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
