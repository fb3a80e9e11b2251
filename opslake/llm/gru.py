"""A single-layer GRU with a class-factored softmax output, used for training and inference on the executors.

Documents are packed into a time-major batch of symbols with shape (time steps, batch size). The batch is processed in
windows of consecutive time steps.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# End-of-document symbol. The hidden state is reset after it, so packed documents are independent of each other.
END = 0
# Pads the shorter sequences in a batch.
PADDING = -1


class Parameters(NamedTuple):
    """Views into a flat parameter vector. Gate rows are ordered update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    symbol_weights: np.ndarray
    symbol_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations cached for the backward pass, each indexed by time step, unit and sequence."""

    embedded: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Network:
    """The network architecture. Class ``c`` contains the symbols in ``[class_bounds[c], class_bounds[c + 1])``."""

    class_bounds: np.ndarray
    width: int

    @property
    def size(self) -> int:
        return sum(math.prod(shape) for shape in self._shapes())

    def view(self, vector: np.ndarray) -> Parameters:
        shapes = self._shapes()
        segments = np.split(
            vector, np.cumsum([math.prod(shape) for shape in shapes])[:-1]
        )
        return Parameters(
            *(segment.reshape(shape) for segment, shape in zip(segments, shapes))
        )

    def initial(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution of ``counts``, regardless of context."""
        flat_params = np.zeros(self.size, np.float32)
        params = self.view(flat_params)
        rng = np.random.default_rng(seed)
        for matrix in (params.embedding, params.from_input, params.from_state):
            matrix[:] = rng.normal(0, self.width**-0.5, matrix.shape)
        # Vary the update gate bias so that the units' initial memory ranges from one token to a few dozen.
        params.gate_bias[: self.width, 0] = np.linspace(-1, 4, self.width)
        params.class_bias[:, 0] = np.log(
            np.add.reduceat(counts, self.class_bounds[:-1]) / counts.sum()
        )
        params.symbol_bias[:, 0] = np.log(counts / counts.sum())
        return flat_params

    def log_likelihoods(
        self, flat_params: np.ndarray, batch: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Return each symbol's natural log probability given all earlier symbols in its document; 0 for padding."""
        params = self.view(flat_params)
        windows = self._windows(params, batch, window_size)
        return np.vstack(
            [
                self._emit(params, cache.states, targets)[0]
                for _, targets, cache in windows
            ]
        )

    def gradients(
        self, flat_params: np.ndarray, batch: np.ndarray, window_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the negative log-likelihood gradient for each window, truncating backpropagation at its start.

        In-place updates to ``flat_params`` take effect from the next window.
        """
        params = self.view(flat_params)
        for inputs, targets, cache in self._windows(params, batch, window_size):
            flat_grads = np.zeros_like(flat_params)
            grads = self.view(flat_grads)
            _, d_states = self._emit(params, cache.states, targets, grads)
            self._backward(params, inputs, cache, d_states, grads)
            yield flat_grads

    def _shapes(self) -> Parameters:
        num_symbols = int(self.class_bounds[-1])
        num_classes = len(self.class_bounds) - 1
        width = self.width
        return Parameters(
            embedding=(num_symbols, width),
            from_input=(3 * width, width),
            from_state=(3 * width, width),
            gate_bias=(3 * width, 1),
            class_weights=(num_classes, width),
            class_bias=(num_classes, 1),
            symbol_weights=(num_symbols, width),
            symbol_bias=(num_symbols, 1),
        )

    def _windows(
        self, params: Parameters, batch: np.ndarray, window_size: int
    ) -> Iterator[tuple]:
        """Yield each window's inputs, targets and forward cache, carrying the hidden state across windows."""
        state = np.zeros((self.width, batch.shape[1]), params.embedding.dtype)
        prev_symbols = np.full(batch.shape[1], END)
        for start in range(0, len(batch), window_size):
            targets = batch[start : start + window_size]
            inputs = np.maximum(np.vstack([prev_symbols, targets[:-1]]), END)
            cache = self._forward(params, inputs, state)
            state = cache.states[-1]
            prev_symbols = targets[-1]
            yield inputs, targets, cache

    def _forward(
        self, params: Parameters, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        width = self.width
        embedded = params.embedding.take(inputs, axis=0).transpose(0, 2, 1)
        gates = params.from_input @ embedded
        gates += params.gate_bias
        state_mask = (inputs != END).astype(state.dtype)
        prev_states, candidate_proj, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for step, gate in enumerate(gates):
            state = np.multiply(state, state_mask[step], out=prev_states[step])
            state_proj = params.from_state @ state
            candidate_proj[step] = state_proj[2 * width :]
            gate[: 2 * width] = 0.5 + 0.5 * np.tanh(
                0.5 * (gate[: 2 * width] + state_proj[: 2 * width])
            )
            update, reset, candidate = gate.reshape(3, width, -1)
            np.tanh(candidate + reset * candidate_proj[step], out=candidate)
            state = np.add(candidate, update * (state - candidate), out=states[step])
        return _ForwardCache(embedded, prev_states, gates, candidate_proj, states)

    def _backward(
        self,
        params: Parameters,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
        grads: Parameters,
    ) -> None:
        state_mask = (inputs != END).astype(d_states.dtype)
        d_gates = np.empty_like(cache.gates)
        d_recurrent = 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, self.width, -1)
            d_update, d_reset, d_candidate_proj = d_gates[step].reshape(
                3, self.width, -1
            )
            d_state = d_states[step] + d_recurrent
            d_direct = d_state * update
            d_candidate = (d_state - d_direct) * (1 - candidate * candidate)
            np.multiply(
                d_direct * (1 - update), cache.before[step] - candidate, out=d_update
            )
            np.multiply(d_candidate, reset, out=d_candidate_proj)
            np.multiply(
                d_candidate_proj * (1 - reset), cache.recalled[step], out=d_reset
            )
            grads.from_state[:] += d_gates[step] @ cache.before[step].T
            d_recurrent = (d_direct + params.from_state.T @ d_gates[step]) * state_mask[
                step
            ]
            # Unlike the hidden state, the input feeds the candidate without passing through the reset gate.
            d_candidate_proj[:] = d_candidate
        grads.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        grads.from_input[:] = (d_gates @ cache.embedded.transpose(0, 2, 1)).sum(axis=0)
        d_embedded = params.from_input.T @ d_gates
        for unit in range(self.width):
            grads.embedding[:, unit] = np.bincount(
                inputs.ravel(), d_embedded[:, unit].ravel(), len(grads.embedding)
            )

    def _emit(
        self,
        params: Parameters,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Parameters | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log P(class) + log P(symbol | class) for each target.

        If ``grads`` is given, write the output layer's gradients to it and also return the hidden state gradients.
        """
        positions = np.flatnonzero(targets != PADDING)
        positions = positions[np.argsort(targets.ravel()[positions], kind="stable")]
        symbols = targets.ravel()[positions]
        hidden = (
            states.transpose(0, 2, 1).reshape(-1, self.width).take(positions, axis=0)
        )
        offsets = np.searchsorted(symbols, self.class_bounds)
        class_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))

        log_probs, d_logits = _softmax(
            params.class_weights,
            params.class_bias,
            hidden,
            class_ids,
            grads is not None,
        )
        if grads:
            grads.class_weights[:], grads.class_bias[:, 0] = (
                d_logits @ hidden,
                d_logits.sum(axis=1),
            )
            d_hidden = d_logits.T @ params.class_weights
        for class_id in np.flatnonzero(
            (np.diff(offsets) > 0) & (np.diff(self.class_bounds) > 1)
        ):
            members = slice(*self.class_bounds[class_id : class_id + 2])
            rows = slice(*offsets[class_id : class_id + 2])
            weights = params.symbol_weights[members]
            bias = params.symbol_bias[members]
            symbol_log_probs, d_logits = _softmax(
                weights,
                bias,
                hidden[rows],
                symbols[rows] - members.start,
                grads is not None,
            )
            log_probs[rows] += symbol_log_probs
            if grads:
                grads.symbol_weights[members] = d_logits @ hidden[rows]
                grads.symbol_bias[members, 0] = d_logits.sum(axis=1)
                d_hidden[rows] += d_logits.T @ weights

        log_likelihoods = np.zeros(targets.shape, log_probs.dtype)
        log_likelihoods.ravel()[positions] = log_probs
        if not grads:
            return log_likelihoods, None
        d_states = np.zeros((targets.size, self.width), log_probs.dtype)
        d_states[positions] = d_hidden
        return (
            log_likelihoods,
            d_states.reshape(*targets.shape, -1).transpose(0, 2, 1).copy(),
        )


def apply_adam_updates(
    flat_params: np.ndarray, gradients: Iterable[np.ndarray], learning_rate: float
) -> None:
    """Update ``flat_params`` in place with one Adam step per gradient, using the standard decay rates."""
    exp_avg = np.zeros_like(flat_params)
    exp_avg_sq = np.zeros_like(flat_params)
    for step, gradient in enumerate(gradients, 1):
        exp_avg += 0.1 * (gradient - exp_avg)
        exp_avg_sq += 0.001 * (gradient * gradient - exp_avg_sq)
        flat_params -= (
            learning_rate
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * exp_avg
            / (np.sqrt(exp_avg_sq) + 1e-4)
        )


def _softmax(
    weights: np.ndarray,
    bias: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    return_grad: bool,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability and, optionally, the logit gradients (softmax minus one-hot targets)."""
    target_indices = (targets, np.arange(len(targets)))
    logits = weights @ hidden.T
    logits += bias
    logits -= logits.max(axis=0)
    log_probs = logits[target_indices]
    probs = np.exp(logits, out=logits)
    sum_exp = probs.sum(axis=0)
    log_probs -= np.log(sum_exp)
    if not return_grad:
        return log_probs, None
    probs *= 1 / sum_exp
    probs[target_indices] -= 1
    return log_probs, probs
