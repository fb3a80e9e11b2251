"""Score documents by their likelihood under a recurrent language model trained on the corpus itself.

Texts are lowercased (A-Z only), split on whitespace and terminated with an end token. Frequent tokens have their own
symbols; all others share the ``RARE`` symbol, whose probability is split among them by their add-one smoothed counts.
The model is therefore a proper distribution over all training tokens plus one unknown token, for any vocabulary size.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.batches import (
    iter_chunks,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    split_tokens,
    to_struct_array,
    sum_over_partitions,
    sanitized_text,
)
from opslake.llm.columns import uniform
from opslake.llm.gru import END, PADDING, Network, apply_adam_updates
from opslake.operators.frames import with_sql_columns, summarize
from opslake.runtime import observe_metrics, stage

RARE = END + 1
_FIRST_TOKEN_SYMBOL = RARE + 1

# (Cumulative fraction of documents, learning rate) for each round. A short warm-up round gives the tasks a common
# starting direction, without which their parameters could not be averaged.
_TRAINING_ROUNDS = ((0.1, 0.02), (1.0, 0.01))
# Maximum batch size (parallel sequences) and number of time steps for truncated backpropagation.
_LANES, _STEPS = 512, 24
# Small Arrow batches are split into fewer sequences so that they still produce this many updates.
_MIN_WINDOWS = 100
# Counts have 63 bits, so their log-scale histogram has at most 63 times this many buckets.
_BANDS_PER_DOUBLING = 1024
_CHUNK_LIMITS = {"max_bytes": 2**22, "max_rows": 2**16}
_PARTIAL_SCORE_SCHEMA = """
    n_tokens long, n_rare long, of_symbols double, named_logs double, rare_logs double, unlisted array<string>"""


@dataclass(frozen=True)
class Vocabulary:
    """The top training tokens and their counts, most frequent first. The first ``named`` have their own symbols."""

    tokens: pa.Array
    counts: np.ndarray
    named: int

    def read(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text as its ``symbols``, the sums of log10(count + 1) over its frequent (``named_logs``) and
        rare (``rare_logs``) in-vocabulary tokens, and its out-of-vocabulary tokens (``unlisted``).
        """
        return pa.concat_arrays(
            [self._read(texts[chunk]) for chunk in iter_chunks(texts, **_CHUNK_LIMITS)]
        )

    def _read(self, texts: pa.Array) -> pa.StructArray:
        tokens, rows = split_tokens(pc.ascii_lower(texts))
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        is_rare = ranks >= self.named
        is_oov = ranks == len(self.tokens)
        symbols = np.full(len(tokens) + len(texts), END, np.int16)
        symbols[np.arange(len(tokens)) + rows] = np.where(
            is_rare, RARE, ranks + _FIRST_TOKEN_SYMBOL
        )
        log_count_sums = np.bincount(
            2 * rows + is_rare,
            np.log10(np.append(self.counts, 0) + 1)[ranks],
            2 * len(texts),
        )
        return to_struct_array(
            symbols=to_list_array(symbols, np.bincount(rows, minlength=len(texts)) + 1),
            named_logs=log_count_sums[0::2].astype(float),
            rare_logs=log_count_sums[1::2].astype(float),
            unlisted=to_list_array(
                tokens.filter(is_oov), np.bincount(rows[is_oov], minlength=len(texts))
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the stored ``counts`` of all training tokens and their totals, excluding end tokens."""

    counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    lexicon: Vocabulary
    network: Network
    parameters: np.ndarray

    @property
    def train_tokens(self) -> int:
        return self.tokens + self.documents

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the log10
        probability of its text under the add-one unigram model (``base_score``) and the network (``score``).

        A null or empty text is scored as a single end token. Identical texts get equal scores, up to rounding. Only
        out-of-vocabulary tokens are shuffled to join with their counts, so frequent tokens cannot cause skew.
        """
        vocab = self.lexicon
        network = self.network
        params = self.parameters
        partial_scores = map_texts(
            lambda texts: _score(vocab, network, params, texts), _PARTIAL_SCORE_SCHEMA
        )
        partial_scores = docs.select("doc_id", partial_scores.alias("parts")).select(
            "doc_id", "parts.*"
        )
        partial_scores = stage(
            with_sql_columns(partial_scores, row_number="monotonically_increasing_id()")
        )

        oov_counts = partial_scores.select(
            "row_number", F.explode("unlisted").alias("token")
        ).join(self.counts, "token")
        oov_totals = summarize(
            oov_counts,
            ["row_number"],
            n_found="count(*)",
            found_logs="sum(log10(count + 1))",
        )
        smoothed_total = (
            self.train_tokens + self.distinct_tokens + bool(self.documents) + 1
        )
        rare_mass = _symbol_counts(
            vocab, self.documents, self.tokens, self.distinct_tokens
        )[RARE]
        rare_logs_sql = "rare_logs + coalesce(found_logs, 0)"
        return partial_scores.join(oov_totals, "row_number", "left").selectExpr(
            "doc_id",
            "n_tokens",
            f"n_tokens - {int(not self.documents)} - size(unlisted) + coalesce(n_found, 0) AS n_known",
            f"named_logs + {rare_logs_sql} + log10({self.documents + 1}) - n_tokens * log10({smoothed_total}) AS base_score",
            f"of_symbols + {rare_logs_sql} - n_rare * log10({rare_mass}) AS score",
        )


def fit_language_model(
    docs: DataFrame,
    width: int = 16,
    named_tokens: int = 2046,
    max_classes: int = 32,
    listed_tokens: int = 2**17,
    seed: int = 0,
) -> LanguageModel:
    """Count tokens and train the network on all of ``docs``. Rows are not deduplicated.

    Training is a single epoch split into rounds. In each round, every task trains a copy of the network on its
    partition with truncated backpropagation, and Spark averages the parameters, weighted by tokens processed. The
    network therefore depends slightly on the input partitioning; the counts do not. With empty input, the model
    contains only the end token and the unknown token.

    ``width`` is the embedding and hidden state size. The top ``named_tokens`` (under 32,000) get their own symbols,
    grouped into at most ``max_classes`` classes. Tasks keep the counts of the top ``listed_tokens`` in memory, which
    reduces shuffling without affecting scores.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token string, count long"
    )
    counts = summarize(partial_counts, ["token"], count="sum(count)")
    counts, metrics = observe_metrics(
        counts, tokens="coalesce(sum(count), 0)", distinct_tokens="count(*)"
    )
    counts = stage(counts)
    corpus_stats = (docs.count(), metrics.get["tokens"], metrics.get["distinct_tokens"])

    # Leave very long tokens in the counts table so that the vocabulary's size in bytes is also bounded.
    top = get_top_tokens(counts.where("octet_length(token) <= 64"), listed_tokens)
    vocab = Vocabulary(
        top["token"].combine_chunks(),
        top["count"].to_numpy(),
        min(named_tokens, len(top)),
    )

    symbol_counts = _symbol_counts(vocab, *corpus_stats)
    network = Network(_class_bounds(symbol_counts, max_classes), width)
    params = network.initial(symbol_counts, seed)
    start_fraction = 0.0
    split_key = uniform(seed, "doc_id")
    for end_fraction, learning_rate in _TRAINING_ROUNDS:
        round_texts = texts.where(
            (split_key >= start_fraction) & (split_key < end_fraction)
        ).select("text")
        params = _train_round(round_texts, vocab, network, params, learning_rate)
        start_fraction = end_fraction
    return LanguageModel(counts, *corpus_stats, vocab, network, params)


def get_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` rows of ``token`` and ``count`` by descending count, breaking ties by token hash.

    A plain top-k would send ``limit`` rows from every partition to a single task. Instead, a histogram locates the
    cutoff bucket, and only rows in or above that bucket are sorted. The hash spreads the many tokens that share
    a low count across many buckets.
    """
    ranked = counts.select(
        "token", "count", (F.col("count") + uniform(0, "token")).alias("priority")
    )
    ranked = with_sql_columns(
        ranked, band=f"floor({_BANDS_PER_DOUBLING} * log2(priority))"
    )
    cutoff_bucket, running_total = 0, 0
    for cutoff_bucket, num_tokens in sorted(
        summarize(ranked, ["band"], tokens="count(*)").collect(), reverse=True
    ):
        running_total += num_tokens
        if running_total >= limit:
            break
    top = (
        ranked.where(F.col("band") >= cutoff_bucket)
        .orderBy(F.desc("priority"), "token")
        .limit(limit)
    )
    return (
        stage(top)
        .toArrow()
        .sort_by([("priority", "descending"), ("token", "ascending")])
        .select(["token", "count"])
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_chunks = (
            batch["text"][chunk]
            for chunk in iter_chunks(batch["text"], **_CHUNK_LIMITS)
        )
        counts = pa.chunked_array(
            [split_tokens(pc.ascii_lower(texts))[0] for texts in text_chunks]
        ).value_counts()
        yield pa.record_batch(counts.flatten(), ["token", "count"])


def _symbol_counts(
    vocab: Vocabulary, num_docs: int, num_tokens: int, num_distinct: int
) -> np.ndarray:
    """Return add-one smoothed symbol counts. ``RARE`` covers the unknown token and all tokens without a symbol."""
    frequent_counts = vocab.counts[: vocab.named] + 1
    return np.concatenate(
        [
            [num_docs + 1, num_tokens + num_distinct + 1 - frequent_counts.sum()],
            frequent_counts,
        ]
    )


def _class_bounds(counts: np.ndarray, max_classes: int) -> np.ndarray:
    """Split symbols into contiguous classes of about equal total sqrt(count), so frequent symbols get small classes."""
    cumulative_mass = np.cumsum(np.sqrt(counts))
    split_points = (
        np.searchsorted(
            cumulative_mass,
            cumulative_mass[-1] * np.arange(1, max_classes) / max_classes,
        )
        + 1
    )
    return np.unique([0, *split_points, len(counts)])


def _train_round(
    texts: DataFrame,
    vocab: Vocabulary,
    network: Network,
    initial_params: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    def compute_weighted_delta(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        params, num_tokens = initial_params.copy(), 0

        def iter_gradients() -> Iterator[np.ndarray]:
            nonlocal num_tokens
            for batch in batches:
                symbols = (
                    vocab.read(batch["text"]).field("symbols").flatten().to_numpy()
                )
                num_tokens += len(symbols)
                num_sequences = int(
                    np.clip(len(symbols) // (_STEPS * _MIN_WINDOWS), 16, _LANES)
                )
                symbols = np.pad(
                    symbols, (0, -len(symbols) % num_sequences), constant_values=PADDING
                )
                yield from network.gradients(
                    params, symbols.reshape(num_sequences, -1).T.copy(), _STEPS
                )

        apply_adam_updates(params, iter_gradients(), learning_rate)
        return np.append(params - initial_params, 1) * num_tokens

    total = sum_over_partitions(texts, compute_weighted_delta, network.size + 1)
    return (initial_params + total[:-1] / max(total[-1], 1)).astype(np.float32)


def _score(
    vocab: Vocabulary, network: Network, params: np.ndarray, texts: pa.Array
) -> pa.Array:
    encoded = vocab.read(texts)
    symbols = encoded.field("symbols").flatten().to_numpy()
    lengths = encoded.field("symbols").value_lengths().to_numpy()
    documents = np.split(symbols, lengths_to_offsets(lengths)[1:-1])
    positions, shape = _pack_sequences(lengths)
    packed_batch = np.full(shape, PADDING, symbols.dtype)
    for position, document in zip(positions, documents):
        packed_batch[position] = document
    log_probs = network.log_likelihoods(
        params, packed_batch, _LANES * _STEPS // shape[1]
    )
    return to_struct_array(
        n_tokens=lengths.astype(np.int64),
        n_rare=np.array([np.count_nonzero(document == RARE) for document in documents]),
        of_symbols=np.array(
            [log_probs[position].sum(dtype=float) for position in positions]
        )
        / math.log(10),
        **{
            name: encoded.field(name)
            for name in ("named_logs", "rare_logs", "unlisted")
        },
    )


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[list[tuple[slice, int]], tuple[int, int]]:
    """Greedily pack whole documents, longest first, into the currently shortest sequence.

    Returns each document's (time slice, sequence index) and the shape of the packed batch.
    """
    num_sequences = int(min(lengths.sum() // lengths.max(), _LANES))
    heap = [(0, seq_index) for seq_index in range(num_sequences)]
    positions = [None] * len(lengths)
    for doc_index in np.argsort(-lengths, kind="stable"):
        start, seq_index = heap[0]
        end = start + int(lengths[doc_index])
        positions[doc_index] = slice(start, end), seq_index
        heapq.heapreplace(heap, (end, seq_index))
    return positions, (max(heap)[0], num_sequences)
