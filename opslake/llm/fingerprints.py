"""Weighted MinHash fingerprints with term frequencies as weights. No Python runs on the executors.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). The probability that two
texts match on a sample equals their generalised Jaccard similarity: the sum of the per-word minimum counts divided by
the sum of the per-word maximum counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.columns import unique_column_name, words

# The minimum sampling key is exponentially distributed, with the text's total weight as its rate. Keys whose lower
# bound exceeds this multiple of the mean are skipped; such a key would be the minimum in one sample in 500 million.
_PRUNING_THRESHOLD = 20


def fingerprint(
    docs: DataFrame, samples: int = 64, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keys`` and its ``fingerprint``, an array of ``samples`` hash values.

    A fingerprint depends only on the text's words and their counts, not on the rest of the corpus. Null, empty and
    wordless texts share one fingerprint that is dissimilar to all others. Rows are deduplicated on keys and text.

    Words are counted within each row and the minima are computed map-side, so the shuffle moves one row per document.
    Above roughly 90 samples Spark disables codegen for the aggregate; call this again with another seed instead.
    """
    text_hash, terms, run_ends, run_index, run_end, term, log_weight, limit = (
        unique_column_name(docs.select(*keys), name)
        for name in (
            "text_hash",
            "terms",
            "run_ends",
            "run",
            "run_end",
            "term",
            "log_weight",
            "bid_limit",
        )
    )
    word_hashes = F.transform(words(), lambda word: F.xxhash64(F.lit(seed), word))
    hashed_docs = docs.select(
        *keys,
        F.xxhash64("text").alias(text_hash),
        F.sort_array(word_hashes).alias(terms),
    )
    # Sorting makes equal terms adjacent, so a term's weight (its frequency) is its run length.
    total_weight = f"greatest(size({terms}), 1)"
    run_ends_sql = f"filter(sequence(1, {total_weight}), i -> NOT get({terms}, i - 1) <=> get({terms}, i))"
    run_length_sql = f"double(coalesce({run_end}, 1) - coalesce(get({run_ends}, {run_index} - 1), 0))"
    weighted_terms = (
        hashed_docs.selectExpr("*", f"{run_ends_sql} AS {run_ends}")
        .selectExpr("*", f"posexplode_outer({run_ends}) AS ({run_index}, {run_end})")
        .selectExpr(
            *keys,
            text_hash,
            f"coalesce(get({terms}, {run_end} - 1), 0L) AS {term}",
            f"coalesce(ln({run_length_sql}), 0D) AS {log_weight}",
            f"{_PRUNING_THRESHOLD} * {run_length_sql} / {total_weight} AS {limit}",
        )
    )
    # A sample is the (term, quantised weight) pair with the minimum key. The key depends only on the pair, so identifies it.
    minhash_sql = ", ".join(
        f"hash(min({_log_sampling_key(term, log_weight, limit, i)}))"
        for i in range(samples)
    )
    return (
        weighted_terms.groupBy(*keys, text_hash)
        .agg(F.expr(f"array({minhash_sql}) AS fingerprint"))
        .drop(text_hash)
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint samples, an unbiased estimate of generalised Jaccard similarity."""
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def as_hex(samples: Column | str) -> Column:
    """Encode a fingerprint as a fixed-length hex string."""
    return F.array_join(
        F.transform(samples, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")),
        "",
    )


def _log_sampling_key(term: str, log_weight: str, limit: str, sample_index: int) -> str:
    """Build the SQL for a term's log sampling key. Random draws depend on the term and sample, never on the text."""
    first_hash, second_hash = (
        f"xxhash64({term} ^ {2 * sample_index + draw}L)" for draw in range(2)
    )

    def uniform_sql(hash_sql: str, segment: int) -> str:
        return f"(double((shiftright({hash_sql}, {16 * segment}) & 65535L) | 1L) * {2.0**-16}D)"

    # The negative log of a product of two uniform variates follows Gamma(2, 1).
    x, y = (
        f"({uniform_sql(first_hash, segment)} * {uniform_sql(first_hash, segment + 1)})"
        for segment in (0, 2)
    )
    r = f"(-ln{x})"
    c = f"(-ln{y})"
    beta = uniform_sql(second_hash, 0)
    quantised_weight = f"floor({log_weight} / {r} + {beta})"
    # Prune with a lower bound that needs no logarithm: key >= c * exp(-r) / weight, and c >= 1 - y.
    return f"if((1D - {y}) * {x} < {limit}, ln{c} - {r} * ({quantised_weight} - {beta} + 1D), NULL)"
