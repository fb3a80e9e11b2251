"""Helpers for processing Spark text batches as flat NumPy arrays and summing vectors across partitions."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.columns import text_or_empty

# Intermediate arrays are tens of times larger than the input text, so tasks process texts in chunks of this size.
CHUNK_BYTES = 2**20
CHUNK_ROWS = 2048


def sanitized_text() -> Column:
    """Return ``text`` made safe for Python UDFs: nulls become empty strings and invalid UTF-8 is replaced."""
    return F.make_valid_utf8(text_or_empty())


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | None = None
) -> Column:
    """Apply ``func`` to batches of texts as an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return func(texts)

    return text_udf(sanitized_text() if text is None else text)


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield slices that split a batch into chunks of whole texts. A text over ``max_bytes`` gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def make_chunked(
    func: Callable[[pa.Array], pa.Array], **limits: int
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``func`` to process a batch of any size in chunks and concatenate the results."""
    return lambda texts: pa.concat_arrays(
        [func(texts[chunk]) for chunk in iter_chunks(texts, **limits)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the flattened tokens, in order, and each token's row index."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.not_equal(tokens, "")
    return (
        tokens.filter(is_nonempty),
        token_lists.value_parent_indices().filter(is_nonempty).to_numpy(),
    )


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each token."""
    encoded = tokens.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Return the distinct values of a sorted array."""
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Map each partition to a vector of length ``size`` and sum the vectors in Spark. Only the sum is collected."""

    def emit_nonzero_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_func(batches)
        nonzero = np.flatnonzero(vector)
        yield pa.record_batch(
            {
                "entry": nonzero.astype(np.int32),
                "value": vector[nonzero].astype(np.float64),
            }
        )

    entries_df = df.mapInArrow(emit_nonzero_entries, "entry int, value double")
    sums = entries_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return total
