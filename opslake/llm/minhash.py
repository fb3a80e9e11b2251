"""b-bit MinHash over word shingles, based on Li and König, "b-Bit Minwise Hashing" (2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from opslake.llm.batches import (
    hash_tokens,
    to_list_array,
    lengths_to_offsets,
    mix64,
    split_tokens,
    to_struct_array,
    deduplicate_sorted,
)

SKETCH_TYPE = "n_shingles long, digest binary, bands array<long>, signature array<long>"

# Maximum probability that a pair exactly at the threshold shares no LSH band. Bands are as long as this allows.
_MAX_MISS_RATE = 1e-5
# Prune a pair without exact verification only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5
# Number of shingles per matrix multiplication when computing intersection sizes.
_BLOCK_SIZE = 2**15


@dataclass(frozen=True)
class MinHash:
    """MinHash scheme that matches texts whose shingle sets have at least ``min_percent`` Jaccard similarity.

    Texts are ASCII-lowercased, split on whitespace and turned into shingles of ``shingle_words`` words. A shorter
    text yields one shingle, and a text with no words yields none. A signature stores the low ``bits`` (1, 2, 4 or 8)
    of each of ``permutations`` (a multiple of 64) MinHash values.
    """

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.permutations % 64
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(f"not a usable scheme: {self}")

    @property
    def band_length(self) -> int:
        def miss_rate(length: int) -> float:
            return (1 - (self.min_percent / 100) ** length) ** (
                self.permutations // length
            )

        return max(
            (length for length in range(1, 33) if miss_rate(length) <= _MAX_MISS_RATE),
            default=1,
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle set size, 128-bit set digest, LSH band keys and packed signature."""
        shingle_sets = self._sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        minhashes = self._minima(np.concatenate(shingle_sets), sizes)

        band_length = self.band_length
        band_count = self.permutations // band_length
        bands = (
            minhashes[:, : band_count * band_length]
            .reshape(len(texts), band_count, band_length)
            .sum(axis=2)
        )
        bit_planes = (
            minhashes.astype(np.uint8)[:, None]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
            & 1
        )
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
            bands=to_list_array(
                bands.ravel().view(np.int64), [band_count] * len(texts)
            ),
            signature=to_list_array(
                np.packbits(bit_planes).view(np.int64),
                [self.bits * self.permutations // 64] * len(texts),
            ),
        )

    def estimate(self, left: str, right: str) -> str:
        """Return SQL that estimates Jaccard similarity from two signatures, corrected for low-bit collisions.

        Signatures are stored as bit planes: the lowest bit of every MinHash value, then the next bit, and so on.
        """
        longs_per_plane = self.permutations // 64
        mismatch_masks = (
            " | ".join(
                f"({left}[{index}] ^ {right}[{index}])"
                for index in range(offset, longs_per_plane * self.bits, longs_per_plane)
            )
            for offset in range(longs_per_plane)
        )
        mismatch_count = " + ".join(f"bit_count({mask})" for mask in mismatch_masks)
        return (
            f"(1 - ({mismatch_count}) / {self.permutations * (1 - 2.0**-self.bits)}D)"
        )

    def may_link(self, left: str, right: str) -> str:
        """Return a SQL predicate on two signatures that tests whether their sets could plausibly meet the threshold."""
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        standard_error = math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)
        return f"{self.estimate(left, right)} >= {threshold - _STANDARD_ERRORS * standard_error}D"

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the adjacency matrix of a small batch of texts by thresholding their exact Jaccard similarity."""
        rows, shingles = self.shingles(texts)
        sizes = np.bincount(rows, minlength=len(texts))
        _, columns, doc_frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_frequencies > 1
        rows = rows[is_shared[columns]]
        columns = np.cumsum(is_shared)[columns[is_shared[columns]]] - 1
        intersections = np.zeros((len(texts), len(texts)))
        for start in range(0, is_shared.sum(), _BLOCK_SIZE):
            in_block = (columns >= start) & (columns < start + _BLOCK_SIZE)
            incidence = np.zeros(
                (len(texts), min(_BLOCK_SIZE, is_shared.sum() - start)), np.float32
            )
            incidence[rows[in_block], columns[in_block] - start] = 1
            intersections += incidence @ incidence.T
        return 100 * intersections >= self.min_percent * np.maximum(
            sizes[:, None] + sizes - intersections, 1
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle sets of all texts as parallel arrays of row indices and 64-bit shingle hashes."""
        shingle_sets = self._sets(texts)
        return np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        ), np.concatenate(shingle_sets).view(np.int64)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        tokens, rows = split_tokens(pc.ascii_lower(texts))
        word_counts = np.bincount(rows, minlength=len(texts))
        # Zero-pad each text so that shingles never span two texts and a short text still yields one full shingle.
        padding = self.shingle_words - 1
        word_hashes = np.zeros(len(tokens) + padding * len(texts), np.uint64)
        word_hashes[np.arange(len(tokens)) + padding * rows] = hash_tokens(tokens)
        hashes = word_hashes
        for offset in range(1, self.shingle_words):
            hashes = mix64(hashes[:-1]) + word_hashes[offset:]
        hashes = mix64(hashes)
        shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
        return [
            deduplicate_sorted(np.sort(hashes[start : start + n]))
            for start, n in zip(
                lengths_to_offsets(word_counts + padding), shingle_counts
            )
        ]

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hash the minimum of each set under each permutation. Multiplying by an odd number permutes 32-bit values."""
        multipliers = mix64(
            mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
            + np.uint64(self.seed)
        )
        values = (shingles >> 32).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        minima_by_permutation = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers.astype(np.uint32) | 1
        ]
        minima = np.zeros((len(sizes), self.permutations), np.uint64)
        minima[sizes > 0] = np.transpose(minima_by_permutation)
        return mix64(minima + multipliers)
