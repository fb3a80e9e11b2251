"""Exact-size sampling."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from opslake.operators.frames import with_sql_columns
from opslake.operators.ordering import with_position
from opslake.runtime import materialize

_BAND_BITS = 10


def sample_exact_fraction(
    df: DataFrame, fraction: Fraction, hash_column: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Return ``fraction`` of the rows (rounded down), taking those with the lowest ``hash_column`` values.

    Hashes must be in [0, 2^32). A histogram of at most 1,024 bands locates the cutoff, so only one band is sorted.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {fraction}")
    banded = materialize(
        with_sql_columns(df, _band=f"shiftright({hash_column}, {32 - _BAND_BITS})")
    )
    histogram = sorted(banded.groupBy("_band").count().collect())
    remaining = math.floor(fraction * sum(size for _band, size in histogram))
    for band, size in histogram:
        if remaining < size:
            cutoff_rows = with_position(
                banded.where(f"_band = {band}"),
                "_position",
                [],
                [hash_column, *tiebreak],
            )
            cutoff_sample = cutoff_rows.where(f"_position <= {remaining}").drop(
                "_position"
            )
            return (
                banded.where(f"_band < {band}").unionByName(cutoff_sample).drop("_band")
            )
        remaining -= size
    return banded.drop("_band")
