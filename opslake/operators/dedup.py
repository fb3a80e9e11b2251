"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from opslake.entities import RECENCY_COLUMNS
from opslake.operators.canonical import filter_valid
from opslake.operators.frames import summarize
from opslake.operators.joins import IdBloomFilter


def newest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` descending with nulls last.

    Spark runs the ``row_number`` filter as a window group limit on both sides of the shuffle. Each input task
    emits one row per key, so no single task receives all duplicates of a hot key. Unlike ``max_by`` over a
    struct, this also allows column pruning.
    """
    order_clause = ", ".join(f"{column} DESC" for column in order_by)
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause})"
    )
    return df.selectExpr("*", f"{rank_expr} AS _rank").where("_rank = 1").drop("_rank")


def newest_valid(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest valid canonical row per key."""
    return newest(filter_valid(df), keys)


def split_potential_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (possibly duplicated, definitely unique) by their bigint ``key``.

    Only the first group needs a shuffle to deduplicate. The split itself shuffles only keys, which is worthwhile
    for wide rows that are cheap to rescan.
    """
    duplicate_keys = summarize(df, [key], copies="count(*)").where("copies > 1")
    return IdBloomFilter.of(duplicate_keys.select(key)).split(df)


def find_uniqueness_violations(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Find non-null values of ``columns`` shared by more than one distinct ``id_column`` value.

    Returns the columns with ``row_count`` and ``first_id``, the minimum id.
    """
    non_null_df = df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))
    groups = summarize(
        non_null_df,
        columns,
        row_count="count(*)",
        first_id=f"min({id_column})",
        last_id=f"max({id_column})",
    )
    return groups.where("first_id < last_id").drop("last_id")
