"""Child-to-parent joins that tolerate skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.ordering import OrderedGroups
from opslake.runtime import materialize, materialize_and_count, observe_metrics

MAX_BROADCAST_KEY_BYTES = 64 * 2**20
# Upper bound on the size of a bigint in a broadcast hash table.
_ID_BYTES = 56
# Number of 64-bit words per Bloom filter. Fits within the broadcast limit and suits about ten million ids.
FILTER_WORDS = 2**20

# Up to this many history entries per key, comparing a row with all of them is cheaper than sorting the rows.
SHORT_HISTORY = 16

_UNLIMITED_PARTITIONS = 2**31 - 1


def lookup_join(
    rows: DataFrame, parents: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``parents``, which must have one row per join key.

    Adaptive query execution broadcasts the parents if they are small, and otherwise splits skewed partitions.
    Splitting requires both sides to be shuffled for this join, but deduplicated parents are already partitioned
    by key. The ``coalesce`` merges no partitions; it only makes Spark discard the known partitioning.
    """
    return rows.join(parents.coalesce(_UNLIMITED_PARTITIONS), on, how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    The hint avoids shuffling the other side. Without it, Spark would learn the size only after starting to
    shuffle both. Larger inputs fall back to a shuffle join, where Spark can split skewed partitions.
    """
    rows, is_small = _materialize_and_check_size(rows)
    return F.broadcast(rows) if is_small else rows


def _materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    row_bytes = f"octet_length(string(struct({', '.join(rows.columns)}))) + {24 + 8 * len(rows.columns)}"
    rows, metrics = observe_metrics(rows, bytes=f"coalesce(sum({row_bytes}), 0)")
    return materialize(rows), metrics.get["bytes"] <= MAX_BROADCAST_KEY_BYTES


@dataclass(frozen=True)
class IdBloomFilter:
    """A Bloom filter of the ids in a bigint ``column``, stored as a table that is always small enough to broadcast.

    It has no false negatives. The false positive rate grows with the number of ids.
    """

    column: str
    words: DataFrame

    @classmethod
    def of(cls, ids: DataFrame) -> Self:
        (column,) = ids.columns
        return cls(
            column,
            materialize(
                summarize(cls._hashed(ids, column), ["_word"], _marks="bit_or(_bits)")
            ),
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into (possible matches, definite non-matches) without a shuffle."""
        joined = self._hashed(rows, self.column).join(
            F.broadcast(self.words), "_word", "left"
        )
        might_contain = F.expr("(coalesce(_marks, 0) & _bits) = _bits")
        return joined.where(might_contain).select(rows.columns), joined.where(
            ~might_contain
        ).select(rows.columns)

    @staticmethod
    def _hashed(rows: DataFrame, column: str) -> DataFrame:
        hash_expr = f"xxhash64(bigint({column}))"
        bit_masks = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
            for offset in (40, 46, 52)
        )
        return with_sql_columns(
            rows,
            _word=f"pmod({hash_expr}, {FILTER_WORDS})",
            _bits=" | ".join(bit_masks),
        )


@dataclass(frozen=True)
class KeySet:
    """Materialized join keys, reusable across semi joins, with a broadcast hint if the set is known to be small.

    Id sets too large to broadcast are deduplicated and get a Bloom ``prefilter``, which drops most non-matching
    rows before the shuffle.
    """

    rows: DataFrame
    prefilter: IdBloomFilter | None = None

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Build a key set from keys of any type, removing duplicates."""
        return cls(broadcast_if_small(keys.distinct()))

    @classmethod
    def of_ids(cls, ids: DataFrame) -> Self:
        """Build a key set from a bigint column, shuffling to deduplicate only if it is too large to broadcast."""
        return cls.of_stored_ids(*materialize_and_count(ids))

    @classmethod
    def of_stored_ids(cls, ids: DataFrame, count: int) -> Self:
        """Like ``of_ids``, for ids that are cheap to rescan. Estimates their size from ``count`` without a job."""
        if count * _ID_BYTES <= MAX_BROADCAST_KEY_BYTES:
            return cls(F.broadcast(ids))
        ids, is_small = _materialize_and_check_size(ids.distinct())
        return cls(F.broadcast(ids)) if is_small else cls(ids, IdBloomFilter.of(ids))


Keys = DataFrame | KeySet


def semi_join(rows: DataFrame, keys: Keys) -> DataFrame:
    """Semi join ``rows`` on all columns of ``keys``, avoiding a shuffle if the keys are small enough to broadcast."""
    key_set = keys if isinstance(keys, KeySet) else KeySet.of(keys)
    if key_set.prefilter is None:
        return rows.join(key_set.rows, key_set.rows.columns, "left_semi")
    # Use an inner join: Spark would push a semi join, and its shuffle, below the Bloom filter.
    candidates, _non_matches = key_set.prefilter.split(rows)
    return lookup_join(candidates, key_set.rows, key_set.rows.columns, "inner").select(
        rows.columns
    )


def filter_new_keys(rows: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is not in ``history``, which is semi joined first so it is scanned but not shuffled."""
    return rows.join(semi_join(history.select(key), rows.select(key)), key, "left_anti")


def with_membership_flag(
    rows: DataFrame, flag_column: str, keys: DataFrame
) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``keys``, joining on all columns of ``keys``."""
    flagged = lookup_join(
        rows, keys.distinct().selectExpr("*", f"true AS {flag_column}"), keys.columns
    )
    return flagged.fillna(False, [flag_column])


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    on: str,
    *,
    at: str,
    since: str,
    values: Sequence[str],
    strictly_before: bool = False,
    tiebreak: str = "0",
) -> DataFrame:
    """Join each row to the ``values`` of its key's latest history entry with ``since`` at or before ``at``.

    ``at`` must not be null; a null ``since`` means the entry has no lower time bound. Entries with the same
    timestamp are resolved by the highest ``tiebreak``, an integer expression. Unmatched rows get nulls.
    """
    entries = history.where(f"{on} IS NOT NULL").selectExpr(
        f"{on} AS _key",
        f"{since} AS _moment",
        f"bigint({tiebreak}) AS _tie",
        f"struct({', '.join(values)}) AS _entry",
    )
    entries = materialize(entries)
    all_histories_short = (
        entries.groupBy("_key").count().where(f"count > {SHORT_HISTORY}").isEmpty()
    )
    join_strategy = _match_by_interval if all_histories_short else _match_by_timeline
    return join_strategy(rows, entries, on, at, strictly_before).selectExpr(
        *rows.columns, "_match.*"
    )


def _match_by_interval(
    rows: DataFrame, entries: DataFrame, on: str, at: str, strictly_before: bool
) -> DataFrame:
    """Range join each row against all validity intervals of its key, without materializing or sorting the rows."""
    intervals = entries.selectExpr(
        "_key",
        "_moment",
        "_entry AS _match",
        "lead(struct(_moment)) OVER (PARTITION BY _key ORDER BY _moment, _tie) AS _next",
    )
    after_cutoff = f"{'>=' if strictly_before else '>'} {at}"
    in_interval = f"(_moment {after_cutoff}) IS NOT TRUE AND (_next IS NULL OR _next._moment {after_cutoff})"
    return lookup_join(rows, intervals, F.expr(f"{on} = _key AND {in_interval}"))


def _match_by_timeline(
    rows: DataFrame, entries: DataFrame, on: str, at: str, strictly_before: bool
) -> DataFrame:
    """Union both sides and forward-fill entries per key, so cost scales with the sum of the sizes, not the product."""
    entry_order, row_order = (1, 0) if strictly_before else (0, 1)
    # The hash tiebreaker allows large groups of rows with the same key and timestamp to be split across slices.
    probes = rows.selectExpr(
        "*",
        f"{on} AS _key",
        f"{at} AS _moment",
        f"{row_order} AS _turn",
        "xxhash64(*) AS _tie",
    )
    timeline = probes.unionByName(
        entries.selectExpr("*", f"{entry_order} AS _turn"), allowMissingColumns=True
    )
    ordered = OrderedGroups.of(timeline, ["_key"], ["_moment", "_turn", "_tie"])
    return (
        ordered.with_previous("_match", "_entry").where(f"_turn = {row_order}").rows()
    )
