"""Split a corpus into equal-sized shards, stratified by source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.columns import uniform, unique_column_name
from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.joins import semi_join, broadcast_if_small, lookup_join
from opslake.runtime import observe_metrics, stage

# Ranks are computed within ranges of about this many rows, so no task has to sort an entire source.
ROWS_PER_RANGE = 100_000
MIN_RANGES = 2048
# Maximum number of copies of the same row handled by one task.
COPIES_PER_TASK = 10_000


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both zero-based and contiguous.

    Rows are ranked within each source in a random order set by ``seed``. Sorting by rank as a fraction of source
    size interleaves the sources evenly, and the result is split into ``n_shards`` contiguous ranges. Shard sizes
    differ by at most one row, and every shard and range of slots preserves the corpus's source distribution.

    The result is independent of input order and partitioning. Null is treated as a separate source. Duplicate
    rows each get their own slot. With fewer rows than shards, some shards stay empty. Ranking shuffles only keys;
    the texts are shuffled once.
    """
    docs = docs.drop("shard", "slot")
    key = unique_column_name(docs, "row_key")
    keyed_docs = docs.withColumn(key, _row_key(docs))
    keys = keyed_docs.selectExpr(f"{key} AS row_key", "struct(source) AS stratum")
    key_counts = summarize(keys, keys.columns, copies="count(*)")
    key_counts, metrics = observe_metrics(
        key_counts,
        row_count="coalesce(sum(copies), 1)",
        most_copies="coalesce(max(copies), 0)",
    )
    slots = _compute_shard_slots(
        stage(key_counts), metrics.get["row_count"], n_shards, seed
    ).withColumnRenamed("row_key", key)

    within_copy_limit = F.col("copy") < COPIES_PER_TASK
    sharded_docs = keyed_docs.dropDuplicates([key]).join(
        slots.where(within_copy_limit).drop("copy"), key
    )
    if metrics.get["most_copies"] > COPIES_PER_TASK:
        overflow_slots = stage(slots.where(~within_copy_limit).drop("copy"))
        hot_key_docs = semi_join(keyed_docs, overflow_slots.select(key)).dropDuplicates(
            [key]
        )
        sharded_docs = sharded_docs.unionByName(
            lookup_join(overflow_slots, hot_key_docs, key, "inner")
        )
    return sharded_docs.drop(key)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to ``shard=<n>`` partitions. Reading files in name order yields slot order."""
    sorted_docs = (
        stage(sharded_docs)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _row_key(docs: DataFrame) -> Column:
    """Build a key from ``doc_id`` and a hash of all columns, so that only identical rows share a key."""
    string_columns = [
        F.col(f"`{name.replace('`', '``')}`").cast("string") for name in docs.columns
    ]
    content_hash = F.xxhash64(
        *string_columns, *(column.isNull() for column in string_columns)
    )
    # Match the key's type after staging. A type mismatch would make the join shuffle the texts a second time.
    return F.struct("doc_id", content_hash).cast(
        "struct<doc_id: bigint, content: bigint>"
    )


def _compute_shard_slots(
    key_counts: DataFrame, total: int, n_shards: int, seed: int
) -> DataFrame:
    """Compute the shard and slot for each ``copy`` of each ``row_key``."""
    n_ranges = max(total // ROWS_PER_RANGE, MIN_RANGES)
    rows = (
        key_counts.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {COPIES_PER_TASK})) AS first_copy"
        )
        .repartition("row_key", "first_copy")
        .selectExpr(
            "*",
            f"explode(sequence(first_copy, least(first_copy + {COPIES_PER_TASK}, copies) - 1)) AS copy",
        )
        .select(
            "row_key",
            "copy",
            "stratum",
            uniform(seed, "row_key", "copy").alias("fraction"),
        )
    )
    stratum_sizes = broadcast_if_small(
        summarize(key_counts, ["stratum"], stratum_rows="sum(copies)")
    )
    ranked = _rank_within_groups(rows, ["stratum"], n_ranges).join(
        stratum_sizes, "stratum"
    )
    # Give each source a random offset; otherwise all small sources would end up in the middle shard.
    fraction = (F.col("rank") + uniform(seed, "stratum")) / F.col("stratum_rows")
    interleaved = _rank_within_groups(
        stage(ranked.select("row_key", "copy", fraction.alias("fraction"))),
        [],
        n_ranges,
    )
    sharded = with_sql_columns(
        interleaved, shard=f"int(rank * {n_shards} DIV {total}L)"
    )
    return sharded.selectExpr(
        "row_key",
        "copy",
        "shard",
        f"rank - (shard * {total}L + {n_shards - 1}) DIV {n_shards} AS slot",
    )


def _rank_within_groups(
    rows: DataFrame, group_by: Sequence[str], n_ranges: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by ``fraction``, which must be uniform over [0, 1)."""
    range_keys = [*group_by, "fraction_range"]
    rows = with_sql_columns(rows, fraction_range=f"floor(fraction * {n_ranges})")
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_by).orderBy("fraction_range")
    ) - F.col("count")
    range_offsets = (
        rows.groupBy(*range_keys)
        .count()
        .select(*range_keys, preceding_count.alias("start"))
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy(*range_keys).orderBy("fraction", "row_key", "copy")
    )
    return rows.join(range_offsets, range_keys).withColumn(
        "rank", F.col("start") + rank_in_range - 1
    )
