"""Skew-tolerant window functions over groups of any size.

A standard window sends a whole group to one task. Here oversized groups are range-partitioned into
consecutive slices. Each slice is windowed independently, and then combined with a carry value that
aggregates the preceding or following slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.sql import is_in
from opslake.operators.frames import with_sql_columns, summarize
from opslake.runtime import materialize, materialize_and_count

ROWS_PER_SLICE_SETTING = "spark.opslake.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000

# At this limit the slice size grows instead of the slice count, which bounds every collect and broadcast here.
MAX_SLICES = 65_536
# Group sizes are counted per hash bucket. A bucket without skew holds far fewer rows than a slice.
_BUCKETS = 8 * MAX_SLICES

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, sorted ascending by ``order`` (nulls first). The sort key should be unique within a group."""

    group: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Materialize ``df`` and slice the oversized groups. If ``group_by`` is empty, all rows form one group."""
        return cls.of_stored(*materialize_and_count(df), group_by, order_by)

    @classmethod
    def of_stored(
        cls,
        df: DataFrame,
        row_count: int,
        group_by: Sequence[str],
        order_by: Sequence[str],
    ) -> Self:
        """Slice the oversized groups of a DataFrame that is cheap to re-read and has a known ``row_count``."""
        # Without group keys the bucket is always 0. Spark would treat a literal key as an unpartitioned window.
        df = with_sql_columns(
            df,
            _bucket=f"pmod(hash({', '.join(group_by or order_by)}), {_BUCKETS if group_by else 1})",
        )
        groups = cls(tuple(group_by) or ("_bucket",), tuple(order_by), df)

        configured_rows = int(
            df.sparkSession.conf.get(
                ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)
            )
        )
        rows_per_slice = max(configured_rows, math.ceil(row_count / MAX_SLICES))
        if row_count <= rows_per_slice:
            return groups
        skewed_buckets = dict(
            df.groupBy("_bucket").count().where(f"count > {rows_per_slice}").collect()
        )
        if not skewed_buckets:
            return groups

        is_skewed = is_in("_bucket", skewed_buckets)
        parallelism = min(df.sparkSession.sparkContext.defaultParallelism, MAX_SLICES)
        num_slices = max(
            math.ceil(sum(skewed_buckets.values()) / rows_per_slice), parallelism
        )
        partitioned = df.where(is_skewed).repartitionByRange(
            num_slices, *group_by, *order_by
        )
        # Range bounds can differ between evaluations, so materialize the slice IDs before using them.
        sliced = materialize(
            with_sql_columns(partitioned, _slice="spark_partition_id()")
        ).repartitionById(num_slices, "_slice")
        return replace(groups, whole=df.where(f"NOT {is_skewed}"), sliced=sliced)

    def with_position(self, output_column: str) -> Self:
        """Add the 1-based row number within each group."""
        return self._with_window(
            output_column,
            within=lambda window: f"bigint(row_number() OVER ({window}))",
            per_slice="count(*)",
            across="sum(_summary)",
            combined=f"{output_column} + coalesce(_carry, 0)",
        )

    def with_previous(self, output_column: str, value: str) -> Self:
        """Add the nearest non-null ``value`` among the group's preceding rows."""
        return self._with_nearest(output_column, value, "max_by", "ASC")

    def with_next(self, output_column: str, value: str) -> Self:
        """Add the nearest non-null ``value`` among the group's following rows."""
        return self._with_nearest(output_column, value, "min_by", "DESC")

    def with_greatest_before(self, output_column: str, value: str) -> Self:
        """Add the maximum ``value`` among the group's preceding rows."""
        return self._with_window(
            output_column,
            within=lambda window: f"max({value}) OVER ({window} {_PRECEDING_ROWS_FRAME})",
            per_slice=f"max({value})",
            across="max(_summary)",
            combined=f"greatest({output_column}, _carry)",
        )

    def where(self, condition: str) -> Self:
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        df = (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop("_slice"))
        )
        return df.drop("_bucket")

    def _with_nearest(
        self, output_column: str, value: str, agg_func: str, direction: str
    ) -> Self:
        return self._with_window(
            output_column,
            within=lambda window: f"last({value}, true) OVER ({window} {_PRECEDING_ROWS_FRAME})",
            per_slice=f"{agg_func}({value}, struct({', '.join(self.order)})) FILTER (WHERE {value} IS NOT NULL)",
            across="last(_summary, true)",
            combined=f"coalesce({output_column}, _carry)",
            direction=direction,
        )

    def _with_window(
        self,
        output_column: str,
        within: Callable[[str], str],
        per_slice: str,
        across: str,
        combined: str,
        direction: str = "ASC",
    ) -> Self:
        """Evaluate the window expression built by ``within`` per group or slice.

        For sliced groups, ``per_slice`` computes each slice's ``_summary``, ``across`` aggregates the summaries
        of the preceding slices into its ``_carry``, and ``combined`` merges that with the slice's own result.
        """

        def window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
            return f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(f'{column} {direction}' for column in order_by)}"

        unsliced = with_sql_columns(
            self.whole, **{output_column: within(window_spec(self.group, self.order))}
        )
        if self.sliced is None:
            return replace(self, whole=unsliced)

        slice_columns = (*self.group, "_slice")
        slice_key = f"struct({', '.join(slice_columns)})"
        carry_expr = f"{across} OVER ({window_spec(self.group, ['_slice'])} {_PRECEDING_ROWS_FRAME})"
        # Only the group that continues from the adjacent slice has a carry, so at most MAX_SLICES rows are broadcast.
        carries = (
            summarize(self.sliced, slice_columns, _summary=per_slice)
            .selectExpr(f"{slice_key} AS _piece", f"{carry_expr} AS _carry")
            .where("_carry IS NOT NULL")
        )
        windowed = with_sql_columns(
            self.sliced,
            **{output_column: within(window_spec(slice_columns, self.order))},
        )
        joined = windowed.join(
            F.broadcast(materialize(carries)), F.expr(f"_piece = {slice_key}"), "left"
        )
        return replace(
            self,
            whole=unsliced,
            sliced=with_sql_columns(joined, **{output_column: combined}).drop(
                "_piece", "_carry"
            ),
        )


def with_position(
    df: DataFrame, output_column: str, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a bigint ``row_number`` over groups of any size, or over the whole table if ``group_by`` is empty."""
    return OrderedGroups.of(df, group_by, order_by).with_position(output_column).rows()
