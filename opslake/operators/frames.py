"""Common DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opslake.functions.sql import struct_array, labels


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be optimized away."""
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in to_struct_type(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_sql_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def summarize(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the named columns and compute SQL aggregates."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    )


def explode_conditions(
    rows: DataFrame, label_column: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's label in ``label_column``."""
    labelled = rows.selectExpr("*", f"explode({labels(conditions)}) AS {label_column}")
    return labelled.where(f"{label_column} IS NOT NULL")


def unpivot(
    rows: DataFrame, id_columns: Sequence[str], projections: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Unpivot each row into one row per projection. All projections must map the same output names to SQL."""
    return rows.selectExpr(*id_columns, f"inline({struct_array(projections)})")


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns, such as parsed values, without predicate pushdown.

    Spark pushes a regular filter below the projection by inlining the column expressions, so each value would
    be parsed several times. Exploding zero or one elements filters the same rows but is not pushed down.
    """
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def filter_or_keep_all(rows: DataFrame, condition: str) -> DataFrame:
    """Return the rows matching ``condition``, or all rows if none match."""
    no_matches = rows.selectExpr(f"count_if({condition}) = 0").scalar()
    return rows.where(F.expr(condition) | no_matches)
