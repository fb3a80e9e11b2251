"""Convert entities between source and canonical schemas, and validate rows against their data contracts."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from opslake.entities import LINEAGE_COLUMNS, Entity, Field
from opslake.functions.readings import FLAG
from opslake.functions.sql import concat_matching_labels, is_in, quoted
from opslake.operators.frames import filter_without_pushdown


class ContractError(ValueError):
    """Raised when a table's columns do not match its entity's schema."""


def is_missing(field: Field) -> str:
    return "false" if field.optional else f"({field.name} IS NULL)"


def is_out_of_domain(field: Field) -> str:
    return f"({is_in(field.name, field.domain)} IS FALSE)" if field.domain else "false"


def violation_conditions(entity: Entity) -> dict[str, str]:
    """Map each canonical column to a SQL predicate that is true when its value is invalid."""
    return {
        field.name: f"({is_missing(field)} OR {is_out_of_domain(field)})"
        for field in entity.fields
    }


def is_valid(entity: Entity) -> str:
    return f"(NOT ({' OR '.join(violation_conditions(entity).values())}))"


def reject_reasons(entity: Entity) -> str:
    """Build a SQL expression that lists a canonical row's invalid columns, or is null for a valid row."""
    return concat_matching_labels(violation_conditions(entity))


def to_canonical(
    raw_df: DataFrame, entity: Entity, keep: Iterable[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Parse raw rows into typed canonical columns, followed by ``keep`` (SQL over the raw row) and ``is_valid``."""
    field_exprs = [f"{field.from_stored} AS {field.name}" for field in entity.fields]
    return raw_df.selectExpr(*field_exprs, *keep).selectExpr(
        "*", f"{is_valid(entity)} AS is_valid"
    )


def filter_valid(canonical_df: DataFrame) -> DataFrame:
    return filter_without_pushdown(canonical_df, "is_valid").drop("is_valid")


def split_accepted_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) by ``reject_reasons``, dropping that column from the accepted rows."""
    return df.where("reject_reasons IS NULL").drop("reject_reasons"), df.where(
        "reject_reasons IS NOT NULL"
    )


def rename_source_columns(source_df: DataFrame, entity: Entity) -> DataFrame:
    """Rename an extract's columns to their canonical names. Values, lineage and extra columns are unchanged."""
    return source_df.withColumnsRenamed(
        {field.wire: field.name for field in entity.fields}
    )


def from_source_format(source_df: DataFrame, entity: Entity) -> DataFrame:
    """Convert an extract to typed canonical columns, followed by lineage and extra columns."""
    renamed_df = rename_source_columns(source_df, entity)
    extra_columns = _extra_columns(renamed_df, entity)
    dtypes = dict(renamed_df.dtypes)
    field_exprs = [
        f"{field.reading.read(field.name, dtypes[field.name])} AS {field.name}"
        for field in entity.fields
    ]
    return renamed_df.selectExpr(*field_exprs, *map(quoted, extra_columns))


def to_source_format(df: DataFrame, entity: Entity) -> DataFrame:
    """Convert canonical rows to the source format: source column names in order, flags as Y/N, extra columns last."""
    extra_columns = _extra_columns(df, entity)
    field_exprs = [
        f"{_to_source_value(field)} AS {field.wire}" for field in entity.fields
    ]
    return df.selectExpr(*field_exprs, *map(quoted, extra_columns))


def enforce_schema(df: DataFrame, entity: Entity) -> DataFrame:
    """Reorder and cast columns to match the contract. Raise ``ContractError`` on missing or extra columns."""
    if extra_columns := _extra_columns(df, entity):
        raise ContractError(
            f"{entity.name} has columns outside its contract: {', '.join(extra_columns)}"
        )
    return df.selectExpr(
        *(
            f"cast({field.name} AS {field.reading.sql_type}) AS {field.name}"
            for field in entity.fields
        )
    )


def require_columns(df: DataFrame, entity: Entity) -> None:
    """Raise ``ContractError`` if any canonical column is missing."""
    if missing_columns := [
        column for column in entity.columns if column not in df.columns
    ]:
        raise ContractError(
            f"{entity.name} lacks columns: {', '.join(missing_columns)}"
        )


def _extra_columns(df: DataFrame, entity: Entity) -> list[str]:
    """Check that all canonical columns are present, and return any additional columns."""
    require_columns(df, entity)
    return [column for column in df.columns if column not in entity.columns]


def _to_source_value(field: Field) -> str:
    if field.reading is FLAG:
        return f"CASE {field.name} WHEN true THEN 'Y' WHEN false THEN 'N' END"
    return field.name
