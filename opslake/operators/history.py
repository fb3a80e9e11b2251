"""Change detection and slowly changing dimension (SCD) Type 2 history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from opslake.entities import RECENCY_COLUMNS
from opslake.functions.sql import literal
from opslake.operators.dedup import newest_valid
from opslake.operators.frames import with_sql_columns, unpivot, summarize
from opslake.operators.ordering import OrderedGroups

RETRACTED = "is_retracted"


def compare_with_stored(updates: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Add the matching ``stored`` row as a struct and an ``is_newer`` flag to each update.

    Both inputs must have one row per key. An update with no stored row counts as newer; a tie does not.
    """
    joined = updates.join(stored.selectExpr(key, "struct(*) AS stored"), key, "left")
    update_recency = ", ".join(RECENCY_COLUMNS)
    stored_recency = ", ".join(f"stored.{column}" for column in RECENCY_COLUMNS)
    return with_sql_columns(
        joined,
        is_newer=f"stored IS NULL OR struct({update_recency}) > struct({stored_recency})",
    )


def find_revised_keys(
    versions: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Find keys whose latest ``values`` are changed by the versions flagged ``is_later``.

    ``new`` holds the current values, and ``is_first`` flags keys with no previous version.
    """
    latest_expr = f"max_by(struct({', '.join(values)}), struct({', '.join(order_by)}))"
    states = summarize(
        versions,
        keys,
        new=latest_expr,
        old=f"{latest_expr} FILTER (WHERE NOT is_later)",
    )
    return states.where("new IS DISTINCT FROM old").selectExpr(
        *keys, "new", "old IS NULL AS is_first"
    )


def compute_changes(new: DataFrame, old: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows inserted, updated or deleted between two snapshots. Deleted rows are flagged ``is_retracted``."""
    joined = new.selectExpr(*keys, "struct(*) AS new").join(
        old.selectExpr(*keys, "struct(*) AS old"), list(keys), "full"
    )
    changes = with_sql_columns(
        joined.where("new IS DISTINCT FROM old"), row="coalesce(new, old)"
    )
    return changes.selectExpr("row.*", f"new IS NULL AS {RETRACTED}")


def build_scd2_history(
    df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from canonical rows, ordered by ``updated_at`` regardless of arrival time.

    A valid row opens a version if it differs from the previous row in any tracked column. Returns the key,
    ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` (exclusive) and ``is_current``.
    """
    deduplicated = newest_valid(df, [key, "updated_at"])
    states = deduplicated.selectExpr(
        key, "updated_at", f"struct({', '.join(tracked_columns)}) AS state"
    )
    versions = (
        OrderedGroups.of(states, [key], ["updated_at"])
        .with_previous("previous_state", "state")
        .where("state IS DISTINCT FROM previous_state")
        .with_position("position")
        .with_next("valid_to", "updated_at")
    )
    return versions.rows().selectExpr(
        key,
        "int(position) AS version_no",
        "state.*",
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def build_scd2_upserts(
    open_versions: DataFrame,
    updates: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    load_date: date,
) -> DataFrame:
    """Build the SCD Type 2 rows to upsert for ``load_date``: the versions it closes and those it opens.

    An open version's recency columns are refreshed by every newer update, even if no tracked column changed.
    This lets later loads detect stale, redelivered records.
    """
    newer_updates = compare_with_stored(updates, open_versions, key).where("is_newer")
    has_changes = " OR ".join(
        f"{column} IS DISTINCT FROM stored.{column}" for column in tracked_columns
    )
    closed_row = {
        "version_no": "if(opens, stored.version_no, NULL)",
        **{
            column: f"stored.{column}"
            for column in (*tracked_columns, *RECENCY_COLUMNS)
        },
        "valid_from": "stored.valid_from",
        "valid_to": literal(load_date),
    }
    open_row = {
        "version_no": "coalesce(stored.version_no, 0) + int(opens)",
        **{column: column for column in (*tracked_columns, *RECENCY_COLUMNS)},
        "valid_from": f"if(opens, {literal(load_date)}, stored.valid_from)",
        "valid_to": "date(NULL)",
    }
    upserts = unpivot(
        with_sql_columns(newer_updates, opens=f"stored IS NULL OR {has_changes}"),
        [key],
        [closed_row, open_row],
    )
    return upserts.where("version_no IS NOT NULL")
