"""Incremental loading of star schema tables.

Every source row belongs to a load, and each table tracks its last applied load. Advancing a table to a later load
writes only the records affected by the source rows in between. Incremental loads and a single full load therefore
produce the same rows.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.entities import RECENCY_COLUMNS, Entity
from opslake.functions.sql import literal
from opslake.operators.canonical import filter_valid
from opslake.operators.dedup import newest_valid, split_potential_duplicates
from opslake.operators.frames import (
    to_struct_type,
    with_sql_columns,
    unpivot,
    summarize,
    union_all,
)
from opslake.operators.history import compute_changes, find_revised_keys
from opslake.operators.joins import Keys, KeySet, semi_join, broadcast_if_small
from opslake.operators.keys import EXCLUDED, assign_keys, dimension_changes
from opslake.runtime import map_concurrently, materialize_and_count, observe_metrics
from opslake.sinks.lake import Lake
from opslake.sinks.tables import LoadId, SnapshotTable, UpsertTable, load_name

# Foreign key names and values of a quarantined fact, used to find the fact when a late-arriving parent is loaded.
PENDING_PARENTS = "awaited_parents"
# Timestamp from which a type 2 dimension version applies to facts; null means no lower bound.
EFFECTIVE_FROM = "holds_since"

_NULL_TIMESTAMP = "timestamp(NULL)"


class TableKind(Enum):
    """A table's load strategy. Facts and type 2 dimensions are upserted; the small tables are rewritten in full."""

    TYPE_1 = auto()
    TYPE_2 = auto()
    FACT = auto()
    DERIVED = auto()


@dataclass(frozen=True)
class StarTable:
    """A dimension, fact or mart with one row per ``key``. ``build`` returns the rows to write for one load.

    The sum of ``measure`` is the control total. ``dimensions`` lists the tables that must be loaded first.
    """

    name: str
    kind: TableKind
    schema: str
    key: tuple[str, ...]
    sources: tuple[Entity, ...]
    build: Callable[["Increment"], DataFrame]
    surrogate: str | None = None
    measure: str | None = None
    dimensions: tuple["StarTable", ...] = ()

    @property
    def is_upserted(self) -> bool:
        return self.kind in (TableKind.TYPE_2, TableKind.FACT)

    @property
    def depth(self) -> int:
        return max((dimension.depth + 1 for dimension in self.dimensions), default=0)

    @property
    def control_total(self) -> str:
        return (
            f"coalesce(sum(double({self.measure})), 0)"
            if self.measure
            else "double(NULL)"
        )


@dataclass(frozen=True)
class ParentLookup:
    """The columns to look up from a dimension or from an entity's clean rows. The first column is the join key.

    Type 2 dimension columns include ``holds_since``, and a fact joins to the version in effect at its ``at`` timestamp.
    """

    source: StarTable | Entity
    columns: Sequence[str]
    at: str = _NULL_TIMESTAMP


@dataclass(frozen=True)
class AffectedRows:
    """The clean rows whose facts a load writes. They are materialized and have a ``count``, except in an initial load."""

    rows: DataFrame
    count: int | None = None

    def ids(self, foreign_key: str) -> KeySet | None:
        """Return the foreign key values to filter the parent by, or None in an initial load, which reads all parents."""
        return (
            None
            if self.count is None
            else KeySet.of_stored_ids(self.rows.select(foreign_key), self.count)
        )


@dataclass(frozen=True)
class Warehouse:
    """The star schema in a lake. ``history`` returns an entity's canonical rows with ``is_valid`` and ``load`` columns.

    ``bulky`` lists the large entities whose history is cheaper to scan twice than to shuffle in full.
    """

    lake: Lake
    history: Callable[[Entity], DataFrame]
    bulky: Collection[Entity] = ()

    def stored(self, table: StarTable) -> UpsertTable | SnapshotTable:
        """Return the underlying versioned table, including the internal columns needed only by later loads."""
        if table.is_upserted:
            pending_ddl = (
                f", {PENDING_PARENTS} array<struct<link: string, id: bigint>>"
                if table.kind is TableKind.FACT
                else ""
            )
            schema = f"{table.schema}, {EXCLUDED} string{pending_ddl}"
            return UpsertTable(self.lake, f"warehouse/{table.name}", schema, table.key)
        source_ddl = (
            f", source struct<{_source_schema(table.sources[0])}>"
            if table.kind is TableKind.TYPE_1
            else ""
        )
        return SnapshotTable(
            self.lake, f"warehouse/versions/{table.name}", table.schema + source_ddl
        )

    def read(
        self, table: StarTable, keys: Keys | None = None, as_of: str | None = None
    ) -> DataFrame:
        """Return the table's active rows."""
        df = self.stored(table).read(keys, as_of)
        return (df.where(f"{EXCLUDED} IS NULL") if table.is_upserted else df).select(
            to_struct_type(table.schema).names
        )

    def held(self, table: StarTable) -> DataFrame:
        """Return the facts quarantined for a missing parent, with their ``reject_reasons``."""
        stored_table = self.stored(table)
        is_quarantined = f"{EXCLUDED} IS NOT NULL"
        candidate_keys = (
            stored_table.all_versions().where(is_quarantined).select(*table.key)
            if len(stored_table.loads()) > 1
            else None
        )
        return (
            stored_table.read(candidate_keys)
            .where(is_quarantined)
            .withColumnRenamed(EXCLUDED, "reject_reasons")
            .drop(PENDING_PARENTS)
        )

    def changes(
        self, table: StarTable, after: str | None, key: Sequence[str]
    ) -> DataFrame:
        """Diff the active rows by ``key`` against those as of load ``after``, or against an empty table if it is None."""
        ids = (
            self.stored(table).changes(after).select(table.key[0])
            if after and table.is_upserted
            else None
        )
        return compute_changes(
            self.read(table, ids), self.read(table, ids, as_of=after or ""), key
        )

    def load(self, tables: Iterable[StarTable], load_id: LoadId) -> None:
        """Load the tables and their dimensions up to the given load, in dependency order."""

        def load_table(table: StarTable) -> None:
            stored_table = self.stored(table)
            if not stored_table.has_reached(load_id):
                stored_table.rewrite(
                    load_id,
                    table.build(
                        Increment(
                            self, table, stored_table.last_load(), load_name(load_id)
                        )
                    ),
                )

        tables = resolve_table_dependencies(tables)
        for depth in sorted({table.depth for table in tables}):
            map_concurrently(
                self.lake.spark,
                [table for table in tables if table.depth == depth],
                load_table,
            )

    def expose(self, tables: Iterable[StarTable]) -> None:
        """Publish unversioned copies of the small tables to ``warehouse/`` and of quarantined facts to ``rejected/``."""

        def publish_table(table: StarTable) -> None:
            if table.kind is TableKind.FACT:
                self.lake.replace_table(f"rejected/{table.name}", self.held(table))
            elif not table.is_upserted:
                self.lake.replace_table(f"warehouse/{table.name}", self.read(table))

        map_concurrently(
            self.lake.spark, resolve_table_dependencies(tables), publish_table
        )


def resolve_table_dependencies(tables: Iterable[StarTable]) -> list[StarTable]:
    """Return the tables and all dimensions that they depend on, without duplicates."""
    return list(
        dict.fromkeys(
            dependency
            for table in tables
            for dependency in (*resolve_table_dependencies(table.dimensions), table)
        )
    )


def get_source_entities(tables: Iterable[StarTable]) -> list[Entity]:
    return list(
        dict.fromkeys(
            entity
            for table in resolve_table_dependencies(tables)
            for entity in table.sources
        )
    )


def _source_schema(entity: Entity) -> str:
    """Return the schema of the per-id state that a type 1 dimension stores in order to merge later rows."""
    return f"{entity.versioned_schema}, first_seen date, last_seen date"


@dataclass(frozen=True)
class Increment:
    """One incremental update of a table: the loads after ``since`` (None initially), up to and including ``through``."""

    warehouse: Warehouse
    table: StarTable
    since: str | None
    through: str

    def known(self, entity: Entity, ids: KeySet | None = None) -> DataFrame:
        """Return the rows ingested so far, optionally filtered to the given ids."""
        df = self.warehouse.history(entity).where(f"load <= '{self.through}'")
        return df if ids is None else semi_join(df, ids)

    def delivered(self, entity: Entity) -> DataFrame:
        """Return the rows ingested since the table's last load."""
        df = self.known(entity)
        return df if self.since is None else df.where(f"load > '{self.since}'")

    def clean(self, entity: Entity, ids: KeySet | None = None) -> DataFrame:
        if ids is None and entity in self.warehouse.bulky:
            potential_duplicates_df, unique_df = split_potential_duplicates(
                self.known(entity), entity.key
            )
            return newest_valid(potential_duplicates_df, [entity.key]).union(
                filter_valid(unique_df)
            )
        return newest_valid(self.known(entity, ids), [entity.key])

    def delivered_ids(self, entity: Entity) -> KeySet | None:
        """Return the ids of the new rows to filter reads by, or None in an initial load, which reads everything."""
        return (
            None
            if self.since is None
            else KeySet.of_ids(self.delivered(entity).select(entity.key))
        )

    def parent(self, lookup: ParentLookup, ids: KeySet | None = None) -> DataFrame:
        """Return a parent's lookup columns as of this load."""
        if isinstance(lookup.source, Entity):
            return self.clean(lookup.source, ids).selectExpr(*lookup.columns)
        return self.warehouse.read(lookup.source, ids, self.through).selectExpr(
            *lookup.columns
        )

    def affected(self, entity: Entity, **lookups: ParentLookup) -> AffectedRows:
        """Return the clean rows whose facts must be upserted, given the parent lookup for each foreign key.

        These are new rows, quarantined rows whose parent has arrived, and rows whose parent has changed in a column
        that the fact uses. Only the last case requires a scan of the earlier rows. A changed version of a type 2
        parent does not affect facts from before its effective timestamp.
        """
        if self.since is None:
            return AffectedRows(self.clean(entity).selectExpr(*entity.columns))
        revised_df = union_all(
            with_sql_columns(self._revised(lookup), link=literal(fk))
            for fk, lookup in lookups.items()
        )
        revised_df, observation = observe_metrics(
            revised_df,
            changed_links="collect_set(if(is_first, NULL, link))",
            ids="count(*)",
        )
        revised_parents_df = broadcast_if_small(
            revised_df.selectExpr("link AS parent_link", "id AS parent_id", "since")
        )

        ids_df = self.delivered(entity).select(entity.key)
        if observation.get["ids"]:
            quarantined_df = (
                self.warehouse.stored(self.table)
                .all_versions()
                .where(f"{EXCLUDED} IS NOT NULL")
            )
            references_df = quarantined_df.selectExpr(
                entity.key, f"inline({PENDING_PARENTS})", f"{_NULL_TIMESTAMP} AS moment"
            )
            if changed_fks := sorted(observation.get["changed_links"]):
                references_df = references_df.union(
                    self.earlier_links(entity, {fk: lookups[fk] for fk in changed_fks})
                )
            join_condition = F.expr(
                "link = parent_link AND id = parent_id AND (moment < since) IS NOT TRUE"
            )
            ids_df = ids_df.union(
                references_df.join(
                    revised_parents_df, join_condition, "left_semi"
                ).select(entity.key)
            )
        return AffectedRows(
            *materialize_and_count(
                self.clean(entity, KeySet.of_ids(ids_df)).selectExpr(*entity.columns)
            )
        )

    def earlier_links(
        self, entity: Entity, lookups: Mapping[str, ParentLookup]
    ) -> DataFrame:
        """Unpivot all ingested rows into foreign key name (``link``), value (``id``) and lookup time (``moment``)."""
        projections = [
            {"link": literal(fk), "id": fk, "moment": lookup.at}
            for fk, lookup in lookups.items()
        ]
        return unpivot(self.known(entity), [entity.key], projections)

    def overwritten(self, entity: Entity) -> DataFrame:
        """Return a type 1 dimension's latest valid rows, with surrogate keys and first and last seen dates."""
        surrogate_key = self.table.surrogate
        columns = to_struct_type(entity.versioned_schema).names
        existing_df = (
            self.warehouse.stored(self.table).read().select(surrogate_key, "source.*")
        )
        incoming_df = with_sql_columns(
            filter_valid(self.delivered(entity)),
            first_seen="extract_date",
            last_seen="extract_date",
        )
        merged_df = summarize(
            existing_df.unionByName(incoming_df, allowMissingColumns=True),
            [entity.key],
            newest=f"max_by(struct({', '.join(columns)}), struct({', '.join(RECENCY_COLUMNS)}))",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
            **{surrogate_key: f"max({surrogate_key})"},
        ).select("newest.*", "first_seen", "last_seen", surrogate_key)
        return self._keyed(
            with_sql_columns(
                merged_df, source=f"struct({', '.join(columns)}, first_seen, last_seen)"
            )
        )

    def merged(self, desired_df: DataFrame, ids: KeySet | None = None) -> DataFrame:
        """Return the keyed changes that make a type 2 dimension, or just the given ids, match ``desired_df``."""
        existing_df = self.warehouse.stored(self.table).read(ids)
        return self._keyed(
            dimension_changes(
                desired_df, existing_df, self.table.key, self.table.surrogate
            )
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        stored_table = self.warehouse.stored(self.table)
        keyed_df, last_key = assign_keys(
            df,
            self.table.surrogate,
            self.table.key,
            stored_table.last_note().get("last_key", 0),
        )
        stored_table.note(self.through, last_key=last_key)
        return keyed_df

    def _revised(self, lookup: ParentLookup) -> DataFrame:
        """Return each parent ``id`` whose lookup columns have changed, with ``is_first`` marking new ids.

        A non-null ``since`` means that the parent is unchanged before that timestamp.
        """
        source = lookup.source
        id_column = lookup.columns[0]
        unbounded_exprs = (
            f"{id_column} AS id",
            "is_first",
            f"{_NULL_TIMESTAMP} AS since",
        )
        if isinstance(source, Entity):
            candidates_df = self.known(source, self.delivered_ids(source))
            versions_df = with_sql_columns(
                filter_valid(candidates_df), is_later=f"load > '{self.since}'"
            )
            return find_revised_keys(
                versions_df, [id_column], lookup.columns, RECENCY_COLUMNS
            ).selectExpr(*unbounded_exprs)
        versions_df = self.warehouse.stored(source).versions_since(self.since)
        if source.kind is TableKind.TYPE_1:
            return find_revised_keys(
                versions_df, source.key, lookup.columns, ["load"]
            ).selectExpr(*unbounded_exprs)
        candidates_df = semi_join(
            versions_df, KeySet.of_ids(versions_df.where("is_later").select(id_column))
        )
        revised_df = find_revised_keys(
            candidates_df, source.key, [*lookup.columns, EXCLUDED], ["load"]
        )
        # A new first version of an existing id also renumbers or soft-deletes the previous first version.
        first_version_changed = f"any(new.{EFFECTIVE_FROM} IS NULL)"
        return summarize(
            revised_df,
            [id_column],
            is_first=f"every(is_first) AND {first_version_changed}",
            since=f"if({first_version_changed}, NULL, min(new.{EFFECTIVE_FROM}))",
        ).withColumnRenamed(id_column, "id")
