"""Tests for distributed operators against brute-force Python reference implementations."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest

from opslake.entities import ENTITIES, ROUTES, get_dependency_levels
from opslake.operators import joins
from opslake.operators.canonical import (
    ContractError,
    enforce_schema,
    from_source_format,
    to_source_format,
)
from opslake.operators.frames import filter_or_keep_all
from opslake.operators.graph import connected_components, find_shortest_paths
from opslake.operators.joins import as_of_join
from opslake.operators.ordering import OrderedGroups, with_position
from opslake.operators.sampling import sample_exact_fraction
from opslake.sources.raw import RawZone
from tests.comparison import assert_rows


@pytest.fixture(params=["whole", "sliced"])
def either_way(request) -> None:
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


def random_skewed_key(rng: random.Random) -> int | None:
    return rng.choice([1, 1, 1, None, rng.randrange(60)])


def test_dependency_levels_order_parents_before_children():
    levels = {
        entity.name: level
        for level, entities in enumerate(get_dependency_levels())
        for entity in entities
    }
    dependencies = [
        (field.parent, entity.name)
        for entity in ENTITIES
        for field in entity.foreign_keys
    ]
    assert len(levels) == 10 and len(dependencies) == 16
    assert all(levels[parent] < levels[child] for parent, child in dependencies)


def test_source_format_uses_yn_flags_and_puts_extra_columns_last(spark, awkward_data):
    routes_df = (
        RawZone(spark, awkward_data)
        .clean(ROUTES)
        .selectExpr("'x' AS `odd.name`", *reversed(ROUTES.columns))
    )
    source_df = to_source_format(routes_df, ROUTES)
    assert source_df.columns == [*ROUTES.wire_names[:-4], "odd.name"]
    assert_rows(source_df.select("INTL_FLAG").distinct(), [("N",), ("Y",)])
    assert_rows(
        from_source_format(source_df, ROUTES),
        routes_df.selectExpr(*ROUTES.columns, "`odd.name`"),
    )


def test_enforce_schema_reorders_columns_and_rejects_extra_or_missing(
    spark, awkward_data
):
    routes_df = RawZone(spark, awkward_data).clean(ROUTES)
    assert (
        enforce_schema(routes_df.select(*reversed(ROUTES.columns)), ROUTES).columns
        == ROUTES.columns
    )
    with pytest.raises(ContractError, match="batch_id"):
        enforce_schema(routes_df, ROUTES)
    with pytest.raises(ContractError, match="lacks columns: route_id"):
        enforce_schema(routes_df.select(*ROUTES.columns[1:]), ROUTES)


def test_filter_or_keep_all(spark):
    assert_rows(filter_or_keep_all(spark.range(3), "id > 1"), [(2,)])
    assert_rows(filter_or_keep_all(spark.range(3), "id > 5"), [(0,), (1,), (2,)])


def test_windows_over_ordered_groups(spark, either_way):
    rng = random.Random(5)
    # Values are sparse enough that some slices are all null, so forward and backward fill must skip them.
    rows = [
        (random_skewed_key(rng), seq, seq if rng.random() < 0.08 else None)
        for seq in rng.sample(range(999), 400)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)

    def get_first_non_null(window_rows: list[tuple]) -> int | None:
        return next((value for *_, value in window_rows if value is not None), None)

    expected = [
        (
            *row,
            index + 1,
            get_first_non_null(group[:index][::-1]),
            get_first_non_null(group[index + 1 :]),
        )
        for group in groups.values()
        for index, row in enumerate(group)
    ]
    ordered = OrderedGroups.of(
        spark.createDataFrame(rows, "key int, turn int, value int"), ["key"], ["turn"]
    )
    assert_rows(
        ordered.with_position("n")
        .with_previous("a", "value")
        .with_next("b", "value")
        .rows(),
        expected,
    )


def test_only_skewed_groups_are_split_into_balanced_slices(spark, tiny_slices):
    ordered = OrderedGroups.of(
        spark.range(360).selectExpr("if(id < 120, -1, id) AS key", "id"),
        ["key"],
        ["id"],
    )
    sizes = [
        size for _slice, size in ordered.sliced.groupBy("_slice").count().collect()
    ]
    assert sum(sizes) == 120 and max(sizes) <= 24


def test_global_row_numbers_follow_code_point_order(spark, either_way):
    texts = [f"{char}{number}" for char in "aZé😀\uffff" for number in range(11)]
    numbered_df = with_position(
        spark.createDataFrame(zip(texts), "text string"), "n", [], ["text"]
    )
    assert_rows(
        numbered_df,
        [(text, row_number) for row_number, text in enumerate(sorted(texts), start=1)],
    )


@pytest.mark.parametrize("strictly_before", [False, True])
@pytest.mark.parametrize("short_history", [0, 1000], ids=["timeline", "intervals"])
def test_as_of_join(spark, either_way, strictly_before, short_history, monkeypatch):
    monkeypatch.setattr(joins, "SHORT_HISTORY", short_history)
    rng = random.Random(7)
    events = [
        (event_id, random_skewed_key(rng), rng.choice([5, rng.randrange(30)]))
        for event_id in range(250)
    ]
    history = [
        (entry_id, random_skewed_key(rng), rng.choice([None, *range(3, 30)]))
        for entry_id in range(60)
    ]

    def find_latest_entry(key: int | None, event_ts: int) -> int | None:
        versions = [
            (-9 if ts is None else ts, entry_id)
            for entry_id, entry_key, ts in history
            if entry_key == key is not None
        ]
        return max(
            (
                (ts, entry_id)
                for ts, entry_id in versions
                if ts <= event_ts - strictly_before
            ),
            default=(0, None),
        )[1]

    joined_df = as_of_join(
        spark.createDataFrame(events, "event int, key int, at int"),
        spark.createDataFrame(history, "entry int, key int, since int"),
        "key",
        at="at",
        since="since",
        values=["entry"],
        strictly_before=strictly_before,
        tiebreak="entry",
    )
    assert_rows(
        joined_df,
        [
            (event_id, key, ts, find_latest_entry(key, ts))
            for event_id, key, ts in events
        ],
    )


def test_connected_components_on_long_chains_and_star_graphs(spark):
    nodes = random.Random(11).sample(range(-5000, 5000), 1300)
    shuffled = nodes[:500]
    ascending = sorted(nodes[500:1000])
    star = nodes[1000:]
    edges = [
        *pairwise(shuffled),
        *pairwise(ascending),
        *((star[0], leaf) for leaf in star),
        (9999, 9999),
    ]
    expected = [
        (node, min(group))
        for group in (shuffled, ascending, star)
        for node in group
        if node != min(group)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges * 2, "a bigint, b bigint")),
        expected,
    )


def test_shortest_paths_prefer_fewer_hops_over_shorter_distance(spark):
    edges = [
        (1, 2, 1.0),
        (2, 3, 1.0),
        (1, 3, 50.0),
        (1, 3, 40.0),
        (3, 4, 1.0),
        (2, 4, 90.0),
        (4, 4, 1.0),
        (4, 3, 2.0),
    ]
    direct_paths = [
        (1, 2, 1, 1.0),
        (1, 3, 1, 40.0),
        (2, 3, 1, 1.0),
        (2, 4, 1, 90.0),
        (3, 4, 1, 1.0),
        (4, 3, 1, 2.0),
    ]
    assert_rows(
        find_shortest_paths(spark.createDataFrame(edges, "a int, b int, km double")),
        [*direct_paths, (1, 4, 2, 41.0)],
    )


def test_shortest_paths_reach_all_nodes_in_cycle(spark):
    num_nodes = 9
    cycle_df = spark.range(num_nodes).selectExpr(
        "id", f"(id + 1) % {num_nodes}", "2.5D"
    )
    expected = [
        (src, (src + hops) % num_nodes, hops, 2.5 * hops)
        for src in range(num_nodes)
        for hops in range(1, num_nodes)
    ]
    assert_rows(find_shortest_paths(cycle_df), expected)


def test_shortest_paths_from_selected_origins_reach_all_hub_neighbors(spark):
    spokes = range(1, 50)
    edges_df = spark.createDataFrame(
        [edge for spoke in spokes for edge in ((0, spoke, 1.0), (spoke, 0, 2.0))]
    )
    assert_rows(
        find_shortest_paths(edges_df, origins=[1]),
        [(1, 0, 1, 2.0), *((1, spoke, 2, 3.0) for spoke in spokes[1:])],
    )


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(29, 100), Fraction(1)], ids=str
)
def test_sample_size_is_exact_despite_ties(spark, share):
    rng = random.Random(13)
    population = [
        (rng.choice([0, 5, 2**22, 2**22 + 1, 2**32 - 1]), row_id)
        for row_id in range(100)
    ]
    sample_df = sample_exact_fraction(
        spark.createDataFrame(population, "draw bigint, member int"),
        share,
        "draw",
        ["member"],
    )
    assert_rows(sample_df, sorted(population)[: int(share * 100)])
