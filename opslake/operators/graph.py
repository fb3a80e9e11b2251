"""Graph algorithms using iterative joins. Each step is persisted, so executor loss recomputes at most one step."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.joins import semi_join, lookup_join
from opslake.runtime import observe_metrics, new_scratch_dir, stage

LEGS_PER_PARTITION = 16


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component. Roots get no row of their own.

    ``input_edges`` has two node columns. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the iteration count is logarithmic in the length of the
    longest path, the edge count never increases, and no node's neighbours are collected in a single task.
    """
    pairs = input_edges.toDF("a", "b").where("a != b")
    edges = stage(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(edges):
        edges = _rewire_edges(
            edges, "root", node="node", root="coalesce(least_neighbour, root)"
        )
        edges = _rewire_edges(
            edges,
            "node",
            node="if(root = least_neighbour, node, root)",
            root="least_neighbour",
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        summarize(endpoints, ["id"], is_tangled="any(points) AND count(*) > 1")
        .where("is_tangled")
        .isEmpty()
    )


def _rewire_edges(edges: DataFrame, join_key: str, node: str, root: str) -> DataFrame:
    """Join ``least_neighbour`` on the ``join_key`` endpoint, then rewrite edges with the ``node`` and ``root`` SQL."""
    neighbours = summarize(edges, ["node"], least_neighbour="min(root)").toDF(
        join_key, "least_neighbour"
    )
    return stage(
        lookup_join(edges, neighbours, join_key)
        .selectExpr(f"{node} AS node", f"{root} AS root")
        .distinct()
    )


def find_shortest_paths(
    edges: DataFrame, origins: Sequence[int] | None = None
) -> DataFrame:
    """Find the fewest hops (``legs``) from each ``origin`` to every other reachable ``destination``.

    ``length`` is the minimum total length among the paths with that hop count.

    ``edges`` has the columns origin, destination and length, in that order. Runs a breadth-first search from
    ``origins``, or from all origins at once. Only the frontier is expanded, and origins with an empty frontier drop
    out. The outgoing edges of high-degree nodes are salted so that no single task expands all paths through one.
    """
    spark = edges.sparkSession
    path_keys = ["origin", "destination"]
    scratch_dir = new_scratch_dir(spark, "paths")

    def keep_shortest(paths: DataFrame) -> DataFrame:
        return summarize(
            paths.where("origin != destination"), path_keys, length="min(length)"
        )

    direct_paths = stage(keep_shortest(edges.toDF(*path_keys, "length")))
    out_edges = direct_paths.toDF("destination", "next_stop", "leg_length")
    salt_counts = stage(
        summarize(
            out_edges,
            ["destination"],
            parts=f"int(ceil(count(*) / {LEGS_PER_PARTITION}))",
        )
    )
    out_edges = stage(
        with_sql_columns(
            out_edges.join(salt_counts, "destination"),
            part="pmod(hash(next_stop), parts)",
        ).drop("parts")
    )

    new_paths = (
        direct_paths
        if origins is None
        else direct_paths.where(direct_paths.origin.isin(list(origins)))
    )
    schema = with_sql_columns(new_paths, legs="0").schema
    for hop_count in itertools.count(1):
        new_paths, metrics = observe_metrics(new_paths, pairs="count(*)")
        new_paths.write.parquet(f"{scratch_dir}/legs={hop_count}")
        visited = spark.read.schema(schema).parquet(scratch_dir)
        if not metrics.get["pairs"]:
            return visited.select(*path_keys, "legs", "length")
        frontier = visited.where(f"legs = {hop_count}")
        salted = frontier.join(salt_counts, "destination").selectExpr(
            "*", "explode(sequence(0, parts - 1)) AS part"
        )
        expanded = salted.join(out_edges, ["destination", "part"])
        paths = expanded.selectExpr(
            "origin", "next_stop AS destination", "length + leg_length AS length"
        )
        new_paths = keep_shortest(paths).join(
            semi_join(visited, frontier.select("origin")), path_keys, "left_anti"
        )
