"""Cluster near-duplicate documents into connected components without materializing all pairs within a cluster.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. Nodes that share an LSH band are candidates. Each bucket uses its most central node as pivot, and buckets with the
   same pivot merge into one candidate group, so a cluster of near duplicates is processed once, not once per band.
3. Candidate groups are split into blocks of bounded size, each including the pivot. The b-bit signatures prune nodes
   with no likely match in their block. Only the remaining texts are shuffled, to a task that verifies matches on the
   full shingle sets and returns only the edges needed to connect them.
4. If a group's blocks end up in multiple components, pairs of blocks are compared too. This only covers nodes in
   different components that share enough shingles with some other component.

Bucket sizes are not capped: every candidate pair is compared, already connected, or proven to be below the threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.batches import make_chunked, map_texts
from opslake.llm.columns import document_key, unique_column_name
from opslake.llm.minhash import SKETCH_TYPE, MinHash
from opslake.operators.frames import with_sql_columns, summarize
from opslake.operators.graph import connected_components
from opslake.operators.joins import broadcast_if_small, lookup_join
from opslake.runtime import keeps_only_result, stage

# Target number of nodes per block. Blocks of long texts hold fewer.
BLOCK_NODES = 128
_BLOCK_BYTES = 2**22

_MEMBER_COLUMNS = ["pivot", "node", "n_shingles", "n_bytes", "signature"]


@keeps_only_result
def near_duplicate_components(
    docs: DataFrame, scheme: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return the ``doc`` key, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    Each connected component keeps the document with the smallest id, which also serves as the component id. Null ids
    sort last, and ties are broken by text hash. A text with no words forms its own component. Duplicate rows get
    identical results. Every edge is verified on the full shingle sets. The false negative rate is about 1 in 300,000
    for pairs exactly at the threshold, and far lower for more similar pairs.
    """
    sketch = map_texts(make_chunked(scheme.sketches, max_bytes=2**19), SKETCH_TYPE)
    sketched_docs = docs.select(
        document_key().alias("doc"),
        F.octet_length("text").alias("n_bytes"),
        sketch.alias("sketch"),
    )
    sketches = stage(sketched_docs.select("doc", "n_bytes", "sketch.*"))
    nodes = summarize(
        sketches.where("n_shingles > 0"),
        ["digest"],
        least="min(struct(doc.doc_id IS NULL AS unnamed, doc))",
        n_bytes="max(n_bytes)",
        **{name: f"first({name})" for name in ("n_shingles", "bands", "signature")},
    )
    nodes = stage(with_sql_columns(nodes, node="monotonically_increasing_id()"))
    roots = _find_component_roots(docs, nodes, scheme, block_nodes)

    node_components = _with_component(nodes.select("node", "digest", "least"), roots)
    canonical_docs = lookup_join(
        node_components,
        summarize(node_components, ["component"], keeper="min(least).doc"),
        "component",
    )
    labeled_docs = with_sql_columns(
        lookup_join(sketches, canonical_docs.select("digest", "keeper"), "digest"),
        keeper="coalesce(keeper, doc)",
    )
    return labeled_docs.selectExpr(
        "doc",
        "doc.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc = keeper AS kept",
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row per component, with all its columns. Rows with the same id and text are also deduplicated."""
    key_col = unique_column_name(docs, "doc")
    kept_col = unique_column_name(docs, "kept")
    doc_counts = summarize(
        near_duplicate_components(docs, scheme), ["doc", "kept"], copies="count(*)"
    )
    duplicate_keys = broadcast_if_small(
        doc_counts.where("copies > 1 OR NOT kept")
        .drop("copies")
        .toDF(key_col, kept_col)
    )
    join_condition = document_key() == F.col(key_col)
    unique_docs = docs.join(duplicate_keys, join_condition, "left_anti")
    if duplicate_keys.where(kept_col).isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(duplicate_keys.where(kept_col), join_condition)
        .dropDuplicates([key_col])
        .drop(key_col, kept_col)
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, scheme: MinHash, block_nodes: int
) -> DataFrame:
    """Return the component ``root`` of every connected ``node``, excluding the roots themselves."""
    block_members = stage(
        _assign_blocks(stage(_build_candidate_groups(nodes)), ["pivot"], block_nodes)
    )
    block_ids_expr = "if(node = pivot, sequence(0, blocks - 1), array(block))"
    tiles = block_members.selectExpr(
        "*", "node AS component", f"explode({block_ids_expr}) AS tile", "true AS asks"
    )
    candidates = stage(_filter_by_signature(tiles, scheme))
    multi_block_members = block_members.where("blocks > 1")
    texts = stage(
        _load_node_texts(
            docs,
            nodes.join(
                candidates.select("node").union(multi_block_members.select("node")),
                "node",
                "left_semi",
            ),
        )
    )
    roots = connected_components(_verify_links(candidates, texts, scheme))

    if multi_block_members.isEmpty():
        return roots
    unresolved = _filter_unresolved_groups(_with_component(multi_block_members, roots))
    if unresolved.isEmpty():
        return roots
    unresolved = _filter_unresolved_groups(
        _filter_by_shingle_overlap(unresolved, texts, scheme)
    )
    if unresolved.isEmpty():
        return roots
    cross_block_edges = stage(
        _verify_links(
            _filter_by_signature(_pair_blocks(unresolved, block_nodes), scheme),
            texts,
            scheme,
        )
    )
    return (
        roots
        if cross_block_edges.isEmpty()
        else connected_components(roots.union(cross_block_edges))
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Group candidate nodes by ``pivot``. Any two nodes that share a band also share a pivot."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = broadcast_if_small(
        summarize(node_buckets, ["bucket"], size="count(*)").where("size > 1")
    )
    # Measure centrality by total bucket size: an original collides with most of its edited copies in every band.
    collisions = stage(
        with_sql_columns(
            node_buckets.join(bucket_sizes, "bucket"),
            reach="sum(size) OVER (PARTITION BY node)",
        )
    )
    pivots = summarize(collisions, ["bucket"], pivot="max(struct(reach, node)).node")
    return (
        lookup_join(collisions, pivots, "bucket")
        .select("pivot", "node")
        .distinct()
        .join(nodes, "node")
        .select(_MEMBER_COLUMNS)
    )


def _load_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Load one ``text`` per ``node``. Rereading this small subset is cheaper than storing every shingle set."""
    node_keys = broadcast_if_small(nodes.select("least.doc", "node"))
    return (
        docs.select(document_key().alias("doc"), "text")
        .join(node_keys, "doc")
        .drop("doc")
        .dropDuplicates(["node"])
    )


def _assign_blocks(
    members: DataFrame, group_cols: list[str], block_nodes: int
) -> DataFrame:
    """Add each group's required number of ``blocks`` and assign each member to a ``block`` by hash."""
    block_count_expr = f"int(least(count(*), ceil(greatest(count(*) / {block_nodes}, sum(n_bytes) / {_BLOCK_BYTES}))))"
    return with_sql_columns(
        lookup_join(
            members, summarize(members, group_cols, blocks=block_count_expr), group_cols
        ),
        block="pmod(hash(node), blocks)",
    )


def _with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return with_sql_columns(
        lookup_join(nodes, roots, "node"), component="coalesce(root, node)"
    ).drop("root")


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep members of groups that span multiple components. ``asks`` flags those outside the largest component."""
    component_sizes = summarize(members, ["pivot", "component"], size="count(*)")
    group_stats = summarize(
        component_sizes,
        ["pivot"],
        parts="count(*)",
        largest="max(struct(size, component)).component",
    )
    unresolved = lookup_join(members, group_stats.where("parts > 1"), "pivot", "inner")
    return stage(
        unresolved.selectExpr(
            *_MEMBER_COLUMNS, "block", "component", "component != largest AS asks"
        )
    )


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match one of them.

    This prunes, in linear time, large groups that only share boilerplate. Shingles are deduplicated within each block
    before the shuffle, so a shingle common to a whole group costs one row per block instead of one per member.
    """

    def aggregate_shingles(block: pa.Table) -> pa.Table:
        rows, shingles = scheme.shingles(block["text"].combine_chunks())
        occurrences = (
            block.select(["node", "component"])
            .take(rows)
            .append_column("shingle", pa.array(shingles))
        )
        aggregations = [("component", "min"), ("component", "max"), ("node", "list")]
        return occurrences.group_by("shingle", use_threads=False).aggregate(
            aggregations
        )

    primary_blocks = broadcast_if_small(
        summarize(members, ["node", "component"], home="min(xxhash64(pivot, block))")
    )
    schema = (
        "shingle long, component_min long, component_max long, node_list array<long>"
    )
    block_shingles = (
        texts.join(primary_blocks, "node")
        .groupBy("home")
        .applyInArrow(aggregate_shingles, schema)
    )
    block_shingles = stage(
        with_sql_columns(
            block_shingles,
            node_list="if(component_min = component_max, node_list, NULL)",
        )
    )

    shared_shingles = summarize(
        block_shingles,
        ["shingle"],
        is_shared="min(component_min) != max(component_max)",
    ).where("is_shared")
    exclusive_shingles = lookup_join(
        block_shingles.where("node_list IS NOT NULL"),
        shared_shingles,
        "shingle",
        "left_anti",
    )
    exclusive_counts = stage(
        summarize(
            exclusive_shingles.selectExpr("explode(node_list) AS node"),
            ["node"],
            n_own="count(*)",
        )
    )
    overlap_filter = (
        f"100 * (n_shingles - coalesce(n_own, 0)) >= {scheme.min_percent} * n_shingles"
    )
    return lookup_join(members, exclusive_counts, "node").where(overlap_filter)


def _pair_blocks(members: DataFrame, block_nodes: int) -> DataFrame:
    """Build tiles pairing each probe (``asks``) block with itself, later probe blocks and all non-probe blocks."""
    block_members = _assign_blocks(members, ["pivot", "asks"], block_nodes)
    block_counts = summarize(
        block_members,
        ["pivot"],
        asking="max(if(asks, blocks, 0))",
        others="max(if(asks, 0, blocks))",
    )
    renumbered = with_sql_columns(
        lookup_join(block_members, block_counts, "pivot"),
        block="if(asks, block, asking + block)",
    )
    paired = renumbered.selectExpr(
        "*", "explode(sequence(0, asking + if(asks, others, 0) - 1)) AS partner"
    )
    return with_sql_columns(
        paired,
        tile="array(least(block, partner), greatest(block, partner))",
        asks="block <= partner",
    )


def _filter_by_signature(tiles: DataFrame, scheme: MinHash) -> DataFrame:
    """Keep members with a likely signature match in another component of their tile, if either has ``asks`` set."""
    # Repartition explicitly: after a join on pivot, Spark would aggregate all of a group's tiles in a single task.
    tiles = tiles.repartition("pivot", "tile")
    grouped = summarize(
        tiles,
        ["pivot", "tile"],
        members="collect_list(struct(node, component, asks, signature))",
    )
    needs_comparison = "(one.asks OR other.asks) AND one.component != other.component"
    has_candidate = f"exists(members, other -> {needs_comparison} AND {scheme.may_link('one.signature', 'other.signature')})"
    candidates = grouped.selectExpr(
        "pivot", "tile", f"inline(filter(members, one -> {has_candidate}))"
    )
    return candidates.select("pivot", "tile", "node", "component")


def _verify_links(tiles: DataFrame, texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Return edges from each component to the lowest component id reachable in its tile, using exact similarity."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        components = labels = tile["component"].to_numpy()
        adjacency = scheme.links(tile["text"].combine_chunks()) | (
            components == components[:, None]
        )
        while (
            (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
            < labels
        ).any():
            labels = min_labels
        return pa.table(
            {
                "node": components[components != labels],
                "root": labels[components != labels],
            }
        )

    tile_texts = texts.join(broadcast_if_small(tiles), "node")
    return tile_texts.groupBy("pivot", "tile").applyInArrow(
        find_spanning_edges, "node long, root long"
    )
