"""Similarity self-join on word shingles using a MinHash LSH forest, with exact verification of every link.

Identical texts collapse into one *node*. The tries are split into *branches* (LSH buckets) at the shortest prefix the
target recall can require, and nodes that share no branch are skipped. The rest are packed into size-limited *blocks*
that co-locate similar nodes. Two blocks that share a branch form a *tile*. One task searches a tile's tries, verifies
the candidates, and returns only link counts and a spanning forest. Each pair belongs to one tile and is never emitted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from rxreach.llm.arrays import to_list_array, slice_batches
from rxreach.llm.lsh_forest import DEPTH, LSHForest
from rxreach.llm.texts import KEY_COLUMNS, KEY_SCHEMA, keyed_bytes, without
from rxreach.llm.workspace import join_saved, save
from rxreach.operators.components import connected_components
from rxreach.scratch import Staged

# A node's weight is 1, plus 1 per BYTES_PER_WEIGHT bytes of text. BLOCK_WEIGHT is the target total weight per block.
BYTES_PER_WEIGHT = 8192
BLOCK_WEIGHT = 384


def _compute_lsh_labels(texts: DataFrame, forest: LSHForest) -> DataFrame:
    def add_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            labels, shingle_counts = zip(
                *map(forest.labels, batch["text"].to_pylist()), strict=True
            )
            label_lists = to_list_array(
                np.concatenate(labels), [len(doc_labels) for doc_labels in labels]
            )
            labelled = batch.drop_columns("text").append_column("labels", label_lists)
            yield labelled.append_column("shingles", pa.array(shingle_counts))

    weight = expr(f"1 + length(text) div {BYTES_PER_WEIGHT}")
    weighted_texts = texts.withColumns(
        {"digest": unhex(sha2("text", 256)), "weight": weight}
    )
    return weighted_texts.mapInArrow(
        add_labels,
        f"{KEY_SCHEMA}, digest binary, weight long, labels array<long>, shingles long",
    )


def _find_candidate_branches(nodes: DataFrame, forest: LSHForest) -> Staged:
    """Return ``node, weight, branch, leader, crowded`` for each member of a branch with multiple nodes."""
    prefix = shiftrightunsigned("label", 8 * (DEPTH - forest.least_depth))
    entries = nodes.select(
        "node", "weight", posexplode("labels").alias("tree", "label")
    ).select("node", "weight", xxhash64("tree", prefix).alias("branch"))
    branches = entries.groupBy("branch").agg(
        F.min("node").alias("leader"),
        (F.sum("weight") > BLOCK_WEIGHT).alias("crowded"),
        F.count("*").alias("nodes"),
    )
    shared_branches = save(branches.where("nodes > 1").drop("nodes"))
    members = save(
        entries.join(shared_branches.frame, "branch"), crowded=count_if("crowded")
    )
    shared_branches.drop()
    return members


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Return ``node, block`` based on each node's highest-weight branch. Query nodes (``asks``) get separate blocks."""
    group_stats = members.groupBy("branch", "asks").agg(
        F.sum("weight").alias("total"), F.min("node").alias("least")
    )
    by_node = members.join(save(group_stats).frame, ["branch", "asks"]).groupBy("node")
    return by_node.agg(
        F.max(struct("asks", "total", "least")).alias("home")
    ).selectExpr(
        "node",
        f"xxhash64(home.asks, home.least, pmod(xxhash64(node), ceil(home.total / {BLOCK_WEIGHT}))) AS block",
    )


def _label_local_components(
    endpoints: tuple[np.ndarray, np.ndarray], count: int
) -> np.ndarray:
    """Label each of ``count`` vertices with the smallest vertex in its connected component."""
    parents = np.arange(count)
    while not np.array_equal(
        src_roots := parents[endpoints[0]], dst_roots := parents[endpoints[1]]
    ):
        np.minimum.at(
            parents, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
    return parents


def _search_tile(
    left: pa.StructArray, right: pa.StructArray | None, forest: LSHForest
) -> np.ndarray:
    """Return ``node, links, joined_to`` for nodes linked across the blocks, or within ``left`` if ``right`` is None."""
    sides = (left, left if right is None else right)
    labels = tuple(
        side.field("labels").flatten().to_numpy().reshape(len(side), -1)
        for side in sides
    )
    candidates = forest.candidates(
        labels, tuple(side.field("shingles").to_numpy() for side in sides)
    )
    pairs = np.nonzero(np.triu(candidates, 1) if right is None else candidates)
    if not len(pairs[0]):
        return np.empty((0, 3), np.int64)

    unique_rows, inverse_indices = zip(
        *(np.unique(rows, return_inverse=True) for rows in pairs), strict=True
    )
    texts = [
        side.field("text").take(rows).to_pylist()
        for side, rows in zip(sides, unique_rows, strict=True)
    ]
    is_match = forest.similarities(*texts)[inverse_indices] >= forest.threshold

    def get_endpoint_values(field_name: str) -> list[np.ndarray]:
        return [
            side.field(field_name).to_numpy()[rows[is_match]]
            for side, rows in zip(sides, pairs, strict=True)
        ]

    nodes, endpoints = np.unique(
        np.concatenate(get_endpoint_values("node")), return_inverse=True
    )
    link_counts = np.bincount(
        endpoints, np.concatenate(get_endpoint_values("copies")[::-1]), len(nodes)
    ).astype(np.int64)
    return np.column_stack(
        [
            nodes,
            link_counts,
            nodes[_label_local_components(np.split(endpoints, 2), len(nodes))],
        ]
    )


def _search_candidates(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return ``node, links, joined_to`` per tile.

    Query nodes (``asks``) are compared against their entire branch, and all nodes are compared within their block.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch["a"], batch["b"], strict=True)
            rows = np.concatenate(
                [
                    _search_tile(left.values, right.values, forest)
                    for left, right in sides
                ]
            )
            yield pa.record_batch(list(rows.T), ["node", "links", "joined_to"])

    node_blocks = save(_assign_blocks(members)).frame
    branch_blocks = save(
        members.join(node_blocks, "node")
        .groupBy("branch", "block")
        .agg(bool_or("asks").alias("asks"))
    ).frame
    query_blocks = branch_blocks.where("asks").selectExpr("branch", "block AS own")
    tiles = query_blocks.join(branch_blocks, "branch").where("own <> block")
    tiles = tiles.selectExpr(
        "least(own, block) AS block_a", "greatest(own, block) AS block_b"
    ).distinct()

    nodes_with_text = (
        nodes.join(node_blocks, "node")
        .join(texts, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
    )
    content = collect_list(struct("node", "copies", "shingles", "labels", "text"))
    blocks = save(nodes_with_text.groupBy("block").agg(content.alias("content")))
    inter_block = tiles.join(blocks.frame.toDF("block_a", "a"), "block_a").join(
        blocks.frame.toDF("block_b", "b"), "block_b"
    )
    intra_block = blocks.frame.select(col("content").alias("a"))
    block_pairs = inter_block.select("a", "b").unionByName(
        intra_block, allowMissingColumns=True
    )
    matches = save(
        block_pairs.mapInArrow(search_tiles, "node long, links long, joined_to long")
    )
    blocks.drop()
    return matches.frame


def _links_to_components(matches: DataFrame) -> DataFrame:
    edges = matches.selectExpr("node AS a", "joined_to AS b")
    return save(connected_components(edges).select("node", "component")).frame


def _cluster_nodes(
    members: Staged, nodes: DataFrame, texts: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return ``node, component``, skipping comparisons between nodes already known to be connected.

    In an oversized (``crowded``) branch, the first pass queries only the leader. A second pass queries the nodes that
    remain outside the leader's component.
    """
    matches = _search_candidates(
        members.frame.withColumn("asks", expr("NOT crowded OR node = leader")),
        nodes,
        texts,
        forest,
    )
    components = _links_to_components(matches)
    if not members.totals["crowded"]:
        return components
    oversized_branch_members = save(
        members.frame.where("crowded")
        .join(components, "node", "left")
        .join(components.toDF("leader", "leading"), "leader", "left")
        .selectExpr(
            "node",
            "weight",
            "branch",
            "coalesce(component, node) <> coalesce(`leading`, leader) AS asks",
        ),
        asking=count_if("asks"),
    )
    if not oversized_branch_members.totals["asking"]:
        return components
    second_pass_matches = _search_candidates(
        oversized_branch_members.frame, nodes, texts, forest
    ).select("node", "joined_to")
    return _links_to_components(second_pass_matches.union(components))


def _build_nodes(texts: DataFrame, forest: LSHForest) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id, variant, digest`` for each row, and one node per digest, keyed by its lowest-id row."""
    rows = save(_compute_lsh_labels(texts, forest)).frame
    first_aggs = [first(name).alias(name) for name in ("weight", "labels", "shingles")]
    distinct_texts = rows.groupBy("digest", "variant").agg(
        F.min("doc_id").alias("doc_id"), expr("count(*) copies"), *first_aggs
    )
    return (
        rows.select(*KEY_COLUMNS, "digest"),
        save(distinct_texts.withColumn("node", monotonically_increasing_id())).frame,
    )


def _build_duplicate_classes(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node, digest, copies, head, class_size`` for non-blank nodes with an exact or near duplicate."""
    duplicates = (
        nodes.where("shingles > 0")
        .join(components, "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
    )
    class_members = save(
        duplicates.select(
            "node",
            "digest",
            "copies",
            *KEY_COLUMNS,
            coalesce("component", "node").alias("component"),
        )
    )
    representatives = class_members.frame.groupBy("component").agg(
        F.min(struct(*KEY_COLUMNS)).alias("head"), F.sum("copies").alias("class_size")
    )
    return class_members.frame.join(save(representatives).frame, "component").drop(
        "component", *KEY_COLUMNS
    )


def jaccard_join(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Cluster near-duplicate texts and return ``doc_id, class_id, n_links, class_size`` for each row.

    ``n_links`` counts the other rows that meet the similarity threshold, including identical texts and duplicate rows.
    A class is a connected component, identified by its smallest id. A text shorter than the shingle size is treated as
    one shingle; null texts and texts without words have no links.

    Counting links is quadratic in the size of the largest near-duplicate group, though the work is spread evenly over
    tasks of bounded size. ``drop_near_duplicates`` does not need the counts and avoids this cost.
    """
    texts = keyed_bytes(docs)
    rows, nodes = _build_nodes(texts, forest)
    matches = _search_candidates(
        _find_candidate_branches(nodes, forest).frame.withColumn("asks", lit(True)),
        nodes,
        texts,
        forest,
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    classes = _build_duplicate_classes(nodes, _links_to_components(matches)).join(
        link_counts, "node", "left"
    )
    class_lookup = save(
        classes.selectExpr(
            "digest", "head", "class_size", "coalesce(links, 0) + copies - 1 AS n_links"
        )
    )
    return join_saved(rows, class_lookup, ["digest"], "left").selectExpr(
        "doc_id",
        "coalesce(head.doc_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the representative (lowest-id) row of each ``jaccard_join`` class, preserving all columns.

    Rows identical to the representative are also kept; use ``exact_dedup.drop_exact_duplicates`` to remove them.
    """
    texts = keyed_bytes(docs)
    rows, nodes = _build_nodes(texts, forest)
    components = _cluster_nodes(
        _find_candidate_branches(nodes, forest), nodes, texts, forest
    )
    representatives = save(
        _build_duplicate_classes(nodes, components).select("digest", "head")
    )
    duplicate_keys = save(
        rows.join(representatives.frame, "digest")
        .where(struct(*KEY_COLUMNS) != col("head"))
        .select(*KEY_COLUMNS)
    )
    return without(docs, duplicate_keys.frame)
