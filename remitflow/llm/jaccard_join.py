"""Similarity self-join of a corpus, using the Jaccard similarity of word shingles.

1. Deduplicate identical texts, keeping a count of their copies.
2. Use an LSH forest to find candidate texts and the prefix length that candidate pairs must share.
3. Fetch the text of the candidates only. Group them by *anchor*, the minimum key a text collides with in any trie,
   to colocate similar texts. Split each anchor group (the ``pile`` column) into *blocks* of bounded size.
4. Send a text to a *tile* (its own block paired with another) only if it shares a trie node with the other block's
   group. Tiles are verified exactly. Each pair belongs to one tile regardless of how many tries it collides in, and
   a tile emits a link count and one edge per text instead of all matching pairs.
5. Compute connected components from the edges.

A dense cluster of similar texts would still be quadratic in its number of blocks. To avoid this, its isolated texts are
pruned after step 2, and its core becomes a separate group whose texts are not compared with each other; see ``crowds``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.blocks import BLOCK_BYTES, sanitized_text, release_memory
from remitflow.llm.crowds import CliqueCore, ConnectedCore, Core, prune_isolated_leaves
from remitflow.llm.documents import (
    DocumentSelection,
    materialize_and_broadcast_if_small,
    row_key,
)
from remitflow.llm.exact_dedup import drop_exact_duplicates
from remitflow.llm.lsh_forest import LSHForest, node
from remitflow.llm.shingles import jaccard_matrix
from remitflow.operators.components import connected_components
from remitflow.operators.joins import join_summary
from remitflow.operators.partitions import spread
from remitflow.sources.scratch import materialize

BLOCK_TEXTS = 512
# Texts with more shingles than this count proportionally more towards the block size.
_SHINGLES_PER_TEXT = 512


def jaccard_join(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Cluster near-duplicate documents and return (doc_id, class_id, n_links) for every row.

    Two rows are linked if the Jaccard similarity of their full-text shingle sets meets the forest's threshold.
    Every link is verified; the false negative rate depends on the target recall. ``n_links`` is the number of rows
    linked to this one, including exact duplicates. ``class_id`` is the minimum id in the row's connected component.

    Null and empty texts are duplicates of each other. Texts shorter than a shingle are linked if their words match.
    Duplicate rows are linked to each other and are all returned. Rows with a null id are included, but ``class_id``
    is null only if every id in the component is null. Empty input returns an empty result.
    """
    clustered = _cluster_documents(docs, forest, CliqueCore(forest), block_texts)
    return clustered.select("doc_id", F.col("head.doc_id").alias("class_id"), "n_links")


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Keep one copy of the full row with the minimum id in each ``jaccard_join`` component.

    Link counts are not needed, so texts in a dense cluster are compared only until they are known to be connected.
    """
    clustered = _cluster_documents(docs, forest, ConnectedCore(forest), block_texts)
    linked = materialize(clustered.filter(F.col("n_links") > 0), "classes")
    is_representative = F.col("row_key") == F.col("head.row_key")
    representatives = DocumentSelection(linked.filter(~is_representative)).outside(docs)
    duplicate_keys = (
        linked.filter(is_representative)
        .groupBy("row_key")
        .count()
        .filter(F.col("count") > 1)
    )
    return (
        representatives
        if duplicate_keys.isEmpty()
        else drop_exact_duplicates(representatives)
    )


def _cluster_documents(
    docs: DataFrame, forest: LSHForest, core: Core, block_texts: int
) -> DataFrame:
    """Return (doc_id, row_key, head, n_links) for every row, where ``head`` is its component's representative.

    All texts in the same core are treated as linked to each other.
    """
    digest = F.unhex(F.sha2(sanitized_text(), 256)).alias("digest")
    rows = materialize(
        docs.select(
            "doc_id",
            row_key().alias("row_key"),
            digest,
            forest.sketch().alias("sketch"),
        )
    )
    texts = _deduplicate_texts(rows)
    leaves = materialize(forest.branches(texts), "branches")
    leaves = prune_isolated_leaves(leaves, texts, docs, forest, block_texts)
    candidates, depth = _find_candidates(texts, leaves, forest)
    edges = _compute_verified_edges(
        _build_text_blocks(docs, candidates, core, block_texts),
        leaves.select("row_key", node(depth)),
        forest,
    )

    components = texts.select("digest", "row_key", "first", "copies").join(
        _assign_components(candidates, edges), "row_key", "left"
    )
    return (
        rows.select("doc_id", "row_key", "digest")
        .join(components.drop("row_key"), "digest")
        .select(
            "doc_id",
            "row_key",
            F.coalesce("head", "first").alias("head"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its number of ``copies`` and the key of its ``first`` row."""
    texts = rows.groupBy("digest").agg(
        F.min(
            F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
        ).alias("first"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    return materialize(
        texts.select("digest", "first", "first.row_key", "copies", "sketch.*"), "texts"
    )


def _find_candidates(
    texts: DataFrame, leaves: DataFrame, forest: LSHForest
) -> tuple[DataFrame, int]:
    """Return the texts that collide in any trie, with their anchors, and the prefix depth to match them at."""
    text_nodes = leaves.select("row_key", node(forest.least_depth))
    node_stats = text_nodes.groupBy("node").agg(
        F.min("row_key").alias("leader"), F.count("*").alias("leaves")
    )
    leaders = join_summary(text_nodes, node_stats.filter(F.col("leaves") > 1), ["node"])
    leaders = materialize(leaders.select("row_key", "leader").distinct(), "leaders")
    anchors = materialize_and_broadcast_if_small(
        leaders.groupBy("row_key").agg(F.min("leader").alias("anchor")), "anchors"
    )
    candidates = materialize(texts.drop("digest").join(anchors, "row_key"), "members")

    signatures = candidates.select("row_key", "signature")
    probes = leaders.filter(F.col("row_key") != F.col("leader")).join(
        signatures.toDF("row_key", "one"), "row_key"
    )
    depth = forest.sufficient_depth(
        probes.join(signatures.toDF("leader", "other"), "leader")
    )
    return candidates.drop("signature"), depth


def _build_text_blocks(
    docs: DataFrame, candidates: DataFrame, core: Core, block_texts: int
) -> DataFrame:
    """Add each candidate's ``text``, its ``block``, and a ``core`` flag for membership in a dense cluster's core."""
    candidate_texts = (
        DocumentSelection(candidates.select("first.*"))
        .inside(docs)
        .select(row_key().alias("row_key"), sanitized_text())
    )
    blocks = _assign_blocks(
        candidates.drop("first").withColumn("core", F.lit(False)), block_texts
    )
    blocks = materialize(
        blocks.join(candidate_texts.dropDuplicates(["row_key"]), "row_key"), "filed"
    )
    dense_clusters = blocks.filter(F.col("parts") > 1)
    if dense_clusters.isEmpty():
        return blocks
    flagged = materialize(_mark_core_members(dense_clusters, core), "crowds")
    return blocks.filter(F.col("parts") == 1).unionByName(
        _assign_blocks(flagged, block_texts)
    )


def _assign_blocks(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Hash-partition each (anchor, core) group into ``parts`` blocks, based on its total shingle count."""
    total_size = F.sum(F.greatest("size", F.lit(_SHINGLES_PER_TEXT)))
    part_counts = candidates.groupBy("anchor", "core").agg(
        F.ceil(total_size / (block_texts * _SHINGLES_PER_TEXT)).alias("parts")
    )
    partitioned = join_summary(candidates, part_counts, ["anchor", "core"]).withColumn(
        "part", F.pmod("row_key", "parts")
    )
    return partitioned.withColumn("block", _block())


def _block() -> Column:
    return F.xxhash64("anchor", "core", "part")


def _explode_part_ids() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("parts") - 1))


def _mark_core_members(dense_clusters: DataFrame, core: Core) -> DataFrame:
    """Flag texts near their cluster's centre. Results are exact for any centre, so it is computed from one block."""

    def compute_centre(block: pa.Table) -> pa.Table:
        centre = pa.array(
            [core.centre(block.sort_by("row_key")["text"].to_pylist())],
            pa.list_(pa.string()),
        )
        return pa.table(
            {
                "crowd": block["anchor"][:1],
                "parts": block["parts"][:1],
                "centre": centre,
            }
        )

    def add_core_flag(block: pa.Table, centres: pa.Table) -> pa.Table:
        in_core = core.holds(
            block["text"].to_pylist(),
            centres["centre"][0].as_py() if len(centres) else [],
        )
        return block.drop_columns("part").append_column(
            "core", pa.array(in_core, pa.bool_())
        )

    first_blocks = (
        dense_clusters.filter(F.col("part") == 0)
        .select("anchor", "parts", "row_key", "text")
        .groupBy("anchor")
    )
    centres = first_blocks.applyInArrow(
        compute_centre, "crowd long, parts long, centre array<string>"
    )
    centres = centres.select("crowd", _explode_part_ids().alias("slot"), "centre")
    blocks = dense_clusters.select(
        "anchor", "part", "row_key", "copies", "size", "text"
    ).groupBy("anchor", "part")
    return blocks.cogroup(centres.groupBy("crowd", "slot")).applyInArrow(
        add_core_flag,
        "anchor long, row_key long, copies long, size long, text string, core boolean",
    )


def _compute_verified_edges(
    filed: DataFrame, placed: DataFrame, forest: LSHForest
) -> DataFrame:
    """Return (row_key, root, links): edges connecting linked texts, with partial link counts to sum per text."""

    def process_tile(tile: pa.Table) -> pa.Table:
        edges = _verify_tile(tile.sort_by("row_key"), forest)
        if tile.nbytes > BLOCK_BYTES:
            release_memory()
        return edges

    tile_rows = filed.select("row_key", "block", "copies", "text").join(
        _partner_blocks(filed, placed), "row_key"
    )
    tile_rows = tile_rows.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    tiles = spread(tile_rows, "low", "high").groupBy("low", "high")
    tile_edges = tiles.applyInArrow(process_tile, "row_key long, root long, links long")

    core_members = filed.filter("core").select("row_key", "anchor", "copies")
    cliques = core_members.groupBy("anchor").agg(
        F.min("row_key").alias("root"), F.sum("copies").alias("rows")
    )
    core_edges = join_summary(core_members, cliques, ["anchor"]).select(
        "row_key", "root", F.col("rows") - F.col("copies")
    )
    return materialize(tile_edges.union(core_edges), "edges")


def _partner_blocks(filed: DataFrame, placed: DataFrame) -> DataFrame:
    """Return (row_key, partner) for all blocks of the groups sharing a trie node with a text, except its own core.

    Even a hot node has few groups, since anchors are rarely smaller than the minimum of its many keys. Groups are
    collected into one row per node before the join, and exploded into blocks only once per text.
    """
    group = F.col("pile")
    text_groups = filed.select(
        "row_key", F.struct("anchor", "core", "parts").alias("pile")
    )
    placed = materialize(placed.join(text_groups, "row_key"), "nodes")
    collisions = join_summary(
        placed,
        placed.groupBy("node").agg(F.collect_set(group).alias("piles")),
        ["node"],
    )
    collisions = collisions.groupBy("row_key", group).agg(
        F.array_distinct(F.flatten(F.collect_set("piles"))).alias("piles")
    )
    partners = collisions.select(
        "row_key",
        F.inline(F.filter("piles", lambda other: ~group.core | (other != group))),
    )
    return partners.withColumn("part", _explode_part_ids()).select(
        "row_key", _block().alias("partner")
    )


def _verify_tile(tile: pa.Table, forest: LSHForest) -> pa.Table:
    keys, blocks, copies = (
        tile[name].to_numpy() for name in ("row_key", "block", "copies")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    adjacency = np.zeros((len(keys), len(keys)), bool)
    similarities = jaccard_matrix(
        tile["text"].to_pylist(), left, right, forest.shingle_words
    )
    adjacency[np.ix_(left, right)] = similarities >= forest.threshold
    adjacency |= adjacency.T | np.eye(len(keys), dtype=bool)

    roots, prev_roots = np.arange(len(keys)), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = np.where(adjacency, roots[roots], len(keys)).min(axis=1)
    links = adjacency @ copies - copies
    return pa.table(
        {
            "row_key": keys[links > 0],
            "root": keys[roots[links > 0]],
            "links": links[links > 0],
        }
    )


def _assign_components(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (row_key, links, head) for each text linked to at least one other text."""
    roots = connected_components(edges, "row_key", "root").toDF("row_key", "root")
    linked = (
        edges.groupBy("row_key")
        .agg(F.sum("links").alias("links"))
        .join(candidates, "row_key")
    )
    linked = linked.join(roots, "row_key", "left").withColumn(
        "root", F.coalesce("root", "row_key")
    )
    linked = materialize(linked.select("row_key", "links", "root", "first"), "linked")
    representatives = linked.groupBy("root").agg(F.min("first").alias("head"))
    return join_summary(linked, representatives, ["root"]).select(
        "row_key", "links", "head"
    )
