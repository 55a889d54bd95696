"""Near-duplicate removal: cluster documents connected by edges of high shingle similarity.

1. Documents with identical shingle sets are deduplicated to the one with the smallest ID.
2. Chosen-path trees produce candidate pairs and oversized nodes (larger than ``leaf_size``).
3. Each candidate document is compared with one anchor using full shingle sets. Documents that match
   the anchor share a cluster and are never compared with each other, so the cost is linear in the
   number of near duplicates.
4. Unresolved pairs and oversized nodes are compared exactly, in blocks of bounded size. Documents
   whose unique shingles rule out a match between them, such as filled-in forms, are not compared.
5. The connected components of the verified edges are the clusters.

Step 4 is quadratic for an oversized node whose members have few unique shingles but do not match
its center. That work is distributed across many tasks, and no comparisons are skipped.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.llm.chosen_path import (
    SimilarityConfig,
    assign_leaf_nodes,
    find_candidate_pairs,
    sketch_texts,
)
from cartload.llm.corpus import (
    drop_ids,
    select_id_and_text,
    keep_ids,
    deduplicate_by_id,
)
from cartload.llm.shingles import are_similar, similarity_matrix, with_shingles
from cartload.llm.words import slice_batches
from cartload.operators.graph import connected_components
from cartload.operators.joins import lookup_join
from cartload.storage.location import Location
from cartload.storage.scratch import materialize, workspace

# Fixed weight added to each document's shingle count. This bounds the documents per block.
_DOCUMENT_WEIGHT = 1000
# Similarity tiers (the ``ring`` column) around an anchor. Two _FAR documents can never match.
_LINKED, _NEAR, _FAR = range(3)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest ID) and ``kept``.

    Texts are split on whitespace, with A-Z lowercased. The input is first passed through
    ``deduplicate_by_id``. A document with null text or no words has no shingles and forms a
    singleton cluster. Other columns are ignored.
    """
    texts = select_id_and_text(deduplicate_by_id(docs))
    with workspace(docs.sparkSession) as scratch:
        sketches = materialize(sketch_texts(texts, similarity), scratch)
        sketch_aggs = (F.first(name).alias(name) for name in ("roots", "sketch"))
        by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
        deduped = materialize(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *sketch_aggs), scratch
        )

        edges = _find_verified_edges(texts, deduped, similarity, scratch)
        components = connected_components(edges, scratch).toDF("doc_id", "component")
        digest_components = deduped.join(components, "doc_id", "left").select(
            "digest", F.coalesce("component", "doc_id").alias("component")
        )
        component = F.coalesce("component", "doc_id")
        clustered = lookup_join(sketches, digest_components, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("doc_id")).alias("kept"),
        )
        return materialize(clustered)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster, preserving all columns."""
    return drop_ids(
        deduplicate_by_id(docs),
        group_near_duplicates(docs, similarity).filter("NOT kept"),
    )


def _find_verified_edges(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    scratch: Location,
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all matches in pairs and oversized nodes."""
    nodes = assign_leaf_nodes(sketches, similarity, scratch)
    is_leaf = F.col("size") <= similarity.leaf_size
    pairs = materialize(
        find_candidate_pairs(nodes.filter(is_leaf), sketches, similarity), scratch
    )
    # Aggregate to one row per document. Each belongs to at most one oversized node per tree.
    membership_aggs = F.collect_list("node").alias("nodes"), F.sum("size").alias(
        "company"
    )
    memberships = nodes.filter(~is_leaf).groupBy("doc_id").agg(*membership_aggs)

    candidate_ids = (
        memberships.select("doc_id")
        .union(pairs.select(F.explode(F.array("a", "b"))))
        .distinct()
    )
    sets = with_shingles(
        keep_ids(texts, candidate_ids, scratch), similarity.shingle_words
    )
    sets = materialize(sets, scratch)
    memberships = materialize(
        _prune_unmatchable_members(memberships, sets, similarity), scratch
    )
    anchors = materialize(_assign_anchors(pairs, memberships), scratch)
    cells = materialize(_assign_cells(anchors, sets, similarity), scratch)
    blocks = materialize(_assign_blocks(cells, similarity), scratch)

    anchor_edges = (
        cells.filter(F.col("ring") == _LINKED).select("anchor", "doc_id").toDF("a", "b")
    )
    return anchor_edges.union(
        _links_in(_build_block_pairs(pairs, memberships, blocks), sets, similarity)
    )


def _prune_unmatchable_members(
    memberships: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop oversized-node members with too many unique shingles to match any other member.

    This empties nodes whose documents only share a long quoted passage. A remaining member is
    flagged ``far`` if its unique shingles account for over half the difference a match allows.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column="shingles"):
            values = batch["shingles"].flatten().to_numpy()
            sizes = batch["shingles"].value_lengths().to_numpy()
            shingles, first_idx, counts = np.unique(
                values, return_index=True, return_counts=True
            )
            rows = np.searchsorted(np.cumsum(sizes), first_idx, "right")
            columns = [
                shingles,
                counts,
                batch["doc_id"].take(rows),
                sizes[rows].astype(np.int64),
            ]
            yield pa.record_batch(
                columns, ["shingle", "holders", "doc_id", "n_shingles"]
            )

    def is_below_threshold(unshared: Column) -> Column:
        threshold = similarity.exact_threshold
        shared = F.col("n_shingles") - F.col("own")
        return (
            shared * threshold.denominator < (shared + unshared) * threshold.numerator
        )

    members = sets.join(memberships, "doc_id", "left_semi")
    far_members = (
        members.mapInArrow(
            count_shingles, "shingle long, holders long, doc_id long, n_shingles long"
        )
        .groupBy("shingle")
        .agg(F.sum("holders"), F.max("doc_id"), F.max("n_shingles"))
        .toDF("shingle", "holders", "doc_id", "n_shingles")
        .filter("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .agg(F.count("*").alias("own"))
        .filter(is_below_threshold(2 * F.col("own")))
        .select("doc_id", is_below_threshold(F.col("own")).alias("alone"))
    )
    matchable = memberships.join(far_members, "doc_id", "left").filter(
        "alone IS NOT TRUE"
    )
    return matchable.select(*memberships.columns, F.isnotnull("alone").alias("far"))


def _assign_anchors(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Assign each document an ``anchor`` to compare against.

    The anchor is the most central member of the document's oversized nodes, falling back to the
    smallest ID in its candidate pairs. The original of many near duplicates is identifiable because
    it falls in the largest node of every tree.
    """
    priority = F.struct(
        (-F.col("company")).alias("order"), F.col("doc_id").alias("anchor")
    )
    members = memberships.select(
        "doc_id", "company", "far", F.explode("nodes").alias("node")
    )
    centers = members.groupBy("node").agg(F.min(priority).alias("choice"))
    fallback = F.struct(
        F.lit(0).cast("long").alias("order"), F.col("a").alias("anchor")
    )
    candidates = lookup_join(members, centers, "node").select("doc_id", "choice", "far")
    candidates = candidates.union(
        pairs.select(F.explode(F.array("a", "b")), fallback, F.lit(False))
    )
    anchor = F.min("choice")["anchor"]
    return candidates.groupBy("doc_id").agg(
        anchor.alias("anchor"), F.bool_or("far").alias("far")
    )


def _assign_cells(
    anchors: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each document a similarity tier (``ring``). Cells are keyed by (anchor, ring)."""
    doc_sets = anchors.join(sets, "doc_id")
    joined = lookup_join(
        doc_sets, sets.toDF("anchor", "anchor_shingles"), "anchor", keys_like=anchors
    )
    matches_anchor = are_similar(
        "shingles", "anchor_shingles", similarity.exact_threshold
    )
    ring = F.when(matches_anchor, _LINKED).when(F.col("far"), _FAR).otherwise(_NEAR)
    weight = F.size("shingles") + _DOCUMENT_WEIGHT
    return joined.select("doc_id", "anchor", ring.alias("ring"), weight.alias("weight"))


def _assign_blocks(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition cells into blocks and return each document's ``cell`` and ``part``."""
    n_parts = F.ceil(F.sum("weight") / similarity.block_shingles)
    part_counts = cells.groupBy("anchor", F.col("ring").alias("sized_ring")).agg(
        F.least(n_parts, F.count("*")).alias("parts")
    )
    return (
        lookup_join(cells, part_counts, "anchor")
        .filter("ring = sized_ring")
        .select(
            "doc_id",
            F.struct("anchor", "ring", "parts").alias("cell"),
            F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"),
        )
    )


def _build_block_pairs(
    pairs: DataFrame, memberships: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the documents in each block pair where a match could still merge two clusters."""
    is_connected = (F.col("cell") == F.col("other_cell")) & (
        F.col("cell.ring") == _LINKED
    )
    needs_comparison = ~is_connected & (F.least("cell.ring", "other_cell.ring") != _FAR)
    from_pairs = (
        pairs.join(blocks.toDF("a", "cell", "part"), "a")
        .join(blocks.toDF("b", "other_cell", "other_part"), "b")
        .filter(needs_comparison)
    )
    node_cells = memberships.join(blocks, "doc_id").select(
        F.explode("nodes").alias("node"), "cell"
    )
    node_cells = node_cells.distinct()
    from_nodes = (
        node_cells.join(node_cells.toDF("node", "other_cell"), "node")
        .filter(needs_comparison & (F.col("cell") <= F.col("other_cell")))
        .select("cell", "other_cell")
        .distinct()
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("cell.parts") - 1)))
        .repartition("cell", "part")
        .withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), F.col("other_cell.parts") - 1))
        )
    )
    left_block = F.struct("cell", "part")
    right_block = F.struct(
        F.col("other_cell").alias("cell"), F.col("other_part").alias("part")
    )
    block_pair = F.array_distinct(F.sort_array(F.array(left_block, right_block))).alias(
        "meeting"
    )
    block_pairs = (
        from_pairs.select(block_pair).union(from_nodes.select(block_pair)).distinct()
    )
    exploded_pairs = block_pairs.select(
        F.to_json("meeting").alias("name"), F.inline("meeting")
    )
    return exploded_pairs.join(blocks, ["cell", "part"]).select("name", "doc_id")


def _links_in(
    meetings: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare all full shingle sets within each block pair in ``meetings``.

    Returns edges from the first document of each local connected component to its other members.
    """
    threshold = similarity.exact_threshold

    def find_edges(members: pa.Table) -> pa.Table:
        adjacency = similarity_matrix(members["shingles"].combine_chunks(), threshold)
        roots = np.full(len(adjacency), -1)
        for root in np.flatnonzero(adjacency.any(axis=1)):
            frontier = [root] if roots[root] < 0 else []
            while len(frontier):
                roots[frontier] = root
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        non_roots = np.flatnonzero((roots >= 0) & (roots != np.arange(len(roots))))
        ids = members["doc_id"]
        return pa.table({"a": ids.take(roots[non_roots]), "b": ids.take(non_roots)})

    return (
        meetings.join(sets, "doc_id")
        .groupBy("name")
        .applyInArrow(find_edges, "a long, b long")
    )
