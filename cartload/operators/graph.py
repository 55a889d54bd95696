"""Algorithms on undirected graphs, represented as edge lists with endpoints ``a`` and ``b``.

Lineage is truncated by writing to ``scratch``, and the returned DataFrames read from there.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import lookup_join
from cartload.storage.location import Location
from cartload.storage.scratch import cached, materialize, materialize_with_metrics

EDGES_PER_SHARD = 100_000
_CHECKPOINT_INTERVAL = 5


def connected_components(edge_list: DataFrame, scratch: Location) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node it can reach.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long paths are repeatedly halved and the edge count never grows.
    """
    oriented = edge_list.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges, prev_totals = _materialize_with_totals(
        oriented.filter(F.col("high") != F.col("low")), scratch
    )
    while True:
        edges, totals = _materialize_with_totals(
            _small_star(_large_star(edges)), scratch
        )
        # A step only merges edges or lowers their endpoints, so equal totals imply convergence.
        if totals == prev_totals:
            break
        prev_totals = totals
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _materialize_with_totals(
    edges: DataFrame, scratch: Location
) -> tuple[DataFrame, dict]:
    endpoint_sum = F.col("high").cast("decimal(28, 0)") + F.col("low")
    return materialize_with_metrics(
        edges, scratch, links=F.count("*"), ends=F.sum(endpoint_sum).cast("string")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges).toDF("low", "lowest"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges), "high")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def page_rank(
    edges: DataFrame,
    scratch: Location,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return each ``node`` with its degree (``link_count``) and PageRank ``score`` by ``weight``.

    Edges are partitioned once and cached, so each iteration shuffles only scores. The edges of a
    high-degree node are split into shards, and its score is replicated to each shard.
    """
    both_directions = F.array(_arc("a", "b"), _arc("b", "a"))
    arcs = edges.select(F.inline(both_directions))
    nodes, metrics = materialize_with_metrics(
        arcs.groupBy("node").agg(
            F.count("*").alias("link_count"),
            F.sum("weight").alias("total_weight"),
            F.ceil(F.count("*") / links_per_shard).alias("shards"),
        ),
        scratch,
        nodes=F.count("*"),
    )
    uniform_score = 1 / max(metrics["nodes"], 1)
    transitions = lookup_join(arcs, nodes, "node").select(
        "node",
        F.pmod(F.xxhash64("target"), F.col("shards")).alias("shard"),
        "target",
        (F.col("weight") / F.col("total_weight")).alias("share"),
    )
    shard_ids = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("link_count") / links_per_shard) - 1)
    )
    score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )

    scores = nodes.select("node", "link_count", F.lit(uniform_score).alias("score"))
    with cached(transitions, "node", "shard") as transitions:
        for iteration in range(1, iterations + 1):
            replicated_scores = scores.select("node", "score", shard_ids.alias("shard"))
            scores = (
                transitions.join(
                    replicated_scores.hint("shuffle_hash"), ["node", "shard"]
                )
                .groupBy(F.col("target").alias("node"))
                .agg(F.count("*").alias("link_count"), score.alias("score"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores, scratch)
    return scores


def _arc(source: str, target: str) -> Column:
    return F.struct(
        F.col(source).alias("node"), F.col(target).alias("target"), "weight"
    )
