import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartload.baskets import associations, queries
from cartload.baskets.associations import frequent_sets
from cartload.baskets.contents import Baskets
from cartload.operators.graph import connected_components, page_rank
from cartload.operators.pairs import count_pairs
from tests.support import by_hand
from tests.support.frames import assert_rows, get_query_plan, collect_sorted_tuples


def orders_by_product(order_products):
    orders = defaultdict(set)
    for order, product in order_products:
        orders[product].add(order)
    return orders


def read_order_product_pairs(data_dir):
    order_items = by_hand.table(data_dir, "dwh_order_items")
    return {(item["order_id"], item["product_id"]) for item in order_items}


def brute_force_frequent_pairs(order_products, min_count):
    orders = orders_by_product(order_products)
    pair_counts = {
        (a, b): len(orders[a] & orders[b]) for a, b in combinations(sorted(orders), 2)
    }
    return {pair: count for pair, count in pair_counts.items() if count >= min_count}


def brute_force_itemsets(order_products):
    orders = orders_by_product(order_products)
    total_orders = len({order for order, _ in order_products})

    def extend_itemset(prefix, prefix_orders):
        for product in orders:
            common_orders = (
                prefix_orders & orders[product] if product > prefix[-1] else ()
            )
            if len(common_orders) >= 10 and len(common_orders) * 1000 >= total_orders:
                itemset = [*prefix, product]
                yield dict(
                    product_ids=itemset,
                    set_size=len(itemset),
                    order_count=len(common_orders),
                    support=len(common_orders) / total_orders,
                )
                yield from extend_itemset(itemset, common_orders)

    return [
        itemset
        for product in orders
        for itemset in extend_itemset([product], orders[product])
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_pagerank(weights):
    neighbours = defaultdict(dict)
    for (a, b), weight in weights.items():
        neighbours[a][b] = neighbours[b][a] = weight
    total_weights = {node: sum(edges.values()) for node, edges in neighbours.items()}
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(20):
        scores = {
            node: 0.15 / len(neighbours)
            + 0.85
            * sum(
                scores[other] * weight / total_weights[other]
                for other, weight in edges.items()
            )
            for node, edges in neighbours.items()
        }
    return [
        dict(node=node, product_id=node, link_count=len(neighbours[node]), score=score)
        for node, score in scores.items()
    ]


@pytest.mark.parametrize("least", [1, 3, 20])
def test_pair_counts_are_exact_when_baskets_span_multiple_blocks(spark, folder, least):
    rng = random.Random(least)
    sizes = [40, 40, 39, *(rng.choice([1, 3, 5, 12, 30]) for _ in range(140))]
    basket_items = [
        (n, item)
        for n, size in enumerate(sizes)
        for item in rng.sample(range(40), size)
    ]
    df = spark.createDataFrame(basket_items, "basket long, item long")
    expected = sorted(
        (*pair, count)
        for pair, count in brute_force_frequent_pairs(basket_items, least).items()
    )
    assert expected
    assert (
        collect_sorted_tuples(count_pairs(df, least, folder, block_size=4)) == expected
    )


def test_count_pairs_avoids_pair_explosion_on_large_baskets(spark, folder):
    items_df = spark.range(100_000).select(F.col("id").alias("item"))
    # Two baskets contain every item (ten billion pairs); the rest contain two adjacent items each.
    basket_col = F.explode(F.array(F.lit(-1), F.lit(-2), F.floor(F.col("item") / 2)))
    pairs_df = count_pairs(items_df.withColumn("basket", basket_col), 3, folder)
    assert collect_sorted_tuples(
        pairs_df.groupBy(F.col("b") - F.col("a"), "together").count()
    ) == [(1, 3, 50_000)]


def test_frequent_sets_match_brute_force(spark, data_dir):
    assert_rows(
        queries.frequent_product_sets(spark, data_dir),
        brute_force_itemsets(read_order_product_pairs(data_dir)),
    )


def test_frequent_sets_have_no_size_limit_or_repeated_joins(spark, folder, monkeypatch):
    rng = random.Random(5)
    join_counts = []
    original_materialize = associations.materialize

    def materialize_spy(df, scratch):
        join_counts.append(get_query_plan(df).count("Join type"))
        return original_materialize(df, scratch)

    monkeypatch.setattr(associations, "materialize", materialize_spy)
    order_products = [(order, product) for order in range(10) for product in range(7)]
    order_products += [(rng.randrange(60), rng.randrange(4, 12)) for _ in range(400)]
    order_items_df = spark.createDataFrame(
        order_products, "order_id long, product_id long"
    )
    expected = brute_force_itemsets(order_products)
    assert Counter(itemset["set_size"] for itemset in expected)[7]
    assert_rows(frequent_sets(Baskets.of_lines(order_items_df, folder)), expected)
    assert set(join_counts[2:]) == {1}


def test_copurchase_groups_match_reference(spark, data_dir):
    order_products = read_order_product_pairs(data_dir)
    orders = orders_by_product(order_products)
    pair_counts = brute_force_frequent_pairs(order_products, 3).items()
    edges = [
        (a, b)
        for (a, b), count in pair_counts
        if count * 20 >= len(orders[a] | orders[b])
    ]
    components = reference_connected_components(orders, edges)
    expected = sorted(
        (product, min(component), len(component))
        for product, component in components.items()
    )
    assert collect_sorted_tuples(queries.copurchase_groups(spark, data_dir)) == expected


def test_connected_components_on_long_chains_and_hubs(spark, folder):
    shuffled = random.Random(2).sample(range(300), 300)
    edges = [*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(-200, -1))]
    edges += [(999, n) for n in range(500, 600)] * 2
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), folder
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_product_centrality_matches_reference_pagerank(spark, data_dir):
    expected = reference_pagerank(
        brute_force_frequent_pairs(read_order_product_pairs(data_dir), 3)
    )
    assert_rows(queries.product_centrality(spark, data_dir), expected)


def test_hub_sharding_preserves_pagerank_scores(spark, folder):
    weights = {(0, n): n for n in range(1, 30)} | {(1, 2): 5, (40, 41): 3}
    rows = [(*pair, weight) for pair, weight in weights.items()]
    edges_df = spark.createDataFrame(rows, "a long, b long, weight long")
    assert_rows(
        page_rank(edges_df, folder, links_per_shard=4), reference_pagerank(weights)
    )
