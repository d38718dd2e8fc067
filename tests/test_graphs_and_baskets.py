import itertools
import random
from collections import Counter

import pytest

from remanso.operators.baskets import find_frequent_pairs
from remanso.operators.graphs import find_terminal_nodes, connected_components
from tests.support import assert_rows, at, make_df


def test_connected_components_on_long_chain_star_and_random_edges(spark, large_tables):
    rng = random.Random(4)
    chain = rng.sample(range(600), 600)
    edges = [
        *itertools.pairwise(chain),
        *((1_500, node) for node in range(1_000, 2_000)),
        (5_000, 5_000),
    ]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(250)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows(connected_components(make_df(spark, "a long, b long", edges)), expected)


def test_find_terminal_nodes_excludes_paths_that_reach_a_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    cycles = [
        (900, 900),
        (901, 902),
        (902, 903),
        (903, 901),
        (904, 901),
        (910, 911),
        (911, 910),
    ]
    terminals_df = find_terminal_nodes(
        make_df(spark, "node long, next long", [*chain, (800, 150), *cycles])
    )
    assert_rows(
        terminals_df,
        [*((node, 300, 300 - node) for node in range(300)), (800, 300, 151)],
    )


def make_sales_df(spark, baskets):
    rows = [
        (i % 3, at(i), product)
        for i, products in enumerate(baskets)
        for product in products
    ]
    return make_df(
        spark, "cliente_id long, data_venda timestamp, produto_id long", rows
    )


@pytest.mark.parametrize("min_checkouts", [1, 2, 3])
def test_frequent_pairs_are_exact_when_baskets_are_split_into_blocks(
    spark, min_checkouts
):
    rng = random.Random(5)
    baskets = [
        rng.choices(range(60), k=size)
        for size in [1, 2, 3, 4] * 15 + [12, 25, 25, 40, 90]
    ]
    pair_counts = Counter(
        pair
        for products in baskets
        for pair in itertools.combinations(sorted(set(products)), 2)
    )
    item_counts = Counter(product for products in baskets for product in set(products))
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_checkouts
    ]
    assert_rows(
        find_frequent_pairs(make_sales_df(spark, baskets), min_checkouts, block_size=4),
        expected,
    )


def test_large_basket_does_not_cause_pair_explosion(spark):
    products = range(100_000)
    baskets = [products, *([product] for product in products), [5, 99_999]]
    pairs_df = find_frequent_pairs(make_sales_df(spark, baskets))
    assert_rows(pairs_df.select("product_a", "product_b", "together"), [(5, 99_999, 2)])
