"""Market basket analysis: products bought together in the same checkout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.operators.integration import union_by_name
from remanso.operators.joins import lookup
from remanso.operators.ordering import get_top_n_per_group
from remanso.sources.workspace import materialize

CHECKOUT_KEY = ["cliente_id", "data_venda"]
ITEM_KEY = [*CHECKOUT_KEY, "produto_id"]
PAIR_KEY = ["product_a", "product_b"]

# Checkouts with more rows than this are treated as huge and split into blocks of about this many products.
BLOCK_SIZE = 64


def find_frequent_pairs(
    sales: DataFrame, min_checkouts: int = 2, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_checkouts` checkouts, with their lift.

    Only checkouts of up to `block_size` rows are collected and exploded into pairs directly. Huge ones
    are counted separately, still exactly, by `_count_with_huge_checkouts`.
    """
    items = sales.select(*ITEM_KEY).dropna()
    huge_checkouts = materialize(
        items.groupBy(*CHECKOUT_KEY).count().filter(F.col("count") > block_size)
    )
    num_huge_checkouts = huge_checkouts.count()
    baskets = materialize(
        _collect_product_blocks(
            (
                lookup(items, huge_checkouts, CHECKOUT_KEY, "anti")
                if num_huge_checkouts
                else items
            ),
            CHECKOUT_KEY,
        )
    )
    purchases = baskets.select(F.explode("products").alias("produto_id"))
    if num_huge_checkouts:
        huge_checkout_items = materialize(
            lookup(items, huge_checkouts, CHECKOUT_KEY, "semi").distinct()
        )
        support = _compute_product_support(
            purchases.union(huge_checkout_items.select("produto_id")), min_checkouts
        )
        frequent_items = materialize(
            lookup(huge_checkout_items, support, "produto_id", "semi")
        )
        pairs = _count_with_huge_checkouts(
            baskets, frequent_items, min_checkouts, block_size
        )
    else:
        support = _compute_product_support(purchases, min_checkouts)
        pairs = _count_cooccurrences(_generate_within_block_pairs(baskets))

    pairs = materialize(pairs.filter(F.col("together") >= min_checkouts))
    with_support_a = lookup(
        pairs, support.toDF("product_a", "checkouts_a"), "product_a"
    )
    with_supports = lookup(
        with_support_a,
        support.toDF("product_b", "checkouts_b"),
        "product_b",
        keys_like=pairs,
    )
    lift_numerator = F.col("together").cast("double") * (
        baskets.count() + num_huge_checkouts
    )
    return with_supports.withColumn(
        "lift",
        lift_numerator / (F.col("checkouts_a").cast("double") * F.col("checkouts_b")),
    )


def _compute_product_support(purchases: DataFrame, min_checkouts: int) -> DataFrame:
    """Count checkouts per product, keeping only products with enough support to be in a frequent pair."""
    counts = purchases.groupBy("produto_id").agg(F.count("*").alias("checkouts"))
    return materialize(counts.filter(F.col("checkouts") >= min_checkouts))


def _count_with_huge_checkouts(
    baskets: DataFrame,
    huge_checkout_items: DataFrame,
    min_checkouts: int,
    block_size: int,
) -> DataFrame:
    """Return exact counts for all potentially frequent pairs, without exploding the largest checkouts.

    Each product's `min_checkouts - 1` largest huge checkouts are deferred. A frequent pair must still
    co-occur in a checkout deferred for neither product, so deferred checkouts are only probed for the
    candidate pairs found in the others (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). The
    remaining items of huge checkouts are paired block by block across tasks.
    """
    with_checkout_size = materialize(
        lookup(
            huge_checkout_items,
            huge_checkout_items.groupBy(*CHECKOUT_KEY).agg(F.count("*").alias("size")),
            CHECKOUT_KEY,
        )
    )
    largest_checkouts = get_top_n_per_group(
        with_checkout_size,
        ["produto_id"],
        [F.desc("size"), *CHECKOUT_KEY],
        min_checkouts - 1,
    )
    deferred_items = materialize(largest_checkouts.select(*ITEM_KEY))
    remaining_items = (
        with_checkout_size.join(deferred_items, ITEM_KEY, "anti")
        .withColumn("blocks", F.ceil(F.col("size") / block_size))
        .withColumn("block", F.pmod(F.xxhash64("produto_id"), F.col("blocks")))
    )
    blocks = materialize(
        _collect_product_blocks(remaining_items, [*CHECKOUT_KEY, "blocks", "block"])
    )
    candidate_counts = materialize(
        _count_cooccurrences(
            union_by_name(
                [
                    _generate_within_block_pairs(baskets),
                    _generate_within_block_pairs(blocks),
                    _generate_cross_block_pairs(blocks),
                ]
            )
        )
    )
    deferred_counts = _count_cooccurrences(
        _find_deferred_cooccurrences(
            candidate_counts, deferred_items, huge_checkout_items
        )
    )
    return (
        candidate_counts.unionByName(deferred_counts)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("together").alias("together"))
    )


def _collect_product_blocks(items: DataFrame, keys: list[str]) -> DataFrame:
    # Groups are small, so partial aggregation before the shuffle would only add a sort.
    grouped = items.repartition(*keys).groupBy(*keys)
    return grouped.agg(F.sort_array(F.collect_set("produto_id")).alias("products"))


def _count_cooccurrences(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_KEY).agg(F.count("*").alias("together"))


def _generate_within_block_pairs(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(
        "products", F.posexplode("products").alias("place", "product_a")
    )
    subsequent_products = F.slice("products", F.col("place") + 2, F.size("products"))
    return exploded.select(
        "product_a", F.explode(subsequent_products).alias("product_b")
    )


def _generate_cross_block_pairs(blocks: DataFrame) -> DataFrame:
    """Generate product pairs across different blocks of a checkout. Each pair of blocks has its own join key."""
    other_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = blocks.select(
        *CHECKOUT_KEY,
        F.col("block").alias("low"),
        other_block.alias("high"),
        "products"
    )
    right = left.toDF(*CHECKOUT_KEY, "high", "low", "partners")
    return (
        left.filter(F.col("low") < F.col("high"))
        .join(right.hint("shuffle_merge"), [*CHECKOUT_KEY, "low", "high"])
        .select(F.explode("products").alias("one"), "partners")
        .select("one", F.explode("partners").alias("other"))
        .select(
            F.least("one", "other").alias("product_a"),
            F.greatest("one", "other").alias("product_b"),
        )
    )


def _find_deferred_cooccurrences(
    pairs: DataFrame, deferred_items: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per pair and checkout that was deferred for one product and also contains the other."""
    deferred_checkouts = deferred_items.groupBy("produto_id").agg(
        F.collect_list(F.struct(*CHECKOUT_KEY)).alias("aside")
    )
    pair_members = pairs.select(
        *PAIR_KEY, F.explode(F.array(*PAIR_KEY)).alias("produto_id")
    )
    other_product = F.array_remove(F.array(*PAIR_KEY), F.col("produto_id"))[0].alias(
        "produto_id"
    )
    probes = lookup(pair_members, deferred_checkouts, "produto_id", "inner").select(
        *PAIR_KEY, other_product, F.inline("aside")
    )
    return (
        lookup(probes, items, ITEM_KEY, "semi")
        .select(*PAIR_KEY, *CHECKOUT_KEY)
        .distinct()
    )
