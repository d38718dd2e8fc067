"""Recommending products that a customer has not bought yet."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.operators.joins import lookup
from remanso.operators.ordering import (
    get_top_n_per_group,
    get_latest_per_key,
    add_row_numbers,
)
from remanso.operators.skew import HotKeys, repeat_rows
from remanso.sources.workspace import materialize

PURCHASE_KEY = ["cliente_id", "produto_id"]

# Category affinity is smoothed with this many pseudo-purchases that follow the global distribution.
_PRIOR_PURCHASES = 4
# Sentinel category ID (`shelf`) for the global ranking. Products are ranked both here and in their own category.
_ALL_PRODUCTS = -1
_TIEBREAK_BUCKETS = 2**16
# Number of top products per ranking that go into the broadcastable lookup table.
_BROADCAST_TOP_RANKS = 256
# Candidates compress so well that partitions sized by bytes would each hold many millions of rows.
_ROWS_PER_TASK = 1_000_000


def recommend_products(sales: DataFrame, count: int = 5) -> DataFrame:
    """Return up to `count` top-scoring unpurchased products per customer, ranked by `place`.

    A product's score is its number of buyers times the customer's affinity for its category relative
    to all customers. Not every product needs scoring: if a customer has bought n products from a
    ranking, their best unpurchased ones are among its n + `count` most popular. The cost is
    therefore linear in the number of purchases, and the partition count scales with it.
    """
    sales = sales.dropna(subset=PURCHASE_KEY)
    purchases = materialize(sales.select(*PURCHASE_KEY).distinct())
    product_stats = materialize(_compute_product_stats(sales, purchases))
    affinities = materialize(_compute_category_affinity(purchases, product_stats))

    customer_totals = affinities.groupBy("cliente_id").agg(
        F.sum("bought").alias("bought"), F.lit(_ALL_PRODUCTS).alias("shelf")
    )
    customer_categories = affinities.unionByName(
        customer_totals, allowMissingColumns=True
    ).withColumn("depth", F.col("bought") + count)
    estimated_rows = (
        customer_categories.select(F.sum("depth")).first()[0] or 0
    ) + purchases.count()
    num_partitions = max(
        math.ceil(estimated_rows / _ROWS_PER_TASK),
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    unpurchased = _exclude_purchased(
        _generate_candidates(
            customer_categories,
            _rank_products_by_category(product_stats),
            num_partitions,
        ),
        purchases,
        num_partitions,
    )
    recommendations = get_top_n_per_group(
        unpurchased, ["cliente_id"], [F.desc("score"), "produto_id"], count
    )
    return recommendations.select("cliente_id", "place", "produto_id")


def _generate_candidates(
    customer_categories: DataFrame, rankings: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the top `depth` products and their `score` for each customer and category.

    The top of each ranking is usually small enough to broadcast, so only the tail ranks
    are joined with the full rankings table.
    """
    join_keys = ["shelf", "rank"]
    is_top_rank = F.col("rank") <= _BROADCAST_TOP_RANKS
    top_rank_range = F.sequence(
        F.lit(1).cast("long"), F.least("depth", F.lit(_BROADCAST_TOP_RANKS))
    )
    top_rank_rows = customer_categories.repartition(
        num_partitions, "cliente_id", "shelf"
    ).withColumn("rank", F.explode(top_rank_range))
    tail_rank_rows = repeat_rows(
        customer_categories.filter(F.col("depth") > _BROADCAST_TOP_RANKS),
        "depth",
        "rank",
    ).filter(~is_top_rank)
    top_products = materialize(rankings.filter(is_top_rank))
    candidates = lookup(top_rank_rows, top_products, join_keys, "inner").unionByName(
        lookup(tail_rank_rows, rankings, join_keys, "inner")
    )
    return candidates.select(
        *PURCHASE_KEY,
        (F.col("buyers") * (_PRIOR_PURCHASES + F.zeroifnull("leaning"))).alias("score"),
    )


def _exclude_purchased(
    candidates: DataFrame, purchases: DataFrame, num_partitions: int
) -> DataFrame:
    """Deduplicate the candidates and drop those the customer has already bought.

    Rows are partitioned by customer, so the top-N limit can be applied before the next shuffle.
    Only hot customer keys are salted, by product.
    """
    salt = F.when(
        HotKeys.find(purchases, ["cliente_id"]).holds_row, F.col("produto_id")
    )
    combined = candidates.unionByName(
        purchases.withColumn("owned", F.lit(True)), allowMissingColumns=True
    )
    partitioned = combined.withColumn("lane", salt).repartition(
        num_partitions, "cliente_id", "lane"
    )
    # A product can come from both its category and the global ranking; the max is its full, category score.
    deduplicated = partitioned.groupBy(*PURCHASE_KEY, "lane").agg(
        F.max("score").alias("score"), F.max("owned").alias("owned")
    )
    return deduplicated.filter(F.isnull("owned")).select(*PURCHASE_KEY, "score")


def _compute_product_stats(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each product's buyer count and `shelf`, the hashed ID of the category it is most often sold under."""
    category_id = F.shiftrightunsigned(F.xxhash64("categoria"), 1).alias("shelf")
    primary_categories = get_latest_per_key(
        sales.groupBy("produto_id", category_id).count(), ["produto_id"], ["count"]
    ).drop("count")
    return (
        purchases.groupBy("produto_id")
        .agg(F.count("*").alias("buyers"))
        .join(primary_categories, "produto_id")
    )


def _compute_category_affinity(
    purchases: DataFrame, product_stats: DataFrame
) -> DataFrame:
    """Count the products `bought` per customer and category, and divide by the category's share of all purchases."""
    total_purchases = product_stats.select(F.sum("buyers")).scalar()
    category_shares = (
        product_stats.groupBy("shelf")
        .agg(F.sum("buyers").alias("purchases"))
        .select("shelf", (F.col("purchases") / total_purchases).alias("share"))
    )
    product_categories = lookup(
        product_stats.select("produto_id", "shelf"), category_shares, "shelf"
    )
    return (
        lookup(purchases, materialize(product_categories), "produto_id")
        .groupBy("cliente_id", "shelf")
        .agg(
            F.count("*").alias("bought"),
            (F.count("*") / F.max("share")).alias("leaning"),
        )
    )


def _rank_products_by_category(product_stats: DataFrame) -> DataFrame:
    """Rank products by popularity, both within their category and globally.

    Ties are broken by a hash, so that the many single-buyer products can be split across partitions.
    """
    exploded = product_stats.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_ALL_PRODUCTS).cast("long")))
    )
    sort_key = (
        F.pmod(F.xxhash64("produto_id"), F.lit(_TIEBREAK_BUCKETS))
        - F.col("buyers") * _TIEBREAK_BUCKETS
    )
    return materialize(
        add_row_numbers(exploded, "rank", sort_key, ["shelf"], tiebreak=["produto_id"])
    )
