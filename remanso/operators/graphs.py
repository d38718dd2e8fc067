"""Graph algorithms for customer identity resolution and product replacement chains of any length.

Both algorithms shorten every path by a constant factor per iteration, and materialize each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.functions.text import null_if_empty
from remanso.operators.joins import lookup
from remanso.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its connected component.

    Roots themselves are omitted. In each iteration a node takes its smallest neighbour as parent, its
    parent edge is redirected to the grandparent, and its other edges to the parents of their endpoints
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019).
    """
    edges_df = _canonicalize_edges(
        edges_df.toDF("one", "other").withColumn("moved", F.lit(True))
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        with_high_parent_df = lookup(
            edges_df, parents_df.toDF("high", "high_parent"), "high"
        )
        with_parents_df = lookup(
            with_high_parent_df,
            parents_df.toDF("low", "low_parent"),
            "low",
            keys_like=edges_df,
        )
        is_parent_edge = F.col("low") == F.col("high_parent")
        edges_df = _canonicalize_edges(
            with_parents_df.select(
                F.when(is_parent_edge, F.col("high"))
                .otherwise(F.col("high_parent"))
                .alias("one"),
                F.coalesce("low_parent", "low").alias("other"),
                (~is_parent_edge | F.isnotnull("low_parent")).alias("moved"),
            )
        )
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter(F.col("one") != F.col("other"))
        .groupBy(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        )
        .agg(F.max("moved").alias("moved"))
    )


def find_terminal_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each `node` with its terminal node (`end`) and the `hops` to it, given one successor per node.

    Nodes whose path enters a cycle are omitted. Uses pointer jumping: each iteration doubles the
    distance covered, and resolves at least one more node while any can still reach a terminal node.
    """
    paths_df = materialize(
        edges_df.toDF("node", "end").withColumns(
            {"hops": F.lit(1).cast("long"), "ended": F.lit(False)}
        )
    )
    previous_count = None
    unresolved_count = paths_df.count()
    while unresolved_count not in (0, previous_count):
        next_paths_df = paths_df.toDF("end", "next_end", "next_hops", "next_ended")
        paths_df = materialize(
            lookup(paths_df, next_paths_df, "end").select(
                "node",
                F.coalesce("next_end", "end").alias("end"),
                (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
                F.coalesce("next_ended", F.lit(True)).alias("ended"),
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths_df.filter("NOT ended").count()
    return paths_df.filter("ended").drop("ended")


def resolve_customer_identities(customers_df: DataFrame) -> DataFrame:
    """Group records connected by shared emails or phones, and flag each group's latest record as the survivor."""
    contact_keys = F.array(
        F.concat(F.lit("email "), null_if_empty(F.lower(F.trim("email")))),
        F.concat(
            F.lit("phone "), null_if_empty(F.regexp_replace("telefone", "[^0-9]", ""))
        ),
    )
    contacts_df = customers_df.select(
        "cliente_id", F.explode(F.array_compact(contact_keys)).alias("contact")
    )
    # Linking customers who share a contact to the smallest of their ids connects them with one edge each.
    shared_contacts_df = materialize(
        contacts_df.groupBy("contact")
        .agg(F.min("cliente_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges_df = lookup(contacts_df, shared_contacts_df, "contact", "inner").select(
        "cliente_id", "first_holder"
    )
    members_df = (
        customers_df.select("cliente_id", "atualizado_em")
        .join(
            connected_components(edges_df).toDF("cliente_id", "group_id"),
            "cliente_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("group_id", "cliente_id"))
    )
    survivor_id = F.min(F.struct(-F.unix_micros("atualizado_em"), "cliente_id"))[
        "cliente_id"
    ]
    groups_df = materialize(
        members_df.groupBy("group_id").agg(
            F.count("*").alias("group_size"), survivor_id.alias("survivor")
        )
    )
    return lookup(members_df, groups_df, "group_id").select(
        "cliente_id",
        "group_id",
        "group_size",
        (F.col("cliente_id") == F.col("survivor")).alias("is_survivor"),
    )


def compute_successor_revenue(products_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return each product with its current successor, its own revenue, and the revenue of its product line."""
    product_ids_df = products_df.select("produto_id")
    replaced_df = products_df.select("produto_id", "substituido_por").dropna()
    edges_df = lookup(
        replaced_df, product_ids_df.toDF("substituido_por"), "substituido_por", "semi"
    )
    terminal_nodes_df = find_terminal_nodes(edges_df).withColumnRenamed(
        "node", "produto_id"
    )
    revenue_df = sales_df.groupBy("produto_id").agg(
        F.sum("valor_total").alias("own_revenue")
    )
    is_current = F.isnull("substituido_por")
    resolved_df = materialize(
        product_ids_df.join(edges_df, "produto_id", "left")
        .join(terminal_nodes_df, "produto_id", "left")
        .join(revenue_df, "produto_id", "left")
        .select(
            "produto_id",
            F.when(is_current, F.col("produto_id"))
            .otherwise(F.col("end"))
            .alias("current_id"),
            F.when(is_current, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
            F.zeroifnull("own_revenue").alias("own_revenue"),
        )
    )
    line_revenue_df = resolved_df.groupBy("current_id").agg(
        F.sum("own_revenue").alias("line_revenue")
    )
    return lookup(resolved_df, line_revenue_df, "current_id")
