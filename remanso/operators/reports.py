"""Sales and customer reports. Amounts stay exact decimals; `cast_amounts_to_double` converts them to doubles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remanso.functions.measures import (
    TOTAL_DECIMAL_TYPE,
    MEASURES,
    sum_measures,
    aggregate_sale_measures,
)
from remanso.functions.times import to_utc_date, to_utc_week_start
from remanso.operators.joins import lookup
from remanso.operators.ordering import get_top_n_per_group
from remanso.operators.statistics import exact_quantiles
from remanso.sources.workspace import materialize

SCORE_LEVELS = 5


def compute_daily_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the measures by sale date (`dt`) and `keys`. Sales with a null timestamp are excluded."""
    sale_date = to_utc_date("data_venda").alias("dt")
    return (
        sales.filter(F.isnotnull("data_venda"))
        .groupBy(sale_date, *keys)
        .agg(*aggregate_sale_measures())
    )


def compute_daily_trend(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Build a gap-filled daily revenue series per official category, with rolling and month-to-date metrics."""
    official_categories = categories.select("categoria")
    totals = materialize(
        compute_daily_totals(sales, "categoria").join(official_categories, "categoria")
    )
    date_spine = totals.select(F.sequence(F.min("dt"), F.max("dt"))).scalar()
    series = (
        official_categories.withColumn("days", date_spine)
        .select("categoria", F.explode("days").alias("dt"))
        .join(totals, ["categoria", "dt"], "left")
        .select(
            "categoria",
            "dt",
            *[F.zeroifnull(name).alias(name) for name in ("qtd_eventos", "faturamento")]
        )
    )
    category_window = Window.partitionBy("categoria").orderBy("dt")
    week_window = category_window.rowsBetween(-6, Window.currentRow)
    month_window = Window.partitionBy("categoria", F.trunc("dt", "month")).orderBy("dt")
    return series.withColumns(
        {
            "average_7_days": F.sum("faturamento").over(week_window).cast("double")
            / F.count("*").over(week_window),
            "week_before": F.lag("faturamento", 7).over(category_window),
            "month_to_date": F.sum("faturamento").over(month_window),
        }
    )


def get_top_products(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue per day and category, breaking ties by lowest product ID."""
    totals = compute_daily_totals(
        sales.dropna(subset=["produto_id", "valor_total"]), "categoria", "produto_id"
    )
    top_n = materialize(
        get_top_n_per_group(
            totals, ["dt", "categoria"], [F.desc("faturamento"), "produto_id"], n
        )
    )
    enriched = lookup(top_n, products.select("produto_id", "nome"), "produto_id")
    return enriched.select("dt", "categoria", "place", "produto_id", "nome", *MEASURES)


def aggregate_by_state_and_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales and exact distinct customer counts over a cube of state and segment.

    Sales are pre-aggregated per customer, which removes skew from the join. Each customer belongs
    to one group per grain, so a plain count then gives the distinct count.
    """
    grains = F.lit(["uf_segmento", "uf", "segmento", "total"])
    return (
        sales.groupBy("cliente_id")
        .agg(*aggregate_sale_measures())
        .join(customers.select("cliente_id", "uf", "segmento"), "cliente_id", "left")
        .cube("uf", "segmento")
        .agg(
            F.grouping_id().alias("level"),
            *sum_measures(),
            F.count("cliente_id").alias("customers")
        )
        .select(
            F.get(grains, F.col("level").cast("int")).alias("grain"),
            "uf",
            "segmento",
            *MEASURES,
            "customers"
        )
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) metrics and score them from 1 to 5.

    A score increases by one for each exact quintile boundary the value exceeds, so ties get the
    same score and no global ranking of customers is needed.
    """
    customers = materialize(
        sales.dropna(subset=["cliente_id", "data_venda"])
        .groupBy("cliente_id", "data_venda")
        .agg(F.sum("valor_total").alias("spent"))
        .groupBy("cliente_id")
        .agg(
            F.max("data_venda").alias("last_sale"),
            F.count("*").alias("checkouts"),
            F.zeroifnull(F.sum("spent")).alias("faturamento"),
        )
    )
    metrics = {
        "recency_score": F.unix_micros("last_sale").cast(TOTAL_DECIMAL_TYPE),
        "frequency_score": F.col("checkouts").cast(TOTAL_DECIMAL_TYPE),
        "value_score": F.col("faturamento").cast(TOTAL_DECIMAL_TYPE),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    quintiles = exact_quantiles(
        metric_values, "value", SCORE_LEVELS, ["score"]
    ).collect()

    def compute_score(name: str) -> Column:
        exceeded_flags = [
            (metrics[name] > row.value).cast("int")
            for row in quintiles
            if row.score == name
        ]
        return sum(exceeded_flags, F.lit(1))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def weekly_retention(sales: DataFrame) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by week of first purchase."""
    cohort_size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers")))
    return (
        sales.dropna(subset=["cliente_id", "data_venda"])
        .select("cliente_id", to_utc_week_start("data_venda").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("cliente_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size.over(Window.partitionBy("cohort_week")))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
