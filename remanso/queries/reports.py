"""Reports on sales, customers and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.functions.measures import cast_amounts_to_double
from remanso.operators import graphs, reports, statistics
from remanso.operators.baskets import find_frequent_pairs
from remanso.operators.skew import heavy_hitters
from remanso.queries import sql_fragments as sql
from remanso.queries.common import read_dated_sales
from remanso.sources.retail import CATEGORIES, CUSTOMERS, EVENTS, PRODUCTS
from remanso.sources.workspace import Workspace


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per canonical category, with a moving average and month-to-date total."""
    trend = reports.compute_daily_trend(
        EVENTS.read(spark, data_dir), CATEGORIES.read(spark, data_dir)
    )
    return cast_amounts_to_double(trend, "faturamento", "week_before", "month_to_date")


SALES_DAILY_TREND_SQL = f"""
WITH sales AS (SELECT * FROM ({sql.DATED_SALES}) SEMI JOIN cadastro_categorias USING (categoria)),
calendar AS (
    SELECT categoria, unnest((SELECT generate_series(min(dt), max(dt), INTERVAL 1 DAY) FROM sales))::DATE AS dt
    FROM cadastro_categorias
),
days AS (
    SELECT categoria, dt, count(evento_id) AS qtd_eventos, coalesce(sum(valor_total), 0) AS revenue
    FROM calendar LEFT JOIN sales USING (categoria, dt) GROUP BY ALL
)
SELECT categoria, dt, qtd_eventos, revenue::DOUBLE AS faturamento,
    (sum(revenue) OVER last_week)::DOUBLE / count(*) OVER last_week AS average_7_days,
    (lag(revenue, 7) OVER (PARTITION BY categoria ORDER BY dt))::DOUBLE AS week_before,
    (sum(revenue) OVER (PARTITION BY categoria, last_day(dt) ORDER BY dt))::DOUBLE AS month_to_date
FROM days WINDOW last_week AS (PARTITION BY categoria ORDER BY dt ROWS 6 PRECEDING)"""


def sales_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and day."""
    return cast_amounts_to_double(
        reports.get_top_products(
            EVENTS.read(spark, data_dir), PRODUCTS.read(spark, data_dir), 10
        )
    )


SALES_TOP_PRODUCTS_SQL = f"""
SELECT dt, sale.categoria,
    (row_number() OVER (PARTITION BY dt, sale.categoria ORDER BY sum(valor_total) DESC, produto_id))::INTEGER AS place,
    produto_id, nome, {sql.MEASURES}
FROM ({sql.DATED_SALES}) sale LEFT JOIN cadastro_produtos USING (produto_id)
WHERE produto_id IS NOT NULL AND valor_total IS NOT NULL
GROUP BY dt, sale.categoria, produto_id, nome QUALIFY place <= 10"""


def sales_by_state_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and distinct customers by state and segment, with subtotals and a grand total."""
    return cast_amounts_to_double(
        reports.aggregate_by_state_and_segment(
            EVENTS.read(spark, data_dir), CUSTOMERS.read(spark, data_dir)
        )
    )


SALES_BY_STATE_AND_SEGMENT_SQL = f"""
SELECT ['uf_segmento', 'uf', 'segmento', 'total'][grouping(uf, segmento) + 1] AS grain, uf, segmento,
    {sql.MEASURES}, count(DISTINCT cliente_id) AS customers
FROM eventos_venda LEFT JOIN cadastro_clientes USING (cliente_id)
GROUP BY CUBE (uf, segmento) HAVING count(*) > 0"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM) quintile scores."""
    return cast_amounts_to_double(
        reports.compute_rfm_scores(EVENTS.read(spark, data_dir))
    )


CUSTOMER_VALUE_SCORES_SQL = f"""
SELECT cliente_id, last_sale, checkouts, spent::DOUBLE AS faturamento,
    (1 + 5 * (rank() OVER (ORDER BY last_sale) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY checkouts) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM (
    SELECT cliente_id, max(data_venda) AS last_sale, count(DISTINCT data_venda) AS checkouts,
        coalesce(sum(valor_total), 0) AS spent
    FROM ({sql.DATED_SALES}) WHERE cliente_id IS NOT NULL GROUP BY cliente_id
)"""


def customer_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by week of first purchase."""
    return reports.weekly_retention(EVENTS.read(spark, data_dir))


CUSTOMER_WEEKLY_RETENTION_SQL = f"""
WITH sales AS (
    SELECT cliente_id, date_trunc('week', dt)::DATE AS monday,
        min(monday) OVER (PARTITION BY cliente_id) AS cohort_week
    FROM ({sql.DATED_SALES}) WHERE cliente_id IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT cliente_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT cliente_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM sales JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_since, cohort_size"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by grouping records transitively linked by email or phone number."""
    return graphs.resolve_customer_identities(CUSTOMERS.read(spark, data_dir))


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT cliente_id, unnest([
        'email ' || nullif(lower(trim(email, ' ')), ''),
        'phone ' || nullif(regexp_replace(telefone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM cadastro_clientes
),
reachable AS (
    SELECT cliente_id, cliente_id AS other FROM cadastro_clientes
    UNION
    SELECT reachable.cliente_id, sharer.cliente_id
    FROM reachable JOIN contacts own ON own.cliente_id = other JOIN contacts sharer USING (contact)
)
SELECT cliente_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    row_number() OVER (PARTITION BY group_id ORDER BY atualizado_em DESC, cliente_id) = 1 AS is_survivor
FROM cadastro_clientes
JOIN (SELECT cliente_id, min(other) AS group_id FROM reachable GROUP BY ALL) USING (cliente_id)"""


def product_successor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve product replacement chains and roll up revenue from retired IDs to the current product."""
    successor_revenue = graphs.compute_successor_revenue(
        PRODUCTS.read(spark, data_dir), EVENTS.read(spark, data_dir)
    )
    return cast_amounts_to_double(successor_revenue, "own_revenue", "line_revenue")


PRODUCT_SUCCESSOR_SALES_SQL = """
WITH RECURSIVE lines AS (
    SELECT produto_id, produto_id AS current_id, 0 AS hops
    FROM cadastro_produtos ANTI JOIN (SELECT produto_id AS substituido_por FROM cadastro_produtos)
        USING (substituido_por)
    UNION ALL
    SELECT older.produto_id, current_id, hops + 1
    FROM lines JOIN cadastro_produtos older ON older.substituido_por = lines.produto_id
),
revenue AS (
    SELECT produto_id, coalesce(sum(valor_total), 0) AS own
    FROM cadastro_produtos LEFT JOIN eventos_venda USING (produto_id) GROUP BY ALL
)
SELECT produto_id, current_id, hops, own::DOUBLE AS own_revenue,
    if(current_id IS NULL, NULL, sum(own) OVER (PARTITION BY current_id))::DOUBLE AS line_revenue
FROM revenue LEFT JOIN lines USING (produto_id)"""


def products_bought_together(
    spark: SparkSession, data_dir: str, min_checkouts: int = 2
) -> DataFrame:
    """Find product pairs frequently bought in the same checkout and compute their lift."""
    return find_frequent_pairs(EVENTS.read(spark, data_dir), min_checkouts)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT cliente_id, data_venda, produto_id, count(*) OVER (PARTITION BY produto_id) AS checkouts
    FROM eventos_venda WHERE cliente_id IS NOT NULL AND data_venda IS NOT NULL AND produto_id IS NOT NULL
    GROUP BY cliente_id, data_venda, produto_id
)
SELECT a.produto_id AS product_a, b.produto_id AS product_b, count(*) AS together,
    a.checkouts AS checkouts_a, b.checkouts AS checkouts_b,
    together * (SELECT count(DISTINCT (cliente_id, data_venda)) FROM items) / (checkouts_a * checkouts_b) AS lift
FROM items a JOIN items b USING (cliente_id, data_venda) WHERE a.produto_id < b.produto_id
GROUP BY product_a, product_b, checkouts_a, checkouts_b HAVING together >= 2"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct customers per category from stored sketches."""
    sketches = statistics.daily_distinct_sketches(
        read_dated_sales(spark, data_dir), "cliente_id", ["categoria"]
    )
    stored_sketches = Workspace(spark, "distinct-customers").store(sketches, "sketches")
    estimates = statistics.rolling_distinct(stored_sketches, ["categoria"], days=7)
    return estimates.withColumnsRenamed(
        {"in_day": "customers_day", "in_period": "customers_7_days"}
    )


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per category and day."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sales = read_dated_sales(spark, data_dir)
    return statistics.approximate_amount_quantiles(
        sales, "valor_total", quantiles, ["categoria", "dt"]
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer and product keys, including all with at least 1% of events and none below 0.5%."""
    hot_keys = heavy_hitters(
        EVENTS.read(spark, data_dir), ["cliente_id", "produto_id"], share=0.0075
    )
    return hot_keys.select(
        "column_name", F.col("value").alias("hot_id"), "estimated_rows"
    )
