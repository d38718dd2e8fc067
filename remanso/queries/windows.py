"""Batch queries over windowed sales aggregates."""

from pyspark.sql import DataFrame, SparkSession

from remanso.functions.measures import cast_amounts_to_double
from remanso.operators.windows import find_spikes, roll_up, window_totals
from remanso.plans.publishing import WindowStore
from remanso.queries import sql_fragments as sql
from remanso.queries.common import WINDOW_LAKE
from remanso.sources.lake import Lake, with_partition_date
from remanso.sources.retail import EVENTS
from remanso.sources.workspace import Workspace


def window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, revenue and item count per category and 30-second window."""
    return cast_amounts_to_double(window_totals(EVENTS.read(spark, data_dir)))


WINDOW_SALES_SQL = sql.windows("eventos_venda")


def window_sales_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store totals for on-time sales, merge in late-arriving sales, and return the corrected windows."""
    events_df = EVENTS.read(spark, data_dir)
    store = WindowStore(spark, Workspace(spark, "late-refresh").path(WINDOW_LAKE))
    store.store_on_time(events_df)
    store.refresh(events_df)
    return cast_amounts_to_double(store.read().filter("late_rows > 0").drop("dt"))


WINDOW_SALES_LATE_REFRESH_SQL = f"""
SELECT *, late_rows = qtd_eventos AS was_missing FROM (
    SELECT categoria, {sql.WINDOW_START} AS window_start, {sql.WINDOW_END} AS window_end, {sql.MEASURES},
        count(*) FILTER (recebido_em > {sql.WINDOW_END} + INTERVAL 1 MINUTE) AS late_rows
    FROM eventos_venda GROUP BY ALL
) WHERE late_rows > 0"""


def window_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored window totals by hour and day, per category and overall, including the peak window."""
    totals_df = with_partition_date(
        window_totals(EVENTS.read(spark, data_dir)), "window_start"
    )
    lake = Lake.create(totals_df, Workspace(spark, "window-rollup").path(WINDOW_LAKE))
    return cast_amounts_to_double(roll_up(lake.read()))


WINDOW_SALES_ROLLUP_SQL = f"""
WITH windows AS (
    SELECT grouping(categoria) = 1 AS all_categories, categoria, {sql.WINDOW_START} AS window_start,
        count(*) AS events, sum(valor_total) AS revenue, sum(quantidade) AS items
    FROM eventos_venda WHERE data_venda IS NOT NULL GROUP BY window_start, ROLLUP (categoria)
)
SELECT grain, date_trunc(grain, window_start AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS period_start,
    all_categories, categoria, sum(events)::BIGINT AS qtd_eventos, sum(revenue)::DOUBLE AS faturamento,
    sum(items)::BIGINT AS qtd_itens, max(events) AS peak_eventos,
    first(window_start ORDER BY events DESC, window_start) AS peak_window_start
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM windows) GROUP BY ALL"""


def window_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows where a category has at least five events and over ten times its preceding-hour mean."""
    return find_spikes(
        window_totals(EVENTS.read(spark, data_dir)), min_events=5, factor=10
    )


WINDOW_SALES_SPIKES_SQL = f"""
SELECT categoria, window_start, qtd_eventos,
    coalesce(sum(qtd_eventos) OVER hour_before, 0)::BIGINT AS previous_hour_eventos
FROM ({sql.windows("eventos_venda")})
WINDOW hour_before AS (
    PARTITION BY categoria ORDER BY epoch(window_start) RANGE BETWEEN 3600 PRECEDING AND 30 PRECEDING
)
QUALIFY qtd_eventos >= 5 AND 12 * qtd_eventos > previous_hour_eventos"""
