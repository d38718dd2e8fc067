"""Queries that create, load, merge and version tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.operators.changes import (
    current_customers,
    customer_history,
    customer_versions,
    diff_versions,
)
from remanso.plans.lifecycle import (
    run_table_lifecycle,
    insert_checked,
    insert_literals,
    select_ordered,
)
from remanso.plans.merging import CurrentSales
from remanso.queries import sql_fragments as sql
from remanso.queries.common import new_catalog_database
from remanso.schemas import CUSTOMER_ATTRIBUTES, INSERT, SALE_SCHEMA, SALE_COLUMNS
from remanso.sources.catalog import CatalogTable
from remanso.sources.retail import (
    ADJUSTMENTS,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    EVENTS,
    PRODUCTS,
)
from remanso.sources.snapshots import SnapshotStore
from remanso.sources.workspace import Workspace

PRODUCT_ORDER = "marca ASC NULLS FIRST, preco_lista DESC NULLS LAST, produto_id"


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a catalog table of customers, read it in ID order, then drop it along with its files."""
    workspace = Workspace(spark, "lifecycle")
    customers_df = CUSTOMERS.read(spark, data_dir).select("cliente_id", "nome")
    return run_table_lifecycle(
        customers_df, f"{new_catalog_database(spark, workspace)}.clientes"
    )


TABLE_LIFECYCLE_SQL = """
SELECT cliente_id AS id, nome, row_number() OVER (ORDER BY cliente_id) AS ordinal FROM cadastro_clientes"""


def table_user_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a persistent product table, run two valid inserts and a rejected one, and return the sorted rows."""
    table = CatalogTable(
        spark, f"{new_catalog_database(spark, Workspace(spark, 'statements'))}.produtos"
    )
    table.create(PRODUCTS.schema)
    for category_filter in (F.isnotnull("categoria"), F.isnull("categoria")):
        insert_checked(table, PRODUCTS.read(spark, data_dir).filter(category_filter))
    with suppress(ValueError):
        insert_literals(
            table, [[key, *[None] * (len(PRODUCTS.schema) - 1)] for key in (0, "x")]
        )
    return select_ordered(table, PRODUCT_ORDER)


TABLE_USER_STATEMENTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {PRODUCT_ORDER}) AS ordinal FROM cadastro_produtos ORDER BY ordinal"""


def table_append_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sale events and then late inserts to a catalog table, which each load creates if it does not exist."""
    table = CatalogTable(
        spark, f"{new_catalog_database(spark, Workspace(spark, 'loads'))}.vendas"
    )
    late_inserts_df = ADJUSTMENTS.read(spark, data_dir).filter(
        F.col("operacao") == INSERT
    )
    for batch_df in (EVENTS.read(spark, data_dir), late_inserts_df):
        table.create(SALE_SCHEMA, if_absent=True)
        table.insert(batch_df.select(*SALE_COLUMNS))
    return table.read()


TABLE_APPEND_LOADS_SQL = f"""
SELECT {sql.SALE} FROM eventos_venda UNION ALL SELECT {sql.SALE} FROM ajustes_venda WHERE operacao = 'I'"""


def table_merge_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late inserts, corrections and cancellations into a stored table of current sales."""
    table = CurrentSales(spark, Workspace(spark, "adjustments").path("current_sales"))
    table.load(EVENTS.read(spark, data_dir))
    table.merge(ADJUSTMENTS.read(spark, data_dir))
    return table.read()


TABLE_MERGE_ADJUSTMENTS_SQL = f"""
WITH loaded AS (
    SELECT {sql.SALE} FROM eventos_venda
    QUALIFY row_number() OVER (
        PARTITION BY evento_id
        ORDER BY recebido_em DESC, {", ".join(f"{name} DESC NULLS LAST" for name in SALE_COLUMNS)}
    ) = 1
)
SELECT {sql.SALE}, ajuste_id FROM ajustes_venda
QUALIFY row_number() OVER (PARTITION BY evento_id ORDER BY ajustado_em DESC, ajuste_id DESC) = 1
    AND operacao <> 'D'
UNION ALL
SELECT *, NULL FROM loaded ANTI JOIN ajustes_venda USING (evento_id)"""


def table_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the SCD Type 2 history of each customer's state and segment."""
    versions_df = customer_versions(
        CUSTOMERS.read(spark, data_dir), CUSTOMER_CHANGES.read(spark, data_dir)
    )
    return Workspace(spark, "customer-history").store(
        customer_history(versions_df), "history"
    )


TABLE_CUSTOMER_HISTORY_SQL = f"""
WITH turns AS (
    SELECT *, if(deleted, NULL, [uf, segmento]) AS state FROM ({sql.CUSTOMER_VERSIONS})
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cliente_id ORDER BY atualizado_em)
)
SELECT cliente_id, atualizado_em AS valid_from,
    lead(atualizado_em) OVER (PARTITION BY cliente_id ORDER BY atualizado_em) AS valid_to,
    uf, segmento, valid_to IS NULL AS is_current
FROM turns QUALIFY NOT deleted"""


def table_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the customer table before and after applying changes, and return the diff."""
    snapshots = SnapshotStore(spark, Workspace(spark, "version-diff").path("customers"))
    old_df = snapshots.read(snapshots.add(CUSTOMERS.read(spark, data_dir)))
    new_df = current_customers(
        customer_versions(old_df, CUSTOMER_CHANGES.read(spark, data_dir))
    )
    return diff_versions(
        old_df, snapshots.read(snapshots.add(new_df)), "cliente_id", CUSTOMER_ATTRIBUTES
    )


_CHANGED_COLUMNS = sql.concat_matching_names(
    {name: f"old.{name} IS DISTINCT FROM new.{name}" for name in CUSTOMER_ATTRIBUTES}
)
TABLE_VERSION_DIFF_SQL = f"""
SELECT cliente_id,
    CASE WHEN old.cliente_id IS NULL THEN 'inserted' WHEN new.cliente_id IS NULL THEN 'deleted'
        ELSE 'updated' END AS change_kind,
    if(change_kind = 'updated', {_CHANGED_COLUMNS}, NULL) AS changed_columns
FROM cadastro_clientes old FULL JOIN ({sql.CURRENT_CUSTOMERS}) new USING (cliente_id)
WHERE changed_columns IS DISTINCT FROM ''"""
