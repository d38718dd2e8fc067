"""Keyed tables maintained by streaming upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.functions.frames import create_empty_df
from remanso.functions.measures import aggregate_sale_measures
from remanso.operators.changes import VERSION_ORDER, change_versions, register_versions
from remanso.plans.merging import KeyedTable
from remanso.schemas import CUSTOMER_SCHEMA
from remanso.streaming.runs import StreamRun


def stream_product_totals(sales: DataFrame, path: str, run: StreamRun) -> KeyedTable:
    """Maintain each product's measures and first and last sale times, no matter how late sales arrive.

    Running totals are held in streaming state, and each batch upserts those that changed. They
    overwrite the stored totals rather than incrementing them, so a replayed batch never double-counts.
    """
    totals = sales.groupBy("produto_id").agg(
        *aggregate_sale_measures(),
        F.min("data_venda").alias("first_sale"),
        F.max("data_venda").alias("last_sale")
    )
    table = KeyedTable(
        sales.sparkSession,
        path,
        totals.schema,
        key=["produto_id"],
        order=["qtd_eventos"],
    )
    with table.merging() as merge:
        run.into_function(totals, lambda batch, _: merge(batch), "update")
    return table


class CustomerReplica:
    """A replica of the customer table, kept in sync from its change data capture (CDC) log.

    Deleted customers are kept as tombstones, so that an older change arriving late cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = register_versions(create_empty_df(spark, CUSTOMER_SCHEMA)).schema
        self._table = KeyedTable(spark, path, schema, ["cliente_id"], VERSION_ORDER)

    def load(self, register: DataFrame) -> None:
        """Merge a snapshot of the customer table. Rows older than the replica's version are ignored."""
        self._table.merge(register_versions(register))

    def follow(self, changes: DataFrame, run: StreamRun) -> None:
        """Apply a stream of inserts, updates and deletes, which may arrive out of order."""
        with self._table.merging() as merge:
            run.into_function(change_versions(changes), lambda batch, _: merge(batch))

    def read(self) -> DataFrame:
        return self._table.read().filter("NOT deleted").select(*CUSTOMER_SCHEMA.names)
