"""A star schema for reporting: a sales fact table with customer, product and date dimensions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remanso.functions.times import to_date_key, to_utc_date
from remanso.operators.integration import LookupTable, enrich, union_by_name
from remanso.operators.ordering import add_row_numbers
from remanso.session import run_concurrently
from remanso.sources.workspace import store

UNKNOWN_MEMBER = 0


def build_star_schema(
    sales_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    output_path: str,
) -> DataFrame:
    """Write the fact and dimension tables to a new folder, validate foreign keys, and return the fact table.

    Customers and products get surrogate keys starting at 1 in natural key order, and date keys use
    yyyyMMdd. Key 0 in each dimension is the unknown member, used for null and unmatched values.
    """
    customer_dim, product_dim, date_dim = run_concurrently(
        sales_df.sparkSession,
        [
            partial(
                _write_dimension_with_surrogate_keys,
                customers_df,
                "cliente_id",
                "customer_key",
                f"{output_path}/dim_customer",
            ),
            partial(
                _write_dimension_with_surrogate_keys,
                products_df,
                "produto_id",
                "product_key",
                f"{output_path}/dim_product",
            ),
            partial(
                _write_dimension,
                _build_date_dimension(sales_df),
                "date_key",
                f"{output_path}/dim_date",
            ),
        ],
    )
    lookup_tables = [
        LookupTable(customer_dim, "cliente_id", ["customer_key"]),
        LookupTable(product_dim, "produto_id", ["product_key"]),
    ]
    dimensions = {
        "customer_key": customer_dim,
        "product_key": product_dim,
        "date_key": date_dim,
    }
    fact_df = store(
        enrich(sales_df, lookup_tables)
        .withColumn("date_key", to_date_key(to_utc_date("data_venda")))
        .select("evento_id", *dimensions, "quantidade", "valor_total")
        .fillna(UNKNOWN_MEMBER, list(dimensions)),
        f"{output_path}/fact_sales",
    )
    check_foreign_keys(fact_df, dimensions)
    return fact_df


def check_foreign_keys(fact_df: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Raise if a foreign key is missing from its dimension. `dimensions` maps key columns to dimension tables."""
    orphan = union_by_name(
        fact_df.select(key)
        .distinct()
        .join(dimension_df, key, "anti")
        .select(F.lit(key), key)
        .toDF("key", "value")
        for key, dimension_df in dimensions.items()
    ).first()
    if orphan:
        raise ValueError(f"{orphan.key} {orphan.value} is not in its dimension")


def _build_date_dimension(sales_df: DataFrame) -> DataFrame:
    dates_df = (
        sales_df.select(to_utc_date("data_venda").alias("date")).dropna().distinct()
    )
    return dates_df.select(
        to_date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        (F.weekday("date") + 1).alias("iso_weekday"),
    )


def _write_dimension_with_surrogate_keys(
    register: DataFrame, natural_key: str, key: str, path: str
) -> DataFrame:
    numbered_df = add_row_numbers(register, key, F.col(natural_key))
    return _write_dimension(numbered_df.select(key, *register.columns), key, path)


def _write_dimension(members: DataFrame, key: str, path: str) -> DataFrame:
    unknown_key = F.lit(UNKNOWN_MEMBER).cast(members.schema[key].dataType).alias(key)
    return store(
        union_by_name(
            [
                members,
                members.sparkSession.range(1, numPartitions=1).select(unknown_key),
            ]
        ),
        path,
    )
