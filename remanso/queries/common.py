"""Constants and helpers shared by multiple queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.functions.sizing import spread_for_parsing
from remanso.plans.crawling import CATALOG_DATABASE
from remanso.schemas import SALE_COLUMNS
from remanso.sources.catalog import CatalogTable, create_database
from remanso.sources.lake import RAW_DATASET, WINDOW_DATASET, with_partition_date
from remanso.sources.retail import EVENTS, STAGING
from remanso.sources.workspace import Workspace

RAW_LAKE = f"datalake/{RAW_DATASET}"
WINDOW_LAKE = f"datalake/{WINDOW_DATASET}"

# Incremental jobs receive the historical data in batches, split at these timestamps.
FIRST_BATCH_CUTOFF = datetime.datetime(2025, 3, 15, tzinfo=datetime.UTC)
SECOND_BATCH_CUTOFF = datetime.datetime(2025, 3, 27, tzinfo=datetime.UTC)
BATCH_CUTOFFS = (FIRST_BATCH_CUTOFF, SECOND_BATCH_CUTOFF)


def read_dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events with a non-null sale timestamp in the raw lake's schema: the sale columns plus `dt`."""
    return with_partition_date(
        EVENTS.read(spark, data_dir)
        .filter(F.isnotnull("data_venda"))
        .select(*SALE_COLUMNS)
    )


def read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging extract, partitioned for parallel parsing."""
    return spread_for_parsing(STAGING.read(spark, data_dir))


def new_catalog_database(spark: SparkSession, workspace: Workspace) -> str:
    """Create a catalog database named after and stored in this run's workspace, and return its name."""
    name = workspace.name.replace("-", "_")
    create_database(spark, name, workspace.path("warehouse"))
    return name


def new_catalog_table(spark: SparkSession, workspace: Workspace) -> CatalogTable:
    """Return a table reference in the crawler's database with a name unique to this run."""
    create_database(spark, CATALOG_DATABASE, workspace.path("warehouse"))
    return CatalogTable(spark, f"{CATALOG_DATABASE}.{workspace.name.replace('-', '_')}")
