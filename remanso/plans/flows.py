"""ETL flows that ingest, clean, enrich and publish data in a single job.

Column names that start with an underscore are reserved for internal use.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remanso.functions.sizing import spread_for_parsing
from remanso.functions.text import quoted
from remanso.operators.cleaning import (
    SALE_RULES,
    CleaningRules,
    get_valid_rows,
    deduplicate_by_rules,
    get_rejected_rows,
    validate,
)
from remanso.operators.integration import LookupTable, enrich, union_by_name
from remanso.plans.crawling import crawl
from remanso.plans.merging import upsert
from remanso.schemas import TEXT, build_schema
from remanso.session import run_concurrently
from remanso.sources.catalog import CatalogTable
from remanso.sources.database import Database
from remanso.sources.lake import DAY_COLUMN, Lake, with_partition_date
from remanso.sources.snapshots import SnapshotStore
from remanso.sources.workspace import materialize, temporary_tables

# Optional struct column with lineage metadata for each source row, such as file and line number.
# Rows with a non-null `corrupt_record` field in this struct are rejected as malformed.
ORIGIN = "_origin"


@dataclass(frozen=True)
class LakeDestination:
    """A lake partitioned by the date of the `day_of` column, optionally registered as a catalog `table`.

    Without a key, a run overwrites the partitions present in its output. With a key, it upserts across
    all partitions, keeping an existing row only if it is a later version than the incoming one.
    """

    path: str
    day_of: str
    table: str | None = None

    def publish(
        self, df: DataFrame, columns: Sequence[str], rules: CleaningRules
    ) -> Lake:
        output_df = with_partition_date(df, self.day_of).select(
            *(name for name in columns if name != DAY_COLUMN), DAY_COLUMN
        )
        lake = Lake(df.sparkSession, self.path, output_df.schema)
        if rules.key and lake.folders():
            order_columns = [
                name for name in rules.latest_by if name in output_df.columns
            ]
            upsert(
                lake,
                materialize(output_df),
                rules.key,
                order_columns,
                keys_move=True,
                changes_win_ties=True,
            )
        else:
            lake.replace_partitions(output_df)
        if self.table:
            crawl(self.path, CatalogTable(df.sparkSession, self.table))
        return lake


@dataclass(frozen=True)
class DatabaseDestination:
    """A database table that each run fully overwrites in a single transaction."""

    database: Database
    table: str

    def publish(
        self, df: DataFrame, columns: Sequence[str], rules: CleaningRules
    ) -> None:
        self.database.replace(materialize(df.select(*columns)), self.table)


@dataclass(frozen=True)
class Flow:
    """An ETL job defined by named sources, cleaning rules, lookup tables (`registers`) and a destination.

    `derived` maps new column names to SQL expressions. `columns` selects what to publish (default: all).
    Each row's source name goes in `source`, or in `flow_source` if the data already has a `source` column.
    Each run writes its rejected rows and `other_rejects`, as strings, to a new snapshot in `quarantine`.
    """

    sources: Mapping[str, DataFrame]
    rules: CleaningRules
    destination: LakeDestination | DatabaseDestination
    quarantine: str
    registers: Sequence[LookupTable] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    columns: Sequence[str] = ()
    other_rejects: Sequence[DataFrame] = ()

    def __post_init__(self) -> None:
        if not self.sources:
            raise ValueError("a flow needs at least one source")
        if self.columns and not set(self.rules.key) <= set(self.columns):
            raise ValueError("the published columns must include the key")

    def run(self) -> Lake | None:
        """Run the flow and return the destination lake, or None for a database. Publishing is idempotent."""
        with temporary_tables():
            # Materialize so the sources are read and parsed only once for both outputs.
            validated_df = materialize(
                union_by_name(
                    validate_source(*source, self.rules)
                    for source in self.sources.items()
                )
            )
            spark = validated_df.sparkSession
            output_df = self._prepared(get_valid_rows(validated_df))
            publish = partial(
                self.destination.publish,
                output_df,
                self.columns or output_df.columns,
                self.rules,
            )
            rejected_df = union_by_name(
                [get_rejected_rows(validated_df), *self.other_rejects]
            )
            return run_concurrently(
                spark,
                [
                    publish,
                    partial(SnapshotStore(spark, self.quarantine).add, rejected_df),
                ],
            )[0]

    def _prepared(self, df: DataFrame) -> DataFrame:
        df = enrich(deduplicate_by_rules(df, self.rules), self.registers, keys_like=df)
        has_source_column = "source" in map(str.lower, df.columns)
        df = df.withColumnRenamed(
            "_source", "flow_source" if has_source_column else "source"
        )
        for name, expression in self.derived.items():
            df = df.withColumn(name, F.expr(expression))
        return df


def validate_source(name: str, df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Run `validate` on a source, adding its name as `_source` and its name and lineage to each rejection."""
    origin_fields = df.schema[ORIGIN].dataType.names if ORIGIN in df.columns else []
    lineage = {field: F.col(f"{ORIGIN}.{quoted(field)}") for field in origin_fields} | {
        "source": F.lit(name)
    }
    is_malformed = lineage.get("corrupt_record", F.lit(None)).isNotNull()
    validated_df = validate(
        df.withColumn("_source", F.lit(name)), rules, ["_source"], is_malformed, lineage
    )
    # A column's type can differ between sources, so cast rejected values to strings before the union.
    string_schema = build_schema(
        **dict.fromkeys(validated_df.schema["_rejection"].dataType.names, TEXT)
    )
    return validated_df.withColumn(
        "_rejection", F.col("_rejection").cast(string_schema)
    )


def publish_sales(
    spark: SparkSession,
    staging_path: str,
    customers_path: str,
    products_path: str,
    output_path: str,
    quarantine_path: str,
) -> Lake:
    """Run the standard flow: clean staged sales, enrich with state, segment and brand, and publish by date."""
    lookup_tables = [
        LookupTable(
            spark.read.parquet(customers_path), "cliente_id", ["uf", "segmento"]
        ),
        LookupTable(spark.read.parquet(products_path), "produto_id", ["marca"]),
    ]
    flow = Flow(
        sources={"staging": spread_for_parsing(spark.read.parquet(staging_path))},
        rules=SALE_RULES,
        registers=lookup_tables,
        columns=[*SALE_RULES.schema.names, "uf", "segmento", "marca"],
        destination=LakeDestination(output_path, day_of="data_venda"),
        quarantine=quarantine_path,
    )
    return flow.run()
