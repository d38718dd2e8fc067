"""Build flows from declarative configuration, such as a JSON file. See the README for a full example."""

from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remanso.functions.csv_records import CsvDialect
from remanso.functions.text import quoted
from remanso.operators import csv_files, json_messages
from remanso.operators.cleaning import CleaningRules, get_valid_rows, get_rejected_rows
from remanso.operators.integration import LookupTable
from remanso.plans.flows import (
    ORIGIN,
    DatabaseDestination,
    Flow,
    LakeDestination,
    validate_source,
)
from remanso.sources.database import Database
from remanso.sources.inbox import read_lines

Config = Mapping[str, Any]

_DIALECT_KEYS = {"delimiter", "encoding", "decimal_mark"}
_CONNECTION_KEYS = {"url", "driver", "user", "password_variable"}


def build_flow(spark: SparkSession, config: Config) -> Flow:
    """Build a flow from its config. Configuration errors are raised here, before any data is published."""
    _validate_config_keys(
        "the flow",
        config,
        {"columns", "sources", "destination"},
        {"cleaning", "lookups", "derived"},
    )
    cleaning_config = config.get("cleaning", {})
    destination_config = config["destination"]
    _validate_config_keys(
        "cleaning",
        cleaning_config,
        (),
        {"required", "key", "latest_by", "local_formats", "checks"},
    )
    destination = _build_destination(spark, destination_config)
    rules = CleaningRules(StructType.fromDDL(config["columns"]), **cleaning_config)
    lookups = [
        _load_lookup(spark, lookup_config, rules.local_formats)
        for lookup_config in config.get("lookups", [])
    ]
    return Flow(
        sources={
            name: read_source(spark, source, rules)
            for name, source in config["sources"].items()
        },
        rules=rules,
        destination=destination,
        quarantine=destination_config["quarantine"],
        registers=[lookup_table for lookup_table, _ in lookups],
        derived=config.get("derived", {}),
        columns=destination_config.get("columns", ()),
        other_rejects=[rejected_df for _, rejected_df in lookups],
    )


def read_source(spark: SparkSession, source: Config, rules: CleaningRules) -> DataFrame:
    """Read a configured source. Malformed CSV and JSON records are preserved in `_origin.corrupt_record`."""
    if source.get("format") not in _READERS:
        raise ValueError(f"a source's format must be one of {', '.join(_READERS)}")
    required, optional, reader = _READERS[source["format"]]
    _validate_config_keys(
        f"a {source['format']} source", source, {"format", *required}, optional
    )
    return reader(spark, source, rules)


def _read_files(spark: SparkSession, source: Config, rules: CleaningRules) -> DataFrame:
    return (
        spark.read.format(source["format"])
        .load(source["path"])
        .withColumnsRenamed(source.get("rename", {}))
    )


def _read_catalog_table(
    spark: SparkSession, source: Config, rules: CleaningRules
) -> DataFrame:
    return spark.table(source["table"]).withColumnsRenamed(source.get("rename", {}))


def _read_database_table(
    spark: SparkSession, source: Config, rules: CleaningRules
) -> DataFrame:
    df = _build_database(spark, source).read(source["table"], source["split_by"])
    return df.withColumnsRenamed(source.get("rename", {}))


def _read_csv_files(
    spark: SparkSession, source: Config, rules: CleaningRules
) -> DataFrame:
    return _parse_csv_records(read_lines(spark, source["path"]), source, rules)


def _read_csv_lines(
    spark: SparkSession, source: Config, rules: CleaningRules
) -> DataFrame:
    return _parse_csv_records(spark.read.parquet(source["path"]), source, rules)


def _parse_csv_records(
    lines: DataFrame, source: Config, rules: CleaningRules
) -> DataFrame:
    dialect = CsvDialect(
        **{name: source[name] for name in _DIALECT_KEYS.intersection(source)}
    )
    records = csv_files.with_record(lines, rules.schema, dialect)
    return _with_origin(
        records, lines.drop("texto").columns, csv_files.corrupt_line(dialect)
    )


def _read_json_files(
    spark: SparkSession, source: Config, rules: CleaningRules
) -> DataFrame:
    return _parse_json_records(
        spark.read.text(source["path"]).filter(F.trim("value") != ""), rules, "value"
    )


def _read_json_messages(
    spark: SparkSession, source: Config, rules: CleaningRules
) -> DataFrame:
    return _parse_json_records(
        spark.read.parquet(source["path"]), rules, source.get("body", "corpo")
    )


def _parse_json_records(
    raw_df: DataFrame, rules: CleaningRules, body_col: str
) -> DataFrame:
    """Parse the JSON in `body_col`. A null body counts as malformed, with an empty string as its `corrupt_record`."""
    fallbacks = (
        json_messages.build_local_format_fallbacks(rules.schema)
        if rules.local_formats
        else None
    )
    records = json_messages.with_record(raw_df, rules.schema, body_col, fallbacks)
    corrupt_record = F.when(
        F.col("_status") != json_messages.STATUS_OK, F.coalesce(body_col, F.lit(""))
    ).alias("corrupt_record")
    return _with_origin(records, raw_df.drop(body_col).columns, corrupt_record)


def _with_origin(
    records: DataFrame, metadata_cols: list[str], corrupt_record: Column
) -> DataFrame:
    return records.select(
        "_record.*", F.struct(*map(quoted, metadata_cols), corrupt_record).alias(ORIGIN)
    )


# Maps each source format to its required config keys, optional config keys and reader.
_READERS: dict[str, tuple[set[str], set[str], Callable[..., DataFrame]]] = {
    "parquet": ({"path"}, {"rename"}, _read_files),
    "orc": ({"path"}, {"rename"}, _read_files),
    "table": ({"table"}, {"rename"}, _read_catalog_table),
    "jdbc": (
        {"table", "split_by"},
        {*_CONNECTION_KEYS, "rename"},
        _read_database_table,
    ),
    "csv": ({"path"}, _DIALECT_KEYS, _read_csv_files),
    "csv_lines": ({"path"}, _DIALECT_KEYS, _read_csv_lines),
    "json": ({"path"}, set(), _read_json_files),
    "json_messages": ({"path"}, {"body"}, _read_json_messages),
}


def _build_database(spark: SparkSession, config: Config) -> Database:
    return Database.of_session(
        spark, **{name: config[name] for name in _CONNECTION_KEYS.intersection(config)}
    )


def _build_destination(
    spark: SparkSession, config: Config
) -> LakeDestination | DatabaseDestination:
    if config.get("format") == "jdbc":
        _validate_config_keys(
            "the destination",
            config,
            {"format", "table", "quarantine"},
            {*_CONNECTION_KEYS, "columns"},
        )
        return DatabaseDestination(_build_database(spark, config), config["table"])
    _validate_config_keys(
        "the destination",
        config,
        {"output", "quarantine", "day_of"},
        {"columns", "table"},
    )
    return LakeDestination(config["output"], config["day_of"], config.get("table"))


def _load_lookup(
    spark: SparkSession, config: Config, local_formats: bool
) -> tuple[LookupTable, DataFrame]:
    """Load a configured lookup table and return it with the rows rejected as malformed or missing the join key."""
    _validate_config_keys("a lookup", config, {"source", "key", "columns"}, {"found"})
    schema = StructType.fromDDL(f"{config['key']}, {config['columns']}")
    join_key, *columns = schema.names
    rules = CleaningRules(schema, required=[join_key], local_formats=local_formats)
    validated = validate_source(
        f"lookup of {join_key}", read_source(spark, config["source"], rules), rules
    )
    lookup_table = LookupTable(
        get_valid_rows(validated), join_key, columns, config.get("found")
    )
    lookup_table.check_unique()
    return lookup_table, get_rejected_rows(validated)


def _validate_config_keys(
    section: str, config: Config, required: Collection[str], optional: Collection[str]
) -> None:
    missing = sorted(set(required) - set(config))
    unknown = sorted(set(config) - {*required, *optional})
    if missing:
        raise ValueError(f"{section} lacks {', '.join(missing)}")
    if unknown:
        raise ValueError(f"{section} has unknown entries: {', '.join(unknown)}")
