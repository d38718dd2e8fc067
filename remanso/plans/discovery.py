"""Discover tables in a mixed-format directory tree and register them in the catalog.

Files belong to the same table if they share a format, a base directory, a partition layout and, for CSV,
a header. Partition directories are either Hive-style (`column=value`) or a bare date or number.

A CSV table's delimiter is inferred from its header. The table is read as ISO-8859-1 if most of its non-ASCII
lines are not valid UTF-8. Numbers with a decimal comma remain strings.

A catalog table scans entire directories. If these also contain another table's files, the table is
registered as a view that filters to its own files using the persisted file listing.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remanso.functions.conversions import DECIMAL_PATTERN
from remanso.functions.csv_records import (
    LATIN_1,
    UTF_8,
    CsvDialect,
    header_names,
    likely_delimiter,
    with_commas,
)
from remanso.functions.frames import prevent_filter_pushdown
from remanso.functions.paths import relative_path
from remanso.functions.text import is_full_match, quoted
from remanso.operators.csv_files import CSV_READ_OPTIONS, infer_columns, table_schema
from remanso.operators.integration import union_by_name
from remanso.operators.joins import lookup
from remanso.schemas import HEADER_LINE
from remanso.session import run_concurrently
from remanso.sources.catalog import CatalogTable, sql_string
from remanso.sources.external_tables import (
    PARTITION_FOLDER_PATTERN,
    ExternalTable,
    partition_columns,
)
from remanso.sources.files import FileStore, case_insensitive_glob, escape_glob
from remanso.sources.footers import with_parquet_schema
from remanso.sources.workspace import materialize, store


@dataclass(frozen=True)
class _FileFormat:
    extensions: tuple[str, ...]
    read_options: dict[str, str]

    @property
    def name_pattern(self) -> str:
        return case_insensitive_glob(*self.extensions)


# Supported formats, with their file extensions and reader options.
_FORMATS = {
    "parquet": _FileFormat(("parquet",), {}),
    "orc": _FileFormat(("orc",), {"mergeSchema": "true"}),
    "json": _FileFormat(("json", "jsonl", "json.gz", "jsonl.gz"), {"timeZone": "UTC"}),
    "csv": _FileFormat(("csv", "txt", "csv.gz", "txt.gz"), CSV_READ_OPTIONS),
}

# Splits a directory path with a trailing slash into its base directory and its partition path.
_FOLDER_PATTERN = rf"\A((?:[^/]+/)*?)((?:{PARTITION_FOLDER_PATTERN})/.*|)\z"
_TABLE_METADATA_TYPE = (
    "map<string, struct<columns: string, partition_columns: string, row_count: bigint>>"
)


def discover_tables(
    spark: SparkSession, root: str, database: str, listing_path: str
) -> DataFrame:
    """Register every table under `root` in a catalog database, and return one summary row per table.

    The listing that maps files to tables is written to `listing_path`, which must be a new directory.
    Rerunning discovery adds new tables, columns and partitions. Files that belong to no table are
    reported per directory and format, with a null `table_name`. `delimiter` and `encoding` are set
    only for CSV.
    """
    root = FileStore(spark, root).qualified(root)
    listing = store(_assign_tables(_list_files(spark, root)), listing_path)
    tables = materialize(_summarise_tables(listing))
    csv_columns = infer_columns(
        _normalise_csv_tables(root, listing, tables), ["arquivo"]
    ).collect()

    def register_table(summary: Row) -> Column:
        table_files = listing.filter(F.col("table_name") == summary.table_name)
        partition_dirs = [
            row[0].rstrip("/")
            for row in table_files.select("partition_path").distinct().collect()
            if row[0]
        ]
        header_columns = [
            column for column in csv_columns if column.arquivo == summary.table_name
        ]
        schema = _infer_file_schema(
            root,
            summary,
            table_files,
            header_columns,
            partition_columns(partition_dirs),
        )
        external_table = _build_external_table(
            f"{root}/{summary.base}".rstrip("/"), summary, schema, partition_dirs
        )
        table = CatalogTable(spark, f"{database}.{summary.table_name}")
        if summary.shares_folders:
            _register_as_view(
                table,
                external_table,
                summary.table_name,
                listing_path,
                _find_truncated_files(summary, listing),
            )
        else:
            external_table.register(table)
        return _description(table, external_table, summary.rows)

    summaries = tables.dropna(subset="table_name").collect()
    metadata = run_concurrently(
        spark, [partial(register_table, summary) for summary in summaries]
    )
    metadata_by_name = F.map_from_arrays(
        F.lit([summary.table_name for summary in summaries]), F.array(*metadata)
    )
    base_dir = F.col("base").alias("folder")
    return tables.withColumn(
        "described", metadata_by_name.cast(_TABLE_METADATA_TYPE)[F.col("table_name")]
    ).select(
        "table_name",
        "format",
        base_dir,
        "described.*",
        "partitions",
        "files",
        "bytes",
        "delimiter",
        "encoding",
    )


def _read_raw_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all CSV files as undecoded lines. A bare CR does not end a line, as it may be inside a quoted field."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=_FORMATS["csv"].name_pattern
    )
    line_bytes = F.col("value").cast("binary")
    length = F.length(line_bytes) - F.endswith(line_bytes, F.lit(b"\r")).cast("int")
    return reader.text(root, lineSep="\n").select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.substring(line_bytes, 1, length).cast("string").alias("texto"),
    )


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files with their format if known, plus `layout` for Parquet and the first line and row count for CSV."""
    line = F.col("texto")
    latin1_score = (
        F.when(~F.is_valid_utf8(line), 1)
        .when(F.octet_length(line) > F.length(line), -1)
        .otherwise(0)
    )
    csv_stats = (
        _read_raw_csv_lines(spark, root)
        .withColumn("place", F.struct("split", F.monotonically_increasing_id()))
        .groupBy("uri")
        .agg(
            F.min_by(line, "place").alias("first_line"),
            (F.count_if(F.trim(line) != "") - 1).alias("rows"),
            F.sum(latin1_score).alias("latin_votes"),
        )
        .withColumn("delimiter", likely_delimiter(F.make_valid_utf8("first_line")))
    )
    format_cases = [
        F.when(F.lower("uri").endswith(f".{extension}"), name)
        for name, file_format in _FORMATS.items()
        for extension in file_format.extensions
    ]
    files = (
        spark.read.load(root, "binaryFile", recursiveFileLookup=True)
        .select(
            "path",
            F.col("_metadata.file_path").alias("uri"),
            F.col("length").alias("bytes"),
        )
        .withColumn("format", F.coalesce(*format_cases))
    )
    parquet_schemas = with_parquet_schema(
        files.filter(F.col("format") == "parquet"), root
    ).select("uri", "layout")
    file_metadata = files.join(csv_stats, "uri", "left").join(
        parquet_schemas, "uri", "left"
    )
    return file_metadata.withColumn("path", relative_path(F.col("uri"), F.lit(root)))


def _assign_tables(files: DataFrame) -> DataFrame:
    """Derive each file's `table_name` from its base directory, format and a hash of the table's identifying fields.

    Files of unknown format, truncated Parquet files and CSV files without a valid header are not assigned
    to a table. A first line in which at least half the fields are numeric is treated as data, not a header.
    """
    directory = F.regexp_replace("path", r"[^/]*\z", "")
    hive_glob = F.regexp_replace("partition_path", "=[^/]+", "=*")
    partition_glob = F.regexp_replace(hive_glob, "(?<![^/])[0-9][0-9-]*/", "[0-9]*/")
    name_prefix = F.btrim(
        F.regexp_replace(F.lower(F.concat("base", "format")), "[^a-z0-9]+", "_"),
        F.lit("_"),
    )
    custom_delimiter = F.nullif("delimiter", F.lit(",")).alias("delimiter")
    digest = F.substring(
        F.md5(
            F.to_json(F.struct("base", "partition_glob", "header", custom_delimiter))
        ),
        1,
        8,
    )
    names = header_names(F.col("first_record"))
    header = F.when(
        2 * F.size(F.filter(names, lambda name: is_full_match(name, DECIMAL_PATTERN)))
        < F.size(names),
        names,
    )
    is_readable = (
        ~F.col("format").isin("csv", "parquet")
        | F.isnotnull("header")
        | F.isnotnull("layout")
    )
    return (
        files.withColumn("base", F.regexp_extract(directory, _FOLDER_PATTERN, 1))
        .withColumn("partition_path", F.regexp_extract(directory, _FOLDER_PATTERN, 2))
        .withColumn(
            "first_record",
            with_commas(F.make_valid_utf8("first_line"), F.col("delimiter")),
        )
        .withColumns({"partition_glob": partition_glob, "header": header})
        .withColumn(
            "table_name", F.when(is_readable, F.concat_ws("_", name_prefix, digest))
        )
    )


def _summarise_tables(listing: DataFrame) -> DataFrame:
    """Aggregate the listing per table, flagging shared directories and other same-format files in subdirectories."""
    table_keys = ["table_name", "format", "base", "partition_glob", "delimiter"]
    totals = [
        F.sum(name).alias(name) for name in ("files", "bytes", "rows", "latin_votes")
    ]
    directories = (
        listing.withColumns(
            {"files": F.lit(1), "folder": F.concat("base", "partition_path")}
        )
        .groupBy(*table_keys, "partition_path", "folder")
        .agg(*totals)
    )
    path_segments = F.regexp_extract_all("folder", F.lit("[^/]*/"), 0)
    ancestors = F.transform(
        path_segments,
        lambda _, depth: F.array_join(F.slice(path_segments, 1, depth), ""),
    )
    ancestor_dirs = directories.select(
        "format", F.explode(ancestors).alias("folder"), F.lit(True).alias("is_above")
    )
    is_shared = (F.count("*").over(Window.partitionBy("folder")) > 1) | F.isnotnull(
        "is_above"
    )
    return (
        directories.join(ancestor_dirs.distinct(), ["format", "folder"], "left")
        .withColumn("is_shared", is_shared)
        .groupBy(*table_keys)
        .agg(
            F.count_if(F.col("partition_path") != "").alias("partitions"),
            *totals,
            (F.count_if("is_shared") > 0).alias("shares_folders"),
        )
        .withColumn(
            "encoding",
            F.when(F.col("latin_votes") > 0, LATIN_1).when(
                F.col("latin_votes") <= 0, UTF_8
            ),
        )
    )


def _normalise_csv_tables(
    root: str, listing: DataFrame, tables: DataFrame
) -> DataFrame:
    """Normalise each CSV table to one logical comma-delimited UTF-8 file with one header, named after the table."""
    table_keys = ["table_name", "delimiter", "encoding"]
    line = F.col("texto")
    csv_listing = listing.filter(F.isnotnull("header")).select(
        "uri", "table_name", "first_line"
    )
    files = lookup(csv_listing, tables.select(*table_keys), "table_name", "inner")
    headers = files.groupBy(*table_keys).agg(
        F.min("first_line").alias("texto"), F.lit(HEADER_LINE).alias("linha")
    )
    lines = headers.unionByName(
        lookup(
            _read_raw_csv_lines(listing.sparkSession, root),
            materialize(files),
            "uri",
            "inner",
        )
        .filter(line != F.col("first_line"))
        .select(*table_keys, "texto", F.lit(HEADER_LINE + 1).alias("linha"))
    )
    latin1_case = F.when(
        F.col("encoding") == LATIN_1, CsvDialect(encoding=LATIN_1).decode(line)
    )
    decoded_lines = lines.withColumn(
        "texto", latin1_case.otherwise(CsvDialect().decode(line))
    )
    records = decoded_lines.withColumn("texto", with_commas(line, F.col("delimiter")))
    return prevent_filter_pushdown(
        records.select(F.col("table_name").alias("arquivo"), "linha", "texto")
    )


def _infer_file_schema(
    root: str,
    summary: Row,
    table_files: DataFrame,
    header_columns: list[Row],
    partition_keys: list[str],
) -> StructType:
    """Infer the schema of a table's files. Parquet columns whose type has widened over time use the widest type."""
    spark = table_files.sparkSession
    file_format = _FORMATS[summary.format]
    if summary.format == "csv":
        return table_schema(header_columns, partition_keys)
    if summary.format == "parquet":
        sample_paths = sorted(
            row[1] for row in table_files.groupBy("layout").agg(F.min("path")).collect()
        )
        return (
            union_by_name(
                spark.read.parquet(escape_glob(f"{root}/{path}"))
                for path in sample_paths
            )
            .drop(*partition_keys)
            .schema
        )
    pattern = f"{escape_glob(f'{root}/{summary.base}')}{summary.partition_glob}{file_format.name_pattern}"
    return (
        spark.read.load(pattern, summary.format, **file_format.read_options)
        .drop(*partition_keys)
        .schema
    )


def _build_external_table(
    location: str, summary: Row, schema: StructType, partition_dirs: list[str]
) -> ExternalTable:
    file_format = _FORMATS[summary.format]
    options = {**file_format.read_options, "pathGlobFilter": file_format.name_pattern}
    if summary.format == "csv":
        options |= {"sep": summary.delimiter, "encoding": summary.encoding}
    if not partition_dirs:
        # Disable partition discovery, which would mistake other tables' subdirectories for partitions.
        options["recursiveFileLookup"] = "true"
    return ExternalTable(location, summary.format, options, schema, partition_dirs)


def _find_truncated_files(summary: Row, listing: DataFrame) -> list[str]:
    """Return the URIs of truncated Parquet files in a table's directories. Any scan that opens them would fail."""
    if summary.format != "parquet":
        return []
    truncated = listing.filter(
        (F.col("base") == summary.base)
        & (F.col("format") == "parquet")
        & F.isnull("layout")
    )
    return [file.uri for file in truncated.select("uri").collect()]


def _register_as_view(
    view: CatalogTable,
    external_table: ExternalTable,
    table_name: str,
    listing_path: str,
    truncated_uris: list[str],
) -> None:
    backing_table = CatalogTable(view.spark, f"{view.name}_folders")
    if view.exists() and view.details()["Type"] == "EXTERNAL":
        view.require_location(external_table.location)
        view.sql(f"ALTER TABLE IDENTIFIER(:table) RENAME TO {backing_table.name}")
    external_table.register(backing_table)
    listing_uri = FileStore(view.spark, listing_path).qualified(listing_path)
    table_files_query = f"SELECT uri FROM parquet.{quoted(listing_uri)} WHERE table_name = {sql_string(table_name)}"
    # The first two predicates prune truncated files and files of other formats, so they are never opened.
    name_patterns = ", ".join(
        sql_string(f"%.{extension}")
        for extension in _FORMATS[external_table.file_format].extensions
    )
    excluded_uris = ", ".join(map(sql_string, truncated_uris or [""]))
    view.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER(:table) AS SELECT * FROM {backing_table.name} "
        f"WHERE _metadata.file_name ILIKE ANY ({name_patterns}) AND _metadata.file_path NOT IN ({excluded_uris}) "
        f"AND _metadata.file_path IN ({table_files_query})"
    )


def _description(
    table: CatalogTable, external_table: ExternalTable, row_count: int | None
) -> Column:
    """Build a metadata struct by reading the registered table. Rows are counted only if `row_count` is None."""
    df = table.read()
    return F.struct(
        F.lit(", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)).alias(
            "columns"
        ),
        F.lit(",".join(partition_columns(external_table.folders))).alias(
            "partition_columns"
        ),
        F.lit(df.count() if row_count is None else row_count)
        .cast("long")
        .alias("row_count"),
    )
