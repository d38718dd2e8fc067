"""Data cleaning: type conversion for text extracts, rejection of invalid rows, and value repair."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampType

from remanso.functions.conversions import (
    convert_text,
    convert_typed,
    parse_local_format,
    parse_local_amount,
    parse_local_time,
)
from remanso.functions.frames import prevent_filter_pushdown
from remanso.functions.text import (
    concat_matching_names,
    quoted,
    spelling_key,
    trim_to_null,
)
from remanso.operators.joins import lookup
from remanso.operators.ordering import get_latest_per_key
from remanso.operators.statistics import exact_quantiles
from remanso.schemas import MONEY, REQUIRED_SALE_COLUMNS, SALE_SCHEMA
from remanso.sources.workspace import materialize


@dataclass(frozen=True)
class CleaningRules:
    """Rules for type conversion, validation and deduplication.

    Rows are converted to `schema`; `local_formats` also accepts amounts and timestamps in Brazilian
    formats. A row is rejected if a `required` column is null after conversion, or if any of `checks`
    (named SQL conditions on the converted columns) is false. If `key` is set, rows are deduplicated
    on it, keeping the greatest by `latest_by` and breaking ties by the remaining columns in order.
    """

    schema: StructType
    required: Sequence[str] = ()
    key: Sequence[str] = ()
    latest_by: Sequence[str] = ()
    local_formats: bool = False
    checks: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_columns = [
            name
            for name in (*self.required, *self.key, *self.latest_by)
            if name not in self.schema.names
        ]
        if unknown_columns:
            raise ValueError(
                f"the rules name columns that the schema lacks: {', '.join(unknown_columns)}"
            )


SALE_RULES = CleaningRules(
    SALE_SCHEMA, REQUIRED_SALE_COLUMNS, key=("evento_id",), latest_by=("data_venda",)
)


def require_columns(df: DataFrame, columns: Collection[str]) -> None:
    """Fail fast with a `ValueError` if any of `columns` is missing from the input."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"the input lacks the columns {', '.join(missing_columns)}")


def convert_columns(
    df: DataFrame, schema: StructType, local_formats: bool = False
) -> DataFrame:
    """Convert columns to the types in `schema`. Blank and unconvertible values become null."""
    require_columns(df, schema.names)
    return df.withColumns(
        {
            column.name: _convert_column(
                df, column.name, column.dataType, local_formats
            )
            for column in schema
        }
    )


def validate(
    df: DataFrame,
    rules: CleaningRules,
    passthrough_columns: Sequence[str] = (),
    is_malformed: Column | None = None,
    rejection_metadata: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Convert and validate rows in one pass. Split the result with `get_valid_rows` and `get_rejected_rows`.

    The result has the schema's columns, `passthrough_columns`, and a `_rejection` struct that is null
    for valid rows. For rejected rows it contains the raw input, any `rejection_metadata`, a `reason`,
    and the names of all failures in `missing_columns`, `invalid_columns` and `failed_checks`. Input
    columns that collide with these names are prefixed with `raw_` in the struct. Rows matching
    `is_malformed` are always rejected.
    """
    input_columns = [name for name in df.columns if not name.startswith("_")]
    is_malformed = F.lit(False) if is_malformed is None else is_malformed
    converted_df = convert_columns(
        df.withColumn("_raw", F.struct("*")), rules.schema, rules.local_formats
    )
    raw = F.col("_raw")
    missing_flags = {
        name: F.isnull(
            trim_to_null(raw[name]) if _is_string_column(df, name) else raw[name]
        )
        for name in rules.required
    }
    invalid_flags = {
        name: F.isnull(name) & ~missing_flags[name] for name in rules.required
    }
    failed_flags = {
        name: F.expr(condition).eqNullSafe(False)
        for name, condition in rules.checks.items()
    }
    reason = (
        F.when(is_malformed, "malformed_record")
        .when(concat_matching_names(invalid_flags) != "", "invalid_value")
        .when(concat_matching_names(missing_flags) != "", "missing_value")
        .otherwise("failed_check")
    )
    error_fields = {
        **(rejection_metadata or {}),
        "reason": reason,
        "missing_columns": concat_matching_names(missing_flags),
        "invalid_columns": concat_matching_names(invalid_flags),
        "failed_checks": concat_matching_names(failed_flags),
    }
    raw_fields = {
        f"raw_{name}" if name.lower() in map(str.lower, error_fields) else name: raw[
            name
        ]
        for name in input_columns
    }
    rejection = F.struct(
        *(value.alias(name) for name, value in (raw_fields | error_fields).items())
    )
    is_rejected = reduce(
        or_, [*map(F.isnull, rules.required), *failed_flags.values()], is_malformed
    )
    return prevent_filter_pushdown(converted_df).select(
        *rules.schema.names,
        *passthrough_columns,
        F.when(is_rejected, rejection).alias("_rejection"),
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the converted rows that passed validation."""
    return validated_df.filter(F.isnull("_rejection")).drop("_rejection")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and rejection details."""
    return validated_df.filter(F.isnotnull("_rejection")).select("_rejection.*")


def deduplicate_by_rules(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the latest row per `rules.key`, or all rows if no key is set."""
    return get_latest_per_key(df, rules.key, rules.latest_by) if rules.key else df


def clean(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the valid, deduplicated rows with only the schema's columns."""
    return deduplicate_by_rules(get_valid_rows(validate(df, rules)), rules)


def repair_local_formats(staged_df: DataFrame) -> DataFrame:
    """Parse `valor_total` and `data_venda` from standard or local formats, and flag locally formatted values."""
    return staged_df.withColumns(
        {
            "valor_total": _convert_column(
                staged_df, "valor_total", MONEY, local_formats=True
            ),
            "data_venda": _convert_column(
                staged_df, "data_venda", TimestampType(), local_formats=True
            ),
            "value_repaired": parse_local_amount(F.trim("valor_total")).isNotNull(),
            "time_repaired": parse_local_time(F.trim("data_venda")).isNotNull(),
        }
    )


def standardize_categories(sales_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Rename the input category to `raw_categoria`, and add the canonical `categoria` and `departamento`.

    Matching ignores case, accents and whitespace. If several canonical names normalize to the same
    key, the one that sorts first is used.
    """
    canonical_df = (
        categories_df.withColumn("_spelling", spelling_key("categoria"))
        .groupBy("_spelling")
        .agg(F.min(F.struct("categoria", "departamento")).alias("_official"))
    )
    raw_df = sales_df.withColumnRenamed("categoria", "raw_categoria")
    # Materialize first so the join key is computed per distinct spelling and not pushed down to every sale.
    spellings_df = materialize(raw_df.select("raw_categoria").distinct())
    mapping_df = spellings_df.withColumn(
        "_spelling", spelling_key("raw_categoria")
    ).join(canonical_df, "_spelling", "left")
    return lookup(
        raw_df,
        materialize(mapping_df.select("raw_categoria", "_official.*")),
        "raw_categoria",
    )


def fill_missing_values(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Impute null categories, quantities and amounts, and count each row's imputed values in `filled_count`.

    The category comes from the product table, the quantity is the lower median of the product's
    other sales, and the amount is the quantity times the list price.
    """
    medians_df = exact_quantiles(
        sales_df.dropna(subset="produto_id"), "quantidade", 2, ["produto_id"]
    )
    defaults_df = materialize(
        products_df.select(
            "produto_id", F.col("categoria").alias("_category"), "preco_lista"
        ).join(
            medians_df.select("produto_id", F.col("quantidade").alias("_median")),
            "produto_id",
            "full",
        )
    )
    quantity = F.coalesce("quantidade", "_median")
    imputed_columns = {
        "categoria": F.coalesce("categoria", "_category"),
        "quantidade": quantity,
        "valor_total": F.coalesce(
            "valor_total", (quantity * F.col("preco_lista")).try_cast(MONEY)
        ),
    }
    filled_count = sum(
        (F.isnull(name) & value.isNotNull()).cast("int")
        for name, value in imputed_columns.items()
    )
    # Most sales have no missing values, so they bypass the join.
    has_nulls = reduce(or_, [F.isnull(name) for name in imputed_columns])
    incomplete_df = lookup(sales_df.filter(has_nulls), defaults_df, "produto_id")
    imputed_df = incomplete_df.withColumns(
        {**imputed_columns, "filled_count": filled_count}
    )
    complete_df = sales_df.filter(~has_nulls).withColumn("filled_count", F.lit(0))
    return complete_df.unionByName(imputed_df.select(*complete_df.columns))


def _is_string_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _convert_column(
    df: DataFrame, name: str, data_type: DataType, local_formats: bool
) -> Column:
    value = F.col(quoted(name))
    if not _is_string_column(df, name):
        return convert_typed(value, df.schema[name].dataType, data_type)
    standard_value = convert_text(value, data_type)
    return (
        F.coalesce(standard_value, parse_local_format(F.trim(value), data_type))
        if local_formats
        else standard_value
    )
