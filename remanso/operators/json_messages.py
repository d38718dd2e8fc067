"""Parse JSON messages against a schema and detect schema drift."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StructType,
    TimestampType,
)

from remanso.functions import json_objects
from remanso.functions.conversions import (
    parse_iso_time,
    parse_local_format,
    parse_value,
)
from remanso.functions.frames import prevent_filter_pushdown
from remanso.functions.json_objects import (
    member,
    number_text,
    scalar_text,
    string_value,
    with_members,
)
from remanso.functions.sizing import spread_for_parsing
from remanso.functions.text import is_full_match, concat_matching_names
from remanso.schemas import ID, MONEY, SALE_SCHEMA, SALE_COLUMNS

STATUS_OK = "ok"
STATUS_BAD_FIELD = "bad_field"
STATUS_NOT_OBJECT = "not_object"

FallbackParser = Callable[[Column], Column]


def parse_messages(
    messages_df: DataFrame, schema: StructType = SALE_SCHEMA, body_column: str = "corpo"
) -> DataFrame:
    """Replace each message's JSON body with `status`, the schema's fields, `bad_fields` and `corrupt_record`.

    The status is `ok` for a single object whose fields are each absent, null or well-formed; numbers
    may be quoted, and extra fields are ignored. Any other object gets `bad_field`, with the invalid
    fields listed in `bad_fields`, and everything else gets `not_object`. In both error cases the body
    is kept in `corrupt_record` and the schema's fields are null.
    """
    passthrough_columns = [name for name in messages_df.columns if name != body_column]
    return with_record(messages_df, schema, body_column).select(
        *passthrough_columns,
        F.col("_status").alias("status"),
        "_record.*",
        F.col("_bad_fields").alias("bad_fields"),
        F.when(F.col("_status") != STATUS_OK, F.col(body_column)).alias(
            "corrupt_record"
        ),
    )


def with_record(
    messages_df: DataFrame,
    schema: StructType,
    body_column: str,
    fallbacks: Mapping[str, FallbackParser] | None = None,
) -> DataFrame:
    """Parse the body as in `parse_messages`, adding `_status`, `_bad_fields`, `_members` and the `_record` struct.

    `fallbacks` maps field names to parsers for tagged values that are not in the standard format.
    """
    members = F.col("_members")
    raw_columns = {}
    typed_columns = {}
    for index, field in enumerate(schema):
        raw_columns[f"_raw_{index}"] = member(members, field.name)
        parsers = [
            partial(_parse_field_value, data_type=field.dataType),
            (fallbacks or {}).get(field.name),
        ]
        typed_columns[f"_typed_{index}"] = F.coalesce(
            *(parser(F.col(f"_raw_{index}")) for parser in parsers if parser)
        )
    invalid_flags = {
        name: F.isnotnull(raw) & F.isnull(typed)
        for name, raw, typed in zip(schema.names, raw_columns, typed_columns)
    }
    status = (
        F.when(members.isNull(), STATUS_NOT_OBJECT)
        .when(F.col("_bad_fields") == "", STATUS_OK)
        .otherwise(STATUS_BAD_FIELD)
    )
    fields = [
        F.when(F.col("_status") == STATUS_OK, F.col(typed)).alias(name)
        for name, typed in zip(schema.names, typed_columns)
    ]
    return (
        with_members(spread_for_parsing(messages_df), body_column, "_members")
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("_bad_fields", concat_matching_names(invalid_flags))
        .withColumn("_status", status)
        .withColumn("_record", F.struct(*fields))
        .drop(*raw_columns, *typed_columns)
    )


def build_local_format_fallbacks(schema: StructType) -> dict[str, FallbackParser]:
    """Build fallback parsers for amount and timestamp strings in Brazilian formats."""

    def parse_local_value(value: Column, data_type: DataType) -> Column:
        return parse_local_format(F.trim(string_value(value)), data_type)

    return {
        field.name: partial(parse_local_value, data_type=field.dataType)
        for field in schema
    }


def repair_messages(messages_df: DataFrame) -> DataFrame:
    """Repair messages and return those that parse to a valid sale with a timestamp.

    `corpo` is replaced with the sale's fields and `repairs`, which lists the fixes applied: `array`
    unwraps a single-element array, `comma` replaces the only comma in an amount string with a decimal
    point, and `epoch` parses an unquoted timestamp of up to ten digits as Unix seconds.
    """

    def parse_decimal_comma(value: Column) -> Column:
        text = string_value(value)
        return F.when(
            text.contains(","), parse_value(F.translate(text, ",", "."), MONEY)
        )

    def parse_epoch_seconds(value: Column) -> Column:
        return F.timestamp_seconds(
            F.when(
                is_full_match(number_text(value), r"\d{1,10}|-0"), number_text(value)
            ).cast(ID)
        )

    trimmed_body = F.btrim("corpo", F.lit(" \t\r\n"))
    is_array = trimmed_body.startswith("[") & trimmed_body.endswith("]")
    body = F.when(
        is_array, F.substring(trimmed_body, 2, F.length(trimmed_body) - 2)
    ).otherwise(trimmed_body)
    fallbacks = {"valor_total": parse_decimal_comma, "data_venda": parse_epoch_seconds}
    parsed_df = with_record(
        messages_df.withColumn("_body", body), SALE_SCHEMA, "_body", fallbacks
    )
    has_decimal_comma, is_epoch = (
        parser(member(F.col("_members"), name)).isNotNull()
        for name, parser in fallbacks.items()
    )
    repairs = concat_matching_names(
        {"array": is_array, "comma": has_decimal_comma, "epoch": is_epoch}
    ).alias("repairs")
    repaired_df = parsed_df.select(
        *messages_df.drop("corpo").columns, "_record.*", repairs
    )
    return prevent_filter_pushdown(repaired_df).filter(F.isnotnull("data_venda"))


def _parse_field_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return parse_iso_time(string_value(value))
    if isinstance(data_type, NumericType):
        return parse_value(scalar_text(value), data_type)
    if isinstance(data_type, BooleanType):
        return parse_value(value, data_type)
    return parse_value(string_value(value), data_type)


def extract_string_fields(
    messages_df: DataFrame, field_names: Sequence[str], body_column: str = "corpo"
) -> DataFrame:
    """Replace the body with the given fields (null unless strings). Drop rows whose body is not a JSON object."""
    members = F.col("_members")
    return (
        with_members(spread_for_parsing(messages_df), body_column, "_members")
        .filter(members.isNotNull())
        .withColumns(
            {name: string_value(member(members, name)) for name in field_names}
        )
        .drop(body_column, "_members")
    )


def aggregate_delivery_stats() -> list[Column]:
    """Return aggregate expressions for the delivery count and the first and last arrival times."""
    received_at = F.col("recebido_em")
    return [
        F.count("*").alias("deliveries"),
        F.min(received_at).alias("first_seen"),
        F.max(received_at).alias("last_seen"),
    ]


def detect_schema_drift(
    messages_df: DataFrame, expected_fields: Collection[str] = SALE_COLUMNS
) -> DataFrame:
    """Report delivery stats per producer, top-level field and JSON type, and whether the field is expected."""
    members = F.col("_members")
    field_name = F.col("field_name")
    return (
        with_members(spread_for_parsing(messages_df), "corpo", "_members")
        .withColumn("field_name", F.explode(json_objects.member_names(members)))
        .groupBy(
            "produtor",
            field_name,
            json_objects.json_type(member(members, field_name)).alias("json_type"),
        )
        .agg(*aggregate_delivery_stats())
        .withColumn("in_schema", field_name.isin(*expected_fields))
    )
