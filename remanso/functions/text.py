"""String matching and normalization helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return null_if_empty(F.trim(text))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions with commas, in order. Return an empty string if none are true."""
    return F.concat_ws(
        ",", *[F.when(condition, F.lit(name)) for name, condition in conditions.items()]
    )


def spelling_key(text: Column | str) -> Column:
    """Build a matching key that normalizes case, accents, Unicode form and whitespace.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Apply this to distinct
    values rather than to every row.
    """
    decompose = F.pandas_udf(
        lambda series: series.astype("string").str.normalize("NFD"), "string"
    )
    unaccented = F.regexp_replace(decompose(text), r"\p{M}", "")
    return F.trim(F.regexp_replace(F.lower(unaccented), r"\p{IsWhite_Space}+", " "))
