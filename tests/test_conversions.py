import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, IntegerType

from remanso.functions.conversions import (
    convert_text,
    parse_iso_time,
    parse_local_amount,
    parse_local_time,
)
from remanso.functions.text import spelling_key
from remanso.functions.times import to_utc_date, to_utc_week_start
from remanso.schemas import ID, MONEY, TEXT, TIMESTAMP
from tests.support import make_df, collect_rows


def utc(*parts):
    return datetime.datetime(*parts, tzinfo=datetime.UTC)


def apply_conversion(spark, converter, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(list(collect_rows(df.withColumn("value", converter(F.col("text"))))))


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            ID,
            {" 12 ": 12, "+007": 7, "-9223372036854775808": -(2**63)},
            [
                "9223372036854775808",
                "1.0",
                "1e3",
                "1 2",
                "12\n",
                "\t12",
                "١٢",
                "+",
                "",
                None,
            ],
        ),
        (IntegerType(), {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            MONEY,
            {
                "7": Decimal(7),
                "0.005": Decimal("0.01"),
                "-0.005": Decimal("-0.01"),
                "0.00" + "4" * 60: Decimal(0),
            },
            ["9999999999999999.995", ".5", "5.", "12,50", "1e3", "NaN"],
        ),
        (
            TIMESTAMP,
            {
                "2025-03-09 02:30:00": utc(2025, 3, 9, 2, 30),
                "2024-02-29 23:59:59": utc(2024, 2, 29, 23, 59, 59),
            },
            [
                "2025-02-29 10:00:00",
                "2025-03-14 24:00:00",
                "2025-03-14 23:59:60",
                "2025-03-14",
                "2025-3-4 1:02:03",
            ],
        ),
        (TEXT, {" a  b ": "a  b", "\ta": "\ta"}, ["", "   ", None]),
        (
            DateType(),
            {"2025-03-14": datetime.date(2025, 3, 14)},
            ["2025-02-30", "2025"],
        ),
        (BooleanType(), {"TRUE": True, "false": False}, ["1", "yes"]),
    ],
    ids=lambda value: value.simpleString() if hasattr(value, "simpleString") else "",
)
def test_convert_text_accepts_only_standard_formats(spark, data_type, good, bad):
    assert apply_conversion(
        spark, lambda text: convert_text(text, data_type), [*good, *bad]
    ) == good | dict.fromkeys(bad)


def test_convert_text_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="no text form"):
        convert_text("text", ArrayType(ID))


def parse_reference_amount(text):
    if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        return None
    with localcontext(prec=200):
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return value if abs(value) < 10**16 else None


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(r" ?[+-]?[0459]{0,19}[.,e]?[0459]{0,45} ?", fullmatch=True),
        min_size=20,
    )
)
def test_amount_conversion_matches_decimal_reference(spark, texts):
    assert apply_conversion(spark, lambda text: convert_text(text, MONEY), texts) == {
        text: parse_reference_amount(text) for text in texts
    }


def test_parse_iso_time_applies_offset_and_truncates_to_microseconds(spark):
    expected = {
        "2025-03-14T18:05:09": utc(2025, 3, 14, 18, 5, 9),
        "2025-03-14T22:05:09-03:00": utc(2025, 3, 15, 1, 5, 9),
        "2025-03-14T18:05:09.9999999999Z": utc(2025, 3, 14, 18, 5, 9, 999_999),
        "2025-02-30T10:00:00Z": None,
        "2025-03-14 18:05:09": None,
        "2025-03-14T18:05:09-0300": None,
        "2025-03-14T18:05:09+03:60": None,
    }
    assert apply_conversion(spark, parse_iso_time, expected) == expected


def test_parse_local_amount_accepts_only_brazilian_format(spark):
    good = {
        "R$ 1.234,56": Decimal("1234.56"),
        "R$ -0,01": Decimal("-0.01"),
        "1234567,00": Decimal(1234567),
    }
    bad = [
        "1.23,45",
        "1234.567,00",
        "R$1,00",
        "-R$ 1,00",
        "1,5",
        "1.234",
        "9" * 17 + ",00",
    ]
    assert apply_conversion(
        spark, parse_local_amount, [*good, *bad]
    ) == good | dict.fromkeys(bad)


def test_parse_local_time_assumes_utc_minus_three(spark):
    good = {
        "14/03/2025 21:05": utc(2025, 3, 15, 0, 5),
        "14/03/2025 15:05:09": utc(2025, 3, 14, 18, 5, 9),
    }
    bad = ["31/04/2025 10:00", "14/03/2025", "4/3/2025 10:00", "14/03/2025 15:05:091"]
    assert apply_conversion(
        spark, parse_local_time, [*good, *bad]
    ) == good | dict.fromkeys(bad)


def test_spelling_key_normalizes_case_accents_and_whitespace(spark):
    variants = ["Casa e Árvore", " CASA\u00a0E  A\u0301RVORE\n", "casa\u2003e\tarvore"]
    keys = apply_conversion(spark, spelling_key, [*variants, "Øl", None])
    assert keys == dict.fromkeys(variants, "casa e arvore") | {"Øl": "øl", None: None}


def test_date_and_week_start_use_utc(spark):
    timestamps_df = make_df(
        spark,
        "time timestamp",
        [(utc(2025, 3, 10),), (utc(1969, 12, 31, 23, 59, 59, 999_999),)],
    )
    assert set(
        collect_rows(timestamps_df, to_utc_date("time"), to_utc_week_start("time"))
    ) == {
        (datetime.date(2025, 3, 10), datetime.date(2025, 3, 10)),
        (datetime.date(1969, 12, 31), datetime.date(1969, 12, 29)),
    }
