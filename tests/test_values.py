"""Tests for value parsing, name normalization and the calendar. Malformed values are synthetic."""

from datetime import date, timedelta

import pytest

from martwright.functions.parsing import parse_date, parse_number, parse_quantity
from martwright.functions.text import normalize_name, tokenize_name
from martwright.operators.calendar import Calendar
from tests.builders import create_dataframe

DATE_CASES = {
    "1/5/2026": date(2026, 1, 5),
    "  01/05/2026 ": date(2026, 1, 5),
    "2/29/2024": date(2024, 2, 29),
    "10/10/1582": date(1582, 10, 10),
    "1/1/0001": date.min,
    "12/31/9999": date.max,
    **dict.fromkeys(
        [None, "", "2/29/1900", "0/1/2026", "1/32/2026", "1/1/0000", "1/5/26"]
    ),
    **dict.fromkeys(
        ["001/5/2026", "1/5/20260", "2026-01-05", "1/5/2026 0:00", "1/5/2026\n"]
    ),
    **dict.fromkeys(["\t1/5/2026", "١/٥/٢٠٢٦"]),
}

NUMBER_CASES = {
    " 3. ": 3.0,
    ".2": 0.2,
    "+1.25E3": 1250.0,
    "-7e-1": -0.7,
    "1e-999": 0.0,
    **dict.fromkeys(
        [None, "", ".", "1e", "e1", "1e999", "NaN", "Infinity", "1.5d", "0x10"]
    ),
    **dict.fromkeys(
        ["$9.50", "1,204.50", "15%", "(3.10)", "1.2.3", "--1", "1\n", "\t1", "1 2"]
    ),
}

QUANTITY_CASES = {
    "2.5": 3,
    "-1.5": -2,
    "0.5": 1,
    "-0.49": 0,
    "2.49999999999999999999": 2,
    "1.25E3": 1250,
    "9007199254740993": 2**53 + 1,
    "9223372036854775807.4": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "0e999999999": 0,
    "1e-999999999": 0,
    **dict.fromkeys(
        [None, "", "9223372036854775807.5", "1e19", "1e999999999", "two", "3 pcs"]
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (parse_date, DATE_CASES),
        (parse_number, NUMBER_CASES),
        (parse_quantity, QUANTITY_CASES),
    ],
)
def test_parses_valid_text_and_returns_null_otherwise(
    spark, configure, parse, cases, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    input_df = create_dataframe(spark, [(text,) for text in cases], "text string")
    assert dict(input_df.selectExpr("text", parse("text")).collect()) == cases


def test_normalize_name_standardizes_case_whitespace_and_unicode_form(spark):
    expected = {
        "\tCAFÉ   du\r\nNord ": "café du nord",
        "ΟΔΟΣ": "οδος",
        "Straße": "straße",
        "a b": "a b",
        "": "",
    }
    names = create_dataframe(spark, [(name,) for name in expected], "name string")
    assert dict(names.select("name", normalize_name("name")).collect()) == expected


def test_tokenize_name_strips_accents_and_punctuation(spark):
    names = create_dataframe(
        spark, [("Zoé d'Årn & Söhne, Ltd.",), ("サク マル",)], "name string"
    )
    assert [row[0] for row in names.select(tokenize_name("name")).collect()] == [
        ["zoe", "darn", "sohne", "ltd"],
        ["サク", "マル"],
    ]


def test_calendar_matches_standard_library(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(1826)]
    assert [tuple(row) for row in Calendar().days(spark).collect()] == [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%b}",
            *(day.isocalendar().week, day.day, day.isoweekday() % 7, f"{day:%a}"),
            day.isoweekday() > 5,
        )
        for day in days
    ]


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="before its start"):
        Calendar(date(2026, 1, 2), date(2026, 1, 1))
