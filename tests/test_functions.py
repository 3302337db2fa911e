import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crewmart.functions import dates, documents, rules
from crewmart.functions.fields import cast_field_sql
from crewmart.functions.numbers import rounded_ratio
from crewmart.operators.frames import create_literal_df
from crewmart.schemas import Field
from tests.support import settings


@pytest.fixture
def check(spark):
    """Assert that an expression over one column maps each input to its expected value."""

    def assert_expression(
        expression, expected: dict, column: str = "x", type_: str = "string"
    ):
        input_df = create_literal_df(
            spark, {column: type_}, [(value,) for value in expected]
        )
        actual = [value for (value,) in input_df.select(expression).collect()]
        assert dict(zip(expected, actual, strict=True)) == expected

    return assert_expression


@pytest.mark.parametrize(
    ("numerator", "denominator", "expected"),
    [
        ("4.45", 1, "4.5"),
        ("-4.45", 1, "-4.5"),
        ("44499999999999999999.99", 10**19, "4.4"),
        ("-0.04", 1, "0.0"),
        ("1", 0, None),
    ],
)
def test_ratio_rounds_half_up_without_double_rounding(
    check, numerator, denominator, expected
):
    ratio = rounded_ratio(F.col("x"), F.lit(Decimal(denominator)), 3, 1)
    check(ratio, {numerator: expected and Decimal(expected)}, type_="decimal(38,2)")


def test_score_band_lower_bounds_are_inclusive(check):
    scores = {"8": "High", "7.9": "Average", "5": "Average", "4.9": "Low", None: "Low"}
    categories = {score: f"{name} Performer" for score, name in scores.items()}
    check(rules.performance_category(), categories, "performance_score", "decimal(3,1)")
    risks = {
        "75": "Critical Risk",
        "50": "High Risk",
        "25": "Medium Risk",
        "24.99": "Low Risk",
    }
    check(rules.risk_level(), risks, "attrition_score", "decimal(5,2)")
    risks["24.99"] = "Medium Risk"
    check(rules.watchlist_risk_level(), risks, "attrition_score", "decimal(5,2)")


def test_quarter_start_requires_exact_format(check):
    invalid = dict.fromkeys(
        ["Q5-2024", "q1-2024", "Q1-2024 ", "Q1-2024\n", "Q1-0999", "", None]
    )
    check(dates.quarter_start("x"), {"Q4-2023": datetime.date(2023, 10, 1)} | invalid)


def test_hour_start_ignores_session_time_zone_dst_gap(spark, check):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        expected = {"2025-03-30 02:59:59.999999": datetime.datetime(2025, 3, 30, 2)}
        check(dates.hour_start("x"), expected, type_="timestamp_ntz")


def test_decimal_cast_rounds_before_overflow_check(check):
    valid = {
        "7.125": "7.13",
        "-7.125": "-7.13",
        "+099.994": "99.99",
        "7.124" + "9" * 60: "7.12",
    }
    invalid = dict.fromkeys(["99.995", "1e1", "NaN", "7,5", "7\n"])
    expected = {text: Decimal(value) for text, value in valid.items()} | invalid
    check(
        F.expr(cast_field_sql(Field("hours", "decimal(4,2)"))), expected, "hours_text"
    )


def test_date_cast_returns_null_for_invalid_dates(check):
    invalid = dict.fromkeys(["31-02-2020", "2020-02-03", "1-1-0000", "1-1-20200"])
    expected = {"3-2-2020": datetime.date(2020, 2, 3)} | invalid
    check(
        F.expr(cast_field_sql(Field("hired", "date", day_first=True))),
        expected,
        "hired_text",
    )


def test_parse_document_requires_exactly_one_json_value(check):
    valid = {
        ' {"a": [1, 2]}\n': '{"a":[1,2]}',
        "null": "null",
        '{"a":1,"a":2}': '{"a":2}',
    }
    invalid = dict.fromkeys(
        ["", "[1] x", "[1][2]", "{},{}]", "[1]]", "[1,]", "[NaN]", "{'a':1}", None]
    )
    check(F.to_json(documents.parse_document("x")), valid | invalid)


def test_get_integer_rounds_numbers_and_returns_null_for_invalid_values(check):
    cases = {
        "4.5": 5,
        "-4.5": -5,
        '"+4.49"': 4,
        "1e2": 100,
        "9223372036854775807": 2**63 - 1,
    }
    cases |= dict.fromkeys(
        ["9223372036854775808", "1e30", '"1e2"', '" 4"', "true", "[4]", "null"]
    )
    expected = {f'{{"n": {value}}}': integer for value, integer in cases.items()}
    check(
        documents.get_integer(documents.parse_document("x"), "n"),
        expected | {'{"N": 1}': None},
    )
