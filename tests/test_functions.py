"""Tests for column expressions. All malformed input strings here are synthetic."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from starmart.functions import formats, parsing, text
from starmart.functions.dates import DAY, MONTH, QUARTER, WEEK, YEAR, date_key
from starmart.functions.numbers import exact_ratio
from tests.support import table


def assert_maps(spark, column_fn, cases, data_type="string"):
    df = table(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases


def test_parse_date_requires_valid_date_and_exact_format(spark):
    rejected = [
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
        "01.01.0000",
        "2024-01-05\n",
        "2024",
        None,
    ]
    accepted = {
        " 2024-02-29 ": date(2024, 2, 29),
        "01.01.0001": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    assert_maps(spark, parsing.parse_date, accepted | dict.fromkeys(rejected))


def test_numeric_parsers_require_plain_ascii_notation(spark):
    rejected = dict.fromkeys(["+1", "1e3", "two", "", "\t1", "５", "12345678901", None])
    assert_maps(spark, parsing.parse_integer, {" -007 ": -7, "1.0": None, **rejected})
    amounts = {
        "1,5": Decimal("1.5"),
        "-9999999999.99": Decimal("-9999999999.99"),
        "1.255": None,
    }
    assert_maps(spark, parsing.parse_money, amounts | rejected)


def test_parse_json_object_requires_single_well_formed_object(spark):
    accepted = ['{"a":1}', " {}\n", '{"a":1,"a":2}', '{"a":"}"}']
    rejected = [
        '{"a":1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "[]",
        None,
    ]
    assert_maps(
        spark,
        lambda col: parsing.parse_json_object(col).isNotNull(),
        dict.fromkeys(accepted, True) | dict.fromkeys(rejected, False),
    )


def test_json_fields_are_not_coerced(spark):
    def make_field_extractor(extract_fn):
        document = parsing.parse_json_object(F.format_string('{"a":%s}', "value"))
        return lambda _: extract_fn(document, "$.a")

    rejected = dict.fromkeys(["2.0", "2e0", "2147483648", "null", "true", "[2]", "{}"])
    assert_maps(
        spark,
        make_field_extractor(parsing.json_integer),
        {"-2": -2, '"2"': None, **rejected},
    )
    string_cases = {'"\\u00e9"': "é", '""': ""}
    assert_maps(
        spark,
        make_field_extractor(parsing.json_string),
        {**string_cases, "2": None, **rejected},
    )


def test_text_normalization_trims_only_ascii_spaces(spark):
    assert_maps(
        spark, text.tidy_label, {" Łódź ": "Łódź", "\tx": "\tx", " ": "Unknown"}
    )
    assert_maps(
        spark, text.tidy_code, {" ŁÓDŹ": "łódź", "A\xa0": "a\xa0", None: "unknown"}
    )
    assert_maps(
        spark, lambda col: text.split_codes(col, "|"), {"A| a ||b": ["a", "b"], " ": []}
    )
    assert_maps(spark, text.value_pattern, {"Ab-09 é": "AA-99 é", "": ""})


def test_formatters_round_half_away_from_zero(spark):
    money_cases = {
        "1234.505": "1,234.51",
        "0.125": "0.13",
        "-0.745": "-0.75",
        "-0.004": "0.00",
    }
    percent_cases = {"0.075": "7.5%", "-0.0004": "0.0%", "12.3456": "1234.6%"}
    for formatter, cases in (
        (formats.as_money, money_cases),
        (formats.as_percent, percent_cases),
    ):
        assert_maps(
            spark,
            formatter,
            {Decimal(value): cases[value] for value in cases},
            "decimal(38,4)",
        )


def test_exact_ratio_rounds_ties_and_near_ties_correctly(spark):
    boundary_cases = [("1", "2000"), ("-1", "2000"), ("4999999.9999", "1e10")]
    pairs = [
        tuple(map(Decimal, pair))
        for pair in [*boundary_cases, ("2", "-3"), ("1e25", "3e-4"), ("1", "0")]
    ]
    df = table(spark, "a decimal(38,4), b decimal(38,4)", pairs)
    for a, b, quotient in df.select(
        "*", exact_ratio(F.col("a"), F.col("b"), 3)
    ).collect():
        with localcontext(prec=60):
            assert quotient == (
                (a / b).quantize(Decimal("0.001"), ROUND_HALF_UP) if b else None
            )


def test_periods_are_numbered_without_gaps(spark):
    # The ranges cover the Unix epoch and a DST gap at midnight in the session time zone.
    start_dates = (date(1969, 9, 1), date(2017, 9, 1))
    days_df = table(
        spark,
        "day date",
        [(start + timedelta(n),) for start in start_dates for n in range(200)],
    )
    for grain in (DAY, WEEK, MONTH, QUARTER, YEAR):
        period_index = grain.number("day")
        period_start = F.col("day") if grain is DAY else F.trunc("day", grain.name)
        is_contiguous = (
            grain.number(F.date_add(grain.last_day(period_index), 1))
            == period_index + 1
        )
        assert (
            days_df.where(
                (grain.first_day(period_index) == period_start) & is_contiguous
            ).count()
            == 400
        )
    assert_maps(spark, date_key, {date(2024, 2, 9): 20240209, None: None}, "date")
