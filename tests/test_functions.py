"""Tests for scalar parsing, arithmetic and formatting functions."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from areapulse.functions import dates, display, numbers
from areapulse.functions.columns import concat_row, named


def assert_column_function(spark, function, data_type, cases):
    df = spark.createDataFrame([(value,) for value in cases], f"given {data_type}")
    assert dict(df.select("given", function(col("given"))).collect()) == cases


def test_to_number_accepts_only_decimal_strings(spark):
    valid_cases = {"12": 12.0, " 12.5 ": 12.5, "-.5": -0.5, "+3.": 3.0, "1E3": 1000.0}
    invalid_inputs = [
        "..",
        "",
        "NA",
        "NaN",
        "Infinity",
        "1d",
        "1,234",
        "1e999",
        "5\n",
        "\t5",
        "0x10",
        "١٢",
        None,
    ]
    assert_column_function(
        spark, numbers.to_number, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_numbers_with_thousands_separators(spark):
    assert_column_function(
        spark,
        numbers.parse_grouped_number,
        "string",
        {"1,234": 1234.0, " 1,234,567 ": 1234567.0, "#N/A": None},
    )


def test_ties_round_to_even(spark):
    assert_column_function(
        spark,
        numbers.round_half_even,
        "double",
        {0.5: 0.0, 1.5: 2.0, 2.5: 2.0, -2.5: -2.0, 2.51: 3.0, None: None},
    )


def test_near_zero_snaps_to_zero_and_zero_becomes_null(spark):
    assert_column_function(
        spark,
        numbers.snap_to_zero,
        "double",
        {1e-9: 0.0, -1e-9: 0.0, 1e-7: 1e-7, None: None},
    )
    assert_column_function(spark, numbers.blank_zero, "double", {0.0: None, 5.0: 5.0})


def test_row_total_ignores_nulls_but_subtotal_propagates_them(spark):
    df = spark.createDataFrame([(5.0, None, 9.0)], "a double, b double, c double")
    exprs = [
        numbers.row_total("a", "b"),
        numbers.subtotal("a", "b"),
        numbers.subtract_parts("c", "a"),
        numbers.subtract_parts("c", "b"),
    ]
    assert tuple(df.select(exprs).first()) == (5.0, None, 4.0, None)


def test_band_lower_bounds_are_inclusive(spark):
    shares = {0: 0.395, 9: 0.43, 14: 0.49}
    expected = dict(enumerate([395.0] * 9 + [430.0] * 5 + [490.0]))
    assert_column_function(
        spark,
        lambda position: numbers.scale_by_band(lit(1000.0), position, shares),
        "int",
        expected,
    )


def test_periods_are_parsed_as_strings_not_decimals(spark):
    valid_cases = {"2020.09": "2020 Q3", "2020.10": "2020 Q4", "2020.1": "2020 Q1"}
    invalid_inputs = [
        "2020.13",
        "2020.0",
        "2020.001",
        "0000.03",
        "20.03",
        "2020",
        " 2020.03",
        "2020.03\n",
        "2020-03",
        None,
    ]
    assert_column_function(
        spark,
        lambda text: dates.quarter_label(dates.parse_year_month(text)),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_day_accepts_only_two_date_formats(spark):
    valid_cases = {
        "2020/02/03": date(2020, 2, 3),
        "2020-02-03": date(2020, 2, 3),
        "0001-01-01": date(1, 1, 1),
    }
    invalid_inputs = [
        "Week 5",
        "2021-02-30",
        "2020-02/03",
        "2020-2-3",
        "2021",
        "0000-01-01",
        "2020-02-03T00:00",
        "2020-02-3 ",
    ]
    assert_column_function(
        spark, dates.parse_day, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_iso_and_month_first_dates(spark):
    assert_column_function(
        spark,
        dates.parse_iso_date,
        "string",
        {"2020-02-29": date(2020, 2, 29), "2020/02/29": None, "05-Mar": None},
    )
    month_first_cases = {
        "2/3/2020": date(2020, 2, 3),
        "12/31/2020": date(2020, 12, 31),
        "31/12/2020": None,
        "2/3/20": None,
    }
    assert_column_function(
        spark, dates.parse_month_first_date, "string", month_first_cases
    )


def test_strict_parsing_raises_on_invalid_input_but_allows_null(spark):
    assert_column_function(
        spark,
        lambda text: dates.parse_year_month(text, strict=True),
        "string",
        {"2020.3": date(2020, 3, 1), None: None},
    )
    with pytest.raises(SparkRuntimeException, match="not a valid date: n/a"):
        assert_column_function(
            spark,
            lambda text: dates.parse_year_month(text, strict=True),
            "string",
            {"n/a": None},
        )


def test_label_year_is_inferred_from_position(spark):
    weeks = [
        ("Dec-27", 47),
        ("Jan-03", 48),
        ("Dec-26", 99),
        ("Jan-02", 100),
        ("Feb-29", 4),
        ("Feb-29", 56),
        ("x", 1),
    ]
    df = spark.createDataFrame(weeks, "label string, position int")
    year = numbers.band_label("position", {0: 2020, 48: 2021, 100: 2022})
    actual = [
        row[0] and str(row[0])
        for row in df.select(dates.date_from_label("label", year)).collect()
    ]
    assert actual == [
        "2020-12-27",
        "2021-01-03",
        "2021-12-26",
        "2022-01-02",
        "2020-02-29",
        None,
        None,
    ]


def test_date_from_serial_truncates_time_and_returns_null_out_of_range(spark):
    assert_column_function(
        spark,
        dates.date_from_serial,
        "double",
        {44805.9: date(2022, 9, 1), 3e6: None, 1e300: None, -1e6: None},
    )


@pytest.mark.parametrize(
    ("pattern", "kind", "cases"),
    [
        (
            "0.0",
            "double",
            {
                101.25: "101.3",
                1101.34: "1101.3",
                -0.04: "0.0",
                -0.05: "-0.1",
                12.349999999999998: "12.4",
            },
        ),
        ("#,##0", "double", {12345.5: "12,346", 2.5: "3", -1234.0: "-1,234", None: ""}),
        (
            "$#,###",
            "double",
            {
                1234567.0: "$1,234,567",
                0.2: "$0",
                -5.0: "-$5",
                -0.4: "$0",
                1e15: "$1" + ",000" * 5,
            },
        ),
        ("0%", "double", {-0.001: "0%", 0.125: "13%", -0.285: "-29%", 12.0: "1200%"}),
        ("#0.0%", "double", {0.005: "0.5%", 0.12345: "12.3%"}),
        (
            "dd-mmm-yy",
            "date",
            {date(2021, 3, 7): "07-Mar-21", date(2021, 9, 7): "07-Sep-21", None: ""},
        ),
        ("yyyy-mm-dd", "date", {date(2021, 3, 7): "2021-03-07"}),
        ("dd-mmm", "date", {date(2021, 3, 7): "07-Mar"}),
    ],
)
def test_format_display_text(spark, pattern, kind, cases):
    assert_column_function(
        spark, lambda value: display.format_display_text(value, pattern), kind, cases
    )


@pytest.mark.parametrize("pattern", ["", "0.0E+00", "hh:mm", "ddd"])
def test_unsupported_patterns_raise(pattern):
    with pytest.raises(ValueError, match="unsupported"):
        display.format_type(pattern)


def test_concat_row_handles_dotted_column_names_and_mixed_types(spark):
    df = spark.createDataFrame(
        [("Feb-02", None, 2020)], "`a.b` string, c string, d int"
    )
    assert df.select(concat_row(named("a.b"), "c", "d")).first()[0] == "Feb-02-2020"
