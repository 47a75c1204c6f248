from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df
from tillstream.functions import moments, money, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper that asserts an expression's output for each input string, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, cases):
        input_df = make_df(spark, [(case,) for case in cases], "text string")
        assert dict(input_df.select("text", column_fn(col("text"))).collect()) == cases

    return assert_cases


def test_report_amount_uses_float32_precision(check):
    cases = {
        "$10.00": "240000.0",
        "$40.81": "979440.06",
        "$521.24": "1.250976E7",
        "$-9.00": "-216000.0",
        "12.50": "60000.0",
        "😀1": "24000.0",
    }
    unparseable = dict.fromkeys(["($9.00)", "-$9.00", "$1,234.50", "$", "", None])
    check(
        lambda amount: money.report_amount(amount).cast("string"), cases | unparseable
    )


def test_exact_amount_rounds_to_cents_after_multiplying(check):
    cases = {
        "$40.81": "979440.00",
        "$0.000000625": "0.02",
        "$-0.000000625": "-0.02",
        "$1e-999999999": "0",
    }
    expected = {amount: Decimal(value) for amount, value in cases.items()}
    check(
        money.exact_report_amount,
        expected | dict.fromkeys(["$5e11", "$1e999999999", "$٣", "$NaN"]),
    )


def test_exact_amount_uses_full_input_precision(check):
    near_tie = "$0.000000208" + "3" * 80
    cases = {
        "$0.000000624999999999999999999": "0.01",
        near_tie: "0",
        near_tie + "4": "0.01",
        "$0e999": "0",
    }
    cases |= {
        "$ +.5e1 ": "120000",
        "$" + "0" * 90 + "12.": "288000",
        "$1" + "0" * 90 + "E-90": "24000",
    }
    check(
        money.exact_report_amount,
        {amount: Decimal(value) for amount, value in cases.items()},
    )
    check(
        lambda amount: money.exact_report_amount(amount, 0.125),
        {"$-1": Decimal("-0.13"), "$0.99": Decimal("0.12")},
    )


def test_usd_parses_charges_and_all_three_refund_formats(check):
    cases = {
        "$1,234.50": "1234.50",
        " $5.00 ": "5",
        "$-9.00": "-9",
        "-$9.00": "-9",
        "($9.00)": "-9",
        "$-0.00": "0",
    }
    malformed = [
        "12.50",
        "$5",
        "$5.0",
        "$12,34.00",
        "$1234567890.00",
        "($9.00",
        "-$-9.00",
        "$5.00\n",
        "\t$5.00",
    ]
    check(
        money.usd,
        {amount: Decimal(value) for amount, value in cases.items()}
        | dict.fromkeys(malformed),
    )


def test_parse_date_text_returns_null_for_invalid_dates(check):
    invalid = [
        "29/2/2023",
        "0/1/2022",
        "1/13/2022",
        "1/1/22",
        "31/12/1899",
        "1/1/2022 ",
        "001/1/2022",
        "1/2022",
    ]
    check(
        moments.parse_date_text,
        {"29/02/2024": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_minute_of_day_returns_null_for_invalid_times(check):
    invalid = dict.fromkeys(["24:00", "7:60", "7:5", "7:05:30", "007:05", ""])
    check(moments.minute_of_day, {"0:00": 0, "07:05": 425, "23:59": 1439} | invalid)


def test_report_date_and_time_skip_nulls_but_not_empty_strings(check):
    check(
        lambda day: moments.format_report_date(day, lit("9"), lit("2002")),
        {None: "9/2002", "": "/9/2002"},
    )
    check(moments.time_with_seconds, {"6:26": "6:26:00", None: "00", "": ":00"})


def test_floor_divide_is_exact_for_negative_and_large_values(check):
    cases = {str(number): number // 60 for number in (-61, -60, -1, 0, 59, 2**62 - 5)}
    check(lambda number: moments.floor_divide(number.cast("bigint"), 60), cases)


def test_csv_fields_preserves_empty_fields_and_unescapes_quotes(check):
    cases = {
        "": [],
        ",": ["", ""],
        'a,"b,""c""\nd", e\\,""': ["a", 'b,"c"\nd', " e\\", ""],
        '5" disk,x': ['5" disk', "x"],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    check(text.csv_fields, cases)
