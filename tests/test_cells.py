from datetime import date, datetime, timedelta
from decimal import Decimal

from billsentry.functions.cells import (
    EARLIEST_DATE,
    LATEST_DATE,
    MISSING_TOKENS,
    parse_dates,
    typed,
)

# The malformed values below are synthetic test data.
DATE_CASES = {
    "2020-01-05": date(2020, 1, 5),
    "2020-1-5": date(2020, 1, 5),
    "2020-02-29": date(2020, 2, 29),
    "1677-09-22": date(1677, 9, 22),
    "2262-04-11": date(2262, 4, 11),
    **dict.fromkeys(
        ["1677-09-21", "2262-04-12", "9999-12-31", "0201-01-05", "0000-00-00"]
    ),
    **dict.fromkeys(
        ["2021-02-29", "2020-13-01", "2020-01", "2020-001-05", "+2020-01-05"]
    ),
    **dict.fromkeys(
        [" 2020-01-05", "2020-01-05 ", "2020-01-05\n", "2020-01-05 10:00:00"]
    ),
    **dict.fromkeys(["2020/01/05", "01/05/2020", "２０２０-01-05", "junk", "NA", ""]),
}
AMOUNT_CASES = {
    "12": "12.00",
    "+12.": "12.00",
    "-.5": "-0.50",
    "  7.25 ": "7.25",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "1.00499999999999999999999999999999999999999999": "1.00",
    "1.18706E+03": "1187.06",
    "5e-3": "0.01",
    "0e99": "0.00",
    "1e-999999999": "0.00",
    "0" * 60 + "3": "3.00",
    "9999999999999999.99": "9999999999999999.99",
    **dict.fromkeys(["9999999999999999.995", "1e16", "1e999999999", "1e99999999999"]),
    **dict.fromkeys(
        ["$5", "1,000", "(5)", "5\t", "5\n", "- 5", ".", "e5", "1e", "5f", "٣"]
    ),
    **dict.fromkeys(["NaN", "Infinity", "0x10", ""]),
}


def parse_cells(spark, column, raw_values):
    df = spark.createDataFrame(
        list(enumerate(raw_values)), f"place int, {column} string"
    )
    return [row[column] for row in sorted(typed(df).collect())]


def test_parses_dates(spark):
    assert (
        dict(zip(DATE_CASES, parse_cells(spark, "due_date", DATE_CASES))) == DATE_CASES
    )


def test_accepts_only_dates_in_supported_range(spark):
    days = [date(year, 6, 15) for year in range(1, 10_000)]
    days += [
        bound + timedelta(n)
        for bound in (EARLIEST_DATE, LATEST_DATE)
        for n in range(-400, 400)
    ]
    expected = {
        text: day if EARLIEST_DATE <= day <= LATEST_DATE else None
        for day in days
        for text in (day.isoformat(), f"{day.year:04d}-{day.month}-{day.day}")
    }
    assert dict(zip(expected, parse_cells(spark, "due_date", expected))) == expected


def test_parses_amounts(spark):
    expected = {
        text: amount and Decimal(amount) for text, amount in AMOUNT_CASES.items()
    }
    assert (
        dict(zip(AMOUNT_CASES, parse_cells(spark, "total_amount", AMOUNT_CASES)))
        == expected
    )


def test_only_exact_missing_tokens_become_null(spark):
    non_null_values = [" NA", "na", "None", " ", "Null"]
    actual = parse_cells(spark, "invoice_id", [*MISSING_TOKENS, *non_null_values])
    assert actual == [None] * len(MISSING_TOKENS) + non_null_values


def test_date_parsing_can_be_disabled(spark):
    df = spark.createDataFrame(
        [("TBD", "NA", "5")], ["invoice_date", "due_date", "total_amount"]
    )
    assert tuple(typed(df, dates=False).first()) == ("TBD", None, Decimal(5))


def test_converts_non_string_columns(spark):
    df = spark.createDataFrame(
        [(datetime(2020, 1, 5, 10), date(9999, 12, 31), float("nan"))],
        "invoice_date timestamp_ntz, due_date date, total_amount double",
    )
    assert tuple(typed(df).first()) == (date(2020, 1, 5), None, None)


def test_parse_dates_converts_only_specified_columns(spark):
    df = spark.createDataFrame(
        [("2020-1-5", "2020-1-6")], "paid_on string, due_date string"
    )
    assert tuple(parse_dates(df, ["paid_on"]).first()) == (date(2020, 1, 5), "2020-1-6")
