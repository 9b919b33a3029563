"""Parse exported string cells into typed values. Invalid values become null; no row is dropped."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from billsentry.schema import AMOUNT_TYPE

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The date range of a nanosecond timestamp. Sentinel dates such as 9999-12-31 are out of range, so
# they neither trigger accrual alerts nor extend the calendar.
EARLIEST_DATE = date(1677, 9, 22)
LATEST_DATE = date(2262, 4, 11)

# The same range for yyyy-M-d strings. Checking it in the regex avoids three casts per cell.
_FULL_YEARS_PATTERN = (
    r"(?:2[01]\d\d|22[0-5]\d|226[01]|1[7-9]\d\d|16[89]\d|167[89])-\d\d?-\d\d?"
)
_MIN_YEAR_PATTERN = r"1677-(?:0?9-(?:2[2-9]|30)|1[0-2]-\d\d?)"
_MAX_YEAR_PATTERN = r"2262-(?:0?[1-3]-\d\d?|0?4-(?:0?\d|1[01]))"
_DATE_PATTERN = rf"^(?:{_FULL_YEARS_PATTERN}|{_MIN_YEAR_PATTERN}|{_MAX_YEAR_PATTERN})\z"

_MANTISSA_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN} *+\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}[eE][+-]?\d++ *+\z"
# A zero mantissa or a huge negative exponent: a decimal cast rejects these or takes minutes.
_SCIENTIFIC_ZERO_PATTERN = r"^[^1-9]*[eE]|[eE]-0*+\d{5}"


def parse_text_cell(cell: Column) -> Column:
    """Return the string unchanged, or null for a missing-value token."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def parse_date_cell(cell: Column) -> Column:
    """Parse a ``yyyy-M-d`` string with no leading or trailing characters into a date."""
    return when(cell.rlike(_DATE_PATTERN), cell.try_cast("date"))


def parse_amount_cell(cell: Column) -> Column:
    """Parse a dollar amount, rounding to cents half away from zero.

    The sign, decimal point and exponent are optional.
    """
    return (
        when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell)
        .when(~cell.rlike(_SCIENTIFIC_NUMBER_PATTERN), None)
        .when(cell.rlike(_SCIENTIFIC_ZERO_PATTERN), "0")
        .otherwise(cell)
        .try_cast(AMOUNT_TYPE)
    )


def is_date_column(name: str) -> bool:
    return name.endswith("_date")


@cache
def typed_column(name: str, stored_as: str = "string") -> Column:
    """Convert a column to the type implied by its name: date, amount or string."""
    cell = col(f"`{name}`")
    if is_date_column(name):
        return (
            parse_date_cell(cell) if stored_as == "string" else _to_supported_date(cell)
        )
    if name == "total_amount":
        return (
            parse_amount_cell(cell)
            if stored_as == "string"
            else cell.try_cast(AMOUNT_TYPE)
        )
    return parse_text_cell(cell) if stored_as == "string" else cell


def typed(df: DataFrame, dates: bool = True) -> DataFrame:
    """Convert each column of an export to its type. With ``dates=False``, dates stay strings."""
    columns = {name: typed_column(name, dtype) for name, dtype in df.dtypes}
    if not dates:
        for name in filter(is_date_column, df.columns):
            columns[name] = parse_text_cell(df[name].cast("string"))
    return df.withColumns(columns)


def parse_dates(df: DataFrame, date_cols: list[str] | None = None) -> DataFrame:
    """Parse the given string columns as dates, defaulting to all ``*_date`` columns."""
    date_cols = filter(is_date_column, df.columns) if date_cols is None else date_cols
    return df.withColumns({name: parse_date_cell(df[name]) for name in date_cols})


def _to_supported_date(value: Column) -> Column:
    day = value.try_cast("date")
    return when(
        day.between(_date_literal(EARLIEST_DATE), _date_literal(LATEST_DATE)), day
    )


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
