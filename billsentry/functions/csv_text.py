"""Split a column of CSV text into records and fields.

Records end in LF or CRLF. A double-quoted field may contain commas, line breaks and doubled
quotes. Backslashes and quotes inside unquoted fields are literal, and whitespace is not trimmed.
A leading byte order mark and empty lines are skipped. Spark's CSV parser is unsuitable here: it
cannot report a record's field count or an unclosed quote, and it alters CRLF and NUL inside
quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Every quantifier is possessive, so matching takes linear time and cannot overflow the stack.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_QUOTED_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}")?+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_NEXT_RECORD_PATTERN = (
    rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_NEXT_FIELD_PATTERN = rf"({_QUOTED_PATTERN}[^,]*+),"
_UNTERMINATED_RECORD_PATTERN = (
    rf'\A(?:{_QUOTED_PATTERN}(?!")[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)


def records(text: Column) -> Column:
    """Return all records of a file, including the header, without line terminators."""
    return regexp_extract_all(text, lit(_NEXT_RECORD_PATTERN), 1)


def extract_header_record(text: Column) -> Column:
    """Return the header record, or null if the file has none."""
    return nullif(regexp_extract(text, _NEXT_RECORD_PATTERN, 1), lit(""))


def strip_trailing_cr(record: Column) -> Column:
    """Remove the trailing CR, if any, from a record that was split on LF."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a properly opened quoted field."""
    return line.contains('"') & line.rlike(_UNTERMINATED_RECORD_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD_PATTERN), 1)
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. A field with text after its closing quote is left as is."""
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf'\A{_OPEN_QUOTE_PATTERN}"\z')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into each filter."""
    return explode(array(expr))
