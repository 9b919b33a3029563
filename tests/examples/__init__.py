"""Query test cases: small input tables with hand-computed expected rows."""

import csv
import textwrap
from datetime import datetime
from typing import NamedTuple

from billsentry.schema import ITEM, VENDOR

_COLUMN_ALIASES = {
    "id": "invoice_id",
    "vendor": VENDOR,
    "date": "invoice_date",
    "due": "due_date",
    "start": "period_start_date",
    "end": "period_end_date",
    "amount": "total_amount",
    "line": "line_item_id",
    "item": ITEM,
}
_COLUMN_PARSERS = {
    "received_at": datetime.fromisoformat,
    "corrected_at": datetime.fromisoformat,
    "correction_id": int,
    "voided": lambda text: text == "yes",
}


class Example(NamedTuple):
    """A query test case. ``expected`` has one comma-separated line per row; nulls are empty."""

    query: str
    tables: dict[str, list[dict]]
    expected: str


def parse_tables(**tables: str) -> dict[str, list[dict]]:
    """Parse CSV text into raw table rows, resolving column aliases in the header."""

    def parse_row(row: dict[str, str]) -> dict:
        non_empty = ((name, text) for name, text in row.items() if text)
        return {
            _COLUMN_ALIASES.get(key, key): _COLUMN_PARSERS.get(key, str)(text)
            for key, text in non_empty
        }

    return {
        name: list(map(parse_row, csv.DictReader(lines(text))))
        for name, text in tables.items()
    }


def lines(text: str) -> list[str]:
    return textwrap.dedent(text).strip("\n ").splitlines()
