"""Generate small random tables with many ties, duplicates, edge cases and invalid values.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from billsentry.schema import HEADER_COLUMNS, ITEM, LINE_COLUMNS, VENDOR

EDGE_CASE_IDS = [
    "A",
    "a",
    "A ",
    " A",
    "É",
    'x,"y"',
    "two\nlines",
    "cr\rlf\r\n",
    "\\",
    "😀",
    "￮",
    "#1",
]
VENDORS = EDGE_CASE_IDS + [f"v{number}" for number in range(12)]
ITEMS = [f"item{number}" for number in range(6)]
NULL_MARKERS = [None, "", "NA", "null", "#N/A N/A", "-1.#QNAN"]
INVALID_DATES = [
    "2022-02-30",
    "9999-12-31",
    "1677-09-21",
    " 2023-01-05",
    "2023-01-05\n",
    "1/5/2023",
]
INVALID_AMOUNTS = ["$5", "1,000.00", "(12.00)", "pending", "1e16", "Infinity", "5\t"]
AMOUNTS = [
    "99.99",
    "100",
    "1000",
    "1e4",
    "10000.005",
    "-100",
    "0",
    " 250.5 ",
    "100.00",
    "5000",
]
DESCRIPTIONS = [
    "Seat",
    "SEAT",
    ' say "hi", ok ',
    "a\r\nb",
    "back\\slash",
    "Größe 年",
    "x" * 9000,
    "\n",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    headers = [
        _generate_header(rng, vendor, day)
        for vendor in VENDORS
        for day in _generate_billing_days(rng)
    ]
    lines = [
        _generate_line(rng, header)
        for header in headers
        for _ in range(rng.randrange(4))
    ]
    headers += [{"invoice_id": "undated", VENDOR: "never dated"}, {}]
    headers, lines = _duplicate_and_corrupt(rng, headers), _duplicate_and_corrupt(
        rng, lines
    )
    corrections = [
        rng.choice(headers)
        | {
            "invoice_id": rng.choice([None, "unknown", *(f"i{n}" for n in range(40))]),
            "correction_id": number - 5,
            "corrected_at": datetime(2024, 1, rng.randint(1, 3)),
            "voided": rng.random() < 0.3,
        }
        for number in range(80)
    ]
    link_vendor_ids = [*VENDORS[6:], "0 never billed", "NA", None]
    return {
        "invoices": headers,
        "invoice_lines": lines,
        "subscription_invoices": [
            row | {"delivery_id": n} for n, row in enumerate(headers)
        ],
        "invoice_corrections": corrections + corrections[:10],
        "canonical_line_items": [
            {ITEM: item, "item_name": rng.choice([item, "NA"]), "category": category}
            for item, category in zip(
                [*ITEMS[1:], "NA"], ["x", "x", None, "unknown", "n/a", "y"]
            )
        ],
        "vendor_links": [
            {
                "link_id": n,
                VENDOR: rng.choice(link_vendor_ids),
                "same_as_vendor_id": rng.choice(link_vendor_ids),
            }
            for n in range(14)
        ],
        "csv_uploads": _generate_uploads(rng, headers, lines),
    }


def _generate_billing_days(rng: Random) -> list[date]:
    intervals = rng.choice(
        [[30, 31], [30, 31, 0, 61], [91, 90, 92], [7, 0, 8, 120], [365, 3]]
    )
    day = date(2022, 2, 10) + timedelta(rng.choice([0, 19, 49, 300]))
    days = []
    end_date = date(2024, 7, 20) - timedelta(rng.choice([0, 0, 45, 200]))
    while day <= end_date:
        days.append(day)
        day += timedelta(rng.choice(intervals))
    return days


def _generate_header(rng: Random, vendor: str, day: date) -> dict:
    period_start = day + timedelta(rng.choice([0, 0, -30, 45]))
    delay = timedelta(rng.choice([0, 0, 1, -20, 30, 31, 200]))
    return {
        "invoice_id": f"i{rng.randrange(4000)}",
        VENDOR: vendor,
        "invoice_date": rng.choice([str(day), f"{day.year}-{day.month}-{day.day}"]),
        "due_date": str(day + timedelta(rng.choice([30, 6, 7, 0, -1]))),
        "period_start_date": str(period_start),
        "period_end_date": str(
            period_start + timedelta(rng.choice([29, 30, 90, 91, 365, -1]))
        ),
        "total_amount": _amount(rng),
        "received_at": datetime.combine(day + delay, datetime.min.time()),
    }


def _generate_line(rng: Random, header: dict) -> dict:
    return header | {
        "invoice_id": rng.choices([header["invoice_id"], "orphan"], [30, 1])[0],
        "line_item_id": f"l{rng.randrange(4000)}",
        ITEM: rng.choice(ITEMS),
        "period_end_date": rng.choices(
            [header["period_end_date"], "2099-12-31"], [90, 1]
        )[0],
        "total_amount": _amount(rng),
        "description": rng.choice(DESCRIPTIONS),
        "received_at": header["received_at"] + timedelta(rng.choice([0, -3, 150])),
    }


def _amount(rng: Random) -> str:
    typical_amount = f"{rng.uniform(50, 400):.3f}"
    return rng.choices(
        [typical_amount, rng.choice(AMOUNTS), "9999999999999999.99"], [90, 60, 1]
    )[0]


def _duplicate_and_corrupt(rng: Random, rows: list[dict]) -> list[dict]:
    """Add exact and near-duplicate rows, corrupt some values and shuffle the result."""

    def maybe_corrupt(name: str, value):
        if rng.random() > 0.04:
            return value
        if name == "received_at":
            return None
        invalid_values = (
            INVALID_DATES
            if name.endswith("_date")
            else INVALID_AMOUNTS * (name == "total_amount")
        )
        return rng.choice(NULL_MARKERS + invalid_values)

    rows = rows + rng.sample(rows, len(rows) // 8)
    rows = [
        {name: maybe_corrupt(name, value) for name, value in row.items()}
        for row in rows
    ]
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_uploads(
    rng: Random, headers: list[dict], lines: list[dict]
) -> list[dict]:
    files = [
        ("invoice.csv", _to_csv(rng, headers[n::4], HEADER_COLUMNS)) for n in range(4)
    ]
    files += [
        ("line_item.csv", _to_csv(rng, lines[n::3], LINE_COLUMNS[: 7 - n]))
        for n in range(3)
    ]
    files += [
        files[0],
        ("line_item.csv", files[1][1]),
        ("invoice.csv", files[4][1]),
        ("Invoice.csv", files[2][1]),
        ("invoice.csv", ",".join(HEADER_COLUMNS)),
        *(
            ("invoice.csv", text)
            for text in (None, None, "", "\N{BYTE ORDER MARK}\r\n\n", '""')
        ),
    ]
    return [
        {"upload_id": 100 - number, "file_name": name, "file_text": text}
        for number, (name, text) in enumerate(files)
    ]


def _to_csv(rng: Random, rows: list[dict], columns: tuple[str, ...]) -> str:
    field_names = [*rng.sample([*columns, "note"], len(columns) + 1), "invoice_id"]
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}", "\n"]))
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])).writerow(
        field_names
    )
    for row in rows:
        fields = [row.get(name) for name in field_names[:-1]] + ["shadowed", "surplus"]
        n_fields = len(field_names) + rng.choices([0, -3, 1], [20, 1, 1])[0]
        csv.writer(buffer).writerow(fields[:n_fields])
        buffer.write(rng.choices(["", "\n", "\r\n"], [20, 1, 1])[0])
    return buffer.getvalue()
