import csv
import gzip
import io
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from billsentry.jobs import load
from billsentry.plans import alerts
from billsentry.schema import HEADER_COLUMNS, LINE_COLUMNS, VENDOR
from billsentry.sources.csv_files import (
    INVOICE_CSV,
    LINE_ITEM_CSV,
    MissingColumnsError,
    read_export,
)
from billsentry.sources.csv_records import CsvFormatError, read_records
from billsentry.sources.ledger import Ledger
from tests.builders import row_multiset, configured, get_physical_plan, write_tables

REQUIRED_HEADER = "invoice_id,period_start_date,period_end_date"


def write_part_files(directory, *contents):
    parts_dir = directory / "line_item.csv"
    parts_dir.mkdir()
    for index, text in enumerate(contents):
        (parts_dir / f"part {index}.csv").write_bytes(text.encode())


def read_in_splits(spark, directory, split_bytes, **options):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        return read_export(spark, str(directory), LINE_ITEM_CSV, **options)


def generate_edge_case_ids(line_breaks: str) -> list[str]:
    """Generate synthetic IDs from every sequence of one to three CSV edge-case characters."""
    chars = f'a ,"\\#\t\0\x85\u2028\N{BYTE ORDER MARK}{line_breaks}'
    return [
        "".join(sequence)
        for length in (1, 2, 3)
        for sequence in product(chars, repeat=length)
    ]


def test_columns_are_mapped_by_each_file_header(spark, tmp_path):
    write_part_files(
        tmp_path,
        f"\N{BYTE ORDER MARK}{REQUIRED_HEADER},total_amount\r\na,2020-1-5,junk,NA\r\n\r\nb\r\n",
        f'note,description,{REQUIRED_HEADER},invoice_id\n"two\nlines"," say ""hi"", ok\\",c,,,shadowed',
        "\ntotal_amount,period_end_date,period_start_date,invoice_id\n1.005,,,d\n",
        f'"wrapped\nheading",{REQUIRED_HEADER},description\nx,e,,,after\n',
        REQUIRED_HEADER,
        "",
    )
    df = read_export(spark, str(tmp_path), LINE_ITEM_CSV)
    assert (df.columns, df.count()) == (list(LINE_COLUMNS), 5)
    assert sorted(df.collect()) == [
        ("a", None, None, date(2020, 1, 5), None, None, None),
        ("b", None, None, None, None, None, None),
        ("c", None, None, None, None, None, ' say "hi", ok\\'),
        ("d", None, None, None, None, Decimal("1.01"), None),
        ("e", None, None, None, None, None, "after"),
    ]


def test_date_parsing_can_be_disabled(spark, tmp_path):
    (tmp_path / "invoice.csv").write_text(
        f"{','.join(HEADER_COLUMNS)}\na,v,01/05/2020,,,,5\n"
    )
    row = read_export(spark, str(tmp_path), INVOICE_CSV, dates=False).first()
    assert (row.invoice_date, row.total_amount) == ("01/05/2020", 5)


def test_missing_columns_error_names_file_and_columns(spark, tmp_path):
    write_part_files(tmp_path, f"{REQUIRED_HEADER}\n", "Invoice_ID,period_start_date\n")
    with pytest.raises(
        MissingColumnsError, match=r"1\.csv lacks .* invoice_id, period_end_date"
    ):
        read_export(spark, str(tmp_path), LINE_ITEM_CSV)


@pytest.mark.parametrize("sound", ["a,,,5\n", '"a\n",,,5\n', '"a\n",,,5\r\n'])
def test_record_with_too_many_fields_raises(spark, tmp_path, sound):
    write_part_files(
        tmp_path, f"{REQUIRED_HEADER},total_amount\n{sound}shifted,,,1,200.00\n"
    )
    with pytest.raises(Exception, match="Too many fields in .*line_item.csv: shifted"):
        read_export(spark, str(tmp_path), LINE_ITEM_CSV).select(
            "period_end_date"
        ).collect()


def test_quoted_commas_in_short_records_are_not_counted_as_extra_fields(
    spark, tmp_path
):
    # Write several megabytes so that some records cross the parser's buffer boundary.
    text = "a,b,c,d,e,f\n" * 9
    write_part_files(tmp_path, f"{REQUIRED_HEADER}\n" + f'"{text}"\n\n' * 40_000)
    df = read_export(spark, str(tmp_path), LINE_ITEM_CSV)
    assert df.groupBy("invoice_id").count().collect() == [(text, 40_000)]


def test_export_without_header_raises(spark, tmp_path):
    write_part_files(tmp_path, "", "\n")
    with pytest.raises(MissingColumnsError, match="has no header"):
        read_export(spark, str(tmp_path), LINE_ITEM_CSV)


def test_export_round_trip_is_lossless(spark, messy, tmp_path):
    messy.export_csv(str(tmp_path))
    for layout, source_df in (
        (INVOICE_CSV, messy.headers),
        (LINE_ITEM_CSV, messy.lines),
    ):
        assert row_multiset(read_export(spark, str(tmp_path), layout)) == row_multiset(
            source_df.select(*layout.columns)
        )


@pytest.mark.parametrize("breaks", ["", "\r", "\r\n"])
def test_round_trip_preserves_special_characters(spark, tmp_path, breaks):
    rows = [
        {"invoice_id": text, "description": text}
        for text in generate_edge_case_ids(breaks)
    ]
    ledger = Ledger(spark, write_tables(tmp_path, invoice_lines=rows))
    ledger.export_csv(str(tmp_path))
    actual_df = read_export(spark, str(tmp_path), LINE_ITEM_CSV)
    assert row_multiset(actual_df) == row_multiset(ledger.lines.select(*LINE_COLUMNS))


def test_edge_case_ids_are_preserved_end_to_end(spark, tmp_path):
    ids = generate_edge_case_ids("\r\n")
    annual_dates = {"invoice_date": "2020-01-01", "period_end_date": "2020-12-31"}
    rows = [annual_dates | {"invoice_id": text, VENDOR: text} for text in ids]
    csv_buffer = io.StringIO()
    writer = csv.DictWriter(csv_buffer, HEADER_COLUMNS)
    writer.writeheader()
    writer.writerows(rows)
    uploads = [
        {"upload_id": 1, "file_name": "invoice.csv", "file_text": csv_buffer.getvalue()}
    ]
    data_dir = write_tables(tmp_path, invoices=rows, csv_uploads=uploads)
    expected = row_multiset(alerts.numbered_alerts(spark, data_dir))
    assert {row[4] for row in expected} == set(ids)
    assert row_multiset(alerts.all_alerts(spark, data_dir)) == expected
    assert row_multiset(alerts.alerts_from_uploads(spark, data_dir)) == expected


@pytest.mark.parametrize("split_bytes", [20_000, 1 << 30])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_at_any_split_size(
    spark, messy, tmp_path, line_end, split_bytes
):
    with open(
        tmp_path / "line_item.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows(
            [LINE_COLUMNS, *messy.raw("invoice_lines").select(*LINE_COLUMNS).collect()]
        )
    assert row_multiset(read_in_splits(spark, tmp_path, split_bytes)) == row_multiset(
        messy.lines.select(*LINE_COLUMNS)
    )


def test_reads_record_spanning_multiple_splits(spark, tmp_path):
    text = "a line\n\n" * 100
    write_part_files(
        tmp_path, f'{REQUIRED_HEADER},description\na,,,"{text}"\nb,,,plain\n'
    )
    df = read_in_splits(spark, tmp_path, 100)
    assert sorted(df.select("description").collect()) == [(text,), ("plain",)]


@pytest.mark.parametrize("split_bytes", [90, 700, 1 << 30])
def test_unescaped_quotes_are_literal_at_any_split_size_and_line_ending(
    spark, tmp_path, split_bytes
):
    parsed_by_raw = {
        '5" disk': '5" disk',
        '27" x 3"': '27" x 3"',
        '"Pro" plan': '"Pro" plan',
        '"two\nlines"': "two\nlines",
        '"\r\n"",""\n\n,"': '\r\n","\n\n,',
        '""""': '"',
        "plain": "plain",
    }
    rng = Random(0)
    files = [
        [rng.choices(list(parsed_by_raw), k=3) for _ in range(n)]
        for n in (40, 40, 1, 2)
    ]
    header = [
        '"a\nnote"',
        "invoice_id",
        "description,period_start_date,period_end_date",
    ]
    line_endings = ["\n", "\r\n"] * 2
    write_part_files(
        tmp_path,
        *(eol.join(map(",".join, [header, *f])) for f, eol in zip(files, line_endings)),
    )
    actual_df = read_in_splits(spark, tmp_path, split_bytes).select(
        "invoice_id", "description"
    )
    assert row_multiset(actual_df) == Counter(
        (parsed_by_raw[a], parsed_by_raw[b]) for f in files for _, a, b in f
    )


@pytest.mark.parametrize("split_bytes", [100, 1 << 30])
def test_unterminated_quote_raises(spark, tmp_path, split_bytes):
    write_part_files(tmp_path, f'{REQUIRED_HEADER}\na,,\n"b,,\n' + "c,,\n" * 100)
    with pytest.raises(
        CsvFormatError, match=r"0\.csv ends while a quoted field is still open"
    ):
        read_in_splits(spark, tmp_path, split_bytes)


@pytest.mark.parametrize("split_bytes", [100, 1 << 30])
def test_enforces_max_record_bytes(spark, tmp_path, split_bytes):
    record = '"b,,\n' + "c,,\n" * 100 + '5" disk,,'
    write_part_files(tmp_path, f"{REQUIRED_HEADER}\na,,\n{record}\nd,,")
    assert (
        read_in_splits(
            spark, tmp_path, split_bytes, max_record_bytes=len(record)
        ).count()
        == 3
    )
    with pytest.raises(CsvFormatError, match="has a record of over"):
        read_in_splits(spark, tmp_path, split_bytes, max_record_bytes=len(record) - 1)


def test_load_quarantines_records_with_too_many_fields(spark, tmp_path):
    malformed = ["b,,,1,234.50,", "c,,,1,,,999", 'd,,,1,"x\r\ny",']
    write_part_files(
        tmp_path,
        "\r\n".join(
            [f"{REQUIRED_HEADER},total_amount,note", "a,,,5,", *malformed, "e"]
        ),
    )
    table_path = str(tmp_path / "table")
    load.load_export(spark, str(tmp_path), LINE_ITEM_CSV, table_path)
    loaded_df = load.read_loaded_rows(spark, table_path)
    assert row_multiset(loaded_df.select("invoice_id", "total_amount")) == {
        ("a", 5): 1,
        ("e", None): 1,
    }
    quarantined = load.read_malformed_records(spark, table_path).collect()
    assert sorted(row.record for row in quarantined) == malformed


def test_records_plan_has_no_python_udf_or_text_rescan(spark, tmp_path):
    write_part_files(tmp_path, f'{REQUIRED_HEADER}\n"a\nb",,\nc,,\n')
    records_df = read_records(spark, str(tmp_path / "line_item.csv")).records
    assert sorted(row.record for row in records_df.collect()) == ['"a\nb",,', "c,,"]
    assert not re.search("Arrow|Python|FileScan text", get_physical_plan(records_df))


def test_reads_gzip_part_files(spark, tmp_path):
    write_part_files(tmp_path)
    (tmp_path / "line_item.csv/part.csv.gz").write_bytes(
        gzip.compress(f"{REQUIRED_HEADER}\na,,\n".encode())
    )
    assert read_export(spark, str(tmp_path), LINE_ITEM_CSV).first().invoice_id == "a"
