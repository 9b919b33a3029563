import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, transform

from billsentry.functions import csv_text
from billsentry.sources.csv_files import LINE_ITEM_CSV
from billsentry.sources.uploads import UploadedRecords, audit_uploads, rejected_files
from tests.builders import build_raw_df

HEADER = "invoice_id,period_start_date,period_end_date,description"
RECORDS_STRATEGY = st.lists(
    st.lists(st.text('a ,"\r\n\\é😀\0', max_size=5), min_size=1, max_size=4)
)
FILES_STRATEGY = st.tuples(
    RECORDS_STRATEGY,
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


def build_uploads_df(spark, *file_texts, name="line_item.csv"):
    rows = [
        {"upload_id": upload_id, "file_name": name, "file_text": text}
        for upload_id, text in enumerate(file_texts)
    ]
    return build_raw_df(spark, "csv_uploads", rows)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(files=st.lists(FILES_STRATEGY, min_size=15, max_size=15))
def test_parsing_round_trips_csv_writer_output(spark, files):
    file_texts = []
    for records, line_terminator, quoting in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            records
        )
        file_texts.append(buffer.getvalue())
    parsed_records = transform(
        csv_text.records(col("file_text")),
        lambda record: transform(csv_text.split_fields(record), csv_text.unquote),
    )
    actual = dict(
        build_uploads_df(spark, *file_texts)
        .select("upload_id", parsed_records)
        .collect()
    )
    assert actual == {
        upload_id: records for upload_id, (records, _, _) in enumerate(files)
    }


def test_malformed_files_and_records_are_reported_without_affecting_valid_rows(spark):
    # The malformed files are synthetic test data.
    uploads_df = build_uploads_df(
        spark,
        f"{HEADER}\nshort\nlong,,,,extra\nfull,TBD,,text",
        "invoice_id,description\na,b\n",
        None,
        f'{HEADER}\nbroken,,,"never closed\n',
    )
    records = UploadedRecords.of(uploads_df, LINE_ITEM_CSV)
    valid_df = records.rows(dates=False).filter("upload_id = 0")
    assert sorted(
        valid_df.select("invoice_id", "period_start_date", "description").collect()
    ) == [
        ("full", "TBD", "text"),
        ("short", None, None),
    ]
    assert sorted(rejected_files(uploads_df).union(records.rejected()).collect()) == [
        (0, "line_item.csv", 2, "too_many_fields", "long,,,,extra"),
        (
            1,
            "line_item.csv",
            None,
            "missing_columns",
            "period_end_date,period_start_date",
        ),
        (2, "line_item.csv", None, "empty", None),
    ]


def test_long_quoted_field_is_parsed_intact(spark):
    description = 'he said "no",\r\n' * 200_000
    uploads_df = build_uploads_df(
        spark, HEADER + '\na,,,"' + description.replace('"', '""') + '"\n'
    )
    assert (
        UploadedRecords.of(uploads_df, LINE_ITEM_CSV).rows().first().description
        == description
    )


def test_large_file_is_parsed_across_multiple_partitions(spark):
    uploads_df = build_uploads_df(spark, HEADER + "\na,,,b" * 40_000)
    parsed_df = UploadedRecords.of(uploads_df, LINE_ITEM_CSV).rows()
    partition_sizes = [
        count for _, count in parsed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) < 10_000


def test_audit_maps_duplicate_content_to_first_upload(spark):
    audit_df = audit_uploads(
        build_uploads_df(spark, HEADER, None, HEADER, None, HEADER + "\n")
    )
    assert sorted(
        audit_df.select("upload_id", "records", "first_upload_id").collect()
    ) == [
        (0, 0, 0),
        (1, None, 1),
        (2, 0, 0),
        (3, None, 3),
        (4, 0, 4),
    ]
