"""WARC fixity tests. The pages and the archive corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import re
import shutil
from collections import defaultdict
from datetime import UTC, datetime
from random import Random

import pytest

from billsentry.llm.fixity import (
    audit_replicas,
    build_merkle_levels,
    find_mismatched_leaves,
)
from billsentry.llm.warc import to_arrow_uri, scan_warc, split_records, write_warc
from tests.builders import row_multiset, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

CAPTURED_AT = datetime(2020, 2, 29, tzinfo=UTC)
TEXTS = [generate_text(Random(n), 100) for n in range(300)] + [
    *EDGE_CASE_TEXTS,
    generate_text(Random(0), 400_000),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(n, f"http://example.org/{n}", text) for n, text in enumerate(TEXTS)]
    rows += [
        rows[0],
        (None, None, "no id"),
        (-1, "a b\r\nWARC-Type: forged", "WARC/1.1\r\n\r\n"),
    ]
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "first copy"
    return archive_dir, write_warc(
        pages.coalesce(2), str(archive_dir), CAPTURED_AT, file_bytes=20_000
    )


def test_warc_round_trip_preserves_pages(spark, pages, archive):
    archive_dir, index_df = archive
    assert index_df.count() == pages.count() and len(list(archive_dir.iterdir())) > 5
    for row in index_df.filter("page_id >= 0").collect():
        record = gzip.decompress(
            (archive_dir / row.file).read_bytes()[row.offset :][: row.length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert block == (TEXTS[row.page_id] or "").encode() + b"\r\n\r\n"
        assert (
            f"WARC-Target-URI: http://example.org/{row.page_id}\r\n".encode() in header
        )
    scanned_df = scan_warc(spark, str(archive_dir)).filter("intact")
    assert row_multiset(scanned_df.select("file", "offset", "length")) == row_multiset(
        index_df.drop("page_id")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, str(archive_dir), CAPTURED_AT)


def test_identical_replicas_produce_no_findings(spark, archive, tmp_path):
    replica_dir = shutil.copytree(archive[0], tmp_path / "copy")
    assert audit_replicas(
        spark, {"a": str(archive[0]), "b": f"file://{replica_dir}/"}
    ).isEmpty()


def test_audit_locates_corrupt_missing_and_moved_records(spark, archive, tmp_path):
    archive_dir, index_df = archive
    records_by_file = {}
    for row in index_df.orderBy("file", "offset").collect():
        records_by_file.setdefault(row.file, []).append(row)
    flipped, truncated, emptied, shifted = list(records_by_file.values())[:4]
    b, c = (shutil.copytree(archive_dir, tmp_path / name) for name in "bc")

    def rewrite_file(replica, records, transform):
        path = replica / records[0].file
        path.write_bytes(transform(path.read_bytes()))

    pos = flipped[5].offset + 100
    rewrite_file(
        b, flipped, lambda data: data[:pos] + bytes([data[pos] ^ 1]) + data[pos + 1 :]
    )
    rewrite_file(c, truncated, lambda data: data[: truncated[-2].offset + 30])
    rewrite_file(b, emptied, lambda data: b"")
    rewrite_file(
        c, shifted, lambda data: data[: shifted[-2].offset] + data[shifted[-1].offset :]
    )

    findings_df = audit_replicas(
        spark, {"a": str(archive_dir), "b": str(b), "c": str(c)}, range_bytes=2000
    )
    assert sorted(
        (row.file, row.offset, row.finding, "".join(row.held_by), "".join(row.lacking))
        for row in findings_df.collect()
    ) == sorted(
        (record.file, record.offset, *finding)
        for records, *finding in [
            (flipped[5:6], "corrupt", "b", ""),
            (flipped[5:6], "missing", "ac", "b"),
            (truncated[-2:-1], "corrupt", "c", ""),
            (truncated[-2:], "missing", "ab", "c"),
            (emptied, "missing", "ac", "b"),
            (shifted[-2:-1], "missing", "ab", "c"),
            (shifted[-2:-1], "moved", "c", ""),
            (shifted[-1:], "moved", "ab", ""),
        ]
        for record in records
    )


def test_merkle_traversal_matches_brute_force(spark, archive, tmp_path):
    rng = Random(7)
    replicas_by_record = defaultdict(list)
    replicas = {name: shutil.copytree(archive[0], tmp_path / name) for name in "abc"}
    for name, replica_dir in replicas.items():
        for path in sorted(replica_dir.iterdir()):
            data = path.read_bytes()
            if rng.random() < 0.3:
                pos, n_deleted, n_inserted = rng.randrange(len(data)), *rng.choices(
                    [0, 1, 900], k=2
                )
                path.write_bytes(
                    data := data[:pos]
                    + rng.randbytes(n_inserted)
                    + data[pos + n_deleted :]
                )
            for offset, length, _ in split_records(io.BytesIO(data), len(data)):
                digest = hashlib.sha256(data[offset : offset + length]).hexdigest()
                replicas_by_record[path.name, offset, length, digest].append(name)
    findings_df = audit_replicas(
        spark, {name: str(replica_dir) for name, replica_dir in replicas.items()}, 2000
    )
    expected = {
        record: names for record, names in replicas_by_record.items() if len(names) < 3
    }
    assert {row[:4]: row.held_by for row in findings_df.collect()} == expected != {}


def test_empty_replica_reports_all_records_missing(spark, archive, tmp_path):
    findings_df = audit_replicas(
        spark, {"full": str(archive[0]), "empty": str(tmp_path)}
    )
    assert row_multiset(findings_df.select("finding")) == {
        ("missing",): archive[1].count()
    }


def test_merkle_traversal_returns_only_mismatched_range(spark):
    leaves_df = spark.range(4000).selectExpr(
        "string(id % 2) AS replica",
        "string(id div 400) AS file",
        "id % 400 div 2 * 1000 AS offset",
        "if(id = 1235, 'changed', string(id div 2)) AS sha256",
    )
    mismatched_df = find_mismatched_leaves(
        build_merkle_levels(leaves_df, range_bytes=3000), replicas=2
    )
    offsets = (15_000, 16_000, 17_000)
    assert row_multiset(mismatched_df.select("file", "offset")) == {
        ("3", offset): 2 for offset in offsets
    }
    assert re.search(
        r"PushedFilters: [^\n]*(EqualTo|In)\(shelf", get_physical_plan(mismatched_df)
    )


@pytest.mark.parametrize("whole_bytes", [0, 20_200])
def test_streamed_scan_matches_whole_file_scan(spark, archive, whole_bytes):
    path = str(archive[0])
    assert row_multiset(scan_warc(spark, path, whole_bytes)) == row_multiset(
        scan_warc(spark, path)
    )


def test_audits_replica_on_session_configured_filesystem(spark, archive, tmp_path):
    archive_dir, index_df = archive
    replica_dir = shutil.copytree(archive_dir, tmp_path / "a copy")
    last = index_df.orderBy("file", "offset").tail(1)[0]
    (replica_dir / last.file).write_bytes(
        (replica_dir / last.file).read_bytes()[: last.offset]
    )
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.vault.link./shelf", tmp_path.as_uri())
    replicas = {"local": str(archive_dir), "mounted": "viewfs://vault/shelf/a copy"}
    (finding,) = audit_replicas(session, replicas, whole_bytes=0).collect()
    assert (finding.file, finding.offset, finding.lacking) == (
        last.file,
        last.offset,
        ["mounted"],
    )


def test_to_arrow_uri_accepts_spark_paths():
    assert to_arrow_uri("s3a://archive/first copy") == "s3://archive/first%20copy"
    assert to_arrow_uri("/archive/first copy") == "/archive/first copy"


def reference_record(block: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = f"WARC/1.0\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_flipped_byte_does_not_affect_adjacent_records(store):
    records = [
        store(reference_record(generate_text(Random(n), 30).encode())) for n in range(3)
    ]
    original, n_detected = b"".join(records), 0
    for pos in range(len(records[0]), len(records[0]) + len(records[1])):
        corrupted = original[:pos] + bytes([original[pos] ^ 0xFF]) + original[pos + 1 :]
        parsed = list(split_records(io.BytesIO(corrupted), len(corrupted)))
        assert [length for _, length, _ in parsed] == [
            len(record) for record in records
        ]
        assert parsed[0][2] and parsed[2][2]
        n_detected += parsed[1][2] is None
    assert n_detected > 0.8 * len(records[1])
