"""Write pages as WARC 1.1 files, and scan WARC files for intact and corrupt records.

Files are read through Spark, so a folder can be any location the session can access. Spark loads
each file fully into memory, so very large files are streamed through Arrow instead, which holds
only one record at a time. Writes are always streamed. Arrow takes credentials from the executors'
environment, not from the session's Hadoop configuration.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billsentry.llm.arrays import Batches, rebatch_by_text_size
from billsentry.llm.documents import sanitize_text
from billsentry.session import qualify_path, stage_table

MAX_WHOLE_FILE_BYTES = 128 << 20

# URI schemes, as Spark names them, for which Arrow has a file system implementation.
_STREAMED_SCHEMES = ("abfs", "abfss", "file", "gs", "hdfs", "s3", "s3a", "s3n")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 16
_READ_CHUNK_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.string(),
        "intact": pa.bool_(),
        "target_uri": pa.string(),
    }
)


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write one gzipped resource record per row of ``pages``, and return an index of the records.

    The index has ``page_id``, ``file``, ``offset`` and ``length``. Each task rolls over to a new
    file after ``file_bytes``. Files are written to a temporary path and renamed when complete. A
    retried task reuses the same final names, so ``pages`` must be deterministic across retries, as
    a stored table is. Null ``html`` produces an empty record, a null ``url`` becomes
    ``about:blank``, duplicate rows produce duplicate records, and other columns are ignored. Raises
    ``FileExistsError`` if ``folder`` is not empty.
    """
    fs, root = resolve_file_system(folder)
    if fs.get_file_info(FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty.")
    fs.create_dir(root)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        col("page_id").cast("long"), "url", sanitize_text("html").alias("text")
    )
    index = rows.mapInArrow(
        partial(_write_files, folder, date, file_bytes),
        "page_id long, file string, offset long, length long",
    )
    return stage_table(index, "warc-index")


def scan_warc(
    spark: SparkSession, folder: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Split every ``.warc`` and ``.warc.gz`` file under ``folder`` into records, and hash each one.

    Every byte belongs to exactly one row, which has ``file`` (relative to the folder), ``offset``,
    ``length`` and ``sha256``. A record is ``intact`` if its framing, gzip checksum and block digest
    are valid. All bytes from a corrupt record up to the next intact one form a single non-intact
    row with a null ``target_uri``. Empty files and folders produce no rows.

    Files larger than ``max_whole_file_bytes`` are streamed if Arrow supports their scheme, with the
    same result. Increase the limit if only the Spark session has the credentials, but note that
    Spark cannot load a whole file larger than 2 GB.
    """
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    root = qualify_path(spark, folder).rstrip("/")
    if root.partition(":")[0] in _STREAMED_SCHEMES:
        large_files = files.filter(col("length") > max_whole_file_bytes).drop("content")
        small_files = files.filter(col("length") <= max_whole_file_bytes)
        files = small_files.unionByName(large_files, allowMissingColumns=True)
    return files.select("path", "content").mapInArrow(
        partial(_scan_files, root),
        "file string, offset long, length long, sha256 string, intact boolean, target_uri string",
    )


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style location."""
    fs, path = FileSystem.from_uri(to_arrow_uri(location))
    return fs, path.rstrip("/")


def to_arrow_uri(location: str) -> str:
    """Percent-encode a URI and map Hadoop's ``s3a`` and ``s3n`` schemes to Arrow's ``s3``."""
    if not re.match(r"\w+:/", location):
        return location
    return quote(re.sub(r"^s3[an]:", "s3:", location), ":/@")


def split_records(
    file: BinaryIO, size: int
) -> Iterator[tuple[int, int, dict[str, str] | None]]:
    """Yield each record's offset, length and headers. Headers are None for corrupt byte ranges."""
    offset = 0
    while offset < size:
        length, headers = _read_intact_record(file, offset, size) or (0, None)
        if headers is None:
            intact_offsets = (
                pos
                for pos in _starts(file, offset + 1)
                if _read_intact_record(file, pos, size)
            )
            length = next(intact_offsets, size) - offset
        yield offset, length, headers
        offset += length


def _write_files(folder: str, date: str, file_bytes: int, batches: Batches) -> Batches:
    fs, root = resolve_file_system(folder)
    task = TaskContext.get()
    pages = (
        page for batch in rebatch_by_text_size(batches) for page in batch.to_pylist()
    )
    for file_number, first_page in zip(count(), pages):
        name = f"pages-{task.partitionId():06d}-{file_number:04d}.warc.gz"
        temp_path = f"{root}/.{name}.{task.taskAttemptId()}"
        ids, offsets = [], [0]
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_READ_CHUNK_BYTES
        ) as file:
            for page in chain([first_page], pages):
                record = _build_resource_record(
                    page["url"], page["text"], date, f"{name} {len(ids)}"
                )
                ids.append(page["page_id"])
                offsets.append(
                    offsets[-1] + file.write(gzip.compress(record, 1, mtime=0))
                )
                if offsets[-1] >= file_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {
                "page_id": pa.array(ids, pa.int64()),
                "file": [name] * len(ids),
                "offset": offsets[:-1],
                "length": [stop - start for start, stop in zip(offsets, offsets[1:])],
            }
        )


def _build_resource_record(
    url: str | None, html: str, date: str, record_key: str
) -> bytes:
    block = html.encode()
    target_uri = re.sub(
        r"[\x00-\x20]", lambda match: quote(match[0]), url or "about:blank"
    )
    digest = hashlib.sha256(block).hexdigest()
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {record_key} {digest}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE


def _scan_files(root: str, batches: Batches) -> Batches:
    for path, content in (row for batch in batches for row in zip(*batch.columns)):
        name = path.as_py().removeprefix(f"{root}/")
        rows = []
        with _open(path.as_py(), content) as raw_file, io.BufferedReader(
            raw_file, _READ_CHUNK_BYTES
        ) as file:
            for offset, length, headers in split_records(file, raw_file.size()):
                target_uri = (headers or {}).get("warc-target-uri")
                values = (
                    name,
                    offset,
                    length,
                    _sha256(file, offset, length),
                    bool(headers),
                    target_uri,
                )
                rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open(location: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    fs, path = resolve_file_system(location)
    return fs.open_input_file(path)


def _sha256(file: BinaryIO, offset: int, length: int) -> str:
    file.seek(offset)
    digest = hashlib.sha256()
    for bytes_read in range(0, length, _READ_CHUNK_BYTES):
        digest.update(file.read(min(_READ_CHUNK_BYTES, length - bytes_read)))
    return digest.hexdigest()


def _starts(file: BinaryIO, offset: int) -> Iterator[int]:
    """Yield candidate record offsets from ``offset`` onwards, found by gzip or WARC magic bytes."""
    magic_pattern = re.compile(re.escape(_GZIP_MAGIC) + b"|" + re.escape(_WARC_MAGIC))
    for chunk_offset in count(offset, _MAX_HEADER_BYTES):
        file.seek(chunk_offset)
        data = file.read(_MAX_HEADER_BYTES + len(_WARC_MAGIC) - 1)
        yield from (
            chunk_offset + match.start() for match in magic_pattern.finditer(data)
        )
        if len(data) <= _MAX_HEADER_BYTES:
            return


def _read_intact_record(
    file: BinaryIO, offset: int, size: int
) -> tuple[int, dict[str, str]] | None:
    """Return the stored length and headers of the record at ``offset``, or None if corrupt."""
    file.seek(offset)
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    try:
        record = (
            _decompress_gzip_member(file)
            if is_gzipped
            else file.read(_MAX_HEADER_BYTES)
        )
        start = record.index(_BLANK_LINE) + len(_BLANK_LINE)
        lines = record[:start].decode("utf-8", "replace").split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip() for name, _, value in fields}
        stop = start + int(headers["content-length"])
    except (zlib.error, KeyError, ValueError):
        return None
    if not is_gzipped and start <= stop <= size - offset:
        file.seek(offset)
        record = file.read(stop + len(_BLANK_LINE))
    has_valid_framing = (
        record.startswith(_WARC_MAGIC)
        and start <= stop
        and record[stop:] == _BLANK_LINE
    )
    if has_valid_framing and _matches_digest(
        record[start:stop], headers.get("warc-block-digest", "")
    ):
        return file.tell() - offset, headers
    return None


def _decompress_gzip_member(file: BinaryIO) -> bytes:
    """Decompress one gzip member, leaving the file position at the end of that member."""
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    while not decompressor.eof:
        if not (data := file.read(1 << 13)):
            raise zlib.error("The file ends inside a record.")
        chunks.append(decompressor.decompress(data))
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks)


def _matches_digest(block: bytes, declared_digest: str) -> bool:
    """Check a block against its declared hex or base32 digest. Unknown algorithms are accepted."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == _base32(digest)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
