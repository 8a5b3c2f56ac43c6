"""Read and write web archives (WARC 1.1), either uncompressed or with one gzip member per record.

Files are streamed, so a task holds one record at a time. The reader accounts for every byte of a file: anything it
cannot parse is reported as a corrupt byte range, and reading resumes at the next record.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.llm.storage import resolve_filesystem, scratch_folder
from tallyward.session import checkpoint

BLANK_LINE = b"\r\n\r\n"
RECORD_START = b"WARC/1."
GZIP_START = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK_LINE
READ_BYTES = 2**12
MAX_HEADER_BYTES = 2**20
BATCH_BYTES = 2**23
RECORD_SCHEMA = """file string, offset long, length long, sha256 binary, intact boolean,
             record_id string, type string, url string, payload binary"""


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str,
    compress: bool = True,
    file_bytes: int = 2**30,
    level: int = 6,
) -> DataFrame:
    """Write (``page_id``, ``url``, ``html``) rows to an empty folder as WARC response records.

    Each partition writes its own files of about ``file_bytes``. Files are moved to their final path only when complete,
    and task retries are idempotent. ``date`` is the capture timestamp, such as 2024-12-31T00:00:00Z.

    Every row becomes a record, including duplicates. A null url or html is treated as empty, and whitespace in a url
    is percent-encoded. Empty input produces an empty folder. Other columns are ignored.

    Returns one row per file written, with the columns ``file``, ``records`` and ``bytes``.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_filesystem(folder)
        rows = chain.from_iterable(
            zip(batch["url"], batch["html"]) for batch in batches
        )
        for file_index, first_row in zip(count(), rows):
            name = (
                f"crawl-{TaskContext.get().partitionId():05}-{file_index:05}.warc"
                + ".gz" * compress
            )
            record_count = size = 0
            with scratch_folder(folder) as scratch_fs:
                with scratch_fs.open_output_stream("draft", buffer_size=2**20) as sink:
                    for url, html in chain([first_row], rows):
                        record = _build_response_record(
                            f"{date}/{name}/{record_count}",
                            date,
                            url.as_py(),
                            html.as_py(),
                        )
                        size += sink.write(
                            zlib.compress(record, level, GZIP_FORMAT)
                            if compress
                            else record
                        )
                        record_count += 1
                        if size >= file_bytes:
                            break
                file_system.move(f"{scratch_fs.base_path}draft", f"{path}/{name}")
            yield pa.record_batch(
                {"file": [name], "records": [record_count], "bytes": [size]}
            )

    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    if file_system.get_file_info(fs.FileSelector(path)):
        raise FileExistsError(f"{folder} is not empty.")
    content_cols = (
        coalesce(col(name).cast("string"), lit("")).cast("binary").alias(name)
        for name in ("url", "html")
    )
    sorted_pages = pages.select("page_id", *content_cols).sortWithinPartitions(
        "page_id", "url", "html"
    )
    return checkpoint(
        sorted_pages.mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files, returning one row per record or corrupt byte range.

    ``offset``, ``length`` and ``sha256`` refer to the bytes as stored. A record is ``intact`` if it can be decoded and
    matches its declared length and block digest. Only intact records have a ``record_id``, ``type``, ``url`` and, if
    ``payloads`` is true, a ``payload`` (the content block without any HTTP header).
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            file_system, path = resolve_filesystem(uri)
            with io.BufferedReader(file_system.open_input_file(path), 2**20) as stream:
                for row in scan_records(stream, compressed=path.endswith(".gz")):
                    payload = row.get("payload") if payloads else None
                    rows.append(
                        row | {"file": path.rpartition("/")[2], "payload": payload}
                    )
                    if (
                        buffered_bytes := buffered_bytes
                        + len(payload or b"")
                        + READ_BYTES
                    ) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.select("path").mapInArrow(read_partition, RECORD_SCHEMA)


def scan_records(stream: BinaryIO, compressed: bool) -> Iterator[dict]:
    """Yield the records and corrupt byte ranges of one file, in file order."""
    size = stream.seek(0, io.SEEK_END)

    def describe_range(start: int, end: int, intact: bool) -> dict:
        stream.seek(start)
        digest = hashlib.sha256()
        for position in range(start, end, BATCH_BYTES):
            digest.update(stream.read(min(BATCH_BYTES, end - position)))
        return {
            "offset": start,
            "length": end - start,
            "sha256": digest.digest(),
            "intact": intact,
        }

    last_end = offset = 0
    while offset < size:
        stream.seek(offset)
        try:
            record = (
                _read_gzip_record(stream) if compressed else _parse_record(stream, size)
            )
        except (ValueError, zlib.error):
            offset = _find_marker(
                stream, GZIP_START if compressed else RECORD_START, offset + 1, size
            )
            continue
        end = stream.tell()
        if last_end < offset:
            yield describe_range(last_end, offset, intact=False)
        yield describe_range(offset, end, intact=True) | record
        last_end = offset = end
    if last_end < size:
        yield describe_range(last_end, size, intact=False)


def _build_response_record(
    record_key: str, date: str, url: bytes, html: bytes
) -> bytes:
    block = HTTP_HEADER + html
    target_uri = re.sub(
        r"\s", lambda match: quote(match[0]), url.decode(errors="replace")
    )
    header = [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri}#{record_key}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header).encode() + BLANK_LINE + block + BLANK_LINE


def _read_gzip_record(stream: BinaryIO) -> dict:
    """Read the record in the gzip member at the current position, leaving the stream at the end of the member."""
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    member = io.BytesIO()
    while not decompressor.eof:
        if not (data := stream.read(READ_BYTES)):
            raise ValueError("The member is cut short.")
        member.write(decompressor.decompress(data))
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    size = member.tell()
    member.seek(0)
    record = _parse_record(member, size)
    if member.tell() < size:
        raise ValueError("The member holds more than one record.")
    return record


def _parse_record(stream: BinaryIO, stream_size: int) -> dict:
    """Parse the record at the current position, leaving the stream at the end of the record."""
    if not stream.readline(READ_BYTES).startswith(RECORD_START):
        raise ValueError("No record starts here.")
    fields = {}
    while (line := stream.readline(MAX_HEADER_BYTES)) != b"\r\n":
        name, colon, value = line.decode().partition(":")
        if not line.endswith(b"\r\n") or not (colon or name[0] in " \t"):
            raise ValueError("The header is broken.")
        fields[name.lower()] = value.strip()
    length = int(fields.get("content-length", ""))
    if not 0 <= length <= stream_size - stream.tell():
        raise ValueError("The block is cut short.")
    block = stream.read(length)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE or not _matches_digest(
        block, fields.get("warc-block-digest", "")
    ):
        raise ValueError("The block is not what the header says.")
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "record_id": fields.get("warc-record-id"),
        "type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "payload": block.partition(BLANK_LINE)[2] if is_http else block,
    }


def _matches_digest(block: bytes, digest_header: str) -> bool:
    """Check the block against a hex or base32 digest such as sha1:... A missing or unsupported digest passes."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _find_marker(stream: BinaryIO, marker: bytes, start: int, stream_size: int) -> int:
    """Return the offset of the next ``marker``, or ``stream_size`` if there is none."""
    for offset in range(start, stream_size, READ_BYTES):
        stream.seek(offset)
        if (index := stream.read(READ_BYTES + len(marker) - 1).find(marker)) >= 0:
            return offset + index
    return stream_size
