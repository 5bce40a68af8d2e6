"""Streaming, chunked reader and writer for WARC 1.1 files. Runs on executors; see `marginfold.llm.warc`."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count

import pyarrow as pa
from pyarrow import fs

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 1024 * 1024
GZIP_LEVEL = 1

# Maps output column names to WARC header fields.
HEADER_COLUMNS = {
    "record_id": b"warc-record-id",
    "record_type": b"warc-type",
    "target_uri": b"warc-target-uri",
    "date": b"warc-date",
    "source_id": b"source-id",
    "refers_to": b"warc-refers-to",
    "declared_digest": b"warc-payload-digest",
}
CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(["archive", *HEADER_COLUMNS], pa.string())
    | {"chunk_no": pa.int32(), "chunk": pa.binary(), "is_last": pa.bool_()}
    | {"bytes_so_far": pa.int64(), "digest_so_far": pa.string()}
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_files(
    chunks: Iterable[tuple[bytes, bool]], output_dir: str, file_bytes: int
) -> Iterator[dict]:
    """Write ``(bytes, ends_record)`` chunks, one gzip member per record, and yield a manifest entry per file.

    Each task attempt uses unique file names, and a file keeps its ``.open`` suffix until it is fully written.
    """
    chunks = iter(chunks)
    for first_chunk in chunks:
        uri = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
        file_system, path = _resolve_filesystem(uri)
        file_system.create_dir(path.rpartition("/")[0])
        n_records, n_bytes, compressor = 0, 0, None
        with file_system.open_output_stream(
            f"{path}.open", compression=None, buffer_size=MAX_HEADER_BYTES
        ) as out:
            for data, ends_record in chain([first_chunk], chunks):
                compressor = compressor or zlib.compressobj(GZIP_LEVEL, wbits=31)
                n_bytes += out.write(compressor.compress(data))
                if ends_record:
                    n_bytes += out.write(
                        compressor.compress(RECORD_END) + compressor.flush()
                    )
                    n_records, compressor = n_records + 1, None
                    if n_bytes >= file_bytes:
                        break
        file_system.move(f"{path}.open", path)
        yield {"archive": uri, "n_records": n_records, "n_bytes": n_bytes}


def read_file(uri: str, chunk_bytes: int) -> Iterator[tuple]:
    """Yield `CHUNK_SCHEMA` rows from a plain or gzipped file. Raise a ValueError with the URI if it is corrupt."""
    file_system, path = _resolve_filesystem(uri)
    try:
        with io.BufferedReader(
            file_system.open_input_stream(path), MAX_HEADER_BYTES
        ) as stream:
            while version_line := stream.readline(MAX_HEADER_BYTES):
                if not version_line.startswith(b"WARC/"):
                    raise ValueError("a record does not start with a version line")
                yield from _read_record(stream, uri, chunk_bytes)
    except (OSError, KeyError, ValueError) as error:
        raise ValueError(f"{uri} cannot be read: {error}") from error


def _read_header(
    stream: io.BufferedReader, max_bytes: int
) -> tuple[dict[bytes, bytes], int]:
    """Parse header fields up to a blank line or ``max_bytes``, and return them with the number of bytes read."""
    fields, bytes_read, name = {}, 0, b""
    while (line := stream.readline(max_bytes - bytes_read)) not in (
        b"",
        b"\n",
        b"\r\n",
    ):
        bytes_read += len(line)
        if line[0] in b" \t" and name:
            fields[name] += b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            fields[name := name.lower()] = value.strip()
    return fields, bytes_read + len(line)


def _read_record(
    stream: io.BufferedReader, uri: str, chunk_bytes: int
) -> Iterator[tuple]:
    fields, _ = _read_header(stream, MAX_HEADER_BYTES)
    header_values = [
        fields[name].decode(errors="replace") if name in fields else None
        for name in HEADER_COLUMNS.values()
    ]
    payload_size = int(fields[b"content-length"])
    if payload_size < 0:
        raise ValueError("a record has a negative length")
    if fields.get(b"content-type", b"").startswith(b"application/http"):
        payload_size -= _read_header(stream, min(payload_size, MAX_HEADER_BYTES))[1]
    digest, bytes_read = hashlib.sha256(), 0
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_size - bytes_read)
        chunk = stream.read(read_size)
        if len(chunk) < read_size:
            raise ValueError("the file ends inside a record")
        digest.update(chunk)
        bytes_read += read_size
        yield uri, *header_values, chunk_no, chunk, bytes_read == payload_size, bytes_read, digest.hexdigest()
        if bytes_read == payload_size:
            break
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError("a record is not as long as it declares")
    algorithm, _, declared_digest = (
        fields.get(b"warc-payload-digest", b"").lower().rstrip(b"=").partition(b":")
    )
    has_full_payload = fields.get(b"warc-type") != b"revisit" and not {
        b"warc-truncated",
        b"warc-segment-number",
    } & set(fields)
    if (
        has_full_payload
        and algorithm == b"sha256"
        and declared_digest != digest.hexdigest().encode()
    ):
        if declared_digest != base64.b32encode(digest.digest()).lower().rstrip(b"="):
            raise ValueError("a payload does not match its digest")
