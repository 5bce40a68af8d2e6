"""Tests for round-tripping pages through WARC files with chunked reads and writes."""

import base64
import gzip
import hashlib
import random
from datetime import datetime, timezone

import pytest

from marginfold.llm import jobs, jobs_sql, warc, warc_files
from marginfold.runtime import create_small_dataframe
from tests.helpers import assert_same_rows, to_sorted_rows, run_sql, write_table
from tests.llm.helpers import generate_text, with_clashing_columns

# Synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00é\U0001f600" * 5


def create_pages_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(2)


def record(payload: bytes, *extra_headers: bytes) -> bytes:
    headers = [
        b"WARC/1.0",
        b"WARC-Type: resource",
        *extra_headers,
        b"content-length: %d" % len(payload),
    ]
    return b"\r\n".join([*headers, b"", payload, b"", b""])


def test_job_matches_sql(spark, small_dir, tmp_path):
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "é" * 50,
        WARC_LIKE_PAYLOAD,
        generate_text(60_000, 0),
    ] * 3 + ["hot " * 30] * 300
    page_ids = random.Random(0).sample(range(-50, 5000), len(payloads))
    write_table(
        tmp_path,
        jobs.PAGES,
        [
            {"page_id": page_id, "html": html}
            for page_id, html in zip(page_ids, payloads)
        ],
    )
    for data_dir in (small_dir, str(tmp_path)):
        assert_same_rows(
            jobs.warc_round_trip(spark, data_dir),
            run_sql(jobs_sql.WARC_ROUND_TRIP_SQL, data_dir),
        )


def test_chunks_reassemble_payload_and_include_running_digests(spark, tmp_path):
    payloads = ["", "a" * 64, "a" * 65, WARC_LIKE_PAYLOAD, generate_text(900, 0)]
    rows = [(n, f"https://example.org/{n}", html) for n, html in enumerate(payloads)]
    records = warc.build_page_records(create_pages_df(spark, rows))
    archives = warc.write_archives(records, str(tmp_path), chunk_bytes=50, file_bytes=1)
    assert [row.n_records for row in archives.collect()] == [1] * 5
    chunks = warc.read_archives(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=64
    ).toPandas()
    assert chunks.chunk.map(len).max() == 64
    for page_id, html in enumerate(payloads):
        reassembled = b""
        for chunk in (
            chunks[chunks.source_id == str(page_id)]
            .sort_values("chunk_no")
            .itertuples()
        ):
            reassembled += chunk.chunk
            assert (chunk.bytes_so_far, chunk.digest_so_far) == (
                len(reassembled),
                hashlib.sha256(reassembled).hexdigest(),
            )
            assert chunk.is_last == (reassembled == html.encode())
        assert reassembled == html.encode()


def test_output_conforms_to_warc_standard(spark, tmp_path):
    records = warc.build_page_records(
        create_pages_df(spark, [(7, "https://example.org/\r\nX: y", "hé")])
    )
    warc.write_archives(
        records, str(tmp_path), datetime(2020, 1, 2, tzinfo=timezone.utc)
    )
    [path] = tmp_path.iterdir()
    header, _, block = gzip.decompress(path.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["WARC-Type"], fields["WARC-Date"]) == (
        "WARC/1.1",
        "response",
        "2020-01-02T00:00:00Z",
    )
    assert (
        fields["WARC-Target-URI"] == "https://example.org/%0D%0AX: y"
        and "X" not in fields
    )
    assert (
        block.endswith("\r\n\r\nhé\r\n\r\n".encode())
        and int(fields["Content-Length"]) == len(block) - 4
    )


def test_reads_third_party_warc_files(tmp_path):
    digest_header = b"WARC-Payload-Digest: sha256:" + base64.b32encode(
        hashlib.sha256(b"abc").digest()
    )
    (tmp_path / "a.warc").write_bytes(
        record(b"abc", digest_header, b"WARC-Target-URI: one\r\n two") + record(b"")
    )
    rows = [
        dict(zip(warc_files.CHUNK_SCHEMA.names, row))
        for row in warc_files.read_file(str(tmp_path / "a.warc"), 2)
    ]
    assert [(row["target_uri"], row["chunk"]) for row in rows] == [
        ("one two", b"ab"),
        ("one two", b"c"),
        (None, b""),
    ]


# Deliberately corrupted files.
@pytest.mark.parametrize(
    "content, message",
    [
        (record(b"abcdef")[:-6], "ends inside"),
        (record(b"abc").replace(b"abc", b"abcd"), "not as long"),
        (record(b"abc", b"WARC-Payload-Digest: sha256:00"), "does not match"),
        (b"<html>", "version line"),
    ],
)
def test_corrupt_file_raises_value_error(tmp_path, content, message):
    (tmp_path / "bad.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(ValueError, match=f"bad.warc.gz.*{message}"):
        list(warc_files.read_file(str(tmp_path / "bad.warc.gz"), 4))


def test_interrupted_write_does_not_commit_partial_file(tmp_path):
    def yield_chunk_then_fail():
        yield b"WARC/1.1", False
        raise InterruptedError

    with pytest.raises(InterruptedError):
        list(warc_files.write_files(yield_chunk_then_fail(), str(tmp_path), 100))
    assert [path.suffix for path in tmp_path.iterdir()] == [".open"]


def test_handles_edge_case_rows_and_clashing_columns(
    spark, tmp_path, too_large_to_broadcast
):
    def round_trip(df):
        archives = warc.write_archives(warc.build_page_records(df), str(tmp_path))
        summaries = warc.summarize_records(warc.read_archives(archives))
        return to_sorted_rows(
            summaries.select(
                "source_id", "record_type", "original_source_id", "payload_bytes"
            )
        )

    rows = [
        (None, "a", "x" * 100),
        (5, "a", "x" * 100),
        (5, "a", "x" * 100),
        (5, "b", "x" * 100),
        (6, None, None),
    ]
    pages_df = with_clashing_columns(
        create_pages_df(spark, rows), "payload", "record_id", "id"
    )
    assert round_trip(pages_df) == [
        (None, "revisit", "5", 100),
        ("5", "response", None, 100),
        ("5", "revisit", "5", 100),
        ("6", "response", None, 0),
    ]
    assert round_trip(pages_df.where("page_id = 99")) == []
