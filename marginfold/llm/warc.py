"""Write pages to WARC archives and read archives back as a DataFrame of chunks.

Payloads are split into rows of a record id, a chunk number and at most ``chunk_bytes`` bytes, so Python workers
never hold a full record in memory and records of any size can be read. Each chunk read includes the payload's
cumulative length and SHA-256, so the last chunk describes the full payload without reassembling it.

Executors open the files directly, so the directory must be accessible to PyArrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marginfold.llm import warc_files
from marginfold.llm.columns import named, text_or_empty, drop_duplicate_rows
from marginfold.llm.workers import MAX_BATCH_BYTES, limit_arrow_batch_size
from marginfold.operators.joins import lookup_join
from marginfold.runtime import materialize
from marginfold.sources.files import escape_glob

CHUNK_BYTES = 64 * 1024
FILE_BYTES = 256 * 1024 * 1024
MIN_REVISIT_BYTES = 100
ROW_BYTES = 512

HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_records(
    pages_df: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one record per page: ``record_id, source_id, target_uri, payload, payload_digest, refers_to``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is the original, and
    its duplicates refer to that record. Null payloads become empty, null URLs become ``about:blank``, and null ids
    sort last. Rows with the same id, URL and payload count as one page. Other columns are ignored. Finding
    duplicate payloads shuffles only their digests.
    """
    pages_df = pages_df.select(
        named(id_column), named(url_column), text_or_empty(payload_column)
    ).toDF("id", "url", "payload")
    pages_df = drop_duplicate_rows(pages_df, "id", "url", "payload").withColumn(
        "payload", F.col("payload").cast("binary")
    )
    records_df = (
        pages_df.withColumn("payload_digest", F.sha2("payload", 256))
        .withColumn(
            "record_id",
            _name_based_uuid(F.to_json(F.struct("id", "url", "payload_digest"))),
        )
        .withColumn("target_uri", F.coalesce("url", F.lit("about:blank")))
    )
    first_record_id = F.min(F.struct(F.col("id").isNull(), "id", "record_id")).record_id
    originals_df = materialize(
        records_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.when(F.count("*") > 1, first_record_id).alias("original"))
        .dropna()
    )
    return lookup_join(
        records_df, originals_df, ["payload_digest"], ["record_id"]
    ).select(
        "record_id",
        F.col("id").cast("string").alias("source_id"),
        "target_uri",
        "payload",
        "payload_digest",
        F.nullif("original", "record_id").alias("refers_to"),
    )


def _name_based_uuid(name: Column) -> Column:
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(fields: dict[str, Column]) -> Column:
    """Format a WARC record header, omitting null fields and percent-encoding line breaks in values."""
    escaped_fields = {
        name: F.replace(
            F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")),
            F.lit("\n"),
            F.lit("%0A"),
        )
        for name, value in fields.items()
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in escaped_fields.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def write_archives(
    records_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write `build_page_records` output to ``.warc.gz`` files of about ``file_bytes`` and return a manifest.

    The manifest (``archive, n_records, n_bytes``) is committed by Spark and lists only files from successful task
    attempts. Store it with the archives, because a lost executor may leave orphaned files in the directory.
    Records are timestamped with ``captured_at``, which defaults to now. Empty input writes no files.
    """
    limit_arrow_batch_size(records_df.sparkSession)
    is_revisit = F.col("refers_to").isNotNull()
    stored_payload = F.col("stored")
    http_header = F.concat(
        F.lit(HTTP_HEADER_PREFIX),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "payload_digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        "Source-ID": F.col("source_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header).cast("long")
        + F.octet_length(stored_payload),
    }
    offset = F.col("start")
    payload_size = F.octet_length(stored_payload)
    # Records are chunked in the task that writes them, so each record's chunks stay contiguous and ordered.
    chunks_df = (
        records_df.withColumn(
            "stored", F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
        )
        .select(
            stored_payload,
            F.concat(_format_header(fields), http_header).cast("binary").alias("head"),
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(payload_size - 1, F.lit(0)), F.lit(chunk_bytes)
                )
            ),
        )
        .select(
            F.concat(
                F.when(offset == 0, F.col("head")).otherwise(b""),
                F.substring(stored_payload, offset + 1, chunk_bytes),
            ),
            payload_size - offset <= chunk_bytes,
        )
        .toDF("data", "ends_record")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for manifest_entry in warc_files.write_files(
            rows, output_dir.rstrip("/"), file_bytes
        ):
            yield pa.RecordBatch.from_pylist([manifest_entry])

    return materialize(
        chunks_df.mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` files in a directory as an ``archive`` column of paths."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(escape_glob(input_dir)).select(
        F.col("_metadata.file_path").alias("archive")
    )


def read_archives(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the files in the ``archive`` column into `warc_files.CHUNK_SCHEMA` rows, using one task per file.

    The payload is the record's content block after any HTTP header. A record with no payload, such as a revisit,
    yields a single empty chunk. The job fails if a file is truncated, malformed or has a SHA-256 mismatch.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["archive"].to_pylist()):
            for row in warc_files.read_file(uri, chunk_bytes):
                rows.append(row)
                batch_bytes += ROW_BYTES + len(
                    row[warc_files.CHUNK_SCHEMA.get_field_index("chunk")]
                )
                if batch_bytes >= MAX_BATCH_BYTES:
                    yield pa.record_batch(
                        list(zip(*rows)), schema=warc_files.CHUNK_SCHEMA
                    )
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=warc_files.CHUNK_SCHEMA)

    paths_df = archives_df.select("archive").dropna()
    return paths_df.repartition(max(1, paths_df.count())).mapInArrow(
        read_partition, from_arrow_schema(warc_files.CHUNK_SCHEMA)
    )


def summarize_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record, with the ``payload_bytes`` and ``payload_digest`` computed while reading.

    A revisit inherits both values from the record it refers to, and gets that record's source id as
    ``original_source_id``. All three are null if the referenced record is not in ``chunks_df``.
    """
    records_df = materialize(
        chunks_df.where("is_last").drop("chunk", "is_last", "chunk_no")
    )
    payload_info = F.struct("bytes_so_far", "digest_so_far", "source_id")
    referenced_ids_df = records_df.select(
        F.col("refers_to").alias("record_id")
    ).distinct()
    originals_df = (
        records_df.join(referenced_ids_df, "record_id", "left_semi")
        .groupBy("record_id")
        .agg(F.min(payload_info))
    )
    # Fall back to the record's own id as the join key to avoid skew from null keys.
    keyed_df = records_df.withColumn("key", F.coalesce("refers_to", "record_id"))
    is_revisit = F.col("record_type") == "revisit"
    resolved_info = F.when(is_revisit, F.col("original")).otherwise(payload_info)
    return lookup_join(
        keyed_df,
        materialize(originals_df.toDF("key", "original")),
        ["key"],
        ["record_id"],
    ).select(
        "archive",
        *warc_files.HEADER_COLUMNS,
        resolved_info.bytes_so_far.alias("payload_bytes"),
        resolved_info.digest_so_far.alias("payload_digest"),
        F.when(is_revisit, F.col("original.source_id")).alias("original_source_id"),
    )
