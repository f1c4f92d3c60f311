"""Reads and writes WARC archives using a table with one row per record chunk.

No task holds a whole archive in memory, nor a whole record that it reads or copies: a payload of
any size is split into bounded rows, each with the running digest of the payload. Archives are
standard ``.warc.gz`` files, with one gzip member per record.

All I/O goes through Spark's text source, with the null byte as its line separator. Archives can
therefore use any storage that Spark supports, and retried tasks leave no orphaned files.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfold.functions.basics import fill_null, sort_key, integer_divide
from tallyfold.llm.corpus import read_table
from tallyfold.llm.warc_streams import ConcatenatedStream, deflate_records, read_chunks
from tallyfold.operators.joins import lookup_join
from tallyfold.sources.scratch import hadoop_path, resolve_job_folder, materialize

CHUNK_BYTES = 1 << 15
RESPONSE, REVISIT = "response", "revisit"

# ``payload_bytes`` is the total size of the record's chunks. A revisit has no payload of its own.
CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_id": pa.string(),
        "declared_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "digest_so_far": pa.string(),
        "error": pa.string(),
    }
)

_SHA256_PREFIX = "sha256:"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
_BATCH_BYTES = 1 << 24
# Line separator per file extension: a byte that occurs frequently in that format.
_SEPARATORS = {".warc.gz": b"\0", ".warc": b"\n"}


def build_page_chunks(
    pages: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build a chunk table with one record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id becomes the
    response, and the others become revisits. Null ids sort last, and the record id breaks ties.
    Record ids are derived from the row, so duplicate rows produce duplicate records. A null or
    empty page produces one empty chunk. Null URLs are omitted, and spaces, tabs and line breaks in
    URLs are percent-encoded. Other columns are ignored, and empty input gives empty output.
    """
    payload = fill_null("html", "").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    hashed_pages = hashed_pages.withColumn("digest", sha2("payload", 256))
    records = hashed_pages.withColumn(
        "record_id", _record_id("page_id", "url", "digest")
    )
    originals = materialize(
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(sort_key("page_id", "record_id")).alias("first"),
            count("*").alias("rows"),
        )
        .where(col("rows") > 1)
        .select("digest", col("first.record_id").alias("original_id"))
    )

    is_revisit = col("original_id") != col("record_id")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    warc_records = lookup_join(records, originals, "digest", "left").select(
        "record_id",
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        "page_id",
        "url",
        lit(date).alias("date"),
        when(is_revisit, col("original_id")).alias("refers_to_id"),
        concat(lit(_SHA256_PREFIX), "digest").alias("declared_digest"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    payload_bytes = length("payload").cast("long")
    last_chunk_no = integer_divide(
        greatest(payload_bytes - 1, lit(0)), lit(chunk_bytes)
    )
    data = substring(
        "payload", (col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    return (
        warc_records.withColumn(
            "chunk_no", explode(sequence(lit(0).cast("long"), last_chunk_no))
        )
        .withColumns(
            {
                "payload_bytes": payload_bytes,
                "is_last": col("chunk_no") == last_chunk_no,
                "data": data,
            }
        )
        .drop("payload")
    )


def write_archives(chunks: DataFrame, folder: str, gzip_level: int = 1) -> None:
    """Write each partition of a chunk table as one archive of HTML pages, into a new ``folder``.

    A record's chunks must be consecutive and in order, as returned by ``build_page_chunks`` and
    ``read_archives``. Empty input produces one empty archive.
    """
    http_header = when(
        col("record_type").isin(RESPONSE, REVISIT), _HTTP_RESPONSE_HEADER
    ).otherwise("")
    header = when(
        col("chunk_no") == 0,
        concat(_build_warc_header(length(http_header)), http_header),
    ).otherwise("")
    trailer = when(col("is_last"), "\r\n\r\n").otherwise("")
    framed_chunk = concat(header.cast("binary"), "data", trailer.cast("binary"))

    def compress_to_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for line in _split_on_null_bytes(deflate_records(chunk_rows, gzip_level)):
            yield pa.record_batch({"line": pa.array([line], pa.binary())})

    lines = chunks.select("chunk_no", framed_chunk.alias("piece"), "is_last")
    lines = lines.mapInArrow(compress_to_lines, "line binary").select(
        col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", 0).text(
        folder, compression="none", lineSep="\0"
    )

    file_system, path = hadoop_path(chunks.sparkSession, folder)
    for part_path in (status.getPath() for status in file_system.listStatus(path)):
        if (name := part_path.toString()).endswith(".txt"):
            _, archive_path = hadoop_path(
                chunks.sparkSession, f"{name.removesuffix('.txt')}.warc.gz"
            )
            if not file_system.rename(part_path, archive_path):
                raise OSError(f"{name} could not be given its name as an archive")


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files in ``folder`` as a chunk table, one task per file.

    The payload of an HTTP message is its body. An empty payload produces one empty chunk. A corrupt
    archive yields the chunks before the corruption, then a row with the ``error``. A task holds one
    batch of chunks in memory, plus one line if the file is uncompressed.
    """
    compressed, uncompressed = (
        _read_files(spark, folder, extension, chunk_bytes) for extension in _SEPARATORS
    )
    return compressed.union(uncompressed)


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per complete record, with its ``payload_bytes`` and ``payload_digest``.

    A revisit takes both from the referenced record, whose page id becomes ``refers_to``. All three
    are null if that record is missing. ``intact`` is whether a declared SHA-256 digest matches.
    """
    record_columns = [
        "archive",
        "record_no",
        "record_id",
        "record_type",
        "page_id",
        "url",
    ]
    payload = struct(
        "payload_bytes", col("digest_so_far").alias("payload_digest"), "page_id"
    )
    records = materialize(
        chunks.where("is_last").select(
            *record_columns, "refers_to_id", "declared_digest", payload.alias("payload")
        )
    )
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    originals = (
        records.where(~is_revisit)
        .groupBy(col("record_id").alias("refers_to_id"))
        .agg(F.min("payload").alias("payload"))
    )
    resolved_revisits = lookup_join(
        records.where(is_revisit).drop("payload"), originals, "refers_to_id", "left"
    )
    declared_sha256 = regexp_substr(
        "declared_digest", lit(f"^{_SHA256_PREFIX}[0-9a-f]{{64}}$")
    )
    return (
        records.where(~is_revisit)
        .unionByName(resolved_revisits)
        .select(
            *record_columns,
            "payload.payload_bytes",
            "payload.payload_digest",
            when(is_revisit, col("payload.page_id")).alias("refers_to"),
            (
                declared_sha256 == concat(lit(_SHA256_PREFIX), "payload.payload_digest")
            ).alias("intact"),
        )
    )


def warc_round_trip_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page with payloads deduplicated, then read back and list the records."""
    folder = resolve_job_folder(spark, None, "archives")
    write_archives(build_page_chunks(read_table(spark, sf_dir, "pages")), folder)
    records = resolve_records(read_archives(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID, so that record ids are stable across task retries."""
    hex_digest = sha2(to_json(struct(*columns)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _build_warc_header(http_header_bytes: Column) -> Column:
    url = col("url")
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": col("record_type"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": url,
        "WARC-Refers-To": col("refers_to_id"),
        "WARC-Profile": when(col("record_type") == REVISIT, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Payload-Digest": col("declared_digest"),
        "Page-ID": col("page_id"),
        "Content-Type": when(
            http_header_bytes > 0, "application/http; msgtype=response"
        ),
        "Content-Length": http_header_bytes + col("payload_bytes"),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))


def _split_on_null_bytes(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Split gzip ``blocks`` into lines that form the gzip file when each is null-terminated."""
    buffer = bytearray()
    for block in blocks:
        buffer += block
        if len(buffer) >= _BATCH_BYTES // 16 and (end := buffer.rfind(0)) >= 0:
            yield bytes(buffer[:end])
            del buffer[: end + 1]
    if buffer:
        # A gzip member ends in a null byte unless it is huge. If needed, pad with an empty member.
        yield bytes(buffer + gzip.compress(b"", mtime=0) if buffer[-1] else buffer)[:-1]


def _read_files(
    spark: SparkSession, folder: str, extension: str, chunk_bytes: int
) -> DataFrame:
    separator = _SEPARATORS[extension]
    # This codec disables decompression and splitting, so one task reads a file's bytes in order.
    codec = spark._jvm.org.apache.hadoop.io.compress.PassthroughCodec
    passthrough_options = {
        "io.compression.codecs": codec.CLASSNAME,
        codec.OPT_EXTENSION: extension,
    }
    lines = spark.read.options(**passthrough_options).text(
        folder, lineSep=separator.decode(), pathGlobFilter=f"*{extension}"
    )

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, str, bytes]]:
        for batch in batches:
            file_ids = batch["file"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(file_ids[1:] != file_ids[:-1]) + 1, None]
            ):
                block = separator.join([*batch["line"][start:end].to_pylist(), b""])
                yield file_ids[start], batch["file_name"][start].as_py(), block

    def parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, file_name), file_blocks in groupby(
            iter_blocks(batches), itemgetter(0, 1)
        ):
            stream = io.BufferedReader(
                ConcatenatedStream(map(itemgetter(2), file_blocks))
            )
            if extension.endswith(".gz"):
                stream = gzip.GzipFile(fileobj=stream, mode="rb")
            rows = (
                row | {"archive": file_name} for row in read_chunks(stream, chunk_bytes)
            )
            while batch := list(
                islice(rows, max(_BATCH_BYTES // max(chunk_bytes, 1024), 1))
            ):
                yield pa.RecordBatch.from_pylist(batch, CHUNK_SCHEMA)

    return lines.select(
        xxhash64("_metadata.file_path").alias("file"),
        "_metadata.file_name",
        col("value").cast("binary").alias("line"),
    ).mapInArrow(parse_chunks, from_arrow_schema(CHUNK_SCHEMA))
