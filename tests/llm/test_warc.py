"""Test WARC I/O against a pure-Python reference. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc
import zlib
from datetime import UTC, datetime
from itertools import repeat

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, length, lit

from tallyfold.llm import warc
from tallyfold.llm.warc_streams import ConcatenatedStream, read_chunks
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support import to_multiset, make_df, listed

BODY = f"<p>{generate_text(random.Random(1), 40)}</p>"
EMBEDDED_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 3
)
PAGES = [
    *((number, f"https://example.test/{number}", BODY) for number in range(40, 10, -1)),
    *((number, None, "é" * size) for number, size in enumerate([49, 49, 50, 50])),
    (None, "https://example.test/a b\r\nPage-ID: 7", BODY),
    (5, "https://example.test/日本語", EMBEDDED_WARC_HEADERS),
    *[(6, "https://example.test/twice", "x" * 128)] * 2,
    *((page_id, "", html) for page_id, html in EDGE_CASE_ROWS),
]


def pages(spark, rows):
    colliding_columns = dict.fromkeys(
        ["payload", "digest", "record_id", "chunk_no", "data"], lit("mine")
    )
    return make_df(spark, "page_id long, url string, html string", rows).withColumns(
        colliding_columns
    )


def reference_records(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_type, refers_to = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), record_type, refers_to


def select_summary_columns(records_df):
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def members(file):
    remaining = file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


def make_warc_record(payload, *fields):
    header_lines = ["WARC/1.0", *fields, f"content-length:  {len(payload)}", "", ""]
    return "\r\n".join(header_lines).encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("chunk_bytes", [64, warc.CHUNK_BYTES])
def test_round_trip_matches_reference(spark, no_broadcast, tmp_path, chunk_bytes):
    archive_dir = str(tmp_path / "the archives")
    warc.write_archives(
        warc.build_page_chunks(pages(spark, PAGES), chunk_bytes), archive_dir
    )
    records_df = warc.resolve_records(
        warc.read_archives(spark, archive_dir, chunk_bytes + 1)
    )
    assert to_multiset(select_summary_columns(records_df)) == to_multiset(
        reference_records(PAGES)
    )
    assert to_multiset(records_df.select("intact").distinct()) == to_multiset([(True,)])
    assert ("https://example.test/a%20b%0D%0APage-ID:%207",) in to_multiset(
        records_df.select("url")
    )


def test_round_trip_query_covers_every_page(spark, sample_dir):
    rows = listed(pq.read_table(f"{sample_dir}/pages.parquet"))
    assert to_multiset(warc.warc_round_trip_query(spark, sample_dir)) == to_multiset(
        reference_records(rows)
    )


def test_each_record_is_one_gzip_member_in_standard_warc_format(spark, tmp_path):
    rows = [(1, "https://example.test/", BODY), (2, "https://example.test/copy", BODY)]
    chunks_df = warc.build_page_chunks(
        pages(spark, rows), 50, captured_at=datetime(2026, 1, 2, tzinfo=UTC)
    )
    warc.write_archives(chunks_df, str(tmp_path / "out"))
    records_by_type = {}
    for member in (
        data for file in tmp_path.glob("out/*.warc.gz") for data in members(file)
    ):
        header, block = member.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2026-01-02T00:00:00Z")
        assert int(fields["Content-Length"]) == len(block)
        records_by_type[fields["WARC-Type"]] = fields, block.split(b"\r\n\r\n", 1)[1]
    assert (records_by_type["response"][1], records_by_type["revisit"][1]) == (
        BODY.encode(),
        b"",
    )
    assert (
        records_by_type["revisit"][0]["WARC-Refers-To"]
        == records_by_type["response"][0]["WARC-Record-ID"]
    )


@pytest.mark.parametrize("name", ["other.warc", "other.warc.gz"])
def test_chunks_include_running_payload_digest(spark, tmp_path, name):
    payload = random.Random(2).randbytes(10_000)
    content = make_warc_record(b"", "WARC-Type: warcinfo") + make_warc_record(
        payload, "warc-type:", "\tresource"
    )
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith("gz") else content
    )
    chunks_df = warc.read_archives(spark, str(tmp_path), 1000).filter(
        "record_type = 'resource'"
    )
    assert listed(chunks_df.select("chunk_no", "data", "digest_so_far", "is_last")) == [
        (
            n,
            payload[end - 1000 : end],
            hashlib.sha256(payload[:end]).hexdigest(),
            n == 9,
        )
        for n, end in enumerate(range(1000, 10_001, 1000))
    ]


def test_large_record_is_copied_between_archives_in_chunks(spark, tmp_path):
    payload = b"x" * (20 << 20)
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_warc_record(payload, "WARC-Type: resource"))
    )
    warc.write_archives(
        warc.read_archives(spark, str(tmp_path)), str(tmp_path / "_copy")
    )
    copied_df = warc.read_archives(spark, str(tmp_path / "_copy"))
    assert copied_df.agg(F.max(length("data")), count("*")).first() == (
        warc.CHUNK_BYTES,
        640,
    )
    expected_record = (
        None,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        "resource",
        None,
    )
    assert listed(select_summary_columns(warc.resolve_records(copied_df))) == [
        expected_record
    ]


def test_read_chunks_peak_memory_stays_well_below_record_size():
    header = f"WARC/1.1\r\nContent-Length: {64 << 20}\r\n\r\n".encode()
    stream = io.BufferedReader(
        ConcatenatedStream([header, *repeat(b"x" * 65536, 1024)])
    )
    tracemalloc.start()
    size = sum(len(chunk["data"]) for chunk in read_chunks(stream, warc.CHUNK_BYTES))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == 64 << 20 and peak < 1 << 20


def test_corruption_is_reported_and_skips_only_rest_of_file(spark, tmp_path):
    well_formed = make_warc_record(
        b"sound", "WARC-Type: resource", f"WARC-Payload-Digest: sha256:{'0' * 64}"
    )
    orphan_revisit = make_warc_record(
        b"", "WARC-Type: revisit", "WARC-Refers-To: <urn:uuid:lost>"
    )
    files = {
        "cut.warc": well_formed + make_warc_record(b"y" * 50)[:-30],
        "junk.warc": well_formed + b"not a record\r\n" + well_formed,
        "sizeless.warc": well_formed + b"WARC/1.0\r\n\r\n",
        "cut.warc.gz": gzip.compress(well_formed)
        + gzip.compress(make_warc_record(b"y" * 50))[:20],
        "orphan.warc": orphan_revisit,
        "empty.warc.gz": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks_df = warc.read_archives(spark, str(tmp_path))
    corrupt_df = chunks_df.filter(isnotnull("error")).select("archive", "record_no")
    assert to_multiset(corrupt_df) == to_multiset((name, 1) for name in list(files)[:4])
    records_df = warc.resolve_records(chunks_df).select("payload_bytes", "intact")
    assert to_multiset(records_df) == to_multiset([(5, False)] * 4 + [(None, None)])


def test_write_rejects_nonconsecutive_chunks_and_existing_directory(spark, tmp_path):
    chunks_df = warc.build_page_chunks(pages(spark, [(1, None, BODY)]), 50)
    with pytest.raises(PythonException, match="consecutive and in order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(chunks_df, str(tmp_path))


def test_round_trip_handles_empty_input(spark, tmp_path):
    warc.write_archives(warc.build_page_chunks(pages(spark, [])), str(tmp_path / "out"))
    assert warc.resolve_records(
        warc.read_archives(spark, str(tmp_path / "out"))
    ).isEmpty()
