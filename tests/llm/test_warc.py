"""Tests for WARC write/read round trips and the binary file layout."""

import struct
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from cardsieve.llm.warc import DICTIONARY_MAGIC, read_warc, write_warc
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import create_df


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows).repartition(2)
    )


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("site") / "crawl [1]"
    rows = [
        (
            n,
            f"https://a.test/{n}",
            f"<nav>{prose('menu', 90)}</nav><p>{prose(n, 30)}</p>",
        )
        for n in range(600)
    ]
    write_warc(
        pages(spark, rows),
        str(output_dir),
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
        archive_bytes=60_000,
    )
    return output_dir


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    long_html = prose("long", 400_000)
    delimiter_html = "\r\n\r\nWARC/1.1\r\n\r\n\0"
    responses = [
        (1, "é" * 50),
        (4, "x" * 99),
        (5, "x" * 99),
        (6, None),
        (7, ""),
        (8, delimiter_html),
        (-9, long_html),
        (-9, long_html),
    ]
    revisits = [(2, "é" * 50), (2, "é" * 50), (None, "é" * 50), (10, long_html)]
    urls = {1: "https://a.test/ü b\r\nWARC-Type: none", 2: None}
    rows = [
        (page_id, urls.get(page_id, "https://a.test/"), html)
        for page_id, html in revisits + responses
    ]
    write_warc(pages(spark, rows), str(tmp_path / "out"))
    records = read_warc(spark, str(tmp_path / "out")).collect()
    payloads = {
        record.record_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    resolved = [
        (record, payloads[record.refers_to or record.record_id]) for record in records
    ]
    assert Counter(
        (record.record_type, record.page_id, payload.decode())
        for record, payload in resolved
    ) == Counter(
        (record_type, page_id, html or "")
        for record_type, group in {"response": responses, "revisit": revisits}.items()
        for page_id, html in group
    )
    assert all(
        record.stated_digest == f"sha256:{sha256(payload).hexdigest()}"
        for record, payload in resolved
    )
    assert {record.url for record in records} > {
        "",
        "https://a.test/%C3%BC%20b%0D%0AWARC-Type:%20none",
    }


def test_record_decompresses_from_own_frame_and_leading_dictionary(spark, site):
    records = read_warc(spark, str(site)).collect()
    assert len(records) == 600 and len({record.file for record in records}) > 2
    for record in records[::50]:
        archive = (site / Path(record.file).name).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + dictionary_size])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record_bytes = decompressor.decompress(archive[record.offset :])
        assert magic == DICTIONARY_MAGIC and record.date == "2024-05-06T00:00:00Z"
        assert record_bytes.startswith(b"WARC/1.1\r\n") and record_bytes.endswith(
            record.payload + b"\r\n\r\n"
        )
        assert len(archive) - record.offset - len(decompressor.unused_data) < 0.5 * len(
            zstandard.compress(record_bytes)
        )
        decompressed_archive = (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(archive, read_across_frames=True)
            .read()
        )
        assert decompressed_archive.count(b"WARC/1.1") == sum(
            other.file == record.file for other in records
        )


def test_read_fails_on_truncated_archive(spark, site, tmp_path):
    # Deliberately truncate the archive.
    (tmp_path / "cut.warc.zst").write_bytes(
        next(site.glob("*.warc.zst")).read_bytes()[:-40]
    )
    with pytest.raises(PythonException, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()


def test_write_fails_if_output_directory_exists(spark, site):
    with pytest.raises(AnalysisException):
        write_warc(pages(spark, []), str(site))
