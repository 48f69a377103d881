"""Read and write WARC 1.1 web archives, with records compressed individually using a shared Zstandard dictionary.

An archive begins with a skippable frame that holds the dictionary. Each record is a separate frame, which allows
random access. Records still compress well because the dictionary covers the headers and common markup.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardsieve.llm.frames import store
from cardsieve.llm.texts import split_batches
from cardsieve.operators.joins import lookup_join
from cardsieve.session import run_concurrently
from cardsieve.sources import files

SUFFIX = ".warc.zst"

# Magic numbers of the skippable frames: one for the dictionary, and one for padding that readers ignore.
DICTIONARY_MAGIC = 0x184D2A5D
PADDING_MAGIC = 0x184D2A50

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_SKIPPABLE_HEADER = "<II"
_SAMPLE_BYTES_PER_PAGE = 8192
_READ_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_pages: int = 1024,
    dictionary_bytes: int = 1 << 16,
    archive_bytes: int = 32 << 20,
    level: int = 3,
) -> None:
    """Write each row's `page_id`, `url` and `html` to WARC archives in `output_dir`, which must not exist yet.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a response
    record and the rest become revisit records that refer to it. All other pages are responses. `captured_at` sets the
    record date and defaults to now. Output rolls over to a new archive once the current one reaches `archive_bytes`.

    The dictionary is trained on at most `dictionary_pages` records, sampled by hash, with up to 8 KiB of payload
    each. If there are too few samples to train on, the archives have no dictionary frame.

    Null html is written as an empty payload, and payloads are never truncated. A null URL is written as empty, and
    invalid URI characters are percent-encoded. A page with a null id is a response only if no duplicate has an id.
    Duplicate rows produce duplicate records, extra columns are ignored, and empty input produces a directory with no
    records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("text"))
    pages = pages.withColumn("digest", F.sha2("text", 256))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    dictionary = _train_dictionary(pages, date, dictionary_pages, dictionary_bytes)

    original_page = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias(
        "original"
    )
    digest_groups = (
        pages.where(F.length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_page, F.count("*").alias("n"))
    )
    records = lookup_join(
        pages, store(digest_groups.where("n > 1").drop("n")), ["digest"], "left"
    )
    is_original = F.col("page_id").eqNullSafe(F.col("original.page_id"))
    records = records.withColumn("original", F.when(~is_original, F.col("original")))
    archives = records.mapInArrow(
        partial(_build_archives, date, dictionary, level, archive_bytes),
        "archive binary",
    )

    # Spark's text writer copies bytes unchanged and commits each file exactly once on any file system, even if a task
    # is retried. The line feed that it appends becomes the content of the archive's trailing padding frame.
    lines = archives.select(F.col("archive").cast("string"))
    lines.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\n"
    )
    _rename_archives(pages.sparkSession, output_dir)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives in `input_dir` into a DataFrame with `RECORD_SCHEMA`, one row per record.

    `offset` is the byte offset of the record's frame in its `file`. A revisit has an empty `payload` and `refers_to`
    the `record_id` of its response. A corrupt archive fails the job. Each task holds one archive in memory at a time.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(files.literal(input_dir))
    )
    return archives.select("path", "content").mapInArrow(
        _read_archives, from_arrow_schema(RECORD_SCHEMA)
    )


def _serialize_record(page: dict, date: str) -> bytes:
    original = page.get("original")
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['text'])}\r\n\r\n"
    block = http_header.encode() + (b"" if original else page["text"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can derive its response's id and task retries are idempotent."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['url'], page['page_id'], digest, date))).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "", safe="%/:?#[]@!$&'()*+,;=")


def _train_dictionary(
    pages: DataFrame, date: str, max_samples: int, dictionary_bytes: int
) -> bytes:
    page_hash = F.xxhash64("page_id", "url")
    # Pre-filter by hash so that each task does not return `max_samples` candidates of its own.
    candidates = pages.where(
        F.pmod(page_hash, F.lit(max(pages.count() // (2 * max_samples), 1))) == 0
    )
    truncated = candidates.withColumn(
        "text", F.substring("text", 1, _SAMPLE_BYTES_PER_PAGE)
    )
    samples = [
        _serialize_record(page, date)
        for page in truncated.orderBy(page_hash, "digest")
        .limit(max_samples)
        .toArrow()
        .to_pylist()
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _build_archives(
    date: str,
    dictionary: bytes,
    level: int,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield serialized archives without their final line feed, which the text writer appends."""
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    header = (
        _skippable_frame(DICTIONARY_MAGIC, zstandard.compress(dictionary))
        if dictionary
        else b""
    )
    trailer = _skippable_frame(PADDING_MAGIC, b"\n")[:-1]
    pages = (page for batch in split_batches(batches) for page in batch.to_pylist())
    frames = (compressor.compress(_serialize_record(page, date)) for page in pages)
    for first_frame in frames:
        archive = bytearray(header + first_frame)
        while len(archive) < limit and (frame := next(frames, None)):
            archive += frame
        yield pa.record_batch({"archive": pa.array([archive + trailer], pa.binary())})


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    """Rename the committed part files to the WARC extension that other tools expect."""

    def rename(name: str) -> None:
        files.move(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}{SUFFIX}",
        )

    run_concurrently(spark, rename, files.find(spark, output_dir, "part-*.txt"))


def _read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for offset, record in _iter_records(memoryview(content.as_buffer())):
                rows.append({"file": path, "offset": offset, **_parse(record)})
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _iter_records(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(archive):
        offset = position
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
        if magic & ~0xF == PADDING_MAGIC:
            position += struct.calcsize(_SKIPPABLE_HEADER) + size
            if magic == DICTIONARY_MAGIC:
                content = bytes(archive[position - size : position])
                dictionary = (
                    zstandard.decompress(content)
                    if content.startswith(zstandard.FRAME_HEADER)
                    else content
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            if not (chunk := archive[position : position + _READ_BYTES]):
                raise ValueError(f"the record at offset {offset} is cut short")
            parts.append(frame_decoder.decompress(chunk))
            position += len(chunk) - len(frame_decoder.unused_data)
        yield offset, b"".join(parts)


def _parse(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != b"\r\n\r\n":
        raise ValueError("a frame does not hold exactly one WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id = fields.get("warc-page-id", "")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "stated_digest": fields.get("warc-payload-digest"),
        "payload": (
            body[:length].partition(b"\r\n\r\n")[2] if is_http else body[:length]
        ),
    }
