"""Read WARC archives, and write pages to them with payload deduplication."""

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.documents import TEXT_SETTINGS, sanitize_text
from touchline.llm.steps import BATCH_BYTES, lookup_join, scratch, split_batches
from touchline.llm.warc_records import digest, head, read_records, write_record
from touchline.runtime import apply_defaults, materialize

# Standard archive file names, and the part file names that Spark's writer gives ours.
ARCHIVE_GLOBS = ("*.warc.gz", "part-*.txt")
ARCHIVE_BYTES = 32 << 20
PAGE_URN = "urn:touchline:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
# These two bytes occur in every gzip header, and about once per 64 kB of compressed data.
_CHUNK_END = b"\x08\x00"
# Config keys for the passthrough codec's file extension, in plain and shaded Hadoop builds.
_CODEC_SUFFIX_CONFS = [
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
]
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def _record(
    date: str, page_id: int | None, url: str, payload: bytes, first: int | None
) -> bytes:
    payload_digest = digest(payload)
    record_id = f"urn:{payload_digest}" if page_id is None else f"{PAGE_URN}{page_id}"
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_PUNCTUATION) or "about:blank",
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = head("HTTP/1.1 200 OK", http_headers)
    if first is None:
        return write_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{PAGE_URN}{first}>",
    }
    return write_record(headers | revisit_headers, http_head)


def _encode_archive_as_line(date: str, members: list[bytes]) -> pa.RecordBatch:
    """Encode an archive without its last byte, which the text writer adds as the line separator.

    That byte is the most significant byte of the last gzip member's size, so it is zero below
    16 MiB. If the last record is larger, a metadata record is appended. Using Spark's own writer
    supports all of its file systems and keeps output from failed or retried tasks out of the folder.
    """
    if members[-1][-1]:
        record_id = f"<urn:{digest(members[-1])}>"
        headers = {
            "WARC-Type": "metadata",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        members.append(write_record(headers, b""))
    members[-1] = members[-1][:-1]
    return pa.record_batch({"line": pa.array([b"".join(members)], pa.binary())})


def _build_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members, size = [], 0
    for batch in split_batches(batches, "payload"):
        for page in batch.to_pylist():
            members.append(_record(date, **page))
            if (size := size + len(members[-1])) >= archive_bytes:
                yield _encode_archive_as_line(date, members)
                members, size = [], 0
    if members:
        yield _encode_archive_as_line(date, members)


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per row to archives in ``output_dir``, which must not exist yet.

    An archive rolls over after the record that brings it to ``archive_bytes``. Files keep the names
    Spark assigns, because a rename is a copy on object stores.

    The payload is the full, untruncated HTML in UTF-8, with null treated as empty. Among pages with
    identical payloads of at least ``min_revisit_bytes``, the lowest ``page_id`` is written as a
    response and the rest as revisits of it. Duplicate rows produce identical records. A page with a
    null id is always a response, and a null URL becomes ``about:blank``. Other columns are ignored,
    and empty input produces no records.
    """
    spark = pages_df.sparkSession
    apply_defaults(spark, TEXT_SETTINGS)
    date = f"{(fetched_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = sanitize_text("html").cast("binary").alias("payload")
    page_id = F.col("page_id")
    df = pages_df.select(
        page_id.cast("long"), sanitize_text("url").alias("url"), payload
    )
    # Deduplicate on SHA-256, because SHA-1 has known collisions.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    with scratch(spark):
        by_content = df.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        counts_df = by_content.agg(
            F.min(page_id).alias("first"), F.count("*").alias("n")
        )
        duplicates_df = materialize(counts_df.where(F.col("n") > 1))
        df = lookup_join(df, duplicates_df, "content", ["page_id", "url"], "left")
        first = F.when(F.col("first") < page_id, F.col("first")).alias("first")
        df = df.select(page_id, "url", "payload", first)
        lines_df = df.mapInArrow(
            partial(_build_archives, date, archive_bytes), "line binary"
        )
        writer = lines_df.select(F.col("line").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(output_dir, "none", "\0")


def _chunks(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read files as small, ordered byte chunks. The codec prevents decompression and splitting."""
    options = {
        "pathGlobFilter": pattern,
        "recursiveFileLookup": "true",
        "lineSep": _CHUNK_END.decode(),
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        **dict.fromkeys(_CODEC_SUFFIX_CONFS, pattern.rpartition("*")[2]),
    }
    lines_df = spark.read.options(**options).text(path)
    return lines_df.select(
        "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
    )


class _ChunkedStream(io.RawIOBase):
    """A readable stream that reassembles a file of ``size`` bytes from its chunks."""

    def __init__(self, chunks: Iterable[bytes], size: int):
        self._chunks = iter(chunks)
        self._left = size
        self._current = io.BytesIO()

    def read(self, size: int = -1) -> bytes:
        if not (data := self._current.read(size)) and self._left:
            chunk = (next(self._chunks) + _CHUNK_END)[: self._left]
            self._left -= len(chunk)
            self._current = io.BytesIO(chunk)
            data = self._current.read(size)
        return data


def _read(
    strict: bool, max_member_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    rows, size = [], 0
    for (path, file_size), file_chunks in groupby(chunks, itemgetter(0, 1)):
        for record in read_records(
            _ChunkedStream(map(itemgetter(2), file_chunks), file_size), max_member_bytes
        ):
            if strict and record.problem:
                raise ValueError(f"{path} at byte {record.offset}: {record.problem}")
            rows.append({"archive": path} | record._asdict())
            size += 1000 + len(record.payload or b"")
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_member_bytes: int = 1 << 30
) -> DataFrame:
    """Read the archives at ``path``, one row per record. Each file is read in order by one task.

    Columns: ``archive``, ``offset`` (of the gzip member), ``record_type``, ``url``, ``headers`` and
    ``http_headers`` (keyed by lower-case name), ``payload`` and ``problem``. Lengths and digests are
    verified. An invalid record raises if ``strict`` is set and is otherwise reported in ``problem``.

    File names must end in ``.warc.gz`` or match the output of ``write_warc``. Archives are streamed
    through Spark's own reader, so they can be any size and on any file system it supports.
    """
    apply_defaults(spark, TEXT_SETTINGS)
    chunks_df = reduce(
        DataFrame.union, (_chunks(spark, path, pattern) for pattern in ARCHIVE_GLOBS)
    )
    parse_chunks = partial(_read, strict, max_member_bytes)
    records_df = chunks_df.mapInArrow(parse_chunks, from_arrow_schema(_RECORDS_SCHEMA))
    headers = F.col("headers")
    header_cols = [
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
    ]
    return records_df.select(
        *_RECORDS_SCHEMA.names[:2], *header_cols, *_RECORDS_SCHEMA.names[2:]
    )


def page_id_in(record_id: Column) -> Column:
    """Extract the page id from a ``write_warc`` record id, or return null if it has none."""
    return F.regexp_extract(record_id, f"^<{PAGE_URN}(-?[0-9]+)>$", 1).try_cast("long")
