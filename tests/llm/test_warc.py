"""Tests WARC write/read round trips and corruption detection."""

import base64
import gzip
import hashlib
import io
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import sorted_rows, make_pages, stated
from tests.support import assert_same_rows, data_folder
from touchline.llm import jobs, statements, steps
from touchline.llm.warc import ARCHIVE_BYTES, page_id_in, read_warc, write_warc
from touchline.llm.warc_records import digest, gzip_member, read_records, write_record

URL = "https://pages.example/"
FAKE_RECORD_HEADER = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
LARGE_PAYLOAD = "long " * (7 << 19)


def read_back(spark, folder):
    id_cols = [
        page_id_in(F.col("headers")[name])
        for name in ("warc-record-id", "warc-refers-to")
    ]
    records_df = read_warc(spark, str(folder)).filter("record_type != 'metadata'")
    pages_df = records_df.select(*id_cols, "record_type", "url", "payload")
    return sorted_rows(
        (*row[:4], bytes(row.payload).decode()) for row in pages_df.collect()
    )


def test_pages_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    rows = [(3, URL, "same"), (1, URL, "same"), (1, URL, "same"), (None, URL, "same")]
    rows += [
        (4, None, None),
        (5, "a b\r\nX: 1", ""),
        (6, URL, FAKE_RECORD_HEADER),
        (-7, URL, LARGE_PAYLOAD),
    ]
    write_warc(make_pages(spark, rows), str(tmp_path / "out"), archive_bytes=600)
    expected = [(1, None, "response", URL, "same")] * 2 + [
        (3, 1, "revisit", URL, ""),
        (None, None, "response", URL, "same"),
        (4, None, "response", "about:blank", ""),
        (5, 4, "revisit", "a%20b%0D%0AX:%201", ""),
        (6, None, "response", URL, FAKE_RECORD_HEADER),
        (-7, None, "response", URL, LARGE_PAYLOAD),
    ]
    assert read_back(spark, tmp_path) == sorted_rows(expected)
    archives = [archive.read_bytes() for archive in tmp_path.glob("out/part-*")]
    assert len(archives) >= 4
    for remaining_bytes in archives:
        while remaining_bytes:
            decompressor = zlib.decompressobj(31)
            assert (
                decompressor.decompress(remaining_bytes).count(
                    b"WARC/1.1\r\nWARC-Type: "
                )
                == 1
            )
            remaining_bytes = decompressor.unused_data


def test_large_archives_round_trip_on_hadoop_viewfs(spark, tmp_path, configure):
    configure({"fs.viewfs.mounttable.archives.link./all": tmp_path.as_uri()})
    hashes_expr = "transform(sequence(1, 1300), n -> sha2(concat_ws(':', id, n), 256))"
    columns = ["id AS page_id", "'' AS url", f"array_join({hashes_expr}, '') AS html"]
    input_df = spark.range(0, 2000, numPartitions=2).selectExpr(*columns)
    write_warc(input_df, "viewfs://archives/all/ours")
    archives = [archive.read_bytes() for archive in tmp_path.glob("ours/part-*")]
    assert (
        sum(map(len, archives)) > 84e6 and max(map(len, archives)) < ARCHIVE_BYTES + 1e5
    )
    (tmp_path / "theirs.warc.gz").write_bytes(b"".join(archives))
    counts_df = (
        read_warc(spark, "viewfs://archives/all").groupBy(F.md5("payload")).count()
    )
    assert dict(counts_df.collect()) == dict(
        input_df.select(F.md5("html"), F.lit(2)).collect()
    )


def test_deduplicates_only_payloads_meeting_min_revisit_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(steps, "BROADCAST_ROWS", 0)
    rows = [(page_id, URL, "hot" if page_id > 1 else "no") for page_id in range(300)]
    write_warc(make_pages(spark, rows), str(tmp_path / "out"), min_revisit_bytes=3)
    refers_to = {
        page_id: original_id for page_id, original_id, *_ in read_back(spark, tmp_path)
    }
    assert refers_to == {page_id: 2 if page_id > 2 else None for page_id in range(300)}


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(make_pages(spark, []), str(tmp_path / "out"))
    assert read_back(spark, tmp_path) == []


# The corrupt records below are synthetic test data.
VALID_RECORD = write_record(
    {"WARC-Type": "resource"}, random.Random(1).randbytes(50_000)
)
UNCOMPRESSED_RECORD = gzip.decompress(write_record({}, b"block"))
CORRUPT_RECORDS = {
    "wrong block digest": gzip_member(
        UNCOMPRESSED_RECORD.replace(b"\nblock", b"\nblack")
    ),
    "wrong payload digest": write_record(
        {"WARC-Payload-Digest": digest(b"other")}, b"block"
    ),
    "wrong Content-Length": gzip_member(
        UNCOMPRESSED_RECORD.replace(b"Length: 5", b"Length: 4")
    ),
    "no WARC header": gzip_member(b"hello"),
}


@pytest.mark.parametrize("problem", CORRUPT_RECORDS)
def test_corrupt_record_does_not_affect_adjacent_records(problem):
    records = read_records(
        io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[problem] + VALID_RECORD), 1 << 20
    )
    expected = [
        (0, None),
        (len(VALID_RECORD), problem),
        (len(VALID_RECORD + CORRUPT_RECORDS[problem]), None),
    ]
    assert [(record.offset, record.problem) for record in records] == expected


@pytest.mark.parametrize(
    "tail", [VALID_RECORD[:-5], b"not gzip", gzip_member(bytes(2 << 20))], ids=len
)
def test_read_stops_at_corrupt_or_oversized_gzip_member(tail):
    first, last = read_records(io.BytesIO(VALID_RECORD + tail), 1 << 20)
    assert first.problem is None and last.problem and last.offset == len(VALID_RECORD)


def test_strict_read_raises_on_corrupt_record(spark, tmp_path):
    (tmp_path / "bad.warc.gz").write_bytes(
        VALID_RECORD + CORRUPT_RECORDS["wrong block digest"]
    )
    assert (
        read_warc(spark, str(tmp_path), strict=False).dropna(subset="problem").count()
        == 1
    )
    with pytest.raises(Exception, match="wrong block digest"):
        read_warc(spark, str(tmp_path)).collect()


def test_job_matches_reference_sql_and_hashlib_digests(spark):
    folder = data_folder("sf0.01")
    first_id_by_payload = {}
    expected = []
    actual = jobs.warc_round_trip(spark, folder).toArrow()
    assert_same_rows(actual, stated(folder, statements.WARC_ROUND_TRIP_SQL))
    for page in stated(
        folder, "SELECT page_id, html FROM pages ORDER BY page_id"
    ).to_pylist():
        page_id = page["page_id"]
        payload = (page["html"] or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), sha1, *type_and_ref))
    assert sorted_rows(map(dict.values, actual.to_pylist())) == sorted_rows(expected)
