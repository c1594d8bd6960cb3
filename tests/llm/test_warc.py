"""Tests for handcrafted and library-written WARC archives. All pages and corruption are synthetic."""

import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from tallystar.llm.__main__ import main
from tallystar.llm.tables import read_corpus_table
from tallystar.llm.warc import read_archives, read_records, write_archives
from tallystar.llm.warc_format import FrameReader, WarcError
from tests.tables import create_dataframe, values

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:example:1>\r\n"
    b"WARC-Date: 2026-01-05T08:00:00Z\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Block-Digest: md5:5d41402abc4b2a76b9719d911017c592\r\nContent-Length: 5\r\n\r\n"
    b"hello\r\n\r\n"
)


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read_record_errors(archive: bytes) -> list[str | None]:
    return [record.get("error") for record in read_records(io.BytesIO(archive))]


@pytest.mark.parametrize(
    "pack", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_reads_dictionary_from_leading_frame(pack):
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + b"%d" % n for n in range(200)]
    )
    record = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dict_frame = make_skippable_frame(0x184D2A5D, pack(dictionary.as_bytes()))
    first, second = read_records(
        io.BytesIO(
            dict_frame + record + make_skippable_frame(0x184D2A50, b"x") + record
        )
    )
    assert (first["offset"], second["offset"]) == (
        len(dict_frame),
        len(dict_frame + record) + 9,
    )
    assert (second["payload"], second["fields"]["note"]) == (b"hello", "folded line")
    assert "damaged frame" in read_record_errors(record)[0]


@pytest.mark.parametrize(
    ("sound", "damaged", "message"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "no WARC header"),
        (b"Note:", b"Note", "malformed header line"),
        (b"Note:", b"WARC-Type:", "given twice"),
        (b"WARC-Date", b"Date", "warc-date is missing"),
        (b"Length: 5", b"Length: -5", "content-length is missing or malformed"),
        (b"Length: 5", b"Length: 4", "does not end after"),
        (b"Length: 5", b"Length: 6", "does not end after"),
        (b"hello", b"jello", "does not have the digest"),
        (RECORD, RECORD * 2, "does not end after"),
    ],
    ids=range(9),
)
def test_reports_corrupt_record_and_continues_reading(sound, damaged, message):
    first_error, second_error = read_record_errors(
        b"".join(map(zstandard.compress, [RECORD.replace(sound, damaged), RECORD]))
    )
    assert message in first_error and second_error is None


def test_detects_truncated_invalid_and_oversized_frames():
    record = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    assert read_record_errors(b"") == []
    assert "ends inside a frame" in read_record_errors(record + record[:-3])[1]
    assert "not a Zstandard frame" in read_record_errors(record + b"\x1f\x8b")[1]
    assert "checksum" in read_record_errors(record[:-4] + bytes(4))[0]
    with pytest.raises(WarcError, match="over 100 bytes"):
        list(FrameReader(io.BytesIO(record), max_bytes=100))


def test_corrupt_archive_without_manifest_raises_or_reports_errors(spark, tmp_path):
    (tmp_path / "crawl.warc.zst").write_bytes(zstandard.compress(RECORD) + b"junk")
    actual = values(
        read_archives(spark, str(tmp_path), strict=False), "payload", "error"
    )
    expected_error = "not a Zstandard frame; the rest of the file is unread"
    assert actual == [(b"hello", None), (None, expected_error)]
    with pytest.raises(PythonException, match="crawl.warc.zst at byte"):
        read_archives(spark, str(tmp_path)).collect()


def test_deduplicates_identical_pages_unless_below_size_threshold(
    spread_spark, tmp_path
):
    page = "é\r\n\r\nWARC/1.1\r\n"
    random_text = random.Random(0).randbytes(300_000).hex()
    rows = [
        (7, page),
        (3, page),
        (3, page),
        (None, page),
        (1, None),
        (2, ""),
        (4, random_text),
    ]
    urls = ["http://example.com/a b\r\nWARC-Type: x", *[None] * 6]
    pages_df = create_dataframe(
        spread_spark, "page_id long, html string, url string", zip(*zip(*rows), urls)
    )
    write_archives(pages_df, str(tmp_path), revisit_min_bytes=1, file_bytes=1)
    assert len(list(tmp_path.glob("*.warc.zst"))) == len(rows)

    records = read_archives(spread_spark, str(tmp_path)).collect()
    records_by_id = {record.fields.get("page-id"): record for record in records}
    assert len(records) == len(rows)
    assert {
        page_id: (r.record_type, r.payload.decode())
        for page_id, r in records_by_id.items()
    } == {
        "1": ("response", ""),
        "2": ("response", ""),
        "3": ("response", page),
        "4": ("response", random_text),
        "7": ("revisit", ""),
        None: ("revisit", ""),
    }
    revisit = records_by_id["7"]
    response = records_by_id["3"]
    assert revisit.fields["warc-refers-to"] == response.fields["warc-record-id"]
    assert (revisit.payload_bytes, revisit.payload_digest) == (
        16,
        response.payload_digest,
    )
    assert revisit.url == "http://example.com/a%20b%0D%0AWARC-Type:%20x"


def test_sample_pages_round_trip_with_dictionary(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallystar.llm.__main__.build_session", lambda: spark)
    main(["page_archive", "--data", sample_dir, "--output", str(tmp_path)])
    pages = values(read_corpus_table(spark, sample_dir, "pages"), "page_id", "html")
    expected = {
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in ((page_id, html.encode()) for page_id, html in pages)
    }
    assert set(values(spark.read.parquet(f"{tmp_path}/page_archive"))) == expected
    assert {file.read_bytes()[:4] for file in tmp_path.rglob("*.warc.zst")} == {
        b"\x5d\x2a\x4d\x18"
    }
