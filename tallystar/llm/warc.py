"""Read and write web pages as ``.warc.zst`` archives. Tasks stream files record by record."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.filesystem import StoragePath
from tallystar.llm import warc_format
from tallystar.llm.batches import BatchColumns, map_batches, slice_text_batches
from tallystar.llm.files import (
    MANIFEST,
    create_part_file,
    open_file,
    read_manifest,
    write_manifest,
)
from tallystar.llm.warc_format import FrameReader, Record, WarcError
from tallystar.operators.joins import splittable

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension fields that link a record, and the record it revisits, to rows of the page table.
PAGE_FIELD = "page-id"
ORIGINAL_PAGE_FIELD = "refers-to-page-id"

RECORD_COLUMNS = {
    "file": "string",
    "offset": "long",
    "record_type": "string",
    "url": "string",
    "fields": "map<string, string>",
    "payload": "binary",
    "payload_bytes": "long",
    "payload_digest": "string",
    "error": "string",
}

# The dictionary is trained on the start and end of sampled pages, where boilerplate repeats.
DICTIONARY_BYTES = 1 << 16
DICTIONARY_PAGES = 500
_PAGE_END_BYTES = 2048

_BATCH_BYTES = 1 << 22
_HTTP_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_NOT_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def _record_id(page_id: int | None, digest: str, warc_date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {warc_date}').urn}>"


def _build_page_record(page: Mapping, warc_date: str) -> bytes:
    """Serialize a page as a response record, or a duplicate as a headers-only revisit record."""
    payload = page["text"]
    page_id = page["page_id"]
    original_id = page.get("original_id")
    digest = warc_format.labelled_digest(payload)
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _NOT_IN_URI.sub(
            lambda m: quote(m[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_FIELD] = page_id
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original_id is None:
        return warc_format.serialize_record(fields, http_headers + payload)
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(original_id, digest, warc_date)
    fields[ORIGINAL_PAGE_FIELD] = original_id
    return warc_format.serialize_record(fields, http_headers)


def _train_dictionary(pages: DataFrame, warc_date: str) -> bytes | None:
    """Train the optional Zstandard dictionary, or return None if there are too few pages."""
    size = _PAGE_END_BYTES
    head_and_tail = F.concat(
        F.substring("text", 1, size), F.substring("text", -size, size)
    )
    sample = pages.withColumn("text", head_and_tail).limit(DICTIONARY_PAGES).collect()
    records = [_build_page_record(page.asDict(), warc_date) for page in sample]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original_id``: the smallest ID with the same payload, if that is another page."""
    hashed = pages.withColumn("content", F.unhex(F.sha2("text", 256)))
    originals = (
        hashed.where(F.length("text") >= min_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return hashed.join(splittable(originals, "content"), "content", "left").select(
        *pages.columns, F.nullif("original_id", "page_id").alias("original_id")
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    revisit_min_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and a ``manifest`` of files.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the smallest ID is
    stored as a response and the rest as revisits. Rows that repeat that ID are also responses,
    and a row with a null ID is never a revisit target. Null HTML becomes an empty payload and a
    null URL becomes ``about:blank``. Other columns are ignored, and empty input produces no
    archive. Each task rolls over to a new file after ``file_bytes``. A completed output directory
    is never overwritten.
    """
    output_uri = StoragePath(pages.sparkSession, output_dir).uri
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", F.make_valid_utf8("url").alias("url"), payload.alias("text")
    )
    dictionary = _train_dictionary(pages, warc_date)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        zstd_dict = dictionary and zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_text_batches(batches)
        )
        for first_row in rows:
            name, stream = create_part_file(output_uri, ".warc.zst")
            with stream:
                size = (
                    stream.write(warc_format.build_dictionary_frame(dictionary))
                    if dictionary
                    else 0
                )
                for record_count, page in enumerate(chain([first_row], rows), 1):
                    size += stream.write(
                        compressor.compress(_build_page_record(page, warc_date))
                    )
                    if size >= file_bytes:
                        break
            yield [name], [record_count], [size]

    with_revisits = _mark_revisits(pages, revisit_min_bytes)
    parts = map_batches(
        with_revisits, write_partition, "file string, n_records long, n_bytes long"
    )
    write_manifest(parts, output_uri)


def _record_to_row(record: Record) -> dict:
    """Verify digests and build a row. Revisits report the original payload's size and digest."""
    fields, (http_headers, payload) = record.fields, record.split_http()
    digest = fields.get("warc-payload-digest")
    size = len(payload)
    warc_format.verify_digest(fields.get("warc-block-digest"), record.block)
    if fields["warc-type"] == "revisit":
        size = (length_match := _HTTP_LENGTH.search(http_headers)) and int(
            length_match[1]
        )
    elif not digest:
        digest = warc_format.labelled_digest(payload)
    elif (
        "warc-truncated" not in fields
        and b"transfer-encoding:" not in http_headers.lower()
    ):
        warc_format.verify_digest(digest, payload)
    return {
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield a row for each record in an archive, or ``offset`` and ``error`` if it is invalid.

    Reading continues after an invalid record but stops at a corrupt frame, whose end is unknown.
    """
    frames = FrameReader(stream)
    try:
        for content in frames:
            try:
                yield {
                    "offset": frames.offset,
                    **_record_to_row(warc_format.parse_record(content)),
                }
            except WarcError as error:
                yield {"offset": frames.offset, "error": str(error)}
    except WarcError as error:
        yield {
            "offset": frames.offset,
            "error": f"{error}; the rest of the file is unread",
        }


def _batch_records(records: Iterable[dict]) -> Iterator[BatchColumns]:
    buffer, size = [], 0
    for record in chain(records, [None]):
        if record:
            buffer.append(record)
            size += len(record.get("payload", b"")) + 1024
        if buffer and (size >= _BATCH_BYTES or not record):
            yield [[row.get(name) for row in buffer] for name in RECORD_COLUMNS]
            buffer, size = [], 0


def read_archives(
    spark: SparkSession, input_dir: str, strict: bool = True
) -> DataFrame:
    """Read archives into one row of :data:`RECORD_COLUMNS` per record, with one task per file.

    Reads the files listed in the manifest, or all ``.warc.zst`` files if there is no manifest.
    Frame checksums, mandatory fields, lengths and digests are validated. With ``strict``, an
    error fails the job and reports the file and offset; otherwise it produces an ``error`` row.
    """
    input_path = StoragePath(spark, input_dir)
    input_uri = input_path.uri
    if not input_path.exists():
        raise FileNotFoundError(input_uri)
    if (input_path / MANIFEST).exists():
        files = read_manifest(spark, input_uri).select("file")
    else:
        names = [[name] for name in input_path.names() if name.endswith(".warc.zst")]
        files = spark.createDataFrame(names, "file string")

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with io.BufferedReader(
                open_file(f"{input_uri}/{name}"), _BATCH_BYTES
            ) as stream:
                for record in read_records(stream):
                    if strict and "error" in record:
                        raise WarcError(
                            f"{name} at byte {record['offset']}: {record['error']}"
                        )
                    yield {"file": name, **record}

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
    )
    repartitioned = files.repartition(max(files.count(), 1))
    return map_batches(
        repartitioned, lambda batches: _batch_records(iter_records(batches)), schema
    )
