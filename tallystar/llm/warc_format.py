"""WARC 1.1 records in Zstandard frames, per the IIPC's "Zstandard Compression for WARC Files".

A file may begin with a skippable frame that holds the dictionary, either raw or compressed.
Each record is then one frame, so it can be decoded from its offset and the dictionary alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
VERSIONS = ("WARC/1.0", "WARC/1.1")

# Required header fields and the patterns their values must match.
MANDATORY_FIELDS = {
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-type": re.compile(r"\S+"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T[\d:.]+Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}

# A frame that expands beyond this limit is treated as a decompression bomb.
MAX_RECORD_BYTES = 1 << 30

BLANK_LINE = b"\r\n\r\n"

_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_READ_BYTES = 1 << 13


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: Mapping[str, str]
    block: bytes

    def split_http(self) -> tuple[bytes, bytes]:
        """Return the HTTP headers (empty for a non-HTTP block) and the raw payload."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        http_headers, _, payload = self.block.partition(BLANK_LINE)
        return http_headers, payload


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding Content-Length. Values in ``fields`` must be single lines."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"{VERSIONS[-1]}\r\n{lines}Content-Length: {len(block)}"
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(content: bytes) -> Record:
    """Parse a single record, validating its version, header fields and length."""
    header, separator, body = content.partition(BLANK_LINE)
    version, *lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS or not separator:
        raise WarcError(f"no WARC header: {version[:20]!r}")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise WarcError(f"malformed header line: {line[:40]!r}")
        if (name := name.lower()) in fields and name in MANDATORY_FIELDS:
            raise WarcError(f"{name} is given twice")
        fields[name] = value.strip(" \t")
    for name, pattern in MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise WarcError(f"{name} is missing or malformed")
    length = int(fields["content-length"])
    if body[length:] != BLANK_LINE:
        raise WarcError(f"the record does not end after its content-length of {length}")
    return Record(fields, body[:length])


def verify_digest(expected: str | None, content: bytes) -> None:
    """Verify a base32 or hex digest such as ``sha1:...``. Unknown algorithms are skipped."""
    algorithm, _, value = (expected or "").partition(":")
    if algorithm.lower() in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm.lower(), content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        )
        if value.upper().rstrip("=") not in encoded_digests:
            raise WarcError(f"the content does not have the digest {expected}")


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading skippable frame, which holds the compressed dictionary."""
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


class FrameReader:
    """Iterate over a stream's decompressed frames. ``offset`` is the start of the current frame."""

    def __init__(self, stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES):
        self._stream, self._max_bytes = stream, max_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        self._ahead = b""
        self._position = 0
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        while magic := self._take(4):
            self.offset, frame_type = self._position - len(magic), int.from_bytes(
                magic, "little"
            )
            try:
                if magic == zstandard.FRAME_HEADER:
                    yield self._decode_frame()
                elif frame_type == DICTIONARY_FRAME_MAGIC and self.offset == 0:
                    self._load_dictionary(self._skippable_content())
                elif frame_type in SKIPPABLE_FRAME_MAGICS:
                    self._skippable_content()
                else:
                    raise WarcError("not a Zstandard frame")
            except zstandard.ZstdError as error:
                raise WarcError(f"damaged frame: {error}") from error

    def _take(self, size: int) -> bytes:
        if len(self._ahead) < size:
            self._ahead += self._stream.read(size - len(self._ahead))
        chunk, self._ahead = self._ahead[:size], self._ahead[size:]
        self._position += len(chunk)
        return chunk

    def _skippable_content(self) -> bytes:
        size = int.from_bytes(size_field := self._take(4), "little")
        content = self._take(min(size, self._max_bytes))
        if len(size_field) < 4 or len(content) < size:
            raise WarcError("a skippable frame is cut short or too large")
        return content

    def _load_dictionary(self, content: bytes) -> None:
        if content.startswith(zstandard.FRAME_HEADER):
            content = self._decompressor.stream_reader(content).read(self._max_bytes)
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_FULLDICT
        )
        self._decompressor = zstandard.ZstdDecompressor(dictionary)

    def _decode_frame(self) -> bytes:
        decoder = self._decompressor.decompressobj()
        chunks = [decoder.decompress(zstandard.FRAME_HEADER)]
        size = 0
        while not decoder.eof:
            if not (compressed := self._take(_READ_BYTES)):
                raise WarcError("the file ends inside a frame")
            chunks.append(decoder.decompress(compressed))
            if (size := size + len(chunks[-1])) > self._max_bytes:
                raise WarcError(f"a record has over {self._max_bytes} bytes")
        self._ahead = decoder.unused_data + self._ahead
        self._position -= len(decoder.unused_data)
        return b"".join(chunks)
