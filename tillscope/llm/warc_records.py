"""Serialization, validation and error-tolerant parsing of WARC records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO, NamedTuple

from tillscope.operators.arrays import register_pickle_by_value

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_CHUNK_BYTES = 1 << 13


class CorruptRecordError(ValueError):
    """Raised when a record fails validation. The message identifies the failed check."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block with any HTTP headers stripped. Transfer encodings are not decoded."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            separator = re.search(rb"\r?\n\r?\n", self.block)
            return self.block[separator.end() :] if separator else b""
        return self.block


class FileSegment(NamedTuple):
    """A byte range with either valid ``records`` or an error message in ``damage``."""

    start: int
    end: int
    records: list[Record]
    damage: str | None = None


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding the block's digest and length."""
    fields = fields | {"WARC-Block-Digest": f"sha1:{base32_sha1(block)}"}
    fields["Content-Length"] = len(block)
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


class TolerantWarcReader:
    """Streams uncompressed records, gzip members or both, keeping one in memory at a time."""

    def __init__(self, file: BinaryIO, size: int, max_record_bytes: int):
        self.file = file
        self.size = size
        self.max_record_bytes = max_record_bytes

    def stretches(self, start: int, stop: int) -> Iterator[FileSegment]:
        """Yield the segments that begin in ``[start, stop)``, covering each byte exactly once.

        After a validation failure, each subsequent gzip signature or version line is tried until
        one passes all checks. The skipped bytes form one corrupt segment with the first error.
        """
        offset, corrupt_segment = start, None
        while offset < stop:
            try:
                records, end = self._read_at(offset)
            except CorruptRecordError as error:
                corrupt_segment = corrupt_segment or FileSegment(
                    offset, stop, [], str(error)
                )
                offset = self._next_start(offset + 1, stop)
                continue
            if corrupt_segment:
                yield corrupt_segment._replace(end=offset)
            yield FileSegment(offset, end, records)
            offset, corrupt_segment = end, None
        if corrupt_segment:
            yield corrupt_segment

    def _next_start(self, start: int, stop: int) -> int:
        for offset in range(start, stop, _CHUNK_BYTES):
            self.file.seek(offset)
            if match := _RECORD_START_PATTERN.search(
                self.file.read(_CHUNK_BYTES + len(b"WARC/1.1\r\n"))
            ):
                return offset + match.start()
        return stop

    def _read_at(self, offset: int) -> tuple[list[Record], int]:
        self.file.seek(offset)
        is_gzipped = self.file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self.file.seek(offset)
        if not is_gzipped:
            return [self._parse(self.file, self.size)], self.file.tell()
        content, end = self._unpack()
        member = BytesIO(content)
        records = [self._parse(member, len(content))]
        while member.tell() < len(content):
            records.append(self._parse(member, len(content)))
        return records, end

    def _unpack(self) -> tuple[bytes, int]:
        """Decompress the gzip member at the current position; return its content and end offset."""
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        while not decompressor.eof:
            chunk = self.file.read(_CHUNK_BYTES)
            if not chunk:
                raise CorruptRecordError("gzip member cut short")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise CorruptRecordError("gzip member corrupt") from error
            if len(content) > self.max_record_bytes:
                raise CorruptRecordError("larger than max_record_bytes")
        return bytes(content), self.file.tell() - len(decompressor.unused_data)

    def _parse(self, source: BinaryIO, size: int) -> Record:
        if not _VERSION_LINE.fullmatch(source.readline(_CHUNK_BYTES)):
            raise CorruptRecordError("no version line")
        fields = self._header_fields(source)
        length = fields.get("content-length", "")
        if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
            "[0-9]{1,18}", length
        ):
            raise CorruptRecordError("mandatory field missing or invalid")

        start, length = source.tell(), int(length)
        if start + length + len(_BLANK_LINE) > size:
            raise CorruptRecordError("record cut short")
        source.seek(start + length)
        if source.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise CorruptRecordError("wrong content length")
        if length > self.max_record_bytes:
            raise CorruptRecordError("larger than max_record_bytes")
        source.seek(start)
        block = source.read(length)
        source.read(len(_BLANK_LINE))
        if not _matches_digest(block, fields.get("warc-block-digest", "")):
            raise CorruptRecordError("wrong block digest")
        return Record(fields, block)

    def _header_fields(self, source: BinaryIO) -> dict[str, str]:
        fields, name = {}, None
        while (line := source.readline(self.max_record_bytes)) != b"\r\n":
            text = line.decode(errors="replace")
            # A truncated header runs into the next record's version line.
            if (
                not text.endswith("\r\n")
                or _VERSION_LINE.search(line)
                and self._restarts(source)
            ):
                raise CorruptRecordError("header cut short")
            if name and text[0] in " \t":
                fields[name] += " " + text.strip(" \t\r\n")
            elif ":" in text:
                name, _, value = text.partition(":")
                name = name.lower()
                fields[name] = value.strip(" \t\r\n")
            else:
                raise CorruptRecordError("malformed header")
        return fields

    @staticmethod
    def _restarts(source: BinaryIO) -> bool:
        """Return whether a complete header follows, which never happens within a valid header."""
        saved_offset = source.tell()
        lookahead = (
            source.read(_CHUNK_BYTES).partition(_BLANK_LINE)[0].decode(errors="replace")
        )
        source.seek(saved_offset)
        field_names = {line.partition(":")[0] for line in lookahead.lower().split("\n")}
        return _MANDATORY_FIELDS <= field_names


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Verify a digest such as ``sha1:...``. Missing digests and unknown algorithms are accepted."""
    algorithm, _, expected = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block, usedforsecurity=False).digest()
    encodings = (
        base64.b32encode(digest),
        base64.b16encode(digest),
        base64.b64encode(digest),
    )
    return expected.rstrip("=") in (
        encoded.decode().lower().rstrip("=") for encoded in encodings
    )


register_pickle_by_value(__name__)
