"""Encode and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# Gzip header with the conventional "sl" extra field: the compressed and uncompressed member sizes.
_GZIP_HEADER = "<4s6x6sII"
_GZIP_BYTES = struct.calcsize(_GZIP_HEADER)
_GZIP_START = b"\x1f\x8b\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEAD_BYTES = 2**26
_SMALL_READ, _LARGE_READ = 2**10, 2**16


def encode_record(headers: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialize a record, adding Content-Length and percent-encoding line breaks in headers."""
    headers = {**headers, "Content-Length": len(block)}
    fields = (f"{name}: {value}" for name, value in headers.items())
    lines = (field.replace("\r", "%0D").replace("\n", "%0A") for field in fields)
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    if not compress:
        return record
    member = zlib.compress(record, 3, -zlib.MAX_WBITS)
    member += struct.pack("<II", zlib.crc32(record), len(record))
    sizes = _GZIP_BYTES + len(member), len(record)
    return struct.pack(_GZIP_HEADER, _GZIP_START, _SKIP_FIELD, *sizes) + member


def read_records(file: BinaryIO, start: int, stop: int) -> Iterator["Record"]:
    """Yield the records that begin in ``[start, stop)``. ``start`` must be a record boundary."""
    while start < stop:
        record = Record(file, start)
        yield record
        start = record.end()


class Record:
    """A WARC record with parsed headers. The content block is read and decompressed lazily."""

    def __init__(self, file: BinaryIO, offset: int):
        self.offset = offset
        self._file = file
        self._pending = bytearray()
        self._decoded = 0
        file.seek(offset)
        prefix = file.read(_GZIP_BYTES).ljust(_GZIP_BYTES)
        magic, extra_field, compressed_size, raw_size = struct.unpack(
            _GZIP_HEADER, prefix
        )
        file.seek(offset)
        is_gzip = magic[:2] == _GZIP_START[:2]
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16) if is_gzip else None

        head = self._through_blank_line(_MAX_HEAD_BYTES)
        if not head.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts at byte {offset}")
        unfolded = (
            head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:-2])
        self.headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError(f"the record at byte {offset} has no length")
        self.length = int(self.headers["content-length"])
        self._size = len(head) + self.length + len(_BLANK_LINE)
        self._end = None if is_gzip else offset + self._size
        if (magic, extra_field, raw_size) == (
            _GZIP_START,
            _SKIP_FIELD,
            self._size,
        ) and compressed_size:
            self._end = offset + compressed_size

    def block(self) -> tuple[bytes | None, bytes]:
        """Return the HTTP status line and headers (None for a non-HTTP block) and the payload."""
        while len(self._pending) < self.length:
            self._pending += self._more(_LARGE_READ)
        self._drain()
        block = bytes(memoryview(self._pending)[: self.length])
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, block
        head, _, payload = block.partition(_BLANK_LINE)
        return head, payload

    def end(self) -> int:
        """Return the next record's offset, decompressing only if the member size is unknown."""
        if self._end is None:
            self._drain()
            return self._file.tell() - len(self._inflater.unused_data)
        return self._end

    def _drain(self) -> None:
        """Consume the rest of the gzip member, which also verifies its checksum."""
        while self._inflater and not self._inflater.eof and self._decoded <= self._size:
            self._more(_LARGE_READ)
        if self._inflater and self._decoded > self._size:
            raise ValueError(
                f"the gzip member at byte {self.offset} holds more than one record"
            )

    def _through_blank_line(self, max_bytes: int) -> bytes:
        while (end := self._pending.find(_BLANK_LINE)) < 0:
            if len(self._pending) > max_bytes:
                raise ValueError(f"the headers at byte {self.offset} do not end")
            self._pending += self._more(max(_SMALL_READ, len(self._pending)))
        head = bytes(self._pending[: end + len(_BLANK_LINE)])
        del self._pending[: len(head)]
        return head

    def _more(self, size: int) -> bytes:
        """Read up to ``size`` more uncompressed bytes of the record."""
        if self._inflater is None:
            input_bytes = chunk = self._file.read(size)
        elif self._inflater.eof:
            input_bytes = chunk = b""
        else:
            input_bytes = self._inflater.unconsumed_tail or self._file.read(size)
            chunk = self._inflater.decompress(input_bytes, size)
        if not input_bytes and not chunk:
            raise ValueError(f"the record at byte {self.offset} is cut off")
        self._decoded += len(chunk)
        return chunk
