"""A Spark Python data source for WARC archives.

The reader partitions by byte range, pushes down filters on header columns, and parses each record's
headers first, so payloads of filtered-out records are not decoded. The writer stores a sidecar
offset index that makes each archive splittable; archives without an index are read whole.
File access goes through PyArrow, so any filesystem that it supports can be used.
"""

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as source

from tillwise.llm.arrays import slice_by_size
from tillwise.llm.warc_records import Record, encode_record, read_records

# Maps each header column to its WARC header name.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + (
    ", content_length bigint, other_headers map<string, string>, file string, offset bigint"
)
PAYLOAD_SCHEMA = "http_head string, payload binary"

PARTITION_BYTES, FILE_BYTES = 2**27, 2**30
_ARCHIVES = (".warc", ".warc.gz")
_OFFSETS = ".offsets"
_BATCH_BYTES, _ROW_BYTES = 2**22, 2**10

_COMPARISON_OPERATORS: dict[type, Callable] = {
    source.EqualTo: operator.eq,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
    source.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}


class WarcDataSource(source.DataSource):
    """The ``warc`` format. See `warc.read_warc` and `warc.write_warc` for its options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def _is_on(self, option: str) -> bool:
        return self.options.get(option, "true").lower() == "true"

    def schema(self) -> str:
        return f"{SCHEMA}, {PAYLOAD_SCHEMA}" if self._is_on("payloads") else SCHEMA

    def reader(self, schema) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(self.options["path"], schema.names, partition_bytes)

    def writer(self, schema, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives can be added to a folder, but are never overwritten"
            )
        file_bytes = int(self.options.get("fileBytes", FILE_BYTES))
        return WarcWriter(self.options["path"], self._is_on("compress"), file_bytes)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to a PyArrow filesystem and path."""
    scheme, _, rest = path.partition(":/")
    if not rest or scheme == "file":
        return fs.LocalFileSystem(), os.path.abspath(
            f"/{rest.lstrip('/')}" if rest else path
        )
    return fs.FileSystem.from_uri(path.replace("%", "%25").replace(" ", "%20"))


def _evaluate_filter(test: source.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, with None for UNKNOWN."""
    if isinstance(test, source.Not):
        child_result = _evaluate_filter(test.child, row)
        return None if child_result is None else not child_result
    value = row[test.attribute[0]]
    if isinstance(test, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(test, source.IsNull)
    return (
        None if value is None else _COMPARISON_OPERATORS[type(test)](value, test.value)
    )


def _can_push_down(test: source.Filter) -> bool:
    if isinstance(test, source.Not):
        return _can_push_down(test.child)
    is_supported = type(test) in (
        *_COMPARISON_OPERATORS,
        source.IsNull,
        source.IsNotNull,
    )
    return is_supported and ".".join(test.attribute) in (*HEADERS, "content_length")


@dataclass
class ByteRangePartition(source.InputPartition):
    """A list of (path, start, stop) byte ranges. A record belongs to the range it begins in."""

    ranges: list[tuple[str, int, int]]


class WarcReader(source.DataSourceReader):
    def __init__(self, path: str, columns: list[str], partition_bytes: int):
        self._path = path
        self._columns = columns
        self._partition_bytes = partition_bytes
        self._filters: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._filters = list(filter(_can_push_down, filters))
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[ByteRangePartition]:
        """Split archives that have an offset index, and pack small ones into shared partitions."""
        filesystem, path = _resolve_path(self._path)
        if filesystem.get_file_info(path).is_file:
            file_infos, archives = filesystem.get_file_info([path, path + _OFFSETS]), [
                path
            ]
        else:
            file_infos = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            names = (
                info.path.removeprefix(path) for info in file_infos if info.is_file
            )
            visible_names = (
                name for name in names if "/_" not in name and "/." not in name
            )
            archives = sorted(
                path + name for name in visible_names if name.endswith(_ARCHIVES)
            )
        sizes, ranges = {
            info.path: info.size for info in file_infos if info.is_file
        }, []
        for archive in filter(sizes.get, archives):
            size = sizes[archive]
            step = self._partition_bytes if archive + _OFFSETS in sizes else size
            ranges += [
                (archive, start, min(start + step, size))
                for start in range(0, size, step)
            ]
        slices = slice_by_size(
            [stop - start for _, start, stop in ranges], self._partition_bytes
        )
        return [ByteRangePartition(ranges[part]) for part in slices] or [
            ByteRangePartition([])
        ]

    def read(self, partition: ByteRangePartition) -> Iterator[pa.RecordBatch]:
        arrow_types = dict.fromkeys(self._columns, pa.string()) | {
            "content_length": pa.int64(),
            "other_headers": pa.map_(pa.string(), pa.string()),
            "offset": pa.int64(),
            "payload": pa.binary(),
        }
        schema = pa.schema([(name, arrow_types[name]) for name in self._columns])
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(*byte_range) for byte_range in partition.ranges
        ):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + _ROW_BYTES
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, archive: str, start: int, stop: int) -> Iterator[dict]:
        filesystem, _ = _resolve_path(self._path)
        if start:
            with filesystem.open_input_file(archive + _OFFSETS) as index_file:
                offsets = np.frombuffer(index_file.read(), "<i8")
            start = int(offsets[offsets >= start].min(initial=stop))
        with io.BufferedReader(filesystem.open_input_file(archive), 2**20) as file:
            try:
                rows = (
                    self._row(record, archive)
                    for record in read_records(file, start, stop)
                )
                yield from filter(None, rows)
            except Exception as error:
                error.add_note(f"while reading {archive}")
                raise

    def _row(self, record: Record, archive: str) -> dict | None:
        other_headers = dict(record.headers)
        row = {
            column: other_headers.pop(header.lower(), None)
            for column, header in HEADERS.items()
        }
        row["content_length"] = int(other_headers.pop("content-length"))
        if not all(_evaluate_filter(predicate, row) for predicate in self._filters):
            return None
        if "payload" in self._columns or "http_head" in self._columns:
            head, row["payload"] = record.block()
            row["http_head"] = None if head is None else head.decode("latin-1")
        return row | {
            "other_headers": other_headers,
            "file": archive,
            "offset": record.offset,
        }


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    """The files written by one task attempt. They stay hidden until the job commits."""

    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    def __init__(self, path: str, compress: bool, file_bytes: int):
        self._path = path
        self._compress = compress
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_path(self._path)
        filesystem.create_dir(output_dir)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        names = []
        for first_record in records:
            name = f"part-{uuid.uuid4().hex}{_ARCHIVES[self._compress]}"
            offsets = [0]
            with filesystem.open_output_stream(
                f"{output_dir}/_{name}", None, 2**20
            ) as archive:
                for record in chain([first_record], records):
                    offsets.append(offsets[-1] + archive.write(record))
                    if offsets[-1] >= self._file_bytes:
                        break
            with filesystem.open_output_stream(
                f"{output_dir}/_{name}{_OFFSETS}", None
            ) as index_file:
                index_file.write(np.array(offsets[:-1], "<i8").tobytes())
            names += [name + _OFFSETS, name]
        return WarcCommitMessage(names)

    def _encode(self, row: dict) -> bytes:
        column_headers = [
            (header, row.get(column)) for column, header in HEADERS.items()
        ]
        fields = column_headers + (row.get("other_headers") or [])
        headers = {name: value for name, value in fields if value is not None}
        block = row.get("payload") or b""
        if row.get("http_head") is not None:
            block = f"{row['http_head']}\r\n\r\n".encode("latin-1") + block
        return encode_record(headers, block, self._compress)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_path(self._path)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")
