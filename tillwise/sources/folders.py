"""Hadoop file system utilities and atomic publishing of output.

Output is written to a hidden staging folder and renamed into place. Like Spark's default output
committer, this requires a file system with atomic folder renames.
"""

import logging
import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

log = logging.getLogger(__name__)

# Replaced output is first moved to a temporary backup, then archived next to its table.
REPLACED_DIR = "_replaced"
_BACKUP_PREFIX = "_replacing-"
_PARTITION_DIR_PATTERN = re.compile(r"\w+=.*")

# Entries created by a Spark write: markers, checksums, part files and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"_SUCCESS|\..+\.crc|part-.+|\w+=.*|_building-\w+|" + REPLACED_DIR
)


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop file system and the fully qualified Hadoop path for ``path``."""
    hadoop_path = _hadoop_path(spark, path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def _rename(files, source, target) -> None:
    if files.exists(target) or not files.rename(source, target):
        raise OSError(f"could not rename {source.toString()} to {target.toString()}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def uri(spark: SparkSession, path: str) -> str:
    """Return the full, percent-encoded URI of ``path`` as it appears in Spark's file metadata."""
    return (
        _hadoop_path(spark, _resolve_path(spark, path)[1].toString()).toUri().toString()
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def files_fit_within_limit(
    spark: SparkSession, uris: Sequence[str], limit: int
) -> bool:
    """Return whether ``uris`` is non-empty and the files total at most ``limit`` bytes."""
    running_totals = accumulate(size(spark, unquote(file_uri)) for file_uri in uris)
    return bool(uris) and all(total <= limit for total in running_totals)


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of the path, size and modification time of all data files under ``path``."""
    files_df = spark.read.load(
        escape_glob(path), "binaryFile", recursiveFileLookup=True
    )
    combined_hash = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(combined_hash or 0) % 2**64:016x}"


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the relative path and size of every file under ``path``, including hidden files."""
    fs, hadoop_path = _resolve_path(spark, path)
    root = hadoop_path.getParent() if is_file(spark, path) else hadoop_path
    prefix = f"{root.toString().rstrip('/')}/"
    listing = fs.listFiles(hadoop_path, True)
    while listing.hasNext():
        status = listing.next()
        yield status.getPath().toString().removeprefix(prefix), status.getLen()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@contextmanager
def publishing(
    spark: SparkSession, folder: str, replace: bool = False
) -> Iterator[str]:
    """Yield a staging path that is renamed to ``folder`` only if the block succeeds.

    Readers see the existing output until then, and a failure leaves it intact. With ``replace``,
    existing output is archived under ``_replaced`` next to its table, even if ``folder`` is a
    single partition. It is never deleted here, and a folder containing anything other than Spark
    output is never replaced. Replacing takes two renames. If the process is killed between them,
    the next replacing publish to that table, or `recover`, restores the previous output.
    """
    fs, target = _resolve_path(spark, folder)
    if replace:
        recover(spark, folder)
    target_exists = fs.exists(target)
    if target_exists:
        if not replace:
            raise FileExistsError(f"{folder} is already there")
        unexpected = [
            name
            for name in list_entries(spark, folder)
            if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
        ]
        if unexpected:
            raise FileExistsError(
                f"{folder} is not earlier output: it holds {unexpected[0]}"
            )

    table_parent, relative_path = _split_at_table_parent(target)
    staging_path = table_parent.suffix(f"/_building-{uuid.uuid4().hex}")
    try:
        yield staging_path.toString()
        if target_exists:
            _rename(
                fs,
                target,
                table_parent.suffix(
                    f"/{_BACKUP_PREFIX}{quote(relative_path, safe='')}"
                ),
            )
        fs.mkdirs(target.getParent())
        _rename(fs, staging_path, target)
    except BaseException:
        fs.delete(staging_path, True)
        raise
    finally:
        if target_exists:
            recover(spark, folder)


def recover(spark: SparkSession, folder: str) -> None:
    """Complete or roll back pending replacements in the table at or containing ``folder``.

    Each backup is restored if its original path is missing, and otherwise moved to ``_replaced``.
    """
    fs, hadoop_path = _resolve_path(spark, folder)
    table_parent, relative_path = _split_at_table_parent(hadoop_path)
    for name in list_entries(spark, table_parent.toString()):
        original_path = unquote(name.removeprefix(_BACKUP_PREFIX))
        if (
            name.startswith(_BACKUP_PREFIX)
            and original_path.split("/")[0] == relative_path.split("/")[0]
        ):
            target = table_parent.suffix(f"/{original_path}")
            if fs.exists(target):
                timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
                target = table_parent.suffix(
                    f"/{REPLACED_DIR}/{timestamp}-{uuid.uuid4().hex[:8]}/{original_path}"
                )
            fs.mkdirs(target.getParent())
            _rename(fs, table_parent.suffix(f"/{name}"), target)


def _split_at_table_parent(hadoop_path):
    """Split a table or partition path into the table's parent folder and a path relative to it."""
    segments = [hadoop_path.getName()]
    while _PARTITION_DIR_PATTERN.fullmatch(segments[0]):
        hadoop_path = hadoop_path.getParent()
        segments.insert(0, hadoop_path.getName())
    return hadoop_path.getParent(), "/".join(segments)


@dataclass(frozen=True)
class ManagedFolder:
    """A folder created by this module in the current run. Only these folders can be removed."""

    path: str
    remove: Callable[[], object]


def publish_if_absent(
    spark: SparkSession, folder: str, build: Callable[[str], object]
) -> ManagedFolder | None:
    """Call ``build`` with a staging path and publish its output, unless ``folder`` already exists.

    This makes rerunning an interrupted job idempotent. Returns None if the build was skipped.
    """
    if exists(spark, folder):
        log.info("keeping the finished %s", folder)
        return None
    with publishing(spark, folder) as staging_path:
        build(staging_path)
    fs, published_path = _resolve_path(spark, folder)
    return ManagedFolder(folder, remove=lambda: fs.delete(published_path, True))


def create_temp_folder(spark: SparkSession, parent: str) -> ManagedFolder:
    """Create a temporary folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return ManagedFolder(path, remove=lambda: fs.delete(hadoop_path, True))
