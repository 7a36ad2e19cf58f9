"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import hashlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

Paths = str | Sequence[str]

ROW_GROUP_BYTES = 8 << 20
MAX_HEADER_BYTES = 1 << 20

_OPEN_FILES = 16

# Source position of a row in a file scan. Sorting by it restores file order.
POSITION = """named_struct(
    'file', _metadata.file_path, 'split', _metadata.file_block_start, 'row', monotonically_increasing_id())"""


def point_lookup_options(
    key: str, row_group_bytes: int = ROW_GROUP_BYTES
) -> dict[str, str]:
    """Return Parquet options that let a point lookup read one row group. Each file must be sorted by ``key``.

    Min/max statistics leave one candidate row group per file, and Bloom filters skip the non-matching ones.
    """
    return {
        "parquet.block.size": str(row_group_bytes),
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(
    spark: SparkSession, paths: Paths, name: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files into the column ``name``, with a ``position`` that sorts lines in file order.

    Files are ordered by path.
    """
    return spark.read.text(as_list(paths), lineSep=line_sep).selectExpr(
        f"{POSITION} AS position", f"value AS {name}"
    )


def read_first_lines(
    spark: SparkSession, uris: Sequence[str], line_sep: str | None = None
) -> Iterator[str]:
    """Yield the first line of each non-empty file as Spark's text reader would, without reading the rest."""
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    reader_cls, text_cls = (
        getattr(spark._jvm, f"org.apache.hadoop.{name}")
        for name in ("util.LineReader", "io.Text")
    )

    def read_first_line(uri: str) -> str | None:
        (fs, path), line = _get_filesystem_and_path(spark, unquote(uri)), text_cls()
        with closing(codec_streams.createInputStream(fs.getConf(), path)) as stream:
            reader = (
                reader_cls(stream, line_sep.encode())
                if line_sep
                else reader_cls(stream)
            )
            bytes_read = reader.readLine(line, MAX_HEADER_BYTES, MAX_HEADER_BYTES)
        if bytes_read >= MAX_HEADER_BYTES:
            raise ValueError(
                f"No line ends in the first {MAX_HEADER_BYTES} bytes of {uri}."
            )
        return line.toString().removeprefix("\ufeff") if bytes_read else None

    with ThreadPoolExecutor(_OPEN_FILES) as pool:
        yield from (
            line for line in pool.map(read_first_line, uris) if line is not None
        )


def fingerprint(spark: SparkSession, paths: Paths, *settings: object) -> str:
    """Return a short hash of the file metadata and settings for change detection. File contents are not read."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(as_list(paths))
    )
    metadata_hash = listing_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(repr((metadata_hash, settings)).encode()).hexdigest()[:16]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def total_bytes(spark: SparkSession, pattern: str) -> int:
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(path) or []
    )


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to a path that does not exist yet."""
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(dst_path) or not (
        fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)
    ):
        raise OSError(f"Could not move {source} to {target}.")


def remove_scratch_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a scratch directory created by this run. Never pass an externally supplied path."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
