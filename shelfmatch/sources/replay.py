"""Recreate raw input files from archived tables.

The archive stores each input as a table of numbered lines or events. Replaying one lets a
backfill run through the same file readers and streams as live data.
"""

import math
from typing import NamedTuple

from pyspark.sql import SparkSession

from shelfmatch.functions.sql import text
from shelfmatch.session import parallelism
from shelfmatch.sources import files
from shelfmatch.sources.catalog_csv import RECORD_NO
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.tables import CATALOG_COLUMNS, read_table, table_path

# Archive bytes per replayed file. Text output is several times larger than Parquet.
_MIN_FILE_BYTES = 96 << 10
_MAX_FILE_BYTES = 64 << 20

# Spark pads part numbers to five digits, so beyond this limit file names would no longer sort in line order.
_MAX_FILES = 100_000

_LONG_RECORD_END = "\x1e<end of record>\x1f\n"


class CsvFiles(NamedTuple):
    paths: list[str]
    line_sep: str | None


class EventFiles(NamedTuple):
    folder: str
    files_per_batch: int


def replay_catalog(spark: SparkSession, data_dir: str, outputs: Outputs) -> CsvFiles:
    """Write the archived catalog as CSV files, each with a header and ``record_no`` as the first column."""
    records = read_table(spark, data_dir, "catalog_csv")
    # Records with embedded line breaks need a custom separator to avoid being split.
    has_line_breaks = not records.filter(
        r"contains(csv_text, '\n') OR contains(csv_text, '\r')"
    ).isEmpty()
    line_sep = _LONG_RECORD_END if has_line_breaks else "\n"
    header = text(",".join([RECORD_NO, *CATALOG_COLUMNS]) + line_sep)
    is_first_row = (
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    lines = records.repartition(
        _file_count(spark, data_dir, "catalog_csv"), RECORD_NO
    ).selectExpr(
        f"concat(if({is_first_row}, {header}, ''), {RECORD_NO}, ',', coalesce(csv_text, '')) AS value"
    )
    table = outputs.table(
        "delivered_catalog", "text", lineSep=line_sep, maxRecordsPerFile="0"
    )
    load_id = files.fingerprint(spark, table_path(data_dir, "catalog_csv"))
    if not table.holds(load_id):
        table.replace(lines, load_id)
    return CsvFiles(table.folders(), line_sep)


def replay_vector_lines(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> list[str]:
    """Write the archived vector export as JSON-lines files, preserving line order."""
    lines = read_table(spark, data_dir, "vector_lines")
    partitioned_df = lines.repartitionByRange(
        _file_count(spark, data_dir, "vector_lines"), "line_no"
    )
    # Tabs can safely replace line breaks: in JSON, both are whitespace between tokens and invalid inside strings.
    single_line_expr = (
        r"replace(replace(coalesce(json_text, ''), '\n', '\t'), '\r', '\t') AS value"
    )
    table = outputs.table("delivered_vectors", "text")
    load_id = files.fingerprint(spark, table_path(data_dir, "vector_lines"))
    if not table.holds(load_id):
        table.replace(
            partitioned_df.sortWithinPartitions("line_no").selectExpr(single_line_expr),
            load_id,
        )
    return table.folders()


def replay_events(
    spark: SparkSession, data_dir: str, name: str, outputs: Outputs, n_batches: int
) -> EventFiles:
    """Return an archived table as enough Parquet files to stream in several micro-batches.

    A table with too few files is repartitioned. Files from a previous attempt are reused, because
    the streaming checkpoint references them.
    """
    df = read_table(spark, data_dir, name)
    if (n_files := len(df.inputFiles())) >= n_batches:
        return EventFiles(table_path(data_dir, name), math.ceil(n_files / n_batches))
    files_per_batch = math.ceil(_file_count(spark, data_dir, name) / n_batches)
    table = outputs.table(f"delivered_{name}")
    if not table.exists():
        table.replace(df.repartition(n_batches * files_per_batch))
    return EventFiles(table.folders()[0], files_per_batch)


def _file_count(spark: SparkSession, data_dir: str, name: str) -> int:
    size = files.total_bytes(spark, table_path(data_dir, name))
    n_files = max(
        1,
        min(parallelism(spark), math.ceil(size / _MIN_FILE_BYTES)),
        math.ceil(size / _MAX_FILE_BYTES),
    )
    return min(n_files, _MAX_FILES)
