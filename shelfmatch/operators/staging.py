"""Materialize DataFrames in the shared folder and collect their size metrics in the same pass."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shelfmatch.functions.sql import column, extend, aggregate_by
from shelfmatch.session import dropping_shuffles, new_scratch_path, ensure_shared_folder
from shelfmatch.sources import files

BROADCAST_SETTING = "spark.shelfmatch.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
MAX_SAMPLE_BYTES = 128 << 20

PASS_BYTES_SETTING = "spark.shelfmatch.waveBytes"
DEFAULT_PASS_BYTES = 4 << 30

# Target uncompressed partition size for a sort or aggregation task.
SHARE_BYTES = 64 << 20

_SCRATCH_PROPERTY = "shelfmatch.scratch"

_WORD_BYTES = 8
_ROW_OVERHEAD = 4 * _WORD_BYTES


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame that survives executor loss, with upper bounds on its size."""

    df: DataFrame
    rows: int
    nbytes: int
    figures: dict[str, Any] = field(default_factory=dict)
    # Cache of the hot keys detected by ``lookup``, keyed by task count and join key columns.
    hot_keys: dict[tuple, DataFrame] = field(default_factory=dict)
    _folder: str | None = None

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.nbytes <= int(
            self.df.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )

    @property
    def bytes_per_row(self) -> float:
        return self.nbytes / max(self.rows, 1)

    def release(self) -> None:
        """Delete the folder written by ``stage_as_files``. Call only after the last read of this table."""
        if self._folder:
            files.remove_scratch_folder(self.df.sparkSession, self._folder)

    def view(self, derived_df: DataFrame) -> "Staged":
        """Wrap a filter or projection of this table, which has the same read cost and size bounds."""
        return Staged(derived_df, self.rows, self.nbytes)

    def part(self, derived_df: DataFrame) -> "Staged | DataFrame":
        """Wrap a smaller derived table as a view if this one is broadcastable; otherwise return it unmeasured."""
        return self.view(derived_df) if self.is_small else derived_df


Rows = DataFrame | Staged


def as_dataframe(rows: Rows) -> DataFrame:
    return rows.df if isinstance(rows, Staged) else rows


def stage(rows: Rows, **figures: str) -> Staged:
    """Checkpoint ``rows`` unless already staged. Keyword arguments define extra metrics to collect in the same pass."""
    if isinstance(rows, Staged):
        return rows
    ensure_shared_folder(rows.sparkSession)
    with dropping_shuffles(rows.sparkSession):
        observed, observation = _observe_metrics(rows, figures)
        return _with_size(observed.checkpoint(), observation)


def stage_as_files(rows: DataFrame, **figures: str) -> Staged:
    """Materialize ``rows`` like ``stage``, but as Parquet files.

    Intended for loops: a checkpoint inherits its plan's size estimate, which joins multiply on every iteration
    until planning stalls. A loop should ``release`` each iteration's table once the next one is written.
    """
    spark = rows.sparkSession
    scratch_root = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    folder = (
        f"{scratch_root}/{uuid.uuid4().hex}"
        if scratch_root
        else new_scratch_path(spark, "staged")
    )
    with dropping_shuffles(spark):
        observed, observation = _observe_metrics(rows, figures)
        observed.write.parquet(folder)
    return _with_size(
        spark.read.schema(rows.schema).parquet(folder), observation, folder
    )


def run_in_passes(
    source: Staged, nbytes: float, key: str, step: Callable[[str], DataFrame]
) -> DataFrame:
    """Run ``step`` in one or more passes to limit shuffle disk usage, and union the results.

    ``step`` expands ``source`` to about ``nbytes`` of intermediate data and returns a small result. Each pass gets
    a predicate that selects one hash bucket of ``key``. Only one pass's shuffle is on disk at a time, taking about
    twice the source size or ``PASS_BYTES_SETTING``, whichever is larger.
    """
    max_pass_bytes = max(
        int(
            source.df.sparkSession.conf.get(PASS_BYTES_SETTING, str(DEFAULT_PASS_BYTES))
        ),
        2 * source.nbytes,
        1,
    )
    n_passes = math.ceil(nbytes / max_pass_bytes)
    if n_passes <= 1:
        return step("true")
    results = (
        stage(step(f"pmod(xxhash64('wave', {key}), {n_passes}) = {bucket}")).df
        for bucket in range(n_passes)
    )
    return reduce(DataFrame.unionByName, results)


def estimate_task_count(rows: DataFrame, nbytes: float) -> int | None:
    """Return the task count for ``nbytes`` at ``SHARE_BYTES`` per task, or None if one task per core is enough."""
    tasks = math.ceil(nbytes / SHARE_BYTES)
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else None


def repartition_by_size(rows: DataFrame, nbytes: float, *keys: str) -> DataFrame:
    """Repartition about ``nbytes`` of rows by ``keys``, so that partition size does not grow with the table.

    An aggregation on high-cardinality keys then holds one such partition in memory, not a scan task's entire input.
    """
    tasks = estimate_task_count(rows, nbytes)
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def repartition_by_hash(
    rows: DataFrame, key: str, tasks: int, offset: str = "0"
) -> DataFrame:
    """Repartition by a new ``task`` column: the ``xxhash64`` of ``key`` plus ``offset``, modulo ``tasks``."""
    with_task_id = extend(
        rows, task=f"int((pmod(xxhash64({key}), {tasks}) + {offset}) % {tasks})"
    )
    return with_task_id.repartitionById(tasks, "task")


def measure_total_bytes(rows: DataFrame) -> int:
    """Return the uncompressed in-memory size of all rows. Requires a full scan."""
    return aggregate_by(rows, [], **_size_metrics(rows)).first()["_bytes"]


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Use a temporary folder for the block's ``stage_as_files`` tables, and delete it on exit, even after an error.

    Results read those tables lazily, so write them inside the block. Other threads are not affected.
    """
    context = spark.sparkContext
    folder = new_scratch_path(spark, "scratch")
    previous_folder = context.getLocalProperty(_SCRATCH_PROPERTY)
    context.setLocalProperty(_SCRATCH_PROPERTY, folder)
    try:
        yield
    finally:
        context.setLocalProperty(_SCRATCH_PROPERTY, previous_folder)
        files.remove_scratch_folder(spark, folder)


def split_by(rows: Staged, key: str, values: Sequence[str]) -> dict[str, Staged]:
    """Split ``rows`` by a few values of ``key``. Subsets are measured in one pass unless the table is broadcastable."""
    sizes = dict.fromkeys(values, (rows.rows, rows.nbytes) if rows.is_small else (0, 0))
    if not rows.is_small:
        filtered = rows.df.filter(col(key).isin(list(values)))
        sizes |= {
            value: size
            for value, *size in aggregate_by(
                filtered, [key], **_size_metrics(rows.df)
            ).collect()
        }
    return {
        value: Staged(rows.df.filter(col(key) == value), *size)
        for value, size in sizes.items()
    }


def bounded_sample(rows: Staged, key: str, size: int) -> pa.Table:
    """Collect a deterministic sample of about ``size`` rows, for choosing split points or initial values."""
    size = max(1, min(size, MAX_SAMPLE_BYTES * rows.rows // max(rows.nbytes, 1)))
    sampled = rows.df.filter(f"pmod(xxhash64({key}), {max(rows.rows, 1)}) < {size}")
    return sampled.toArrow().sort_by(key)


def row_bytes_expr(rows: DataFrame) -> str:
    """Build a SQL expression for the uncompressed in-memory size of a row."""
    return " + ".join(
        [
            f"{_ROW_OVERHEAD}L",
            *(_bytes(column(f.name), f.dataType) for f in rows.schema),
        ]
    )


def min_row_bytes(rows: DataFrame) -> int:
    """Return the minimum in-memory size of a row, excluding string and array contents."""
    return _ROW_OVERHEAD + _WORD_BYTES * len(rows.columns)


def _size_metrics(rows: DataFrame) -> dict[str, str]:
    return {"_rows": "count(*)", "_bytes": f"coalesce(sum({row_bytes_expr(rows)}), 0)"}


def _observe_metrics(
    rows: DataFrame, figures: dict[str, str]
) -> tuple[DataFrame, Observation]:
    metrics = _size_metrics(rows) | figures
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )


def _with_size(
    rows: DataFrame, observation: Observation, folder: str | None = None
) -> Staged:
    metrics = dict(observation.get)
    return Staged(
        rows, metrics.pop("_rows"), metrics.pop("_bytes"), metrics, _folder=folder
    )


def _bytes(value: str, kind: DataType) -> str:
    """Build a SQL expression for the uncompressed in-memory size of a value."""
    if isinstance(kind, StringType | BinaryType):
        return f"({2 * _WORD_BYTES} + coalesce(octet_length({value}), 0))"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                str(2 * _WORD_BYTES),
                *(_bytes(f"{value}.{column(f.name)}", f.dataType) for f in kind),
            ]
        )
    if isinstance(kind, MapType):
        key_bytes = _bytes(f"map_keys({value})", ArrayType(kind.keyType))
        return (
            f"{key_bytes} + {_bytes(f'map_values({value})', ArrayType(kind.valueType))}"
        )
    if not isinstance(kind, ArrayType):
        return str(_WORD_BYTES)
    if isinstance(kind.elementType, NumericType):
        data_bytes = f"{_WORD_BYTES}L * array_size({value})"
    elif isinstance(kind.elementType, StringType):
        data_bytes = f"{_WORD_BYTES + _WORD_BYTES // 2}L * array_size({value}) + octet_length(concat_ws('', {value}))"
    else:
        data_bytes = f"aggregate({value}, 0L, (total, element) -> total + {_bytes('element', kind.elementType)})"
    return f"({3 * _WORD_BYTES} + coalesce({data_bytes}, 0))"
