"""Helpers for running Python functions on size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfmatch.llm.rows import temp_column_name

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` with one Arrow array per input column.

    Only the input columns are serialized to Python. The results pass through a generator, so
    predicate pushdown does not re-evaluate the UDF.
    """
    _limit_batch_size(df.sparkSession)
    return_type = DataType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @arrow_udf(return_type)
    def compute_udf(*arrays: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(compute(*arrays), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    rename_map = {temp_column_name(): name for name in return_type.names}
    result_df = df.select(
        "*", inline(array(compute_udf(*input_cols))).alias(*rename_map)
    )
    return result_df.drop(*return_type.names).withColumnsRenamed(rename_map)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a limit on batch size."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(transform, schema)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``, for work that benefits from larger batches."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) >= min_bytes:
            merged_batch, buffer = pa.concat_batches(buffer), []
            yield merged_batch
    if buffer:
        yield pa.concat_batches(buffer)


def cache_per_worker[S, T](
    spark: SparkSession, source: S, factory: Callable[[S], T]
) -> Callable[[], T]:
    """Broadcast ``source`` and build an object from it once per Python worker. The caller must limit its size."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets. Inverse of ``to_byte_buffers``."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )


def sliding_64bit_view(data: bytes | np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window at each byte offset as a 64-bit value, zero-padding past the end."""
    return np.ndarray(len(data), dtype, b"".join([data, bytes(8)]), strides=(1,))


def _limit_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, as text processing uses several times the input size."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
