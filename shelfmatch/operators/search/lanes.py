"""Cogroup the queries that probe a cell with that cell's rows, using salting to handle skew."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.staging import Staged, row_bytes_expr, stage
from shelfmatch.session import parallelism

MIN_SALT_BUCKET_ROWS = 1024
MAX_LANE_ROWS = 16_384

_GROUPS_PER_TASK = 4

CogroupFunction = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


class SaltedProbes:
    """Each ``cell``'s probes, split into bounded salt buckets (``lane``) to spread a hot cell across tasks."""

    def __init__(self, visits: Staged, keys: Sequence[str], one_cell: bool):
        slots = parallelism(visits.df.sparkSession)
        self._keys = keys
        self._counts = None
        bucket_rows = min(
            max(math.ceil(visits.rows / slots), MIN_SALT_BUCKET_ROWS), MAX_LANE_ROWS
        )
        if one_cell:
            self._total = max(1, math.ceil(visits.rows / bucket_rows))
            self._tasks = min(self._total, slots)
        else:
            bucket_counts = aggregate_by(
                visits.df, ["cell"], n_lanes=f"ceil(count(*) / {bucket_rows})"
            )
            self._counts = stage(bucket_counts, total="coalesce(sum(n_lanes), 1)")
            self._tasks = max(
                2 * slots, self._counts.figures["total"] // _GROUPS_PER_TASK
            )

    def meet(
        self,
        visits: DataFrame,
        cell_rows: DataFrame,
        work: CogroupFunction,
        schema: str,
    ) -> DataFrame:
        """Apply ``work`` to each salt bucket of probes and its cell's rows. ``visits`` may have gained columns."""
        if self._counts:
            salted, replicated = lookup(visits, self._counts, "cell"), lookup(
                cell_rows, self._counts, "cell", skewed=False
            )
        else:
            salted, replicated = (
                extend(df, n_lanes=f"{self._total}L") for df in (visits, cell_rows)
            )
        salted = extend(
            salted, lane=f"pmod(xxhash64({', '.join(self._keys)}), n_lanes)"
        )
        replicated = extend(replicated, lane="explode(sequence(0L, n_lanes - 1))")
        # Assign a cell's salt buckets to consecutive tasks, which spreads a hot cell more evenly than hashing.
        salted, replicated = (
            extend(df, task=f"pmod(hash(cell) + lane, {self._tasks})")
            for df in (salted, replicated)
        )
        left_columns = visits.columns
        right_columns = cell_rows.columns

        def process_bucket(
            probes: pa.Table, cell_table: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            return work(probes.select(left_columns), cell_table.select(right_columns))

        return cogroup(
            salted, replicated, self._tasks, ["cell", "lane"], process_bucket, schema
        )


def explode_probes(routes: DataFrame, **metrics: str) -> Staged:
    """Return one row per query and element of its ``stops``. Each query is stored once and exploded on read."""
    queries = routes.drop("stops")
    exploded_bytes_expr = f"coalesce(sum(size(stops) * ({row_bytes_expr(queries)})), 0)"
    staged = stage(
        routes,
        visits="coalesce(sum(size(stops)), 0)",
        copies=exploded_bytes_expr,
        **metrics,
    )
    probes = staged.df.selectExpr(*queries.columns, "inline(stops)")
    return Staged(
        probes,
        staged.figures["visits"],
        staged.nbytes + staged.figures["copies"],
        staged.figures,
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    tasks: int,
    by: Sequence[str],
    work: CogroupFunction,
    schema: str,
) -> DataFrame:
    """Apply ``work`` to both sides of each group that has left rows, using the ``task`` column as the partition id."""
    columns = (left.columns, right.columns)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        is_left = group["is_left"]
        if is_left.null_count < len(is_left):
            for batch in work(
                group.select(columns[0]).filter(is_left),
                group.select(columns[1]).filter(is_left.is_null()),
            ):
                yield batch.cast(arrow_schema)

    combined = extend(
        union_with_missing_columns(extend(left, is_left="true"), right),
        task="int(task)",
    )
    return (
        combined.repartitionById(tasks, "task")
        .groupBy("task", *by)
        .applyInArrow(process_group, schema)
    )


def union_with_missing_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames by name, filling missing array columns with empty arrays and other columns with null.

    Sending consecutive null arrays to Python takes quadratic time, as each row rescans the preceding nulls.
    """
    defaults = {
        name: f"CAST(array() AS {dtype})"
        for name, dtype in left.dtypes + right.dtypes
        if dtype.startswith("array")
    }

    def add_missing_arrays(rows: DataFrame) -> DataFrame:
        return extend(
            rows,
            **{name: sql for name, sql in defaults.items() if name not in rows.columns},
        )

    return add_missing_arrays(left).unionByName(
        add_missing_arrays(right), allowMissingColumns=True
    )


def schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def to_batches_with_columns(
    rows: pa.Table | pa.RecordBatch, columns: dict
) -> list[pa.RecordBatch]:
    return pa.table(dict(zip(rows.column_names, rows.columns)) | columns).to_batches()


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
