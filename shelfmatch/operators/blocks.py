"""Join a large fact table of id pairs on one id, then process it partitioned by the other.

Facts are hash-partitioned by each id into blocks of bounded size, with hot keys salted across several blocks.
The facts shared by two blocks form a *tile*, which is shuffled as one compressed row. This avoids sorting
the joined facts row by row and holding partial aggregates for all ids in every task.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfmatch.functions.sql import column, extend
from shelfmatch.operators.joins import frequent_keys
from shelfmatch.operators.search.lanes import CogroupFunction, to_list_array, cogroup
from shelfmatch.operators.staging import Rows, as_dataframe, stage

# Target size of a block's joined facts in Spark's row format. The columnar form takes less than half of this.
BLOCK_BYTES = 192 << 20
_MIN_TILE_BYTES = 64 << 10

# A scan task serialises and flushes its buffered facts when they reach this size.
_RUN_BYTES = 32 << 20

# Blocks are coalesced into one task only while at least this many tasks per core remain.
TASKS_PER_CORE = 6

_BLOCKS = ("_first", "_second")


@dataclass(frozen=True)
class Blocks:
    """Fact rows or tiles, with a block id for each of two integer ``keys``."""

    facts: DataFrame
    keys: tuple[str, ...]
    count: int
    hot: dict[str, DataFrame]

    @classmethod
    def of(
        cls, facts: Rows, keys: Sequence[str], joined_bytes: float, skewed: bool = True
    ) -> "Blocks":
        """Partition facts into blocks, given their estimated size after the join. Both keys must be non-null."""
        rows = as_dataframe(facts)
        min_blocks = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            math.isqrt(int(joined_bytes) // _MIN_TILE_BYTES) + 1,
        )
        count = max(min_blocks, math.ceil(joined_bytes / BLOCK_BYTES))
        hot_keys = {key: frequent_keys(facts, [key], count) for key in keys if skewed}
        for key, block_col in zip(keys, _BLOCKS):
            rows = _assign_blocks(
                rows,
                key,
                hot_keys.get(key),
                count,
                f"pmod(hash({', '.join(keys)}, spark_partition_id()), _n)",
            )
            rows = rows.withColumnRenamed("task", block_col)
        return cls(rows, tuple(keys), count, hot_keys)

    def staged(self) -> "Blocks":
        """Materialise the facts as tiles for reuse across multiple joins."""

        def serialise_tiles(facts: pa.Table, _: pa.Table) -> Iterator[pa.RecordBatch]:
            for second_block, tile in _tiles(facts, _BLOCKS[1]):
                yield pa.record_batch(
                    [[facts["task"][0].as_py()], [second_block], [packed(tile)]],
                    [*_BLOCKS, "tile"],
                )

        rows = extend(self.facts, task=_BLOCKS[0])
        tiles = cogroup(
            rows,
            rows.limit(0),
            self.count,
            [],
            serialise_tiles,
            "_first int, _second int, tile binary",
        )
        return replace(self, facts=stage(tiles).df)

    def gather(
        self,
        details: DataFrame,
        join_key: str,
        func: Callable[..., Iterator],
        schema: str,
        group_details: DataFrame | None = None,
        apart_bytes: float = math.inf,
    ) -> DataFrame:
        """Inner-join the facts to ``details`` on ``join_key``, then apply ``func`` to each block of the other key.

        ``details`` must have one row per key, and the join key is dropped. If ``group_details`` is given, its rows
        for the block are passed as a second argument. String lists are dictionary-encoded. The facts of a hot key
        are split across several blocks.

        ``apart_bytes`` is the optional combined size of facts and details before the join. When set, each task
        joins as many blocks as fit in ``BLOCK_BYTES``, which reduces the number of tiles by the same factor.
        """
        key_idx = self.keys.index(join_key)
        cores = self.facts.sparkSession.sparkContext.defaultParallelism
        group_block_col = _BLOCKS[1 - key_idx]
        has_group_details = group_details is not None
        blocks_per_task = max(
            1,
            int(
                self.count
                * min(BLOCK_BYTES / max(apart_bytes, 1), 1 / (TASKS_PER_CORE * cores))
            ),
        )

        def join_details(
            facts: pa.Table, lookup_table: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            lookup_table = dictionary_encode_lists(
                lookup_table.drop_columns("task")
            ).sort_by(join_key)
            ids = lookup_table[join_key].to_numpy()
            values = lookup_table.drop_columns(join_key)
            for block, tile in _tiles(facts, group_block_col) if len(ids) else ():
                # Sort by join key so that repeated details are adjacent and compress well.
                order = np.argsort(tile[join_key].to_numpy(), kind="stable")
                probe_ids = tile[join_key].to_numpy()[order]
                indices = np.searchsorted(ids, probe_ids).clip(max=len(ids) - 1)
                is_match = ids[indices] == probe_ids
                left = tile.drop_columns(join_key).take(order[is_match])
                right = dictionary_encode_lists(values.take(indices[is_match]))
                if len(left):
                    joined = pa.table(
                        left.columns + right.columns,
                        left.column_names + right.column_names,
                    )
                    yield pa.record_batch({"task": [block], "tile": [packed(joined)]})

        def process_block(
            tiles: pa.Table, block_details: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            facts = pa.concat_tables(map(unpacked, tiles["tile"])).combine_chunks()
            return (
                func(facts, dictionary_encode_lists(block_details.drop_columns("task")))
                if has_group_details
                else func(facts)
            )

        sides = self.facts.withColumnRenamed(_BLOCKS[key_idx], "task"), self._copied(
            details, join_key
        )
        facts, replicated = (
            extend(side, task=f"int(task DIV {blocks_per_task})") for side in sides
        )
        facts = facts if "tile" in facts.columns else _pack_by_block(facts)
        tiles = cogroup(
            facts,
            replicated,
            math.ceil(self.count / blocks_per_task),
            [],
            join_details,
            "task int, tile binary",
        )
        group_rows = (
            self._copied(group_details, self.keys[1 - key_idx])
            if has_group_details
            else tiles.select("task").limit(0)
        )
        return cogroup(tiles, group_rows, self.count, [], process_block, schema)

    def _copied(self, details: DataFrame, key: str) -> DataFrame:
        return _assign_blocks(
            details.dropna(subset=key),
            key,
            self.hot.get(key),
            self.count,
            "explode(sequence(0L, _n - 1))",
        )


def cogroup_by_key(
    facts: DataFrame,
    details: DataFrame,
    key: str,
    hot_keys: DataFrame,
    count: int,
    func: CogroupFunction,
    schema: str,
) -> DataFrame:
    """Partition the facts into ``count`` blocks and call ``func`` with each block and its matching details.

    Facts for ``hot_keys`` are salted across several blocks by content hash, and their details are replicated to each.
    """
    details = extend(details, **{key: f"try_cast({key} AS {dict(facts.dtypes)[key]})"})
    hash_cols = ", ".join(
        column(name) for name, dtype in facts.dtypes if "<" not in dtype
    )
    salted = _assign_blocks(facts, key, hot_keys, count, f"pmod(hash({hash_cols}), _n)")
    return cogroup(
        salted,
        _assign_blocks(details, key, hot_keys, count, "explode(sequence(0L, _n - 1))"),
        count,
        [],
        func,
        schema,
    )


def packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(tile: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        tile.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return pc.list_flatten(lists).combine_chunks()


def _assign_blocks(
    rows: DataFrame, key: str, hot_keys: DataFrame | None, count: int, salt_expr: str
) -> DataFrame:
    """Add the block id as ``task``. Each key spans ``_n`` consecutive blocks, and ``salt_expr`` selects among them."""
    rows = extend(rows, _key=f"xxhash64({key})")
    rows = (
        extend(rows, _n="1L")
        if hot_keys is None
        else rows.join(broadcast(hot_keys), "_key", "left")
    )
    rows = extend(extend(rows, _n=f"least(coalesce(_n, 1), {count})"), _slice=salt_expr)
    return extend(rows, task=f"int((pmod(_key, {count}) + _slice) % {count})").drop(
        "_key", "_n", "_slice"
    )


def _pack_by_block(facts: DataFrame) -> DataFrame:
    """Serialise the facts for each ``task`` on the map side, so that Spark shuffles and sorts only a few rows."""

    def serialise_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        tasks, runs = zip(*_split(pa.Table.from_batches(buffer), "task"))
        return pa.record_batch(
            {"task": pa.array(tasks, pa.int32()), "run": list(map(packed, runs))}
        )

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, nbytes = [], 0
        for batch in filter(len, batches):
            buffer = [*buffer, batch]
            nbytes = nbytes + batch.nbytes
            if nbytes >= _RUN_BYTES:
                yield serialise_buffer(buffer)
                buffer, nbytes = [], 0
        if buffer:
            yield serialise_buffer(buffer)

    return facts.mapInArrow(serialise_partition, "task int, run binary")


def _tiles(facts: pa.Table, block_col: str) -> Iterator[tuple[int, pa.Table]]:
    """Return the tiles of one block, each paired with its block id for the other key."""
    if "tile" in facts.column_names:
        return zip(facts[block_col].to_pylist(), map(unpacked, facts["tile"]))
    if "run" in facts.column_names:
        facts = pa.concat_tables(map(unpacked, facts["run"]))
    return _split(
        facts.select(
            [
                block_col,
                *(
                    name
                    for name in facts.column_names
                    if name not in (*_BLOCKS, "task")
                ),
            ]
        ),
        block_col,
    )


def _split(rows: pa.Table, group_col: str) -> Iterator[tuple[int, pa.Table]]:
    """Group by ``group_col`` and return (value, rows) pairs, with the grouping column dropped."""
    ordered = rows.combine_chunks().sort_by(group_col)
    values, sizes = (
        array.to_numpy() for array in pc.value_counts(ordered[group_col]).flatten()
    )
    return zip(
        values.tolist(),
        map(ordered.drop_columns(group_col).slice, np.cumsum(sizes) - sizes, sizes),
    )


def dictionary_encode_lists(rows: pa.Table) -> pa.Table:
    """Dictionary-encode each string list column, pruning unused dictionary entries."""
    for index, field in enumerate(rows.schema):
        if pa.types.is_list(field.type) and not pa.types.is_primitive(
            field.type.value_type
        ):
            encoded = flatten_lists(rows[index]).dictionary_encode()
            is_used = (
                np.bincount(
                    encoded.indices.to_numpy(), minlength=len(encoded.dictionary)
                )
                > 0
            )
            codes = (np.cumsum(is_used, dtype=np.int32) - 1).take(
                encoded.indices.to_numpy()
            )
            encoded = pa.DictionaryArray.from_arrays(
                codes, encoded.dictionary.filter(is_used)
            )
            rows = rows.set_column(
                index,
                field.name,
                to_list_array(pc.list_value_length(rows[index]).to_numpy(), encoded),
            )
    return rows.combine_chunks()
