"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim their next
free slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a
shard moves little more than that shard's share of the documents.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

from shelfmatch.functions.sql import column, extend, aggregate_by
from shelfmatch.llm.rows import temp_column_name
from shelfmatch.operators.staging import row_bytes_expr, stage
from shelfmatch.sources.store import Export

DEFAULT_SLOTS = 65_537
FILE_BYTES = 128 << 20

# The lookup table is broadcast, so its size is capped. The size does not depend on the data.
MAX_SLOTS = 1 << 21


def shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def fill_slots(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard that owns each slot. The result does not depend on the order of ``shards``.

    ``slots`` must be prime, so that every stride visits all slots, and should be at least 100 times the
    number of shards. Keep it fixed when adding or removing shards.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("Give at least one shard, and no name twice.")
    if not max(2, len(shards)) <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"slots must be a prime between the number of shards and {MAX_SLOTS}, not {slots}."
        )
    owners = [None] * slots
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, slots)) for shard in sorted(shards)]
    )
    for shard, permutation in itertools.islice(round_robin, slots):
        owners[next(slot for slot in permutation if owners[slot] is None)] = shard
    return owners


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the ``slot`` to ``shard`` lookup table from literals, so that no task needs a Python worker."""
    shard_indices = {shard: str(index) for index, shard in enumerate(shards)}
    owners = split(
        lit(",".join(shard_indices[shard] for shard in fill_slots(shards, slots))), ","
    )
    table = spark.range(1, numPartitions=1).select(
        posexplode(owners).alias("slot", "owner")
    )
    return table.select(
        "slot", get(lit(list(shards)), col("owner").cast("int")).alias("shard")
    )


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    key_col: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add the ``slot`` and ``shard`` of each row's key, without a shuffle.

    Keys are hashed as strings, so their type does not matter. Equal keys map to the same shard, as do all null keys.
    The text column is not read, so text length does not matter. Existing ``slot`` and ``shard`` columns are
    overwritten, and empty input gives empty output.
    """
    slot = pmod(xxhash64(col(column(key_col)).cast("string")), lit(slots)).cast("int")
    with_slot = docs.withColumn("slot", slot).drop("shard")
    table = build_lookup_table(docs.sparkSession, shards, slots)
    return with_slot.join(broadcast(table), with_slot["slot"] == table["slot"]).drop(
        table["slot"]
    )


def write_shards(
    sharded: DataFrame, path: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write sharded rows to the Parquet partitions ``<path>/shard=<name>``, and return the data read back.

    Shard sizes are measured first. Each shard is then split by row hash into files of about ``file_bytes``
    before compression, with one task per file, so neither a hot key nor a larger corpus increases task size.
    The output is committed atomically: an interrupted run can be retried, and a later run replaces the
    output. Empty input produces a directory with no partitions.
    """
    offset_col = temp_column_name()
    n_files_col = temp_column_name()
    partition_col = temp_column_name()
    file_counts = aggregate_by(
        sharded,
        ["shard"],
        **{n_files_col: f"ceil(sum({row_bytes_expr(sharded)}) / {file_bytes})"},
    )
    # The unpartitioned window only processes one row per shard.
    with_offsets = extend(
        file_counts,
        **{offset_col: f"sum({n_files_col}) OVER (ORDER BY shard) - {n_files_col}"},
    )
    plan = stage(with_offsets, files=f"coalesce(sum({n_files_col}), 1)")
    row_hash = xxhash64(
        *(column(name) for name, dtype in sharded.dtypes if "map<" not in dtype)
    )
    assigned = sharded.join(broadcast(plan.df), "shard")
    assigned = assigned.withColumn(
        partition_col, (col(offset_col) + pmod(row_hash, col(n_files_col))).cast("int")
    )
    export = Export(
        sharded.sparkSession,
        path.rstrip("/"),
        schema=sharded.schema,
        partitionBy="shard",
    )
    export.replace(
        assigned.repartitionById(plan.figures["files"], partition_col).drop(
            offset_col, n_files_col, partition_col
        )
    )
    return export.read()


def _slot_permutation(shard: str, slots: int) -> Iterator[int]:
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (position % slots for position in itertools.count(offset, stride))
