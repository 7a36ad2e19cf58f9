"""Skew-aware equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shelfmatch.functions.sql import column, extend, aggregate_by
from shelfmatch.operators.staging import (
    Rows,
    Staged,
    as_dataframe,
    min_row_bytes,
    stage,
    estimate_task_count,
)
from shelfmatch.session import parallelism

# Row limits for a fact table to be too small to overload a task, and for its keys to go in an IN filter.
MAX_SMALL_FACT_ROWS = 250_000
MAX_IN_LIST_KEYS = 2_000

# Hot keys are split into salt buckets, each a quarter of the average number of rows per task.
SALT_BUCKETS_PER_TASK = 4
SAMPLE_ROWS_PER_SALT_BUCKET = 200

# Sample one in this many fact rows when the row count is unknown.
SAMPLE_STEP = 64


def lookup(
    facts: Rows,
    dimension: Rows,
    on: str | Sequence[str],
    how: str = "inner",
    skewed: bool = True,
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to ``dimension``, which has few rows per key.

    A side is broadcast only if its size has been measured. Otherwise the hot keys of ``facts`` are salted:
    their rows are spread across many tasks, and the matching dimension rows are replicated to each.
    Pass ``skewed=False`` to skip hot key detection when the keys cannot be skewed.
    ``how`` is inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    keys = [on] if isinstance(on, str) else list(on)
    if is_small_fact_table(facts):
        return _join_small_facts(facts, dimension, keys, how)
    dimension = stage(dimension)
    if dimension.is_small:
        return as_dataframe(facts).join(broadcast(dimension.df), keys, how)
    if not skewed:
        return as_dataframe(facts).join(dimension.df.hint("merge"), keys, how)
    return salted_join(facts, dimension.df, keys, how, dimension.nbytes)


def is_small_fact_table(facts: Rows) -> bool:
    """Return whether ``facts`` is known to be small enough for ``lookup`` to avoid shuffling the dimension table."""
    return (
        isinstance(facts, Staged)
        and facts.rows <= MAX_SMALL_FACT_ROWS
        and facts.is_small
    )


def lookup_by_group(facts: Rows, dimension: Rows, on: str, group_col: str) -> DataFrame:
    """Run an inner ``lookup`` in preparation for a wide aggregation on another fact column.

    A shuffle join scatters each group, so every task would hold partial aggregates for nearly all groups.
    To avoid this, the joined rows are repartitioned by ``group_col``, with hot groups salted.
    """
    dimension = stage(dimension)
    joined = lookup(facts, dimension, on)
    key_hash = f"xxhash64({column(group_col)})"
    if dimension.is_small:
        return joined
    hot_keys = _hot_keys(as_dataframe(facts).selectExpr(f"{key_hash} AS _key"))
    salted = extend(joined, _key=key_hash).join(broadcast(hot_keys), "_key", "left")
    salted = extend(
        salted, _slice=f"pmod(xxhash64({column(on)}), coalesce(_n, 1))"
    ).drop("_key", "_n")
    return salted.repartition(column(group_col), "_slice").drop("_slice")


def filter_by_keys(
    df: DataFrame, key_rows: Staged, key: str, skewed: bool = True
) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``key_rows``.

    A short list of ids becomes an IN filter. Unlike a join, the filter is pushed down to the scan,
    which can skip whole row groups and avoid downstream work on non-matching rows.
    """
    ids = key_rows.df.select(column(key))
    if not _fits_in_list(key_rows, [key]):
        return lookup(df, key_rows.part(ids.distinct()), key, "left_semi", skewed)
    in_list = ", ".join(
        f"{value}L" for value in ids.toArrow()[0].drop_null().unique().to_pylist()
    )
    return df.filter(f"{column(key)} IN ({in_list or 'NULL'})")


def _fits_in_list(staged: Staged, keys: list[str]) -> bool:
    return (
        staged.rows <= MAX_IN_LIST_KEYS
        and staged.is_small
        and [dict(staged.df.dtypes)[key] for key in keys] == ["bigint"]
    )


def _join_small_facts(
    facts: Staged, dimension: Rows, keys: list[str], how: str
) -> DataFrame:
    """Join a small fact table without shuffling unmatched dimension rows."""
    if (
        isinstance(dimension, Staged)
        and dimension.is_small
        and (how != "inner" or dimension.nbytes <= facts.nbytes)
    ):
        return facts.df.join(broadcast(dimension.df), keys, how)
    dimension = as_dataframe(dimension)
    if _fits_in_list(facts, keys):
        dimension = filter_by_keys(dimension, facts, keys[0])
    elif how != "inner":
        dimension = dimension.join(
            broadcast(facts.df.select(*map(column, keys))), keys, "left_semi"
        )
    return (broadcast(facts.df) if how == "inner" else facts.df).join(
        dimension, keys, how
    )


def salted_join(
    facts: Rows,
    dimension: DataFrame,
    keys: list[str],
    how: str = "inner",
    dim_bytes: int | None = None,
) -> DataFrame:
    """Run a sort-merge join with hot keys salted, as ``lookup`` does for a large dimension table.

    Call this directly when the dimension table grows with the fact table. If both sizes are known, the join
    gets enough partitions to sort without spilling. The size of an unmeasured fact table is estimated from
    the sample used to detect hot keys.
    """
    key_hash = f"xxhash64({', '.join(map(column, keys))})"
    if isinstance(facts, Staged):
        tasks = (
            estimate_task_count(facts.df, facts.nbytes + dim_bytes)
            if dim_bytes
            else None
        )
        hot_keys = frequent_keys(facts, keys, tasks)
    else:
        counts = _sample_key_counts(
            facts.selectExpr(f"{key_hash} AS _key"), SAMPLE_STEP
        )
        tasks = (
            _estimate_partitions(
                facts, SAMPLE_STEP * counts.figures["total"], dim_bytes
            )
            if dim_bytes
            else None
        )
        hot_keys = _compute_salt_counts(counts, SAMPLE_STEP, tasks)
    # Salts must be deterministic across task retries. Staged rows have a stable order. Other rows are salted
    # by content and partition id, so a salt bucket receives duplicate rows only from its share of the partitions.
    if isinstance(facts, Staged):
        row_hash = "xxhash64(monotonically_increasing_id())"
    else:
        hashable_cols = ", ".join(
            column(name) for name, dtype in facts.dtypes if "map<" not in dtype
        )
        row_hash = f"shiftright(xxhash64({hashable_cols}), 1) + spark_partition_id()"
    hashed_facts = extend(as_dataframe(facts), _key=key_hash, _ticket=row_hash)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return extend(
            df.join(broadcast(hot_keys), "_key", "left"), _salt=salt_expr
        ).drop("_key", "_ticket", "_n")

    salted = add_salt(hashed_facts, "pmod(_ticket, coalesce(_n, 1))")
    replicated = add_salt(
        extend(dimension, _key=key_hash), "explode(sequence(0L, coalesce(_n, 1) - 1))"
    )
    if tasks:
        salted, replicated = (
            side.repartition(tasks, *map(column, keys), "_salt")
            for side in (salted, replicated)
        )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def frequent_keys(facts: Rows, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Return the hash ``_key`` and salt bucket count ``_n`` of each hot key, for the given number of tasks."""
    hashes = as_dataframe(facts).selectExpr(
        f"xxhash64({', '.join(map(column, keys))}) AS _key"
    )
    if not isinstance(facts, Staged):
        return _hot_keys(hashes, tasks=tasks)
    if (tasks, *keys) not in facts.hot_keys:
        facts.hot_keys[tasks, *keys] = _hot_keys(hashes, facts.rows, tasks)
    return facts.hot_keys[tasks, *keys]


def _hot_keys(
    hashes: DataFrame, n_rows: int | None = None, tasks: int | None = None
) -> DataFrame:
    step = (
        SAMPLE_STEP
        if n_rows is None
        else max(
            1,
            n_rows
            // (_total_salt_buckets(hashes, tasks) * SAMPLE_ROWS_PER_SALT_BUCKET),
        )
    )
    return _compute_salt_counts(_sample_key_counts(hashes, step), step, tasks)


def _sample_key_counts(hashes: DataFrame, step: int) -> Staged:
    return stage(
        aggregate_by(hashes.sample(1 / step, seed=0), ["_key"], n="count(*)"),
        total="coalesce(sum(n), 0)",
    )


def _compute_salt_counts(counts: Staged, step: int, tasks: int | None) -> DataFrame:
    """Return each ``_key`` that needs more than one salt bucket, with its bucket count ``_n``.

    The result has fewer rows than the total number of salt buckets.
    """
    bucket_size = max(
        counts.figures["total"] / _total_salt_buckets(counts.df, tasks),
        SAMPLE_ROWS_PER_SALT_BUCKET / step,
    )
    return counts.df.selectExpr("_key", f"ceil(n / {bucket_size}D) AS _n").filter(
        "_n > 1"
    )


def _total_salt_buckets(df: DataFrame, tasks: int | None) -> int:
    return SALT_BUCKETS_PER_TASK * (tasks or parallelism(df.sparkSession))


def _estimate_partitions(facts: DataFrame, n_rows: int, dim_bytes: int) -> int | None:
    """Estimate the join's partition count, or return None if it does not exceed the session setting.

    The estimate is too low for wide fact rows, so it is only used to increase the partition count.
    """
    tasks = estimate_task_count(facts, n_rows * min_row_bytes(facts) + dim_bytes)
    return (
        tasks
        if tasks
        and tasks > int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else None
    )
