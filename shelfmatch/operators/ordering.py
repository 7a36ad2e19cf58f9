"""Ranking, consecutive row numbering and running totals that avoid moving a table or group to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from shelfmatch.functions.sql import extend, literal_at, aggregate_by
from shelfmatch.operators.staging import Staged, stage
from shelfmatch.session import parallelism

# The largest per-group limit that Spark applies before the shuffle by default.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def top_k(
    df: DataFrame, by: Sequence[str], order_by: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group in the given SQL order, ranked from 1.

    A hot group shuffles only ``k`` rows per task. Spark handles this for small ``k``. For large ``k``, each
    group is first salted into one bucket per task, and the result is chosen from each bucket's top ``k``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")

    def rank_and_limit(candidates: DataFrame, *keys: str) -> DataFrame:
        ranked = extend(
            candidates,
            **{
                rank_col: f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
            },
        )
        return ranked.filter(f"{rank_col} <= {k}")

    if k > _WINDOW_GROUP_LIMIT_THRESHOLD:
        salted = extend(df, _slice=f"pmod(xxhash64(*), {parallelism(df.sparkSession)})")
        df = rank_and_limit(salted, *by, "_slice").drop("_slice")
    return rank_and_limit(df, *by)


def ranked_ids(ranked: DataFrame) -> DataFrame:
    """Return the item ids of a single ranked list, in rank order."""
    return ranked.orderBy("rank").select("item_id")


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> Staged:
    """Assign consecutive row numbers in ascending order of the ``order_by`` expressions, which must form a unique key.

    Each range partition is numbered locally. Only one count per partition is collected, to compute the offsets.
    """
    ordered = _repartition_by_range(df, order_by).sortWithinPartitions(
        *map(F.expr, order_by)
    )
    staged = stage(
        extend(
            ordered,
            _range="spark_partition_id()",
            _local="monotonically_increasing_id()",
        )
    )
    partition_stats = sorted(
        aggregate_by(
            staged.df, ["_range"], size="count(*)", start="min(_local)"
        ).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    for partition_id, size, start in partition_stats:
        offsets[partition_id] = first - start
        first += size
    numbered = extend(
        staged.df, **{output_col: f"_local + {literal_at(offsets, '_range')}"}
    ).drop("_range", "_local")
    return staged.view(numbered)


def with_preceding_sum(
    df: DataFrame, by: Sequence[str], order_by: str, amount: str, output_col: str
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group. ``order_by`` must be unique per group."""
    return with_preceding_aggregates(df, by, order_by, {output_col: amount})


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    sums: Mapping[str, str],
    highest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like ``with_preceding_sum``, but for several named ``sums`` and running maxima (``highest``).

    Maxima are null in a group's first row. A large group is split into range partitions, which are
    aggregated independently and then combined with the aggregates of the preceding partitions.
    """
    aggs = {name: ("sum", expr) for name, expr in sums.items()}
    aggs |= {name: ("max", expr) for name, expr in (highest or {}).items()}
    partitioned = stage(
        extend(
            _repartition_by_range(df, [*by, order_by]), _range="spark_partition_id()"
        )
    ).df
    group_cols = ", ".join(by)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partials = aggregate_by(
        partitioned,
        [*by, "_range"],
        **{name: f"{fn}({expr})" for name, (fn, expr) in aggs.items()},
    )
    window = f"OVER (PARTITION BY {group_cols} ORDER BY _range {frame})"
    carry_exprs = (f"{fn}({name}) {window} AS {name}" for name, (fn, _) in aggs.items())
    # Only groups that cross a partition boundary have a carry-over, so there is at most one row per partition.
    carry_over = (
        partials.selectExpr(*by, "_range", *carry_exprs, f"count(*) {window} AS _n")
        .filter("_n > 0")
        .drop("_n")
    )

    def build_running_expr(name: str, fn: str, expr: str) -> str:
        local_agg = f"{fn}({expr}) OVER (PARTITION BY {group_cols}, _range ORDER BY {order_by} {frame})"
        return (
            f"coalesce({name}, 0) + coalesce({local_agg}, 0)"
            if fn == "sum"
            else f"greatest({name}, {local_agg})"
        )

    joined = partitioned.join(broadcast(carry_over), [*by, "_range"], "left")
    return extend(
        joined, **{name: build_running_expr(name, *agg) for name, agg in aggs.items()}
    ).drop("_range")


def _repartition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*map(F.expr, order_by))
