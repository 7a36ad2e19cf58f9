"""Point-in-time features for rating events, for building training tables without data leakage.

An event's history is all stored ratings plus the events received strictly before it. Counts, means and the
profiles of heavy users are computed as running totals over time ranges, which spreads hot keys (such as a guest
account or a bestseller) across tasks. A short timeline is replayed in a single task, which avoids shuffling a
row per event and feature.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.ordering import with_preceding_aggregates
from shelfmatch.operators.profiles import (
    LOG_ABS,
    SIGN,
    TERMS,
    merge_terms,
    profile_terms,
)
from shelfmatch.operators.ratings import USER_ITEM_KEY, rating_rows
from shelfmatch.operators.recommender import ROUND_DIGITS
from shelfmatch.operators.search.kernel import Entries
from shelfmatch.operators.search.lanes import cogroup
from shelfmatch.operators.staging import Staged, stage
from shelfmatch.operators.vectors import explode_features
from shelfmatch.session import run_concurrently, parallelism

# Users with more events than this are treated as heavy users.
SHORT_TIMELINE_THRESHOLD = 128

_TASK_BYTES = 32 << 20
_USER_STEP_KEYS = ["user_id", "step"]


def point_in_time_examples(
    events: Staged, history: Staged, vectors: Staged, common: Sequence[str] = ()
) -> DataFrame:
    """Enrich valid, deduplicated events with the count and mean of the user's and the item's prior ratings.

    ``seen`` is true if the user had already rated the item. ``score`` is the item's score under the user's product
    profile as of the event, or null if there is no profile, vector or shared feature.
    """
    user_stats, item_stats = run_concurrently(
        events.df.sparkSession,
        lambda: _aggregate_prior_ratings(events, history, "user"),
        lambda: _aggregate_prior_ratings(events, history, "item"),
    )
    with_user_stats = stage(lookup(events, user_stats, ["user_id", "received_at"]))
    all_ratings = history.df.selectExpr(
        *USER_ITEM_KEY, "true AS is_stored"
    ).unionByName(events.df, allowMissingColumns=True)
    first_seen = aggregate_by(
        all_ratings,
        USER_ITEM_KEY,
        is_stored="count(is_stored) > 0",
        first_at="min(received_at)",
    )
    enriched = lookup(
        with_user_stats, item_stats.drop("step"), ["item_id", "received_at"]
    )
    enriched = lookup(
        enriched, first_seen.filter("first_at IS NOT NULL"), USER_ITEM_KEY
    )
    return lookup(
        enriched,
        _score_events(with_user_stats, history, vectors, common),
        "event_id",
        "left",
        skewed=False,
    ).selectExpr(
        "event_id",
        *USER_ITEM_KEY,
        "rating",
        "n_user_ratings",
        "user_mean",
        "n_item_ratings",
        "item_mean",
        "is_stored OR first_at < received_at AS seen",
        "score",
    )


def max_over_intervals(intervals: DataFrame, user_steps: DataFrame) -> DataFrame:
    """For each ``user_id`` and ``step``, return the max ``value`` of the ``[first, last]`` intervals containing it.

    Intervals are never exploded into steps. As in a segment tree, an interval covers at most two aligned blocks of
    each power-of-two length, and a step falls in one block of each length up to the user's ``last_step``.
    """
    deduplicated = aggregate_by(
        intervals, ["user_id", "first", "last"], value="max(value)"
    )
    levels = extend(
        deduplicated, level="explode(sequence(0, length(bin(last - first + 1)) - 1))"
    )
    block_ranges = extend(
        levels, low="-shiftright(-first, level)", high="shiftright(last + 1, level) - 1"
    )
    covered_blocks = extend(
        block_ranges.filter("low <= high"), block="explode(array(low, high))"
    )
    block_maxima = aggregate_by(
        covered_blocks, ["user_id", "level", "block"], value="max(value)"
    )
    step_levels = extend(
        user_steps, level="explode(sequence(0, length(bin(last_step + 1)) - 1))"
    )
    matched = extend(step_levels, block="shiftright(step, level)").join(
        block_maxima, ["user_id", "level", "block"]
    )
    return aggregate_by(matched, _USER_STEP_KEYS, peak="max(value)")


def _aggregate_prior_ratings(events: Staged, history: Staged, entity: str) -> DataFrame:
    """Aggregate each user's or item's ratings before each arrival time, and number those times as ``step``."""
    key = f"{entity}_id"
    group_keys = [f"{entity}_id", "received_at"]
    incoming = aggregate_by(events.df, group_keys, n="count(*)", stars="sum(rating)")
    # Stored ratings have a null timestamp, so they sort first.
    stored = aggregate_by(
        history.df, [key], n="sum(n_ratings)", stars="sum(rating_sum)"
    )
    sum_exprs = {
        "n_before": "n",
        "stars_before": "stars",
        "step": "int(received_at IS NOT NULL)",
    }
    totals = with_preceding_aggregates(
        incoming.unionByName(stored, allowMissingColumns=True),
        [key],
        "received_at",
        sum_exprs,
    )
    return totals.filter("received_at IS NOT NULL").selectExpr(
        *group_keys,
        "step",
        f"n_before AS n_{entity}_ratings",
        f"try_divide(stars_before, n_before) AS {entity}_mean",
    )


def _score_events(
    events: Staged, history: Staged, vectors: Staged, common: Sequence[str]
) -> DataFrame:
    events = events.view(events.df.select("event_id", *USER_ITEM_KEY, "rating", "step"))
    last_steps = stage(
        aggregate_by(events.df, ["user_id"], last_step="max(step)", n_events="count(*)")
    )
    stored = stage(
        profile_terms(
            lookup(history, last_steps, "user_id", "left_semi"), vectors, common=common
        )
    )
    heavy_users = stage(
        last_steps.df.filter(f"n_events > {SHORT_TIMELINE_THRESHOLD}").drop("n_events")
    )

    estimated_bytes = stored.nbytes + events.rows * vectors.nbytes / max(
        vectors.rows, 1
    )
    tasks = max(
        parallelism(events.df.sparkSession), math.ceil(estimated_bytes / _TASK_BYTES)
    )
    user_events, user_terms = (
        lookup(side, heavy_users, "user_id", "left_anti") for side in (events, stored)
    )
    sides = lookup(user_events, vectors, "item_id"), user_terms
    sides = (extend(side, task=f"pmod(xxhash64(user_id), {tasks})") for side in sides)
    dots = cogroup(
        *sides, tasks, [], _replay_dot_products, "event_id bigint, dot double"
    )
    if heavy_users.rows:
        user_events, user_terms = (
            lookup(side, heavy_users, "user_id", "left_semi")
            for side in (events, stored)
        )
        dots = dots.unionByName(
            _running_dot_products(
                stage(user_events), extend(user_terms, step="-1L"), heavy_users, vectors
            )
        )
    return dots.selectExpr("event_id", f"round(dot, {ROUND_DIGITS}) AS score")


def _replay_dot_products(
    events: pa.Table, stored: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Compute the dot product of each event's vector with the user's profile, initialized from the ``stored`` terms.

    Each term consists of a factor count, a negative factor count and a log magnitude (-inf if any factor is zero).
    """
    events = events.sort_by(
        [(name, "ascending") for name in (*_USER_STEP_KEYS, "event_id")]
    )
    stored, vocabulary = stored.sort_by("user_id"), pc.unique(
        pc.list_flatten(events["names"])
    )
    entries = Entries.of(events, vocabulary)
    codes = pc.index_in(stored["feature"], vocabulary).fill_null(-1).to_numpy()
    initial_terms = np.column_stack(
        [stored[name].to_numpy() for name in ("n_factors", "n_negative", "log_sum")]
    )
    initial_terms[stored["n_zero"].to_numpy() > 0, 2] = -np.inf
    with np.errstate(divide="ignore"):
        log_factors = (
            np.log(np.abs(entries.vals))
            + np.log(events["rating"].to_numpy())[entries.rows]
        )
    deltas = np.column_stack([np.ones_like(log_factors), entries.vals < 0, log_factors])

    users, user_offsets, counts = np.unique(
        events["user_id"].to_numpy(), return_index=True, return_counts=True
    )
    stored_starts, stored_ends = (
        np.searchsorted(stored["user_id"].to_numpy(), users, side)
        for side in ("left", "right")
    )
    entry_offsets = np.searchsorted(entries.rows, np.arange(len(events) + 1))
    steps = events["step"].to_numpy()
    prior_terms = np.empty_like(deltas)
    max_log = np.empty_like(log_factors)
    for start, end, stored_slice in zip(
        user_offsets, user_offsets + counts, map(slice, stored_starts, stored_ends)
    ):
        entry_slice = slice(entry_offsets[start], entry_offsets[end])
        rows, (features, columns) = entries.rows[entry_slice] - start, np.unique(
            entries.codes[entry_slice], return_inverse=True
        )
        positions = np.minimum(
            np.searchsorted(features, codes[stored_slice]), len(features) - 1
        )
        is_updated = features[positions] == codes[stored_slice]
        terms = np.zeros((end - start + 1, len(features), 3))
        terms[0, positions[is_updated]], terms[rows + 1, columns] = (
            initial_terms[stored_slice][is_updated],
            deltas[entry_slice],
        )
        # Events with the same timestamp all use the totals from before that timestamp.
        totals = terms.cumsum(axis=0)
        prior_rows = np.searchsorted(steps[start:end], steps[start:end])[rows]
        # A feature with no factors is not in the profile yet, so its weight is zero.
        totals[totals[..., 0] == 0, 2] = -np.inf
        unchanged_max_log = initial_terms[stored_slice][~is_updated, 2].max(
            initial=-np.inf
        )
        prior_terms[entry_slice], max_log[entry_slice] = (
            totals[prior_rows, columns],
            totals[..., 2].max(axis=1, initial=unchanged_max_log)[prior_rows],
        )

    n_factors, n_negative, log_abs = prior_terms.T
    weights = (1 - 2 * (n_negative % 2)) * np.exp(
        log_abs - np.where(max_log == -np.inf, 0, max_log)
    )
    dots, n_shared_factors = (
        np.bincount(entries.rows, values, len(events))
        for values in (entries.vals * weights, n_factors)
    )
    yield pa.record_batch(
        {
            "event_id": events["event_id"].to_numpy()[n_shared_factors > 0],
            "dot": dots[n_shared_factors > 0],
        }
    )


def _running_dot_products(
    events: Staged, stored: DataFrame, last_steps: Staged, vectors: Staged
) -> DataFrame:
    """Compute the same dot products as ``_replay_dot_products``, for timelines of any length."""
    deltas = stage(
        stored.unionByName(
            profile_terms(rating_rows(events.df), vectors, keys=_USER_STEP_KEYS)
        )
    )
    # Add a row per feature at the user's last step. Each row then gives the terms in effect since the previous row.
    end_rows = lookup(
        deltas.df.select("user_id", "feature").distinct(),
        last_steps,
        "user_id",
        skewed=False,
    )
    rows = merge_terms(
        deltas.df.unionByName(end_rows.withColumnRenamed("last_step", "step"), True),
        _USER_STEP_KEYS,
    )
    sum_exprs = {f"{name}_before": name for name in TERMS["product"]}
    prior_terms = with_preceding_aggregates(
        rows, ["user_id", "feature"], "step", sum_exprs, highest={"changed_at": "step"}
    )
    term_exprs = (f"{total_col} AS {name}" for total_col, name in sum_exprs.items())
    states = stage(
        prior_terms.filter("changed_at IS NOT NULL").selectExpr(
            *_USER_STEP_KEYS, "feature", "changed_at", *term_exprs
        )
    )

    # Weights are scaled by the largest magnitude at each step, which may belong to a feature last updated much earlier.
    intervals = states.df.selectExpr(
        "user_id", "changed_at + 1 AS first", "step AS last", f"{LOG_ABS} AS value"
    )
    user_steps = lookup(
        events.df.select(_USER_STEP_KEYS).distinct(), last_steps, "user_id"
    )
    with_max_log = lookup(
        events.view(events.df.select("event_id", "item_id", *_USER_STEP_KEYS)),
        max_over_intervals(intervals, user_steps),
        _USER_STEP_KEYS,
    )
    shared_features = lookup(
        explode_features(lookup(with_max_log, vectors, "item_id")),
        states,
        [*_USER_STEP_KEYS, "feature"],
    )
    weight_expr = f"coalesce(({SIGN}) * exp({LOG_ABS} - peak), 0)"
    return aggregate_by(
        shared_features, ["event_id"], dot=f"sum(value * {weight_expr})"
    )
