"""Feature drift between two sets of vectors."""

from pyspark.sql import DataFrame

from shelfmatch.functions.sql import extend, aggregate_by
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.ordering import with_preceding_sum
from shelfmatch.operators.similarity import SCORE_DECIMALS
from shelfmatch.operators.staging import stage


def feature_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per ``feature``, count the items that have it in ``old``, in ``new`` and in both, and those whose value changed.

    ``distance`` is the Kolmogorov-Smirnov statistic of the two value distributions, or null if one side
    lacks the feature. The cumulative sum stays distributed even for a feature that every item has.
    """
    old_maps = old.selectExpr("item_id", "map_from_arrays(names, vals) AS a")
    new_maps = new.selectExpr("item_id", "map_from_arrays(names, vals) AS b")
    zipped = "map_zip_with(coalesce(a, map()), coalesce(b, map()), (name, old, new) -> struct(old AS old, new AS new))"
    entries = old_maps.join(new_maps, "item_id", "full").selectExpr(
        f"explode({zipped}) AS (feature, x)"
    )
    # Count each entry once under its old value and once under its new value.
    unpivot_expr = "stack(2, x.old, 1, 0, x.old <> x.new, x.new, 0, 1, NULL) AS (value, is_old, is_new, changed)"
    value_counts = aggregate_by(
        entries.selectExpr("feature", unpivot_expr).filter("value IS NOT NULL"),
        ["feature", "value"],
        old="sum(is_old)",
        new="sum(is_new)",
        common="count(changed)",
        changed="count_if(changed)",
    )
    value_counts = stage(value_counts)
    count_exprs = {
        "n_old": "sum(old)",
        "n_new": "sum(new)",
        "n_both": "sum(common)",
        "n_changed": "sum(changed)",
    }
    totals = stage(aggregate_by(value_counts.df, ["feature"], **count_exprs))
    # Represent proportions as exact multiples of 1 / (n_old * n_new).
    step_expr = "CAST(old AS decimal(16)) * n_new - CAST(new AS decimal(16)) * n_old"
    cdf_steps = extend(lookup(value_counts, totals, "feature"), step=step_expr).select(
        "feature", "value", "step"
    )
    cumulative = with_preceding_sum(cdf_steps, ["feature"], "value", "step", "before")
    max_cdf_diffs = aggregate_by(
        cumulative, ["feature"], gap="double(max(abs(before + step)))"
    )
    distance_expr = f"round(try_divide(gap, double(n_old) * n_new), {SCORE_DECIMALS})"
    return extend(
        totals.df.join(max_cdf_diffs, "feature"), distance=distance_expr
    ).drop("gap")
