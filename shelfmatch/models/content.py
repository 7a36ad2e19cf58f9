"""Predict ratings from item features alone, so that unrated items can be scored.

A global linear model is fitted across all users. Per-user models are regularised toward it, more strongly
for users with fewer ratings. Users without ratings fall back to the global model.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmatch.functions.ratings import clamp_rating
from shelfmatch.functions.sql import column, extend, text
from shelfmatch.models import ridge
from shelfmatch.operators.joins import lookup, lookup_by_group
from shelfmatch.operators.staging import stage
from shelfmatch.operators.vectors import feature_summary, to_columns
from shelfmatch.sources.store import Outputs

# Ridge penalties: the number of ratings at which a user's own data and the global model have equal weight.
INTERCEPT_PENALTY = 3.0
COEFFICIENT_PENALTY = 20.0

# Clip inputs to this many standard deviations so that outliers cannot dominate.
MAX_DEVIATIONS = 3.0

_TABLE = "content_model"


@dataclass(frozen=True)
class ContentModel:
    """Global (``shared``) and per-user ``weights``, each an intercept followed by one coefficient per feature."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    shared: list[float]
    users: DataFrame

    @classmethod
    def fit(
        cls, history: DataFrame, vectors: DataFrame, features: Sequence[str]
    ) -> "ContentModel":
        summary = feature_summary(vectors).filter(
            f"feature IN ({', '.join(map(text, features))}) AND stddev_value > 0"
        )
        stats = {
            row.feature: (row.mean_value, row.stddev_value) for row in summary.collect()
        }
        means, stddevs = map(
            list, zip(*(stats.get(name, (0.0, 1.0)) for name in features))
        )
        examples = lookup_by_group(
            history,
            _assemble_features(vectors, features, means, stddevs),
            "item_id",
            "user_id",
        )
        inputs = ridge.elements("inputs", len(features) + 1)
        equations = stage(
            ridge.normal_equations(
                examples, ["user_id"], inputs, "rating_sum", "n_ratings"
            )
        ).df
        global_weights = ridge.solve_one(
            ridge.pooled(equations, len(inputs)),
            [1e-6] + [COEFFICIENT_PENALTY] * len(features),
        )
        user_weights = ridge.with_solution(
            equations,
            [INTERCEPT_PENALTY] + [COEFFICIENT_PENALTY] * len(features),
            global_weights,
        )
        return cls(list(features), means, stddevs, global_weights, user_weights)

    def save(self, outputs: Outputs) -> None:
        """Write a single table so that all parts update together. The null ``user_id`` row holds the global model."""
        row = {
            "features": self.features,
            "means": self.means,
            "deviations": self.deviations,
            "weights": self.shared,
        }
        global_df = outputs.spark.createDataFrame(pa.Table.from_pylist([row]))
        outputs.table(_TABLE).replace(
            self.users.unionByName(global_df, allowMissingColumns=True)
        )

    @classmethod
    def load(cls, outputs: Outputs) -> "ContentModel":
        model_df = outputs.table(_TABLE).read()
        global_row = (
            model_df.filter("user_id IS NULL")
            .select("features", "means", "deviations", "weights")
            .first()
        )
        return cls(
            *global_row,
            model_df.filter("user_id IS NOT NULL").select("user_id", "weights"),
        )

    def predict(self, pairs: DataFrame, vectors: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating to each pair, dropping pairs whose item has no vector."""
        examples = lookup(
            pairs,
            _assemble_features(vectors, self.features, self.means, self.deviations),
            "item_id",
        )
        weights = [
            f"coalesce(weights[{index}], {global_weight!r}D)"
            for index, global_weight in enumerate(self.shared)
        ]
        rating = clamp_rating(
            ridge.linear(weights, ridge.elements("inputs", len(weights)))
        )
        return extend(
            lookup(examples, self.users, "user_id", "left"), predicted=rating
        ).select(*pairs.columns, "predicted")


def _assemble_features(
    vectors: DataFrame,
    features: Sequence[str],
    means: Sequence[float],
    stddevs: Sequence[float],
) -> DataFrame:
    z_scores = (
        f"coalesce(({column(name)} - {mean!r}D) / {stddev!r}D, 0)"
        for name, mean, stddev in zip(features, means, stddevs)
    )
    clipped = (
        f"least(greatest({z_score}, -{MAX_DEVIATIONS}D), {MAX_DEVIATIONS}D)"
        for z_score in z_scores
    )
    return to_columns(vectors, features).selectExpr(
        "item_id", f"array(1D, {', '.join(clipped)}) AS inputs"
    )
