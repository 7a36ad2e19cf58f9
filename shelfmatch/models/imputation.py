"""Impute a categorical attribute from other attributes using naive Bayes.

The model is a table of counts. Subtracting a row's own label from the counts is equivalent to training
without that row, which gives leave-one-out cross-validation at no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmatch.functions.sql import column, extend, aggregate_by
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.staging import stage

# Pseudo-count for smoothing toward the class prior, which limits the influence of rare feature values.
SMOOTHING_ROWS = 10.0


def predict_labels(
    df: DataFrame, key: str, label: str, features: Sequence[str]
) -> DataFrame:
    """Return ``key`` and the ``predicted`` label for every row that has another labelled row to train on.

    ``features`` are SQL expressions; null values are ignored. ``label`` should have low cardinality.
    """
    # Prepend a constant feature to every row. Its counts give the class prior.
    values = ", ".join(f"string({feature})" for feature in ["''", *features])
    exploded = df.selectExpr(
        key, f"{column(label)} AS own", f"posexplode(array({values})) AS (clue, value)"
    )
    exploded = exploded.filter("value IS NOT NULL")
    labelled = exploded.filter("own IS NOT NULL").withColumnRenamed("own", "candidate")
    counts = stage(aggregate_by(labelled, ["clue", "value", "candidate"], n="count(*)"))
    class_counts = counts.df.filter("clue = 0").selectExpr("candidate", "n AS total")

    terms = lookup(
        lookup(exploded, counts, ["clue", "value"]),
        counts.part(class_counts),
        "candidate",
    )
    terms = extend(
        terms, n="n - int(own <=> candidate)", total="total - int(own <=> candidate)"
    ).filter("total > 0")
    n_train = "(n_labelled - int(own IS NOT NULL))"
    # Omit terms that are constant across a row's candidate labels.
    log_odds = (
        f"if(clue = 0, ln(total), log1p(n * {n_train} / total / {SMOOTHING_ROWS}D))"
    )
    terms = terms.withColumn(
        "n_labelled", class_counts.selectExpr("double(sum(total))").scalar()
    )
    scores = aggregate_by(
        terms, [key, "candidate"], score=f"sum(bigint(1e9 * {log_odds}))"
    )
    return aggregate_by(
        scores, [key], predicted="min(struct(-score, candidate)).candidate"
    )


def label_accuracy(predictions: DataFrame, label: str) -> DataFrame:
    """Compute the accuracy on labelled rows, along with the majority-class baseline."""
    labelled = predictions.filter(f"{column(label)} IS NOT NULL")
    per_label = aggregate_by(
        labelled,
        [column(label)],
        n="count(*)",
        hits=f"count_if(predicted = {column(label)})",
    )
    return aggregate_by(
        per_label,
        [],
        n_labelled="sum(n)",
        accuracy="sum(hits) / sum(n)",
        baseline_accuracy="max(n) / sum(n)",
    )
