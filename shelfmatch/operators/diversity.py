"""Diversification of neighbour lists by maximal marginal relevance (Carbonell and Goldstein, 1998)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmatch.operators.joins import lookup
from shelfmatch.operators.search.kernel import Entries, round_half_up
from shelfmatch.operators.similarity import SCORE_DECIMALS
from shelfmatch.operators.staging import Rows, stage


def diversify(
    candidates: DataFrame,
    unit_vectors: Rows,
    k: int,
    relevance: float,
    redundancy: float,
) -> DataFrame:
    """Greedily select ``k`` items from each query's small candidate set, starting with the highest score.

    Each subsequent item maximizes ``relevance`` times its score minus ``redundancy`` times its highest
    similarity to an already selected item.
    """

    def rerank(group: pa.Table) -> pa.Table:
        group = group.sort_by("item_id")
        vocabulary = pc.unique(pc.list_flatten(group["names"]))
        entries = Entries.of(group, vocabulary)
        matrix = np.zeros((len(group), len(vocabulary)))
        matrix[entries.rows, entries.codes] = entries.vals
        similarity = round_half_up(matrix @ matrix.T, SCORE_DECIMALS)
        scores = group["score"].to_numpy()
        selected = [scores.argmax()]
        while len(selected) < min(k, len(group)):
            mmr = round_half_up(
                relevance * scores - redundancy * similarity[selected].max(axis=0),
                SCORE_DECIMALS,
            )
            mmr[selected] = -np.inf
            selected.append(mmr.argmax())
        ranks = pa.array(range(1, len(selected) + 1), pa.int32())
        return (
            group.select(["query_id", "item_id", "score"])
            .take(selected)
            .add_column(1, "rank", ranks)
        )

    with_vectors = lookup(
        stage(candidates.select("query_id", "item_id", "score")),
        unit_vectors,
        "item_id",
    )
    schema = "query_id bigint, rank int, item_id bigint, score double"
    return with_vectors.groupBy("query_id").applyInArrow(rerank, schema)
