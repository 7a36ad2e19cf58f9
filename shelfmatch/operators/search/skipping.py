"""Answer one query from the few stored cells of a catalog that can hold its best items.

A cell's extent is the range of each feature over its members. Joined to a query, the extents give every cell
a score that none of its members exceeds. The most promising cells are ranked first, and the last score of
that list rules out every cell that cannot reach it. So the cells decide what is read and never the result.
A request needs no Python workers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfmatch.functions.sql import INFINITY, extend, aggregate_by
from shelfmatch.operators.joins import filter_by_keys, lookup
from shelfmatch.operators.search.cells import Cells
from shelfmatch.operators.staging import Staged, stage
from shelfmatch.operators.vectors import explode_features

INITIAL_PROBE_CELLS = 2

# If the scouted cells cannot fill the list, so many times more are scouted.
PROBE_GROWTH_FACTOR = 16

# Floating point cannot move a sum by more than this share of its terms' magnitudes.
_NOISE_TOLERANCE = 1e-10

Step = Callable[[DataFrame], DataFrame]


class StoredCells(NamedTuple):
    """Vectors with their ``cell``, and the cells' extents. With ``unit_length``, those are extents of directions."""

    members: DataFrame
    extents: DataFrame
    unit_length: bool

    def search(self, query: Staged, best_of: Step, k: int, digits: int) -> DataFrame:
        """What ``best_of`` would return for all members, from only the cells that matter.

        ``query`` has one ``value`` per ``feature``. ``best_of`` lists the ``k`` best of some members by ``rank``
        and ``score``, which is their product with the query rounded to ``digits``. It may leave out any members,
        and must leave out those that share no feature with the query.
        """
        cells = stage(self.ceilings(query))
        scouted = INITIAL_PROBE_CELLS
        floor = None
        while floor is None and scouted < cells.rows:
            foremost = stage(cells.df.orderBy(desc("ceiling"), "cell").limit(scouted))
            last = best_of(self._members_of(foremost)).filter(f"rank = {k}")
            # NaN ranks above all numbers, and only a cell without a finite ceiling can hold one.
            floor = last.selectExpr(f"min(least(score, {INFINITY}))").first()[0]
            scouted *= PROBE_GROWTH_FACTOR
        if floor is not None:
            cells = stage(cells.df.filter(col("ceiling") >= floor - 10.0**-digits))
        return best_of(self._members_of(cells))

    def ceilings(self, query: Staged) -> DataFrame:
        """For each ``cell`` that shares a feature with the query, a ``ceiling`` on the products of its members."""
        bounds = aggregate_by(
            lookup(
                query.view(query.df.select("feature", "value")), self.extents, "feature"
            ),
            ["cell"],
            best_corner="sum(greatest(value * low, value * high))",
            magnitude="sum(abs(value) * greatest(-low, high))",
            # Unit vectors have q.x = 1 - |q - x|^2 / 2, and no member is nearer to q than its cell is.
            by_distance="(1 + sum(value * value - pow(greatest(low - value, value - high, 0), 2))) / 2",
        )
        if self.unit_length:
            return bounds.selectExpr(
                "cell",
                f"least(best_corner, by_distance) + {_NOISE_TOLERANCE}D AS ceiling",
            )
        return bounds.selectExpr(
            "cell", f"best_corner + {_NOISE_TOLERANCE}D * magnitude AS ceiling"
        )

    def _members_of(self, cells: Staged) -> DataFrame:
        return filter_by_keys(self.members, cells, "cell").drop("cell")


def assign_cells(vectors: DataFrame, to_unit: Step | None = None) -> DataFrame:
    """Add a ``cell`` that nearby vectors share, or with ``to_unit`` those of a like direction."""
    targets = vectors.selectExpr(
        "item_id AS target_id", "names", "vals", "vals AS original", "0D AS scope"
    )
    _, placed = Cells.build(stage(_maybe_normalize(targets, to_unit)))
    return placed.df.selectExpr(
        "xxhash64(cell) AS cell", "target_id AS item_id", "names", "original AS vals"
    )


def cell_extents(members: DataFrame, to_unit: Step | None = None) -> DataFrame:
    """The ``low`` and ``high`` of each ``feature`` in each ``cell``. A member that lacks a feature counts as 0."""
    entries = explode_features(_maybe_normalize(members, to_unit))
    ranges = aggregate_by(
        entries, ["cell", "feature"], n="count(*)", low="min(value)", high="max(value)"
    )
    sized = lookup(
        ranges, aggregate_by(members, ["cell"], size="count(*)"), "cell", skewed=False
    )
    return sized.selectExpr(
        "cell",
        "feature",
        "if(n < size, least(low, 0), low) AS low",
        "if(n < size, greatest(high, 0), high) AS high",
    )


def _maybe_normalize(vectors: DataFrame, to_unit: Step | None) -> DataFrame:
    return to_unit(vectors) if to_unit else vectors
