"""Exact maximum inner product search between two tables of sparse vectors.

Cosine similarity and profile scores are both dot products, so one operator handles both. It never
cross joins queries with targets, and has four execution strategies:

* ``products_with_one`` scores a single query against each target row, without Python workers. If the
  targets are stored by cell, data skipping avoids reading most of them (see ``skipping``).
* ``dot_products`` joins on the feature name. It suits vectors too wide for one row.
* A batch of queries whose measured size is small is broadcast, and the targets are scanned without a shuffle.
* Otherwise, queries are routed to the cells of the target space that may contain a
  match (see ``cells``), and then to the candidate leaves within each cell (see ``leaves``).
"""

from shelfmatch.operators.search.kernel import Criteria
from shelfmatch.operators.search.matching import (
    dot_products,
    find_matches,
    products_with_one,
)

__all__ = ["Criteria", "dot_products", "find_matches", "products_with_one"]
