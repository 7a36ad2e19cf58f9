"""Approximate searches that trade a measured loss of recall for a bounded cost per query.

* ``buckets`` assigns vectors to centroids, so that a query probes only the most promising buckets.
* ``quantized`` estimates the largest inner products from product-quantised codes in those buckets.
* ``descent`` refines neighbour lists by exploring neighbours of neighbours (NN-descent).
* ``postings`` finds similar sparse vectors in an inverted index.

These modules only generate candidates; ``rescoring`` computes their exact scores. The per-query budget
is adaptive: ``audit`` increases it until the results for a sample are provably close to the exact ones,
and otherwise falls back to exact search.
"""
