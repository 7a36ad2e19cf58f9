"""Models trained on the catalog and the ratings.

All models are fitted from sums and counts, which Spark partially aggregates before the shuffle. No
single task ever collects all the examples for a user or item.
"""
