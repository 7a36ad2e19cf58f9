"""Shared input table views and job defaults."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.operators import vectors
from shelfmatch.operators.approximate.audit import Audited
from shelfmatch.operators.catalog import drop_incomplete, remaining_columns
from shelfmatch.operators.ratings import (
    repartition_by_user_item,
    aggregate_history,
    rating_rows,
    sound_ratings,
)
from shelfmatch.operators.recommender import stage_rating_history
from shelfmatch.operators.staging import Staged, stage
from shelfmatch.session import run_concurrently
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.tables import CATALOG_COLUMNS, DISCARDED_COLUMNS, read_table
from shelfmatch.sources.vector_lines import parse_lines

ENCODED_COLUMNS = remaining_columns(CATALOG_COLUMNS, DISCARDED_COLUMNS)

DEFAULT_TOP_K = 10
SMALL_TOP_K = 5

# Minimum mean-centered cosine similarity for two items to count as variants of one product.
NEAR_DUPLICATE_SCORE = 0.9999

# Target recall of approximate search relative to the exact top-k results.
RECALL = 0.9

# An incrementally updated table is compacted into one folder once it exceeds this many.
MAX_FOLDERS = 16

# Default arguments for single-request jobs.
EXAMPLE_USER = 50
EXAMPLE_ITEM = 23832
EXAMPLE_STARS = 4.0
EXAMPLE_PRODUCT = 11

# Sample ratings: bounds on the number of items sampled per user, and the random seed.
MIN_QUOTA = 100
MAX_QUOTA = 200
SEED = 42


@dataclass(frozen=True)
class ShopTables:
    """Accessors for the input tables in ``data_dir``. Vector, rating and request views exclude invalid rows."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def complete_products(self) -> DataFrame:
        return drop_incomplete(self.table("products"), CATALOG_COLUMNS)

    def checked_vectors(self) -> DataFrame:
        return vectors.validate_vectors(self.table("item_vectors"))

    def vectors(self) -> DataFrame:
        return vectors.filter_valid(self.checked_vectors())

    def centered_vectors(self) -> DataFrame:
        return vectors.mean_center(self.vectors())

    def unit_vectors(self, center: bool = True) -> DataFrame:
        return vectors.unit_vectors(self.vectors(), center)

    def parsed_export(self) -> DataFrame:
        return stage(parse_lines(self.table("vector_lines"))).df

    def rating_rows(self) -> DataFrame:
        return rating_rows(self.table("ratings"))

    def history(self) -> DataFrame:
        return aggregate_history(repartition_by_user_item(self.table("ratings")))

    def history_and_catalog(self) -> list[Staged]:
        """Stage all users' rating history and the mean-centered vectors concurrently."""
        return run_concurrently(
            self.spark,
            lambda: stage(self.history()),
            lambda: stage(self.centered_vectors()),
        )

    def requests_and_history(self) -> tuple[Staged, Staged]:
        """Stage the valid recommendation requests and the requesting users' rating history."""
        requests = stage(sound_ratings(self.table("rec_requests")).drop("requested_at"))
        return requests, stage_rating_history(self.table("ratings"), requests)


def publish_quality_report(search_result: Audited, outputs: Outputs) -> DataFrame:
    """Write an approximate search's settings and metrics to ``search_quality`` and return its result rows."""
    outputs.table("search_quality").replace(search_result.quality.as_row(outputs.spark))
    return search_result.rows
