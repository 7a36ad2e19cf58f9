"""Incrementally remove exact duplicates from document deliveries using a persistent digest index."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    unhex,
)

from shelfmatch.functions.sql import column, extend, aggregate_by, text
from shelfmatch.llm.rows import keep_selected_rows, row_key, text_of
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.staging import Staged, stage, stage_as_files
from shelfmatch.session import parallelism
from shelfmatch.sources import files

_FOLDER_PREFIX = "buckets-"
_BEST_ROW = "min(struct(-length AS shortness, row, serial))"


def text_digest(text_col: str) -> Column:
    """Return the SHA-256 of the UTF-8 text with ASCII whitespace removed. Texts with equal digests are duplicates."""
    return unhex(sha2(regexp_replace(text_of(text_col), r"[\x20\x09-\x0D]", ""), 256))


class DigestIndex:
    """Index of all ingested texts: each ``digest``, the retained row's ``keep_id``, and that row's ``delivery``.

    The index is a Parquet table under ``path``, bucketed and sorted by digest so that joins do not
    shuffle it. Later sessions can reopen it by path. Concurrent writers are not supported.
    ``buckets`` sets the bucket count of a new index and defaults to the session's parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        id_type: str = "bigint",
    ):
        stored_bucket_counts = [
            int(folder.rsplit("-", 1)[1])
            for folder in files.glob(spark, f"{path}/{_FOLDER_PREFIX}*")
        ]
        self.buckets = (
            stored_bucket_counts[0]
            if stored_bucket_counts
            else buckets or parallelism(spark)
        )
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index at {path} has {self.buckets} buckets, not {buckets}."
            )
        location = f"{path}/{_FOLDER_PREFIX}{self.buckets}"
        self._spark, self._id_type = spark, id_type
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id {id_type}, delivery string)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {text(files.qualify_path(spark, location))}"""
        )

    def read(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, using a sort-merge anti-join with one task per bucket."""
        return df.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest", "left_anti"
        )

    def ingest(
        self,
        docs: DataFrame,
        delivery: str,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Add a delivery's new texts to the index and return the deduplication result for each row.

        The columns are the id, ``keep_id``, ``group_size`` (rows with this digest in the delivery), ``kept``
        and ``digest``. A text from an earlier delivery keeps its original row. For a new text, the row with
        the most code points is kept, with ties broken by smallest id (nulls last). Exactly one of several
        identical rows is kept. Null, empty and blank texts are duplicates of each other.

        Ingestion is idempotent: rerunning a delivery under the same name returns the same results and adds
        only missing entries, so a failed job can be retried. If the delivery has changed since, each text
        still keeps one row: the previously kept row if present, otherwise the best remaining one.

        Long texts are hashed in full. No other column is read, and an empty delivery returns no rows.
        """
        results = self._take_in(docs, delivery, id_col, text_col)
        return results.selectExpr(
            f"row.id AS {column(id_col)}", "keep_id", "group_size", "kept", "digest"
        )

    def drop_copies(
        self,
        docs: DataFrame,
        delivery: str,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Like ``ingest``, but return the deduplicated rows with all their columns."""
        duplicates = self._take_in(docs, delivery, id_col, text_col).filter(
            "group_size > 1 OR NOT kept"
        )
        return keep_selected_rows(
            docs, duplicates.selectExpr("row", "kept AS wins"), id_col, text_col
        )

    def compact_into(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to ``path``, compacted to one file per bucket instead of one per bucket and delivery."""
        target = DigestIndex(self._spark, path, buckets or self.buckets, self._id_type)
        target._append(target.unseen(self.read()))
        return target

    def _take_in(
        self, docs: DataFrame, delivery: str, id_col: str, text_col: str
    ) -> DataFrame:
        """Append the delivery's new digests, then use the updated index to flag whether each ``row`` is kept."""
        digests = stage_as_files(
            docs.select(
                row_key(id_col, text_col),
                text_digest(text_col).alias("digest"),
                length(text_of(text_col)).alias("length"),
                monotonically_increasing_id().alias("serial"),
            )
        )
        groups = stage_as_files(
            aggregate_by(digests.df, ["digest"], best=_BEST_ROW, group_size="count(*)")
        )
        self._append(
            self.unseen(groups.df.select("digest", "best.row.id", lit(delivery)))
        )

        indexed = groups.df.repartition(self.buckets, "digest").join(
            self.read().hint("merge"), "digest"
        )
        group_results = stage_as_files(
            indexed.withColumn("is_new", col("delivery") == delivery).drop("delivery")
        ).df
        # Single-row groups need no join back to the input rows.
        singletons = group_results.filter("group_size = 1").select(
            "*", "best.row", "best.serial"
        )
        duplicates = lookup(
            digests,
            _prefer_previously_kept(group_results.filter("group_size > 1"), digests),
            "digest",
        ).drop("length")
        result_exprs = {
            "kept": "is_new AND serial = best.serial",
            "keep_id": "if(is_new, best.row.id, keep_id)",
        }
        return extend(singletons.unionByName(duplicates), **result_exprs)

    def _append(self, entries: DataFrame) -> None:
        entries.write.insertInto(self._table)


def _prefer_previously_kept(groups: DataFrame, digests: Staged) -> Staged:
    """Reset ``best`` to the previously kept row when a re-ingested delivery adds a higher-ranked duplicate."""
    best_changed_expr = "is_new AND NOT best.row.id <=> keep_id"
    staged = stage(groups, overtaken=f"count_if({best_changed_expr})")
    if not staged.figures["overtaken"]:
        return staged
    previously_kept = lookup(
        digests, staged.df.filter(best_changed_expr), "digest"
    ).filter("row.id <=> keep_id")
    joined = staged.df.join(
        aggregate_by(previously_kept, ["digest"], keeper=_BEST_ROW), "digest", "left"
    )
    return stage(extend(joined, best="coalesce(keeper, best)").drop("keeper"))
