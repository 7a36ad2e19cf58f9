import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfmatch.llm.exact_dedup import DigestIndex
from tests.llm.corpora import (
    make_documents,
    get_physical_plan,
    random_text,
    sorted_tuples,
)


def ingest_and_collect(index, spark, rows, batch_id):
    return sorted(
        map(
            tuple,
            index.ingest(make_documents(spark, rows), batch_id)
            .drop("digest")
            .collect(),
        )
    )


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(
    spark, tmp_path, either_plan
):
    rows = [
        (1, "ab"),
        (3, "a \tb"),
        (2, "\nab "),
        (4, "AB"),
        (5, "a\u00a0b"),
        (6, None),
        (7, ""),
        (8, " "),
    ]
    assert ingest_and_collect(
        DigestIndex(spark, str(tmp_path)), spark, rows, "first"
    ) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 8, 3, False),
        (7, 8, 3, False),
        (8, 8, 3, True),
    ]


def test_later_batches_deduplicate_against_stored_index_idempotently(spark, tmp_path):
    ingest_and_collect(
        DigestIndex(spark, str(tmp_path), buckets=3),
        spark,
        [(5, "old"), (6, "other")],
        "first",
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened_index = DigestIndex(spark, str(tmp_path))
    for _ in range(2):
        actual = ingest_and_collect(
            reopened_index, spark, [(1, "o l d"), (2, "new"), (6, "other")], "second"
        )
        assert actual == [(1, 5, 1, False), (2, 2, 1, True), (6, 6, 1, False)]
    assert reopened_index.read().count() == 3
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=4)


def test_reingesting_modified_batch_keeps_one_row_per_text(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    initial_rows = [(1, "ab"), (3, "zz")]
    ingest_and_collect(index, spark, initial_rows, "inbox")
    extended_rows = [*initial_rows, (2, "a b")]
    assert ingest_and_collect(index, spark, extended_rows, "inbox") == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
    ]
    replacement_df = make_documents(spark, [(2, "a b"), (4, "a  b"), (5, "z z")])
    assert sorted_tuples(
        index.drop_copies(replacement_df, "inbox").select("doc_id")
    ) == [(4,), (5,)]


def test_index_is_bucketed_sorted_and_not_shuffled(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    for batch_id in range(2):
        index.ingest(
            make_documents(
                spark, [(n, random_text(n + 40 * batch_id, 5)) for n in range(60)]
            ),
            str(batch_id),
        )
    plan = get_physical_plan(
        index.unseen(
            spark.range(9).selectExpr("unhex(sha2(string(id), 256)) AS digest")
        )
    )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )

    compacted = index.compact_into(str(tmp_path / "compact"))
    assert (
        sorted_tuples(compacted.read()) == sorted_tuples(index.read())
        and compacted.read().count() == 100
    )
    for name, expected_files in (("index", 6), ("compact", 3)):
        file_digests = [
            pq.read_table(path)["digest"].to_pylist()
            for path in (tmp_path / name).rglob("part-*")
        ]
        assert len(file_digests) == expected_files and all(
            digests == sorted(digests) for digests in file_digests
        )


def test_ingest_keeps_one_edge_case_row_per_digest(spark, odd_docs, odd_rows, tmp_path):
    actual = DigestIndex(spark, str(tmp_path)).ingest(odd_docs, "odd").collect()
    digests = [
        hashlib.sha256(b"".join((text or "").encode().split())).digest()
        for _, text in odd_rows
    ]
    expected = [
        (doc_id, digest, Counter(digests)[digest])
        for (doc_id, _), digest in zip(odd_rows, digests)
    ]
    assert sorted_tuples(
        (row.doc_id, row.digest, row.group_size) for row in actual
    ) == sorted_tuples(expected)
    assert sorted(row.digest for row in actual if row.kept) == sorted(set(digests))


def test_empty_batch_leaves_index_empty(spark, no_docs, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    assert index.ingest(no_docs, "empty").collect() == [] and index.read().count() == 0


def test_deduplication_keeps_one_full_row_per_new_text(
    spark, odd_docs, odd_rows, tmp_path, as_if_huge
):
    index = DigestIndex(spark, str(tmp_path))
    index.ingest(make_documents(spark, [(1, "Twowords")]), "first")
    deduplicated_df = index.drop_copies(odd_docs, "second")
    expected = {}
    for doc_id, text in sorted(
        odd_rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        expected.setdefault(
            b"".join((text or "").encode().split()), (doc_id, text, "own")
        )
    del expected[b"Twowords"]
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert sorted_tuples(
        deduplicated_df.select("doc_id", "text", "digest")
    ) == sorted_tuples(expected.values())
