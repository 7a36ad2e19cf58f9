from shelfmatch.llm.rows import join_results, row_key, split_by_bloom_filter
from shelfmatch.operators.staging import stage
from tests.llm.corpora import get_physical_plan, sorted_tuples


def test_non_broadcast_join_shuffles_few_unmatched_rows(spark, as_if_huge):
    docs_df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS doc_id", "string(id) AS text"
    )
    staged_results = stage(
        docs_df.filter("text LIKE '%0'").select(
            row_key("doc_id", "text"), docs_df.text.alias("verdict")
        )
    )
    candidates_df, _ = split_by_bloom_filter(
        docs_df.select(row_key("doc_id", "text")), "row", staged_results
    )
    assert staged_results.rows <= candidates_df.count() < 1.1 * staged_results.rows

    joined_df, _ = join_results(docs_df, staged_results, "doc_id", "text")
    assert (
        get_physical_plan(joined_df).count("SortMergeJoin") == 1
        and get_physical_plan(joined_df).count("Range") == 2
    )
    assert sorted_tuples(joined_df) == sorted_tuples(
        (n or None, str(n), None if n % 10 else str(n)) for n in range(20_000)
    )
