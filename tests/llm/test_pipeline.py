import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("vocabularies")

QUESTION = random_text(5000, 20, "bb")
FOOTER = random_text(5001, 8)


def write_folder(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path, plain_encoding):
    clean_rows = [
        (n, random_text(n, 80, lang), lang) for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    footer_rows = [
        (100 + n, f"{random_text(100 + n, 80)}\n{FOOTER}", "aa") for n in range(3)
    ]
    rejected_rows = [
        (200, random_text(1, 80, "zz"), None),
        (201, None, "aa"),
        (202, "1 2 3", "bb"),
    ]
    original = random_text(300, 3000)
    near_duplicate_rows = [
        (300, original, None),
        (301, f"{original} kato", "aa"),
        (302, clean_rows[0][1].upper(), "aa"),
    ]
    contaminated_rows = [(400, f"{random_text(400, 60, 'bb')} {QUESTION}", "bb")]
    rows = [
        *clean_rows,
        *footer_rows,
        *rejected_rows,
        *near_duplicate_rows,
        *contaminated_rows,
    ]
    result_df = corpus_pipeline.run(
        spark,
        write_folder(spark, tmp_path, make_documents(spark, rows)),
        f"{tmp_path}/out",
    )

    remaining_ids = {row[0] for row in rows}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{200, 201, 202}, set(), {301, 302}, {400}]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        rows_by_id, remaining_ids = {
            row.doc_id: row for row in stage_df.collect()
        }, remaining_ids - dropped_ids
        assert (
            rows_by_id.keys() == remaining_ids
            and stage_df.dtypes == make_documents(spark, []).dtypes
        )
    assert [FOOTER in rows_by_id[doc_id].text for doc_id in (100, 101, 102)] == [
        False,
        False,
        True,
    ]
    assert (
        all(row.n_chars == len(row.text) for row in rows_by_id.values())
        and rows_by_id[300].lang == "aa"
    )
    expected = {
        doc_id: (len(plain_encoding.encode_ordinary(row.text)), True)
        for doc_id, row in rows_by_id.items()
    }
    assert {
        row.doc_id: (row.n_tokens, row.lossless) for row in result_df.collect()
    } == expected


@pytest.mark.parametrize("index, rows_lost", list(enumerate([7, 0, 6, 0, 0])))
def test_each_stage_handles_edge_case_rows(spark, odd_rows, tmp_path, index, rows_lost):
    docs_df = with_conflicting_columns(make_documents(spark, odd_rows))
    _, run_stage = corpus_pipeline.STAGES[index]
    assert (
        len(run_stage(spark, docs_df, write_folder(spark, tmp_path, docs_df)).collect())
        == len(odd_rows) - rows_lost
    )


def test_empty_corpus_returns_empty_result(spark, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, no_docs)).collect()
        == []
    )


def test_restart_reruns_only_incomplete_or_stale_stages(
    spark, tmp_path, monkeypatch, stopped_at
):
    executed_stages = []

    def make_drop_stage(doc_id):
        def run_stage(spark, docs_df, sf_dir):
            executed_stages.append(doc_id)
            return docs_df.filter(f"doc_id <> {doc_id}")

        return f"drop{doc_id}", run_stage

    def run_and_collect_ids():
        return sorted_tuples(
            corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").select("doc_id")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    data_dir = write_folder(
        spark, tmp_path, make_documents(spark, [(1, "a"), (2, "b"), (3, "c")])
    )
    with stopped_at(tmp_path / "out/_pending/drop2"):
        run_and_collect_ids()
    assert run_and_collect_ids() == [(3,)] and executed_stages == [1, 2, 2]
    make_documents(spark, [(4, "d")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    assert run_and_collect_ids() == [(3,), (4,)] and executed_stages == [1, 2, 2, 1, 2]
