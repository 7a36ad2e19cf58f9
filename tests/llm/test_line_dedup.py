import random
from collections import defaultdict

import pytest

from shelfmatch.llm import line_dedup
from shelfmatch.operators.staging import stage
from tests.llm.corpora import (
    make_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)


def brute_force(rows, min_chars, min_docs, select_doc_id):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        k: select_doc_id(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(k) >= min_chars and len(ids) >= min_docs
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture(scope="module")
def rows(odd_rows):
    rng = random.Random(0)
    line_pool = [random_text(n, 8) for n in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
        "short line",
        "",
    ] * 4

    def sample_line():
        text = rng.choice(line_pool)
        return rng.choice([text, text, text.upper(), f" \t{text}\r", f"{text}\u00a0"])

    generated_rows = [
        (n, "\n".join(sample_line() for _ in range(rng.randint(1, 6))))
        for n in range(150)
    ]
    footer = "A footer that a third of all pages carry"
    generated_rows += [
        (200 + n, f"{random_text(900 + n, 9)}\n{footer}\n{footer}") for n in range(80)
    ]
    return [
        *generated_rows,
        *odd_rows,
        generated_rows[3],
        generated_rows[3],
        (None, footer),
        (200, footer),
    ]


def result(spark, rows, **options):
    cleaned_df = line_dedup.drop_repeated_lines(
        with_conflicting_columns(make_documents(spark, rows)), **options
    )
    return sorted_tuples(cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"))


def test_keeps_duplicate_line_in_last_document(spark, rows, either_plan):
    assert result(spark, rows, keep="last") == sorted_tuples(
        brute_force(rows, 20, 3, max)
    )


def test_keeps_duplicate_line_in_first_document_with_minimum_thresholds(spark, rows):
    assert result(spark, rows, min_chars=0, min_docs=2) == sorted_tuples(
        brute_force(rows, 0, 2, min)
    )


def test_saturated_filter_does_not_affect_result(spark, rows):
    assert result(spark, rows, filter_bytes=8) == sorted_tuples(
        brute_force(rows, 20, 3, min)
    )


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    unique_rows = [
        (n, "\n".join(f"line {k} of the document number {n}" for k in range(100)))
        for n in range(100)
    ]
    duplicate_rows = [
        (1000 + n, f"line {n} of the document number {n}") for n in range(100)
    ]
    candidates_df = line_dedup.find_candidate_duplicates(
        stage(
            line_dedup.line_digests(
                make_documents(spark, unique_rows + duplicate_rows), 20
            )
        )
    )
    actual = set(map(tuple, candidates_df.select("row.id", "line_no").collect()))
    assert actual >= {(n, n) for n in range(100)} | {(1000 + n, 0) for n in range(100)}
    assert len(actual) < 400


def test_empty_input_returns_empty_result(no_docs):
    assert line_dedup.drop_repeated_lines(no_docs).collect() == []
