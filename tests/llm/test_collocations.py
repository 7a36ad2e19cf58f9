import random
import re
from collections import Counter

import duckdb
import pytest
from shelfmatch.llm.collocations import cohesion, count_phrases, mine_collocations
from tests.llm.corpora import (
    make_documents,
    get_physical_plan,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)

IDIOMS = [
    "New York",
    "new\tyork  city",
    "by and large it is so",
    "la la la la la la la",
    "Ünïcode 😀",
    "ünïcode Ｒ",
]


def reference_counts(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang, words[start : start + size]
                    ] += 1
    return counts


def brute_force(rows, max_words, min_count, absorb_percent, top_k):
    counts = reference_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed, phrases_by_lang = set(), {}
    for (lang, words), count in candidates.items():
        subphrases = {
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        } - {words}
        subsumed |= {
            (lang, subphrase)
            for subphrase in subphrases
            if 100 * count >= absorb_percent * counts[lang, subphrase]
        }
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        splits = [
            (pos, counts[lang, words[:pos]], counts[lang, words[pos:]])
            for pos in range(1, len(words))
        ]
        score, *weakest_split = min(
            (1000 * count * total // (left * right), pos, left, right)
            for pos, left, right in splits
        )
        phrases_by_lang.setdefault(lang, []).append(
            (-score, -count, b" ".join(words), total, weakest_split)
        )
    for lang, phrases in phrases_by_lang.items():
        for rank, (neg_score, neg_count, phrase, total, weakest_split) in enumerate(
            sorted(phrases)[:top_k], 1
        ):
            yield lang, phrase.decode(), -neg_count, total, -neg_score, *weakest_split, rank


@pytest.fixture(scope="module")
def rows(odd_rows):
    rng, generated_rows = random.Random(0), []
    for doc_id in range(300):
        parts = [
            rng.choice([*IDIOMS, random_text(rng.random(), 3)])
            + rng.choice("      .,;:!?\n\v\f\r")
            for _ in range(25)
        ]
        generated_rows.append(
            (
                doc_id,
                "".join(parts).rstrip("."),
                rng.choice(["aa", "aa", "bb", "und", None, ""]),
            )
        )
    return [*generated_rows, *((*row, "cc") for row in odd_rows)]


@pytest.mark.parametrize(
    "min_count, screen_bytes", [(1, 1 << 20), (40, 1 << 20), (40, 1), (5000, 1 << 20)]
)
def test_counts_are_exact_regardless_of_prefilter(spark, rows, min_count, screen_bytes):
    rows = [*rows[:310], (400, "ha " * 6000 + "ho " * 4500, "aa")]
    expected = [
        (lang, b" ".join(words).decode(), len(words), count)
        for (lang, words), count in reference_counts(rows, 5).items()
        if count >= min_count or not words
    ]
    result_df = count_phrases(
        make_documents(spark, rows), 5, min_count, screen_bytes=screen_bytes
    )
    assert sorted_tuples(result_df) == sorted_tuples(expected)


@pytest.mark.parametrize("max_words, absorb_percent, top", [(5, 100, 1200), (3, 60, 7)])
def test_collocations_match_brute_force_on_edge_cases(
    spark, rows, either_plan, max_words, absorb_percent, top
):
    result_df = mine_collocations(
        with_conflicting_columns(make_documents(spark, rows)),
        max_words,
        4,
        absorb_percent,
        top,
    )
    expected = sorted_tuples(brute_force(rows, max_words, 4, absorb_percent, top))
    assert (
        sorted_tuples(result_df) == expected and max(row[-1] for row in expected) == top
    )


def test_plan_uses_single_window_and_rollup_for_all_ngram_sizes(spark, rows):
    plan = get_physical_plan(count_phrases(make_documents(spark, rows[:5])))
    assert [
        len(re.findall(f"- {operator} ", plan))
        for operator in ("Generate", "Window", "Expand")
    ] == [1, 1, 1]
    assert plan.count("Exchange") == 3


def test_scores_are_exact_beyond_64_bits(spark):
    joint_count = 10**13 - 1
    total = 10**16 + 1
    left_count = 10**13 + 7
    right_count = 10**14 - 3
    score = spark.sql(
        f"SELECT {cohesion(*(f'{n}L' for n in (joint_count, total, left_count, right_count)))}"
    ).first()[0]
    assert score == 1000 * joint_count * total // (left_count * right_count)


def test_input_without_words_returns_no_phrases(spark, no_docs):
    assert mine_collocations(no_docs, top=5).collect() == []
    assert (
        count_phrases(
            make_documents(spark, [(1, None), (2, ""), (3, " . ")]), min_count=1
        ).collect()
        == []
    )


def test_counts_all_ngrams_in_long_unpunctuated_text_of_frequent_words(spark):
    words = ["buy", "cheap", "shoes"] * 100_000
    docs_df = spark.createDataFrame(
        [("en", " ".join(words))], "lang string, text string"
    )
    ngrams = (
        words[start : start + size]
        for size in range(1, 6)
        for start in range(len(words) - size + 1)
    )
    expected = {"": len(words), **Counter(map(" ".join, ngrams))}
    assert {
        row.phrase: row.occurrences for row in count_phrases(docs_df).collect()
    } == expected
