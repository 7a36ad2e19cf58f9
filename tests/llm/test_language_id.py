import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, explode, udf

from shelfmatch.llm import language_id
from shelfmatch.llm.language_id import identify_language, train_language_model
from tests.llm.corpora import (
    make_documents,
    long_text,
    random_text,
    with_conflicting_columns,
)

LANGUAGES = ("aa", "bb", "cc")


def make_labelled_rows(seeds):
    return [
        (
            seed,
            random_text(seed, 5 + seed % 70, LANGUAGES[seed % 3]),
            LANGUAGES[seed % 3],
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def training_rows():
    invalid_rows = [
        (1000, None, "aa"),
        (1001, "123", "digits"),
        (1002, random_text(0, 50, "zz"), None),
    ]
    return [
        *make_labelled_rows(range(450)),
        *invalid_rows,
        *[(None, random_text(0, 40), "aa")] * 200,
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(
        with_conflicting_columns(make_documents(spark, training_rows)),
        sample_per_language=100,
    )


def test_each_labelled_language_has_multiple_unit_norm_centroids(model):
    assert Counter(model.languages) == dict.fromkeys(LANGUAGES, 4)
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_classifies_and_accepts_held_out_texts(spark, model):
    rows = identify_language(
        make_documents(spark, make_labelled_rows(range(2000, 2300))), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0 < row.score <= 1 and not row.rejected
        for row in rows
    )


def test_rejects_texts_far_from_every_centroid(spark, model):
    outliers = [(n, random_text(n, 60, "zz")) for n in range(10)]
    outliers += [
        (
            20,
            "The quick brown fox jumps over the lazy dog while five boxing wizards watch them from afar",
        )
    ]
    rows = identify_language(make_documents(spark, outliers), model).collect()
    assert all(row.rejected and row.lang_pred in LANGUAGES for row in rows)
    assert max(row.score for row in rows) > 0


def test_score_is_max_cosine_similarity_of_full_text(spark, model):
    text = "ka " * 100_000 + random_text(5, 300, "bb")
    counts = language_id.Vectorizer(model.idf).counts(text)
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * model.idf
    row = identify_language(make_documents(spark, [(1, text)]), model).first()
    assert row.lang_pred == "bb"
    assert row.score == pytest.approx(
        (weights @ model.centroids).max() / np.linalg.norm(weights), abs=1e-5
    )


def reference_counts(text):
    code_points = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in f" {text}  "
    ]
    counts = Counter()
    for start in range(len(code_points) - 2):
        for ngram in (code_points[start : start + 2], code_points[start : start + 3]):
            hashed = (ngram[0] * 0x9E3779B1 + ngram[1]) * 0x9E3779B1
            hashed = (hashed + ngram[2]) * 0x9E3779B1 if ngram[2:] else hashed
            counts[hashed % 2**32 >> 18] += 1
    del counts[0]
    return counts


def reference_unit_vector(weights):
    norm = math.hypot(*weights.values())
    return Counter({feature: weight / norm for feature, weight in weights.items()})


def test_scores_match_brute_force_model(spark):
    rows = make_labelled_rows(range(60))
    query_rows = [
        (100 + n, random_text(n, 20, lang), None) for n, lang in enumerate(LANGUAGES)
    ]
    doc_freq = Counter(
        feature for _, text, _ in rows for feature in reference_counts(text)
    )

    def vectorize(text):
        idf = {
            feature: 1 + math.log((1 + len(rows)) / (1 + doc_freq[feature]))
            for feature in reference_counts(text)
        }
        return reference_unit_vector(
            {
                feature: (1 + math.log(n)) * idf[feature]
                for feature, n in reference_counts(text).items()
            }
        )

    centroids = {
        lang: reference_unit_vector(
            sum((vectorize(r[1]) for r in rows if r[2] == lang), Counter())
        )
        for lang in LANGUAGES
    }
    _, predictions_df = language_id.train_and_identify(
        make_documents(spark, rows + query_rows), centroids_per_language=1
    )
    for row in predictions_df.collect():
        cosines = {
            lang: sum(w * centroids[lang][f] for f, w in vectorize(row.text).items())
            for lang in LANGUAGES
        }
        assert (row.lang_pred, row.score) == (
            max(cosines, key=cosines.get),
            pytest.approx(max(cosines.values()), 1e-5),
        )


@pytest.mark.parametrize("others", [0, 200])
def test_rejects_unknown_language_with_only_five_training_samples(spark, others):
    rows = [(n, random_text(n, 60, "bb"), "bb") for n in range(5)] + [
        (n, random_text(n, 60), "aa") for n in range(others)
    ]
    query_rows = [
        (-1, random_text(9, 60, "bb")),
        (-2, f"{random_text(1, 60, 'zz')} schung"),
        (-3, random_text(2, 40, "zz")),
    ]
    scan_count = spark.sparkContext.accumulator(0)
    count_scans_udf = udf(lambda text: scan_count.add(text == rows[0][1]) or text)
    model, predictions_df = language_id.train_and_identify(
        make_documents(spark, rows + query_rows).withColumn(
            "text", explode(array(count_scans_udf("text")))
        ),
        keep_text=False,
    )
    expected = [(-3, True), (-2, True), (-1, False)]
    assert (
        sorted(
            predictions_df.filter("doc_id < 0").select("doc_id", "rejected").collect()
        )
        == expected
    )
    assert (
        sorted(
            identify_language(make_documents(spark, query_rows), model)
            .select("doc_id", "rejected")
            .collect()
        )
        == expected
    )
    assert scan_count.value == 3


def test_chunking_preserves_ngram_counts(model, monkeypatch):
    vectorizer = language_id.Vectorizer(model.idf)
    text = long_text()[:500]
    expected = vectorizer.counts(text)
    monkeypatch.setattr(language_id, "_CHARS_PER_STEP", 7)
    assert (vectorizer.counts(text) == expected).all() and (
        vectorizer.counts(text.upper()) == expected
    ).all()


def test_only_edge_case_rows_without_letters_are_undetermined(
    odd_docs, odd_rows, model
):
    rows = identify_language(odd_docs, model).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_model_is_independent_of_row_order(spark, training_rows, model):
    retrained = train_language_model(
        make_documents(spark, training_rows[::-1], partitions=1),
        sample_per_language=100,
    )
    assert retrained.languages == model.languages and np.array_equal(
        retrained.centroids, model.centroids
    )
    assert np.allclose(retrained.floors, model.floors)


def test_model_without_labels_rejects_only_texts_without_letters(spark, no_docs, model):
    predictions_df = identify_language(
        make_documents(spark, [(1, "words"), (2, "42")]), train_language_model(no_docs)
    )
    assert [tuple(row)[-3:] for row in predictions_df.orderBy("doc_id").collect()] == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert identify_language(no_docs, model).collect() == []


def test_language_with_only_duplicate_texts_has_centroid(spark):
    duplicate_rows = [(n, random_text(0, 40, "bb"), "bb") for n in range(1500)]
    unique_rows = [(2000 + n, random_text(n, 40), "aa") for n in range(30)]
    model = train_language_model(
        make_documents(spark, [*duplicate_rows, *unique_rows]), sample_per_language=5
    )
    assert set(model.languages) == {"aa", "bb"}
