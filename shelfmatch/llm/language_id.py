"""Identify languages with a nearest-centroid classifier that has several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed letter bigrams and trigrams. The texts
of each language are clustered, so that prose, tables and lists each get their own centroid. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if that similarity is much
lower than it is for labelled texts of similar length.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    lit,
    map_from_arrays,
)

from shelfmatch.functions.sql import column, extend, aggregate_by
from shelfmatch.llm.batches import with_arrow_columns, map_batches, cache_per_worker
from shelfmatch.llm.rows import temp_column_name, text_of
from shelfmatch.operators.ordering import top_k
from shelfmatch.operators.staging import stage_as_files
from shelfmatch.sources.store import Outputs

UNDETERMINED = "und"

FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS

# A centroid takes 64 KB, so a broadcast model stays within 128 MB.
MAX_CENTROIDS = 2048
CLUSTER_TOLERANCE = 1e-5

# Short texts score low against every centroid, so thresholds are set per length band: 1, 2, 4, ... distinct n-grams.
BANDS = FEATURE_BITS + 1

_CHARS_PER_STEP = 1 << 18
_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_MODEL_TABLES = ("idf", "centroids")


class LanguageModel(NamedTuple):
    """A trained language identification model.

    Each entry of ``languages`` has one column in ``centroids`` and one row in ``floors``, which holds the
    cosine similarity rejection threshold for each length band.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Only the centroids are fitted on a sample; everything else uses all labelled rows.

    Attributes:
        centroids_per_language: Maximum number of centroids per language.
        sample_per_language: Number of distinct texts sampled per language, chosen by smallest hash.
        texts_per_centroid: Number of sampled texts required per centroid. Every language gets at least one centroid.
        deviations, margin: The rejection threshold is the mean similarity of a language and band, minus the larger
            of ``deviations`` standard deviations and ``margin`` times that mean.
        texts_per_band: Minimum number of texts for a band to get its own threshold. Other bands fall back to the
            language's threshold for shorter texts, then to the threshold pooled over all languages. Below the
            shortest pooled band with enough texts, the threshold halves with each band.
    """

    centroids_per_language: int = 4
    sample_per_language: int = 1000
    texts_per_centroid: int = 25
    deviations: float = 4.0
    margin: float = 0.3
    texts_per_band: int = 10


class Vectorizer:
    """Converts texts to sparse unit vectors. Letters are lower-cased, and other characters are treated as spaces."""

    def __init__(self, idf: np.ndarray):
        self._idf = idf
        self._letters = np.zeros(sys.maxunicode + 1, np.uint32)
        code_points = np.flatnonzero(
            np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
        )
        self._letters[code_points] = [
            ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
        ]

    def counts(self, text: str) -> np.ndarray:
        """Count the occurrences of each feature. All counts are zero if and only if the text has no letters."""
        padded = f" {text}  "
        counts = np.zeros(FEATURES, np.int64)
        for start in range(0, len(padded) - 2, _CHARS_PER_STEP):
            code_points = np.frombuffer(
                padded[start : start + _CHARS_PER_STEP + 2].encode("utf-32-le"),
                np.uint32,
            )
            letters = self._letters.take(code_points)
            bigrams = (letters[:-2] * _MULTIPLIER + letters[1:-1]) * _MULTIPLIER
            trigrams = (bigrams + letters[2:]) * _MULTIPLIER
            counts += np.bincount(
                np.concatenate([bigrams, trigrams]) >> (32 - FEATURE_BITS),
                minlength=FEATURES,
            )
        # N-grams containing only spaces hash to zero.
        counts[0] = 0
        return counts

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts(text)
        features = np.flatnonzero(counts > 0)
        weights = (1 + np.log(counts[features], dtype=np.float32)) * self._idf[features]
        return features.astype(np.int32), weights / np.sqrt(weights @ weights)


def train_language_model(
    docs: DataFrame, label_col: str = "lang", text_col: str = "text", **options
) -> LanguageModel:
    """Train a model on the rows that have a label and at least one letter.

    If there are no such rows, the model has no languages. ``options`` are passed to ``TrainingConfig``.
    """
    labelled = docs.select(column(label_col), column(text_col)).filter(
        col(column(label_col)).isNotNull()
    )
    return train_and_identify(
        labelled, label_col, text_col, keep_text=False, **options
    )[0]


def train_and_identify(
    docs: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    keep_text: bool = True,
    **options,
) -> tuple[LanguageModel, DataFrame]:
    """Combine ``train_language_model`` and ``identify_language`` on the same rows, scoring each text only once.

    The scored rows are staged and used to compute the rejection thresholds. ``keep_text=False`` makes this cheaper.
    """
    config = TrainingConfig(**options)
    label = col(column(label_col)).cast("string")
    band_col = temp_column_name()
    labelled = docs.select(
        label.alias("label"), text_of(text_col).alias("text")
    ).filter("label IS NOT NULL")
    model = _fit(extend(labelled, draw="xxhash64(text)"), config)
    classify = _build_classifier(docs.sparkSession, model)
    schema = f"{_PREDICTION_SCHEMA}, {band_col} int"
    scored = with_arrow_columns(docs, classify, schema, text_of(text_col))
    scored = stage_as_files(scored if keep_text else scored.drop(text_col)).df
    correct = scored.filter((col("lang_pred") == label) & (col(band_col) >= 0))
    thresholds = _compute_rejection_thresholds(
        correct.selectExpr("lang_pred AS label", f"{band_col} AS band", "score"),
        model.languages,
        config,
    )
    model = model._replace(
        floors=np.array([thresholds[language] for language in model.languages]).reshape(
            -1, BANDS
        )
    )
    if thresholds:
        threshold_map = map_from_arrays(
            lit(list(thresholds)), lit([row.tolist() for row in thresholds.values()])
        )
        threshold = get(threshold_map[col("lang_pred")], band_col)
        scored = scored.withColumn(
            "rejected", coalesce(col("score") <= threshold, "rejected")
        )
    return model, scored.drop(band_col)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred``, its cosine similarity as ``score``, and a ``rejected`` flag.

    Ties go to the language that sorts first. A text without letters, including a null or empty one, is predicted
    as ``und`` with score 0 and is rejected. A model with no languages predicts ``und`` for every text and
    rejects only those without letters. Rows are scored independently, so there is no shuffle and empty input
    gives empty output. Long texts are not truncated. Existing columns with the same names are overwritten.
    """
    classify = _build_classifier(docs.sparkSession, model)
    return with_arrow_columns(
        docs, lambda texts: classify(texts)[:3], _PREDICTION_SCHEMA, text_of(text_col)
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model under ``path`` for reuse on other corpora. An existing model is never overwritten."""
    idf_table, centroids_table = map(Outputs(spark, path).table, _MODEL_TABLES)
    if centroids_table.exists():
        raise FileExistsError(f"{path} already holds a language model.")
    columns = {
        "rank": np.arange(len(model.languages)),
        "language": pa.array(model.languages, pa.string()),
        "centroid": pa.array(list(model.centroids.T), pa.list_(pa.float32())),
        "floors": pa.array(list(model.floors), pa.list_(pa.float64())),
    }
    idf_table.replace(
        spark.createDataFrame(
            pa.table({"feature": np.arange(FEATURES), "idf": model.idf})
        )
    )
    centroids_table.replace(spark.createDataFrame(pa.table(columns)))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel | None:
    """Load the model saved under ``path``, or return None if it is missing or incomplete."""
    idf_table, centroids_table = map(Outputs(spark, path).table, _MODEL_TABLES)
    if not centroids_table.exists():
        return None
    stored = centroids_table.read().toArrow().sort_by("rank")
    return LanguageModel(
        idf_table.read().toArrow().sort_by("feature")["idf"].to_numpy(),
        stored["language"].to_pylist(),
        pc.list_flatten(stored["centroid"]).to_numpy().reshape(-1, FEATURES).T.copy(),
        pc.list_flatten(stored["floors"]).to_numpy().reshape(-1, BANDS),
    )


def _build_classifier(
    spark: SparkSession, model: LanguageModel
) -> Callable[[pa.Array], list]:
    """Return a function that maps a batch of texts to their languages, scores, rejection flags and length bands."""
    get_model = cache_per_worker(
        spark, tuple(model), lambda fields: (Vectorizer(fields[0]), *fields[1:])
    )

    def classify(text: str) -> tuple[str, float, bool, int]:
        vectorizer, languages, centroids, thresholds = get_model()
        features, weights = vectorizer.vector(text)
        if not len(features) or not languages:
            return UNDETERMINED, 0.0, not len(features), -1
        similarities = weights @ centroids.take(features, axis=0)
        nearest = similarities.argmax()
        band = len(features).bit_length() - 1
        score = min(float(similarities[nearest]), 1.0)
        return languages[nearest], score, bool(score <= thresholds[nearest, band]), band

    return lambda texts: list(zip(*map(classify, texts.to_pylist())))


def _fit(labelled: DataFrame, config: TrainingConfig) -> LanguageModel:
    """Fit a model without rejection thresholds, using one scan for label statistics and another for the sample."""
    label_stats = stage_as_files(
        _compute_label_stats(labelled, config.sample_per_language)
    )
    sizes = dict(
        aggregate_by(label_stats.df, ["label"], n="sum(n_texts)")
        .limit(MAX_CENTROIDS + 1)
        .collect()
    )
    if len(sizes) * config.centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"The labels need more than {MAX_CENTROIDS} centroids.")
    idf = np.ones(FEATURES, np.float32)
    languages = []
    centroids = np.zeros((FEATURES, 0), np.float32)
    if sizes:
        hashes = label_stats.df.selectExpr("label", "explode(draws) AS draw").distinct()
        cutoffs = aggregate_by(
            top_k(hashes, ["label"], "draw", config.sample_per_language),
            ["label"],
            last="max(draw)",
        )
        sample = labelled.filter(
            col("draw") <= _lookup_by_label(dict(cutoffs.collect()))
        )
        idf = _compute_idf(label_stats.df, sizes)
        languages, centroids = _fit_centroids(sample, idf, config)
    label_stats.release()
    return LanguageModel(idf, languages, centroids, np.zeros((len(languages), BANDS)))


def _compute_label_stats(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Compute statistics per partition and label, skipping texts without letters.

    Each row has the text count (``n_texts``), the ``features`` seen with their document frequencies
    (``holders``), and the ``sample_size`` smallest text hashes (``draws``).
    """
    get_vectorizer = cache_per_worker(
        labelled.sparkSession, np.ones(FEATURES, np.float32), Vectorizer
    )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_texts = Counter()
        hashes = defaultdict(set)
        doc_freqs = defaultdict(lambda: np.zeros(FEATURES, np.int64))
        for batch in batches:
            for label, text, text_hash in zip(
                *(values.to_pylist() for values in batch.columns)
            ):
                if len(features := np.flatnonzero(get_vectorizer().counts(text) > 0)):
                    n_texts[label] += 1
                    doc_freqs[label][features] += 1
                    hashes[label].add(text_hash)
                    if len(hashes[label]) > 2 * sample_size:
                        hashes[label] = set(sorted(hashes[label])[:sample_size])
            # Stop early: _fit raises an error for this many labels anyway.
            if len(n_texts) > MAX_CENTROIDS:
                break
        for label, counts in doc_freqs.items():
            row = (
                label,
                n_texts[label],
                np.flatnonzero(counts),
                counts[counts > 0],
                sorted(hashes[label])[:sample_size],
            )
            yield pa.record_batch(
                [[value] for value in row],
                ["label", "n_texts", "features", "holders", "draws"],
            )

    array_fields = ", ".join(
        f"{name} array<bigint>" for name in ("features", "holders", "draws")
    )
    return map_batches(
        labelled, summarize_partition, f"label string, n_texts bigint, {array_fields}"
    )


def _lookup_by_label(values: dict[str, int]) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))[col("label")]


def _compute_idf(label_stats: DataFrame, sizes: dict[str, int]) -> np.ndarray:
    """Compute the IDF of each feature, weighting all languages equally.

    Without this weighting, mixed-language texts would never be assigned to the most common language.
    """
    # Integer weights keep the sum independent of aggregation order.
    weights = {label: 16 * max(sizes.values()) // size for label, size in sizes.items()}
    counts = label_stats.select(
        _lookup_by_label(weights).alias("weight"),
        inline(arrays_zip("features", "holders")),
    )
    totals = aggregate_by(counts, ["features"], n="sum(weight * holders)").toArrow()
    n_texts = sum(sizes.values())
    total_weight = sum(weights[label] * size for label, size in sizes.items())
    doc_fractions = (
        np.bincount(totals["features"].to_numpy(), totals["n"].to_numpy(), FEATURES)
        / total_weight
    )
    return (1 + np.log((1 + n_texts) / (1 + n_texts * doc_fractions))).astype(
        np.float32
    )


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, config: TrainingConfig
) -> tuple[list[str], np.ndarray]:
    get_vectorizer = cache_per_worker(sample.sparkSession, idf, Vectorizer)

    def vectorize(texts: pa.Array) -> list:
        return list(zip(*map(get_vectorizer().vector, texts.to_pylist())))

    def cluster_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        matrix = np.zeros((len(group), FEATURES), np.float32)
        for row, features, weights in zip(
            matrix, group["features"].to_numpy(), group["weights"].to_numpy()
        ):
            row[features] = weights
        n_clusters = min(
            config.centroids_per_language,
            max(1, len(group) // config.texts_per_centroid),
        )
        centres = _spherical_k_means(matrix, n_clusters)
        return pa.table(
            {
                "label": group["label"][: len(centres)],
                "centroid": [row.tobytes() for row in centres],
            }
        )

    vectors = with_arrow_columns(
        sample, vectorize, "features array<int>, weights array<float>", "text"
    ).drop("text")
    deduplicated = vectors.filter("size(features) > 0").dropDuplicates(
        ["label", "draw"]
    )
    rows = sorted(
        deduplicated.groupBy("label")
        .applyInArrow(cluster_group, "label string, centroid binary")
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(centroid for _, centroid in rows), np.float32
    ).reshape(-1, FEATURES)
    return [label for label, _ in rows], centroids.T.copy()


def _spherical_k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Cluster unit vectors until the mean cosine similarity converges.

    The vectors are expected in hash order, and the first ``n_clusters`` are used as the initial centroids.
    """
    centroids = vectors[:n_clusters]
    objective = -np.inf
    while True:
        similarities = vectors @ centroids.T
        previous_objective = objective
        objective = similarities.max(axis=1).mean()
        if objective - previous_objective < CLUSTER_TOLERANCE:
            return centroids
        nearest = similarities.argmax(axis=1)
        sums = (np.unique(nearest)[:, None] == nearest).astype(np.float32) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _compute_rejection_thresholds(
    scores: DataFrame, languages: list[str], config: TrainingConfig
) -> dict[str, np.ndarray]:
    """Compute the cosine similarity at or below which a text is rejected, for each language and length band."""
    moments = {language: np.zeros((BANDS, 3)) for language in languages}
    sums = aggregate_by(
        scores,
        ["label", "band"],
        n="count(*)",
        total="sum(score)",
        squares="sum(score * score)",
    )
    for label, band, *stats in sums.collect():
        moments[label][band] = stats

    def compute_threshold(n: float, total: float, sum_squares: float) -> float:
        mean = total / n
        stddev = max(sum_squares / n - (total / n) ** 2, 0) ** 0.5
        return max(0, mean - max(config.deviations * stddev, config.margin * mean))

    def forward_fill(band_stats: np.ndarray, fallback: np.ndarray) -> np.ndarray:
        thresholds = fallback.copy()
        for band in np.flatnonzero(band_stats[:, 0] >= config.texts_per_band):
            thresholds[band:] = compute_threshold(*band_stats[band])
        return thresholds

    pooled, extrapolated = sum(moments.values(), np.zeros((BANDS, 3))), np.zeros(BANDS)
    if (max_count := pooled[:, 0].max()) > 0:
        reference_band = np.argmax(
            pooled[:, 0] >= min(config.texts_per_band, max_count)
        )
        extrapolated = compute_threshold(*pooled[reference_band]) * 0.5 ** np.maximum(
            reference_band - np.arange(BANDS), 0
        )
    return {
        language: forward_fill(band_stats, forward_fill(pooled, extrapolated))
        for language, band_stats in moments.items()
    }
