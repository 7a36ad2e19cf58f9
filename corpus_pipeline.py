"""Corpus pipeline from raw documents to token ids: language filtering, line deduplication,
near-duplicate removal, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is
checkpointed to Parquet and read back, so neither downstream stages nor restarts recompute it.

Stages never truncate texts and return empty output for empty input. They select only
``DOCUMENT_COLUMNS``, so extra input columns are dropped and cannot collide with a stage's own columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from shelfmatch.llm.decontamination import MatchConfig, drop_contaminated
from shelfmatch.llm.jobs import read_benchmark, read_documents, with_token_ids
from shelfmatch.llm.language_id import train_and_identify
from shelfmatch.llm.line_dedup import drop_repeated_lines
from shelfmatch.llm.simhash import drop_near_duplicates
from shelfmatch.operators.staging import scratch_space
from shelfmatch.sources.files import fingerprint
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents, drop rejected rows and set ``lang`` to the prediction.

    Texts with no letters, including null and empty texts, are rejected. If no document is labelled, all
    other texts are kept as ``und``. Duplicate rows get the same result.
    """
    _, predictions_df = train_and_identify(docs.select(DOCUMENT_COLUMNS))
    return (
        predictions_df.filter("NOT rejected")
        .withColumn("lang", col("lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, keeping the latest, and update ``n_chars``.

    No rows are dropped, even if the text is null or becomes empty. Rows with the same id count as one document.
    """
    deduped_df = drop_repeated_lines(
        docs.select(DOCUMENT_COLUMNS), min_chars=20, min_docs=3, keep="last"
    )
    return deduped_df.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, radius=4
    )


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS),
        read_benchmark(spark, sf_dir),
        MatchConfig(window_words=10),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, packed as little-endian unsigned 32-bit integers.

    ``lossless`` indicates whether the ids decode back to the original text. A null or empty text has no ids.
    """
    encoded_df = with_token_ids(docs.select(DOCUMENT_COLUMNS))
    return encoded_df.withColumn(
        "lossless", expr("decoded_sha256 = sha2(coalesce(text, ''), 256)")
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_overlap),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``<out_dir>/<stage>``.

    Rerunning with the same ``out_dir`` resumes after the last completed stage. If the input files
    have changed, all stages are rerun. Each stage's temporary files are deleted when it ends.
    """
    outputs = Outputs(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    input_fingerprint = fingerprint(
        spark, [table_path(sf_dir, table) for table in ("documents", "benchmark")]
    )
    for stage_name, stage_fn in STAGES:
        stage_output = outputs.export(stage_name)
        if not stage_output.holds(input_fingerprint):
            with scratch_space(spark):
                stage_output.replace(stage_fn(spark, docs, sf_dir), input_fingerprint)
        docs = stage_output.read()
    return docs
