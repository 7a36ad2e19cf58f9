"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for synthetic languages. Only the first three languages are ever labeled.
SYLLABLES = {
    "aa": "ka ki ku ke ko ta ti tu na ni no ra ri".split(),
    "bb": "bl om pf sch erz ung eit öst wür dig".split(),
    "cc": "que lle aux oi ment é eau vi chè gne".split(),
    "zz": "жи ша що ры бы дя фе цу юл".split(),
}

# Names the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row id verdict digest fingerprint n_tokens token_ids parts score rejected lang_pred slot shard n_lines "
    "n_dropped words phrase size label owner decoded findings count _key _salt a.b repeats n_bytes whole gap links n"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "x",
    "12 + 34 = 46",
    "Two words",
    "ÄÖÜ İ ẞ keep their case, ABC does not",
    "no-break\u00a0space \u00a0 and\u2003em\u3000 \x85 \x1c\x1f separators\u2028too",
    "😀 emoji 👩\u200d👩\u200d👧 and 汉字，没有空格。𝒜stral",
    "nul\x00byte and a trailing line feed\n",
    "it's they'll  'quoted' ''s  <|endoftext|>\n\n<|endoftext|> end   ",
    "carriage\r\nreturns\r\n\r\nand   runs    of spaces",
]


def random_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate a single line of random words in one of the synthetic languages."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def long_text() -> str:
    """Generate about 1 MB of text in 2,000 lines."""
    return "\n".join(
        random_text(seed, 80).capitalize() + "." for seed in range(10_000, 12_000)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case (ID, text) rows, including a very long text, a duplicate row, a reused ID and null IDs."""
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text()], start=9_000)]
    duplicate = (9_100, random_text(1, 30))
    return [
        *rows,
        duplicate,
        duplicate,
        (9_100, random_text(2, 30)),
        (None, random_text(3, 30)),
        (None, None),
        (-(2**63), random_text(4, 30)),
    ]


def make_documents(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(partitions)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def sorted_tuples(rows) -> list:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
