"""Detect credentials in texts and classify each by how many repositories and owners it appears under.

A value shared by many unrelated owners is treated as a copied example. A high-entropy value with a single
owner is probably live. The scan uses only built-in Spark SQL, and values leave the scanning task
only as SHA-256 digests.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmatch.functions.sql import (
    column,
    extend,
    with_columns_once,
    aggregate_by,
    text,
)
from shelfmatch.llm.rows import text_of
from shelfmatch.operators.joins import lookup
from shelfmatch.operators.staging import stage, stage_as_files


class Detector(NamedTuple):
    """A regex rule for one kind of credential. ``group`` captures the value and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Published formats: prefixed service tokens, JSON web tokens and the bodies of PEM private keys.
FORMAT_DETECTORS = (
    Detector(
        "service", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}"
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\r\n]*[A-Za-z0-9+/=])",
        1,
        40,
    ),
)

_FINDING_FIELDS = "start, rank, end, kind, secret_sha256, entropy, n_repositories, n_owners, verdict, match_start"


def scan_secrets(
    docs: DataFrame,
    repository_col: str,
    owner_col: str,
    detectors: Sequence[Detector] = (*GENERIC_DETECTORS, *FORMAT_DETECTORS),
    example_owners: int = 3,
    min_entropy: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and ``findings`` of every row, with findings sorted by start offset and then by detector.

    Each detector takes its leftmost non-overlapping matches, and then drops values that are too short.
    A finding has the value's ``start`` and exclusive ``end`` in code points, the ``match_start`` of the full
    match (which may include the name the value is assigned to), the ``rank`` and ``kind`` of its
    detector, ``secret_sha256``, ``entropy`` in bits per character, the corpus-wide
    ``n_repositories`` and ``n_owners`` of the value, and the first ``verdict`` that applies:

    * ``example`` if it has at least ``example_owners`` owners.
    * ``placeholder`` if its entropy is below ``min_entropy``.
    * ``shared`` if it has more than one owner.
    * ``live`` otherwise.

    Null owners and repositories are treated as unknown and not counted, so they never make a secret look harmless.
    Duplicate rows do not inflate the counts either, and each gets its own result. A null text has no findings.

    Long texts are not truncated, only the specified columns are read, and empty input gives empty output.
    """
    if not detectors:
        raise ValueError("Give at least one detector.")
    source_cols = {"id": id_col, "repository": repository_col, "owner": owner_col}
    metadata_cols = (
        col(column(source)).alias(name) for name, source in source_cols.items()
    )
    projected = docs.select(*metadata_cols, text_of(text_col).alias("text"))
    scanned = stage_as_files(
        extend(_with_matches(projected, detectors), row="monotonically_increasing_id()")
    )

    matches = scanned.df.selectExpr("row", "repository", "owner", "inline(matches)")
    with_offsets = extend(
        matches, end="int(sum(advance) OVER (PARTITION BY row, rank ORDER BY ordinal))"
    )
    candidates = stage(
        extend(
            with_offsets.filter("long_enough"),
            start="end - length",
            match_start="end - match_length",
        )
    )
    classified = extend(
        lookup(
            candidates, count_repositories_and_owners(candidates.df), "secret_sha256"
        ),
        verdict=f"""CASE WHEN n_owners >= {example_owners} THEN 'example'
            WHEN entropy < {min_entropy} THEN 'placeholder' WHEN n_owners > 1 THEN 'shared' ELSE 'live' END""",
    )
    findings = aggregate_by(
        classified,
        ["row"],
        findings=f"sort_array(collect_list(struct({_FINDING_FIELDS})))",
    )
    all_rows = scanned.df.select("row", "id").join(findings, "row", "left")
    return all_rows.selectExpr(
        f"id AS {column(id_col)}", "coalesce(findings, array()) AS findings"
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners of each ``secret_sha256``. Repository names are scoped by owner.

    Both counts use partial aggregation before the shuffle, so a very common value does not overload one task.
    """
    n_repositories = "count(DISTINCT struct(owner, repository)) FILTER (WHERE repository IS NOT NULL)"
    return aggregate_by(
        candidates,
        ["secret_sha256"],
        n_repositories=n_repositories,
        n_owners="count(DISTINCT owner)",
    )


def _with_matches(df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Replace ``text`` with its ``matches``. ``advance`` is a match's end offset relative to the previous match's end.

    Spark's regex functions do not return offsets for all matches, so these are derived from the lengths of the
    matches and the gaps between them. Only texts with a match are rescanned for the gaps and values.
    """
    match_exprs = {}
    detail_exprs = {}
    match_arrays = []
    for rank, (kind, pattern, group, min_length) in enumerate(detectors):
        matches_col = f"whole_{rank}"
        gaps_col = f"gaps_{rank}"
        values_col = f"values_{rank}"
        match_exprs[matches_col] = f"regexp_extract_all(text, {text(pattern)}, 0)"
        detail_exprs[gaps_col] = (
            f"IF(size({matches_col}) > 0, split(text, {text(pattern)}), NULL)"
        )
        detail_exprs[values_col] = (
            f"IF(size({matches_col}) > 0, regexp_extract_all(text, {text(pattern)}, {group}), NULL)"
        )
        match_arrays.append(
            f"""transform({matches_col}, (match, i) -> named_struct(
                'rank', {rank}, 'kind', {text(kind)}, 'ordinal', i, 'advance', length({gaps_col}[i]) + length(match),
                'length', length({values_col}[i]), 'long_enough', length({values_col}[i]) >= {min_length},
                'match_length', length(match),
                'secret_sha256', sha2({values_col}[i], 256), 'entropy', {_entropy(f'{values_col}[i]')}))"""
        )
    matched = with_columns_once(with_columns_once(df, **match_exprs), **detail_exprs)
    return matched.selectExpr(
        "id", "repository", "owner", f"concat({', '.join(match_arrays)}) AS matches"
    )


def _entropy(value_expr: str) -> str:
    probability = (
        f"1 - try_divide(length(replace({value_expr}, symbol)), length({value_expr}))"
    )
    probabilities = (
        f"transform(array_distinct(split({value_expr}, '')), symbol -> {probability})"
    )
    return (
        f"aggregate({probabilities}, 0D, (bits, share) -> bits - share * log2(share))"
    )
