import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmatch.llm import bloom, suffix_dedup
from shelfmatch.llm.suffix_dedup import find_equal_suffixes, remove_repeats
from tests.llm.corpora import (
    make_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)


def brute_force(rows, window):
    """Yield each row's id, remaining text, original size in bytes, removed spans and remaining bytes."""
    encoded = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[start : start + window]
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for (doc_id, text), data in zip(rows, encoded):
        mask = bytearray(b"k" * len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                mask[start : start + window] = b"r" * window
        retained_parts = [data[slice(*run.span())] for run in re.finditer(b"k+", mask)]
        remaining_text = text and "".join(
            part.decode(errors="ignore") for part in retained_parts
        )
        yield doc_id, remaining_text, len(data), [
            run.span() for run in re.finditer(b"r+", mask)
        ], b"".join(retained_parts)


def run_suffix_dedup(spark, rows, window):
    cleaned = remove_repeats(
        with_conflicting_columns(make_documents(spark, rows)), window
    ).collect()
    assert all(row.whole == row.row == "own" for row in cleaned)
    return sorted_tuples(
        (r.doc_id, r.text, r.n_bytes, list(map(tuple, r.repeats)), r.kept_bytes)
        for r in cleaned
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    boilerplate = random_text(1, 50, "cc")
    original = random_text(2, 300, "zz")
    boilerplate_rows = [
        (
            n,
            random_text(100 + n, n % 20)
            + boilerplate[: rng.randint(150, 400)]
            + random_text(n, 9),
        )
        for n in range(60)
    ]
    edited_rows = [
        (100 + n, f"{original[:pos]}é{original[pos + 1 :]}")
        for n, pos in enumerate((0, 90, 700, 820))
    ]
    periodic_rows = [
        (200, "a" * 200),
        (201, "b" * 201),
        (202, "cd" * 3000),
        (203, random_text(3, 60) * 2),
        (204, "e" * 199),
    ]
    # Concatenated, these two documents form a duplicate substring that neither contains on its own.
    split_rows = [(300, boilerplate[:120]), (301, boilerplate[120:240])]
    return [
        *boilerplate_rows,
        *edited_rows,
        *periodic_rows,
        *split_rows,
        (205, "e" * 199),
        *[(None, random_text(4, 70))] * 2,
    ]


@given(
    st.binary(max_size=60).map(lambda data: bytes(byte & 0x81 for byte in data)),
    st.integers(1, 20),
)
@settings(deadline=None, database=None)
def test_suffix_groups_at_full_depth_match_sorted_duplicate_windows(data, depth):
    starts = np.arange(max(0, len(data) - depth + 1))
    counts = Counter(data[start : start + depth] for start in starts)
    suffixes, groups = find_equal_suffixes(
        np.frombuffer(data, np.uint8), starts, np.zeros_like(starts), depth
    )
    windows = [data[start : start + depth] for start in suffixes]
    assert windows == sorted(
        window for window in counts.elements() if counts[window] > 1
    )
    assert len(set(zip(windows, groups))) == len(set(windows)) == len(set(groups))


def test_first_pass_groups_adjacent_windows_into_runs():
    data = np.frombuffer(random_text(9, 5000).encode(), np.uint8)
    run_lengths = suffix_dedup._anchored_runs(data, np.array([0, len(data)]), 200, 50)[
        3
    ]
    assert run_lengths.sum() == len(data) - 199 and run_lengths.mean() > 60


def test_edge_case_rows_match_brute_force(spark, rows, odd_rows, either_plan):
    assert run_suffix_dedup(spark, rows + odd_rows, 200) == sorted_tuples(
        brute_force(rows + odd_rows, 200)
    )


@pytest.mark.parametrize("window", [1, 7, 33])
def test_small_windows_and_chunks_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(suffix_dedup, "_WINDOWS_PER_STEP", 97)
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices(["a" * 9, "b", "é", "è", "😀", chr(70 + n)], k=n)))
        for n in range(50)
    ]
    assert run_suffix_dedup(spark, rows, window) == sorted_tuples(
        brute_force(rows, window)
    )


def test_repartitioning_skewed_anchors_does_not_affect_result(spark, rows, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_ANCHOR_RUNS", 3)
    assert run_suffix_dedup(spark, rows, 200) == sorted_tuples(brute_force(rows, 200))


def test_hash_collisions_do_not_affect_result(spark, rows, monkeypatch):
    monkeypatch.setattr(bloom, "mix", np.zeros_like)
    assert run_suffix_dedup(spark, rows, 200) == sorted_tuples(brute_force(rows, 200))


def test_handles_empty_input_and_rejects_zero_window(no_docs):
    assert remove_repeats(no_docs).collect() == []
    with pytest.raises(ValueError):
        remove_repeats(no_docs, window=0)
