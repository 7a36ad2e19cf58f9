import hashlib
import itertools
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfmatch.llm import alignment
from shelfmatch.llm.alignment import Aligner, align_tokens, count_pairs, score_links
from shelfmatch.llm.csr import Csr
from shelfmatch.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.corpora import (
    make_documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_token_files import FRAGMENTS

pytestmark = pytest.mark.usefixtures("vocabularies")

# Byte-level vocabularies map these bytes to their own code points, and the rest to consecutive ones from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES}
CHAR_TO_BYTE |= {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}


@pytest.fixture(scope="module")
def paths():
    return vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain_spans(paths):
    """Return a reference function mapping a text to its (id, start, end) token spans under tokenizers A and B."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def piece_to_bytes(piece):
        is_byte = len(piece) == 6 and piece.startswith("<0x")
        return (
            bytes([int(piece[3:5], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def get_spans(text):
        a = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids if text else []
        a = [
            (
                token,
                bytes(CHAR_TO_BYTE[char] for char in tokenizer_a.id_to_token(token)),
            )
            for token in a
        ]
        b = [
            (token, piece_to_bytes(tokenizer_b.id_to_piece(token)))
            for token in tokenizer_b.encode(text or "")
        ]
        if any(
            b"".join(piece for _, piece in side) != f" {text}".encode()
            for side in (a, b)
        ):
            return [], []
        offsets = (
            itertools.pairwise(
                itertools.accumulate((len(piece) for _, piece in s), initial=0)
            )
            for s in (a, b)
        )
        return [
            [(token, *span) for (token, _), span in zip(side, spans)]
            for side, spans in zip((a, b), offsets)
        ]

    return get_spans


def reference_groups(a, b):
    shared_boundaries = {end for *_, end in a} & {end for *_, end in b}
    sides = []
    for side in (a, b):
        sides.append([[]])
        for token, _, end in side:
            sides[-1][-1].append(token)
            sides[-1] += [[]] * (end in shared_boundaries)
    return list(zip(*sides))[:-1]


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def plain_links(groups):
    return Counter(pair for group in groups for pair in itertools.product(*group))


def brute_force(rows, plain_spans):
    spans = [plain_spans(text) for _, text in rows]
    groups = [reference_groups(*doc_spans) for doc_spans in spans]
    links = list(map(plain_links, groups))
    max_counts = Counter()
    pair_counts = Counter(pair for doc_links in links for pair in doc_links)
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (a, b), doc_groups, doc_links in zip(rows, spans, groups, links):
        n_best_links = sum(
            n
            for pair, n in doc_links.items()
            if pair_counts[pair] == max_counts[pair[0]]
        )
        total_score = sum(n * pair_counts[pair] for pair, n in doc_links.items())
        digest = (
            hashlib.sha256(format_groups(doc_groups).encode()).hexdigest() if a else ""
        )
        yield doc_id, len(a), len(b), len(
            doc_groups
        ), doc_links.total(), n_best_links, total_score, digest


@given(st.data())
@settings(max_examples=60, deadline=None, database=None)
def test_sparse_matmul_matches_dense(data):
    n_rows, inner_dim, n_cols = (data.draw(st.integers(0, 5)) for _ in range(3))
    left, right = (
        data.draw(arrays(np.int64, (n, inner_dim), elements=st.integers(0, 2)))
        for n in (n_rows, n_cols)
    )
    left_csr, right_csr = (
        Csr.of_entries(*np.nonzero(dense), dense[dense > 0], *dense.shape)
        for dense in (left, right)
    )
    product = left_csr @ right_csr.transposed()
    dense = np.zeros((n_rows, n_cols), np.int64)
    dense[product.rows(), product.columns] = product.values
    assert (dense == left @ right.T).all() and len(product.values) == np.count_nonzero(
        dense
    )


@pytest.mark.parametrize("step_bytes", [alignment._STEP_BYTES, 7])
def test_overlaps_groups_and_links_match_brute_force_on_edge_cases(
    paths, plain_spans, monkeypatch, step_bytes
):
    monkeypatch.setattr(alignment, "_STEP_BYTES", step_bytes)
    aligner = Aligner(*map(read_vocabulary, paths))
    fragments = st.sampled_from([*FRAGMENTS, "▁", "<s>", "<0x41>", "aaaaaaa", "     "])

    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4)
    )
    @settings(max_examples=200, deadline=None, database=None)
    def assert_matches_reference(texts):
        columns = aligner.columns(pa.array(texts), details=True)[4:]
        for text, groups, links, a_ids, b_ids, overlaps in zip(
            texts, *(column.to_pylist() for column in columns)
        ):
            a, b = plain_spans(text)
            pairs = itertools.product(enumerate(a), enumerate(b))
            pairwise_overlaps = [
                (i, j, min(x[2], y[2]) - max(x[1], y[1])) for (i, x), (j, y) in pairs
            ]
            assert [a_ids, b_ids] == [[token for token, *_ in side] for side in (a, b)]
            assert list(zip(*overlaps.values())) == [
                overlap for overlap in pairwise_overlaps if overlap[2] > 0
            ]
            assert groups == format_groups(reference_groups(a, b))
            assert [((x, y), n) for x, y, n in zip(*links.values())] == sorted(
                plain_links(reference_groups(a, b)).items()
            )

    assert_matches_reference()


def test_large_group_links_are_counted_without_materializing(spark, paths, plain_spans):
    texts = ["er" * 50_000, "!" * 50_000]
    groups = [reference_groups(*plain_spans(text)) for text in texts]
    expected = [sum(len(a) * len(b) for a, b in doc_groups) for doc_groups in groups]
    result_df = align_tokens(
        make_documents(spark, list(enumerate(texts))), *paths
    ).select("doc_id", "n_links")
    assert (
        sorted_tuples(result_df) == list(enumerate(expected)) and max(expected) > 10**9
    )


def test_peak_memory_is_bounded_for_long_text(paths, plain_spans):
    aligner = Aligner(*map(read_vocabulary, paths))
    text = random_text(5, 2000) * 80
    tracemalloc.start()
    groups = aligner.columns(pa.array(["short", text, "short"]), details=False)[4]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert groups[1].as_py() == format_groups(
        reference_groups(*plain_spans(text))
    ) and peak_bytes < 50 * len(text)


def test_tied_pairs_are_all_marked_best(spark):
    schema = "links struct<a_id: array<int>, b_id: array<int>, n: array<bigint>>"
    aligned_df = spark.createDataFrame(
        [(([1, 1, 1], [5, 6, 7], [1, 9, 1]),), (([1, 1], [5, 7], [1, 1]),)], schema
    )
    assert sorted_tuples(count_pairs(aligned_df)) == [
        (1, 5, 2, True),
        (1, 6, 1, False),
        (1, 7, 2, True),
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark, no_docs, paths):
    docs_df = with_conflicting_columns(make_documents(spark, [(1, "unbelievable")]))
    row = score_links(align_tokens(docs_df, *paths, details=True)).first()
    assert (row.n, row["a.b"], row.text, sum(row.overlaps.n_bytes)) == (
        "own",
        "own",
        "unbelievable",
        13,
    )
    assert score_links(align_tokens(no_docs, *paths)).collect() == []
