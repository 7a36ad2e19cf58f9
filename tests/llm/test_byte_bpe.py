import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmatch.llm import byte_bpe
from shelfmatch.llm.vocabularies import read_vocabulary
from tests.llm.corpora import make_documents, get_physical_plan, sorted_tuples

TRICKY_TEXTS = st.text(
    " \t\n\r\u00a0\u3000\x1c'sltdAé汉07½.,!-_<|>😀\u0301", max_size=60
)


@pytest.fixture(scope="module")
def codecs(ranks_path):
    return [
        byte_bpe.Codec(read_vocabulary(ranks_path), chunk_chars)
        for chunk_chars in (1, 2, 7)
    ]


@given(text=TRICKY_TEXTS)
@settings(max_examples=1000, deadline=None)
def test_chunking_preserves_token_ids(codecs, plain_encoding, text):
    for codec in codecs:
        assert codec.encode(text).tolist() == plain_encoding.encode_ordinary(text)


def test_chunk_size_is_bounded_even_without_whitespace():
    for text in ("word " * 1000, "汉字没有空格，" * 1000, "a1" * 1000):
        chunks = list(byte_bpe.split_into_chunks(text, 50))
        assert "".join(chunks) == text and max(map(len, chunks)) <= 50


@pytest.mark.parametrize(
    "lead",
    [3, byte_bpe.CHUNK_CHARS - 1, byte_bpe.CHUNK_CHARS, byte_bpe.CHUNK_CHARS + 1],
)
def test_whitespace_run_exceeding_regex_limit_round_trips(ranks_path, lead):
    codec = byte_bpe.Codec(read_vocabulary(ranks_path))
    text = "a" * lead + " " * 1_100_000 + "b"
    assert codec.decode(codec.encode(text).tolist()) == text.encode()


def test_edge_case_rows_match_unchunked_encoding_and_round_trip(
    odd_docs, odd_rows, ranks_path, plain_encoding
):
    encoded_df = byte_bpe.encode(odd_docs, ranks_path, chunk_chars=1000)
    result_df = byte_bpe.decode(encoded_df, ranks_path).select(
        "doc_id", "n_tokens", "token_ids", "decoded", "row"
    )
    expected = []
    for doc_id, text in odd_rows:
        token_ids = plain_encoding.encode_ordinary(text or "")
        expected.append(
            (doc_id, len(token_ids), token_ids, (text or "").encode(), "own")
        )
    assert sorted_tuples(result_df) == sorted_tuples(expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_packed_ids_are_little_endian_uint32(spark, ranks_path, plain_encoding):
    text = "Grüße, 世界!"
    token_ids = plain_encoding.encode_ordinary(text)
    result_df = byte_bpe.round_trip(
        make_documents(spark, [(1, text)]), ranks_path, packed=True
    )
    assert tuple(result_df.select("token_ids", "decoded").first()) == (
        struct.pack(f"<{len(token_ids)}I", *token_ids),
        text.encode(),
    )
    assert (
        byte_bpe.decode(result_df.select("token_ids"), ranks_path).first().decoded
        == text.encode()
    )


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(
    spark, ranks_path, plain_encoding
):
    partial_utf8_id = plain_encoding.encode_single_token(b"\xf0")
    rows = [
        (0, [partial_utf8_id]),
        (1, []),
        (2, None),
        (3, [None]),
        (4, [-5]),
        (5, [10**6]),
    ]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), ranks_path
    )
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == [
        b"\xf0",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_empty_result(no_docs, ranks_path):
    assert byte_bpe.round_trip(no_docs, ranks_path).collect() == []


@pytest.mark.parametrize("space", ["\n", " \n", "\u3000"])
def test_long_whitespace_run_is_split_from_single_preceding_character(
    ranks_path, space
):
    whitespace = space * (1_100_000 // len(space))
    assert list(byte_bpe.split_into_chunks(f"a{whitespace}b{whitespace}", 1000)) == [
        "a",
        f"{whitespace}b",
        whitespace,
    ]
    codec = byte_bpe.Codec(read_vocabulary(ranks_path))
    assert (
        codec.decode(codec.encode(f"a{whitespace}b").tolist())
        == f"a{whitespace}b".encode()
    )
