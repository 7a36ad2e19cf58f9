from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from shelfmatch.llm.token_files import PieceEncoder, read_token_files, write_token_files
from shelfmatch.llm.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.corpora import make_documents, get_physical_plan, random_text

pytestmark = pytest.mark.usefixtures("vocabularies")

FRAGMENTS = [
    *" \t\n\r\u00a0\u2003\u3000\x85\x1c'sAé汉7½.!_<|>😀\u0301",
    "ll",
    "the",
    "<|endoftext|>",
]
TRICKY_BATCHES = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.mark.parametrize(
    "file_name, as_text",
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_cached_piece_encoding_matches_full_text_encoding(
    file_name, as_text, monkeypatch
):
    monkeypatch.setattr("shelfmatch.llm.token_files.CACHED_PIECES", 300)
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    reference_tokenizer.encode_special_tokens = as_text
    encoder = PieceEncoder(read_vocabulary(vocabulary_path(file_name)), as_text)

    @given(TRICKY_BATCHES)
    @example(["\n\n", "next", "", "a  ", "b"])
    @settings(max_examples=400, deadline=None)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["before", *texts]).slice(1))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_matches_reference()


def test_edge_case_rows_round_trip_in_id_order_with_offsets(
    spark, odd_docs, odd_rows, tokenizer_path, tmp_path
):
    write_token_files(odd_docs, str(tmp_path), tokenizer_path, end_id=0, files=4)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in sorted(
        odd_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert (
        list(
            map(
                tuple, read_token_files(spark, str(tmp_path)).orderBy("start").collect()
            )
        )
        == expected
    )


def test_write_interrupted_before_manifest_is_unreadable_until_resumed(
    spark, tokenizer_path, tmp_path, stopped_at
):
    docs_df = make_documents(spark, [(1, "one"), (2, "two")])
    path = str(tmp_path)
    write_token_files(docs_df.limit(1), path, tokenizer_path)
    with stopped_at(tmp_path / "_pending/manifest"):
        write_token_files(docs_df, path, tokenizer_path, load="second")
    with pytest.raises(FileNotFoundError, match="incomplete"):
        read_token_files(spark, path)
    written_files = set((tmp_path / "tokens").iterdir())
    write_token_files(docs_df, path, tokenizer_path, load="second")
    assert (
        read_token_files(spark, path).count() == 2
        and set((tmp_path / "tokens").iterdir()) == written_files
    )


def test_files_are_sorted_striped_and_indexed(spark, tokenizer_path, tmp_path):
    docs_df = make_documents(
        spark, [(2 * (n * 7919 % 6000), random_text(n, 60)) for n in range(6000)]
    )
    write_token_files(
        docs_df,
        str(tmp_path),
        tokenizer_path,
        files=2,
        stripe_bytes=64 << 10,
        index_stride=1000,
    )
    files = [
        orc.ORCFile(path) for path in sorted(Path(tmp_path, "tokens").glob("part-*"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(0, 12_000, 2))
    assert len(files) == 2 and all(
        file.nstripes > 1 and file.row_index_stride == 1000 for file in files
    )

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    # Odd ids are absent but fall within the row groups' min/max statistics, so only the Bloom filter can prune them.
    assert min(map(count_scanned_rows, (501, 503, 505))) == 0
    assert "EqualTo(doc_id,5000)" in get_physical_plan(
        read_token_files(spark, str(tmp_path)).filter("doc_id = 5000")
    )


def test_empty_input_produces_empty_dataset(spark, no_docs, tokenizer_path, tmp_path):
    write_token_files(no_docs, str(tmp_path), tokenizer_path, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
