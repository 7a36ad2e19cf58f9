import pytest

from shelfmatch.llm import token_counts
from tests.llm.corpora import sorted_tuples

SPANS_SCHEMA = (
    "doc_id int, text string, spans array<struct<name: string, start: int, end: int>>"
)


def brute_force(encoding, text, spans, rule):
    """Return per-span and unassigned token counts, based on the characters that each token's bytes overlap."""
    byte_to_char = [index for index, char in enumerate(text) for _ in char.encode()]
    counts = [0] * len(spans)
    unassigned = 0
    offset = 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        char_positions, offset = set(
            byte_to_char[offset : offset + len(token)]
        ), offset + len(token)
        overlaps = {
            n: size
            for n, (a, b) in enumerate(spans)
            if (size := sum(a <= pos < b for pos in char_positions))
        }
        if not overlaps:
            unassigned += 1
        elif rule == "split":
            for n, size in overlaps.items():
                counts[n] += size / sum(overlaps.values())
        else:
            counts[
                {
                    "first": min(overlaps),
                    "last": max(overlaps),
                    "largest": max(overlaps, key=overlaps.get),
                }[rule]
            ] += 1
    return counts, unassigned


@pytest.mark.parametrize("rule", token_counts.ALLOCATION_RULES)
def test_allocation_rules_match_brute_force(spark, ranks_path, plain_encoding, rule):
    text = (
        "Internationalization 😀 of the größte 汉字 documents,  then some information"
    )
    layouts = [
        [(a, a + width) for a in range(0, 68, step)]
        for width, step in ((1, 1), (2, 2), (3, 4), (5, 5), (2, 9))
    ]
    rows = [
        (n, text, [("part", *span) for span in reversed(spans)])
        for n, spans in enumerate(layouts)
    ]
    for row in token_counts.count_by_span(
        spark.createDataFrame(rows, SPANS_SCHEMA), ranks_path, "spans", rule
    ).collect():
        counts, unassigned = brute_force(
            plain_encoding, text, layouts[row.doc_id], rule
        )
        assert [part.n_tokens for part in row.parts] == pytest.approx(counts)
        assert row.n_unassigned == unassigned
        assert sum(counts) + unassigned == pytest.approx(row.n_tokens)


def test_token_spanning_fields_is_allocated_by_rule(spark, ranks_path):
    # The three fields concatenate to the single token " information".
    docs_df = spark.createDataFrame(
        [(" in", "format", "ion")], "a string, b string, c string"
    )
    expected = {
        "first": [1, 0, 0],
        "last": [0, 0, 1],
        "largest": [0, 1, 0],
        "split": [0.25, 0.5, 0.25],
    }
    for rule, counts in expected.items():
        parts = (
            token_counts.count_by_field(docs_df, ranks_path, ["a", "b", "c"], "", rule)
            .first()
            .parts
        )
        assert [(part.name, part.n_tokens, part.n_crossing) for part in parts] == list(
            zip("abc", counts, [1, 1, 1])
        )


def test_separators_are_unassigned_and_null_fields_are_empty(spark, ranks_path):
    docs_df = spark.createDataFrame(
        [("the", None, "and")], "a string, b string, c string"
    )
    row = token_counts.count_by_field(
        docs_df, ranks_path, ["a", "b", "c"], "\n"
    ).first()
    assert [tuple(part)[:4] for part in row.parts] == [
        ("a", 0, 3, 1),
        ("b", 4, 4, 0),
        ("c", 5, 8, 1),
    ]
    assert (row.n_tokens, row.n_unassigned) == (4, 2)


def test_invalid_spans_are_clamped_or_dropped(spark, ranks_path):
    spans = [
        ("late", 2, 99),
        None,
        ("open", None, 3),
        ("early", -5, 3),
        ("reversed", 9, 1),
    ]
    docs_df = spark.createDataFrame(
        [(1, "the end", spans), (2, "the end", None), (3, None, spans)], SPANS_SCHEMA
    )
    first, second, third = (
        token_counts.count_by_span(docs_df, ranks_path, "spans")
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(part)[:4] for part in first.parts] == [
        ("early", 0, 3, 1),
        ("late", 3, 7, 1),
        ("reversed", 7, 7, 0),
    ]
    assert (second.parts, second.n_unassigned, third.n_tokens) == ([], 2, 0)


def test_section_counts_sum_to_total_for_edge_case_rows(
    odd_docs, odd_rows, ranks_path, plain_encoding
):
    rows = token_counts.count_by_section(odd_docs, ranks_path).collect()
    expected = [
        (doc_id, len(plain_encoding.encode_ordinary(text or "")))
        for doc_id, text in odd_rows
    ]
    assert sorted_tuples((row.doc_id, row.n_tokens) for row in rows) == sorted_tuples(
        expected
    )
    for row in rows:
        assert sum(part.n_tokens for part in row.parts) == row.n_tokens
        assert "".join(row.text[part.start : part.end] for part in row.parts) == (
            row.text or ""
        )


def test_handles_empty_input_and_rejects_unknown_rule(no_docs, ranks_path):
    assert token_counts.count_by_section(no_docs, ranks_path).collect() == []
    with pytest.raises(ValueError, match="rule"):
        token_counts.count_by_section(no_docs, ranks_path, rule="random")
