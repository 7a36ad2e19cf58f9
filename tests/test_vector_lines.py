"""Tests for parsing vectors from JSON Lines. The invalid lines are synthetic."""

import json
import math
import random
import re

import pytest

from shelfmatch.operators.vectors import explode_features
from shelfmatch.sources.store import Outputs
from shelfmatch.sources.vector_lines import (
    parse_lines,
    read_vectors,
    vectors_to_json_lines,
)
from tests import shops
from tests.support import rows_of, create_vector_df

EXPECTED_REJECT_REASONS = {
    '{"ItemID": 1, "a": 1e1, "": -0.5}': None,
    ' {"a\\"": 1, "\\u0049temID": "-7"}\t': None,
    '{"ItemID": 1, "a\\\\": 1, "~ItemID": 2, "end": 0}': None,
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    '[{"ItemID": 1, "a": 1}]': "malformed",
    '{"ItemID": 1, "a": 1},{"end":0}] ': "malformed",
    '{"ItemID": 1, "a": 1}{"ItemID": 2, "a": 1}': "malformed",
    "{'ItemID': 1, 'a': 1}": "malformed",
    '{"ItemID": 1, "a": Infinity}': "malformed",
    '{"ItemID": 1, "a": 01}': "malformed",
    '{"a": 1, "\\u0061": "x"}': "repeated_key",
    '{"ItemID": 1.0, "a": 1}': "bad_id",
    '{"ItemID": 1e1, "a": 1}': "bad_id",
    '{"ItemID": " 1", "a": 1}': "bad_id",
    '{"ItemID": "1\\n", "a": 1}': "bad_id",
    '{"ItemID": "~1", "a": 1}': "bad_id",
    '{"itemid": 1, "a": 1}': "bad_id",
    "{}": "bad_id",
    '{"ItemID": 1}': "no_features",
    '{"ItemID": 1, "a": "2"}': "bad_value",
    '{"ItemID": 1, "a": true}': "bad_value",
    '{"ItemID": 1, "a": 1e999}': "bad_value",
    '{"ItemID": 1, "a": {"b": 1, "b": 2}}': "bad_value",
}


def get_spark_reject_reasons(spark, lines):
    parsed_df = parse_lines(
        spark.createDataFrame(shops.table("vector_lines", enumerate(lines)))
    )
    return {
        lines[row.line_no]: row.reason
        for row in parsed_df.select("line_no", "reason").collect()
    }


def get_reference_reject_reason(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        pairs = json.loads(
            line, object_pairs_hook=tuple, parse_constant=reject_constant
        )
    except ValueError:
        return "malformed"
    if not isinstance(pairs, tuple):
        return "malformed"
    values = dict(pairs)
    if len(values) < len(pairs):
        return "repeated_key"
    if not re.fullmatch("-?[0-9]+", str(values.pop("ItemID", None))):
        return "bad_id"
    if not values:
        return "no_features"
    all_finite = all(
        type(value) in (int, float) and math.isfinite(value)
        for value in values.values()
    )
    return None if all_finite else "bad_value"


def test_parser_assigns_expected_reject_reasons(spark):
    assert (
        get_spark_reject_reasons(spark, list(EXPECTED_REJECT_REASONS))
        == EXPECTED_REJECT_REASONS
    )


def test_reject_reasons_match_reference_parser_on_fuzzed_lines(spark):
    rng, lines = random.Random(3), []
    for _ in range(4000):
        chars = list(
            rng.choice(
                [
                    '{"ItemID":12,"a":1.5,"aa":-2e1}',
                    '{"b\\"":[1],"ItemID":"3"}',
                    '{"ItemID":4}',
                ]
            )
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                [*'"\\{}[],: 0.e-a~', "", ""]
            )
        lines.append("".join(chars))
    assert get_spark_reject_reasons(spark, lines) == {
        line: get_reference_reject_reason(line) for line in lines
    }


def test_serialized_lines_are_valid_json_and_round_trip(spark):
    values = {
        'q"\\\n': 0.1 + 0.2,
        "色": 5e-324,
        "a.b ": -1.7976931348623157e308,
        "zero": 0.0,
    }
    vectors = create_vector_df(spark, {shops.HUGE_ID: values})
    lines = vectors_to_json_lines(vectors)
    assert json.loads(lines.first()[0]) == values | {"ItemID": shops.HUGE_ID}
    assert rows_of(
        parse_lines(lines.toDF("json_text")).select(*vectors.columns)
    ) == rows_of(vectors)


def test_keeps_last_valid_line_per_item_across_files_and_splits(
    spark, tmp_path, settings
):
    settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "a.json").write_text(
        '{"ItemID": 1, "v": -1}\n{"ItemID": 9, "v": -1}\n'
    )
    (export_dir / "b.json").write_text(
        "".join(f'{{"ItemID": {n % 2}, "v": {n}}}\n' for n in range(200))
        + '{"ItemID": 1}'
    )
    outputs = Outputs(spark, tmp_path / "out")
    latest_df = read_vectors(spark, str(export_dir), outputs)
    assert rows_of(explode_features(latest_df)) == [
        (0, "v", 198),
        (1, "v", 199),
        (9, "v", -1),
    ]
    assert rows_of(outputs.table("invalid_lines").read().drop("position")) == [
        ('{"ItemID": 1}', "no_features")
    ]
