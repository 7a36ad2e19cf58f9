"""Helpers for building small inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from shelfmatch.cli import discover_jobs
from shelfmatch.sources.tables import SCHEMAS
from shelfmatch.statements import load_sql


def run_sql(sql, data_dir):
    # The reference queries compare all pairs. Disable spilling so large inputs fail instead of filling the disk.
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "8GB"}
    ) as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(table):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert that column names and rows match, ignoring row order, with a float tolerance of about 1e-9."""
    assert actual.schema.names == expected.schema.names
    actual, expected = rows_of(actual), rows_of(expected)
    differences = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _values_match(got, wanted)
    ]
    assert (
        not differences
    ), f"{len(differences)} of {len(expected)} rows differ, first {differences[:3]}"
    assert len(actual) == len(expected)


def _row_sort_key(row):
    floats = [
        (value is None, value or 0.0)
        for value in row
        if isinstance(value, float | None)
    ]
    return repr([value for value in row if not isinstance(value, float | list)]), floats


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1.5e-9)
    if isinstance(got, tuple):
        return all(map(_values_match, got, wanted))
    return got == wanted


def run_reference_sql(name, data_dir):
    return run_sql(load_sql(name), data_dir)


def assert_job_matches_sql(spark, name, data_dir, **options):
    assert_same_rows(
        discover_jobs()[name](spark, data_dir, **options).toArrow(),
        run_reference_sql(name, data_dir),
    )


def create_vector_df(spark, vectors):
    """Create a vector DataFrame from an ``{item_id: {feature: value}}`` mapping."""
    rows = [
        {
            "item_id": item,
            "names": sorted(values),
            "vals": [float(values[name]) for name in sorted(values)],
        }
        for item, values in vectors.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def centered_vectors(data_dir):
    vectors = {}
    for item, feature, value in rows_of(run_reference_sql("centered_stored", data_dir)):
        vectors.setdefault(item, {})[feature] = value
    return vectors


def dot(left, right):
    return math.fsum(
        value * right[name] for name, value in left.items() if name in right
    )


def cosine(left, right):
    return dot(left, right) / math.sqrt(dot(left, left)) / math.sqrt(dot(right, right))
