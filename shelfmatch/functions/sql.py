"""Helpers for writing DataFrame transformations as SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INFINITY = "double('inf')"


def column(name: str) -> str:
    """Quote a column name that may contain spaces, dots or keywords."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Quote a string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_finite(value: str) -> str:
    """Check that a number is not null, NaN or infinite. The predicate never evaluates to null."""
    return f"coalesce(abs({value}) < {INFINITY}, false)"


def literal_at(numbers: Iterable[int], index: str) -> str:
    """Return the element of an array literal at a 0-based index."""
    return f"array({', '.join(f'{int(number)}L' for number in numbers)})[int({index})]"


def array_of_structs(records: Iterable[Mapping[str, str]]) -> str:
    """Build an array with one struct per mapping of field names to SQL expressions."""
    structs = (
        ", ".join(f"{text(name)}, {expr}" for name, expr in record.items())
        for record in records
    )
    return f"array({', '.join(f'named_struct({fields})' for fields in structs)})"


def aggregate_by(
    rows: DataFrame, keys: Iterable[str], /, **aggregations: str
) -> DataFrame:
    """Group by ``keys`` and compute one named aggregate per keyword argument."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {column(name)}") for name, expr in aggregations.items())
    )


def extend(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_columns_once(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns through a generator, so predicate pushdown does not re-evaluate them."""
    return rows.selectExpr("*", f"inline_outer({array_of_structs([columns])})")
