"""SQL expressions for sparse feature vector arithmetic.

Internally, a vector is two parallel arrays, ``names`` (sorted) and ``vals``. A missing feature
has no entry. This differs from an explicit zero, which counts toward the mean.
"""

from shelfmatch.functions.sql import INFINITY


def invalid_reason(features: str) -> str:
    """Return the reason an array of (feature, feature_value) entries is invalid, or null if it is valid."""
    distinct_names = f"array_except({features}.feature, array(string(NULL)))"
    return f"""CASE
        WHEN {features} IS NULL OR size({features}) = 0 THEN 'no_features'
        WHEN size({distinct_names}) < size({features}) THEN 'missing_or_repeated_name'
        WHEN NOT {all_finite(f"{features}.feature_value")} THEN 'bad_value'
    END"""


def all_finite(vals: str) -> str:
    """Check that a non-empty array contains no nulls, NaNs or infinities."""
    # array_contains returns null instead of false when the array contains a null.
    no_null_or_nan = f"array_contains({vals}, double('nan')) <=> false"
    return f"({no_null_or_nan} AND array_min({vals}) > -{INFINITY} AND array_max({vals}) < {INFINITY})"


def to_entries(names: str = "names", vals: str = "vals") -> str:
    """Convert a vector to its storage format, an array of (feature, feature_value) structs."""
    return f"zip_with({names}, {vals}, (n, x) -> named_struct('feature', n, 'feature_value', x))"


def get_feature_value(name: str, of: str = "") -> str:
    """Return the value of the named feature, or null if it is missing. ``of`` is the vector's column prefix."""
    return f"get({of}vals, int(array_position({of}names, {name})) - 1)"


def is_constant(vals: str = "vals") -> str:
    return f"(array_min({vals}) = array_max({vals}))"


def is_zero(vals: str = "vals") -> str:
    return f"(array_min({vals}) = 0 AND array_max({vals}) = 0)"


def mean(vals: str = "vals") -> str:
    """Compute the vector's mean. The result is exact for a constant vector, so centering it yields zeros."""
    return f"if({is_constant(vals)}, {vals}[0], aggregate({vals}, 0D, (s, x) -> s + x) / size({vals}))"


def norm(vals: str = "vals") -> str:
    """Compute the L2 norm, falling back to the slower ``hypot`` when squaring could overflow or underflow."""
    return f"""if(
        greatest(-array_min({vals}), array_max({vals})) BETWEEN 1e-140D AND 1e140D,
        sqrt(aggregate({vals}, 0D, (s, x) -> s + x * x)),
        aggregate({vals}, 0D, (s, x) -> hypot(s, x)))"""


def centered(vals: str = "vals") -> str:
    return _apply_elementwise(vals, "-", mean(vals))


def divide_by_mean(vals: str = "vals") -> str:
    return _apply_elementwise(vals, "/", f"nullif({mean(vals)}, 0)")


def l2_normalize(vals: str = "vals") -> str:
    return _apply_elementwise(vals, "/", f"nullif({norm(vals)}, 0)")


def dot(names: str, vals: str, of: str = "") -> str:
    """Compute the dot product of the given vector and the row's vector (prefixed by ``of``) over shared features."""
    products = f"zip_with({names}, {vals}, (n, x) -> x * coalesce({get_feature_value('n', of)}, 0))"
    return f"aggregate({products}, 0D, (s, x) -> s + x)"


def _apply_elementwise(vals: str, operator: str, operand: str) -> str:
    # Inlining the operand in the lambda would re-evaluate it for every element. Adding 0 normalizes -0 to 0.
    return f"zip_with({vals}, array_repeat({operand}, size({vals})), (x, y) -> x {operator} y + 0D)"
