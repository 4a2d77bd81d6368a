"""SQL expressions for literals, missing-value handling and basic numeric operations."""

from collections.abc import Iterable, Sequence
from datetime import datetime

MISSING_MARKER = -1
# Computed doubles are compared with this tolerance, or rounded to this many decimals, so that the order in
# which partitions are summed cannot change a threshold check or a ranking.
FLOAT_TOLERANCE = 1e-9
DECIMALS = 9

_INFINITY = "double('inf')"
_DECIMAL_PATTERN = r"^[-+.\s]*+\d[-+.\deE\s]*+$"
# Escape ``$`` because Spark applies ``${name}`` variable substitution even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})

Literal = str | bool | int | float | datetime | None


def literal(value: Literal) -> str:
    """Render a Python value as a SQL literal. Floats become ``DOUBLE`` and datetimes ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def array_literal(values: Iterable[Literal]) -> str:
    """Render Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_finite(value: str) -> str:
    """Check that the value is not NaN or infinite. Spark orders NaN above infinity, so one comparison covers both."""
    return f"abs({value}) < {_INFINITY}"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def is_valid(value: str) -> str:
    """Check that the value is finite and not the missing-value sentinel."""
    return f"({is_finite(value)} AND {value} <> {MISSING_MARKER})"


def valid(value: str) -> str:
    """Replace NaN, infinities and the missing-value sentinel with null."""
    return f"IF({is_valid(value)}, {value}, NULL)"


def is_concentration(value: str) -> str:
    """Check that the value is finite and non-negative."""
    return f"({value} >= 0 AND {value} < {_INFINITY})"


def non_negative_or_null(value: str) -> str:
    """Replace NaN, infinities and negative numbers with null."""
    return f"IF({is_concentration(value)}, {value}, NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal string as a double, or null if invalid. A plain cast would also accept ``1f`` and ``NaN``."""
    return f"try_cast(IF({text} RLIKE {literal(_DECIMAL_PATTERN)}, {text}, NULL) AS DOUBLE)"


def all_of(conditions: Iterable[str]) -> str:
    """Combine ``conditions`` with ``AND``; true if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def is_in(value: str, choices: Iterable[Literal]) -> str:
    """Build an ``IN`` predicate; false if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def label_by_thresholds(
    value: str,
    operator: str,
    thresholds: Iterable[tuple[float, Literal]],
    default: Literal,
) -> str:
    """Return the label of the first ``(bound, label)`` pair that satisfies ``value <operator> bound``."""
    when_clauses = " ".join(
        f"WHEN {value} {operator} {bound} THEN {literal(label)}"
        for bound, label in thresholds
    )
    return f"CASE {when_clauses} WHEN {value} IS NOT NULL THEN {literal(default)} END"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return f"try_divide(100 * ({numerator}), {denominator})"


def round_for_comparison(value: str) -> str:
    """Round the value to the precision used for rankings and threshold checks."""
    return f"round({value}, {DECIMALS})"


def median_of_three(a: str, b: str, c: str) -> str:
    """Return the median of three values, ignoring nulls. With two non-null values, this is their mean."""
    median = f"greatest(least({a}, {b}), least(greatest({a}, {b}), {c}))"
    midrange = f"(least({a}, {b}, {c}) + greatest({a}, {b}, {c})) / 2"
    return f"IF({a} IS NULL OR {b} IS NULL OR {c} IS NULL, {midrange}, {median})"


def row_statistics(values: Sequence[str]) -> dict[str, str]:
    """Return the row-wise ``sum``, ``mean`` and sample ``std`` of ``values``, ignoring nulls."""
    total = "(" + " + ".join(f"coalesce({value}, 0)" for value in values) + ")"
    count = "(" + " + ".join(flag(f"{value} IS NOT NULL") for value in values) + ")"
    mean = f"try_divide({total}, {count})"
    sum_of_squares = " + ".join(
        f"coalesce(pow({mean} - {value}, 2), 0)" for value in values
    )
    return {
        "sum": total,
        "mean": mean,
        "std": f"sqrt(try_divide({sum_of_squares}, greatest({count} - 1, 0)))",
    }
