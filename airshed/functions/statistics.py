"""Aggregate SQL expressions that safely handle constant and very small groups."""

from airshed.functions.values import FLOAT_TOLERANCE

IQR_MULTIPLIER = 1.5


def is_non_constant(value: str) -> str:
    """Check whether a group has at least two distinct values. Unlike testing variance > 0, this is exact."""
    return f"coalesce(min({value}) < max({value}), false)"


def pearson(x: str, y: str) -> str:
    """Return the Pearson correlation over non-null pairs, or null if either column is constant in those rows.

    The built-in ``corr`` divides by zero on a constant column, which is an error in ANSI mode.
    """
    paired_x = f"IF({y} IS NULL, NULL, {x})"
    paired_y = f"IF({x} IS NULL, NULL, {y})"
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y}))"
    return f"IF({is_non_constant(paired_x)} AND {is_non_constant(paired_y)}, IF(abs({r}) > 1, sign({r}), {r}), NULL)"


def sample_deviation(value: str) -> str:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
    return f"CASE WHEN count({value}) < 2 THEN NULL WHEN {is_non_constant(value)} THEN stddev_samp({value}) ELSE 0 END"


def sample_skewness(value: str) -> str:
    """Return the bias-corrected skewness: null for fewer than three values, 0 if all are equal."""
    n = f"double(count({value}))"
    corrected = f"skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2)"
    return f"CASE WHEN {n} < 3 THEN NULL WHEN {is_non_constant(value)} THEN {corrected} ELSE 0 END"


def sample_kurtosis(value: str) -> str:
    """Return the bias-corrected excess kurtosis: null for fewer than four values, 0 if all are equal."""
    n = f"double(count({value}))"
    corrected = (
        f"(({n} + 1) * kurtosis({value}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))"
    )
    return f"CASE WHEN {n} < 4 THEN NULL WHEN {is_non_constant(value)} THEN {corrected} ELSE 0 END"


def iqr_fences(q1: str, q3: str, multiplier: float = IQR_MULTIPLIER) -> tuple[str, str]:
    """Return the lower and upper outlier bounds based on the interquartile range (Tukey's fences)."""
    margin = f"{multiplier} * ({q3} - {q1})"
    return f"{q1} - {margin}", f"{q3} + {margin}"


def within_bounds(value: str, lower: str, upper: str) -> str:
    """Check whether a value is within inclusive bounds, allowing for floating-point error."""
    return f"({value} >= {lower} - {FLOAT_TOLERANCE} AND {value} <= {upper} + {FLOAT_TOLERANCE})"
