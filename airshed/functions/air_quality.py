"""SQL expressions for air-quality index (AQI) health bands and related weather formulas."""

from collections.abc import Sequence

from airshed.functions.values import MISSING_MARKER, Literal, label_by_thresholds

MAX_AQI = 500
# The six health bands: inclusive upper AQI bounds for the first five, and each band's name and colour.
BAND_LIMITS = (50, 100, 150, 200, 300)
BAND_NAMES = (
    "Good",
    "Moderate",
    "Unhealthy for Sensitive Groups",
    "Unhealthy",
    "Very Unhealthy",
    "Hazardous",
)
BAND_COLORS = ("#10b981", "#f59e0b", "#ff7e5f", "#ef4444", "#991b1b", "#7f1d1d")
SHORT_BAND_NAMES = tuple(name.removesuffix(" Groups") for name in BAND_NAMES)

VALID_AQI_CONDITION = f"aqi > 0 AND aqi < {MAX_AQI}"


def _label_by_band(aqi: str, labels: Sequence[Literal]) -> str:
    return label_by_thresholds(
        aqi, "<=", zip(BAND_LIMITS, labels[:-1], strict=True), labels[-1]
    )


def category_code(aqi: str) -> str:
    """Return the band code (1 to 6), or 0 if the AQI is null or the missing-value sentinel."""
    return f"IF({aqi} <> {MISSING_MARKER}, {_label_by_band(aqi, range(1, 7))}, 0)"


def category_level(aqi: str) -> str:
    """Return the band as an ordinal feature (0.0 to 5.0), or null if the AQI is out of range."""
    return f"IF({aqi} > 0 AND {aqi} <= {MAX_AQI}, double({_label_by_band(aqi, range(6))}), NULL)"


def category_name(aqi: str) -> str:
    """Return the band name, or null if the AQI is null or the missing-value sentinel."""
    return f"IF({aqi} <> {MISSING_MARKER}, {band_name(aqi)}, NULL)"


def band_name(aqi: str) -> str:
    """Return the band name for a value that cannot be the missing-value sentinel, such as a forecast."""
    return _label_by_band(aqi, BAND_NAMES)


def band_color(aqi: str) -> str:
    """Return the band's dashboard colour."""
    return _label_by_band(aqi, BAND_COLORS)


def estimated_dew_point(temperature: str, humidity: str) -> str:
    """Estimate the dew point as ``T - (100 - RH) / 5``, marking it missing unless both inputs are positive."""
    estimate = f"{temperature} - (100 - {humidity}) / 5"
    return f"IF({temperature} > 0 AND {humidity} > 0, {estimate}, {MISSING_MARKER})"
