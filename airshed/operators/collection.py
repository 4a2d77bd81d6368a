"""Success and failure metrics for feed polling, and deduplication of polls by time slot."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from airshed.functions.times import SECONDS_PER_HOUR, seconds_between
from airshed.functions.values import literal, percent
from airshed.operators.frames import aggregate, first_row_per_key, with_columns
from airshed.schemas import STATION_KEY
from airshed.sources.feed import ENVELOPE

_OUTCOME_COUNTS = {
    "collected": "count_if(usable)",
    "failed": "count_if(NOT usable)",
    "last_collected_at": "max(IF(usable, collected_at, NULL))",
}


def get_poll_outcomes(decoded_df: DataFrame) -> DataFrame:
    """Return one row per payload, with a ``usable`` flag and its occurrence count in ``copies``."""
    outcomes = with_columns(decoded_df, {"usable": "reason IS NULL"})
    return aggregate(outcomes, [*ENVELOPE, "usable"], {"copies": "count(*)"})


def count_outcomes(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return successful and failed poll counts and the latest success time, grouped by ``keys``."""
    return aggregate(outcomes, keys, _OUTCOME_COUNTS)


def audit_collection(decoded_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return poll counts per station, including those in ``stations`` that have no polls."""
    outcomes = get_poll_outcomes(decoded_df).unionByName(
        stations.select(*STATION_KEY), allowMissingColumns=True
    )
    counts = aggregate(
        outcomes,
        STATION_KEY,
        {**_OUTCOME_COUNTS, "repeated_rows": "coalesce(sum(copies - 1), 0)"},
    )
    failed_pct = f"{percent('failed', 'collected + failed')} AS failed_pct"
    return counts.selectExpr(
        *STATION_KEY,
        "collected",
        "failed",
        "repeated_rows",
        failed_pct,
        "last_collected_at",
    )


def slot_number(time_expr: str, start: datetime, interval_hours: int) -> str:
    """Return a SQL expression for the zero-based time slot containing ``time_expr``, counted from ``start``."""
    return f"int({seconds_between(literal(start), time_expr)} DIV {interval_hours * SECONDS_PER_HOUR})"


def deduplicate_polls_by_slot(
    decoded_df: DataFrame, start: datetime, interval_hours: int
) -> DataFrame:
    """Keep the earliest usable poll per station and slot, falling back to a failed one. Break ties by latest retry."""
    slotted_df = with_columns(
        decoded_df, {"slot": slot_number("collected_at", start, interval_hours)}
    )
    return first_row_per_key(
        slotted_df,
        [*STATION_KEY, "slot"],
        "reason IS NOT NULL, collected_at, payload_id DESC",
    )
