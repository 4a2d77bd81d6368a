"""Row numbers, running totals and exact quantiles for groups of any size.

Range partitioning splits a large group into consecutive partitions on different executors. Each partition
then needs only its offset, the total of the preceding partitions, which is one small row per partition.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airshed.functions.values import array_literal, literal
from airshed.operators.frames import aggregate, cached, with_columns
from airshed.sources.scratch import stage

POSITION_COL = "series_position"
LENGTH_COL = "series_length"
# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

_TEMP_COLUMNS = ("slice", "in_slice", "weight_before", "group_weight")


@dataclass(frozen=True)
class Quantiles:
    """Linearly interpolated quantiles of ``value``, ignoring nulls, as an array in the order of ``fractions``."""

    value: str
    fractions: Sequence[float]

    def in_one_task(self) -> str:
        """Return SQL for the exact aggregate, which holds all distinct values of a group in memory."""
        return f"percentile({self.value}, {array_literal(self.fractions)})"

    def estimated(self) -> str:
        """Return SQL that approximates the quantiles in one pass with bounded memory."""
        return f"percentile_approx({self.value}, {array_literal(self.fractions)}, {SKETCH_ACCURACY})"


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition and sort ``df``. Range bounds are sampled, so stage it to keep repeated reads consistent."""
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return stage(
        with_columns(
            sorted_df,
            {
                "slice": "spark_partition_id()",
                "in_slice": "monotonically_increasing_id()",
            },
        )
    )


def _compute_partition_offsets(
    subtotals: DataFrame, keys: Sequence[str], partition_col: str
) -> DataFrame:
    """Replace each partition's ``weight`` with the total of the preceding partitions and the group total."""
    window_spec = f"PARTITION BY {', '.join(keys)}"
    exprs = {
        "weight_before": f"sum(weight) OVER ({window_spec} ORDER BY {partition_col}) - weight",
        "group_weight": f"sum(weight) OVER ({window_spec})",
    }
    return with_columns(subtotals, exprs).drop("weight")


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's zero-based index in its group (``POSITION_COL``) and the group size (``LENGTH_COL``)."""
    sorted_df = _range_partition_and_sort(df, keys, order)
    counts = aggregate(
        sorted_df,
        [*keys, "slice"],
        {"weight": "count(*)", "slice_start": "min(in_slice)"},
    )
    joined = sorted_df.join(
        stage(_compute_partition_offsets(counts, keys, "slice")), [*keys, "slice"]
    )
    exprs = {
        POSITION_COL: "weight_before + in_slice - slice_start",
        LENGTH_COL: "group_weight",
    }
    return with_columns(joined, exprs).drop("slice_start", *_TEMP_COLUMNS)


def renumber_rows(df: DataFrame, keys: Sequence[str], block_col: str) -> DataFrame:
    """Make ``POSITION_COL`` contiguous after a filter. ``block_col`` must identify consecutive, bounded blocks."""
    counts = aggregate(df, [*keys, block_col], {"weight": "count(*)"})
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)}, {block_col} ORDER BY {POSITION_COL})"
    joined = with_columns(df, {"in_slice": row_number}).join(
        stage(_compute_partition_offsets(counts, keys, block_col)), [*keys, block_col]
    )
    exprs = {POSITION_COL: "weight_before + in_slice - 1", LENGTH_COL: "group_weight"}
    return with_columns(joined, exprs).drop(*_TEMP_COLUMNS)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str
) -> DataFrame:
    """Add ``running_total``, the sum of ``weight`` up to and including each row, and ``grand_total``."""
    sorted_df = _range_partition_and_sort(df, keys, order)
    subtotals = aggregate(sorted_df, [*keys, "slice"], {"weight": f"sum({weight})"})
    window_spec = f"PARTITION BY {', '.join(keys)}, slice ORDER BY in_slice ROWS UNBOUNDED PRECEDING"
    exprs = {
        "running_total": f"weight_before + sum({weight}) OVER ({window_spec})",
        "grand_total": "group_weight",
    }
    return with_columns(
        sorted_df.join(
            _compute_partition_offsets(subtotals, keys, "slice"), [*keys, "slice"]
        ),
        exprs,
    ).drop(*_TEMP_COLUMNS)


def _quantiles_from_weights(
    counts: DataFrame, keys: Sequence[str], wanted: Mapping[str, Quantiles]
) -> DataFrame:
    exprs = {
        name: f"percentile(observed, {array_literal(quantiles.fractions)}, count) FILTER (WHERE variable = {variable})"
        for variable, (name, quantiles) in enumerate(wanted.items())
    }
    return aggregate(counts, keys, exprs)


def _quantiles_from_ranks(
    counts: DataFrame, keys: Sequence[str], wanted: Mapping[str, Quantiles]
) -> DataFrame:
    def build_quantile_expr(variable: int, fraction: float) -> str:
        rank = f"IF(variable = {variable}, (grand_total - 1) * {literal(float(fraction))}, NULL)"
        lower = f"min(observed) FILTER (WHERE running_total > floor({rank}))"
        upper = f"min(observed) FILTER (WHERE running_total > ceil({rank}))"
        weight = f"max({rank} - floor({rank}))"
        return f"IF({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"

    exprs = {
        name: f"array({', '.join(build_quantile_expr(variable, fraction) for fraction in quantiles.fractions)})"
        for variable, (name, quantiles) in enumerate(wanted.items())
    }
    return aggregate(
        with_running_totals(counts, [*keys, "variable"], ["observed"], "count"),
        keys,
        exprs,
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, Quantiles],
    max_distinct: int,
) -> DataFrame:
    """Compute the ``wanted`` quantiles per group in a single scan and stage the result. All-null groups are omitted.

    Value counts are pre-aggregated before the shuffle. Sensor resolution usually limits a group to at most
    ``max_distinct`` distinct values, so one task can compute a weighted percentile. Otherwise a running
    total over the sorted counts gives the rank range of each value.
    """
    values = ", ".join(f"double({quantiles.value})" for quantiles in wanted.values())
    unpivoted = df.selectExpr(
        *keys, f"posexplode(array({values})) AS (variable, observed)"
    )
    with cached(
        unpivoted.where("observed IS NOT NULL")
        .groupBy(*keys, "variable", "observed")
        .count()
    ) as counts:
        is_low_cardinality = (
            counts.groupBy(*keys, "variable")
            .count()
            .where(f"count > {max_distinct}")
            .isEmpty()
        )
        return stage(
            (_quantiles_from_weights if is_low_cardinality else _quantiles_from_ranks)(
                counts, keys, wanted
            )
        )
