"""Skew-aware operations on ordered series of rows, such as each station's readings.

A window over ``station_id`` sends a whole station to one task, and one station may hold a third of the
data. :class:`Series` therefore counts the rows per key first and keeps two DataFrames:

* Short series are shuffled by key once. Every later step is a plain window on that partitioning.
* Long series are never processed by a single task. Their statistics are aggregated and joined back, and
  their windows run on blocks of consecutive rows that overlap by the extent of the window frame.

Operators are written once, against :class:`Series`, and return the same rows on either path.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from airshed.operators.frames import (
    ColumnExprs,
    aggregate,
    cached,
    get_available_columns,
    get_num_partitions,
    with_columns,
)
from airshed.operators.ranks import (
    LENGTH_COL,
    POSITION_COL,
    Quantiles,
    exact_quantiles,
    number_rows,
    renumber_rows,
    with_running_totals,
)
from airshed.operators.skew import CrowdedKeys, is_broadcastable
from airshed.schemas import READING_ORDER, STATION_KEY
from airshed.settings import MAX_SERIES_ROWS
from airshed.sources.scratch import stage

# As fractions of the row limit: the size below which a series is never worth splitting, and the block size.
SKEW_THRESHOLD_FRACTION = 0.1
BLOCK_SIZE_FRACTION = 0.02

_BLOCK_COL = "series_block"
_NUMBERING_COLUMNS = (POSITION_COL, LENGTH_COL, _BLOCK_COL)


@dataclass(frozen=True)
class WindowExpr:
    """A window function and the number of preceding and following rows it reads."""

    function: str
    before: int = 0
    after: int = 0
    frame: str = ""


Step = Mapping[str, WindowExpr | str]


def lag(value: str, offset: int) -> WindowExpr:
    """Build a window expression for the value ``offset`` rows earlier in the series."""
    return WindowExpr(f"lag({value}, {offset})", before=offset)


def lead(value: str, offset: int) -> WindowExpr:
    """Build a window expression for the value ``offset`` rows later in the series."""
    return WindowExpr(f"lead({value}, {offset})", after=offset)


def rolling(function: str, window_size: int) -> WindowExpr:
    """Build an aggregate over the last ``window_size`` rows, including the current row."""
    return WindowExpr(
        function, before=window_size - 1, frame=f"ROWS {window_size - 1} PRECEDING"
    )


def preceding(function: str, window_size: int) -> WindowExpr:
    """Build an aggregate over the ``window_size`` rows before the current row."""
    return WindowExpr(
        function,
        before=window_size,
        frame=f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING",
    )


def _get_window_exprs(step: Step) -> dict[str, WindowExpr]:
    return {
        name: window for name, window in step.items() if isinstance(window, WindowExpr)
    }


def _apply_steps(
    df: DataFrame, steps: Sequence[Step], keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    for step in steps:
        windows = {
            name: f"{w.function} OVER ({window_spec} {w.frame})"
            for name, w in _get_window_exprs(step).items()
        }
        df = with_columns(df, {**step, **windows})
    return df.drop(
        *(name for step in steps[:-1] for name in step if name not in steps[-1])
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped by the non-null ``keys`` and sorted by ``order``. Only duplicate rows may tie.

    No series in ``short`` has more than ``max_rows`` rows. ``long`` holds the remaining series, if any.
    """

    keys: Sequence[str]
    order: Sequence[str]
    max_rows: int
    short: DataFrame
    long: DataFrame | None = None
    crowded: CrowdedKeys | None = None
    is_numbered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = STATION_KEY,
        order: Sequence[str] = READING_ORDER,
    ) -> "Series":
        """Split ``df`` by series length. This eagerly counts the rows per key.

        A series is long if it exceeds the row limit or is larger than an average partition.
        """
        max_rows = MAX_SERIES_ROWS.of(df.sparkSession)
        skewed_keys = CrowdedKeys.find(
            df, keys, int(max_rows * SKEW_THRESHOLD_FRACTION)
        )
        if skewed_keys is not None:
            skewed_keys = skewed_keys.above(
                min(
                    skewed_keys.total_rows // get_num_partitions(df, per_core=1),
                    max_rows,
                )
            )
        if skewed_keys is None:
            return cls(keys, order, max_rows, df.repartition(*keys))
        short_df, long_df = skewed_keys.split(df, order)
        # Without an explicit partition count, AQE would give each side of the final union only half the cores.
        return cls(
            keys,
            order,
            max_rows,
            short_df.repartition(get_num_partitions(df, per_core=2), *keys),
            long_df,
            skewed_keys,
        )

    @property
    def columns(self) -> list[str]:
        """The columns of :meth:`rows`."""
        return [name for name in self.short.columns if name not in _NUMBERING_COLUMNS]

    def rows(self) -> DataFrame:
        """Union all series into one DataFrame, without the numbering columns."""
        short_df = self.short.drop(*_NUMBERING_COLUMNS)
        return (
            short_df
            if self.long is None
            else short_df.unionByName(self.long.drop(*_NUMBERING_COLUMNS))
        )

    def _each(
        self, short_df: DataFrame, transform_long: Callable[[DataFrame], DataFrame]
    ) -> "Series":
        return replace(
            self,
            short=short_df,
            long=None if self.long is None else transform_long(self.long),
        )

    def _both(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        return self._each(func(self.short), func)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Apply a transformation that preserves the keys and never needs a whole series at once."""
        return replace(self._both(func), is_numbered=False)

    def where(self, condition: str) -> "Series":
        """Filter rows by ``condition``. Later windows see only the remaining rows."""
        return self.transform(lambda df: df.where(condition))

    def distinct(self) -> "Series":
        """Deduplicate rows on the key and order columns."""
        return self.transform(lambda df: df.dropDuplicates([*self.keys, *self.order]))

    def with_columns(self, exprs: ColumnExprs) -> "Series":
        """Add or replace columns using row-level expressions."""
        return self._both(lambda df: with_columns(df, exprs))

    def drop(self, *names: str) -> "Series":
        """Remove columns."""
        return self._both(lambda df: df.drop(*names))

    def settled(self) -> "Series":
        """Stage the long series so that later steps can scan them repeatedly without recomputation."""
        return self._each(self.short, stage)

    @contextmanager
    def cached(self) -> Iterator["Series"]:
        """Cache the short series, preserving their partitioning, for reuse within a ``with`` block."""
        with cached(self.short):
            yield self

    def numbered(self) -> "Series":
        """Add each row's zero-based index (``POSITION_COL``) and the length of its series (``LENGTH_COL``)."""
        if self.is_numbered:
            return self
        window_spec = (
            f"PARTITION BY {', '.join(self.keys)} ORDER BY {', '.join(self.order)}"
        )
        exprs = {
            POSITION_COL: f"row_number() OVER ({window_spec}) - 1L",
            LENGTH_COL: f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        }

        def number_long(long_df: DataFrame) -> DataFrame:
            if _BLOCK_COL in long_df.columns:
                return renumber_rows(long_df, self.keys, _BLOCK_COL)
            return number_rows(long_df, self.keys, self.order)

        return replace(
            self._each(with_columns(self.short, exprs), number_long), is_numbered=True
        )

    def with_running_total(self, name: str, weight: str) -> "Series":
        """Add the cumulative sum of the integer expression ``weight`` within each series."""
        step = {name: WindowExpr(f"sum({weight})", frame="ROWS UNBOUNDED PRECEDING")}

        def accumulate_long(long_df: DataFrame) -> DataFrame:
            totals = with_running_totals(long_df, self.keys, self.order, weight)
            return totals.withColumnRenamed("running_total", name).drop("grand_total")

        return self._each(
            _apply_steps(self.short, [step], self.keys, self.order), accumulate_long
        )

    def with_windows(self, *steps: Step) -> "Series":
        """Apply ``steps`` in order and add the columns of the last one. The result is also :meth:`numbered`.

        A step holds window or row-level expressions, and may use the intermediate columns of earlier steps.
        """
        lookback = sum(
            max((w.before for w in _get_window_exprs(step).values()), default=0)
            for step in steps
        )
        lookahead = sum(
            max((w.after for w in _get_window_exprs(step).values()), default=0)
            for step in steps
        )
        block_size = max(
            int(self.max_rows * BLOCK_SIZE_FRACTION), (lookback + lookahead) // 4, 1
        )

        def apply_in_blocks(long_df: DataFrame) -> DataFrame:
            # Replicate each row to its own block and to every other block whose windows read it.
            first_block = f"greatest({POSITION_COL} - {lookahead}, 0) DIV {block_size}"
            last_block = (
                f"least({POSITION_COL} + {lookback}, {LENGTH_COL} - 1) DIV {block_size}"
            )
            replicated = with_columns(
                long_df, {_BLOCK_COL: f"explode(sequence({first_block}, {last_block}))"}
            )
            windowed = _apply_steps(
                replicated, steps, [*self.keys, _BLOCK_COL], [POSITION_COL]
            )
            return windowed.where(f"{_BLOCK_COL} = {POSITION_COL} DIV {block_size}")

        numbered = self.numbered()
        return numbered._each(
            _apply_steps(numbered.short, steps, self.keys, self.order), apply_in_blocks
        )

    def _with_summary(
        self, short_exprs: ColumnExprs, aggregate_long: Callable[[DataFrame], DataFrame]
    ) -> "Series":
        windows = {
            name: f"{sql} OVER (PARTITION BY {', '.join(self.keys)})"
            for name, sql in short_exprs.items()
        }
        return self._each(
            with_columns(self.short, windows),
            lambda df: self.crowded.join(df, aggregate_long(df), "left", self.order),
        )

    def with_aggregates(self, aggregates: ColumnExprs) -> "Series":
        """Add per-series aggregates to every row. Each must be a single function call with small partial results."""
        return self._with_summary(
            aggregates, lambda df: stage(aggregate(df, self.keys, aggregates))
        )

    def with_quantiles(
        self, specs: Mapping[str, Quantiles], exact: bool = True
    ) -> "Series":
        """Add per-series quantiles to every row."""
        if not exact:
            return self.with_aggregates(
                {name: quantiles.estimated() for name, quantiles in specs.items()}
            )
        short_exprs = {
            name: quantiles.in_one_task() for name, quantiles in specs.items()
        }
        return self._with_summary(
            short_exprs, lambda df: exact_quantiles(df, self.keys, specs, self.max_rows)
        )

    def quantiles(self, specs: Mapping[str, Quantiles]) -> DataFrame:
        """Return one row of exact quantiles per series. A series with only null values may be omitted."""
        short_df = aggregate(
            self.short,
            self.keys,
            {name: quantiles.in_one_task() for name, quantiles in specs.items()},
        )
        return self._each(
            short_df, lambda df: exact_quantiles(df, self.keys, specs, self.max_rows)
        ).rows()

    def join(self, lookup: DataFrame, how: str = "left") -> "Series":
        """Join every series to its single row in ``lookup``, which may be of any size."""

        def join_long(long_df: DataFrame) -> DataFrame:
            long_lookup = lookup.join(self.crowded.sizes, list(self.keys), "left_semi")
            return self.crowded.join(long_df, long_lookup, how, self.order)

        return self._each(self.short.join(lookup, list(self.keys), how), join_long)


def join_stations(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join timestamped rows to a lookup with one row per station, without sending a skewed station to one task."""
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(STATION_KEY), how)
    return (
        Series.of(df, order=get_available_columns(READING_ORDER, df.columns))
        .join(lookup, how)
        .rows()
    )
