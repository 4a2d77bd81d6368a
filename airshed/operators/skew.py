"""Detection of skewed keys, and broadcast or salted joins on them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from airshed.functions.values import is_in
from airshed.operators.frames import (
    aggregate,
    to_schema_ddl,
    create_literal_df,
    with_columns,
)
from airshed.sources.scratch import stage

# Maximum number of skewed keys to inline as literals.
MAX_LISTED_KEYS = 100
MAX_BROADCAST_BYTES = 16 * 2**20
SALTS = 1024

# Data types of per-key statistics. Arrays hold only a few quantiles.
_NUMBERS = ("boolean", "int", "bigint", "double", "array<double>")


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether ``lookup`` is small enough to broadcast. This eagerly measures its size as JSON."""
    (size_bytes,) = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return size_bytes <= MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class CrowdedKeys:
    """The skewed keys of a DataFrame with ``total_rows`` rows. ``sizes`` holds each key's count as ``key_rows``."""

    keys: Sequence[str]
    sizes: DataFrame
    count: int
    total_rows: int

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], threshold: int
    ) -> "CrowdedKeys | None":
        """Return the keys with more than ``threshold`` rows, or None. Runs one eager scan of the key columns."""
        key_counts = aggregate(rows, keys, {"key_rows": "count(*)"})
        skewed_key_expr = {
            "crowded": f"IF(key_rows > {threshold}, struct({', '.join(keys)}), NULL)"
        }
        grouped = aggregate(
            with_columns(key_counts, skewed_key_expr),
            ["crowded"],
            {"key_rows": "sum(key_rows)"},
        )
        collected = grouped.take(MAX_LISTED_KEYS + 2)
        skewed_counts = [
            (*row.crowded, row.key_rows) for row in collected if row.crowded is not None
        ]
        if not skewed_counts:
            return None
        if len(skewed_counts) <= MAX_LISTED_KEYS:
            sizes = create_literal_df(
                rows.sparkSession, skewed_counts, to_schema_ddl(key_counts)
            )
            return cls(
                keys, sizes, len(skewed_counts), sum(row.key_rows for row in collected)
            )
        grouped = stage(grouped)
        sizes = grouped.where("crowded IS NOT NULL").select("crowded.*", "key_rows")
        return cls(
            keys, sizes, *grouped.selectExpr("count(crowded)", "sum(key_rows)").first()
        )

    def above(self, threshold: int) -> "CrowdedKeys | None":
        """Return the keys that also exceed a higher ``threshold``, or None if there are none."""
        sizes = self.sizes.where(f"key_rows > {threshold}")
        count = sizes.count()
        return replace(self, sizes=sizes, count=count) if count else None

    def split(
        self, rows: DataFrame, salt_columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into non-skewed and skewed DataFrames, in that order.

        A few values of a single key column are matched with a filter. Unlike a join, the filter is pushed
        down to the source scans, so neither side sends the other's rows through upstream shuffles.
        """
        if len(self.keys) == 1 and self.count <= MAX_LISTED_KEYS:
            is_skewed = is_in(self.keys[0], (row[0] for row in self.sizes.collect()))
            return rows.where(f"({is_skewed}) IS NOT TRUE"), rows.where(is_skewed)
        non_skewed, skewed = (
            self.join(rows, self.sizes, how, salt_columns)
            for how in ("left_anti", "left_semi")
        )
        return non_skewed.selectExpr(*rows.columns), skewed.selectExpr(*rows.columns)

    def _fits_broadcast(self, lookup: DataFrame) -> bool:
        """Check the broadcast size, skipping it for a few numeric rows. Other lookups might hold long strings."""
        is_numeric = all(
            sql_type in _NUMBERS for _, sql_type in lookup.drop(*self.keys).dtypes
        )
        return (is_numeric and self.count <= MAX_LISTED_KEYS) or is_broadcastable(
            lookup
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, how: str, salt_columns: Sequence[str]
    ) -> DataFrame:
        """Join ``rows`` to a ``lookup`` that contains only skewed keys, with at most one row per key.

        A small lookup is broadcast. Otherwise the join is salted: each key's rows are hashed into
        ``SALTS`` buckets by ``salt_columns``, and the lookup is replicated for every salt value.
        """
        if self._fits_broadcast(lookup):
            return rows.join(broadcast(lookup), list(self.keys), how)
        salted = with_columns(
            rows, {"salt": f"int(pmod(xxhash64({', '.join(salt_columns)}), {SALTS}))"}
        )
        replicated = with_columns(
            lookup, {"salt": f"explode(sequence(0, {SALTS - 1}))"}
        )
        return salted.join(replicated, [*self.keys, "salt"], how).drop("salt")
