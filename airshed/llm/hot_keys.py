"""Joining rows to one row per key, where a single key may hold a third of the rows.

Adaptive execution splits a skewed join only under some settings and plans. Here the largest keys are always salted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from airshed.operators.frames import aggregate, get_num_partitions, with_columns

# A key with more rows than this is hot.
ROWS_PER_SALT = 10_000
# So many of the largest keys are salted. Any other then holds at most this fraction of the rows.
MAX_HOT_KEYS = 10_000
# More salts than this would spread a key no more evenly.
SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The ``hashes`` of the hot values of the columns ``keys``, and over how many salts their rows are spread."""

    keys: Sequence[str]
    hashes: Sequence[int]
    n_salts: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Count the rows of every key now."""
        return cls.from_sizes(aggregate(rows, keys, {"size": "count(*)"}), keys, "size")

    @classmethod
    def from_sizes(
        cls, per_key: DataFrame, keys: Sequence[str], size: str
    ) -> "HotKeys":
        """Read them now from a table that has one row for each key, with its number of rows in the column ``size``."""
        hot = per_key.where(f"{size} > {ROWS_PER_SALT}").select(
            xxhash64(*keys).alias("hash"), size
        )
        largest = hot.orderBy(desc(size), "hash").take(MAX_HOT_KEYS)
        wanted = math.ceil(largest[0][size] / ROWS_PER_SALT) if largest else 1
        return cls(
            keys,
            [row["hash"] for row in largest],
            min(wanted, SALTS_PER_TASK * get_num_partitions(per_key, 1)),
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """The inner or left join of ``rows`` with a ``lookup`` that has at most one row for each key.

        A hot key's rows are dealt by a hash of their ``spread_by`` columns, and its lookup row is repeated for each
        salt. Either side is read once. The keys must have the same types on both.
        """
        if not self.hashes:
            return rows.join(lookup, list(self.keys), how)
        is_hot = f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{value}L' for value in self.hashes)})"
        n_salts = f"if({is_hot}, {self.n_salts}, 1)"
        salted = with_columns(
            rows, {"salt": f"int(pmod(xxhash64({', '.join(spread_by)}), {n_salts}))"}
        )
        repeated = with_columns(
            lookup, {"salt": f"explode(sequence(0, {n_salts} - 1))"}
        )
        return salted.join(repeated, [*self.keys, "salt"], how).drop("salt")
