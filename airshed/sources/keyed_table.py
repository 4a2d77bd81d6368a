"""A Parquet table with last-write-wins upserts by key.

Each upsert writes only its own rows to a new ``commit=<n>`` folder, so its cost scales with the batch size
rather than the table size, regardless of key age. Reads exclude superseded rows with an anti join whose right
side contains only the keys written since the last full snapshot. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from airshed.sources.scratch import stage
from airshed.sources.storage import COMPLETION_MARKER, Folder

_SCHEMA_FILE = "_schema.json"
_FULL_COPY = "_FULL_COPY"
_FOLLOWS = "_follows.json"
_COMMIT = "commit"
_REMOVED = "is_removed"

# Compaction starts at this many delta commits. If their total size reaches this fraction of the snapshot size,
# a new full snapshot is written. Otherwise the newer deltas are merged into one commit.
COMPACT_AFTER_COMMITS = 32
COMPACT_AFTER_SHARE = 0.1


class SchemaMismatchError(ValueError):
    """Raised when a batch's column names or types do not match the table schema."""


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored in ``folder``. A key may have multiple rows; an upsert replaces all of them.

    Writers of a ``write_once`` table must insert only :meth:`unseen` rows. No rows are superseded, so reads skip the join.
    """

    folder: Folder
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    write_once: bool = False

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return (self.folder / _SCHEMA_FILE).exists()

    def is_blank(self) -> bool:
        """Return whether the table has no completed commits."""
        return not self._live_commits()

    def create_if_absent(self, schema: StructType | str) -> "KeyedTable":
        """Create the table with ``schema`` if it does not exist. Without this call, the first batch sets the schema."""
        if not self.exists():
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self.folder.write_json(_SCHEMA_FILE, table_schema.jsonValue())
        return self

    @cached_property
    def schema(self) -> StructType:
        """The schema that the table was created with."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.folder.path}.")
        return StructType.fromJson(self.folder.read_json(_SCHEMA_FILE))

    def read(self, partition_filter: str = "true") -> DataFrame:
        """Return the current table contents. Later writes do not affect the returned DataFrame.

        ``partition_filter`` is a SQL predicate on columns determined by the key. It is pushed down to every scan,
        which filtering the result would not achieve.
        """
        return self._visible(self._merged(self._live_commits(), partition_filter))

    def _merged(
        self, commits: Sequence[Folder], partition_filter: str = "true"
    ) -> DataFrame:
        """Return each key's latest write, including tombstones. The last commit is never superseded, so it skips the join."""
        if len(commits) <= 1 or self.write_once:
            return self._scan(commits).where(partition_filter)
        earlier_df, last_df = (
            self._scan(subset).where(partition_filter)
            for subset in (commits[:-1], commits[-1:])
        )
        latest_commits_df = (
            self._scan(commits[1:])
            .where(partition_filter)
            .groupBy(*self.key)
            .agg(F.max(_COMMIT).alias(_COMMIT))
        )
        key_condition = " AND ".join(
            f"stored.{name} = newest.{name}" for name in self.key
        )
        is_superseded = expr(f"{key_condition} AND stored.{_COMMIT} < newest.{_COMMIT}")
        return (
            earlier_df.alias("stored")
            .join(latest_commits_df.alias("newest"), is_superseded, "left_anti")
            .unionByName(last_df)
        )

    def writes(self) -> DataFrame:
        """Return the last full snapshot and all rows written since, including superseded rows not yet compacted."""
        return self._visible(self._scan(self._live_commits()))

    def unseen(self, rows: DataFrame, partition_filter: str = "true") -> DataFrame:
        """Return the ``rows`` whose keys are not yet in the partitions matching ``partition_filter``.

        The overlapping keys are materialized first. If there are few, the anti join does not shuffle ``rows``.
        """
        if self.is_blank():
            return rows
        join_keys = list(self.key)
        existing_keys_df = stage(
            rows.select(join_keys).join(
                self.read(partition_filter), join_keys, "left_semi"
            )
        )
        return rows.join(existing_keys_df, join_keys, "left_anti").select(rows.columns)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` by key and return the written rows."""
        return self._change(self._checked(rows))

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Like :meth:`upsert`, but also delete the keys in ``keys_df`` that have no match in ``rows``."""
        tombstones_df = keys_df.selectExpr(*self.key, f"true AS {_REMOVED}")
        return self._change(
            self._checked(rows).unionByName(tombstones_df, allowMissingColumns=True)
        )

    def replace_all(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._commit(
            self._checked(rows), markers=(_FULL_COPY, COMPLETION_MARKER)
        )

    def compact(self) -> None:
        """Compact the table into a full snapshot so that reads become a plain scan."""
        if len(self._live_commits()) > 1:
            self.replace_all(self.read())

    def obsolete_folders(self) -> list[str]:
        """Return the commit paths that new reads no longer use. Deletion is left to the owner's retention policy."""
        live_paths = [commit.path for commit in self._live_commits()]
        earlier_paths = (
            commit.path
            for commit in self.folder.numbered(_COMMIT)
            if live_paths and commit.path < live_paths[-1]
        )
        return [path for path in earlier_paths if path not in live_paths]

    def _checked(self, rows: DataFrame) -> DataFrame:
        self.create_if_absent(rows.schema)
        expected = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        if (actual := set(rows.dtypes)) != expected:
            raise SchemaMismatchError(
                f"The batch for {self.folder.path} lacks {sorted(expected - actual)} "
                f"and has the unknown columns {sorted(actual - expected)}."
            )
        return rows.selectExpr(*self.schema.names)

    def _change(self, rows: DataFrame) -> DataFrame:
        written_df = self._commit(rows, markers=(COMPLETION_MARKER,))
        snapshot, *deltas = self._live_commits()
        if len(deltas) >= COMPACT_AFTER_COMMITS:
            sizes = [delta.size() for delta in deltas]
            if sum(sizes) >= COMPACT_AFTER_SHARE * snapshot.size():
                self.compact()
            else:
                # Skip older deltas that are larger than all newer ones combined, to limit write amplification.
                midpoint = len(sizes) // 2
                merge_start = next(
                    (i for i in range(midpoint) if sizes[i] <= sum(sizes[i + 1 :])),
                    midpoint - 1,
                )
                self._commit(
                    self._merged(deltas[merge_start:]).drop(_COMMIT),
                    (COMPLETION_MARKER,),
                    [snapshot, *deltas[:merge_start]],
                )
        return written_df

    def _commit(
        self,
        rows: DataFrame,
        markers: Sequence[str],
        base_commits: Sequence[Folder] = (),
    ) -> DataFrame:
        """Write a new commit. If ``base_commits`` is given, the new commit supersedes all earlier commits except those."""
        commit = self.folder.next(_COMMIT)
        if self.partition_by:
            # The writer has to sort by partition anyway; also sorting by key tightens the Parquet min/max statistics.
            rows = rows.sortWithinPartitions(*self.partition_by, *self.key)
        rows.write.partitionBy(*self.partition_by).parquet(commit.path)
        if base_commits:
            commit.write_json(
                _FOLLOWS,
                [base_commit.path.rpartition("/")[2] for base_commit in base_commits],
            )
        for marker in markers:
            commit.mark(marker)
        return self._visible(self._scan([commit]))

    def _live_commits(self) -> list[Folder]:
        live_commits: list[Folder] = []
        for commit in reversed(self.folder.numbered(_COMMIT)):
            if (commit / COMPLETION_MARKER).exists():
                live_commits.insert(0, commit)
                if (commit / _FULL_COPY).exists():
                    break
                if (commit / _FOLLOWS).exists():
                    return [
                        self.folder / name for name in commit.read_json(_FOLLOWS)
                    ] + live_commits
        return live_commits

    def _scan(self, commits: Sequence[Folder]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema)).add(_REMOVED, "boolean").add(_COMMIT, "long")
        )
        reader = self.folder.spark.read.schema(storage_schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(commit.path for commit in commits))

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.where(f"{_REMOVED} IS NULL").selectExpr(*self.schema.names)
