"""Reports: named Parquet tables written by a single job run."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from airshed.session import run_concurrently
from airshed.sources.storage import Folder


@dataclass(frozen=True)
class ReportRun:
    """The output folder of one run. ``tables`` maps each report written so far to a DataFrame over its files."""

    folder: Folder
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, reports: Mapping[str, DataFrame]) -> None:
        """Compute and write ``reports`` concurrently."""
        run_concurrently(
            self.folder.spark,
            [partial(self._write, *report) for report in reports.items()],
        )

    def _write(self, name: str, report_df: DataFrame) -> None:
        path = (self.folder / name).path
        report_df.write.parquet(path)
        self.tables[name] = self.folder.spark.read.schema(report_df.schema).parquet(
            path
        )


@contextmanager
def report_run(folder: Folder) -> Iterator[ReportRun]:
    """Yield a new run under ``folder`` and mark it complete if the block exits without an error."""
    run = ReportRun(folder.next("run"))
    yield run
    run.folder.mark()
