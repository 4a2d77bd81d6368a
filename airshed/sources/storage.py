"""Folder operations on any Hadoop-compatible file system.

Job output is immutable: each write goes to the next numbered folder and is committed by a marker
file, written last. Readers therefore never see partial output from an interrupted run.
"""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Folder:
    """A path and the SparkSession whose Hadoop configuration is used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def locate(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self.locate()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        file_system, path = self.locate()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        file_system, path = self.locate()
        return file_system.getContentSummary(path).getLength()

    def copy_to(self, target: "Folder") -> None:
        """Copy a folder of bounded size, such as one model, to a path that does not exist yet."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            *self.locate(),
            *target.locate(),
            False,
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def write_json(self, name: str, content: Any) -> None:
        """Atomically write a small JSON metadata file, which must not already exist."""
        file_system, path = (self / name).locate()
        temp_path = path.suffix(".draft")
        stream = file_system.create(temp_path, True)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError((self / name).path)

    def read_json(self, name: str) -> Any:
        """Read a JSON file written by :meth:`write_json`."""
        file_system, path = (self / name).locate()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def mark(self, marker: str = COMPLETION_MARKER) -> None:
        """Create an empty marker file in the folder."""
        file_system, path = (self / marker).locate()
        file_system.create(path, False).close()

    def numbered(self, prefix: str) -> list["Folder"]:
        """List the ``<prefix>=<number>`` subfolders, oldest first, including incomplete ones."""
        return [self / name for name in self.names() if name.startswith(f"{prefix}=")]

    def finished(self, prefix: str) -> list["Folder"]:
        """List the :meth:`numbered` subfolders that have a completion marker."""
        return [
            folder
            for folder in self.numbered(prefix)
            if (folder / COMPLETION_MARKER).exists()
        ]

    def next(self, prefix: str) -> "Folder":
        """Return the next unused subfolder in the :meth:`numbered` sequence."""
        sequence_numbers = [
            int(folder.path.rpartition("=")[2]) for folder in self.numbered(prefix)
        ]
        return self / f"{prefix}={max(sequence_numbers, default=0) + 1:09d}"
