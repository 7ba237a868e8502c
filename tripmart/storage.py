"""File operations using the Hadoop FileSystem API, so they work on any path Spark can read.

Only paths and small marker files are handled here. Data is read and written by Spark tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([directory.rstrip("/"), *parts])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Storage:
    """A wrapper around the Hadoop file systems available to a Spark session."""

    spark: SparkSession

    def resolve(self, path: str):
        """Return Hadoop's ``FileSystem`` and fully qualified ``Path`` objects for a path."""
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        file_system = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return file_system, file_system.makeQualified(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with a scheme and no relative components."""
        return self.resolve(path)[1].toString()

    def exists(self, path: str) -> bool:
        file_system, hadoop_path = self.resolve(path)
        return file_system.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        file_system, hadoop_path = self.resolve(path)
        return file_system.isDirectory(hadoop_path)

    def names_in(self, directory: str, hidden: bool = False) -> list[str]:
        """List a directory's entries by name. Set ``hidden`` to include those Spark ignores."""
        file_system, hadoop_path = self.resolve(directory)
        if not file_system.exists(hadoop_path):
            raise FileNotFoundError(directory)
        names = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def make_folder(self, path: str) -> None:
        file_system, hadoop_path = self.resolve(path)
        if not file_system.mkdirs(hadoop_path):
            raise OSError(f"Cannot create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if ``target`` already exists."""
        file_system, hadoop_path = self.resolve(target)
        if file_system.exists(hadoop_path):
            raise FileExistsError(target)
        if not file_system.rename(self.resolve(source)[1], hadoop_path):
            raise OSError(f"Cannot move {source} to {target}")

    def write_line(self, path: str, line: str) -> None:
        """Write a file containing a single line of text."""
        file_system, hadoop_path = self.resolve(path)
        stream = file_system.create(hadoop_path)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()

    def read_line(self, path: str) -> str | None:
        """Return the line ``write_line`` wrote, or ``None`` for a missing or incomplete file."""
        file_system, hadoop_path = self.resolve(path)
        if not file_system.exists(hadoop_path):
            return None
        stream = file_system.open(hadoop_path)
        try:
            content = bytes(stream.readAllBytes())
        finally:
            stream.close()
        return content[:-1].decode() if content.endswith(b"\n") else None
