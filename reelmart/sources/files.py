"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem API. Paths are strings with an optional scheme, as in `spark.read`."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._own_folders: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def versions(self, path: str) -> dict[str, str]:
        """Map each file Spark would read at or under `path` to a fingerprint of its size and modification time."""
        fs, hadoop_path = self._locate(path)
        fingerprints = {}
        for status in fs.listStatus(hadoop_path):
            child = status.getPath().toString()
            if not child.rpartition("/")[2].startswith(("_", ".")):
                fingerprint = (
                    f"{status.getLen()} bytes at {status.getModificationTime()}"
                )
                fingerprints |= (
                    self.versions(child)
                    if status.isDirectory()
                    else {child: fingerprint}
                )
        return fingerprints

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        fs, temp_path = self._locate(f"{path}.{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._path(path)
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            fs.delete(temp_path, False)
            raise FileExistsError(path)

    def fresh_folder(self, prefix: str) -> str:
        """Allocate a unique folder path without creating the folder."""
        folder = f"{prefix}{uuid4().hex[:16]}"
        self._own_folders.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a folder allocated by `fresh_folder`, or a direct child of one. Other paths are rejected."""
        if self._own_folders.isdisjoint((folder, folder.rpartition("/")[0])):
            raise PermissionError(f"{folder} was not made by this run")
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)
        self._own_folders.discard(folder)

    def discard_all(self) -> None:
        """Delete all folders allocated by `fresh_folder`."""
        for folder in list(self._own_folders):
            self.discard(folder)
