"""Small-file operations on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, which resolves the same way on every node."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under `path`."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def list_names(self, directory: str, only_folders: bool = False) -> list[str]:
        """List the entry names in `directory`, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._hadoop.listStatus(self._path(directory))
        return [
            status.getPath().getName()
            for status in statuses
            if not only_folders or status.isDirectory()
        ]

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move `source` to `target`, which must not already exist."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"{target} was written by another run in the meantime"
            )

    def remove(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._hadoop.deleteOnExit(self._path(path))
