"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """List the names of the folder's entries, or return an empty list if it does not exist."""
        if not self.is_folder():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def read(self) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, filename: str, text: str) -> None:
        """Atomically create this folder with one file in it, or raise FileExistsError if another writer already has.

        The folder is written under a staging name and then renamed. If the destination exists, the file system either
        rejects the rename or moves the staging folder inside it, so exactly one concurrent writer succeeds.
        """
        staging_name = f"_draft-{uuid4().hex}"
        staging_path = self._to_path(self._path.getParent(), staging_name)
        stream = self._system.create(self._to_path(staging_path, filename), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if (
            not self._system.rename(staging_path, self._path)
            or staging_name in self.names()
        ):
            raise FileExistsError(
                f"Another job wrote {self._path.toString()} at the same time."
            )

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
