"""File helpers built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(self.path).getFileSystem(hadoop_conf)
        self.claimed: set[str] = set()

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding hidden and marker files."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def fingerprint(self, name: str) -> str:
        """Return a string that changes when files in ``name`` are added, removed or replaced."""
        summary = self._fs.getContentSummary(self._at(name))
        return f"{summary.getFileCount()}:{summary.getLength()}:{self.modified(name)}"

    def modified(self, name: str) -> int:
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def size(self, name: str) -> int:
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = self.draft_name("_draft")
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        name = self.draft_name(prefix)
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def claim(self, prefix: str) -> str:
        """Reserve a unique name to write to. Only reserved names can be deleted later."""
        name = self.draft_name(prefix)
        self.claimed.add(name)
        return name

    def remove_claimed(self, name: str) -> None:
        self.claimed.remove(name)
        self._fs.delete(self._at(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(
                f"{self.path}/{new_name} was created by another writer"
            )

    @staticmethod
    def draft_name(prefix: str) -> str:
        return f"{prefix}-{uuid.uuid4().hex}"
