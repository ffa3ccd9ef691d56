"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any location that Spark can write to, with
Spark's existing credentials.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark is configured for; it need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._path(name))

    def names(self) -> list[str]:
        """List the names of the directory's immediate children."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` rather than overwriting."""
        temp_path = self._path(f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._path(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{name} was written by someone else")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subdirectory."""
        name = f"{prefix}-{uuid4().hex}"
        return OwnFolder(self._files, self._path(name), name)


class OwnFolder:
    """A directory owned by this process, and therefore the only kind that is safe to delete."""

    def __init__(self, file_system, path, name: str):
        self._files = file_system
        self._path = path
        self.name = name
        self.location: str = path.toString()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def child(self, name: str) -> "OwnFolder":
        """Return the subdirectory with the given name."""
        return OwnFolder(self._files, self._path.suffix(f"/{name}"), name)
