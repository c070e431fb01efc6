"""Small-file operations on any file system that Spark can access."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Accepts a local path or a cluster URI."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(path)
        self.uri: str = self._root.toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> Iterator[str]:
        """Yield the names of files and subdirectories, excluding those that Spark treats as hidden."""
        entries = self._fs.listStatusIterator(self._root)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def has_files(self) -> bool:
        return any(self.names())

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def move_folder(self, name: str, new_name: str) -> None:
        """Move a subdirectory's files, if any. Resumes a move that an object store only partially completed."""
        source = self._child(name)
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if not self.exists(name):
            moved = self._fs.mkdirs(target)
        elif not self.exists(new_name):
            moved = self._fs.rename(source, target)
        else:
            files = [status.getPath() for status in self._fs.listStatus(source)]
            moves = [
                (file, self._hadoop_path(target, file.getName())) for file in files
            ]
            moved = all(
                self._fs.exists(new_path) or self._fs.rename(file, new_path)
                for file, new_path in moves
            )
        if not moved:
            raise OSError(f"could not move {self.uri}/{name} to {new_name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
