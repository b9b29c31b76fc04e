"""Access to folders and small control files on any file system that Spark is configured for."""

import json
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the same table or journal first."""


class Folder:
    """A folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last child name that matches a glob pattern, or ``None``."""
        statuses = self._system.globStatus(self._hadoop_path(self._root, pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern."""
        statuses = self._system.globStatus(self._hadoop_path(self._root, pattern))
        return [status.getPath().toString() for status in statuses or ()]

    def partitions(self, depth: int) -> list[str]:
        """Return the relative paths of the partition folders at ``depth``; 0 means this folder."""
        if not depth:
            return [""]
        partition_paths = self.matches("/".join(["*=*"] * depth))
        return ["/".join(path.split("/")[-depth:]) for path in partition_paths]

    def has(self, relative_path: str) -> bool:
        return self._system.exists(self._hadoop_path(self._root, relative_path))

    def move(self, src_path: str, dst_path: str) -> None:
        """Rename a file or subfolder within this folder. The destination must not exist."""
        source, target = (
            self._hadoop_path(self._root, path) for path in (src_path, dst_path)
        )
        if not self._system.exists(parent := target.getParent()):
            self._system.mkdirs(parent)
        if self._system.exists(target) or not self._system.rename(source, target):
            raise ConcurrentWriteError(
                f"could not rename {src_path} to {dst_path} in {self.path}"
            )

    def remove(self) -> None:
        """Delete the folder recursively. It must contain only data written by this run."""
        self._system.delete(self._root, True)

    def names(self) -> list[str]:
        """Return the sorted child names, or an empty list if the folder does not exist."""
        children = self._system.listStatus(self._root) if self.exists() else []
        return sorted(child.getPath().getName() for child in children)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a new file by renaming a temporary one, so readers never see a partial write."""
        temp_path = self._hadoop_path(self._root, f".draft-{uuid4().hex}")
        target = self._hadoop_path(self._root, name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise ConcurrentWriteError(f"{self.path}/{name} was written by another job")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when this Spark application exits."""
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._hadoop_path(self._root, name)
        self._system.mkdirs(temp_path)
        self._system.deleteOnExit(temp_path)
        return f"{self.path.rstrip('/')}/{name}"


class Journal:
    """An append-only log of numbered JSON entries in a folder. Each entry is written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._folder = Folder(spark, path)
        self.length = self._count()
        self._latest = None

    def entries(self, after: int = 0) -> list[dict]:
        """Return the entries with a sequence number greater than ``after``, oldest first."""
        return [self._read(seq_num) for seq_num in range(after + 1, self.length + 1)]

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the journal is empty."""
        if self._latest is None:
            self._latest = self._read(self.length) if self.length else {}
        return self._latest

    def add(self, entry: dict) -> None:
        """Append an entry; fail if another writer has appended since this journal was opened."""
        self._folder.create_file(
            _entry_name(self.length + 1), json.dumps(entry).encode()
        )
        self.length, self._latest = self.length + 1, None

    def _read(self, seq_num: int) -> dict:
        return json.loads(self._folder.read_text(_entry_name(seq_num)))

    def _count(self) -> int:
        """Count entries by binary search, since a stream's journal grows too large to list."""

        def is_missing(seq_num: int) -> bool:
            return not self._folder.has(_entry_name(seq_num))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )


def _entry_name(seq_num: int) -> str:
    return f"{seq_num:010d}.json"
