"""Staged commit protocol that replaces a directory or its partitions only after a complete write.

Spark's overwrite mode clears the directory before writing, so a failed job loses the table. It also
cannot drop an individual partition. Here Spark writes to a staging directory, the commit is logged,
and the partitions are then renamed into place::

    <parent>/<name>/<partitions>/part-*.parquet     published data, visible to any Parquet reader
    <parent>/_work/<name>/log/0000000007.json       one log entry per commit
    <parent>/_work/<name>/staged-<id>/              output that is not yet published
    <parent>/_work/<name>/superseded-<id>/          data replaced by a commit

If a job fails between renames, the next writer completes the commit from its log entry. A run
deletes only data that it wrote itself. Superseded output from earlier runs stays in the work
directory until a retention policy expires it.
"""

from collections.abc import Callable, Collection
from threading import RLock
from uuid import uuid4

from pyspark.sql import SparkSession

from patronage.sources.files import Folder, Journal

WORK_DIR = "_work"

_THIS_RUN = uuid4().hex
_locks: dict[str, RLock] = {}


class IncompletePublishError(RuntimeError):
    """Raised when a table's latest commit is still in progress or was interrupted."""


class PublishedFolder:
    """A single-writer directory with staged commits. Only writers recover incomplete commits."""

    def __init__(self, spark: SparkSession, path: str, is_writer: bool = True):
        parent, _, name = path.rpartition("/")
        self._spark, self._is_writer = spark, is_writer
        self._parent = Folder(spark, parent)
        self._name = name
        self._work = f"{WORK_DIR}/{name}"
        self._lock = _locks.setdefault(path, RLock())

    def log(self) -> Journal:
        """Return the commit log, ensuring that the latest commit has been fully applied."""
        with self._lock:
            log = Journal(self._spark, f"{self._parent.path}/{self._work}/log")
            commit = log.latest()
            if commit and self._parent.has(self._staged(commit["id"])):
                if not self._is_writer:
                    raise IncompletePublishError(
                        f"{self._name} is in the middle of a change"
                    )
                self._carry_out(commit)
            return log

    def publish(
        self,
        log: Journal,
        write_fn: Callable[[str], None],
        metadata: dict,
        depth: int = 0,
        emptied: Collection[str] = (),
    ) -> None:
        """Stage output with ``write_fn``, then swap in its partitions at directory level ``depth``.

        Depth 0 replaces the whole directory. Partitions in ``emptied`` are removed even if no
        replacement was written. ``metadata`` is recorded in the same commit, provided ``log`` is
        not stale.
        """
        commit_id = uuid4().hex
        staging_dir = Folder(
            self._spark, f"{self._parent.path}/{self._staged(commit_id)}"
        )
        data_dir = Folder(self._spark, f"{staging_dir.path}/rows")
        try:
            write_fn(data_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        incoming = data_dir.partitions(depth)
        outgoing = sorted(filter(self._holds, {*incoming, *emptied}))
        owned_by_this_run = log.latest().get(
            "written_by"
        ) == _THIS_RUN or not self._holds("")
        commit = metadata | {
            "id": commit_id,
            "incoming": incoming,
            "outgoing": outgoing,
            "written_by": _THIS_RUN if owned_by_this_run or depth == 0 else None,
        }
        with self._lock:
            log.add(commit)
            superseded_dir = self._carry_out(commit)
        if owned_by_this_run or not outgoing:
            superseded_dir.remove()

    def _carry_out(self, change: dict) -> Folder:
        """Apply a commit's pending renames and return the directory of superseded data."""
        parent = self._parent
        staging_path = self._staged(change["id"])
        superseded_path = f"{self._work}/superseded-{change['id']}"
        backup_paths = {
            name: f"{superseded_path}/{index}"
            for index, name in enumerate(change["outgoing"])
        }
        for name in sorted({*backup_paths, *change["incoming"]}):
            if name in backup_paths and not parent.has(backup_paths[name]):
                parent.move(f"{self._name}/{name}", backup_paths[name])
            if parent.has(f"{staging_path}/rows/{name}"):
                parent.move(f"{staging_path}/rows/{name}", f"{self._name}/{name}")
        if not self._holds(""):
            Folder(self._spark, f"{parent.path}/{self._name}").create()
        parent.move(staging_path, f"{superseded_path}/staged")
        return Folder(self._spark, f"{parent.path}/{superseded_path}")

    def _holds(self, partition: str) -> bool:
        return self._parent.has(f"{self._name}/{partition}")

    def _staged(self, commit_id: str) -> str:
        return f"{self._work}/staged-{commit_id}"
