"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import count
from pathlib import Path
from threading import Event, Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Backoff delays in seconds for reading a file that another process has created but not yet written.
_RETRY_DELAYS = (0, 0.05, 0.25, 1, 4)

# Lock timeout: a lock is considered abandoned after this long without a heartbeat.
TURN_SECONDS = 120
_RENEWALS = 4
_POLL_SECONDS = 0.05


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def make_folder(self, path: str) -> None:
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def touch(self, path: str) -> None:
        self._files.createNewFile(self._path(path))

    def create_exclusively(self, path: str, text: str) -> bool:
        """Create a small file if it does not exist, and return whether this call created it.

        Creation is atomic across processes on local or mounted disks, HDFS, and object stores whose connector supports
        conditional creates. Hadoop's check-then-create is not atomic on disks, so the OS is called directly there.
        """
        try:
            if self._files.getUri().getScheme() == "file":
                (
                    local_path := Path(self.qualified(path).removeprefix("file:"))
                ).parent.mkdir(parents=True, exist_ok=True)
                stream = local_path.open("xb")
            else:
                stream = self._files.create(self._path(path), False)
            with closing(stream):
                stream.write(text.encode())
        except FileExistsError as error:
            if error.filename != str(local_path):
                raise
            return False
        except Py4JJavaError as error:
            if not (
                re.search("FileAlreadyExists|AlreadyBeingCreated", str(error))
                or self.exists(path)
            ):
                raise
            return False
        return True

    @contextmanager
    def turn(self, folder: str) -> Iterator[None]:
        """Hold an exclusive inter-process lock on ``folder`` for the duration of the block.

        The holder creates, renews and deletes a numbered lock file. If the file is unchanged for ``TURN_SECONDS``
        on a waiter's own clock, it is marked as abandoned and all waiters move on to the next number.
        """
        pattern = escape_glob(folder)
        last_state = None
        unchanged_since = 0.0
        while True:
            generation = len(self.glob(f"{pattern}/*.abandoned"))
            if self.create_exclusively(lock_path := f"{folder}/{generation}", "taken"):
                break
            statuses = (
                self._files.globStatus(self._path(f"{pattern}/{generation}")) or ()
            )
            if (
                lock_state := (
                    generation,
                    [status.getModificationTime() for status in statuses],
                )
            ) != last_state:
                last_state = lock_state
                unchanged_since = time.monotonic()
            elif time.monotonic() - unchanged_since > TURN_SECONDS:
                self.create_exclusively(f"{lock_path}.abandoned", "abandoned")
            time.sleep(_POLL_SECONDS)
        heartbeat = Thread(
            target=self._renew, args=(lock_path, stop_event := Event()), daemon=True
        )
        heartbeat.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
            self._files.delete(self._path(lock_path), False)

    def _renew(self, lock_path: str, stop_event: Event) -> None:
        """Rewrite the lock file periodically, as object stores have no other way to update its modification time."""
        while not stop_event.wait(TURN_SECONDS / _RENEWALS):
            self._files.create(self._path(lock_path), True).close()

    def read_text(self, path: str) -> str:
        """Read a file written by :meth:`create_exclusively`. The result is empty if its creator crashed before writing."""
        for delay in _RETRY_DELAYS:
            time.sleep(delay)
            with closing(self._files.open(self._path(path))) as stream:
                if content := stream.readAllBytes():
                    return bytes(content).decode()
        return ""

    def add_version(self, folder: str, text: str) -> None:
        """Write a small text file as the next numbered version in ``folder``."""
        versions = count(max(self._versions(folder), default=0) + 1)
        while not self.create_exclusively(f"{folder}/{next(versions)}", text):
            continue

    def latest_version(self, folder: str) -> str | None:
        """Return the contents of the latest non-empty version in ``folder``, if any."""
        contents = (
            self.read_text(f"{folder}/{version}")
            for version in sorted(self._versions(folder), reverse=True)
        )
        return next(filter(None, contents), None)

    def _versions(self, folder: str) -> list[int]:
        return [
            int(path.rsplit("/", 1)[1])
            for path in self.glob(f"{escape_glob(folder)}/[0-9]*")
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a folder, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent}/{generate_unique_name(prefix)}"
        self.make_folder(folder)
        self._files.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named folder hidden from Spark's readers, and delete it on exit."""
        folder = f"{parent}/{generate_unique_name('_staging')}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)


def generate_unique_name(prefix: str) -> str:
    """Return ``prefix`` with a UUID suffix to avoid name collisions between jobs."""
    return f"{prefix}-{uuid.uuid4().hex}"
