"""Allocate load ids that are unique even across concurrent processes.

A process claims an id by creating the file ``claims/<id>``. The file system guarantees that only one succeeds.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from genoledger.storage.filesystem import FileSystem, escape_glob

# Placeholder owner for an id whose cells were not written by a retryable load.
_RESERVED_OWNER = "reserved"


class LoadIdAllocator:
    """Manages the claim files in ``folder``. Each stores its load's timestamp so a retry can recognize its claim."""

    def __init__(self, files: FileSystem, folder: str):
        self._files = files
        self._folder = folder

    def following(self) -> int:
        """Return the highest id plus one, or 1 if there is none. Another process may claim it at any time."""
        claims = self._files.glob(f"{escape_glob(self._folder)}/*")
        return max((int(path.rsplit("/", 1)[1]) for path in claims), default=0) + 1

    def claim_next(self, loaded_at: dt.datetime) -> int:
        """Atomically claim and return an id higher than any in use."""
        return next(
            file_id
            for file_id in count(self.following())
            if self._create(file_id, loaded_at.isoformat())
        )

    def claim(self, file_id: int, loaded_at: dt.datetime) -> bool:
        """Try to claim ``file_id``. Return whether it was free or already claimed with the same timestamp."""
        owner = loaded_at.isoformat()
        return (
            self._create(file_id, owner)
            or self._files.read_text(f"{self._folder}/{file_id}") == owner
        )

    def reserve(self, file_id: int) -> None:
        """Reserve an id so it cannot be allocated. Does nothing if it is already claimed."""
        self._create(file_id, _RESERVED_OWNER)

    def _create(self, file_id: int, owner: str) -> bool:
        return self._files.create_exclusively(f"{self._folder}/{file_id}", owner)
