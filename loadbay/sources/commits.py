"""Table commit log with one small JSON file per commit. A change is committed once its file exists."""

import json
import uuid
from datetime import datetime, timezone

from loadbay.sources.storage import children, read_file, write_file


class CommitLog:
    """A table's commit log, snapshotted at construction. Concurrent writers are not supported."""

    FOLDER = "_commits"

    def __init__(self, table_dir: str):
        self._folder = f"{table_dir}/{self.FOLDER}"
        self._names = sorted(
            entry.base_name
            for entry in children(self._folder)
            if entry.extension == "json"
        )
        self._writer = uuid.uuid4().hex

    @property
    def next_file(self) -> str:
        """URI of the next commit file that :meth:`append` will write, unique to this writer."""
        return f"{self._folder}/{self._next_number():010d}-{self._writer}.json"

    def append(self, commit: dict) -> None:
        uri = self.next_file
        committed_at = datetime.now(timezone.utc).isoformat(timespec="seconds")
        write_file(
            uri,
            json.dumps(
                {"number": self._next_number(), "at": committed_at, **commit}
            ).encode(),
        )
        self._names.append(uri.rpartition("/")[2])

    def last(self) -> dict | None:
        return self._read(self._names[-1]) if self._names else None

    def since_creation(self) -> list[dict]:
        """Return commits oldest first, excluding those from a dropped table with the same name."""
        commits = []
        for filename in reversed(self._names):
            commits.append(self._read(filename))
            if commits[-1].get("is_first"):
                break
        return commits[::-1]

    def _next_number(self) -> int:
        return int(self._names[-1].partition("-")[0]) + 1 if self._names else 1

    def _read(self, filename: str) -> dict:
        return json.loads(read_file(f"{self._folder}/{filename}"))
