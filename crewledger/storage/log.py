"""An append-only log of small JSON records."""

import json
from bisect import bisect_left
from collections.abc import Sequence

from crewledger.storage.paths import StoragePath


class RecordLog(Sequence):
    """A log stored as sequentially numbered files. Concurrent writers are not supported."""

    def __init__(self, folder: StoragePath):
        self._folder = folder

    def __len__(self) -> int:
        # Exponential search for the first unused index avoids a slow listing of a long log.
        upper_bound = 1
        while self._file(upper_bound - 1).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._file(n).exists(),
        )

    def __getitem__(self, index: int) -> dict:
        file = self._file(index + len(self) if index < 0 else index)
        if not file.exists():
            raise IndexError(index)
        return json.loads(file.read_text())

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        count = len(self)
        return self[count - 1] if count else {}

    def append(self, record: dict) -> None:
        """Append a record atomically."""
        self._file(len(self)).create_text(json.dumps(record))

    def _file(self, index: int) -> StoragePath:
        return self._folder / f"{index:08d}.json"
