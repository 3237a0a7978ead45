"""Persistent storage for small amounts of job state, with atomic updates."""

import json
from bisect import bisect_left

from ordermart.sources.files import Location


class Journal:
    """Sequentially numbered JSON files, with the current state in the latest. Assumes a single writer.

    Entries are never overwritten. The latest is found by binary search, which avoids listing the directory.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        self._known = 0

    def state(self) -> dict:
        """Return the latest value of every recorded key."""
        latest_version = self._last()
        return (
            json.loads(self._entry(latest_version).read_text())
            if latest_version
            else {}
        )

    def record(self, **changes: object) -> None:
        state = self.state() | changes
        with self._entry(self._known + 1).drafted() as staging_file:
            staging_file.write_text(json.dumps(state))

    def _last(self) -> int:
        low, step = self._known, 1
        while self._entry(low + step).exists():
            low, step = low + step, 2 * step
        candidates = range(low + 1, low + step)
        self._known = low + bisect_left(
            candidates, True, key=lambda version: not self._entry(version).exists()
        )
        return self._known

    def _entry(self, version: int) -> Location:
        return self._folder / f"{version}.json"
