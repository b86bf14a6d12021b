"""A bounded cache for memoising per-word computations within a task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

MAX_KEY_SIZE = 96


class BoundedCache(dict):
    """A cache that calls ``compute(key)`` on a miss, stores only short keys and clears when full."""

    def __init__(self, compute: Callable[[Any], Any], max_entries: int) -> None:
        super().__init__()
        self._compute = compute
        self._max_entries = max_entries

    def __missing__(self, key: str | bytes) -> Any:
        value = self._compute(key)
        if len(key) <= MAX_KEY_SIZE:
            if len(self) >= self._max_entries:
                self.clear()
            self[key] = value
        return value
