"""What a worker keeps in memory between tasks."""

from __future__ import annotations

import gc

# Entries in each of a cache's two generations.
MEMORY = 250_000


class Remembered(dict):
    """A cache of ``make(key)`` that holds at most two generations of ``size`` entries."""

    def __init__(self, make, size: int = MEMORY):
        super().__init__()
        self._make, self._size, self._older = make, size, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


_held: list = [None, None, None]


def release() -> None:
    """Let go of what :func:`held` keeps in this worker, before a step that needs the memory."""
    if _held[0] is not None:
        _held[:] = None, None, None
        gc.collect()  # encoders refer to themselves


def held(make, value):
    """``make(value)``, kept by the worker for later tasks that ask for the same.

    A worker outlives a query, so it keeps one object only and lets go of it
    before it makes another. An equal value of a later query gets the object
    of the earlier one.
    """
    if _held[0] is not make or _held[1] is not value and _held[1] != value:
        release()
        _held[2] = make(value)
    _held[:2] = make, value
    return _held[2]
