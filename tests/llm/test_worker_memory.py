"""A worker keeps one large object at a time."""

from __future__ import annotations

import weakref

from cirrus.llm import remembered, toxicity
from cirrus.llm.remembered import held


class Large:
    """Refers to itself, as encoders do, and notes which others exist while it is made."""

    made: list = []

    def __init__(self, value):
        self.value, self.me = value, self
        self.others = sum(other() is not None for other in Large.made)
        Large.made.append(weakref.ref(self))


def test_an_object_goes_before_the_next_is_made():
    assert held(Large, ("a", 1)) is held(Large, tuple(["a", 1]))
    assert held(Large, "b").others == 0
    remembered.release()
    assert all(other() is None for other in Large.made)


def test_counting_runs_frees_what_earlier_steps_left():
    held(Large, "c")
    list(toxicity._count_runs([]))
    assert Large.made[-1]() is None
