"""A bounded cache for what is worked out per word."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Results by key, worked out on first use; the first ``limit`` keys are kept, and frequent words come early.

    Keys longer than ``longest`` are not kept, which bounds the memory; long ones hardly ever repeat.
    """

    def __init__(self, work: Callable, limit: int = 300_000, longest: int | None = None):
        self.work, self.limit, self.longest = work, limit, longest

    def __missing__(self, key):
        value = self.work(key)
        if len(self) < self.limit and (self.longest is None or len(key) <= self.longest):
            self[key] = value
        return value
