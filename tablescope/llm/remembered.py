"""Memory of encoded words within a worker process."""

from __future__ import annotations

from collections.abc import Callable, Hashable

from tablescope.llm.workspace import ship

ship(__name__)

#: Results that one memory holds at most.
REMEMBERED = 1_000_000


class Remembered(dict):
    """Results by argument: computed once, and forgotten when the last ``REMEMBERED`` have not used them."""

    def __init__(self, compute: Callable[[Hashable], object]):
        self.compute, self.older = compute, {}

    def __missing__(self, text: Hashable) -> object:
        if 2 * len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(text)
        if ids is None:
            ids = self.compute(text)
        self[text] = ids
        return ids
