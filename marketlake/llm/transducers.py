"""Weighted acyclic automata over words: counts of phrases, shared by prefix and by ending."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class CountTransducer:
    """Maps phrases to counts.

    States are nodes of an acyclic automaton whose arcs are words. It is built from sorted
    phrases: once the next phrase leaves a branch, that branch can't grow any more and is merged
    with an equal one. Weights are pushed towards the start, so endings share states whenever
    their counts differ by the same amount.
    """

    def __init__(self) -> None:
        #: The weight that every phrase has at least, and the first state. A state holds its arcs
        #: by word, each with the weight to add and the next state, and the weight of ending here.
        self.start: tuple[int, tuple] = (0, ({}, None))
        self._known: dict[tuple, tuple] = {}
        self._path: list[tuple[str | None, dict, int | None]] = [(None, {}, None)]

    @classmethod
    def build(cls, counts: Iterable[tuple[Sequence[str], int]]) -> CountTransducer:
        """From ``(words, count)`` in ascending order; equal phrases follow each other and add up."""
        made, last, total = cls(), None, 0
        for words, count in counts:
            words = tuple(words)
            if words == last:
                total += count
                continue
            if last is not None:
                if words < last:
                    raise ValueError("phrases must be sorted")
                made._add(last, total)
            last, total = words, count
        if last is not None:
            made._add(last, total)
        made._close(0)
        made.start = made._freeze(made._path[0])
        made._known.clear()
        return made

    def _add(self, words: tuple[str, ...], count: int) -> None:
        shared = 0
        while shared < min(len(words), len(self._path) - 1) and self._path[shared + 1][0] == words[shared]:
            shared += 1
        self._close(shared)
        for word in words[shared:]:
            self._path.append((word, {}, None))
        word, arcs, _ = self._path[-1]
        self._path[-1] = (word, arcs, count)

    def _close(self, depth: int) -> None:
        """Freeze the branch below ``depth``, deepest state first."""
        while len(self._path) > depth + 1:
            node = self._path.pop()
            self._path[-1][1][node[0]] = self._freeze(node)

    def _freeze(self, node: tuple) -> tuple[int, tuple]:
        """The weight pushed out of a finished state, and the state, shared if an equal one exists."""
        _, arcs, final = node
        weights = [w for w, _ in arcs.values()] + ([final] if final is not None else [])
        least = min(weights, default=0)
        moved = {word: (w - least, state) for word, (w, state) in arcs.items()}
        end = None if final is None else final - least
        key = (end, *((word, w, id(state)) for word, (w, state) in moved.items()))
        return least, self._known.setdefault(key, (moved, end))

    def count(self, words: Iterable[str]) -> int:
        """The count of a phrase; 0 if it has none."""
        total, state = self.start
        for word in words:
            arc = state[0].get(word)
            if arc is None:
                return 0
            total, state = total + arc[0], arc[1]
        return 0 if state[1] is None else total + state[1]

    @property
    def states(self) -> int:
        """Number of different states."""
        seen, todo = set(), [self.start[1]]
        while todo:
            state = todo.pop()
            if id(state) not in seen:
                seen.add(id(state))
                todo.extend(s for _, s in state[0].values())
        return len(seen)
