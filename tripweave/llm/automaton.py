"""Probabilistic automata learned from example strings by merging alike states.

The examples first form a prefix tree with counts. States are then merged into
earlier ones wherever the frequencies of what follows do not differ significantly
(Hoeffding's bound), so that a few strings generalise to their format.
"""

from __future__ import annotations

import math
from collections import deque


class _State:
    __slots__ = ("count", "ends", "arcs")

    def __init__(self) -> None:
        self.count = 0
        self.ends = 0
        self.arcs: dict[str, list] = {}  # symbol -> [state, count]


def _prefix_tree(strings: list[str], longest: int) -> _State:
    root = _State()
    for string in strings:
        state = root
        state.count += 1
        for symbol in string[:longest]:
            arc = state.arcs.setdefault(symbol, [_State(), 0])
            arc[1] += 1
            state = arc[0]
            state.count += 1
        state.ends += len(string) <= longest
    return root


def _compatible(a: _State, b: _State, alpha: float) -> bool:
    """Whether all that follows ``b`` could come from the frequencies that follow ``a``."""
    factor = math.sqrt(0.5 * math.log(2 / alpha))
    todo = [(a, b)]
    while todo:
        x, y = todo.pop()
        bound = factor * (x.count**-0.5 + y.count**-0.5)
        if abs(x.ends / x.count - y.ends / y.count) > bound:
            return False
        for symbol in x.arcs.keys() | y.arcs.keys():
            (to_x, n), (to_y, m) = x.arcs.get(symbol, (None, 0)), y.arcs.get(symbol, (None, 0))
            if abs(n / x.count - m / y.count) > bound:
                return False
            if n and m:
                todo.append((to_x, to_y))
    return True


def _fold(a: _State, b: _State) -> None:
    """Add the tree below ``b`` to the automaton at ``a``."""
    todo = [(a, b)]
    while todo:
        x, y = todo.pop()
        x.count += y.count
        x.ends += y.ends
        for symbol, (state, n) in y.arcs.items():
            arc = x.arcs.get(symbol)
            if arc is None:
                x.arcs[symbol] = [state, n]
            else:
                arc[1] += n
                todo.append((arc[0], state))


class Automaton:
    """Gives strings a likelihood by their format.

    ``symbols`` is the size of the alphabet. Of strings longer than ``longest`` only the
    start is learned from, and no end.
    """

    def __init__(self, strings: list[str], symbols: int, alpha: float = 0.05, longest: int = 1 << 30):
        root = _prefix_tree(strings, longest)
        kept, fringe = [root], deque((root, symbol) for symbol in sorted(root.arcs))
        while fringe:
            parent, symbol = fringe.popleft()
            state = parent.arcs[symbol][0]
            if any(state is k for k in kept):
                continue
            same = next((k for k in kept if _compatible(k, state, alpha)), None)
            if same is None:
                kept.append(state)
                fringe.extend((state, s) for s in sorted(state.arcs))
            else:
                parent.arcs[symbol][0] = same
                _fold(same, state)
                # Folding may have given kept states arcs to trees that are not kept yet.
                fringe.extend((k, s) for k in kept for s in sorted(k.arcs) if not any(k.arcs[s][0] is x for x in kept) and (k, s) not in fringe)
        number = {id(k): i for i, k in enumerate(kept)}
        smooth = lambda n, count: math.log2((n + 0.1) / (count + 0.1 * (symbols + 1)))
        self.unseen = math.log2(0.1 / (0.1 * (symbols + 1) + 1))
        self.ends = [smooth(k.ends, k.count) for k in kept]
        self.arcs = [{s: (number[id(to)], smooth(n, k.count)) for s, (to, n) in k.arcs.items()} for k in kept]

    def score(self, string: str) -> float:
        """Mean log2 likelihood per symbol, the end included."""
        state, total = 0, 0.0
        for symbol in string:
            state, p = self.arcs[state].get(symbol, (0, self.unseen))
            total += p
        return (total + self.ends[state]) / (len(string) + 1)
