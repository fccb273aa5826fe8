"""A word list compiled to a minimal acyclic automaton whose paths add up to outputs.

Words that end alike share the states of their endings. Every arc carries the
number of words that sort before those behind it; the sum along a path is the
word's number, which points to its output (a short list of ids). The file is flat
arrays, so processes map it into memory and share its pages.
"""

from __future__ import annotations

import mmap

import numpy as np

_PARTS = ("labels", "finals", "targets", "skips", "first", "offsets", "ids")


def compiled(words: dict[bytes, list[int]]) -> bytes:
    """The file's bytes for words (not empty) and their outputs."""
    states: list[tuple] = []  # (final, ((label, state), ...)) in order of their numbers
    number: dict[tuple, int] = {}
    below: list[int] = []  # words that can be read from each state

    def close(final: bool, arcs: list[tuple[int, int]]) -> int:
        """The number of a finished state; equal states are one."""
        key = (final, tuple(arcs))
        if key not in number:
            number[key] = len(states)
            states.append(key)
            below.append(final + sum(below[s] for _, s in arcs))
        return number[key]

    # Each open state of the current word is [final, closed arcs, label that leads on].
    path: list[list] = [[False, [], None]]
    order = sorted(words)
    last = b""
    for word in [*order, b""]:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        while len(path) > shared + 1:
            final, arcs, _ = path.pop()
            path[-1][1].append((path[-1][2], close(final, arcs)))
        for label in word[shared:]:
            path[-1][2] = label
            path.append([False, [], None])
        if word:
            path[-1][0] = True
        last = word
    root = close(path[0][0], path[0][1])

    labels, targets, skips, first = bytearray(), [], [], [0]
    for final, arcs in states:
        skip = int(final)
        for label, state in arcs:
            labels.append(label)
            targets.append(state)
            skips.append(skip)
            skip += below[state]
        first.append(len(labels))
    outputs = [words[w] for w in order]
    arrays = {
        "labels": np.frombuffer(bytes(labels), np.uint8),
        "finals": np.array([s[0] for s in states], np.uint8),
        "targets": np.array(targets, np.uint32),
        "skips": np.array(skips, np.uint32),
        "first": np.array([*first, root], np.uint32),
        "offsets": np.cumsum([0, *map(len, outputs)]).astype(np.uint32),
        "ids": np.array([i for o in outputs for i in o], np.uint32),
    }
    sizes = np.array([arrays[p].nbytes for p in _PARTS], np.int64)
    return sizes.tobytes() + b"".join(arrays[p].tobytes() for p in _PARTS)


class Lexicon:
    """A compiled word list, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        at = 8 * len(_PARTS)
        self._start = at
        for part, size in zip(_PARTS, np.frombuffer(self._map, np.int64, len(_PARTS)).tolist(), strict=True):
            kind = np.uint8 if part in ("labels", "finals") else np.dtype("<u4")
            setattr(self, part, np.frombuffer(self._map, kind, size // np.dtype(kind).itemsize, at))
            at += size
        self.root = int(self.first[-1])
        # Arcs lie in order of their state and label, so one search finds many.
        self._arcs = np.repeat(np.arange(len(self.finals)), np.diff(self.first[:-1].astype(np.int64))) << 8 | self.labels

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for words that the list lacks; words are rows of bytes of equal length."""
        found, row = np.full(len(words), -1, np.int64), np.arange(len(words))
        state, number = np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64)
        for label in words.T:
            if not len(row):
                break
            arc = state << 8 | label[row]
            at = np.minimum(np.searchsorted(self._arcs, arc), len(self._arcs) - 1)
            hit = self._arcs[at] == arc
            row, at = row[hit], at[hit]
            state, number = self.targets[at].astype(np.int64), number[hit] + self.skips[at]
        final = self.finals[state] == 1
        found[row[final]] = number[final]
        return found

    def output(self, number: int) -> np.ndarray:
        """The ids of the word with this number."""
        return self.ids[self.offsets[number] : self.offsets[number + 1]]
