"""Group spelling variants: words one edit apart, of which one is far more frequent.

Each word is a point that counts its letters. One replaced letter takes one from one count
and adds one to another; one inserted letter adds one. So the words one edit away lie in a
small box around a word, among the words of its own length and of the next one. A k-d tree
over the letter counts of each length splits the words by how often they hold some letter;
a search follows only branches that its box can reach, and compares the letters in order
with the few words left.

The upper planes of the trees are chosen from a sample of ``SAMPLE`` words. They deal all
words to cells, and each search to the cells that its box reaches; a task then grows the
rest of the tree over its cell. The sample only decides how even the cells are. Every word
is searched for in every cell where a neighbour can be, so no pair is missed.

Defined results for odd input: null texts and words count as none; a word's own repeats only
raise its count; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.groups import by_group
from tripweave.llm.staging import staged

LETTERS = "A-Za-zÀ-ÿ"
LONGEST_SHORT, RAREST = 6, 5
#: How many times as frequent as a word its form must be.
DOMINANCE = 5
SAMPLE = 50_000
#: Words per cell, and per leaf of the tree that a task grows over its cell.
CELL, LEAF = 4000, 24
#: Number of letters counted; others share places, which costs time but no pair.
PLACES = 96
FREE, BARRED = -1, -2


def words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of letters in the texts with its ``doc_id``; only A to Z become lower case."""
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.regexp_extract_all(plain, F.lit(f"([{LETTERS}]+)"), 1)).alias("word"))


def spelled(listed: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(listed).encode("utf-32-le"), np.uint32).reshape(len(listed), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(codes), PLACES), np.int16)
    for column in codes.T:
        counts[np.arange(len(codes)), column % PLACES] += 1
    return counts


class Tree:
    """A k-d tree over letter counts: words with at most ``value`` of letter ``place`` go left."""

    def __init__(self, counts: np.ndarray, leaf: float):
        self.place, self.value, self.sides, self.members = 0, 0, None, np.arange(len(counts))
        self._grow(counts, leaf)
        self.leaves = list(self._number())

    def _grow(self, counts: np.ndarray, leaf: float) -> None:
        own = counts[self.members]
        if len(own) <= leaf:
            return
        shares = np.stack([(own > v).mean(axis=0) for v in range(3)])
        self.value, self.place = (int(x) for x in np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape))
        right = own[:, self.place] > self.value
        if right.all() or not right.any():
            return  # nothing but anagrams
        self.sides = tuple(Tree.__new__(Tree) for _ in range(2))
        for side, chosen in zip(self.sides, (~right, right), strict=True):
            side.place, side.value, side.sides, side.members = 0, 0, None, self.members[chosen]
            side._grow(counts, leaf)

    def _number(self, start: int = 0) -> Iterator[Tree]:
        todo = [self]
        while todo:
            node = todo.pop()
            if node.sides:
                todo += node.sides
            else:
                node.number = start
                start += 1
                yield node

    def reached(self, counts: np.ndarray, added: int, removed: int) -> Iterator[tuple[Tree, np.ndarray]]:
        """The leaves that hold any point of the boxes around ``counts``, with the boxes that reach them.

        ``added`` and ``removed`` say whether a box allows one letter more and one less: FREE or BARRED.
        """
        every = np.arange(len(counts))
        todo = [(self, every, np.full(len(counts), added), np.full(len(counts), removed))]
        while todo:
            node, at, more, less = todo.pop()
            if not len(at):
                continue
            if not node.sides:
                yield node, at
                continue
            # A letter once added or removed counts so in all planes below.
            have = counts[at, node.place] + (more == node.place) - (less == node.place)
            for side, inside, near, change in ((0, have <= node.value, have == node.value + 1, less), (1, have > node.value, have == node.value, more)):
                crossing = near & (change == FREE)
                go = inside | crossing
                changed = np.where(crossing, node.place, change)[go]
                todo.append((node.sides[side], at[go], changed if side else more[go], less[go] if side else changed))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of ``b`` differ from which of ``a`` in exactly one letter: a matrix."""
    differ = np.zeros((len(a), len(b)), np.uint8)
    for x, y in zip(a.T, b.T, strict=True):
        differ += x[:, None] != y[None, :]
    return differ == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of ``b`` are a word of ``a`` with one more letter: a matrix."""
    size = a.shape[1]
    start, end = (np.zeros((len(a), len(b)), np.uint8) for _ in range(2))
    same_start, same_end = (np.ones((len(a), len(b)), bool) for _ in range(2))
    for k in range(size):
        same_start &= a[:, k, None] == b[None, :, k]
        same_end &= a[:, size - 1 - k, None] == b[None, :, size - k]
        start += same_start
        end += same_end
    return start.astype(np.int16) + end >= size


def _planes(vocabulary: DataFrame) -> dict[int, Tree]:
    """The upper planes of each length's tree, from the words with the smallest hashes."""
    total = vocabulary.count()
    sample = [r[0] for r in vocabulary.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).select("word").collect()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    leaf = max(8.0, CELL * len(sample) / max(total, 1))
    trees = {length: Tree(letter_counts(spelled(listed)), leaf) for length, listed in by_length.items()}
    for tree in trees.values():
        for node in tree.leaves:
            node.members = None  # only the planes are sent to the tasks
        tree.members = None
    return trees


def _dealt(trees: dict[int, Tree]):
    """Send each word to its cell, and its searches to the cells that they reach."""
    whole = Tree(np.zeros((0, PLACES), np.int16), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, n = np.array(batch.column("word").to_pylist(), object), batch.column("n").to_numpy()
            lengths = np.array([len(w) for w in listed])
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                counts = letter_counts(spelled(listed[own].tolist()))
                for kind, size, added, removed in ((0, length, BARRED, BARRED), (1, length, FREE, FREE), (2, length + 1, FREE, BARRED)):
                    for cell, at in trees.get(int(size), whole).reached(counts, added, removed):
                        part = np.full(len(at), int(size) * 2**32 + cell.number)
                        yield pa.record_batch([pa.array(part), pa.array(np.full(len(at), kind)), pa.array(listed[own[at]], pa.string()), pa.array(n[own[at]])], ["part", "kind", "word", "n"])

    return run


def _near(table: pa.Table) -> pa.RecordBatch:
    """For each word in a cell the number of near words found there, and the most frequent of them."""
    kind, n, listed = table["kind"].to_numpy(), table["n"].to_numpy(), np.array(table["word"].to_pylist(), object)
    order = np.empty(len(listed), np.int64)
    order[np.argsort(listed, kind="stable")] = np.arange(len(listed))
    members = np.flatnonzero(kind == 0)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    if len(members):
        stored = spelled(listed[members].tolist())
        tree = Tree(letter_counts(stored), LEAF)
        for search, removed, compare in ((1, FREE, one_replaced), (2, BARRED, one_inserted)):
            asked = np.flatnonzero(kind == search)
            if not len(asked):
                continue
            codes = spelled(listed[asked].tolist())
            for leaf, at in tree.reached(letter_counts(codes), FREE, removed):
                for start in range(0, len(at), 4096):
                    part = at[start : start + 4096]
                    a, b = np.nonzero(compare(codes[part], stored[leaf.members]))
                    pair = asked[part[a]], members[leaf.members[b]]
                    # A longer word learns of its shorter neighbours from their searches.
                    found += [pair] if search == 1 else [pair, pair[::-1]]
    word, near = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(2))
    by_word = np.lexsort((order[near], -n[near], word))
    word, near = word[by_word], near[by_word]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    counted = np.diff(np.append(first, len(word)))
    return pa.record_batch([pa.array(listed[word[first]], pa.string()), pa.array(counted), pa.array(n[near[first]]), pa.array(listed[near[first]], pa.string())],
                           ["word", "near", "form_n", "form"])


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one. Each turn doubles the steps taken; forms grow too fast for many turns."""
    current = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(current.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        current = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return current


def variants(found: DataFrame) -> DataFrame:
    """Every word that is long and frequent enough, with the form that it is a variant of.

    ``found`` has a ``word`` per occurrence. Columns: word, ``form`` (its most frequent near
    word, if that is ``DOMINANCE`` times as frequent), ``root`` (the form's form and so on, the
    word itself without any), ``n`` (occurrences), ``n_near`` (near words) and ``form_n``.
    """
    vocabulary = found.where(F.char_length("word") >= LONGEST_SHORT).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= RAREST)
    vocabulary = staged(vocabulary, "vocabulary")
    dealt = vocabulary.mapInArrow(_dealt(_planes(vocabulary)), "part long, kind long, word string, n long")
    near = dealt.repartition("part").sortWithinPartitions("part").mapInArrow(by_group(_near), "word string, near long, form_n long, form string")
    best = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    dominates = -F.col("best.rank") >= DOMINANCE * F.col("n")
    judged = staged(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominates, F.col("best.form")).alias("form"),
        F.when(dominates, -F.col("best.rank")).alias("form_n")), "variants")
    return judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
