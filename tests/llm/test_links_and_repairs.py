"""Embedding links, conversation repair and spelling variants against brute force. All rows are made up for the test."""

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripweave.llm import cap_filters, spelling, turn_repair


def vectors(spark, rows):
    # The extra columns take names that the operator uses itself.
    return spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, node int, same string")


def brute_links(rows):
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links, root = collections.Counter(), {i: i for i, _ in rows}
    for a, b in itertools.combinations(sorted(unit), 2):
        if len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9:
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (links[i], root[i]) for i, _ in rows}


@pytest.mark.parametrize("members", [512, 20])  # with 20, groups have cores and several blocks
def test_links_equal_brute_force(spark, monkeypatch, members):
    monkeypatch.setattr(cap_filters, "MEMBERS", members)
    draw = np.random.default_rng(4)
    near = lambda v, apart: (v + draw.standard_normal(24) * apart).tolist()
    rows = [(i, draw.standard_normal(24).tolist()) for i in range(60)]
    tight, loose = draw.standard_normal((2, 24))
    rows += [(100 + i, near(tight, 0.1)) for i in range(70)] + [(200 + i, near(loose, 0.42)) for i in range(60)]
    rows += [(300 + i, rows[60][1]) for i in range(5)] + [(400, [2 * x for x in rows[60][1]]), (401, [1e-30 * x for x in rows[60][1]])]
    rows += [(500, None), (501, []), (502, [0.0] * 24), (503, [None, *[1.0] * 23]), (504, [float("nan")] * 24), (505, [float("inf"), *[1.0] * 23]), (506, [1.0]), (507, [3.0])]
    found = cap_filters.linked(vectors(spark, rows)).collect()
    assert {r["row"]["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == brute_links(rows)
    assert all(r["first"] == (r["row"]["vec_id"] == r["component_id"]) for r in found)


def test_links_of_empty_and_repeated_rows(spark):
    assert cap_filters.linked(vectors(spark, [])).count() == 0
    found = cap_filters.linked(vectors(spark, [(None, [1.0, 2.0]), (7, [1.0, 2.0]), (7, [1.0, 2.0]), (None, None)])).collect()
    assert sorted((r["n_links"], str(r["component_id"])) for r in found) == [(0, "None"), (2, "7"), (2, "7"), (2, "7")]


def test_pairs_at_the_threshold_share_a_filter():
    draw = np.random.default_rng(7)
    a, b = draw.standard_normal((2, 400, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for count in (2**10, 2**16):
        x, y = (set(zip(*map(np.ndarray.tolist, cap_filters.exceeded(v, count)), strict=True)) for v in (a, b))
        assert len({row for row, _ in x & y}) >= 0.95 * 400


def all_repairs(turns):
    """Every audit with its cost, by trying all edits; at most three turns are inserted in a row."""
    found = []

    def go(at, last, cost, audit, inserted):
        if at == len(turns) // 2 and last in turn_repair.SOUND_ENDS:
            found.append((cost, audit))
        for letter, paid, (to, said) in turn_repair._steps(turns, at, last):
            if letter != "I" or inserted < 2:
                go(to, said, cost + paid, audit + letter, inserted + 1 if letter == "I" else 0)

    go(0, turn_repair.NOTHING, 0, "", 0)
    return found


def test_the_cheapest_repair_with_the_first_audit():
    draw = random.Random(1)
    for _ in range(400):
        turns = "".join(draw.choice("suuaa?") + draw.choice("---xt") for _ in range(draw.randint(0, 4)))
        assert turn_repair.cheapest(turns, turn_repair.NOTHING, turn_repair.SOUND_ENDS) == min(all_repairs(turns)), turns


def test_long_conversations_are_repaired_across_segments(spark):
    draw = random.Random(2)
    said = lambda i: draw.choice([f"Say {i}.", f"Say {i}.", f"Say {i}.", "Yes.", "", f"cut {i}", None])
    rows = [(c, i if i % 50 else None, draw.choice(["user", "assistant", "user", "assistant", "system", None]), said(i)) for c, n in ((1, 900), (2, 3), (None, 4), (3, 1)) for i in range(n)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, seg int")
    whole, cut = [], []
    for parts, out in ((1, whole), (7, cut)):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            verdicts, turns = turn_repair.repaired(frame)
            out += [sorted(map(repr, verdicts.collect())), [(r["conv_id"], r["role"], r["text"]) for r in turns.orderBy("conv_id", "seg", "place").collect()], turns.select("seg").distinct().count()]
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 4)
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert whole[:2] == cut[:2] and whole[2] == 1 < cut[2]
    for conv in (1, 2, 3, None):
        roles = "".join(role[0] for c, role, _ in whole[1] if c == conv)
        assert roles.removeprefix("s").replace("ua", "") == "" and (roles != "s")
    none = frame.limit(0)
    assert [t.count() for t in turn_repair.repaired(none)] == [0, 0]


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 20)  # so that searches reach several cells
    monkeypatch.setattr(spelling, "LEAF", 3)
    draw = random.Random(3)
    counts = {}
    for _ in range(60):
        word = "".join(draw.choices("abcdeéß", k=draw.randint(6, 9)))
        counts[word] = draw.choice([5, 30, 200])
        for _ in range(6):
            at, letter = draw.randrange(len(word)), draw.choice("abcdeéß")
            counts[draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])] = draw.choice([4, 5, 6, 40])
    frame = spark.createDataFrame([*counts.items(), (None, 9), ("", 9)], "word string, n int").select("word", F.explode(F.sequence(F.lit(1), "n")))
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))

    around = {w: [v for v in kept if near(w, v)] for w in kept}
    best = {w: min(v, key=lambda x: (-kept[x], x)) for w, v in around.items() if v}
    form = {w: b for w, b in best.items() if kept[b] >= 5 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = {r["word"]: tuple(r)[1:] for r in spelling.variants(frame).collect()}
    assert found == {w: (form.get(w), root(w), n, len(around[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert form and spelling.variants(frame.limit(0)).count() == 0


def test_words_are_runs_of_letters(docs):
    found = spelling.words(docs([(1, "Äpfel ÄPFEL's x1y"), (2, None), (3, "")]))
    assert sorted(r["word"] for r in found.collect()) == sorted(["Äpfel", "Äpfel", "s", "x", "y"])
