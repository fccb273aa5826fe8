"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn, or nothing. Turns may be kept, given to the other speaker, deleted, or inserted empty;
a blank or repeated turn must go, and a cut-off one costs extra to keep.

The edits of a conversation form a lattice: one node for every turn and for what has been
said last. Two searches cross it, one from the start and one from the end, each taking its
cheapest node first. Once they have met they go on until no other crossing can cost as
little, so all cheapest repairs lie between them, and the alphabetically first of their
audits is read off. An audit is the string of the edits' initials.

A conversation may have any number of turns. Turns are cut into ordered segments of bounded
size; each is solved for every way to enter and leave it, and the segments' results are joined.

Defined results for odd input: null roles and texts count as one space; turns with a null number
come first, turns with equal numbers follow by role and text; turns without a conversation id
form one conversation; an empty table gives empty results; other columns are ignored.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.groups import by_group
from tripweave.llm.staging import staged
from tripweave.llm.text import WHITE

#: What has been said last: nothing, the system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND_ENDS = (NOTHING, ASSISTANT)
SPEAKS_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
NO_CONVERSATION = -(2**63)

Node = tuple[int, int]


def _steps(turns: str, at: int, last: int) -> list[tuple[str, int, Node]]:
    """The edits possible at a node, in alphabetical order: initial, cost, next node.

    ``turns`` has two letters per turn: the initial of its role, and ``x`` if it must be
    deleted, ``t`` if it is cut off.
    """
    speaker = SPEAKS_NEXT[last]
    found = [("I", INSERT, (at, speaker))]
    if 2 * at < len(turns):
        role, fault = turns[2 * at], turns[2 * at + 1]
        found.insert(0, ("D", DELETE, (at + 1, last)))
        if fault != "x":
            extra = CUT_OFF * (fault == "t")
            if role == "s" and last == NOTHING:
                found.append(("K", KEEP + extra, (at + 1, SYSTEM)))
            elif role == "ua"[speaker == ASSISTANT]:
                found.append(("K", KEEP + extra, (at + 1, speaker)))
            found.append(("R", REROLE + extra, (at + 1, speaker)))
    return found


@lru_cache(1 << 16)
def cheapest(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str]:
    """Cost and first audit of the cheapest repairs that lead from state ``start`` to one of ``ends``.

    The cost is infinite if none does.
    """
    size = len(turns) // 2
    # Of both searches: the distances settled, those found so far, and the nodes to take next.
    settled: tuple[dict[Node, int], dict[Node, int]] = ({}, {})
    found = ({(0, start): 0}, {(size, e): 0 for e in ends})
    heaps = [[(0, node) for node in side] for side in found]
    total = inf
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= total:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost
        total = min(total, cost + found[1 - side].get(node, inf))
        if side == 0:
            around = [(paid, to) for _, paid, to in _steps(turns, *node)]
        else:
            before = [(at, last) for at in (node[0] - 1, node[0]) if at >= 0 for last in STATES]
            around = [(paid, b) for b in before for _, paid, to in _steps(turns, *b) if to == node]
        for paid, to in around:
            if cost + paid < found[side].get(to, inf):
                found[side][to] = cost + paid
                heapq.heappush(heaps[side], (cost + paid, to))
    if total == inf:
        return inf, ""
    ahead, back = settled
    good: set[Node] = set()

    def leads_on(node: Node, cost: int) -> bool:
        """Whether a cheapest repair goes on from a node reached at this cost."""
        return cost + back.get(node, inf) == total or (node in good and ahead[node] == cost)

    # Nodes of the forward search from which a crossing is reached, the last ones first.
    for node, cost in sorted(ahead.items(), key=lambda x: (x[0][0], x[1]), reverse=True):
        if (cost == total and node[0] == size and node[1] in ends) or any(leads_on(to, cost + paid) for _, paid, to in _steps(turns, *node)):
            good.add(node)
    node, cost, audit = (0, start), 0, []
    while not (cost == total and node[0] == size and node[1] in ends):
        letter, paid, node = next(s for s in _steps(turns, *node) if leads_on(s[2], cost + s[1]))
        cost += paid
        audit.append(letter)
    return total, "".join(audit)


def edited(audit: str, last: int, roles: list[str], texts: list[str]) -> tuple[list[str], list[str]]:
    """Apply an audit to turns that follow the state ``last``."""
    new_roles, new_texts, at = [], [], 0
    for letter in audit:
        if letter != "D":
            last = SYSTEM if letter == "K" and roles[at][:1] == "s" else SPEAKS_NEXT[last]
            new_roles.append(roles[at] if letter == "K" else NAMES[last])
            new_texts.append("" if letter == "I" else texts[at])
        at += letter != "I"
    return new_roles, new_texts


def _ways(table: pa.Table) -> pa.RecordBatch:
    """A segment's cheapest repairs for every way to enter and leave it."""
    turns = "".join(table["letters"].to_pylist())
    first, last = table["first"][0].as_py(), table["last"][0].as_py()
    rows = [(start, end, *cheapest(turns, start, ends))
            for start in ((NOTHING,) if first else STATES)
            for end, ends in ([(ASSISTANT, SOUND_ENDS)] if last else [(e, (e,)) for e in STATES])]
    rows = [r for r in rows if r[2] < inf]
    key = [pa.array([table[k][0].as_py()] * len(rows), table[k].type) for k in ("conv", "seg")]
    return pa.record_batch([*key, *[pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int64(), pa.string()), strict=True)]],
                           ["conv", "seg", "start", "end", "cost", "audit"])


def _joined(table: pa.Table) -> pa.RecordBatch:
    """Join the segments of a conversation: of all ways through them the cheapest, then the first audit."""
    best: dict[int, tuple] = {NOTHING: (0, "", [])}
    rows = sorted(table.to_pylist(), key=lambda r: r["seg"])
    segments: dict[int, list[dict]] = {}
    for r in rows:
        segments.setdefault(r["seg"], []).append(r)
    for seg, ways in segments.items():
        found: dict[int, tuple] = {}
        for w in ways:
            if w["start"] in best:
                cost, audit, parts = best[w["start"]]
                way = (cost + w["cost"], audit + w["audit"], [*parts, {"seg": seg, "start": w["start"], "audit": w["audit"]}])
                if w["end"] not in found or way[:2] < found[w["end"]][:2]:
                    found[w["end"]] = way
        best = found
    (cost, audit, parts), = best.values()
    kind = pa.list_(pa.struct([("seg", pa.int32()), ("start", pa.int32()), ("audit", pa.string())]))
    return pa.record_batch([table["conv"].combine_chunks()[:1], pa.array([cost], pa.int64()), pa.array([audit]), pa.array([parts], kind)],
                           ["conv", "cost", "audit", "parts"])


def _applied(table: pa.Table) -> pa.RecordBatch:
    """The repaired turns of a segment, whose first row has its audit and entry state."""
    roles, texts = table["role"].to_pylist(), table["text"].to_pylist()
    roles, texts = edited(texts[0], int(roles[0]), roles[1:], texts[1:])
    key = [pa.array([table[k][0].as_py()] * len(roles), table[k].type) for k in ("conv", "seg")]
    return pa.record_batch([*key, pa.array(range(len(roles)), pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                           ["conv", "seg", "place", "role", "text"])


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The verdicts on all conversations, and their repaired turns.

    ``turns`` has conv_id, turn, role and text. Verdicts: conv_id, the number of turns that
    are ``blank``, ``duplicate`` (the same role said the same before) or ``truncated``, each turn
    under its first fault, ``illegal`` (neighbours that may not follow each other), ``cost`` and
    ``audit``. Turns: conv_id, seg and place (their order), role, text.
    """
    spaced = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.select(F.coalesce("conv_id", F.lit(NO_CONVERSATION)).cast("long").alias("conv"), "turn", spaced("role"), spaced("text"))
    order = ["conv", F.asc_nulls_first("turn"), "role", "text"]
    # Neighbouring turns share a segment; a very long conversation gets several.
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = staged(rows.select("*", F.spark_partition_id().alias("seg"), F.monotonically_increasing_id().alias("at")), "turns")

    said = [F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b")]
    marked = rows.select("conv", "seg", "at", F.substring("role", 1, 1).alias("initial"), F.btrim("text", F.lit(WHITE)).alias("text"), *said)
    marked = staged(marked.select("conv", "seg", "at", "initial", (F.col("text") == "").alias("empty"), (~F.right("text", F.lit(1)).isin(".", "!", "?")).alias("open"), "a", "b"), "marks")
    before = staged(marked.groupBy("conv", "a", "b").agg(F.min("at").alias("first_at")), "said")
    fault = F.when(F.col("empty"), "blank").when(F.col("at") > F.col("first_at"), "duplicate").when(F.col("open"), "truncated")
    ends = marked.groupBy("conv").agg(F.min("seg").alias("first_seg"), F.max("seg").alias("last_seg"))
    letters = F.concat(F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?"),
                       F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("-"))
    judged = staged(marked.join(before, ["conv", "a", "b"]).withColumn("fault", fault).join(staged(ends, "ends"), "conv").select(
        "conv", "seg", "at", "initial", "fault", letters.alias("letters"),
        (F.col("seg") == F.col("first_seg")).alias("first"), (F.col("seg") == F.col("last_seg")).alias("last")), "faults")

    key = ["conv", "seg"]
    ways = judged.select(*key, "at", "letters", "first", "last").repartition(*key).sortWithinPartitions(*key, "at").mapInArrow(
        by_group(_ways, *key), "conv long, seg int, start int, end int, cost long, audit string")
    joined = staged(ways.repartition("conv").sortWithinPartitions("conv").mapInArrow(
        by_group(_joined, "conv"), "conv long, cost long, audit string, parts array<struct<seg: int, start: int, audit: string>>"), "repairs")

    heads = joined.select("conv", F.inline("parts")).select(*key, F.lit(-1).cast("long").alias("at"), F.col("start").cast("string").alias("role"), F.col("audit").alias("text"))
    changed = heads.unionByName(rows.select(*key, "at", "role", "text")).repartition(*key).sortWithinPartitions(*key, "at").mapInArrow(
        by_group(_applied, *key), "conv long, seg int, place long, role string, text string")

    conv_id = F.nullif("conv", F.lit(NO_CONVERSATION)).alias("conv_id")
    counts = judged.groupBy("conv").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    verdicts = joined.join(counts, "conv").join(_illegal(judged), "conv")
    return (verdicts.select(conv_id, "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
            changed.select(conv_id, "seg", "place", "role", "text"))


def _illegal(judged: DataFrame) -> DataFrame:
    """Per conversation, the neighbours whose roles may not follow each other.

    Pairs are counted within segments; a segment's first turn follows the last one of the segment before.
    """
    in_order = Window.partitionBy("conv", "seg").orderBy("at")
    wrong = lambda a, b: F.coalesce(~F.concat(a, b).isin("su", "ua", "au"), F.lit(False))
    inside = judged.select("conv", "seg", "at", "initial", wrong(F.lag("initial").over(in_order), F.col("initial")).alias("wrong"))
    segments = inside.groupBy("conv", "seg").agg(
        F.count_if("wrong").alias("wrong"), F.min_by("initial", "at").alias("opening"), F.max_by("initial", "at").alias("closing"))
    across = wrong(F.lag("closing").over(Window.partitionBy("conv").orderBy("seg")), F.col("opening")).cast("long")
    return segments.select("conv", (F.col("wrong") + across).alias("illegal")).groupBy("conv").agg(F.sum("illegal").alias("illegal"))
