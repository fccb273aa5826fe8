"""Find near-duplicate embeddings: all pairs of vectors with a cosine of at least 0.9.

A filter is a direction with a height: it takes the vectors in the spherical cap around it.
Similar vectors fall into the same caps far more often than others. The directions form a
product code: after a random rotation a vector is cut into blocks, each block has a random
code of its own, and every combination of block codes is a direction. So millions of
directions need only a few thousand scores per vector, and the ones a vector exceeds are
listed by adding up block scores, dropping combinations that can't reach the height.

The height follows from the number of vectors, so a cap rarely takes two unrelated vectors,
whatever the size of the table, and the number of directions from the recall wanted for a
pair just at the threshold. Directions of one code share blocks, so a pair may miss many of them
together; the directions are therefore dealt to several codes, each with a rotation of its own. Vectors that share a filter are compared; what they link forms
groups. Within a group every pair is then compared, so its links are counted exactly.

Very many vectors may be nearly equal. Where a group is large, the vectors within half the
threshold angle of its mean direction are all linked to each other, which follows from their
angles alone. Only the others are compared with the group, in blocks of bounded size, each
pair in one block.

Defined results for odd input: vectors that are null, empty, zero, or hold null or non-finite
components link with nothing, nor do vectors of different lengths; equal vectors link, also with
equal or null ids; an empty table gives an empty result; other columns, of any name, stay in ``row``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm.components import components
from tripweave.llm.groups import by_group, roots
from tripweave.llm.staging import staged

COSINE = 0.9
#: Chance that a pair just at the threshold would share a filter if all directions were independent.
RECALL = 0.9999
#: Independent codes. With 16 of them, 98 % of the pairs just at the threshold share a filter.
CODES = 16
#: Unrelated vectors that a cap takes on average: far fewer than one, so that few are compared in vain.
CAP_SIZE = 0.25
#: Most codes in a block; more directions than their pairs take a third block.
BLOCK_CODES = 4096
#: Members that are compared with each other in one go.
MEMBERS = 512


def cap_shares(dims: int, height: float, cosine: float) -> tuple[float, float]:
    """The share of all directions above ``height``, and the share where both vectors of a pair are."""
    x = np.linspace(-1, 1, 8001)

    def above(d: int) -> tuple[np.ndarray, np.ndarray]:
        density = np.maximum(1 - x * x, 0) ** (max(d - 3, 0) / 2)
        density /= density.sum()
        return density, np.cumsum(density[::-1])[::-1]

    (density, tail), (_, rest) = above(dims), above(dims - 1)
    first = x >= height
    need = (height - cosine * x[first]) / np.maximum(np.sqrt(np.maximum(1 - x[first] ** 2, 0)) * math.sqrt(1 - cosine**2), 1e-12)
    return float(np.interp(height, x, tail)), float((density[first] * np.interp(need, x, rest, left=1, right=0)).sum())


@cache
def codes(dims: int, count: int) -> tuple[float, list[tuple[np.ndarray, list[np.ndarray]]]]:
    """For ``count`` vectors: the height, and of each code its rotation and block codes. The same in every task."""
    heights = np.linspace(0, 0.9, 181)
    height = next((h for h in heights if count * cap_shares(dims, h, COSINE)[0] <= CAP_SIZE), heights[-1])
    directions = -math.log(1 - RECALL) / cap_shares(dims, height, COSINE)[1] / CODES
    blocks = min(dims, next(m for m in (2, 3, 4, 5) if directions ** (1 / m) <= BLOCK_CODES or m == 5))
    draw, found = np.random.default_rng(dims), []
    for _ in range(CODES):
        rotation = np.linalg.qr(draw.standard_normal((dims, dims)))[0]
        drawn = [draw.standard_normal((math.ceil(directions ** (1 / blocks)), len(part))) for part in np.array_split(np.arange(dims), blocks)]
        found.append((rotation, [d / np.linalg.norm(d, axis=1, keepdims=True) for d in drawn]))
    return float(height), found


def _decoded(turned: np.ndarray, blocks: list[np.ndarray], height: float) -> tuple[np.ndarray, np.ndarray]:
    """The directions of one code that each vector exceeds."""
    edges = np.cumsum([0, *[b.shape[1] for b in blocks]])
    scores = [turned[:, start:end] @ block.T for start, end, block in zip(edges, edges[1:], blocks, strict=False)]
    best = np.array([s.max(axis=1) for s in scores])
    rows, number, total = np.arange(len(turned)), np.zeros(len(turned), np.int64), np.zeros(len(turned))
    for k, score in enumerate(scores):
        need = height * math.sqrt(len(blocks)) - best[k + 1 :].sum(axis=0)[rows] - total
        partial, chosen = np.nonzero(score[rows] >= need[:, None])
        number, total = number[partial] * len(blocks[k]) + chosen, total[partial] + score[rows[partial], chosen]
        rows = rows[partial]
    return rows, number


def exceeded(units: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All filters that each unit vector exceeds: places of the vectors, and numbers of the filters."""
    height, drawn = codes(units.shape[1], count)
    found = [_decoded(units @ rotation, blocks, height) for rotation, blocks in drawn]
    return np.concatenate([rows for rows, _ in found]), np.concatenate([number * CODES + k for k, (_, number) in enumerate(found)])


def _units(table: pa.Table | pa.RecordBatch, places: np.ndarray | None = None) -> np.ndarray:
    """The vectors of some rows, all of one length, at length 1 and in double precision."""
    vectors, norms = table["vec"], table["norm"].to_numpy()
    places = range(len(table)) if places is None else places
    return np.stack([vectors[int(i)].values.to_numpy().astype(np.float64) / norms[i] for i in places])


def _filtered(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                nodes, lengths = part["node"].to_numpy(), np.diff(part["vec"].offsets.to_numpy())
                for dims in np.unique(lengths):
                    own = np.flatnonzero(lengths == dims)
                    rows, number = exceeded(_units(part, own), count)
                    yield pa.record_batch([pa.array(number * 8192 + dims % 8192), pa.array(nodes[own][rows])], ["part_of", "node"])

    return run


def _linked(table: pa.Table) -> pa.RecordBatch:
    """Compare the members of a part: how many vectors each one links to there, and its component."""
    node, copies, block, low, high = (table[c].to_numpy() for c in ("node", "copies", "block", "low", "high"))
    units = _units(table)
    near = units @ units.T >= COSINE
    np.fill_diagonal(near, False)
    if low[0] != high[0]:  # pairs within a block have a part of their own
        near &= block[:, None] != block[None, :]
    return pa.record_batch([pa.array(node), pa.array(node[roots(near)]), pa.array(near @ copies)], ["u", "v", "links"])


PART = ("part_of", "low", "high")


def _large_groups(level: DataFrame, dims: int) -> tuple[DataFrame, DataFrame]:
    """Deal groups of more than ``MEMBERS`` to parts; also returns the links that need no comparison."""
    unit = lambda i: F.get("vec", F.lit(i)) / F.col("norm")
    means = staged(level.groupBy("part_of").agg(F.array(*[F.coalesce(F.sum(unit(i)), F.lit(0.0)) for i in range(dims)]).alias("mean")), "means")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: F.coalesce(x * y, F.lit(0.0))), F.lit(0.0), lambda s, x: s + x)
    half = math.cos(math.acos(COSINE) / 2) + 1e-9
    core = dot("vec", "mean") >= half * F.col("norm") * F.sqrt(dot("mean", "mean"))
    level = staged(level.join(means, "part_of").withColumn("core", core).drop("mean"), "cores")

    blocks = lambda chosen: F.ceil(F.count_if(chosen) * 2 / MEMBERS).cast("int")
    counts = level.groupBy("part_of").agg(
        blocks(F.col("core")).alias("core_blocks"), blocks(~F.col("core")).alias("other_blocks"),
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("weight"), F.min(F.when(F.col("core"), F.col("node"))).alias("hub"))
    placed = level.join(staged(counts, "counts"), "part_of")
    spread = lambda among: F.pmod(F.xxhash64("node", "part_of"), F.greatest(among, F.lit(1))).cast("int")
    block = F.when(F.col("core"), F.col("other_blocks") + spread(F.col("core_blocks"))).otherwise(spread(F.col("other_blocks")))
    # Blocks of the core come last; they meet the others, but not each other.
    meets = F.when(F.col("core"), F.col("other_blocks")).otherwise(F.col("other_blocks") + F.col("core_blocks"))
    sent = placed.withColumn("block", block).where(meets > 0).withColumn("other", F.explode(F.sequence(F.lit(0), meets - 1)))
    parts = sent.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    sure = placed.where("core").select(F.col("node").alias("u"), F.col("hub").alias("v"), (F.col("weight") - F.col("copies")).alias("links"))
    return parts, sure


def _links(members: DataFrame, nodes: DataFrame, dims: int) -> DataFrame:
    """Links between vectors with equal ``part_of``: ``u``, ``links`` (vectors that u links to), and some linked ``v``.

    ``members`` has part_of and node. A node may get several rows, whose links add up. Vectors
    are fetched only for groups of at least two.
    """
    sizes = members.groupBy("part_of").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sized = staged(members.join(sizes, "part_of"), "members")
    full = lambda rows: rows.join(nodes.select("node", "copies", "vec", "norm"), "node")
    only = F.lit(0)
    parts = full(sized.where(F.col("n") <= MEMBERS)).withColumns({"block": only, "low": only, "high": only})
    large, sure = sized.where(F.col("n") > MEMBERS), None
    if not large.isEmpty():
        dealt, sure = _large_groups(staged(full(large), "large"), dims)
        parts = parts.select(*PART, "block", "node", "copies", "vec", "norm").union(dealt.select(*PART, "block", "node", "copies", "vec", "norm"))
    compared = parts.select(*PART, "block", "node", "copies", "vec", "norm").repartition(*PART).sortWithinPartitions(*PART).mapInArrow(
        by_group(_linked, *PART), "u long, v long, links long")
    return compared.union(sure) if sure else compared


def _usable(vector: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _norm(vector: Column) -> Column:
    # Scaled by the largest component, so that no square leaves the range of a double.
    large = F.array_max(F.transform(vector, F.abs)).cast("double")
    return large * F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + (x / large) * (x / large)))


def linked(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Every vector with its links.

    Columns: ``row`` (the input columns), ``n_links`` (other vectors with a cosine of at least
    ``COSINE``), ``component_id`` (the smallest id that links reach, its own included), and
    ``first`` (whether this row stands for its component).
    """
    vector = F.col(f"row.`{embedding}`")
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"), F.monotonically_increasing_id().alias("at"))
    # Equal vectors have equal hashes; 128 bits tell all others apart.
    rows = rows.withColumn("same", F.when(_usable(vector), F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"))))
    rows = staged(rows, "vectors")
    copies = rows.where("same IS NOT NULL").groupBy("same").agg(F.min("at").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = staged(copies.join(rows.where("same IS NOT NULL").select(F.col("at").alias("node"), vector.alias("vec"), _norm(vector).alias("norm")), "node"), "nodes")
    count, dims = nodes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vec")), F.lit(0))).first()

    capacity = 2 ** math.ceil(math.log2(count + 1))  # tables of about the same size share their codes
    filters = staged(nodes.select("node", "vec", "norm").mapInArrow(_filtered(capacity), "part_of long, node long"), "filters")
    groups = staged(components(_links(filters, nodes, dims).select("u", "v")), "groups")
    links = _links(groups.select(F.col("root").alias("part_of"), "node"), nodes, dims)
    counted = links.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))

    found = nodes.select("same", "node", "copies").join(groups, "node", "left").join(counted, "node", "left").select(
        "same", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = rows.select("at", "same", F.col(f"row.`{vec_id}`").alias("id")).join(staged(found, "found"), "same", "left").select(
        "at", "id", F.coalesce("root", "at").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    placed = staged(placed, "placed")
    heads = staged(placed.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "at")).alias("head")), "heads")
    named = placed.join(heads, "root").select("at", "n_links", F.col("head.id").alias("component_id"), (F.col("at") == F.col("head.at")).alias("first"))
    return rows.select("row", "at").join(named, "at").drop("at")
