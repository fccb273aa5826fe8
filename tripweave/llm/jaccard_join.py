"""Find near-duplicate documents: sets of five-word shingles with a Jaccard similarity of 0.8 or more.

Texts with equal shingle sets are one node. Nodes are joined by chosen paths: each
set has a sketch of minimum hashes, and a bucket of sets splits on sketch positions
drawn for that bucket, so sets stay together only while they share what was drawn.
Two positions are drawn per bucket, so a similar pair survives a split if it agrees
in either. Buckets split until they are small, or until splitting no longer thins
them out because their members are alike; then all members are compared by sketch.
The whole is repeated in independent runs until the target recall is reached.

The comparison by sketch only groups nodes that may be similar. Within a group,
every pair is then compared by its full shingle sets, in blocks of bounded size,
and each pair in one block only, so links are counted exactly and never listed.

Defined results for odd input: texts of one to four words are one shingle, and so are texts
of symbols without any word, which are only similar if equal; null and blank texts are copies of each other; repeated rows are copies like any other, also
with equal or null ids; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm.components import components
from tripweave.llm.groups import by_group, roots
from tripweave.llm.staging import staged
from tripweave.llm.text import WHITE, filled, let, plain_words, window_hashes

WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.9999
POSITIONS = 128
#: Members that are compared with each other in one go.
BUCKET = 512
#: Shingles (8 bytes each) of the members that are compared with each other in one go.
BUCKET_SHINGLES = 4_000_000
#: A bucket that keeps more than this share of its parent's members holds similar sets: splitting stops.
DENSE = 0.5
MAX_DEPTH = 24
#: Sketches agree in fewer positions than the sets do by chance; four deviations below the similarity.
SKETCH_SIMILARITY = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / POSITIONS)


def runs_for(recall: float, similarity: float) -> int:
    """Runs needed for a pair of the given similarity to share a last bucket in one of them.

    With two positions a split, a pair survives with the chance p = 1 - (1 - similarity * p)**2
    however deep it goes; that is (2 * similarity - 1) / similarity**2.
    """
    survival = (2 * similarity - 1) / similarity**2
    return math.ceil(math.log(1 - recall) / math.log(1 - survival))


RUNS = runs_for(TARGET_RECALL, SIMILARITY)
_FACTORS = np.random.default_rng(1).integers(0, 2**32, (2, POSITIONS), dtype=np.uint32) | np.array([[1], [0]], np.uint32)


def _words_or_symbols(text: Column) -> Column:
    """The words of a text, or all of it as one word if it has symbols only."""
    symbols = F.btrim(text, F.lit(WHITE))
    return let(plain_words(text), lambda words: F.when((F.size(words) == 0) & (symbols != ""), F.array(symbols)).otherwise(words))


def shingles(text: Column) -> Column:
    """Distinct hashes of all runs of five words; none for a blank text."""
    return let(
        F.transform(_words_or_symbols(text), lambda w: F.xxhash64(w)),
        lambda h: F.when(F.size(h).between(1, WORDS - 1), F.array(F.xxhash64(h))).otherwise(F.array_distinct(window_hashes(h, WORDS))),
    )


def minimum_hashes(values: np.ndarray) -> np.ndarray:
    """The smallest value of each of the sketch's hash functions over a set."""
    low = np.full(POSITIONS, 2**32 - 1, np.uint32)
    x = (values ^ (values >> np.int64(32))).astype(np.uint32)[:, None]
    for start in range(0, len(x), 4096):
        np.minimum(low, (x[start : start + 4096] * _FACTORS[0] + _FACTORS[1]).min(axis=0), out=low)
    return low


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def next_paths(paths: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """The two buckets into which each member of a bucket goes, from the positions drawn for the bucket."""
    found = []
    for turn in (0x9E3779B97F4A7C15, 0x3C6EF372FE94F82A):
        drawn = _mixed(paths + np.uint64(turn))
        value = sketches[np.arange(len(paths)), (drawn % np.uint64(POSITIONS)).astype(np.int64)]
        found.append(_mixed(drawn + value.astype(np.uint64) * np.uint64(0x94D049BB133111EB)))
    return np.stack(found, axis=1)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each set its node, size, sketch and first buckets of all runs."""
    starts = np.arange(1, RUNS + 1, dtype=np.uint64)
    for batch in batches:
        sets = batch.column(1)
        values, offsets = sets.values.to_numpy(), sets.offsets.to_numpy()
        nodes, sketches, paths = [], [], []
        for start, end in zip(offsets, offsets[1:], strict=False):
            if start == end:
                nodes.append(0), sketches.append(None), paths.append([])
                continue
            part = np.sort(values[start:end])
            low = minimum_hashes(part)
            nodes.append(xxhash.xxh3_64_intdigest(part.tobytes()) - 2**63)
            sketches.append(low.astype(np.uint16).tobytes())
            paths.append(next_paths(starts, np.tile(low, (RUNS, 1))).ravel().view(np.int64))
        yield pa.record_batch(
            [batch.column(0), pa.array(nodes, pa.int64()), pa.array(np.diff(offsets), pa.int32()), pa.array(sketches, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
            ["at", "node", "size", "sketch", "paths"],
        )


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, POSITIONS)
        found = next_paths(batch.column("path").to_numpy().view(np.uint64), sketches)
        twice = lambda name: pa.array(np.repeat(batch.column(name).to_numpy(), 2))
        yield pa.record_batch([pa.array(found.ravel().view(np.int64)), twice("node"), twice("members")], ["path", "node", "parent"])


def _alike(table: pa.Table) -> pa.RecordBatch:
    """Link the members of a bucket whose sketches are similar, as a star per component."""
    nodes = table["node"].to_numpy()
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, POSITIONS)
    need = int(SKETCH_SIMILARITY * POSITIONS)
    linked = np.stack([(sketches == one).sum(axis=1) >= need for one in sketches])
    root = roots(linked)
    far = root != np.arange(len(root))
    return pa.record_batch([pa.array(nodes[far]), pa.array(nodes[root[far]])], ["u", "v"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of elements that each pair of sets shares."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = copies[column] > 1
    number = np.cumsum(copies > 1) - 1
    column, owner = number[column[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        cells = np.zeros((len(sets), 4096), np.float32)
        cells[owner[low:high], column[low:high] - start] = 1
        both += cells @ cells.T
    return both


def _links(table: pa.Table) -> pa.RecordBatch:
    """Count the texts that every member is similar to in this part, and name its component there."""
    nodes, texts, block, other = (table[name].to_numpy() for name in ("node", "texts", "block", "other"))
    sets = [s.values.to_numpy() for s in table["shingles"]]
    size = np.array([len(s) for s in sets])
    both = overlaps(sets)
    linked = both >= SIMILARITY * (size[:, None] + size[None, :] - both) - 1e-3
    np.fill_diagonal(linked, False)
    if block[0] != other[0]:  # pairs within a block are compared in a part of their own
        linked &= block[:, None] != block[None, :]
    return pa.record_batch([pa.array(nodes), pa.array(nodes[roots(linked)]), pa.array(linked @ texts)], ["u", "v", "links"])


def _parts(members: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Deal the members of each ``key`` to blocks and send each block to a part with every other, and one of its own."""
    dealt = members.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    sent = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.xxhash64(key, F.least("block", "other"), F.greatest("block", "other"))
    return sent.withColumn("part", part).drop("blocks", key)


def _compared(parts: DataFrame, compare: Callable, schema: str) -> DataFrame:
    return parts.repartition("part").sortWithinPartitions("part").mapInArrow(by_group(compare), schema)


def _buckets(nodes: DataFrame) -> DataFrame:
    """The last buckets of all runs: ``path``, ``node``, ``members``."""
    sketches = nodes.select("node", "sketch")
    rows = nodes.select(F.explode("paths").alias("path"), "node").distinct().withColumn("parent", F.lit(2**62))
    done = None
    for depth in range(MAX_DEPTH):
        sizes = rows.groupBy("path").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
        level = staged(rows.join(sizes, "path"), "buckets")
        last = (F.col("members") <= BUCKET) | (F.col("members") > DENSE * F.col("parent")) | F.lit(depth == MAX_DEPTH - 1)
        found = level.filter(last).select("path", "node", "members")
        done = found if done is None else done.union(found)
        large = level.filter(~last)
        if large.isEmpty():
            return done
        rows = large.join(sketches.dropDuplicates(["node"]), "node").mapInArrow(_split, "path long, node long, parent long").distinct()
    return done


def classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its class of near duplicates.

    Columns: ``row`` (the input columns), ``at`` (a number of the row), ``class_id``
    (the smallest id in the class), ``first`` (whether this row stands for its class),
    and ``n_links``, the number of different texts that are similar to this one.
    A class holds what copies and links connect.
    """
    rows = staged(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("at")), "texts")
    words = filled(f"row.`{text}`")
    sets = rows.select("at", shingles(words).alias("shingles"))
    nodes = staged(sets.mapInArrow(_sketched, "at long, node long, size int, sketch binary, paths array<long>"), "sketches")
    # Texts that differ only in case or punctuation share a node, but are different texts; blank ones are all alike.
    own = F.when(F.btrim(words, F.lit(WHITE)) != "", F.xxhash64(words))
    alike = rows.select("at", own.alias("text_key")).join(nodes.select("at", "node"), "at").select("node", "text_key").distinct()
    texts = staged(alike.groupBy("node").agg(F.count(F.lit(1)).alias("texts")), "node-texts")

    members = _buckets(nodes)
    alone = members.select("node").distinct()
    sketches = nodes.join(alone, "node", "left_semi").select("node", "sketch").dropDuplicates(["node"])
    buckets = _parts(members, "path", F.ceil(F.col("members") / BUCKET)).join(sketches, "node")
    groups = staged(components(_compared(buckets, _alike, "u long, v long")), "groups")

    chosen = nodes.join(groups, "node").groupBy("node", "root").agg(F.min("at").alias("at"), F.first("size").alias("size"))
    chosen = staged(chosen.join(texts, "node"), "chosen")
    sizes = chosen.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("total"))
    blocks = F.ceil(F.greatest(2 * F.col("n") / BUCKET, 2 * F.col("total") / BUCKET_SHINGLES))
    # The chosen texts grow with the corpus, so they are never broadcast: small and large corpora get the same join.
    wanted = chosen.join(sizes, "root").hint("merge")
    full = rows.select("at", words.alias("text")).join(wanted, "at").withColumn("shingles", shingles(F.col("text")))
    parts = _parts(full.select("root", "node", "texts", "shingles", "n", "total"), "root", blocks).drop("n", "total")
    links = staged(_compared(parts, _links, "u long, v long, links long"), "links")

    counted = links.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("n_links"))
    # Small tables are written before large ones are joined to them, so that Spark can split a class with very many members.
    linked = staged(texts.join(components(links.select("u", "v")).join(counted, "node"), "node", "left"), "linked")
    placed = staged(
        rows.select("at", F.col(f"row.`{doc_id}`").alias("doc_id"))
        .join(nodes.select("at", "node"), "at")
        .join(linked, "node")
        .select("at", "doc_id", F.coalesce("root", "node").alias("class"), (F.coalesce("n_links", F.lit(0)) + F.col("texts") - 1).alias("n_links")),
        "placed",
    )
    heads = staged(placed.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "at")).alias("head")), "heads")
    named = placed.join(heads, "class").select("at", F.col("head.doc_id").alias("class_id"), (F.col("at") == F.col("head.at")).alias("first"), "n_links")
    return rows.join(named, "at")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their near duplicates: the smallest id of each class stays."""
    return classes(docs, doc_id, text).filter("first").select("row.*")
