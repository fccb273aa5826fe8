"""Drop lines that other documents hold too, keeping each in one document only.

Lines are compared by key: white space stripped at both ends, A-Z lowered. A key
of at least ``min_chars`` characters found in two or more documents stays in the
document with the smallest id and loses its lines everywhere else.

The keys that several documents hold are hashed to 128 bits and dealt to shards.
Each shard becomes one minimal perfect hash over its keys, which indexes three
flat arrays: fingerprints, document counts and owning ids. Documents send only
line hashes to the shards and probe the arrays; no line text is joined. Keys that
a large part of all documents hold (at most ``HOT_KEYS``) are answered where the
documents are read, so no shard receives more than a small share of the probes.

Defined results for odd input: a null or empty text is one empty line; documents
without an id pass unchanged and hold no line for others; rows with equal ids count
as one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm.staging import staged
from tripweave.llm.text import filled

_STRIP = b" \t\n\x0b\x0c\r"
#: Keys per shard; a shard's arrays take about 25 bytes a key.
SHARD_KEYS = 50_000
#: A key held by more than one in HOT_KEYS of all line holders is hot, so fewer than HOT_KEYS keys are.
HOT_KEYS = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _slots(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    """Slot of each 128-bit key at a level of the hash, for a table of ``size``."""
    x = (a ^ (b + np.uint64(level)) * _MIX) * _MIX
    x ^= x >> np.uint64(32)
    return (x * _MIX >> np.uint64(20)) % np.uint64(size)


def build_hash(a: np.ndarray, b: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A minimal perfect hash over distinct keys: a bit table per level, and each key's index.

    On each level the keys that have a slot to themselves take it; the others go
    on to the next, smaller level. An index is the rank of the slot among all taken.
    """
    levels, index, left, base = [], np.empty(len(a), np.int64), np.arange(len(a)), 0
    while len(left):
        size = 2 * len(left) + 1
        slot = _slots(a[left], b[left], len(levels), size)
        taken = np.bincount(slot.astype(np.int64), minlength=size) == 1
        alone = taken[slot]
        index[left[alone]] = base + np.cumsum(taken)[slot[alone]] - 1
        levels.append(taken)
        base += int(taken.sum())
        left = left[~alone]
    return levels, index


def find(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Index of each key; -1 where no level has its slot (then it is no key of the hash)."""
    index, left, base = np.full(len(a), -1, np.int64), np.arange(len(a)), 0
    for level, taken in enumerate(levels):
        slot = _slots(a[left], b[left], level, len(taken))
        hit, ranks = taken[slot], np.cumsum(taken)
        index[left[hit]] = base + ranks[slot[hit]] - 1
        base += int(ranks[-1])
        left = left[~hit]
    return index


def _line_hashes(text: bytes, min_chars: int) -> list[tuple[int, int, int]]:
    """(position, high half, low half) of each line long enough to count."""
    found = []
    for at, line in enumerate(text.split(b"\n")):
        key = line.strip(_STRIP)
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            h = xxhash.xxh3_128_intdigest(key.lower())  # bytes.lower touches A-Z alone
            found.append((at, h >> 64, h & 0xFFFFFFFFFFFFFFFF))
    return found


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _holders(min_chars: int):
    """One row per document and distinct key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, high, low = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                for h, x in {(h, x) for _, h, x in _line_hashes(text, min_chars)}:
                    ids.append(doc_id)
                    high.append(h)
                    low.append(x)
            yield pa.record_batch([pa.array(ids, pa.int64()), _signed(high), _signed(low)], ["doc_id", "high", "low"])

    return run


def _probes(min_chars: int, hot: dict[tuple[int, int], int]):
    """One row per line that may have to go: hot keys are answered here, the rest are sent to their shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, int, bool]] = []
            columns = (batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist())
            for doc_id, text_key, text in zip(*columns, strict=True):
                for at, h, x in _line_hashes(text, min_chars):
                    owner = hot.get((h, x))
                    if owner is None or owner != doc_id:
                        rows.append((doc_id, text_key, at, h, x, owner is not None))
            ids, keys, at, high, low, known = zip(*rows, strict=True) if rows else ((),) * 6
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(at, pa.int32()), _signed(list(high)), _signed(list(low)), pa.array(known, pa.bool_())],
                ["doc_id", "text_key", "at", "high", "low", "known"],
            )

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The arrays of one shard as one row."""
    table = pa.Table.from_batches(list(batches))
    a, b = (table[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    levels, index = build_hash(a, b)
    order = np.argsort(index)
    sizes = np.array([len(x) for x in levels], np.int64)
    cells = (sizes, np.packbits(np.concatenate(levels)), b[order], table["n_docs"].to_numpy()[order], table["owner"].to_numpy()[order])
    yield pa.record_batch(
        [pa.array([table["shard"][0].as_py()], pa.int64()), *[pa.array([x.tobytes()], pa.binary()) for x in cells]],
        ["shard", "sizes", "bits", "prints", "counts", "owners"],
    )


class _Shard:
    def __init__(self, row: dict):
        sizes = np.frombuffer(row["sizes"], np.int64)
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        self.levels = np.split(bits, np.cumsum(sizes)[:-1])
        self.prints = np.frombuffer(row["prints"], np.uint64)
        self.counts, self.owners = (np.frombuffer(row[c], np.int64) for c in ("counts", "owners"))

    def elsewhere(self, high: np.ndarray, low: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
        """Whether each line's key belongs to another document."""
        index = find(self.levels, high, low)
        return (index >= 0) & (self.prints[index] == low) & (self.counts[index] > 1) & (self.owners[index] != doc_id)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard, its arrays first; keep the probes whose lines must go."""
    shard, number = None, None
    for batch in batches:
        of = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(of)) + 1), len(of)] if len(of) else [0]
        for start, end in zip(edges, edges[1:], strict=False):
            part = batch.slice(start, end - start)
            if part.column("sizes")[0].is_valid:
                shard, number = _Shard(part.slice(0, 1).to_pylist()[0]), of[start]
                part = part.slice(1)
            if not len(part) or number != of[start]:
                continue
            high, low = (part.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
            gone = shard.elsewhere(high, low, part.column("doc_id").to_numpy())
            yield part.select(["doc_id", "text_key", "at"]).filter(pa.array(gone))


def _shard_of(high: str, shards: int) -> Column:
    return F.pmod(F.col(high), F.lit(shards))


def dropped_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Positions of the lines that go, per document: ``doc_id``, ``text_key``, ``gone``.

    ``docs`` has ``doc_id`` (long), ``text_key`` and ``text`` (not null).
    """
    named = docs.filter(F.col("doc_id").isNotNull())
    holders = named.select("doc_id", "text").mapInArrow(_holders(min_chars), "doc_id long, high long, low long")
    keys = staged(
        holders.groupBy("high", "low")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n_docs"))
        .filter("owner < last")
        .drop("last"),
        "line-keys",
    )
    size = keys.agg(F.count(F.lit(1)).alias("keys"), F.sum("n_docs").alias("rows")).first()
    rows = keys.filter(F.col("n_docs") > (size["rows"] or 0) / HOT_KEYS).select("high", "low", "owner").collect()
    hot = {(r.high % 2**64, r.low % 2**64): r.owner for r in rows}
    shards = -(-max(size["keys"], 1) // SHARD_KEYS) * 8
    arrays = (
        keys.withColumn("shard", _shard_of("high", shards))
        .groupBy("shard")
        .applyInArrow(lambda table: pa.Table.from_batches(_pack(iter(table.to_batches()))), "shard long, sizes binary, bits binary, prints binary, counts binary, owners binary")
    )
    probes = named.select("doc_id", "text_key", "text").mapInArrow(
        _probes(min_chars, hot), "doc_id long, text_key long, at int, high long, low long, known boolean"
    )
    sent = probes.filter("NOT known").drop("known").withColumn("shard", _shard_of("high", shards))
    answered = (
        arrays.unionByName(sent, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", F.col("sizes").isNull())
        .mapInArrow(_answer, "doc_id long, text_key long, at int")
    )
    gone = answered.union(probes.filter("known").select("doc_id", "text_key", "at"))
    return gone.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("at")).alias("gone"))


def deduplicated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """``row`` (the input columns), ``n_lines``, ``n_dropped`` and ``kept`` (the text left)."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
        F.xxhash64(f"`{text}`").alias("text_key"),
        filled(f"`{text}`").alias("text"),
    )
    gone = dropped_lines(rows.select("doc_id", "text_key", "text"), min_chars)
    lines = F.split("text", "\n")
    # The lines between one dropped position and the next stay; slices keep this linear.
    edges = F.concat(F.array(F.lit(-1)), "gone", F.array(F.size("lines")))
    kept = F.flatten(
        F.zip_with(
            F.slice("edges", 1, F.size("edges") - 1), F.slice("edges", 2, F.size("edges") - 1), lambda a, b: F.slice("lines", a + 2, b - a - 1)
        )
    )
    return (
        rows.join(gone, ["doc_id", "text_key"], "left")
        .withColumn("lines", F.when(F.col("gone").isNotNull(), lines))
        .withColumn("edges", edges)
        .select(
            "row",
            F.size(lines).cast("long").alias("n_lines"),
            F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"),
            F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept"),
        )
    )


def with_kept_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated lines taken out of their text; a null text stays null."""
    result = deduplicated(docs, doc_id, text)
    new = F.when(F.col(f"row.`{text}`").isNotNull(), F.col("kept")).alias(text)
    return result.select(*[new if c == text else F.col(f"row.`{c}`") for c in docs.columns])
