"""A uniform shuffle of all rows into shards of exactly equal size.

Plain random assignment gives shards whose sizes vary. Here the number of rows
each input part sends to each block of each shard is drawn exactly as a uniform
permutation would have it: a matrix with multivariate hypergeometric rows whose
column sums are the block sizes. Every part then deals its own rows by a random
order, rows are exchanged, and every block is put into random order again. The
result is a uniform permutation, yet no task ever holds more than one block.

The matrix is never built as a whole. Its rows are the leaves of a binary tree
over the parts; a task walks from the root to its part, drawing each split from
a generator seeded by the node, and so gets the same counts on every retry.

Defined results for odd input: nulls, repeated rows and empty texts are rows like
any other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.staging import staged

#: Rows of a block, the unit that one task puts in order.
BLOCK_ROWS = 100_000


def draw(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """One hypergeometric draw, exact for any population."""
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, sample)) if sample and good else 0
    low, high = max(0, sample - bad), min(good, sample)
    mode = min(max((good + 1) * (sample + 1) // (good + bad + 2), low), high)
    width = int(40 * (sample * good / (good + bad) * bad / (good + bad)) ** 0.5) + 40
    low, high = max(low, mode - width), min(high, mode + width)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (sample - k)) - np.log((k + 1) * (bad - sample + k + 1))
    log_p = np.concatenate([[0.0], np.cumsum(steps)])
    p = np.exp(log_p - log_p.max())
    return low + int(np.searchsorted(np.cumsum(p) / p.sum(), rng.random()))


def split(rng: np.random.Generator, cells: np.ndarray, sample: int) -> np.ndarray:
    """How many of ``sample`` rows drawn at random fall into each cell."""
    rows = int(cells.sum())
    if len(cells) == 1 or not sample:
        return np.full_like(cells, sample)
    if rows < 10**9:
        return rng.multivariate_hypergeometric(cells, sample, method="marginals")
    half = len(cells) // 2
    first = int(cells[:half].sum())
    left = draw(rng, first, rows - first, sample)
    return np.concatenate([split(rng, cells[:half], left), split(rng, cells[half:], sample - left)])


def matrix_row(parts: np.ndarray, blocks: np.ndarray, part: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that ``part`` sends to each block, and rows that earlier parts send there."""
    low, high, cells, before = 0, len(parts), blocks.astype(np.int64), np.zeros(len(blocks), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        left = split(np.random.default_rng([seed, low, high]), cells, int(parts[low:middle].sum()))
        if part < middle:
            high, cells = middle, left
        else:
            low, cells, before = middle, cells - left, before + left
    return cells, before


def block_sizes(rows: int, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each block its size, its shard, and the slot at which it starts there."""
    size, shard, start = [], [], []
    for s in range(shards):
        n = rows // shards + (s < rows % shards)
        cuts = np.linspace(0, n, -(-n // BLOCK_ROWS) + 1).astype(np.int64)
        size += np.diff(cuts).tolist()
        start += cuts[:-1].tolist()
        shard += [s] * (len(cuts) - 1)
    return np.array(size, np.int64), np.array(shard, np.int32), np.array(start, np.int64)


def uniform_shards(rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """``row`` (the input columns), ``shard`` and ``slot``, the row's place in its shard.

    Shard sizes differ by one row at most; slots count from 0 without gaps.
    """
    # The number of a row within its input part is written with it, so that it outlasts any retry.
    table = staged(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.monotonically_increasing_id().alias("at")), "shards")
    part = F.shiftright("at", 33)
    counted = table.groupBy(part.alias("part")).count().orderBy("part").collect()  # one small row per input part
    numbers = {r["part"]: i for i, r in enumerate(counted)}
    parts = np.array([r["count"] for r in counted], np.int64)
    size, shard, start = block_sizes(int(parts.sum()), shards)

    @F.pandas_udf("block int, seat long")
    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, blocks, seats = None, None, None
        for at in batches:
            numbers_of, row = at.to_numpy() >> 33, at.to_numpy() & ((1 << 33) - 1)
            block, seat = np.empty(len(at), np.int32), np.empty(len(at), np.int64)
            for number in np.unique(numbers_of):
                if number != known:
                    i = numbers[int(number)]
                    counts, before = matrix_row(parts, size, i, seed)
                    blocks = np.random.default_rng([seed, 1, i]).permutation(np.repeat(np.arange(len(size), dtype=np.int32), counts))
                    order, seats = np.argsort(blocks, kind="stable"), np.empty(len(blocks), np.int64)
                    seats[order] = np.arange(len(blocks)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(before, counts)
                    known = number
                mine = numbers_of == number
                block[mine], seat[mine] = blocks[row[mine]], seats[row[mine]]
            yield pd.DataFrame({"block": block, "seat": seat})

    @F.pandas_udf("shard int, slot long")
    def settle(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known, order = None, None
        for block, seat in batches:
            slot = np.empty(len(block), np.int64)
            for b in np.unique(block):
                if b != known:
                    known, order = b, np.random.default_rng([seed, 2, int(b)]).permutation(size[b])
                mine = (block == b).to_numpy()
                slot[mine] = start[b] + order[seat[mine]]
            yield pd.DataFrame({"shard": shard[block], "slot": slot})

    dealt = table.withColumn("to", deal("at")).select("row", "to.*")
    exchanged = dealt.repartition("block").sortWithinPartitions("block")
    return exchanged.withColumn("to", settle("block", "seat")).select("row", "to.*")
