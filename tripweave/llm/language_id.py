"""Label the spans of mixed-language texts with their languages.

A model holds, for every language, the log likelihood of each letter given its
neighbours, counted over all labelled documents. A text is cut to words. The script
of a word leaves only languages written in it; the rest get the word's likelihood
as a score. The best labelling of all words, where every change of language costs a
penalty, gives the spans (Viterbi's algorithm).

Defined results for odd input: a text without letters, or null, has no spans and the
language ``und``; rows without a language are not learned from; if none has one,
every text is ``und``; repeated rows count as often as they occur; an empty table
gives an empty result. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm.text import filled

UNKNOWN = "und"
#: First code point of each run of scripts, and its script; one script may have several runs.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B80, "tamil"), (0x0C00, "telugu"),
    (0x0E00, "thai"), (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "latin"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "han"), (0xFB00, "latin"),
    (0xFB50, "arabic"), (0xFF66, "kana"), (0x10000, "other"), (0x20000, "han"),
)
_NAMES = sorted({name for _, name in SCRIPTS})
BUCKETS = 1 << 16
#: Cost of a change of language, in nats.
SWITCH = 20.0
#: Score of a word in a language that does not use its script.
FOREIGN = -30.0
#: A language uses a script if at least this share of its letters is written in it.
SCRIPT_SHARE = 0.01


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point its lower form (a space for what is no letter), whether it is a letter, and its script."""
    points = [chr(i) if not 0xD800 <= i < 0xE000 else " " for i in range(0x110000)]
    letter = np.array([c.isalpha() for c in points])
    lower = np.array([ord(low) if len(low := c.lower()) == 1 else ord(c) for c in points], np.uint32)
    lower[~letter] = 32
    runs = np.searchsorted([s for s, _ in SCRIPTS], np.arange(0x110000), side="right") - 1
    return lower, letter, np.array([_NAMES.index(n) for _, n in SCRIPTS], np.int8)[runs]


def letters(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each letter its position, its feature (a hash with both neighbours) and its script."""
    lower, letter, script = _tables()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    x = np.concatenate([[32], lower[points], [32]]).astype(np.uint32)
    at = np.flatnonzero(letter[points])
    mixed = x[at] * np.uint32(0x9E3779B1) ^ x[at + 1] * np.uint32(0x85EBCA6B) ^ x[at + 2] * np.uint32(0xC2B2AE35)
    return at, (mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS), script[points[at]]


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    #: Log likelihoods, one row per feature and one column per language.
    scores: np.ndarray
    #: Whether each language (column) uses each script (row).
    scripts: np.ndarray


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature and script counts per language over one task's documents."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            _, features, scripts = letters(text)
            own = counts.setdefault(lang, np.zeros(BUCKETS + len(_NAMES), np.int64))
            own += np.bincount(np.concatenate([features.astype(np.int64), scripts + np.int64(BUCKETS)]), minlength=len(own))
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(own[seen])], ["lang", "feature", "n"])


def learned(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """A model of all documents with a language; its size depends on the number of languages alone."""
    rows = docs.filter(F.col(f"`{lang}`").isNotNull()).select(F.col(f"`{lang}`").alias("lang"), filled(f"`{text}`").alias("text"))
    counts = rows.mapInArrow(_counted, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    table[counts["feature"], counts["lang"].map({name: i for i, name in enumerate(languages)})] = counts["n"]
    features, scripts = table[:BUCKETS], table[BUCKETS:]
    scores = np.log((features + 0.05) / (features.sum(axis=0) + 0.05 * BUCKETS)) if languages else features
    return Model(languages, scores.astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def best_path(scores: np.ndarray) -> np.ndarray:
    """The labels of all words with the highest sum of scores less the cost of changes."""
    top = int(scores.sum(axis=0).argmax())
    # If no run of words gains as much as one change costs, even with the best other language for
    # every single word, the best path never changes.
    gains = np.delete(scores, top, axis=1).max(axis=1, initial=-np.inf) - scores[:, top]
    sums = np.concatenate([[0.0], np.cumsum(gains, dtype=float)])
    if scores.shape[1] == 1 or (sums - np.minimum.accumulate(sums)).max() < SWITCH:
        return np.full(len(scores), top)
    value, stays = scores[0].astype(float), np.empty(scores.shape, bool)
    best = np.empty(len(scores), np.int64)
    for i in range(1, len(scores)):
        best[i] = value.argmax()
        change = value[best[i]] - SWITCH
        stays[i] = value >= change
        value = np.maximum(value, change) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = value.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = path[i] if stays[i, path[i]] else best[i]
    return path


def labelled_spans(text: str, model: Model) -> list[tuple[int, int, int, int]]:
    """(start, end, language, letters) of each run of words in one language."""
    at, features, scripts = letters(text)
    if not len(at) or not model.languages:
        return []
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    scores = np.add.reduceat(model.scores[features], first, axis=0)
    allowed = model.scripts[scripts[first]]
    scores += np.where(allowed | ~allowed.any(axis=1, keepdims=True), 0, FOREIGN).astype(np.float32)
    path = best_path(scores)
    runs = np.flatnonzero(np.diff(path, prepend=-1))
    ends = np.append(first[runs[1:]], len(at))
    return [(int(at[first[r]]), int(at[e - 1]) + 1, int(path[r]), int(e - first[r])) for r, e in zip(runs, ends, strict=True)]


def identified(text: Column, model: Model) -> Column:
    """Struct of ``lang`` (that of most letters), ``score`` (its share of the letters) and ``spans``."""

    @F.pandas_udf("lang string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for one in batch:
                spans = labelled_spans(one, model)
                letters_of = np.bincount([s[2] for s in spans], [s[3] for s in spans]) if spans else np.zeros(1)
                rows.append(
                    (
                        model.languages[int(letters_of.argmax())] if spans else UNKNOWN,
                        float(letters_of.max() / letters_of.sum()) if spans else 0.0,
                        [{"start": a, "end": b, "lang": model.languages[k]} for a, b, k, _ in spans],
                    )
                )
            yield pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return found(filled(text))
