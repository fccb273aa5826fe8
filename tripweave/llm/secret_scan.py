"""Find credentials in texts, by known patterns and by the format of what they look like.

Three patterns find credentials outright: values assigned to a telling name, access
key ids and long hexadecimal strings. The values found are labelled examples: one
probabilistic automaton per pattern is learned from a bounded sample of them (see
:mod:`tripweave.llm.automaton`), and one from ordinary long words. Every other long
word of every text is then scored; it is a credential if some credential automaton
explains its format much better than the ordinary one does.

Defined results for odd input: a null text has no spans; repeated rows get equal
results; with fewer than ``MIN_EXAMPLES`` examples a pattern learns no automaton;
an empty table gives an empty result. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.llm.automaton import Automaton
from tripweave.llm.text import filled

KINDS = ("assign", "access", "hex", "format")
#: Pattern, group that holds the value, and least length of the value.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
_LONG_WORD = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Examples per pattern, and ordinary words, from which automata are learned.
SAMPLE = 1000
MIN_EXAMPLES = 20
#: Groups of input parts whose examples are ranked on their own before all are.
RANKING_PARTS = 64
#: Symbols of an example that are learned from. One more is kept, which tells that the example goes on.
LEARNED_LENGTH = 64
#: Bits per character by which a credential's format must beat the ordinary one.
MARGIN = 0.75

#: Characters by class: digits, letters a-f and A-F that also occur in hexadecimal strings, other letters; marks stay.
_CLASSES = str.maketrans(
    {c: k for k, part in {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in part}
)
_SYMBOLS = 10


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, value) of what the patterns find, in order."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), KINDS.index(kind), m.end(), m[group]))
    return sorted(found)


def _long_words(text: str, spans: list[tuple]) -> Iterator[tuple[int, int, str]]:
    """Long words that no span touches."""
    at = 0
    ends = sorted((s[0], s[2]) for s in spans)
    for m in _LONG_WORD.finditer(text):
        while at < len(ends) and ends[at][1] <= m.start():
            at += 1
        if not any(start < m.end() and end > m.start() for start, end in ends[at : at + 4]):
            yield m.start(), m.end(), m[0]


def examples(texts: Column) -> Column:
    """Values that the patterns find and, as kind ``word``, the other long words."""

    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = []
            for text in batch:
                spans = known_spans(text)
                rows.append(
                    [{"kind": KINDS[k], "value": v[: LEARNED_LENGTH + 1]} for _, k, _, v in spans]
                    + [{"kind": "word", "value": w[: LEARNED_LENGTH + 1]} for _, _, w in _long_words(text, spans)]
                )
            yield pd.Series(rows)

    return found(texts)


def learned(docs: DataFrame, text: str = "text") -> dict[str, Automaton]:
    """An automaton per pattern with enough examples, and one of ordinary long words."""
    values = docs.select(F.explode_outer(examples(filled(f"`{text}`"))).alias("x")).groupBy("x.kind", "x.value").count()
    # Distinct examples with the smallest hashes are taken, so the sample depends neither on copies nor on how the table is split.
    ranked = values.withColumns({"order": F.xxhash64("value"), "part": F.spark_partition_id() % RANKING_PARTS})
    # First within parts of the table, so that the task that ranks a kind gets no more rows from a larger table.
    for keys in (["kind", "part"], ["kind"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("order", "value"))).filter(F.col("rank") <= SAMPLE)
    sample: dict[str, list[tuple[str, int]]] = {}
    for row in ranked.filter("kind IS NOT NULL").orderBy("kind", "rank").collect():
        sample.setdefault(row["kind"], []).append((row["value"].translate(_CLASSES), row["count"]))
    found = {}
    for kind, forms in sample.items():
        # Where only a few values exist, how often each occurs tells the usual from the odd one.
        most = 1 if len(forms) >= MIN_EXAMPLES else SAMPLE // MIN_EXAMPLES
        found[kind] = [form for form, count in forms for _ in range(min(count, most))]
    return {kind: Automaton(forms, _SYMBOLS, longest=LEARNED_LENGTH) for kind, forms in found.items() if len(forms) >= MIN_EXAMPLES}


def margin(word: str, automata: dict[str, Automaton]) -> float:
    """Bits per character by which the best credential automaton beats that of ordinary words."""
    form = word.translate(_CLASSES)
    plain = automata["word"].score(form) if "word" in automata else 0.0
    return max((a.score(form) - plain for kind, a in automata.items() if kind != "word"), default=-1.0)


def spans(text: Column, automata: dict[str, Automaton]) -> Column:
    """All spans of each text in order: kind, start, end."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = []
            for one in batch:
                known = known_spans(one)
                more = [(a, len(KINDS) - 1, b, w) for a, b, w in _long_words(one, known) if margin(w, automata) >= MARGIN]
                rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b, _ in sorted(known + more)])
            yield pd.Series(rows)

    return found(filled(text))


def scanned(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the input columns) and ``spans`` (kind, start and end of every credential) per document."""
    automata = learned(docs, text)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.withColumn("spans", spans(F.col(f"row.`{text}`"), automata))
