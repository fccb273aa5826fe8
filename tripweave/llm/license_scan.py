"""Find licence notices and texts inside documents.

Every line and every paragraph of a text is compared with licence templates after
both are reduced to lower-case words. The measure is the Dice coefficient over word
bigrams, sentence ends included as words. Two sets can only reach the least score if
their sizes are close, so a passage meets few templates, and most meet none.
Licences inside longer passages, or over several paragraphs, are found as spans: where
a text holds enough bigrams of a template, spans between them are compared likewise.

Defined results for odd input: null and blank texts hold no licence; a passage that
fits several templates reports the best, ties by licence name; repeated rows get
equal results; an empty table gives an empty result. Positions are code points.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.license_texts import LICENSES
from tripweave.llm.text import filled

MIN_DICE = 0.8
#: Templates up to this length must have the words of their licence's identifier in common with a passage.
NOTICE_WORDS = 30
#: Templates up to this length, such as "MIT License", say nothing inside a sentence; they are found as whole lines only.
TITLE_WORDS = 3
_WORD = re.compile(r"\w+(?:\.\w+)*")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def bigrams(text: list[str]) -> Counter:
    """Pairs of neighbouring words with their counts; the text's ends count as words."""
    return Counter(zip(["", *text], [*text, ""], strict=True))


class Templates:
    """Templates by size, so that a passage is compared only with those it can resemble."""

    def __init__(self, licenses: dict[str, list[str]], least: float = MIN_DICE):
        self.least = least
        self.by_size: dict[int, list[tuple[str, Counter, set[str]]]] = {}
        self.all: list[tuple[str, Counter]] = []
        self.named: list[set[str]] = []  # words that tell a short template from those of its neighbours
        self.every: set[tuple[str, str]] = set()  # bigrams of all templates, titles included
        self.holders: dict[tuple[str, str], list[tuple[int, int]]] = {}  # bigram -> templates and its counts there
        for name in sorted(licenses):
            for text in licenses[name]:
                own = words(text)
                pairs = bigrams(own)
                size = pairs.total()
                named = set(words(name)).intersection(own) if len(own) <= NOTICE_WORDS else set()
                self.every.update(filter(all, pairs))
                if len(own) > TITLE_WORDS:
                    for pair, n in pairs.items():
                        if all(pair):
                            self.holders.setdefault(pair, []).append((len(self.all), n))
                    self.all.append((name, pairs))
                    self.named.append(named)
                # 2 * min(a, b) / (a + b) >= least bounds the ratio of the sizes.
                for other in range(int(size * least / (2 - least)), int(size * (2 - least) / least) + 2):
                    self.by_size.setdefault(other, []).append((name, pairs, named))
        self.pairs = set(self.holders)

    def best(self, passage: list[str]) -> tuple[str, float] | None:
        """The licence that a passage's words resemble most, if any."""
        near = self.by_size.get(len(passage) + 1)
        # Without a common pair of words, the ends alone never reach the least score.
        if not near or self.every.isdisjoint(zip(passage, passage[1:], strict=False)):
            return None
        pairs, found = bigrams(passage), None
        for name, template, named in near:
            if not named.issubset(passage):
                continue
            shared = sum(min(n, pairs[p]) for p, n in template.items() if p in pairs)
            dice = 2 * shared / (len(passage) + 1 + template.total())
            if dice >= self.least and (found is None or dice > found[1]):
                found = name, dice
        return found

    def _fewest(self, number: int) -> float:
        """Bigrams of a template that a span must hold, without those of its ends."""
        return self.all[number][1].total() * self.least / (2 - self.least) - 2

    def near(self, text: list[str]) -> list[int]:
        """Numbers of the templates of which a text holds enough bigrams."""
        held: Counter = Counter()
        for pair in self.pairs.intersection(zip(text, text[1:], strict=False)):
            for number, n in self.holders[pair]:
                held[number] += n
        return [number for number, n in held.items() if n >= self._fewest(number)]

    def spans(self, number: int, text: list[str]) -> Iterator[tuple[int, int, float]]:
        """(first word, end, score) of the parts of a text that resemble a template."""
        template = self.all[number][1]
        size = template.total()
        most = int(size * (2 - self.least) / self.least)
        pairs = list(zip(text, text[1:], strict=False))
        hits = [i for i, pair in enumerate(pairs) if pair in template]

        def best(spans: Iterable[tuple[int, int, int]]) -> tuple[float, int, int]:
            """The best of spans that grow by one bigram each, given by first word, end and the new bigram."""
            seen, shared, found = Counter(), 0, (0.0, 0, 0)
            for first, end, new in spans:
                seen[pairs[new]] += 1
                shared += seen[pairs[new]] <= template[pairs[new]]
                ends = (("", text[first]) in template) + ((text[end - 1], "") in template)
                found = max(found, (2 * (shared + ends) / (end - first + 1 + size), first, end))
            return found

        at = 0
        while at < len(hits):
            stop = bisect_left(hits, hits[at] + most)
            if stop - at >= self._fewest(number):
                _, _, end = best((hits[at], i + 2, i) for i in hits[at:stop])
                last = bisect_left(hits, end - 1)
                dice, first, end = best((i, end, i) for i in reversed(hits[at:last]))
                if dice >= self.least and self.named[number].issubset(text[first:end]):
                    yield first, end, dice
                    at = last
                    continue
            at += size // 64 + 1


def _inside(text: str, templates: Templates, found: list[tuple[str, int, int, float]]) -> Iterator[tuple[str, int, int, float]]:
    """Licences in spans of a text that are no part of what was ``found`` in it."""
    places = [m.span() for m in _WORD.finditer(text)]
    own = [text[a:b].lower() for a, b in places]
    starts = [a for a, _ in places]
    taken = [(bisect_left(starts, a), bisect_left(starts, b)) for _, a, b, _ in found]
    spans = []
    for number in templates.near(own):
        name, template = templates.all[number]
        for first, end, dice in templates.spans(number, own):
            both = end - first + 1 + template.total()
            # Bigrams shared less those that are not: the larger text wins over its parts, and the right version over others.
            spans.append((both - 1.5 * (1 - dice) * both, dice, name, first, end))
    chosen: list[tuple[int, int]] = []
    for _, dice, name, first, end in sorted(spans, key=lambda x: (-x[0], -x[1], *x[2:])):
        # A span may hold smaller finds, but not be part of a find or of a better span.
        apart = all(b <= first or end <= a for a, b in chosen)
        if apart and all(b <= first or end <= a or (first <= a and b <= end and b - a < end - first) for a, b in taken):
            chosen.append((first, end))
            yield name, places[first][0], places[end - 1][1], dice


def licenses_in(text: str, templates: Templates) -> list[tuple[str, int, int, float]]:
    """(licence, start, end, score) of every line, paragraph of several lines, and other span that is a licence text."""
    found: list[tuple[str, int, int, float]] = []
    at, start, lines, passage, every = 0, 0, 0, [], []
    for line in [*text.split("\n"), ""]:
        own = words(line)
        if not own:  # a blank line ends the paragraph
            if lines > 1 and (best := templates.best(passage)):
                found.append((best[0], start, at - 1, best[1]))
            lines, passage = 0, []
        else:
            if best := templates.best(own):
                found.append((best[0], at, at + len(line), best[1]))
            start = start if lines else at
            lines += 1
            passage += own
            every += own
        at += len(line) + 1
    if templates.near(every):
        found += list(_inside(text, templates, found))
    return sorted(found, key=lambda f: f[1:3])


def scanned(docs: DataFrame, text: str = "text", licenses: dict[str, list[str]] | None = None) -> DataFrame:
    """``row`` (the input columns) and ``licenses`` (name, start, end and score of each) per document."""
    texts = licenses or LICENSES

    @F.pandas_udf("array<struct<license: string, start: int, end: int, dice: double>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        templates = Templates(texts)
        for batch in batches:
            yield pd.Series([[dict(zip(("license", "start", "end", "dice"), f, strict=True)) for f in licenses_in(t, templates)] for t in batch])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.withColumn("licenses", found(filled(f"row.`{text}`")))
