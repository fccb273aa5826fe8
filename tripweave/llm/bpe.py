"""Encode texts to byte-pair ids and decode ids, exactly as a tokenizer file says.

The file describes a byte-pair vocabulary with word ends: texts are composed
(NFC), lowered and cut to runs of letters, single digits and runs of symbols.
The corpus's most frequent words are encoded once and compiled to a memory-mapped
lexicon (see :mod:`tripweave.llm.lexicon`); every other word goes through the
vocabulary's merges, so results never depend on what the lexicon holds. New words
are looked up and merged together, those of equal length as one matrix.

Defined results for odd input: null and blank texts have no ids and decode to an
empty text; special tokens written out in a text get their own ids; equal rows get
equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.lexicon import Lexicon, compiled
from tripweave.llm.staging import staged
from tripweave.llm.text import filled
from tripweave.plans.storage import fresh_dir, shared_root

#: Words compiled to the lexicon, most frequent first.
LEXICON_WORDS = 50_000
#: Encoded words that a worker keeps at hand; it starts afresh beyond that.
CACHED_WORDS = 300_000
#: Bytes of input that a worker takes at a time: their new words are merged together, and their results sent on.
GROUP_BYTES = 1_000_000
#: Fewer words than this of one length, and words of more bytes than this, are merged one by one.
MATRIX_WORDS, MATRIX_BYTES = 32, 64
#: Lower-case letters that plain texts consist of, besides ASCII.
_PLAIN_LETTERS = "a-zß-öø-ÿ"
_NOT_PLAIN = re.compile(f"[^\\x00-\\x7f{_PLAIN_LETTERS}]")
_NEVER = np.int32(2**31 - 1)
_END = "</w>"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file."""

    def __init__(self, description: dict):
        model = description["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in description["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        split = description["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        # The same rule for plain texts, with classes spelled out: much faster.
        self.plain_words = re.compile(split.replace(r"\p{L}", _PLAIN_LETTERS).replace(r"\p{N}", "0-9").replace(r"\s", r"\t-\r "))
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.letters = byte_letters()
        self.byte_ids = np.array([[self.ids[c], self.ids[c + _END]] for c in self.letters], np.int64)
        pairs = np.array([[self.ids[a] << 32 | self.ids[b], rank, self.ids[a + b]] for (a, b), rank in self.ranks.items()], np.int64)
        self.pairs, self.pair_ranks, self.pair_ids = pairs[np.argsort(pairs[:, 0])].T.copy()

    def _found(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of ids (``_NEVER`` if they don't merge) and the id they merge to."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], _NEVER), self.pair_ids[at]

    def merged_together(self, words: np.ndarray) -> list[bytes]:
        """As :meth:`merged` for words of equal length, one row of bytes each; ids as four bytes each.

        Each turn merges the first pair of lowest rank in every word, so all rows
        lose one column; words without such a pair are finished and leave.
        """
        out: list[bytes] = [b""] * len(words)
        row = np.arange(len(words))
        ids = self.byte_ids[words, 0]
        ids[:, -1] = self.byte_ids[words[:, -1], 1]
        ranks, joined = self._found(ids[:, :-1], ids[:, 1:])
        while len(row):
            width = ids.shape[1]
            going = ranks.min(axis=1) < _NEVER if width > 1 else np.zeros(len(row), bool)
            for i, found in zip(row[~going].tolist(), ids[~going].astype("<u4").view(f"V{4 * width}").ravel().tolist(), strict=True):
                out[i] = found
            row, ids, ranks, joined = row[going], ids[going], ranks[going], joined[going]
            if not len(row):
                break
            every, at = np.arange(len(row)), ranks.argmin(axis=1)
            ids[every, at] = joined[every, at]
            stays = np.ones(ids.shape, bool)
            stays[every, at + 1] = False
            ids = ids[stays].reshape(len(row), -1)
            stays = np.ones(ranks.shape, bool)
            stays[every, at] = False
            ranks, joined = ranks[stays].reshape(len(row), -1), joined[stays].reshape(len(row), -1)
            for near, has in ((at - 1, at > 0), (at, at < width - 2)):
                r, c = every[has], near[has]
                ranks[r, c], joined[r, c] = self._found(ids[r, c], ids[r, c + 1])
        return out

    def merged(self, word: str) -> list[int]:
        """Ids of one word: join the pair of lowest rank, the leftmost first, until none is left."""
        parts: list[str | None] = [self.letters[b] for b in word.encode()]
        parts[-1] += _END
        before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
        ranks = self.ranks
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if (r := ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = a + b, None
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (r := ranks.get((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [self.ids[p] for p in parts if p is not None]


class _Encoder:
    """Encodes texts; keeps the ids of words met before, as bytes."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Find the ids of new words in the lexicon, or else by merging."""
        lengths: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            spelled = word.encode()
            lengths.setdefault(len(spelled), []).append((word, spelled))
        for length, group in lengths.items():
            letters = np.frombuffer(b"".join(s for _, s in group), np.uint8).reshape(-1, length)
            number = self.lexicon.numbers(letters) if self.lexicon else np.full(len(group), -1)
            new = np.flatnonzero(number < 0)
            self.known.update((group[i][0], self.lexicon.output(number[i]).tobytes()) for i in np.flatnonzero(number >= 0).tolist())
            missing = [group[i][0] for i in new.tolist()]
            if len(missing) < MATRIX_WORDS or length > MATRIX_BYTES:
                self.known.update((word, np.array(self.vocabulary.merged(word), "<u4").tobytes()) for word in missing)
            else:
                self.known.update(zip(missing, self.vocabulary.merged_together(letters[new]), strict=True))

    def _pieces(self, text: str) -> list[str | bytes]:
        """The words of a text, and the ids of special tokens written out in it."""
        v = self.vocabulary
        out: list[str | bytes] = []
        for piece in v.cuts.split(text) if v.cuts and "<" in text else [text]:
            if piece in v.special:
                out.append(np.array(v.special[piece], "<u4").tobytes())
                continue
            # The lower form of a capital sigma does not depend on its place in the word.
            low = (piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")).lower()
            out += (v.words if _NOT_PLAIN.search(low) else v.plain_words).findall(low)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, four little-endian bytes each."""
        pieces = [self._pieces(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set().union(*pieces).difference(self.known)
        self.known.update((p, p) for p in new if isinstance(p, bytes))
        self._learn([p for p in new if isinstance(p, str)])
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


def _groups(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The values of all batches in lists of about ``GROUP_BYTES`` each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch).to_numpy(zero_copy_only=False), dtype=np.int64)
        edges = [0, *(np.flatnonzero(np.diff(ends // GROUP_BYTES)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:], strict=False):
            yield batch.slice(start, end - start).to_pylist()


def _decoded(ids: bytes, tokens: dict[int, str]) -> str:
    return " ".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        return Vocabulary(json.load(file))


def _kept[T](make: Callable[..., T]) -> Callable[..., T]:
    """Keep what ``make`` returned for its last arguments.

    Workers outlive jobs, and every job brings files of its own. What an earlier one left is
    let go before the next is made, so a worker never holds two.
    """
    last: dict[tuple, T] = {}

    @wraps(make)
    def found(*names: str | None) -> T:
        if names not in last:
            last.clear()
            last[names] = make(*names)
        return last[names]

    return found


@_kept
def _vocabulary(name: str) -> Vocabulary:
    return read_vocabulary(SparkFiles.get(name))


@_kept
def _encoder(vocabulary: str, lexicon: str | None) -> _Encoder:
    """One encoder per worker process, so that later tasks find the words of earlier ones."""
    return _Encoder(_vocabulary(vocabulary), Lexicon(SparkFiles.get(lexicon)) if lexicon else None)


def _shared_file(spark: SparkSession, content: bytes, name: str) -> str:
    """Put a file where every executor gets a copy of its own; returns its name there."""
    path = f"{fresh_dir(shared_root(spark), name)}.bin"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def frequent_words(docs: DataFrame, text: str, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent runs of lower-case letters over all documents."""
    words = docs.select(F.explode_outer(F.split(F.lower(filled(f"`{text}`")), r"[^\p{L}]+")).alias("word"))
    top = words.filter("word <> ''").groupBy("word").count().orderBy(F.desc("count"), "word").limit(limit)
    # Written first: collected directly, every partition would send its own list of this length to the driver.
    return [r["word"] for r in staged(top, "words").collect()]


class Tokenizer:
    """Columns that encode and decode with one tokenizer file and one lexicon."""

    def __init__(self, spark: SparkSession, path: str, words: list[str]):
        with open(path, "rb") as file:
            content = file.read()
        vocabulary = Vocabulary(json.loads(content))
        self._vocabulary_file = _shared_file(spark, content, "tokenizer")
        self._lexicon_file = _shared_file(spark, compiled({w.encode(): vocabulary.merged(w) for w in words}), "lexicon") if words else None

    def encode(self, text: Column) -> Column:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        vocabulary, lexicon = self._vocabulary_file, self._lexicon_file

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(vocabulary, lexicon)
            for texts in _groups(batches):
                yield pa.array(encoder.encode(texts), pa.binary())

        return encoded(filled(text))

    def decode(self, ids: Column) -> Column:
        """The tokens of each list of ids, joined by spaces, special tokens included."""
        vocabulary = self._vocabulary_file

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = _vocabulary(vocabulary).tokens
            for lists in _groups(batches):
                yield pa.array([_decoded(x, tokens) for x in lists], pa.string())

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` of each text and ``decoded``, what they decode to, in one pass through one worker."""
        vocabulary, lexicon = self._vocabulary_file, self._lexicon_file

        @F.arrow_udf("ids binary, decoded string")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder, tokens = _encoder(vocabulary, lexicon), _vocabulary(vocabulary).tokens
            for texts in _groups(batches):
                ids = encoder.encode(texts)
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array([_decoded(x, tokens) for x in ids], pa.string())], ["ids", "decoded"])

        return both(filled(text))


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def encoded(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``row`` (the input columns) and ``ids`` of every document."""
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_file, frequent_words(docs, text))
    return _rows(docs).withColumn("ids", tokenizer.encode(F.col(f"row.`{text}`")))


def round_trip(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``row`` (the input columns), ``ids`` and ``decoded`` of every document."""
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_file, frequent_words(docs, text))
    return _rows(docs).withColumn("both", tokenizer.round_trip(F.col(f"row.`{text}`"))).select("row", "both.ids", "both.decoded")
