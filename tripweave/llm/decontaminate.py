"""Find documents that contain benchmark questions, re-parameterised ones included.

Texts are brought to a template: numbers, names and units of measure become typed
placeholders, everything else stays a lower-case word. Documents and questions are
joined on hashes of template windows. Hits on one diagonal (the same shift between
question and document) are then read together, and the placeholders' values must
map consistently: where the question repeats a value, so must the document. Windows
that hold the question's own words, whatever their case, count in any case; windows
with other values only if consistent.

Defined results for odd input: null texts and texts without words have no windows;
a question of fewer words than a window is found where it is a whole sentence or line
of the document, but not re-parameterised, since its words in a row may be anything; equal texts are all reported;
rows with equal ids but other texts are told apart; empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm.staging import staged
from tripweave.llm.text import filled

#: Units of measure and currency that become one placeholder.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "ton", "tons", "ounce", "ounces", "pound", "pounds", "ml", "l", "liter", "liters", "litre", "litres",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
    "year", "years", "percent", "dollar", "dollars", "euro", "euros", "cent", "cents",
    "lb", "lbs", "oz", "ft", "yd", "mph", "kph", "kmh", "hr", "hrs", "min", "mins", "sec", "secs", "gallon", "gallons", "acre", "acres",
)
#: Numbers written as words. "One" is left out, since it is mostly a pronoun.
NUMBERS = (
    "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "thirteen", "fourteen",
    "fifteen", "sixteen", "seventeen", "eighteen", "nineteen", "twenty", "thirty", "forty", "fifty", "sixty", "seventy",
    "eighty", "ninety", "hundred", "thousand", "million", "billion", "dozen", "twice", "half",
)
WIDTH = 8
#: Plain words a question's window must hold, so that placeholders alone never match.
MIN_PLAIN = 5
#: Share of a question's windows that a document must hold.
MIN_COVERAGE = 0.5
#: Question windows up to this number (about 200 bytes each) go to every executor; beyond it the join shuffles.
BROADCAST_WINDOWS = 200_000
_NAME = "\u0001"


def template_words(text: Column) -> Column:
    """Lower-case words; a capitalised word inside a sentence is marked as a name."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;:] )(\p{Lu}\p{Ll}+)", _NAME + "$1")
    joined = F.regexp_replace(F.lower(named), r"(?<=\p{N})[.,](?=\p{N})", "")
    return F.split(F.btrim(F.regexp_replace(joined, r"[^\p{L}\p{N}\x01]+", " ")), " ")


def _is_slot(word: Column) -> Column:
    return (F.ascii(word) == 1) | F.ascii(word).between(48, 57) | word.isin(*UNITS, *NUMBERS)


def _template_hash(word: Column) -> Column:
    first = F.ascii(word)
    return (
        F.when(first == 1, F.lit(1).cast("long"))
        .when(first.between(48, 57), F.lit(2).cast("long"))
        .when(word.isin(*UNITS), F.lit(3).cast("long"))
        .when(word.isin(*NUMBERS), F.lit(2).cast("long"))
        .otherwise(F.xxhash64(word))
    )


def _hashed(frame: DataFrame, keys: list[str]) -> DataFrame:
    """The words of each text, and the hashes of their templates and of the words as they are."""
    words = frame.select(*keys, template_words(F.col("text")).alias("words"))
    plain = F.transform("words", lambda w: F.xxhash64(F.ltrim(w, F.lit(_NAME))))
    return words.select(*keys, "words", F.transform("words", _template_hash).alias("templates"), plain.alias("plain"))


def _run(hashes: str, width: int) -> Column:
    """The hash of the run of ``width`` words at ``at``; null where the text ends before."""
    return F.when(F.col("at") + width <= F.size(hashes), F.xxhash64(*[F.get(hashes, F.col("at") + k) for k in range(width)]))


def question_windows(questions: DataFrame, item_id: str, text: str) -> DataFrame:
    """Windows of the words as they are, and of their templates where enough plain words are left.

    Each comes with its words and the number of windows of the question. A question
    of fewer words than a window is one window of its own ``width``.
    """
    rows = questions.select(F.col(f"`{item_id}`").alias("item_id"), filled(f"`{text}`").alias("text")).distinct()
    size = F.size("words")
    found = _hashed(rows, ["item_id"]).filter(F.col("words")[0] != "").select("*", F.posexplode("plain").alias("at", "word"))
    exact = F.coalesce(*[F.when(size == w, _run("plain", w)) for w in range(1, WIDTH)], _run("plain", WIDTH))
    found = found.filter(F.col("at") <= F.greatest(size - WIDTH, F.lit(0))).select(
        "item_id",
        F.col("at").alias("item_at"),
        F.slice("words", F.col("at") + 1, WIDTH).alias("item_words"),
        F.greatest(size - (WIDTH - 1), F.lit(1)).alias("item_windows"),
        F.least(size, F.lit(WIDTH)).alias("width"),
        exact.alias("exact"),
        _run("templates", WIDTH).alias("template"),
    )
    plain = F.size(F.filter("item_words", lambda w: ~_is_slot(w)))
    with_slots = (plain >= MIN_PLAIN) & (plain < WIDTH) & (F.col("width") == WIDTH)
    kinds = F.array(F.struct(F.lit(True).alias("as_is"), F.col("exact").alias("hash")), F.when(with_slots, F.struct(F.lit(False).alias("as_is"), F.col("template").alias("hash"))))
    return found.select("*", F.explode(F.array_compact(kinds)).alias("kind")).select("kind.*", "item_id", "item_at", "item_words", "item_windows", "width")


def leaks(
    docs: DataFrame, questions: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark question that it holds.

    Columns: ``doc_id``, ``text_key`` (hash of the document's text), ``item_id``,
    ``n_windows`` (windows found), ``coverage`` (their share of the question) and
    ``reparameterised`` (some placeholder has another value than in the question).
    """
    items = staged(question_windows(questions, item_id, item_text), "questions")
    sizes = {r["width"]: r["count"] for r in items.groupBy("width").count().collect()}
    # Where windows are shuffled, each takes only its own words along; else they are cut out of the text after the join.
    own_words, carried = F.slice("words", F.col("at") + 1, WIDTH), F.col("words")
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    else:
        own_words, carried = F.col("words"), own_words.alias("words")
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(f"`{text}`").alias("text_key"), filled(f"`{text}`").alias("text"))
    pairs = F.filter(
        F.zip_with("item_words", "own_words", lambda q, d: F.struct(q.alias("q"), d.alias("d"))),
        lambda p: _is_slot(p["q"]),
    )
    runs = [_run("templates", WIDTH), _run("plain", WIDTH), *[_run("plain", w) for w in sorted(sizes) if w < WIDTH]]
    hits = (
        _hashed(rows, ["doc_id", "text_key"])
        .select("*", F.posexplode("plain").alias("at", "word"))
        .select("doc_id", "text_key", carried, "at", F.explode(F.array(*runs)).alias("hash"))
        .join(items, "hash")
        .select(
            "doc_id",
            "text_key",
            "item_id",
            (F.col("at") - F.col("item_at")).alias("shift"),
            "item_at",
            "item_windows",
            "width",
            "as_is",
            "item_words",
            own_words.alias("own_words"),
        )
    )
    # Lambdas stay out of the select above, so that it is compiled into the join. With them, Spark keeps a copy of all
    # words of a text for each of its hits, which grows with the square of its length.
    slots = F.when(F.col("as_is"), F.array().cast("array<struct<q: string, d: string>>")).otherwise(pairs)
    plain_at = F.when(F.col("as_is"), F.col("item_at"))
    aligned = hits.groupBy("doc_id", "text_key", "item_id", "shift").agg(
        F.first("item_windows").alias("item_windows"),
        F.first("width").alias("width"),
        F.collect_set("item_at").alias("all_at"),
        F.collect_set(plain_at).alias("plain_at"),
        F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
    )
    consistent = F.size(F.array_distinct(F.transform("slots", lambda p: p["q"]))) == F.size("slots")
    changed = F.exists("slots", lambda p: p["q"] != p["d"])
    scored = aligned.select(
        "doc_id",
        "text_key",
        "item_id",
        "item_windows",
        "width",
        F.when(consistent, F.col("all_at")).otherwise(F.col("plain_at")).alias("found_at"),
        (consistent & changed).alias("reparameterised"),
    )
    # A window of the question counts once, however often the document repeats it.
    n_windows = F.size(F.array_distinct(F.flatten(F.collect_set("found_at"))))
    found = (
        scored.groupBy("doc_id", "text_key", "item_id")
        .agg(
            F.first("width").alias("width"),
            n_windows.cast("long").alias("n_windows"),
            (n_windows / F.first("item_windows")).alias("coverage"),
            F.max("reparameterised").alias("reparameterised"),
        )
        .filter(F.col("coverage") >= MIN_COVERAGE)
    )
    if min(sizes, default=WIDTH) < WIDTH:
        found = staged(found, "found")
        short = _whole_sentences(found.filter(F.col("width") < WIDTH), rows, items)
        found = found.filter(F.col("width") == WIDTH).unionByName(found.join(short, ["text_key", "item_id"], "left_semi"))
    return found.drop("width")


def _sentence(words: Column) -> Column:
    return F.array_join(F.transform(words, lambda w: F.ltrim(w, F.lit(_NAME))), " ")


def _whole_sentences(found: DataFrame, rows: DataFrame, items: DataFrame) -> DataFrame:
    """Of the short questions found, those that are a whole sentence or line of the text: ``text_key``, ``item_id``."""
    asked = found.select("text_key", "item_id").distinct().join(items.select("item_id", _sentence(F.col("item_words")).alias("question")), "item_id")
    sentences = F.transform(F.split("text", r"[.!?;:\r\n]+"), lambda s: _sentence(template_words(s)))
    return rows.join(asked, "text_key").filter(F.array_contains(sentences, F.col("question"))).select("text_key", "item_id").distinct()


def without_leaks(docs: DataFrame, questions: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark question, with their own columns."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = leaks(rows.select(F.col(f"row.`{text}`").alias("text"), F.lit(0).alias("doc_id")), questions, "doc_id", "text", item_id, item_text)
    found = staged(found.select("text_key").distinct(), "leaks")
    return rows.withColumn("text_key", F.xxhash64(f"row.`{text}`")).join(found, "text_key", "left_anti").select("row.*")
