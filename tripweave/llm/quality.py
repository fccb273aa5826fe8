"""Quality rules per document and per host.

Every document is measured on its whole text. A document that is very short or
mostly repeats itself fails by its own figures. Beyond that, rule failures are
counted per host (the site or feed a document came from). A host with few
documents has a noisy failure rate, so rates are shrunk towards the corpus mean
with a beta prior whose mean and strength are estimated from all hosts. Hosts
whose shrunk rate exceeds a limit are rejected with all their documents.

Defined results for odd input: a null text counts as empty (no words, so the
document fails); documents without a host form one host of their own; repeated
rows are judged row by row; an empty table gives an empty result. Input columns
only pass through inside the struct ``row``, so their names cannot clash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm.staging import staged
from tripweave.llm.text import WHITE, filled, let, total, white_split, window_hashes


@dataclass(frozen=True)
class QualityLimits:
    min_words: int = 20
    #: Largest share of words, in percent, that may lie in repeated windows.
    max_repeat_percent: int = 30
    window: int = 8
    #: Symbols per word and repeated lines per line above which a text counts against its host.
    max_symbol_ratio: float = 0.1
    max_dup_line_ratio: float = 0.3
    #: Shrunk failure rate of any one rule above which a host is rejected.
    max_host_rate: float = 0.5


#: The rules whose failures are counted per host.
RULES = ("short", "repetitive", "symbols", "dup_lines")


def _repeated_words(hashes: Column, width: int) -> Column:
    """Words covered by windows that occur at least twice, from the hashes of all windows."""

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        starts = let(
            ordered,
            lambda o: F.sort_array(
                F.transform(
                    F.filter(
                        o,
                        lambda p, i: F.coalesce(p["h"] == F.get(o, i - 1)["h"], F.lit(False))
                        | F.coalesce(p["h"] == F.get(o, i + 1)["h"], F.lit(False)),
                    ),
                    lambda p: p["i"],
                )
            ),
        )
        return let(
            starts,
            lambda s: total(
                F.transform(s, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(s, i + 1) - x, F.lit(width))))
            ),
        )

    return let(hashes, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))


def measured(docs: DataFrame, carry: list[str], text: str, host: str, limits: QualityLimits) -> DataFrame:
    """``row`` (the carried columns), ``host`` and the measures of each document."""
    base = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
        filled(F.col(f"`{host}`").cast("string")).alias("host"),
        filled(f"`{text}`").alias("text"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    counts = base.select(
        "row",
        "host",
        let(
            white_split(F.col("text")),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(window_hashes(F.transform(w, lambda x: F.xxhash64(x)), limits.window), limits.window).alias(
                    "n_repeat_words"
                ),
            ),
        ).alias("w"),
        let(
            lines,
            lambda a: F.struct(
                F.size(a).cast("long").alias("n_lines"), (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines")
            ),
        ).alias("l"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    )
    return counts.select("row", "host", "w.*", "l.*", "n_symbols")


def _failures(limits: QualityLimits) -> dict[str, Column]:
    return {
        "short": F.col("n_words") < limits.min_words,
        "repetitive": 100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"),
        "symbols": F.col("n_symbols") > limits.max_symbol_ratio * F.col("n_words"),
        "dup_lines": F.col("n_dup_lines") > limits.max_dup_line_ratio * F.col("n_lines"),
    }


def host_rates(measures: DataFrame, limits: QualityLimits) -> DataFrame:
    """Per host its documents and, for each rule, the shrunk failure rate.

    The prior comes from the moments of the hosts' rates: their weighted variance
    beyond what chance explains gives the share of variance between hosts, and
    from it the number of documents the prior weighs.
    """
    fails = _failures(limits)
    hosts = staged(
        measures.groupBy("host").agg(
            F.count(F.lit(1)).alias("n_docs"), *[F.sum(fails[r].cast("long")).alias(f"{r}_fails") for r in RULES]
        ),
        "hosts",
    )
    moments = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("n_docs").alias("docs"),
        *[F.sum(f"{r}_fails").alias(r) for r in RULES],
        *[F.sum(F.col(f"{r}_fails") * F.col(f"{r}_fails") / F.col("n_docs")).alias(f"{r}_sq") for r in RULES],
    ).first()
    rates = []
    for rule in RULES:
        mean, strength = beta_prior(moments["hosts"], moments["docs"] or 0, moments[rule] or 0, moments[f"{rule}_sq"] or 0.0)
        rates.append(((F.col(f"{rule}_fails") + mean * strength) / (F.col("n_docs") + strength)).alias(f"{rule}_rate"))
    return hosts.select("host", "n_docs", *rates)


def beta_prior(hosts: int, docs: int, fails: int, squares: float) -> tuple[float, float]:
    """Mean and weight (in documents) of the prior; ``squares`` is the sum of fails**2 / docs per host."""
    mean = fails / docs if docs else 0.0
    chance = mean * (1 - mean)
    if hosts < 2 or docs <= hosts or chance == 0:
        return mean, 1.0
    spread = squares / docs - mean * mean
    between = (spread / chance - hosts / docs) / (1 - hosts / docs)
    between = min(max(between, 1e-6), 0.5)
    return mean, 1 / between - 1


def judged(
    docs: DataFrame, carry: list[str], text: str = "text", host: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Every document with its measures, its host's worst shrunk rate and the verdict.

    Columns: ``row`` (the carried input columns), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``host_rate``,
    ``kept``. Texts are measured once; the host table joins by its true size.
    """
    measures = staged(measured(docs, carry, text, host, limits), "measures")
    hosts = host_rates(measures, limits).select("host", F.greatest(*[f"{r}_rate" for r in RULES]).alias("host_rate"))
    fails = _failures(limits)
    failed = fails["short"] | fails["repetitive"]
    return measures.join(hosts, "host").select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        "host_rate",
        (~failed & (F.col("host_rate") <= limits.max_host_rate)).alias("kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judged(docs, docs.columns, text, host, limits).filter("kept").select("row.*")
