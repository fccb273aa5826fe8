"""Prepare a corpus for training: from raw documents to token ids.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <folder with documents and benchmark> <output folder>

The stages run in order. Each works on all that its predecessor kept, is written as
Parquet and read again. The same command after a failed run goes on behind the last
finished stage, whose tables are kept in ``<output folder>-stages``:

1. quality rules: documents that fail them, or whose host does, go
2. line dedup: lines that other documents hold too stay in one document only
3. near duplicates: one document of each group of similar texts stays
4. benchmark decontamination: documents that hold benchmark questions go
5. tokens: the texts left are encoded

The output has the columns of ``documents`` and those of the tokens, which replace columns
of the same names. Documents without a text fail the quality rules.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm import bpe, decontaminate, jaccard_join, line_dedup, quality
from tripweave.llm.staging import temporary
from tripweave.plans.storage import exists, fresh_dir, shared_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts change here, so their stated length is brought up to date."""
    return line_dedup.with_kept_text(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``ids``, their tokens as little-endian unsigned 32-bit integers."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encoded(docs.drop("ids", "n_tokens"), file).select("row.*", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's table.

    Stages are written below ``work``, by default a new folder. Those that an earlier run
    has finished there are not run again.
    """
    work = work or fresh_dir(shared_root(spark), "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/stage-{number}"
        if not exists(spark, f"{path}/_SUCCESS"):
            with temporary(spark):
                stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, sys.argv[1], f"{sys.argv[2]}-stages").write.parquet(sys.argv[2])
