"""The corpus jobs over a folder of input tables: ``documents``, ``benchmark`` and ``pages``.

Each function takes the session and the folder and returns one row per document,
page or hit, small enough to store and compare; the operators themselves return
the full texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm import bpe, cap_filters, decontaminate, jaccard_join, language_id, license_scan, line_dedup, quality, secret_scan, shards, warc
from tripweave.llm.staging import staged
from tripweave.llm.text import filled
from tripweave.plans.storage import fresh_dir, shared_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict of every document."""
    return quality.judged(_table(spark, folder, "documents"), ["doc_id"]).select("row.doc_id", "*").drop("row")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with the question and how much of it."""
    found = decontaminate.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.drop("text_key")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, those dropped as held elsewhere, and a digest of the text left."""
    result = line_dedup.deduplicated(_table(spark, folder, "documents"))
    return result.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt uniformly to eight shards of equal row counts."""
    text = filled("row.text").cast("binary")
    return shards.uniform_shards(_table(spark, folder, "documents"), 8).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back and describe each capture from what was read."""
    path = fresh_dir(shared_root(spark), "warc")
    warc.write_captures(warc.with_originals(_table(spark, folder, "pages")), path, "2024-01-01T00:00:00Z")
    fields = ["type", "refers_to", "declared_digest", "declared_bytes", "payload_bytes", "payload_digest"]
    # The archives are parsed once; the joins below read what is needed of each record.
    records = staged(warc.read_records(spark, path).select("id", "concurrent", *fields), "records")
    found = warc.captures(records, fields)
    revisit = F.col("response.type") == "revisit"
    page = lambda uri: F.regexp_extract(uri, r"^<urn:capture:(-?\d+)>$", 1)
    return found.select(
        page("capture_id").try_cast("long").alias("page_id"),
        F.when(revisit, F.col("response.declared_bytes")).otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("response.declared_digest")).otherwise(F.col("response.payload_digest")).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.when(revisit, page("response.refers_to").cast("long")).alias("refers_to"),
        F.size("requests").alias("n_requests"),
        F.size("metadata").alias("n_metadata"),
    )


def token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document its token count and digests of its ids and of the text decoded from them."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_columns(bpe.round_trip(_table(spark, folder, "documents").select("doc_id", "text"), file))


def token_columns(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "row.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its class of near duplicates and the number of other texts it is similar to."""
    found = jaccard_join.classes(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "class_id", "n_links")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of credentials by pattern, and where all of them are."""
    found = secret_scan.scanned(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select("row.doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"), count("format"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that state one."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.learned(docs.filter(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language_id.identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.size("found.spans").alias("n_spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per licence text found in a document, with its place and score."""
    found = license_scan.scanned(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.inline("licenses"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector the number of others that it is similar to, and whether it stands for all that these links reach."""
    found = cap_filters.linked(_table(spark, folder, "embeddings"))
    return found.select("row.vec_id", "n_links", "component_id", F.col("first").alias("kept"))
