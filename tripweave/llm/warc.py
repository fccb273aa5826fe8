"""Write web captures as WARC files and read such files back, one row per capture.

A capture is up to three kinds of records: the request that was sent, the response
(or a revisit record, if its payload equals that of another response), and metadata
about the fetch. They name each other in ``WARC-Concurrent-To``. Reading joins them
through these identifiers into one nested row.

Files are written and read by Spark's own text source with CRLF as separator, so
they can lie in any store Spark reaches and survive lost tasks. A record's content
is cut by its ``Content-Length``, never by what it contains. Files are compressed
as one gzip stream each, which makes a file the smallest unit of reading. Files
without compression are read in splits, so their lines are put in order again first.

Defined results for odd input: a null payload is empty; a null id gets the id
``urn:capture:`` with nothing after it; captures with equal ids each keep their row;
records that belong to no response are left out of captures; an empty table writes
no record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.staging import staged
from tripweave.llm.text import filled

#: Equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 50_000
_CRLF = "\r\n"
_PARSED = "type string, id string, target string, concurrent array<string>, refers_to string, declared_digest string, declared_bytes long, payload_bytes long, payload_digest string, block binary"


def _uri(kind: str, key: Column) -> Column:
    return F.concat(F.lit(f"<urn:{kind}:"), filled(key.cast("string")), F.lit(">"))


def with_originals(pages: DataFrame, page_id: str = "page_id", payload: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``payload``, its ``digest`` and ``bytes``, and ``original``: the page a revisit refers to.

    Of equal payloads the one with the largest id is the original.
    """
    rows = pages.select(F.col(f"`{page_id}`").alias("page_id"), filled("url").alias("url"), filled(f"`{payload}`").alias("payload")).withColumns(
        {"digest": F.sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload").cast("long")}
    )
    groups = (
        rows.filter(F.col("bytes") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    # Written first, so that Spark knows its size and can split the rows of a payload that many pages share.
    joined = rows.join(staged(groups, "originals"), "digest", "left")
    return joined.withColumn("original", F.when(F.col("original") != F.col("page_id"), F.col("original")))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing pair of CRLF; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, length), F.lit(_CRLF * 2), block)


def write_captures(captures: DataFrame, path: str, fetched_at: str) -> None:
    """Write a request, a response or revisit, and a metadata record for each row of :func:`with_originals`."""
    url = F.regexp_replace("url", r"[\r\n]+", "")
    key, response = F.col("page_id"), _uri("capture", F.col("page_id"))
    common = [("WARC-Target-URI", url), ("WARC-Date", F.lit(fetched_at))]
    host, place = F.regexp_extract(url, r"^[a-z]+://([^/?#]*)", 1), F.regexp_extract(url, r"^[a-z]+://[^/?#]*([^#]*)", 1)
    request = _record(
        [("WARC-Type", F.lit("request")), ("WARC-Record-ID", _uri("request", key)), ("WARC-Concurrent-To", response), *common, ("Content-Type", F.lit("application/http;msgtype=request"))],
        F.concat(F.lit("GET "), F.when(place == "", "/").otherwise(place), F.lit(f" HTTP/1.1{_CRLF}Host: "), host, F.lit(_CRLF * 2)),
    )
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), F.col("bytes").cast("string"), F.lit(_CRLF * 2))
    answer = _record(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", response),
            *common,
            ("Content-Type", F.lit("application/http;msgtype=response")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Refers-To", F.when(revisit, _uri("capture", F.col("original")))),
        ],
        F.when(revisit, http).otherwise(F.concat(http, F.col("payload"))),
    )
    metadata = _record(
        [("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", _uri("metadata", key)), ("WARC-Concurrent-To", response), *common, ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("payload-bytes: "), F.col("bytes").cast("string"), F.lit(_CRLF)),
    )
    # A record ends with two CRLF: the first is part of the row, the second is the row's separator.
    rows = captures.select(F.explode(F.array(request, answer, metadata)).alias("value")).select(F.concat("value", F.lit(_CRLF)).alias("value"))
    rows.write.option("lineSep", _CRLF).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def _fields(block: bytes) -> dict[bytes, list[bytes]]:
    """Headers by lower-case name."""
    found: dict[bytes, list[bytes]] = {}
    for line in block.split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if colon:
            found.setdefault(name.strip().lower(), []).append(value.strip())
    return found


def _parse(head: bytes, block: bytes) -> tuple:
    """One row of a record: what its headers say and what its payload is."""
    fields = _fields(head)
    one = lambda name: (fields.get(name) or [b""])[0].decode("utf-8", "replace") or None
    kind, http, payload = one(b"warc-type"), {}, block
    if (one(b"content-type") or "").startswith("application/http"):
        start, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(start)
    length = (http.get(b"content-length") or [b""])[0]
    return (
        kind,
        one(b"warc-record-id"),
        one(b"warc-target-uri"),
        [x.decode("utf-8", "replace") for x in fields.get(b"warc-concurrent-to", [])],
        one(b"warc-refers-to"),
        (one(b"warc-payload-digest") or "").removeprefix("sha1:") or None,
        int(length) if length.isdigit() else None,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        block,
    )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put lines together to records; the lines of a file come in order and in one task."""
    names = [c.split()[0] for c in _PARSED.split(", ")]
    types = [pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    head: list[bytes] = []
    body: list[bytes] = []
    size, missing = -1, 0  # bytes of content in all and still to come; the size is -1 while in headers
    rows, held, file = [], 0, None

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for lines in batches:
        for name, line in zip(lines.column(0).to_pylist(), lines.column(1).to_pylist(), strict=True):
            if name != file:
                file, head, body, size = name, [], [], -1
            if size < 0:
                if line:
                    head.append(line)
                if line or not head:
                    continue
                size = missing = int(_fields(b"\r\n".join(head)).get(b"content-length", [b"0"])[0])
                body = []
            else:
                body.append(line)
                missing -= len(line) + 2
            if missing > 0:
                continue
            block = (b"\r\n".join(body) + b"\r\n")[:size]
            rows.append(_parse(b"\r\n".join(head), block))
            held += len(block)
            head, size = [], -1
            if held > 4_000_000:
                yield batch()
                rows, held = [], 0
    if rows:
        yield batch()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files at ``path``."""
    lines = spark.read.option("lineSep", _CRLF).text(path)
    file, line = F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line")
    compressed = F.col("_metadata.file_name").endswith(".gz")
    whole = lines.filter(compressed).select(file, line)
    split = lines.filter(~compressed).select(file, line, F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"))
    ordered = split.repartition("file").sortWithinPartitions("file", "start", "at").select("file", "line")
    return whole.mapInArrow(_records, _PARSED).union(ordered.mapInArrow(_records, _PARSED))


def captures(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One nested row per response or revisit, with the request and metadata records of the same transaction.

    ``carry`` names the record fields to keep, all by default. Records name each
    other in either direction: a request may name its response, or the response
    its request.
    """
    fields = carry or [f.name for f in records.schema]
    record = F.struct(*fields)
    answered = F.col("type").isin("response", "revisit", "resource")
    answers = records.filter(answered).select("id", "concurrent", record.alias("response"))
    others = records.filter(~answered & F.col("type").isin("request", "metadata")).select("id", "concurrent", "type", record.alias("record"))
    named = answers.select(F.col("id").alias("capture"), F.explode("concurrent").alias("id"))
    links = others.select(F.explode("concurrent").alias("capture"), "type", "record").union(others.join(named, "id").select("capture", "type", "record"))
    parts = links.groupBy("capture").agg(
        F.collect_set(F.when(F.col("type") == "request", F.col("record"))).alias("requests"),
        F.collect_set(F.when(F.col("type") == "metadata", F.col("record"))).alias("metadata"),
    )
    return answers.join(parts, answers["id"] == parts["capture"], "left").select(answers["id"].alias("capture_id"), "response", "requests", "metadata")
