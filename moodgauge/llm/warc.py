"""Web captures as WARC archives: writing them, reading them back and putting transactions together.

A capture is stored as a request, a response and a metadata record. Captures with the same payload
keep it once: the others are revisit records that refer to that response. Reading joins the records
of a transaction through their concurrent-to identifiers into one nested row per capture.

Records are written by Spark's text writer, whose line separator is the two line ends that close
a WARC record, so archives can be in any store that Spark reaches. Files hold a bounded number of
records, fewer where payloads are large, and are unpacked as a stream.

Defined cases: a NULL payload is empty; a NULL address is an empty one and NULL again when read;
captures that share an id are one transaction, of which the row with the least record content
stays; an empty table gives an empty archive.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.sources.scratch import stored

MIN_REVISIT_BYTES = 1000
# (largest payload, captures per file): a file holds up to 128 MB of payloads, or a single larger one.
FILE_SIZES = [(64 << 10, 2_000), (2 << 20, 64), (1 << 31, 1)]
CRLF = "\r\n"
RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, refers_to string, "
                 "target_uri string, payload_digest string, payload binary")
BATCH_BYTES = 8 << 20


def record_id(capture_id: Column, part: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(capture_id.cast("string"), F.lit("null")), F.lit(f":{part}>"))


def record(headers: dict[str, Column | str], block: Column) -> Column:
    """One record without its closing line ends; headers whose value is NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(CRLF))
             for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(CRLF + CRLF))
    return F.concat(F.lit("WARC/1.0" + CRLF), *[F.coalesce(line, F.lit("")) for line in lines], length, block)


def write_captures(captures: DataFrame, path: str, capture_id: str = "page_id", uri: str = "url", payload: str = "html") -> None:
    """Write three records per capture as gzip-compressed archives under ``path``.

    Of captures with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the largest id
    is the response and the others are revisits.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = captures.select(F.col(capture_id).alias("id"), F.regexp_replace(F.col(uri), r"[\r\n]", "%0A").alias("uri"),
                           body.alias("body"), F.sha1(body).alias("digest"), F.octet_length(body).alias("bytes"))
    repeated = stored(rows.filter(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"), "payloads")
    rows = rows.join(repeated, "digest", "left").withColumn("revisit", F.coalesce(F.col("original") != F.col("id"), F.lit(False)))

    response_id = record_id(F.col("id"), "response")
    common = {"WARC-Target-URI": F.col("uri"), "WARC-Date": "1970-01-01T00:00:00Z"}
    host = F.coalesce(F.parse_url(F.when(F.col("uri").rlike(r"^https?://[\w.:-]+(/[\w./-]*)?$"), F.col("uri")), F.lit("HOST")), F.lit(""))
    request = record({"WARC-Type": "request", "WARC-Record-ID": record_id(F.col("id"), "request"),
                      "WARC-Concurrent-To": response_id, **common, "Content-Type": "application/http; msgtype=request"},
                     F.concat(F.lit("GET / HTTP/1.1" + CRLF + "Host: "), host, F.lit(CRLF + CRLF)))
    response = record({"WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"), "WARC-Record-ID": response_id, **common,
                       "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                       "WARC-Refers-To": F.when(F.col("revisit"), record_id(F.col("original"), "response")),
                       "WARC-Profile": F.when(F.col("revisit"), "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
                       "Content-Type": "application/http; msgtype=response"},
                      F.concat(F.lit("HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF + CRLF),
                               F.when(F.col("revisit"), "").otherwise(F.col("body"))))
    metadata = record({"WARC-Type": "metadata", "WARC-Record-ID": record_id(F.col("id"), "metadata"),
                       "WARC-Concurrent-To": response_id, **common, "Content-Type": "application/warc-fields"},
                      F.concat(F.lit("payload-bytes: "), F.col("bytes").cast("string"), F.lit(CRLF)))
    above = -1
    for most, count in FILE_SIZES:
        sized = rows.filter((F.col("bytes") > above) & (F.col("bytes") <= most))
        (sized.select(F.explode(F.array(request, response, metadata)).alias("value")).write.mode("append")
         .option("lineSep", CRLF + CRLF).option("compression", "gzip").option("maxRecordsPerFile", 3 * count).text(path))
        above = most


def parse_archive(file: io.BufferedIOBase) -> Iterable[dict]:
    """The records of one archive in order; blocks are found by their stated length."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = file.read(int(headers["content-length"]))
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield {"record_id": headers["warc-record-id"], "record_type": headers["warc-type"],
               "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
               "target_uri": headers.get("warc-target-uri") or None,
               "payload_digest": headers.get("warc-payload-digest"), "payload": block}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives under ``path``."""
    schema = pa.schema([(f.split()[0], pa.binary() if f.split()[1] == "binary" else pa.string()) for f in RECORD_SCHEMA.split(", ")])

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse_archive(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    rows.append(row)
                    size += len(row["payload"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(unpack, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the structs ``request``, ``response`` and ``metadata``.

    Requests and metadata name their response as concurrent; the three meet in one shuffle.
    """
    part = F.when(F.col("record_type") == "revisit", "response").otherwise(F.col("record_type"))
    content = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    captures = (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("transaction"))
                .agg(*[F.min(F.when(part == name, content)).alias(name) for name in ("request", "response", "metadata")]))
    return captures.withColumn("capture_id", capture_of(F.col("transaction"))).drop("transaction")


def capture_of(identifier: Column) -> Column:
    """The capture id inside a record identifier."""
    return F.regexp_extract(identifier, "^<urn:capture:(.*):[a-z]+>$", 1)
