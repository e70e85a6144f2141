"""Web archives without repeated payloads: WARC records written and read by Spark.

Only headers (id, payload digest, payload length) are shuffled to find repeats. The first capture of
a payload is written as a ``response`` record, each later one as a ``revisit`` that refers to it.
Archives are gzip files of WARC 1.1 records on any storage that Spark reaches.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
_RECORD = "record_id string, record_type string, capture_id long, target_uri string, payload_digest string, refers_to string, payload binary"


def base32_digest(hex_digest: Column) -> Column:
    """A SHA-1 digest in upper-case base32, from its hexadecimal form: 8 signs per 10 digits."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(capture_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("|", capture_id.cast("string"), digest))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """The captures that repeat an earlier payload: ``capture_id``, ``payload_digest``, ``original_id``.

    Payloads are equal when digest and length agree; the smallest id is the original. Payloads under
    ``least_bytes`` are never resolved.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    headers = pages.select(F.col(id_col).cast("long").alias("capture_id"), F.octet_length(payload).alias("payload_bytes"),
                           F.sha1(payload).alias("payload_digest")).where(F.col("payload_bytes") >= least_bytes)
    originals = headers.groupBy("payload_digest", "payload_bytes").agg(F.min("capture_id").alias("original_id"))
    return (headers.join(originals, ["payload_digest", "payload_bytes"]).where(F.col("capture_id") != F.col("original_id"))
            .select("capture_id", "payload_digest", "original_id").distinct())


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Write one WARC record per row under ``path``, repeated payloads as revisits.

    A null page has an empty payload and a null address no target header; line breaks in an address
    are percent-encoded. Rows that repeat both id and payload are each written as responses. Other
    columns are ignored. An empty table gives an archive folder without records.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    captures = pages.select(F.col(id_col).cast("long").alias("capture_id"), F.col(url_col).alias("address"),
                            payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    revisits = resolve_revisits(pages, id_col, html_col, least_bytes)
    rows = captures.join(revisits, ["capture_id", "payload_digest"], "left")
    again = F.col("original_id").isNotNull()
    clean = F.regexp_replace(F.regexp_replace("address", "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        line("WARC-Record-ID", _record_id(F.col("capture_id"), F.col("payload_digest"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", clean), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_digest(F.col("payload_digest")))),
        F.when(again, F.concat(line("WARC-Profile", F.lit(PROFILE)),
                               line("WARC-Refers-To", _record_id(F.col("original_id"), F.col("payload_digest"))))).otherwise(""),
        F.coalesce(line("Capture-ID", F.col("capture_id").cast("string")), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n\r\n"))
    # The text writer puts its line separator after each value, which is just how a record ends.
    (rows.withColumn("block", block).select(F.concat(header, "block").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def parse_archive(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one uncompressed archive stream, read one after the other."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not a WARC record: {line[:60]!r}")
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError("the archive ends within a record")
        yield {
            "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "capture_id": int(fields["capture-id"]) if "capture-id" in fields else None,
            "target_uri": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": fields.get("warc-refers-to"), "payload": block.partition(b"\r\n\r\n")[2],
        }


def read_archives(spark: SparkSession, path: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """The records of all archives under ``path`` with their headers and payloads.

    A revisit has an empty payload; ``refers_to`` names the record that holds it.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("capture_id", pa.int64()),
                        ("target_uri", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                        ("payload", pa.binary())])

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in parse_archive(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    rows.append(record)
                    held += len(record["payload"])
                    if held >= batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, _RECORD)
