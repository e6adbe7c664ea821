"""Write web pages to WARC archives, read archives, and put the records of each capture together.

A capture has a request, a response and a metadata record; the first and last name the response as
concurrent. Where several captures have equal payloads, the first stays a response and the others
become revisits that refer to it. Archives are gzip files written and read by Spark's own text
source, so they can lie in any storage it knows. A gzip file is read in order by one task as a
stream, record by record, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.sources.scratch import Scratch

VERSION = "WARC/1.1\r\n"
#: Records end with two empty lines.
END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Copies of the list of repeated payloads, over which the pages with equal payloads are dealt.
SALTS = 16
RECORD = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string,"
    " payload_digest string, payload_bytes long, payload string"
)


def _base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text as 32 base32 characters, from four groups of 40 bits."""
    digest = F.sha1(text)
    groups = F.array(*[F.conv(F.substring(digest, 1 + 10 * g, 10), 16, 10).cast("long") for g in range(4)])
    characters = F.split(F.lit(BASE32), "")

    def spell(group: Column) -> Column:
        return F.concat(*[characters[F.shiftright(group, 35 - 5 * i).bitwiseAND(31).cast("int")] for i in range(8)])

    return F.array_join(F.transform(groups, spell), "")


def _record(kind: str, identity: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    head = [F.lit(f"{VERSION}WARC-Type: {kind}\r\nWARC-Record-ID: "), identity]
    for name, value in headers:
        head += [F.lit(f"\r\n{name}: "), value]
    length = F.octet_length(block).cast("string")
    return F.concat(*head, F.lit("\r\nContent-Length: "), length, F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, captured: str = "2026-01-01T00:00:00Z") -> None:
    """Write (page_id, url, html) as WARC files to the new folder `path`.

    NULL html is an empty payload and NULL url an empty address. Of equal payloads of at least
    `least_bytes`, that of the smallest page_id becomes the response. Every row is a capture of its own,
    also where its page_id is NULL or repeated: record names hold a random part beside the page_id. It is
    stored with the pages first, so that revisits name the response that is written.
    """
    pages = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    scratch = Scratch(pages.sparkSession, "captures")
    capture = F.concat_ws(":", F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.uuid())
    pages = scratch.keep(pages.withColumns({"digest": _base32_sha1(F.col("html")), "capture": capture}), "pages")
    repeated = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
    earliest = F.min(F.struct(F.col("page_id").isNull(), "page_id", "capture"))["capture"]
    repeated = repeated.agg(earliest.alias("first_capture"), F.count("*").alias("n")).where("n > 1").drop("n")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    pages = pages.withColumn("salt", F.pmod(F.xxhash64("capture"), F.lit(SALTS)))
    pages = pages.join(repeated.withColumn("salt", salts), ["digest", "salt"], "left")

    def name(capture: str, part: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(capture), F.lit(f":{part}>"))

    about = [("WARC-Date", F.lit(captured)), ("WARC-Target-URI", F.col("url"))]
    concurrent = [*about, ("WARC-Concurrent-To", name("capture", "response"))]
    digest = [*about, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))]
    origin = [("WARC-Refers-To", name("first_capture", "response")), ("WARC-Profile", F.lit(PROFILE))]
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit("\r\n\r\n"),
    )
    request = F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1\r\n\r\n"))
    response = _record("response", name("capture", "response"), digest, F.concat(http, "html"))
    revisit = _record("revisit", name("capture", "response"), [*digest, *origin], http)
    records = [
        _record("request", name("capture", "request"), concurrent, request),
        F.when(F.col("first_capture") != F.col("capture"), revisit).otherwise(response),
        _record("metadata", name("capture", "metadata"), concurrent, F.concat(F.lit("via: "), "url", F.lit("\r\n"))),
    ]
    joined = pages.select(F.concat_ws(END, *records).alias("value"))
    joined.write.option("lineSep", END).option("compression", "gzip").text(path)
    scratch.remove()


def record_fields(headers: dict[str, str], block: bytes) -> dict[str, object]:
    """The columns of one record."""
    kind = headers.get("warc-type")
    fields = {
        "record_type": kind,
        "record_id": headers.get("warc-record-id"),
        "concurrent_to": headers.get("warc-concurrent-to"),
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    if kind in ("response", "revisit"):
        http, _, payload = block.partition(b"\r\n\r\n")
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            fields |= {"payload": payload.decode("utf-8", "replace"), "payload_digest": digest, "payload_bytes": len(payload)}
        else:  # the length that the server gave is that of the payload left out
            sizes = [x.split(b":")[1] for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")]
            fields["payload_bytes"] = int(sizes[0]) if sizes else None
    return fields


class RecordReader:
    """Takes an archive in pieces and gives out whole records, each by its own stated length."""

    def __init__(self):
        self.held = bytearray()
        self.needed = 0

    def add(self, piece: bytes) -> Iterator[dict[str, object]]:
        self.held += piece
        while len(self.held) >= max(self.needed, 1):
            head = self.held.find(b"\r\n\r\n")
            if head < 0:
                break
            headers = {}
            for line in bytes(self.held[:head]).split(b"\r\n"):
                name, _, value = line.partition(b":")
                headers[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
            length = int(headers.get("content-length") or 0)
            self.needed = head + 4 + length + len(END)
            if len(self.held) < self.needed:
                break
            yield record_fields(headers, bytes(self.held[head + 4 : head + 4 + length]))
            del self.held[: self.needed]
            self.needed = 0


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the gzipped WARC files in `path`.

    Spark cuts the files at double line ends, many of which lie within records; the stated lengths
    tell where records really end. A record cut off at the end of its file is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split(" ")[0] for part in RECORD.split(", ")]
        types = [pa.int64() if part.endswith("long") else pa.string() for part in RECORD.split(", ")]
        reader = file = None
        for batch in batches:
            rows = []
            for piece, source in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                if source != file:
                    reader, file = RecordReader(), source
                rows += reader.add(piece + END.encode())
            yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types)], names)

    pieces = spark.read.option("lineSep", END).text(path).select("value", F.col("_metadata.file_path").alias("file"))
    return pieces.mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit with the request and metadata beside it.

    Records belong together by the identifier that they are concurrent to. Captures without a
    response or revisit are left out; a missing request or metadata record is NULL.
    """
    main = F.col("record_type").isin("response", "revisit")
    keyed = records.withColumn("capture", F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to")))
    fields = [c for c in records.columns if c != "concurrent_to"]
    first = [F.first(F.when(main, F.col(c)), True).alias(c) for c in fields]
    beside = [
        F.first(F.when(F.col("record_type") == kind, F.col("record_id")), True).alias(f"{kind}_id")
        for kind in ("request", "metadata")
    ]
    grouped = keyed.groupBy("capture").agg(*first, *beside).where("record_type IS NOT NULL")
    return grouped.select(
        "capture",
        F.struct(*fields).alias("response"),
        F.when(F.col("request_id").isNotNull(), F.struct(F.col("request_id").alias("record_id"))).alias("request"),
        F.when(F.col("metadata_id").isNotNull(), F.struct(F.col("metadata_id").alias("record_id"))).alias("metadata"),
    )


def page_of(identity: Column) -> Column:
    """The page_id in the name of a capture's record."""
    return F.regexp_extract(identity, r"^<urn:capture:(-?\d+):", 1).try_cast("long")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as archives to a new folder, and list the captures read back from it."""
    write_archives(pages, folder)
    captures = assemble_captures(read_archives(pages.sparkSession, folder))
    return captures.select(
        page_of(F.col("capture")).alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        page_of(F.col("response.refers_to")).alias("refers_to"),
    )
