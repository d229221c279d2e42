"""Web archives (WARC 1.1) of pages, and one index over all their captures.

Spark's text writer writes the archives, one gzip file for each task: a record is a
row, and the two line ends after it are the row separator. A page whose payload
equals that of a page with a higher id becomes a `revisit` record without payload
that refers to the highest one; payloads below LEAST_SHARED bytes are kept each.

Archives are read a record at a time, by the lengths in the records, so a payload
may hold anything, also other archives. The captures of every archive are sorted
into runs, which are merged by URL key and capture time (see `runs`).

Defined cases: a NULL page is empty. A NULL URL leaves the record without one. Rows
that share the highest id of a payload all stay responses, and so do all rows of a
payload without any id. Columns other than page_id, url, html and captured aren't
used. A damaged archive raises an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha1
from urllib.parse import unquote_plus, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.llm.runs import Order, ranked
from gridload.sources.tables import checkpointed, new_store_root

LEAST_SHARED = 1000
VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
CAPTURE = "url_key string, captured string, page_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, archive string, place long"
HISTORY = Order(["url_key", "captured", "page_id"])


def archive_records(pages: DataFrame) -> DataFrame:
    """One record per page as text, without the line ends after it. Capture times
    come from a timestamp column `captured`, or are the time of writing."""
    captured = F.col("captured") if "captured" in pages.columns else F.current_timestamp()
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), captured.alias("captured"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    shared = checkpointed(
        keyed.where(F.octet_length("html") >= LEAST_SHARED).groupBy(F.col("digest").alias("shared"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    )
    again = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    utc = F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, "html"))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.url_encode(F.col(page).cast("string")), F.lit(">"))

    safe = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), " ", "%20")
    head = F.concat_ws(
        "\r\n",
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.coalesce(name("page_id"), F.lit("<urn:page:>"))),
        field("WARC-Date", utc),
        field("WARC-Target-URI", safe),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, field("WARC-Refers-To", name("original"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block)),
    )
    return keyed.join(shared, F.col("digest") == F.col("shared"), "left").select(F.concat(F.lit(VERSION), head, F.lit(END), block).alias("record"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the pages as archives into a new folder."""
    archive_records(pages).write.option("lineSep", END).option("compression", "gzip").text(path)


def url_key(url: str | None) -> str | None:
    """Sort key of a URL: host names from the top domain down, without `www`, port
    80 or 443, fragment and scheme, in lower case; then path and query."""
    if url is None:
        return None
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    host = ",".join(reversed(re.sub(r"^www\d*\.", "", host).split(".")))
    port = f":{port}" if port not in (None, 80, 443) else ""
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def captures(archives: Iterable[tuple[str, bytes]]) -> Iterator[tuple]:
    """One index entry per record of archives that come in pieces: what lay between
    the starts of two records, or of texts that look like one."""
    start = (END + VERSION).encode()
    name, held, place = None, b"", 0
    for archive, piece in archives:
        if archive == name:
            held = held + start + piece if held else piece
        elif held:
            raise ValueError(f"archive {name} ends within a record")
        else:
            name, held, place = archive, piece.removeprefix(VERSION.encode()), 0
        while held:
            head, _, rest = held.partition(END.encode())
            fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n"))
            length = int(fields["Content-Length"])
            if len(rest) < length:
                break
            http, _, payload = rest[:length].partition(END.encode())
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
            if fields["WARC-Type"] == "response" and (len(payload), sha1(payload).hexdigest()) != (size, digest):
                raise ValueError(f"record {place} of archive {name} is damaged")
            ids = [unquote_plus(fields[f][len("<urn:page:"):-1]) or None if f in fields else None for f in ("WARC-Record-ID", "WARC-Refers-To")]
            yield url_key(fields.get("WARC-Target-URI")), fields.get("WARC-Date"), ids[0], fields["WARC-Type"], ids[1], size, digest, name, place
            place += 1
            held = rest[length:].removeprefix(start) if rest[length:] != END.encode() else b""
    if held:
        raise ValueError(f"archive {name} ends within a record")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives in a folder, as they come."""
    pieces = spark.read.option("lineSep", END + VERSION).text(path).select(F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("piece"))
    names = [f.split()[0] for f in CAPTURE.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for capture in captures((a.as_py(), p.as_py()) for b in batches for a, p in zip(b.column("archive"), b.column("piece"))):
            rows.append(capture)
            if len(rows) == 10_000:
                yield packed(rows)
                rows = []
        yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64() if f in ("payload_bytes", "place") else pa.string() for f in names]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    return pieces.mapInArrow(read, CAPTURE)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives in a folder with their rank by URL key, time
    and page: each URL's history is one stretch of ranks."""
    return ranked(read_captures(spark, path), HISTORY)


def archive_report(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in the shared folder and list the captures that
    are read back."""
    path = new_store_root(pages.sparkSession, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return capture_index(pages.sparkSession, path).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"),
        "url_key", "captured", F.col("rank").alias("place")
    )
