"""Store pages in web archives (WARC) and read them back whole.

The writer cuts long responses into segments, as archives do to bound the size of a record: the
first record keeps the response's headers, *continuation* records carry the rest and name it as
their origin. Pages whose content equals that of another page become *revisit* records that refer
to it. Bodies use the chunked transfer framing of HTTP.

The reader takes archives apart record by record. Only segments are shuffled: they are grouped by
their origin, put in order, checked against the total length, and the framing is taken off.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.storage import freeing_shuffles, passing
from offerlens.session import run_folder
from offerlens.sources.tables import read_table

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 10_000
END = b"\r\n\r\n"
GZIP = b"\x1f\x8b"
DATE = "2026-01-01T00:00:00Z"      # archives of the same pages are the same, byte for byte


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """HTTP chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Undo `chunked`; chunk extensions and trailers are dropped, a broken frame raises ValueError."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = line + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("chunk does not end where its size says")
        out.append(body[line + 2:at])
        at += 2


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _identifier(page: int, segment: int = 1) -> str:
    return f"<urn:page:{page}:{segment}>"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """WARC records, without their end, of pages ``page_id, url, html, digest, original``."""
    for batch in batches:
        for page, url, html, digest, original in zip(*(batch.column(i) for i in range(5)), strict=True):
            page, original, payload = page.as_py(), original.as_py(), (html.as_py() or "").encode()
            target = " ".join((url.as_py() or "").split())
            common = {"WARC-Date": DATE, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest.as_py()}"}
            head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            if original != page:
                block = head + b"Content-Length: %d\r\n\r\n" % len(payload)
                found = [_record({"WARC-Type": "revisit", "WARC-Record-ID": _identifier(page), **common,
                                  "WARC-Refers-To": _identifier(original)}, block)]
            else:
                block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
                first = {"WARC-Type": "response", "WARC-Record-ID": _identifier(page), **common}
                if len(parts) > 1:
                    first["WARC-Segment-Number"] = "1"
                found = [_record(first, parts[0])]
                for n, part in enumerate(parts[1:], 2):
                    more = {"WARC-Type": "continuation", "WARC-Record-ID": _identifier(page, n), "WARC-Date": DATE,
                            "WARC-Target-URI": target, "WARC-Segment-Origin-ID": _identifier(page),
                            "WARC-Segment-Number": str(n)}
                    if n == len(parts):
                        more["WARC-Segment-Total-Length"] = str(len(block))
                    found.append(_record(more, part))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [payload_digest((x.as_py() or "").encode()) for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string())], ["page_id", "digest"])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id, url, html`` to compressed WARC files in a new folder.

    Of pages with equal content, the one with the largest id is stored, the others refer to it. A
    null page is empty. Ids must be unique and not null. Further columns are ignored.
    """
    found = pages.select("page_id", "html").mapInArrow(_digests, "page_id long, digest string")
    with passing(found, "page-digests") as digests, freeing_shuffles(pages.sparkSession):
        originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"))
        content = pages.select("page_id", "url", "html").join(digests.join(originals, "digest"), "page_id").select(
            "page_id", "url", "html", "digest", "original")
        records = content.mapInArrow(_records, "record binary")
        # A text sink writes the bytes of a string as they are, and the end of a record as its line end.
        records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", END.decode()).option(
            "maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip")


def _parse(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with lower-case names, and block of each record of an archive."""
    at = 0
    while at < len(content):
        end = content.index(END, at)
        version, *lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + len(END)
        at = start + int(headers["content-length"])
        yield headers, content[start:at]
        at += len(END)


RECORD = ("record_id string, record_type string, target string, digest string, refers_to string, origin string, "
          "segment int, total long, block binary")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            content = content.as_py()
            for h, block in _parse(gzip.decompress(content) if content.startswith(GZIP) else content):
                number = h.get("warc-segment-number")
                record = h["warc-record-id"]
                rows.append((record, h["warc-type"], h.get("warc-target-uri"), h.get("warc-payload-digest"),
                             h.get("warc-refers-to"), h.get("warc-segment-origin-id", record if number else None),
                             int(number or 1), int(h.get("warc-segment-total-length", 0)) or None, block))
                size += len(block)
                if size > 4 << 20:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)


PAGE = ("record_id string, record_type string, target string, digest string, refers_to string, "
        "payload binary, payload_bytes long, complete boolean")


def _payload(block: bytes) -> tuple[bytes | None, int | None]:
    """Content of an HTTP response, and its length, which a response without content still names."""
    head, _, body = block.partition(END)
    headers = dict(x.lower().split(b":", 1) for x in head.split(b"\r\n")[1:] if b":" in x)
    if headers.get(b"transfer-encoding", b"").strip() == b"chunked":
        body = dechunked(body)
        return body, len(body)
    return body or None, int(headers.get(b"content-length", len(body)))


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages from records with their blocks in order; damaged ones are marked, not dropped."""
    for batch in batches:
        payloads, sizes, complete, digests = [], [], [], []
        for digest, blocks, last, total in zip(*(batch.column(i) for i in (3, 5, 6, 7)), strict=True):
            digest = digest.as_py()
            block = b"".join(blocks.as_py())
            try:
                whole = last.as_py() == len(blocks) and total.as_py() in (None, len(block)) and (
                    len(blocks) == 1 or total.is_valid)
                payload, size = _payload(block) if whole else (None, None)
            except ValueError:
                payload, size, whole = None, None, False
            if payload is not None:
                digest, announced = f"sha1:{payload_digest(payload)}", digest
                whole = announced in (None, digest)
            digests.append(digest)
            payloads.append(payload)
            sizes.append(size)
            complete.append(whole)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(digests, pa.string()), batch.column(4), pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), pa.array(complete)],
            [x.split()[0] for x in PAGE.split(", ")])


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The responses and revisits in a folder of archives, segments put together.

    ``payload`` is the content without transfer framing, null for revisits; ``payload_bytes`` its
    length and ``digest`` its own digest, for revisits the one announced. ``complete`` is false, and both are null, where segments are missing, their total length
    is not the one announced, or the framing is broken. It is also false where the content does not have
    the digest announced.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInArrow(_read, RECORD)
    kept = ("record_type", "target", "digest", "refers_to")
    whole = records.where("origin IS NULL").select(
        "record_id", *kept, F.array("block").alias("blocks"), F.lit(1).alias("last"), "total")
    parts = records.where("origin IS NOT NULL").groupBy("origin").agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in kept),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("segment").alias("last"), F.max("total").alias("total"))
    parts = parts.select(F.col("origin").alias("record_id"), *kept, F.col("parts.block").alias("blocks"), "last", "total")
    return whole.unionByName(parts).mapInArrow(_reassemble, PAGE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back, and report what each page's record holds."""
    archives = run_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    page = "cast(split({}, ':')[2] AS long)"
    return read_pages(spark, archives).selectExpr(
        page.format("record_id") + " AS page_id", "payload_bytes",
        "substring_index(digest, ':', -1) AS payload_digest", "record_type",
        page.format("refers_to") + " AS refers_to", "complete")
