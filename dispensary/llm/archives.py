"""Web archives: writing pages as WARC files, and reading damaged files back."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.session import fresh_folder

#: Payloads from this size on are stored once; later copies refer to it.
REVISIT_BYTES = 1000
#: Bytes in a file, beside one record more at most; readers take whole files.
FILE_BYTES = 64 << 20
END = b"\r\n\r\n"
_NEXT = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_MEMBER = re.compile(rb"\x1f\x8b\x08")
_ID = re.compile(r"<urn:x-page:(-?\d+)>")

RECORDS = (
    "archive string, offset bigint, length bigint, record_type string, page_id bigint, url string, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, payload binary, fault string"
)


def file_numbers(sizes: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Deal a task's records, in order, into files of ``FILE_BYTES`` and at most one record more."""
    written = 0
    for batch in sizes:
        before = written + batch.cumsum() - batch
        written += int(batch.sum())
        yield (before // FILE_BYTES).astype("int32")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one WARC record a page to files below ``folder``, with Spark's own text writer.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the largest id is
    stored as a response and the others as revisits that refer to it; shorter payloads are all
    responses.  A null page has an empty payload; a null address leaves its line out; a page
    without an id gets a record without one.  Of repeated rows each is a record.  An empty table
    gives a folder without records.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(url_col, r"\s", "%20").alias("url"), html.alias("html"), F.sha1(html).alias("digest")
    )
    large = F.octet_length("html") >= REVISIT_BYTES
    # The payloads with copies are written first: Spark then knows their size, and shuffles the
    # pages only if there are too many to broadcast. The struct as key makes Spark exchange them
    # once more in that case, so that it can split a payload that a large share of all pages has.
    spark, copied = pages.sparkSession, fresh_folder(pages.sparkSession, "copied-payloads")
    (
        rows.where(large).groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("copies"))
        .where("copies > 1").select(F.struct("digest").alias("payload"), "response").write.parquet(copied)
    )
    joined = rows.join(spark.read.parquet(copied), F.struct("digest") == F.col("payload"), "left")
    revisit = F.coalesce(F.col("response") != F.col("id"), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    page = lambda c: F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.octet_length("html").cast("string")),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", page("response")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    # A record ends with two line ends, which the writer adds as its line separator.
    number = F.pandas_udf(file_numbers, "int")
    files = joined.select(record.alias("record")).withColumn("file", number(F.octet_length("record").cast("bigint")))
    files.write.partitionBy("file").option("lineSep", END.decode()).text(folder)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes, at: int) -> tuple[int, dict]:
    """The record that starts at a version line: where it ends, and what it holds.

    Raises ValueError if a length, the closing line ends or the payload's digest are wrong.
    """
    if not data.startswith(b"WARC/1.", at):
        raise ValueError("no version line")
    body = data.find(END, at) + len(END)
    if body < len(END):
        raise ValueError("header without end")
    head = _fields(data[at:body])
    if not head.get("content-length", "").isdigit():
        raise ValueError("no length")
    end = body + int(head["content-length"])
    if data[end : end + len(END)] != END:
        raise ValueError("no record end where the length says")
    payload, size = data[body:end], None
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(END)
        size = _fields(http).get("content-length")
    digest, kind = hashlib.sha1(payload).hexdigest(), head.get("warc-type")
    stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":  # the payload is elsewhere
        digest, size = stated, int(size) if size and size.isdigit() else None
    else:
        size = len(payload)
        if len(stated) == len(digest) and stated.lower() != digest:
            raise ValueError("payload does not match its digest")
    number = lambda name: int(m[1]) if (m := _ID.fullmatch(head.get(name, ""))) else None
    return end + len(END), {
        "record_type": kind, "page_id": number("warc-record-id"), "url": head.get("warc-target-uri"), "payload_bytes": size,
        "payload_digest": digest, "refers_to": number("warc-refers-to"), "payload": payload,
    }


def unpacked(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The content of the compressed member at a position, where it ends, and its fault.

    Of a damaged member, the content is what comes before the fault, and the end is the fault's place.
    """
    unpack, rest = zlib.decompressobj(31), memoryview(data)[at:]
    try:
        plain = unpack.decompress(rest)
        return plain, len(data) - len(unpack.unused_data), None if unpack.eof else "member without end"
    except zlib.error as error:
        fault = f"damaged member: {error}"
    # A call that fails gives nothing, so the parts before the fault are read again, ever smaller ones.
    unpack, parts, done = zlib.decompressobj(31), [], 0
    for size in (1 << 16, 1 << 8, 1):
        while True:
            before = unpack.copy()
            try:
                parts.append(unpack.decompress(rest[done : done + size]))
            except zlib.error:
                unpack = before
                break
            done += size
    return b"".join(parts), at + done, fault


def _member(data: bytes, at: int) -> tuple[int, list[dict], str | None]:
    """What the compressed member, or the one plain record, at a position holds, where it ends, and its fault.

    Raises ValueError if that is no sound record at all.
    """
    if not data.startswith(b"\x1f\x8b", at):
        end, record = parse_record(data, at)
        return end, [record], None
    plain, end, fault = unpacked(data, at)
    rows = list(salvage(plain)) if plain.startswith(b"WARC/1.") or not fault else []
    if all(r["record_type"] == "gap" for r in rows) and (rows or fault):
        raise ValueError(fault or rows[0]["fault"])
    return end, rows, fault


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive, and the byte gaps between them.

    After a failed check the reader looks for the next version line or compressed member that
    passes all checks and goes on there.  What it skipped is one row of type ``gap`` with the
    first fault.  A compressed member is salvaged in the same way, up to where it can be unpacked:
    its records have the member's offset and length, and a gap among them has the member's
    offset and its own unpacked length.  A gap of no length says that only a member's end is missing.
    """
    at, gap, fault = 0, None, None
    while at < len(data):
        try:
            end, rows, broken = _member(data, at)
        except ValueError as error:
            if gap is None:
                gap, fault = at, str(error)
            later = _NEXT.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield {"record_type": "gap", "offset": gap, "length": at - gap, "fault": fault}
            gap = None
        for row in rows:
            yield row | {"offset": at, "length": row["length"] if row["record_type"] == "gap" else end - at}
        if broken:
            # The next member may begin before the fault shows, as a cut-off one runs on into it.
            gap, fault = end, broken
            later = min((m.start() for m in (_MEMBER.search(data, at + 1), _NEXT.search(data, end)) if m), default=len(data))
            gap, end = min(gap, later), later
        at = end
    if gap is not None:
        yield {"record_type": "gap", "offset": gap, "length": at - gap, "fault": fault}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read every record of the archives in ``folder``, plain or compressed, sound or damaged.

    One row a record, and one of type ``gap`` for each stretch of bytes that no record could be
    read from, with ``offset``, ``length`` and ``fault``.  Without ``payloads`` that column is null.
    An empty file gives no rows.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for path, data in zip(batch["path"], batch["content"]):
                rows = [r | {"archive": path, "payload": r.get("payload") if payloads else None} for r in salvage(bytes(data))]
                found = pd.DataFrame(rows, columns=names, dtype=object)
                whole = ["offset", "length", "page_id", "payload_bytes", "refers_to"]
                yield found.astype({c: "Int64" for c in whole})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", "content").mapInPandas(parse, RECORDS)
