"""Web archives: an exact round trip, and recovery of records from damaged files."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import os
import random
import re

from dispensary.llm.archives import FILE_BYTES, read_archives, salvage, write_archives


def record(page: int, payload: bytes) -> bytes:
    http = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:{page}>\r\n"
    head += f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}\r\n"
    head += f"Content-Type: application/http\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def test_round_trip(spark, tmp_path):
    big, tricky = "é" * 600, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\nb" * 30
    html = {1: big, 2: big, 3: big, 4: "small", 5: "small", 6: None, 7: "", 8: tricky, 9: "x" * 999, 10: "x" * 999, 11: "y" * 3_000_000}
    rows = [(i, None if i == 4 else f"http://example.org/a b\n{i}", h, 0) for i, h in html.items()]
    pages = spark.createDataFrame([*rows, (None, "u", "no id", 1)], "page_id bigint, url string, html string, digest int")
    folder = str(tmp_path / "archives")
    write_archives(pages, folder)
    got = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert set(got) == {*html, None} and all(r.fault is None for r in got.values())
    for i, text in html.items():
        payload, r = (text or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if i in (1, 2) else ("response", None))
        assert bytes(r.payload) == (b"" if i in (1, 2) else payload)


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "none")
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


def test_files_are_bounded_by_bytes(spark, tmp_path):
    folder = str(tmp_path / "sized")
    pages = spark.range(0, 90, 1, 1).selectExpr("id AS page_id", "'u' AS url", "repeat(char(97 + id % 26), 3000000) || id AS html")
    write_archives(pages.unionByName(pages.limit(1)), folder)
    sizes = [f.stat().st_size for f in (tmp_path / "sized").rglob("part-*")]
    assert 4 <= sum(s > 3_100_000 for s in sizes) <= 6 and max(sizes) < FILE_BYTES + 3_100_000
    got = read_archives(spark, folder, payloads=False)
    assert got.where("payload_bytes >= 3000000").count() == 91 and got.where("record_type = 'revisit'").count() == 0


def test_dates_are_utc(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        write_archives(spark.createDataFrame([(1, "u", "x")], "page_id bigint, url string, html string"), str(tmp_path / "dated"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = b"".join(f.read_bytes() for f in (tmp_path / "dated").rglob("part-*")).decode()
    date = dt.datetime.fromisoformat(re.search(r"WARC-Date: (\S+)", text)[1])
    assert abs(dt.datetime.now(dt.timezone.utc) - date) < dt.timedelta(minutes=5)


def test_sound_records_of_a_damaged_member():
    """Damage made up for the test, in a file that is compressed as a whole."""
    rng = random.Random(3)
    parts = [record(i, rng.randbytes(3000)) for i in range(60)]
    ids = lambda data: [r["page_id"] for r in salvage(data) if r["record_type"] == "response"]
    gaps = lambda data: [r for r in salvage(data) if r["record_type"] == "gap"]
    spoilt = bytearray(parts[7])
    spoilt[-40] ^= 1
    whole = gzip.compress(b"".join(parts[:7]) + bytes(spoilt) + b"".join(parts[8:]))
    assert ids(whole) == [i for i in range(60) if i != 7] and [g["length"] for g in gaps(whole)] == [len(parts[7])]
    packed, last = gzip.compress(b"".join(parts)), gzip.compress(record(99, b"last"))
    cut = ids(packed[: len(packed) // 2])
    assert cut == list(range(len(cut))) and len(cut) >= 28
    assert ids(packed[: len(packed) // 2] + last)[-1] == 99 and len(ids(packed[: len(packed) // 2] + last)) >= 29
    wrong_sum = packed[:-8] + b"\0" * 8
    assert ids(wrong_sum + last) == [*range(60), 99] and gaps(wrong_sum + last)
    stored = gzip.compress(b"".join(parts), 0)  # the records stand in it as they are
    assert ids(stored[:90_000]) == list(range(len(ids(stored[:90_000])))) and len(ids(stored[:90_000])) >= 25


def test_damaged_archives_are_salvaged(spark, tmp_path):
    """Damage made up for the test: flipped bytes, lost bytes, and noise between records."""
    parts = [record(i, f"page {i} ".encode() * 40) for i in range(6)]
    spoilt = bytearray(parts[1])
    spoilt[-40] ^= 1  # digest no longer matches
    plain = parts[0] + bytes(spoilt) + parts[2] + b"noise \x1f\x8b\x08" + parts[3] + parts[4][:-90] + parts[5]
    rows = list(salvage(plain))
    assert [r.get("page_id") for r in rows] == [0, None, 2, None, 3, None, 5]
    assert sum(r["length"] for r in rows) == len(plain)
    assert [r["offset"] for r in rows] == [sum(x["length"] for x in rows[:k]) for k in range(len(rows))]
    members = [gzip.compress(p) for p in parts]
    broken = bytearray(members[2])
    broken[len(broken) // 2] ^= 255
    packed = members[0] + members[1] + bytes(broken) + members[3] + members[4][:-5]
    rows = list(salvage(packed))
    assert [r.get("page_id") for r in rows] == [0, 1, None, 3, 4, None] and rows[-1]["fault"] == "member without end"
    (tmp_path / "mixed").mkdir()
    for name, data in {"a.warc": plain, "b.warc.gz": packed, "empty.warc": b"", "noise.warc": os.urandom(5000)}.items():
        (tmp_path / "mixed" / name).write_bytes(data)
    got = read_archives(spark, str(tmp_path / "mixed"), payloads=False)
    assert got.where("record_type = 'response'").count() == 8
    assert got.where("record_type = 'gap' AND fault IS NOT NULL").count() == 6
