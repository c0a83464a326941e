"""Archives: exact round trips, revisits, and what is saved from damaged files."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from onhand.llm.warc import archive_round_trip, read_warc, salvage, write_warc
from onhand.sources.tables import read_table

PAGES = "page_id long, url string, html string, status int"


def _record(n: int, body: bytes) -> bytes:
    head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{n}>\r\n"
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(body).hexdigest()}\r\n"
            f"Content-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n")
    return head.encode() + body + b"\r\n\r\n"


def test_pages_survive_the_round_trip(spark, scratch_dir):
    tricky = "WARC/1.1\r\nWARC-Type: response\r\n\r\n" + "ü\r\n\r\n" * 300
    rows = [(1, "http://a/", "<p>small"), (2, None, "<p>small"), (3, "u", None), (4, "u", ""),
            (5, "u\r\nX: y", tricky), (6, "u", "z" * 1000), (7, "u", "z" * 1000),
            (7, "u", "z" * 1000), (8, "u", "z" * 999), (9, "u", "z" * 999), (None, "u", "z" * 1000)]
    pages = spark.createDataFrame([(*r, 200) for r in rows], PAGES).repartition(3)
    write_warc(pages, f"{scratch_dir}/warc", records_per_file=2)
    back = read_warc(spark, f"{scratch_dir}/warc").collect()
    assert {r["record_type"] for r in back} == {"response", "revisit"}
    revisits = [r for r in back if r["record_type"] == "revisit"]
    assert [(r["record_id"], r["refers_to"]) for r in revisits] == [("<urn:page:6>", "<urn:page:7>")]
    got = sorted((r["record_id"], bytes(r["payload"]).decode()) for r in back if r not in revisits)
    assert got == sorted((f"<urn:page:{'' if i is None else i}>", h or "")
                         for i, _, h in rows if i != 6)


def test_urls_of_any_length(spark, scratch_dir):
    url = "data:text/html," + "x" * 100000 + "WARC/1.1"
    write_warc(spark.createDataFrame([(1, url, "<p>a", 200)], PAGES), f"{scratch_dir}/warc")
    assert [r["url"] for r in read_warc(spark, f"{scratch_dir}/warc").collect()] == [url]


def test_damage_is_skipped_and_logged():
    # Deliberately damaged archives, made up for the test.
    one, two, three = (_record(n, bytes([65 + n]) * 50) for n in range(3))
    broken = two.replace(b"B" * 50, b"B" * 49 + b"X")
    short = three[:-30]
    for data, sound, gaps in [
            (one + two + three, 3, []),
            (one + broken + three, 2, [(len(one), len(one + broken))]),
            (b"junk" + one + short, 1, [(0, 4), (4 + len(one), 4 + len(one + short))]),
            (short + one, 1, [(0, len(short))]), (b"", 0, []), (b"no archive", 0, [(0, 10)])]:
        found = list(salvage(data))
        assert sum(r[2] is not None for r in found) == sound
        assert [(r[0], r[1]) for r in found if r[2] is None] == gaps
    packed = [gzip.compress(r) for r in (one, two, three)]
    bad = packed[1][:20] + b"\0\0\0" + packed[1][23:]
    found = list(salvage(packed[0] + bad + packed[2] + one))
    assert [bytes(r[3])[:1] if r[2] else None for r in found] == [b"A", None, b"C", b"A"]


def test_archives_packed_as_a_whole():
    # The second archive is deliberately damaged, made up for the test.
    one, two, three = (_record(n, bytes([65 + n]) * 50) for n in range(3))
    for data, want in [(one + two + three, [b"A", b"B", b"C"]),
                       (one + two[:-30] + three, [b"A", None, b"C"])]:
        packed = gzip.compress(data)
        found = list(salvage(packed + one))
        assert [bytes(r[3])[:1] if r[2] else None for r in found] == [*want, b"A"]
        assert {r[:2] for r in found[:-1]} == {(0, len(packed))}


def test_damaged_files_through_spark(spark, scratch_dir):
    # A deliberately damaged archive, made up for the test.
    Path(scratch_dir, "a.warc").write_bytes(_record(1, b"x") + b"torn" + _record(2, b"y"))
    Path(scratch_dir, "b.warc.gz").write_bytes(gzip.compress(_record(3, b"z")))
    Path(scratch_dir, "c.warc").write_bytes(b"")
    rows = read_warc(spark, scratch_dir).collect()
    assert sorted(r["record_type"] for r in rows) == ["damaged"] + ["response"] * 3
    assert next(r["end"] - r["start"] for r in rows if r["record_type"] == "damaged") == 4


def test_report_on_the_corpus(spark, sf001):
    pages = {r["page_id"]: (r["html"] or "").encode()
             for r in read_table(spark, sf001, "pages").collect()}
    last = {}
    for i in sorted(pages):
        last[pages[i]] = i
    want = {(i, len(b), hashlib.sha1(b).hexdigest(),
             *(("response", None) if len(b) < 1000 or last[b] == i else ("revisit", last[b])))
            for i, b in pages.items()}
    assert set(map(tuple, archive_round_trip(spark, sf001).collect())) == want
