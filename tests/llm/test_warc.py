"""Pages through archives and back. All pages and records are made up for the test."""

import base64
import gzip
import hashlib

from plantpulse.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, digest string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_come_back_whole(spark, tmp_path):
    quoting = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = [None, "", "same", "same", "ü€😀\r\n", "\r\n\r\n", quoting, "\r\n\r\n\r\n" * 3 + "\n", "long " * 200000, "same", quoting + "x", "\x00\x1f"]
    rows = [(i, f"http://a.example/{i}\n?q=ü" if i % 5 else None, html, "mine", None) for i, html in enumerate(bodies)]
    rows += [rows[4], (None, None, "lone", None, None), (3, "http://b.example/", "other html of page 3", None, None)]
    rows += [(100 + i, "http://c.example", "copy", None, None) for i in range(200)]
    path = str(tmp_path / "archives")
    warc.write_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), path)
    records = warc.read_records(spark, path)
    assert records.count() == 3 * len(rows)

    captures = warc.assemble_captures(records).collect()
    assert sum(len(c["responses"]) for c in captures) == len(rows) and not any(c["others"] for c in captures)
    latest = {}
    for page, _, html, *_ in rows:
        latest[html or ""] = max(latest.get(html or "", -1), -1 if page is None else page)
    expected = sorted((str(page), "response" if latest[html or ""] in (page, -1) else "revisit", len((html or "").encode()), digest(html))
                      for page, _, html, *_ in rows)
    found = []
    for c in captures:
        assert len(c["requests"]) == len(c["responses"]) == len(c["metadata"])
        page = bytes(c["metadata"][0]["payload"]).decode().removeprefix("page-id: ") or "None"
        for r in c["responses"]:
            found.append((page, r["type"], r["payload_bytes"], r["payload_digest"]))
            assert r["type"] == "revisit" or digest(bytes(r["payload"]).decode()) == r["payload_digest"]
            assert (r["refers_to"] is None) == (r["type"] == "response")
    assert sorted(found) == expected


def record(kind, name, near=None, body=b"x"):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", f"Content-length:{len(body)}"]
    return "\r\n".join(lines + ([f"warc-concurrent-to: {near}"] if near else [])).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def test_records_are_joined_whichever_names_the_other(spark, tmp_path):
    stored = [record("warcinfo", "i"), record("request", "q1"), record("response", "r1", "q1"), record("metadata", "m1", "r1"),
              record("response", "r2"), record("request", "q2", "r2"), record("revisit", "v", "q3"), record("request", "q3", "v"),
              record("metadata", "m4", "lost", b"")]
    # Each record is compressed by itself, as crawlers do; the last one is cut off.
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, stored)) + gzip.compress(record("request", "cut")[:-6]))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b""))
    found = warc.assemble_captures(warc.read_records(spark, str(tmp_path)).select("record_id", "type", "concurrent_to")).collect()
    groups = sorted(sorted(r["record_id"] for part in c[1:] for r in part) for c in found)
    assert groups == [["i"], ["m1", "q1", "r1"], ["m4"], ["q2", "r2"], ["q3", "v"]]


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write_pages(spark.createDataFrame([], SCHEMA), path)
    assert warc.assemble_captures(warc.read_records(spark, path)).count() == 0
