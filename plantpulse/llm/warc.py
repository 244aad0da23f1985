"""Web archives: pages written as WARC records, and records joined into captures.

A capture is one exchange with a server. It is stored as several records: the request,
the response (or, where an earlier capture has the same payload, a revisit that names
it) and metadata. Each names another one of them in ``WARC-Concurrent-To``. Crawlers
differ in which record names which, so records belong together when such names link
them, directly or by way of others.

Archives are gzip files. Spark's text source reads each in one task as a sequence of
pieces, and the records are cut from the joined pieces by their stated length, so a
payload may hold anything. A task keeps one record in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.tables import connected_components, documents, staged
from plantpulse.session import work_dir

#: Stands after each record, and between a record's header and its block.
BREAK = "\r\n\r\n"
_RECORD = ("record_id string, type string, uri string, concurrent_to string, refers_to string, date string, "
           "payload_bytes long, payload_digest string, payload binary")


def _base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 of the SHA-1, four characters for every five hexadecimal ones."""
    sha = F.sha1(payload)
    digits = F.concat(*[F.lpad(F.conv(F.substring(sha, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record's text; headers whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit(BREAK), block)


def write_pages(pages: DataFrame, path: str) -> None:
    """Write a request, a response or revisit, and a metadata record for each row of
    ``page_id``, ``url`` and ``html`` to new archives in the folder ``path``.

    Among equal payloads the page with the largest ``page_id`` is the response, and
    the others revisit it. Null html is an empty payload; a null url leaves its header out."""
    keyed = pages.select(F.col("page_id").cast("string").alias("page"), "page_id", F.regexp_replace("url", r"[\t\r\n]", "").alias("uri"),
                         F.coalesce("html", F.lit("")).alias("payload"), _base32_sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    shared = keyed.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).filter("copies > 1")
    rows = keyed.join(shared.select("digest", "kept"), "digest", "left")
    again = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))

    name = lambda kind, page: F.concat(F.lit(f"<urn:capture:{kind}:"), F.coalesce(F.url_encode(page), F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))
    own = name("response", F.col("page"))
    common = {"WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
              "WARC-Target-URI": F.col("uri")}
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(BREAK),
                      F.when(again, "").otherwise(F.col("payload")))
    ask = F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1" + BREAK))
    records = F.array(
        _record({"WARC-Type": "request", "WARC-Record-ID": name("request", F.col("page")), "WARC-Concurrent-To": own, **common,
                 "Content-Type": "application/http; msgtype=request"}, ask),
        _record({"WARC-Type": F.when(again, "revisit").otherwise("response"), "WARC-Record-ID": own, **common,
                 "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                 "WARC-Refers-To": F.when(again, name("response", F.col("kept").cast("string"))),
                 "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 "Content-Type": "application/http; msgtype=response"}, answer),
        _record({"WARC-Type": "metadata", "WARC-Record-ID": name("metadata", F.col("page")), "WARC-Concurrent-To": own, **common,
                 "Content-Type": "application/warc-fields"}, F.concat(F.lit("page-id: "), F.coalesce("page", F.lit("")))))
    rows.select(F.explode(records).alias("value")).write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def _bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The pieces of each file in order, each with the break that followed it."""
    for batch in batches:
        for file, piece in zip(batch.column("file").to_pylist(), batch.column("piece"), strict=True):
            yield file, piece.as_py() + BREAK.encode()


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; a line that begins with a blank continues the one before."""
    lines = head.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")
    pairs = [line.decode("utf-8", "replace").partition(":") for line in lines if b":" in line]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(head: dict[str, str], block: bytes) -> dict:
    kind, payload, size = head.get("warc-type"), block, None
    if head.get("content-type", "").startswith("application/http"):
        answer, _, payload = block.partition(BREAK.encode())
        size = _fields(answer).get("content-length") if kind == "revisit" else None
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": head.get("warc-record-id"), "type": kind, "uri": head.get("warc-target-uri"), "concurrent_to": head.get("warc-concurrent-to"),
            "refers_to": head.get("warc-refers-to"), "date": head.get("warc-date"),
            "payload_bytes": int(size) if size else len(payload), "payload_digest": digest, "payload": payload}


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]]) for f in _RECORD.split(", ")])
    ready, held, current = [], 0, None
    for file, piece in _bytes(batches):
        if file != current:
            current, pieces, have, needed, head = file, [], 0, 0, None
        pieces.append(piece)
        have += len(piece)
        while have and have >= needed:
            data = b"".join(pieces)
            if head is None:
                data = data.lstrip(b"\r\n")
                start, mark, rest = data.partition(BREAK.encode())
                if not mark:
                    pieces, have = [data], len(data)
                    break
                head = _fields(start)
                data, needed = rest, int(head["content-length"]) + len(BREAK)
            if len(data) >= needed:
                ready.append(_parsed(head, data[:needed - len(BREAK)]))
                held += needed
                data, needed, head = data[needed:], 0, None
            pieces, have = [data], len(data)
        if held > 4_000_000:
            yield pa.RecordBatch.from_pylist(ready, schema)
            ready, held = [], 0
    yield pa.RecordBatch.from_pylist(ready, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzip archives in ``path``. ``payload`` is what follows
    the HTTP header, else the whole block. Its size and digest are those of the bytes
    read; for a revisit, which has none, those that it states."""
    pieces = spark.read.option("lineSep", BREAK).text(path)
    return pieces.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")).mapInArrow(_records, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, the smallest id among its records, and the
    arrays ``requests``, ``responses`` (revisits too), ``metadata`` and ``others`` of records
    with the columns of ``records``. Select what is needed first; payloads are shuffled otherwise.

    A record that names none and isn't named is a capture by itself, and so is one without
    an id. Records named but not stored are no rows. Repeated records all stay."""
    links = records.filter("record_id IS NOT NULL AND concurrent_to IS NOT NULL").select(F.col("record_id").alias("a"), F.col("concurrent_to").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "record_id")
    rows = records.select(F.struct("*").alias("record"), "record_id", "type").join(roots, "record_id", "left").withColumn(
        "capture_id", F.coalesce("root", "record_id", F.uuid()))
    group = F.when(F.col("type") == "request", "requests").when(F.col("type").isin("response", "revisit"), "responses").when(
        F.col("type") == "metadata", "metadata").otherwise("others")
    return rows.groupBy("capture_id").agg(*[
        F.collect_list(F.when(group == name, F.col("record"))).alias(name) for name in ("requests", "responses", "metadata", "others")])


def page_archive_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return what each capture holds."""
    path = work_dir(spark, "archives")
    write_pages(documents(spark, sf_dir, "pages"), path)
    records = staged(read_records(spark, path).drop("uri", "date").withColumn(
        "page", F.when(F.col("type") == "metadata", F.nullif(F.substring(F.col("payload").cast("string"), 10, 1000), F.lit("")))).drop("payload"), "records")
    captures = assemble_captures(records).select(F.explode("responses").alias("r"), F.col("metadata")[0]["page"].alias("page"))
    response = F.url_decode(F.regexp_extract("r.refers_to", "^<urn:capture:response:([^:]*):", 1))
    return captures.select(
        F.col("page").cast("long").alias("page_id"), "r.payload_bytes", "r.payload_digest", F.col("r.type").alias("record_type"),
        F.when(F.col("r.refers_to").isNotNull(), response.cast("long")).alias("refers_to"))
