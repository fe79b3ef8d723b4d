"""Write web pages to WARC archives and read chosen records back by byte range.

The writer returns an index, one row a record: file, offset, length, URL and
payload digest. Reads start from it: the chosen rows are sorted by place,
neighbouring ranges are joined to one read, and each record is decompressed by
itself. A payload that was stored before is written as a revisit of the page
with the smallest id that holds it.

Archives are gzip members, one a record, in new files of a shared folder. A task
that is repeated writes another file, and the index names only files of finished
tasks. Defined cases: a null payload is empty, a null URL is ``urn:unknown``,
and a page without an id is always stored in full, as are pages that share both
id and payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mavuno.llm.groups import cut_lineage

FILE_BYTES = 1 << 30
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, url string, payload_digest string, payload_bytes long, record_type string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a local path or a URI such as s3://, gs://, hdfs:// or file:/."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str, str]:
    """One WARC record, with its URL as written and the payload digest."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "") or "urn:unknown"
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        fields["Page-Id"] = page_id
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "Refers-To-Page-Id": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n", url, digest


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD`` from one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("Page-Id"),
        "url": fields["WARC-Target-URI"],
        "record_type": kind,
        "refers_to": number("Refers-To-Page-Id"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if kind == "response" else None,
    }


def first_holders(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, sha1, refers_to) of pages whose payload a page with a smaller id holds too."""
    keyed = pages.select("page_id", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    keyed = keyed.filter(F.col("size") >= least_bytes).select("page_id", "sha1")
    shared = keyed.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return keyed.join(shared.drop("n"), "sha1").filter("page_id > refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, level: int = 3) -> DataFrame:
    """Write ``pages`` (page_id, url, payload) to new files in ``folder`` and return their index.

    Payloads of at least ``least_bytes`` that are equal are stored once.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    revisits = cut_lineage(first_holders(pages, least_bytes)).withColumnRenamed("page_id", "_id")
    same = (pages["page_id"] == revisits["_id"]) & (F.sha1(pages["payload"]) == revisits["sha1"])
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        out = name = None
        try:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    if out is None or offset >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{path}/{name}", compression=None)
                    data, url, digest = record_bytes(page["page_id"], page["url"], page["payload"], page["refers_to"], date)
                    data = gzip.compress(data, level, mtime=0)
                    out.write(data)
                    kind = "response" if page["refers_to"] is None else "revisit"
                    rows.append((page["page_id"], url, digest, len(page["payload"]), kind, name, offset, len(data)))
                    offset += len(data)
                yield _batch(rows, INDEX)
        finally:
            if out is not None:
                out.close()

    return cut_lineage(pages.join(revisits, same, "left").select("page_id", "url", "payload", "refers_to").mapInArrow(write, INDEX))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=list(names))


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the rows of ``index`` point to; without ``payloads`` they are checked but not returned."""
    part = F.floor(F.col("offset") / READ_BYTES)
    chosen = index.select("file", "offset", "length", part.alias("part")).repartition("file", "part").sortWithinPartitions("file", "offset")

    def read(batches):
        store, path = open_store(folder)
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))
            at = 0
            while at < len(places):
                file, start, length = places[at]
                upto, end = at + 1, start + length
                while upto < len(places) and places[upto][0] == file and places[upto][1] <= end + GAP_BYTES and places[upto][1] - start < READ_BYTES:
                    end = max(end, places[upto][1] + places[upto][2])
                    upto += 1
                with store.open_input_file(f"{path}/{file}") as source:
                    data = source.read_at(end - start, start)
                rows = [parse_record(gzip.decompress(data[o - start : o - start + n])) for _, o, n in places[at:upto]]
                yield _batch([tuple((r | ({} if payloads else {"payload": None})).values()) for r in rows], RECORD)
                at = upto

    return chosen.mapInArrow(read, RECORD)
