"""Web archives: WARC files with one gzip member per record, written and read in order.

Pages with equal contents are stored once; the others become revisit records
that refer to the stored one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm import files
from clientela.session import checkpointed, materialize, work_dir
from clientela.sources.tables import read_table

#: Smallest payload worth a revisit record, and compressed bytes after which a file is closed.
REVISIT_BYTES, FILE_BYTES = 100, 256 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ROWS = 500

RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                  refers_to: int | None, date: str) -> bytes:
    """One uncompressed record; a revisit keeps the HTTP header but not the payload."""
    revisit = refers_to is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": _PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_members(source, chunk: int = 1 << 16) -> Iterator[bytes]:
    """Decompress a stream member by member, holding one member and one chunk at a time."""
    pending = source.read(chunk)
    while pending:
        member, data = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not pending:
                raise ValueError("the archive ends within a record")
            data.append(member.decompress(pending))
            pending = member.unused_data or source.read(chunk)
        yield b"".join(data)


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def parse_record(data: bytes) -> dict:
    """Fields of a record as in ``RECORDS``; checks its framing and the payload's digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = _fields(lines)
    size = int(fields["content-length"])
    if not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"bad framing in record {fields.get('warc-record-id')}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    digest, kind = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of record {fields['warc-record-id']} doesn't match its digest")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind,
            "payload_bytes": int(_fields(http.decode().split("\r\n")[1:])["content-length"]),
            "payload_digest": digest, "refers_to": page("warc-refers-to"),
            "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES,
                   date: datetime | None = None) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows; returns the list of files ``(path, records)``.

    Of equal contents of at least ``REVISIT_BYTES`` bytes, the one with the
    smallest ``page_id`` is stored, and every other page revisits it; rows that
    repeat that id are stored too.  Null contents count as empty.  Only listed
    files count: a repeated task leaves others behind.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")
                        ).withColumn("digest", F.sha2("html", 256))
    repeated = materialize(rows.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
        .select("digest", "first"), "repeated-pages")
    rows = rows.join(repeated, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("first")), F.col("first")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, path, records = None, "", 0
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(
                    *(batch[c].astype(object).where(batch[c].notna(), None)
                      for c in ("page_id", "url", "html", "digest", "refers_to"))):
                if out is None:
                    path, records = files.new_file(folder, ".warc.gz"), 0
                    out = files.create(path)
                member = zlib.compressobj(6, wbits=31)
                record = format_record(None if page_id is None else int(page_id), url,
                                       html.encode("utf-8", "replace"), digest,
                                       None if refers_to is None else int(refers_to), stamp)
                out.write(member.compress(record) + member.flush())
                records += 1
                if out.tell() >= file_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [records]})

    return checkpointed(rows.select("page_id", "url", "html", "digest", "refers_to").mapInPandas(
        write, "path string, records long"))


def read_archives(listed: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the listed files, as in ``RECORDS``.

    Each file is read from front to back.  ``payload`` is null for revisits,
    and throughout if ``payloads`` is false; it is verified in either case.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            with files.read(path) as source:
                for data in read_members(source):
                    rows.append(parse_record(data) | ({} if payloads else {"payload": None}))
                    if len(rows) == _ROWS:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    return listed.repartition(max(listed.count(), 1)).mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every record."""
    listed = write_archives(read_table(spark, data_dir, "pages"), work_dir(spark, "warc"))
    return read_archives(listed, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
