"""Writing pages to WARC archives, and reading them back.

Pages are dealt to shards of neighbouring ids and sorted, so the same pages always give the
same files. Headers and digests are made anew. A payload that an earlier page already has is a
revisit record without content. Every record is a gzip member of its own. Files are closed when they reach
their size, get their name when complete, and count once the manifest lists them.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote
from uuid import UUID

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.storage import ordered_shards, read_whole, stored, write_whole
from metricwatch.session import work_dir

SHARD_BYTES = 16 << 20  # payload that one task writes
FILE_BYTES = 8 << 20  # compressed size at which a file is closed
MIN_REVISIT_BYTES = 100
DATE = "2024-01-01T00:00:00Z"
LEVEL = 4

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: int) -> str:
    return f"<urn:uuid:{UUID(int=page % (1 << 64))}>"


def _page_of(record_id: str) -> int:
    number = UUID(record_id.removeprefix("<urn:uuid:").removesuffix(">")).int
    return number - (1 << 64) if number >> 63 else number


def record(page: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One record: a response, or a revisit when it refers to another page."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload or b""
    else:
        headers |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE}
    headers |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of every record of an archive file."""
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as archive:
        while archive.readline():
            headers = {}
            while line := archive.readline().strip():
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            yield headers, archive.read(int(headers["Content-Length"]))
            archive.read(4)


def write_archives(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page and return the manifest: file, records, bytes, sha256.

    A null page is an empty payload. Of equal payloads of MIN_REVISIT_BYTES or more, the smallest id is the
    response; repeated rows with that id are responses too. Rows need an id.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("page"), F.col(url).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("size"), F.sha2(payload, 256).alias("digest"),
    )
    shards = ordered_shards(rows, "page", F.col("size"), SHARD_BYTES)
    # Payloads are dealt out once, to the task that writes them; only digests are compared.
    large = shards.where(F.col("size") >= MIN_REVISIT_BYTES).select("shard", "page", "digest")
    repeated = large.groupBy("digest").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    revisits = (
        large.join(repeated.where("first < last"), "digest").where("first < page")
        .select("shard", "page", "digest", "first").toDF("part", "page", "digest", "first")
    )
    folder = work_dir(pages.sparkSession, "warc")

    def write(group: pd.DataFrame, again: pd.DataFrame) -> pd.DataFrame:
        shard, files, members, size = int(group["shard"].iloc[0]), [], [], 0
        refers_to = {(page, digest): first for page, digest, first in zip(again["page"], again["digest"], again["first"])}

        def close() -> None:
            data = b"".join(members)
            name = f"{shard:07d}-{len(files):04d}.warc.gz"
            files.append((write_whole(folder, name, data), len(members), len(data), hashlib.sha256(data).hexdigest()))
            members.clear()

        for row in group.sort_values(["page", "digest", "url"]).itertuples():
            first = refers_to.get((row.page, row.digest))
            made = record(row.page, row.url, row.payload, row.size, row.digest, first)
            members.append(gzip.compress(made, LEVEL, mtime=0))
            size += len(members[-1])
            if size >= FILE_BYTES:
                close()
                size = 0
        if members:
            close()
        return pd.DataFrame(files, columns=["file", "records", "bytes", "sha256"])

    written = shards.groupBy("shard").cogroup(revisits.groupBy("part")).applyInPandas(
        write, "file string, records long, bytes long, sha256 string"
    )
    return stored(written, "warc-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the listed files: page, url, payload, size, digest, record_type, refers_to.

    Files and payloads that don't match their digests stop the job.
    """

    def read(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            for file, digest in zip(table["file"], table["sha256"]):
                data = read_whole(file)
                if hashlib.sha256(data).hexdigest() != digest:
                    raise ValueError(f"{file} isn't what its manifest lists")
                rows = []
                for headers, block in records(data):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    response = headers["WARC-Type"] == "response"
                    stated = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    if response and hashlib.sha256(payload).hexdigest() != stated:
                        raise ValueError(f"damaged payload in {file}: {headers['WARC-Record-ID']}")
                    refers = headers.get("WARC-Refers-To")
                    rows.append((
                        _page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], payload if response else None,
                        int(head.rpartition(b": ")[2]), stated, headers["WARC-Type"],
                        str(_page_of(refers)) if refers else None,
                    ))
                yield pd.DataFrame(rows, columns=["page", "url", "payload", "size", "digest", "record_type", "refers_to"])

    schema = "page long, url string, payload binary, size long, digest string, record_type string, refers_to string"
    files = manifest.repartition(max(1, manifest.count()), "file")
    return files.mapInPandas(read, schema).withColumn("refers_to", F.col("refers_to").cast("long"))
