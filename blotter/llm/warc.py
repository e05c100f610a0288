"""WARC archives of crawled pages, with every record readable on its own.

Archives written as one gzip stream can only be read from the start. The
normaliser inflates such a stream once, writes each record again as its own
gzip member, and puts an index of offsets beside the file, so that any record
can be read with one seek. Pages whose payload another page already holds are
written as revisits of it.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import job_folder
from blotter.sources.tables import read_table

CHUNK = 1 << 20
LEVEL = 3  # gzip level
FILES_SCHEMA = "path string, index_path string, n_records long"


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``digest``, ``payload_bytes`` and ``refers_to`` to pages with ``page_id`` and ``html``.

    Of equal payloads of at least ``min_bytes``, the smallest page id keeps a
    null ``refers_to`` and the others name it. Null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", "url", html.alias("html"), F.sha2(F.encode(html, "UTF-8"), 256).alias("digest"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
    )
    shared = pages.where(F.col("payload_bytes") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("_n")
    ).where("_n > 1").drop("_n")
    refers_to = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    return pages.join(shared, "digest", "left").withColumn("refers_to", refers_to).drop("first_id")


def record(page_id: int, url: str | None, html: str, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit holds the HTTP header alone."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = "".join(c for c in url or "" if c.isprintable())
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines[3:3] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def full_address(spark: SparkSession, folder: str) -> str:
    """The folder with its storage; without a scheme it lies where Spark's own readers and writers look for it."""
    storage = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return folder if "://" in folder or storage.startswith("file:") else f"{storage.rstrip('/')}/{folder.lstrip('/')}"


def _store(path: str):
    """The file system that holds ``path``, and the path in it."""
    from pyarrow import fs

    scheme, mark, rest = path.partition("://")
    if not mark:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each partition of marked pages as one gzip stream; return the files.

    File names are new for each attempt, and only files of finished tasks are
    listed, so a repeated task leaves no record twice.
    """
    folder = full_address(pages.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(folder)
        store.create_dir(base)
        name, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        with store.open_output_stream(_store(name)[1], compression=None) as out:
            for batch in batches:
                for row in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                    refers_to = None if pd.isna(row[4]) else int(row[4])
                    out.write(packer.compress(record(*row[:4], refers_to)))
                    n += 1
            out.write(packer.flush())
        if n:
            yield pd.DataFrame({"path": [name], "index_path": [None], "n_records": [n]})

    columns = pages.select("page_id", "url", "html", "digest", F.col("refers_to").cast("string"))
    return columns.mapInPandas(write, FILES_SCHEMA)


def records(stream) -> Iterator[bytes]:
    """The records of a gzip file of one or many members, read in bounded chunks."""
    inflater, held, need = zlib.decompressobj(31), bytearray(), 0
    while data := stream.read(CHUNK):
        while data:
            held += inflater.decompress(data)
            data = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(31)
            while len(held) >= need:
                if not need:
                    end = held.find(b"\r\n\r\n")
                    if end < 0:
                        break
                    need = end + 8 + int(fields(bytes(held[:end]))["content-length"])
                    continue
                yield bytes(held[:need])
                del held[:need]
                need = 0
    if held.strip():
        raise ValueError("the archive ends inside a record")


def fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's header, names in lower case."""
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:] if ":" in line)
    return {name.lower(): value.strip() for name, value in pairs}


def normalise(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with a gzip member per record and an index beside it.

    The index is a text file with a JSON line per record: its id, the offset of
    its member and the member's length.
    """
    folder = full_address(files.sparkSession, folder)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(folder)
        store.create_dir(base)
        for path in (p for batch in batches for p in batch["path"]):
            name, at, n = f"{folder}/{uuid.uuid4().hex}", 0, 0
            with (
                store.open_input_stream(_store(path)[1], compression=None) as source,
                store.open_output_stream(_store(f"{name}.warc.gz")[1], compression=None) as out,
                store.open_output_stream(_store(f"{name}.index")[1], compression=None) as index,
            ):
                for found in records(source):
                    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                    member = packer.compress(found) + packer.flush()
                    out.write(member)
                    own = fields(found[: found.index(b"\r\n\r\n")])["warc-record-id"]
                    index.write(json.dumps({"id": own, "offset": at, "length": len(member)}).encode() + b"\n")
                    at, n = at + len(member), n + 1
            yield pd.DataFrame({"path": [f"{name}.warc.gz"], "index_path": [f"{name}.index"], "n_records": [n]})

    return files.repartition(max(1, files.count()), "path").mapInPandas(rewrite, FILES_SCHEMA)


def read_archives(files: DataFrame) -> DataFrame:
    """A row per record of normalised archives, each read at its indexed offset.

    The digest of a response is computed from the payload as read; a revisit
    carries the digest and length of the full payload in its headers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, index_path in (x for batch in batches for x in zip(batch["path"], batch["index_path"])):
            store, inner = _store(path)
            with store.open_input_stream(_store(index_path)[1], compression=None) as index:
                entries = [json.loads(line) for line in index.read().splitlines()]
            rows = []
            with store.open_input_file(inner) as archive:
                for entry in entries:
                    archive.seek(entry["offset"])
                    found = zlib.decompress(archive.read(entry["length"]), 31)
                    head, http, payload = found[:-4].split(b"\r\n\r\n", 2)
                    warc = fields(head)
                    revisit = warc["warc-type"] == "revisit"
                    rows.append((
                        int(entry["id"].rpartition(":")[2][:-1]), int(fields(http)["content-length"]),
                        warc["warc-payload-digest"].partition(":")[2] if revisit else sha256(payload).hexdigest(),
                        warc["warc-type"], warc["warc-refers-to"].rpartition(":")[2][:-1] if revisit else None,
                    ))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to string"
    found = files.repartition(max(1, files.count()), "path").mapInPandas(read, schema)
    return found.withColumn("refers_to", F.col("refers_to").cast("long"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and list every record as read back."""
    folder = job_folder(spark, "warc")
    write_archives(mark_revisits(read_table(spark, data_dir, "pages")), f"{folder}/streams").write.parquet(f"{folder}/written")
    normalise(spark.read.parquet(f"{folder}/written"), f"{folder}/records").write.parquet(f"{folder}/normalised")
    return read_archives(spark.read.parquet(f"{folder}/normalised"))
