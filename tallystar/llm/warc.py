"""Sharded WARC archives of web pages: deterministic, de-duplicated and safe to retry."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.storage import commit_files, open_folder, qualified, range_bounds, split_by_range, temporary_name
from tallystar.session import run_dir

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record if the payload is stored under ``refers_to``."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    lines = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "replace")
    return gzip.compress(head + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream."""
    rest = b""
    while rest or (rest := stream.read(1 << 16)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data if unpacker.eof else stream.read(1 << 16)
            if not rest and not unpacker.eof:
                raise ValueError("the archive ends within a record")
        yield b"".join(parts)


def parse(data: bytes) -> dict:
    """A record's page id, type, reference and payload; raises ValueError if its block doesn't match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"{fields['WARC-Record-ID']} doesn't match its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    number = fields["WARC-Record-ID"][1 + len(RECORD_ID):-1]
    other = fields.get("WARC-Refers-To")
    return {"page_id": int(number) if number else None, "url": fields.get("WARC-Target-URI"),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
            "refers_to": int(other[1 + len(RECORD_ID):-1]) if other else None,
            "payload": payload if fields["WARC-Type"] == "response" else None}


def repeated_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``(page_id, refers_to)`` of pages whose payload is also that of a page with a larger id, the largest one."""
    prints = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes).select(
        "page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("print"))
    last = prints.groupBy("print").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return prints.join(last, "print").where("page_id < refers_to or page_id is null and refers_to is not null").select(
        "page_id", "print", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0,
                   shard_bytes: int = 64 << 20, file_bytes: int = 8 << 20) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)`` into WARC files; return their manifest.

    Records are sorted by ``page_id`` within and across files. A shard covers
    about ``shard_bytes`` of payload and is cut into a new file whenever
    ``file_bytes`` of compressed records are reached, so the same pages always
    give the same files; raise both for large crawls. Of pages with equal payloads of at least
    ``least_bytes``, the one with the largest id is stored as a response and
    the others as revisits that refer to it. A null payload is empty; a null
    url leaves out its header; rows without an id come first and are referred
    to by none. Rows that repeat the largest id of their payload are all
    responses. An empty table gives an empty manifest.

    The rows that say which pages are revisits are sorted in among the pages,
    so the payloads are shuffled once.
    """
    def write(batches):
        files, root = open_folder(folder)
        files.create_dir(root)
        page, known, stream, done, entry = object(), {}, None, [], {}

        def close():
            entry["bytes"] = stream.tell()
            stream.close()
            done.append(dict(entry))

        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, known = row["page_id"], {}
                if row["print"] is not None:
                    known[row["print"]] = row["refers_to"]
                    continue
                payload = (row["html"] or "").encode("utf-8", "replace")
                other = known.get(hashlib.sha1(payload).hexdigest()) if known else None
                if stream is None or stream.tell() >= file_bytes:
                    if stream is not None:
                        close()
                    name = f"pages-{row['shard']:06d}-{len(done):04d}.warc.gz"
                    entry = {"name": name, "temporary": temporary_name(name), "shard": row["shard"],
                             "records": 0, "first_id": page, "last_id": page}
                    stream = files.open_output_stream(f"{root}/{entry['temporary']}")
                stream.write(record(page, row["url"], payload, other, date))
                entry["records"] += 1
                entry["last_id"] = page
        if stream is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([
                ("name", pa.string()), ("temporary", pa.string()), ("shard", pa.int32()), ("records", pa.int64()),
                ("first_id", pa.int64()), ("last_id", pa.int64()), ("bytes", pa.int64())]))

    folder = qualified(pages.sparkSession, folder)
    pages = pages.select("page_id", "url", "html")
    bounds = range_bounds(pages, "page_id", F.octet_length("html"), shard_bytes)
    rows = pages.unionByName(repeated_payloads(pages, least_bytes), allowMissingColumns=True)
    rows = split_by_range(rows, "page_id", bounds).sortWithinPartitions("page_id", F.col("print").isNull(), "url", "html")
    return commit_files(pages.sparkSession, folder, rows.mapInArrow(
        write, "name string, temporary string, shard int, records long, first_id long, last_id long, bytes long"))


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the files in ``manifest``, one file at a time: ids, url, type, reference, size, digest, payload."""
    columns = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
               "record_type": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if with_payload else {})
    schema = pa.schema(list(columns.items()))

    def read(batches):
        files, root = open_folder(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}") as stream:
                    for data in members(stream):
                        rows.append({k: v for k, v in parse(data).items() if k in columns})
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    folder = qualified(manifest.sparkSession, folder)
    return manifest.select("name").repartition(max(manifest.count(), 1)).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
        + (", payload binary" if with_payload else ""))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives and report what the archives hold."""
    folder = run_dir(spark, "archives")
    manifest = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(manifest, folder, with_payload=False).drop("url")
