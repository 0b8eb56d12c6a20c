"""Token ids in seekable Zstandard files, read back document by document.

A file holds one independent frame per document, in ascending document order:
its ids as little-endian unsigned 32-bit numbers. A last frame lists the
document ids. The file ends with the seek table of the Zstandard seekable
format: both sizes and a checksum of every frame. Any Zstandard decoder can
read the file as a whole; this reader decompresses only what is asked for.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallystar.llm.storage import commit_files, open_folder, qualified, range_bounds, split_by_range, temporary_name
from tallystar.llm.tokens import encoder, small_batches
from tallystar.session import run_dir

SKIPPABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
NO_ID = -(1 << 63)
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class TokenFileWriter:
    """Writes one file to an open binary stream."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.packer = stream, zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.stream.write(packed)
        self.entries.append((len(packed), len(data), xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._frame(ids.astype("<u4", copy=False).tobytes())
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)

    def finish(self) -> None:
        self._frame(np.array(self.doc_ids, "<i8").tobytes())
        table = np.array(self.entries, ENTRY).tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                          + struct.pack("<IBI", len(self.entries), WITH_CHECKSUMS, SEEKABLE))


def read_token_file(stream, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``(doc_id, ids of the file before it, its ids)`` of all or only the ``wanted`` documents of a seekable stream.

    Raises ValueError where the file doesn't end in a seek table or a frame doesn't match its checksum.
    """
    end = stream.seek(0, 2)
    stream.seek(end - 9)
    frames, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    stream.seek(end - 9 - frames * ENTRY.itemsize)
    table = np.frombuffer(stream.read(frames * ENTRY.itemsize), ENTRY)
    places = np.cumsum(table["stored"], dtype=np.int64) - table["stored"]
    before = (np.cumsum(table["size"], dtype=np.int64) - table["size"]) // 4
    unpacker = zstandard.ZstdDecompressor()

    def frame(i: int) -> bytes:
        stream.seek(int(places[i]))
        data = unpacker.decompress(stream.read(int(table["stored"][i])))
        if xxh64_intdigest(data) & 0xFFFFFFFF != table["checksum"][i]:
            raise ValueError(f"frame {i} doesn't match its checksum")
        return data

    for i, doc_id in enumerate(np.frombuffer(frame(frames - 1), "<i8").tolist()):
        if wanted is None or doc_id in wanted:
            yield None if doc_id == NO_ID else doc_id, int(before[i]), np.frombuffer(frame(i), "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      shard_bytes: int = 32 << 20) -> DataFrame:
    """Encode every text of ``docs(doc_id, text)`` into token files of ascending ``doc_id``; return the manifest.

    A file covers about ``shard_bytes`` of text; raise it for large corpora. A
    null or empty text is ``end_id`` alone. Rows without a ``doc_id`` come
    first; rows that share one stand in the order of their texts. An empty
    table gives one file without documents. The manifest has a row per file:
    ``name``, ``shard``, ``documents``, ``tokens``, ``bytes`` and
    ``first_token``, the number of ids in all files before it.
    """
    def write(batches):
        files, root = open_folder(folder)
        files.create_dir(root)
        encode, shard, tokens = encoder(tokenizer_path, end_id).encode, 0, 0
        temporary = temporary_name("tokens")
        with files.open_output_stream(f"{root}/{temporary}") as stream:
            writer = TokenFileWriter(stream)
            for whole in batches:
                for batch in small_batches(whole, "text"):
                    shard = batch["shard"][0].as_py()
                    for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                        writer.add(doc_id, ids)
                        tokens += len(ids)
            writer.finish()
            size = stream.tell()
        yield pa.RecordBatch.from_pylist([{
            "name": f"tokens-{shard:06d}.zst", "temporary": temporary, "shard": shard,
            "documents": len(writer.doc_ids), "tokens": tokens, "bytes": size}])

    folder = qualified(docs.sparkSession, folder)
    docs = docs.select("doc_id", "text")
    bounds = range_bounds(docs, "doc_id", F.octet_length("text"), shard_bytes)
    rows = split_by_range(docs, "doc_id", bounds).sortWithinPartitions("doc_id", "text")
    manifest = commit_files(docs.sparkSession, folder, rows.mapInArrow(
        write, "name string, temporary string, shard long, documents long, tokens long, bytes long"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("first_token", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str, wanted: Collection[int] | None = None) -> DataFrame:
    """``(doc_id, start, ids)`` of all or only the ``wanted`` documents, one task per file.

    ``start`` is the number of ids of all documents before this one.
    """
    def read(batches):
        files, root = open_folder(folder)
        for batch in batches:
            for name, first in zip(batch["name"].to_pylist(), batch["first_token"].to_pylist()):
                rows, size = [], 0
                with files.open_input_file(f"{root}/{name}") as stream:
                    for doc_id, before, ids in read_token_file(stream, wanted):
                        rows.append((doc_id, first + before, ids.tobytes()))
                        size += ids.nbytes
                        if size > 16 << 20:
                            yield as_batch(rows)
                            rows, size = [], 0
                yield as_batch(rows)

    def as_batch(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))],
            ["doc_id", "start", "ids"])

    folder = qualified(manifest.sparkSession, folder)
    return (manifest.select("name", "first_token", "shard").repartitionById(max(manifest.count(), 1), F.col("shard").cast("int"))
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's byte-level ids to token files and report what the files hold."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_dir(spark, "token-files")
    manifest = write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, path, end_id=2)
    return read_token_files(manifest, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
