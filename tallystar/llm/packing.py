"""Packing tokenized documents into training sequences by multiway differencing."""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.tokens import encoder, small_batches

GROUP_WINDOWS = 256
TEXT_BYTES = 1 << 20


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` lists of nearly equal total size (Karmarkar-Karp, multiway).

    Every item starts as a partition of its own. The two partitions whose
    windows differ most are merged, the fullest window of one with the emptiest
    of the other, so that their imbalances cancel, until one is left. A
    partition lists only its filled windows, fullest first.
    """
    heap = [(-size if windows > 1 else 0, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    tie = len(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, two = heapq.heappop(heap)
        shared = max(0, len(one) + len(two) - windows)
        cut = len(one) - shared
        # the emptiest ``shared`` windows of each meet the other's in opposite order
        merged = one[:cut] + two[:len(two) - shared]
        merged += [(a + b, x + y) for (a, x), (b, y) in zip(one[cut:], reversed(two[len(two) - shared:]))]
        merged.sort(key=lambda w: -w[0])
        low = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (low - merged[0][0], tie, merged))
        tie += 1
    return [items for _, items in heap[0][2]] if heap else []


def pack_group(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``: as few as the total allows, more each time a window overflows.

    By how many the count rises follows from how far the fullest window lies
    above the mean: that much room must be free in each.
    """
    total = sum(sizes)
    windows = -(-total // capacity)
    while True:
        packed = differencing(sizes, windows)
        fullest = max((sum(sizes[i] for i in items) for items in packed), default=0)
        if fullest <= capacity:
            return packed
        room = capacity - (fullest - total // windows)
        windows = max(windows + 1, -(-total // room) if room > 0 else 0)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096,
         group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Pack every text of ``docs(doc_id, text)`` into sequences of at most ``capacity`` token ids.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence, without gaps. A document
    ends with ``end_id``; a null or empty text is that id alone. What a document
    has beyond whole sequences is one piece, which shares a sequence with
    others. Each task packs the documents it reads in groups of about
    ``group_windows`` sequences, so nothing is shuffled and memory is bounded;
    the last group of each partition can leave up to one or two sequences'
    worth of padding, so partitions should hold some megabytes of text.
    Repeated rows are packed repeatedly.
    """
    def run(batches):
        encode = encoder(tokenizer_path, end_id).encode
        sequence = TaskContext.get().partitionId() << 32
        waiting, tokens = [], 0

        def rows(pieces):
            columns = zip(*pieces)
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        def packed():
            nonlocal sequence
            pieces = []
            for items in pack_group([len(waiting[i][2]) for i in range(len(waiting))], capacity):
                offset = 0
                for i in sorted(items):
                    doc, start, ids, total = waiting[i]
                    pieces.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            return rows(pieces)

        for whole in batches:
            for batch in small_batches(whole, "text", TEXT_BYTES):
                full = []
                for doc, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                    ids = ids.astype("<u4", copy=False)
                    rest = len(ids) - len(ids) % capacity
                    for start in range(0, rest, capacity):
                        full.append((doc, start, capacity, ids[start:start + capacity].tobytes(), len(ids), sequence, 0))
                        sequence += 1
                    if rest < len(ids):
                        waiting.append((doc, rest, ids[rest:].copy(), len(ids)))
                        tokens += len(ids) - rest
                    if tokens >= group_windows * capacity:
                        yield packed()
                        waiting, tokens = [], 0
                if full:
                    yield rows(full)
        if waiting:
            yield packed()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` packed into sequences of 4096 word-piece ids: the rows of ``pack`` and a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, path, end_id=2).select(
        "doc_id", "start", "length", "ids", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document lies in the training sequences, with checksums in place of the ids."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("ids")
