"""Near-duplicate documents by SimHash fingerprints, compared through pivot distances."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallystar.llm.components import components
from tallystar.llm.storage import materialise
from tallystar.llm.tokens import small_batches

HASH_SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 16, dtype=np.uint64)
BLOCK_BITS = (11, 11, 11, 11, 10, 10)
SMALL_BUCKET = 32
HASHED_AT_ONCE = 1 << 18


def long_fingerprint(words: list[bytes], shingle: int) -> np.uint64:
    """The fingerprint of a text of many words, whose shingles are hashed part by part."""
    total, ones = len(words) - shingle + 1, np.zeros(64, np.int64)
    for start in range(0, total, HASHED_AT_ONCE):
        part = words[start:start + HASHED_AT_ONCE + shingle - 1]
        hashes = list(map(xxh64_intdigest, map(b" ".join, zip(*(part[i:] for i in range(shingle)))), repeat(HASH_SEED)))
        ones += np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0]


def fingerprints_of(texts: list[str | None], shingle: int) -> np.ndarray:
    """One fingerprint per text: each bit is the majority over the hashes of its word shingles."""
    hashes, counts, long = [], [], {}
    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "replace").lower().split()
        if len(words) > HASHED_AT_ONCE:
            long[i], words = long_fingerprint(words, shingle), []
        parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words] if words else []
        before = len(hashes)
        hashes.extend(map(xxh64_intdigest, map(b" ".join, parts), repeat(HASH_SEED)))
        counts.append(len(hashes) - before)
    n = np.array(counts, np.int64)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(n) - n)[some], axis=0, dtype=np.int64)
        out[some] = np.packbits(2 * ones > n[some, None], axis=1, bitorder="little").view(np.uint64).ravel()
    out[list(long)] = list(long.values())
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys``, which are longs, and ``fingerprint`` for every row; its 64 bits are stored as a signed long."""
    def run(batches):
        for whole in batches:
            for batch in small_batches(whole, "text", 2 << 20):
                prints = fingerprints_of(batch["text"].to_pylist(), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), pa.array(prints)], [*keys, "fingerprint"])

    return docs.select(*keys, "text").mapInArrow(run, ", ".join(f"{k} long" for k in (*keys, "fingerprint")))


def near(prints: np.ndarray, table: np.ndarray, one: np.ndarray, one_row: np.ndarray, most: int) -> np.ndarray:
    """Positions where ``prints`` and ``one`` differ in at most ``most`` bits.

    By the triangle inequality, fingerprints that close have distances to every
    pivot that differ by no more than that; pairs that fail there are discarded
    and only the survivors are compared bit by bit.
    """
    kept = np.flatnonzero(np.abs(table - one_row).max(axis=1) <= most)
    other = one if one.ndim == 0 else one[kept]
    return kept[np.bitwise_count(prints[kept] ^ other) <= most]


def bucket_links(bucket: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints within each bucket; ``bucket`` is sorted.

    Small buckets compare neighbours at growing distance in the sorted order. A
    large one is searched outwards from one fingerprint at a time, each time
    only among those not reached yet, so a dense group of near copies costs
    about its size and yields a spanning tree instead of all its pairs.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    left, right = [], []
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    at = np.flatnonzero(small[:-1] & (bucket[1:] == bucket[:-1]))
    for lag in range(1, SMALL_BUCKET):
        at = at[at + lag < len(bucket)]
        at = at[bucket[at] == bucket[at + lag]]
        if not len(at):
            break
        hit = near(prints[at], table[at], prints[at + lag], table[at + lag], most)
        left.append(at[hit])
        right.append(at[hit] + lag)
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        waiting = np.arange(start, start + size)
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                one = reached.pop()
                hit = near(prints[waiting], table[waiting], prints[one], table[one], most)
                if len(hit):
                    left.append(np.full(len(hit), one))
                    right.append(waiting[hit])
                    reached.extend(waiting[hit])
                    waiting = np.delete(waiting, hit)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def fingerprint_links(reps: DataFrame, most: int, rows_per_group: int = 100_000) -> DataFrame:
    """Links ``(a, b)`` between the nodes of ``reps(fingerprint, node)`` at up to ``most`` differing bits.

    Comparing every pair through the pivot table alone would take quadratic
    time, so fingerprints meet only where they can match: of six blocks of
    bits, ``most`` differing bits leave at least ``6 - most`` blocks equal. Each
    choice of that many blocks is one exact bucket key, which loses no pair.
    """
    edges = np.cumsum((0, *BLOCK_BITS))
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    masks = np.array([sum(c) for c in combinations(blocks, len(blocks) - most)], np.uint64).view(np.int64)
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(int(m)))) for i, m in enumerate(masks)))
    groups = -(-reps.count() * len(masks) // rows_per_group) or 1

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["bucket", "fingerprint"])
        node = pdf["node"].to_numpy()
        a, b = bucket_links(pdf["bucket"].to_numpy(), pdf["fingerprint"].to_numpy().view(np.uint64), most)
        return pd.DataFrame({"a": node[a], "b": node[b]})

    return (reps.select("fingerprint", "node", F.explode(keys).alias("bucket"))
            .groupBy(F.pmod("bucket", F.lit(groups)).alias("part")).applyInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Every row's fingerprint and group: ``(doc_id, fingerprint, component_id)``.

    Two documents are linked if their fingerprints differ in at most
    ``most_bits`` bits (0 to 5); ``component_id`` is the smallest ``doc_id``
    that links lead to. Texts without words, null ones included, have
    fingerprint zero and are linked like any other. Rows without a ``doc_id``
    link others but name no group; one without any ``doc_id`` has a null
    ``component_id``. Repeated rows each come back. Only the columns ``doc_id`` and ``text`` are read.
    """
    prints = materialise(fingerprints(docs, shingle), "fingerprints")
    reps = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    found = components(fingerprint_links(reps.select("fingerprint", F.col("fingerprint").alias("node")), most_bits))
    linked = materialise(reps.join(found, F.col("fingerprint") == F.col("node")).select("fingerprint", "first", "component"), "groups")
    named = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    alone = reps.join(linked, "fingerprint", "left_anti").withColumnRenamed("first", "component_id")
    groups = linked.join(named, "component").select("fingerprint", "component_id").union(alone)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with the smallest ``doc_id``.

    All its columns stay. Groups are made of fingerprints alone, so different
    texts under one ``doc_id`` are judged apart, and a row without a ``doc_id``
    goes only if its own group has another row.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    texts = fingerprints(keyed, shingle, ("doc_id", "text_key")).groupBy("fingerprint", "doc_id", "text_key").agg(
        F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "copies"))
    prints = materialise(texts.groupBy("fingerprint").agg(first.alias("first")), "fingerprints")
    found = components(fingerprint_links(prints.select("fingerprint", F.col("fingerprint").alias("node")), most_bits))
    kept = materialise(
        prints.join(found, F.col("fingerprint") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "fingerprint").alias("group")).agg(F.min("first").alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"), "first.copies"), "groups")

    def rows(keys: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(keys["kept_id"]) & (F.xxhash64(docs["text"]) == keys["kept_key"])
        return docs.join(keys, same, "left_semi")

    repeated = kept.where("copies > 1")
    if not repeated.limit(1).count():
        return rows(kept)
    return rows(kept.where("copies = 1")).union(rows(repeated).dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three differing bits."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicates(docs, 3, 3).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
