"""Byte-level BPE over whole blocks of the corpus: every merge is replayed once for all words."""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.tokens import small_batches
from tallystar.llm.words import BLANK, LINE_BREAK, Ragged, bytes_of, cut_words, follows_visible
from tallystar.llm.worker import keep

#: How texts are split before merging: English contractions, then letters, digits or signs with one blank before them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 12 << 20
NONE = np.int32(-1)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, one a line: the token in base64, a blank, its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes many words together with the merges of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.split = regex.compile(split)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = np.empty(max(ranks.values()) + 1, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        merges = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                        for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = (np.array(column) for column in zip(*merges))
        self.merged = self.merged.astype(np.int32)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of neighbours, or ``NONE``."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], NONE)

    def replay(self, words: Ragged) -> Ragged:
        """Token ids of each word, given as bytes.

        An index lists for every merge the positions where it is due. Merges run
        in the order of their ranks, each at all its positions at once, and only
        the pairs beside a merged one are looked up again and listed anew.
        """
        n = len(words.values)
        token = self.of_byte[words.values]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        first = words.starts[:-1][np.diff(words.starts) > 0]
        before[first], after[first[1:] - 1], after[n - 1:] = -1, -1, -1
        due = np.full(n, NONE)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def list_pairs(at: np.ndarray) -> None:
            follower = after[at]
            rank = np.where(follower >= 0, self._ranks_of(token[at], token[follower]), NONE)
            due[at] = rank
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=NONE))
            for merge, start, stop in zip(rank[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
                if merge not in index:
                    index[merge] = []
                    heapq.heappush(waiting, merge)
                index[merge].append(at[start:stop])

        list_pairs(np.arange(n))
        while waiting:
            merge = heapq.heappop(waiting)
            lists = index.pop(merge)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[due[at] == merge]
            if len(at) > 1:  # where due pairs overlap, as in "aaa", every other one merges, from the left
                apart = np.r_[True, after[at[:-1]] != at[1:]]
                if not apart.all():
                    place = np.arange(len(at))
                    at = at[(place - np.maximum.accumulate(np.where(apart, place, 0))) % 2 == 0]
            gone = after[at]
            beyond = after[gone]
            token[at], after[at], due[gone], token[gone] = merge, beyond, NONE, NONE
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            left = before[at]
            list_pairs(np.unique(np.concatenate([at, left[left >= 0]])))
        kept = token >= 0
        return Ragged(token[kept], np.concatenate([[0], np.cumsum(kept)])[words.starts])

    def encode(self, texts: pa.Array) -> Ragged:
        """Token ids of each text; each distinct word of them all is split and merged once.

        A split never joins a visible character to a blank after it, so words
        that start with a blank or line break and end in a visible character are split in
        a row, and only the others one by one.
        """
        coded, firsts = cut_words(bytes_of(texts))
        words = bytes_of(coded.dictionary)
        first = words.values[words.starts[:-1]]
        alone = (first != BLANK) & (first != LINE_BREAK) | ~follows_visible(words.values, words.starts[1:])
        order = np.argsort(alone, kind="stable")
        words, together = words.take(order), len(order) - np.count_nonzero(alone)
        parts = self.split.findall(words.values[:words.starts[together]].tobytes().decode())
        for i in range(together, len(order)):
            parts += self.split.findall(words.values[words.starts[i]:words.starts[i + 1]].tobytes().decode())
        starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, map(str.encode, parts)), np.int64, len(parts)))])
        merged = self.replay(Ragged(words.values, starts)).merge_rows(np.searchsorted(starts, words.starts))
        return merged.take(np.argsort(order)[coded.indices.to_numpy()]).merge_rows(firsts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids])


def merge_replay(ranks_path: str) -> MergeReplay:
    """The vocabulary's merges, which later tasks of the process find again."""
    return keep(("merges", ranks_path), lambda: MergeReplay(read_ranks(ranks_path)))


def encode_texts(docs: DataFrame, ranks_path: str, with_decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text as little-endian unsigned 32-bit numbers.

    Special tokens are ordinary text. A null or empty text has no ids. Rows
    that share a ``doc_id``, or have none, each give a row of their own.
    ``with_decoded`` adds the bytes that the ids decode to, as ``decoded``.
    """
    def run(batches):
        replay = merge_replay(ranks_path)
        for whole in batches:
            for batch in small_batches(whole, "text", BLOCK_BYTES):
                rows = replay.encode(batch["text"])
                ids = [rows.values[i:j] for i, j in zip(rows.starts[:-1], rows.starts[1:])]
                columns = {"doc_id": batch["doc_id"], "ids": pa.array((i.astype("<u4").tobytes() for i in ids), pa.binary())}
                if with_decoded:
                    columns["decoded"] = pa.array(map(replay.decode, ids), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    picked = docs.select("doc_id", "text")
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, ids binary"
                             + (", decoded binary" if with_decoded else ""))


def decode_ids(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``(doc_id, text)`` from the rows of ``encode_texts``, whose texts come back unchanged. Null ids give a null text."""
    def run(batches):
        replay = merge_replay(ranks_path)
        for batch in batches:
            texts = [None if ids is None else replay.decode(np.frombuffer(ids, "<u4")).decode("utf-8", "replace")
                     for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    picked = tokens.select("doc_id", "ids")
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, text string")


def document_round_trips(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level ids, and the digest of what they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, with_decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
