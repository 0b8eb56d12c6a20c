"""Alignment of two tokenizers over the corpus: which tokens end together, and how often.

The tokens of two vocabularies can only end at the same byte of a text if the
bytes of one end with those of the other. The vocabularies alone thus bound the
pairs that any corpus can hold, and a minimal perfect hash of these pairs gives
each a place in one dense vector of counts.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallystar.llm.pair_hash import PairHash
from tallystar.llm.storage import materialise
from tallystar.llm.tokens import small_batches
from tallystar.llm.words import Ragged, bytes_of, cut_words, follows_visible, spans
from tallystar.llm.worker import keep

BLOCK_BYTES = 4 << 20
JOINED_WORDS = 1024
PARTS_AT_ONCE = 16
LEAD = "a"
SEGMENT, FAN_IN = 1 << 16, 16


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if it is printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelSide:
    """Tokens of a byte-level tokenizer file; special tokens are ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        letters = byte_letters()
        with open(path, encoding="utf-8") as file:
            special = {t["id"] for t in json.load(file)["added_tokens"]}
        self.tokens = np.full(self.tokenizer.get_vocab_size(), b"", object)
        for token, i in self.tokenizer.get_vocab().items():
            self.tokens[i] = token.encode() if i in special else bytes(letters[c] for c in token)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int64) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class PieceSide:
    """Tokens of a piece model, which puts a blank before every text.

    Texts are given with a lead-in that takes this blank, and its tokens are dropped.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.tokens = np.empty(len(pieces), object)
        for i, piece in enumerate(pieces):
            self.tokens[i] = bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
        self.lead = len(self.model.encode(LEAD))
        #: a piece that goes on after a blank or line break could join two words
        self.joins_words = any(" " in text.lstrip(" ") or "\n" in text[1:]
                               for text in (piece.replace("▁", " ") for piece in pieces))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids[self.lead:], np.int64) for ids in self.model.encode([LEAD + t for t in texts], num_threads=1)]


@dataclass
class Block:
    """The aligned words of some texts: a row for each distinct word, the last row for words without tokens."""
    first: Ragged
    second: Ragged
    links: Ragged
    groups: pa.LargeStringArray
    rows: np.ndarray
    firsts: np.ndarray
    whole: np.ndarray

    def per_text(self, of_row: np.ndarray) -> np.ndarray:
        """Sums over the words of each text of a value that each distinct word has; 0 for texts without tokens."""
        total = np.concatenate([[0], np.cumsum(of_row[self.rows])])
        return np.where(self.whole, np.diff(total[self.firsts]), 0)


class Aligner:
    """Cuts texts into groups of tokens of both sides that cover the same bytes."""

    def __init__(self, first: ByteLevelSide, second: PieceSide):
        self.first, self.second = first, second
        self.sizes = [np.fromiter(map(len, side.tokens), np.int64, len(side.tokens)) for side in (first, second)]
        # how each id is written, with what may stand after it: at the odd places what ends its part of a group
        self.written = pa.array([f"{i}{mark}" for side, end in ((first, "|"), (second, ";"))
                                 for i in range(len(side.tokens)) for mark in (",", end)], pa.large_string())

    def possible_pairs(self) -> np.ndarray:
        """Keys of all pairs of tokens of which one's bytes end with the other's; no others can end together."""
        by_bytes = []
        for side in (self.first, self.second):
            ids = defaultdict(list)
            for i, token in enumerate(side.tokens):
                ids[token].append(i)
            by_bytes.append(ids)
        one, two = by_bytes
        pairs = {(a, b) for token, ids in one.items() for k in range(len(token)) for b in two.get(token[k:], ()) for a in ids}
        pairs |= {(a, b) for token, ids in two.items() for k in range(1, len(token)) for a in one.get(token[k:], ()) for b in ids}
        pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        return pairs[:, 0] << 32 | pairs[:, 1]

    def _encode(self, words: Ragged, parts: list[np.ndarray]) -> tuple[list, list[np.ndarray]]:
        """``(part, first side's ids, second side's ids)`` of parts whose tokens give their bytes back, and the other parts."""
        done, failed = [], []
        for start in range(0, len(parts), PARTS_AT_ONCE):
            some = parts[start:start + PARTS_AT_ONCE]
            texts = [words.take(part).values.tobytes() for part in some]
            decoded = [text.decode() for text in texts]
            for part, text, a, b in zip(some, texts, self.first.encode(decoded), self.second.encode(decoded)):
                same = all(b"".join(side.tokens[ids]) == text for side, ids in ((self.first, a), (self.second, b)))
                done.append((part, a, b)) if same else failed.append(part)
        return done, failed

    def align(self, texts: pa.Array) -> Block:
        """Align texts, each with a blank before it; every distinct word is encoded once.

        Words are encoded many at a time. No token spans the border of two words
        in a row, as the first ends in a visible character and the next starts
        with white space; a word that doesn't end so is encoded alone, and so
        are the words of a part whose tokens differ from its bytes.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        lead = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string())
        texts = bytes_of(pc.binary_join_element_wise(lead, texts, pa.scalar("", pa.large_string())))
        if self.second.joins_words:
            coded, firsts = spans(texts.values, np.unique(texts.starts)).dictionary_encode(), np.cumsum(
                np.concatenate([[0], np.diff(texts.starts) > 0]))
        else:
            coded, firsts = cut_words(texts)
        words = bytes_of(coded.dictionary)
        alone = ~follows_visible(words.values, words.starts[1:]) | self.second.joins_words
        together = np.flatnonzero(~alone)
        done, failed = self._encode(words, [together[i:i + JOINED_WORDS] for i in range(0, len(together), JOINED_WORDS)]
                                    + list(np.flatnonzero(alone)[:, None]))
        done += self._encode(words, [word for part in failed if len(part) > 1 for word in part[:, None]])[0]

        order, a, b = (np.concatenate([np.zeros(0, np.int64), *column]) for column in (zip(*done) if done else ((), (), ())))
        word_ends = np.cumsum(np.diff(words.starts)[order])
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.zeros(len(words.values) + 1, np.uint8)
        ends[a_ends] += 1
        ends[b_ends] += 2
        a_last, b_last = ends[a_ends] == 3, ends[b_ends] == 3

        def of_word(positions: np.ndarray) -> np.ndarray:
            """Where each word's entries start among those that end at ``positions``; the last row is empty."""
            last = np.searchsorted(positions, word_ends, side="right")
            return np.concatenate([[0], last, last[-1:] if len(last) else [0]])

        first, second = Ragged(a, of_word(a_ends)), Ragged(b, of_word(b_ends))
        links = Ragged(a[a_last] << 32 | b[b_last], of_word(a_ends[a_last]))
        # a group's tokens of the first side stand before those of the second
        a_through, b_through = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (a_last, b_last))
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + b_through[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        written[np.arange(len(b)) + a_through[np.cumsum(b_last) - b_last + 1]] = 2 * (b + len(self.first.tokens)) + b_last
        text = bytes_of(self.written.take(pa.array(written)))
        groups = spans(text.values, text.starts[first.starts + second.starts])

        row = np.full(len(words.starts) - 1, len(order))
        row[order] = np.arange(len(order))
        rows = row[coded.indices.to_numpy()]
        lost = np.concatenate([[0], np.cumsum(rows == len(order))])
        return Block(first, second, links, groups, rows, firsts, np.diff(lost[firsts]) == 0)


def aligner(first_path: str, second_path: str) -> Aligner:
    """The two vocabularies, which later tasks of the process find again."""
    return keep(("aligner", first_path, second_path), lambda: Aligner(ByteLevelSide(first_path), PieceSide(second_path)))


def sum_vectors(vectors: DataFrame, length: int) -> np.ndarray:
    """The sum of dense vectors of one length that lie in segments: ``vectors(part, segment, counts)``, ``part`` from 0 on.

    Sums form a tree: each group adds up to ``FAN_IN`` neighbouring parts of one
    segment, until one part is left. Only that one, whose length is fixed,
    reaches the driver.
    """
    def add(group: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c, np.int64) for c in group["counts"].to_pylist()], axis=0)
        return pa.table({"part": [group["part"][0].as_py() // FAN_IN], "segment": [group["segment"][0].as_py()],
                         "counts": [total.tobytes()]})

    parts = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        vectors = vectors.groupBy("segment", F.floor(F.col("part") / FAN_IN)).applyInArrow(
            add, "part long, segment long, counts binary")
        parts = -(-parts // FAN_IN)
    total = np.zeros((-(-length // SEGMENT), SEGMENT), np.int64)
    for row in vectors.collect():
        total[row.segment] = np.frombuffer(row.counts, np.int64)
    return total.ravel()[:length]


def count_links(docs: DataFrame, first_path: str, second_path: str, pairs: PairHash) -> np.ndarray:
    """How many links of all texts of ``docs(text)`` hold each pair, in the order of ``pairs``."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches):
        pairs, align = shared.value, aligner(first_path, second_path).align
        total = np.zeros(SEGMENT * -(-len(pairs.keys) // SEGMENT), np.int64)
        for whole in batches:
            for batch in small_batches(whole, "text", BLOCK_BYTES):
                block = align(batch["text"])
                words = np.repeat(block.whole, np.diff(block.firsts))
                seen = np.bincount(block.rows[words], minlength=len(block.links.starts) - 1)
                np.add.at(total, pairs.find(block.links.values), np.repeat(seen, np.diff(block.links.starts)))
        part = TaskContext.get().partitionId()
        for i, counts in enumerate(total.reshape(-1, SEGMENT)):
            if counts.any():
                yield pa.RecordBatch.from_pydict({"part": [part], "segment": [i], "counts": [counts.tobytes()]})

    vectors = materialise(docs.select("text").mapInArrow(run, "part long, segment long, counts binary"), "link-counts")
    return sum_vectors(vectors, len(pairs.keys))


def align_tokens(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Align the tokens of two tokenizers on each text of ``docs(doc_id, text)``, with a blank before it.

    A byte-level tokenizer file is the first side, a piece model the second.
    Tokens are cut into groups wherever both sides end; the two tokens that end
    there are linked. A first pass counts how many links of the corpus hold each
    pair of ids. The second aligns the texts again and looks the counts up.

    Columns: ``doc_id``, ``n_a``, ``n_b`` (tokens of each side), ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest that their second
    id has), ``count_sum`` and ``groups``, written as ``a1,a2|b1;a3|b2,b3``. A
    text that is null or empty, or whose tokens of either side don't give its
    bytes back, has no tokens: zeros and an empty ``groups``. Repeated rows
    count repeatedly.
    """
    pairs = PairHash(aligner(first_path, second_path).possible_pairs())
    counts = count_links(docs, first_path, second_path, pairs)
    second = pairs.keys & 0xFFFFFFFF
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    shared = docs.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[second]))

    def run(batches):
        (pairs, counts, best), align = shared.value, aligner(first_path, second_path).align
        for whole in batches:
            for batch in small_batches(whole, "text", BLOCK_BYTES):
                block = align(batch["text"])
                place = pairs.find(block.links.values)

                def summed(values: np.ndarray) -> np.ndarray:
                    return block.per_text(np.diff(np.concatenate([[0], np.cumsum(values)])[block.links.starts]))

                links = block.per_text(np.diff(block.links.starts))
                groups = bytes_of(block.groups.take(pa.array(block.rows)))
                ends = groups.starts[block.firsts]
                text = memoryview(groups.values)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"], "n_a": block.per_text(np.diff(block.first.starts)),
                    "n_b": block.per_text(np.diff(block.second.starts)), "n_groups": links, "n_links": links,
                    "n_best": summed(best[place]), "count_sum": summed(counts[place]),
                    "groups": pa.array([bytes(text[i:j - 1]) if ok and j > i else b""
                                        for i, j, ok in zip(ends[:-1], ends[1:], block.whole)], pa.binary())})

    picked = docs.select("doc_id", "text")
    return picked.mapInArrow(run, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, "
                             "n_groups long, n_links long, n_best long, count_sum long, groups binary").withColumn(
        "groups", F.col("groups").cast("string"))


def document_alignments(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokens of every document line up, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
