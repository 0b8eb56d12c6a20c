"""Token ids of many texts at once.

A pre-tokenizer never joins characters across a single blank or line break, so
a text's ids are those of its words in a row. Each distinct word is encoded
once and its ids are copied to every place where it stands. Texts with runs of
white space, which a byte-level tokenizer treats by their length, are encoded
whole.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallystar.llm.worker import keep

CUT = "\x01"
SPACE_RUN = r"[\s\p{Z}\x{85}\x{1c}-\x{1f}\x{0b}]{2}|\x01"
BATCH_BYTES = 4 << 20
JOINED_WORDS = 512
ENCODED_WORDS = 64 * JOINED_WORDS
WORD_OVERHEAD = 200


class TextEncoder:
    """Encodes Arrow string arrays with one tokenizer file; keeps the ids of words that take up to ``cached_bytes``.

    A word counts as its letters and ``WORD_OVERHEAD`` bytes for its entry and ids.
    """

    def __init__(self, tokenizer_path: str, end_id: int, cached_bytes: int = 200 << 20):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = True
        self.end_id = end_id
        self.cached_bytes = cached_bytes
        with open(tokenizer_path, encoding="utf-8") as f:
            self.keeps_spaces = not (json.load(f).get("normalizer") or {}).get("normalizers")
        self.mark = "\n" if self.keeps_spaces else f" {CUT} "
        self.mark_id = self._encode([self.mark])[0][0]
        self._reset()

    def _reset(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.used = self.bytes = 0

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and how many each has.

        Words are joined by a mark that is always one id of its own, which costs
        far less than a call for each word. A part in which a word holds the mark
        itself has too many of them and is encoded word by word. The tokenizer's
        own results take some hundred bytes an id, so it gets ``ENCODED_WORDS`` at a time.
        """
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for first in range(0, len(words), ENCODED_WORDS):
            some = words[first:first + ENCODED_WORDS]
            parts = [some[i:i + JOINED_WORDS] for i in range(0, len(some), JOINED_WORDS)]
            for part, found in zip(parts, self._encode([self.mark.join([*part, ""]) for part in parts])):
                ends = np.flatnonzero(found == self.mark_id)
                if len(ends) == len(part) and ends[-1] == len(found) - 1:
                    ids.append(np.delete(found, ends))
                    lengths.append(np.diff(ends, prepend=-1) - 1)
                else:
                    single = self._encode(part)
                    ids.extend(single)
                    lengths.append(np.fromiter(map(len, single), np.int64, len(single)))
        return np.concatenate(ids), np.concatenate(lengths)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Positions of ``words`` in the store, after encoding the new ones."""
        new = [w for w in words if w not in self.known]
        size = sum(map(len, new)) + WORD_OVERHEAD * len(new)
        if self.bytes + size > self.cached_bytes and self.known:
            self._reset()
            new, size = words, sum(map(len, words)) + WORD_OVERHEAD * len(words)
        self.bytes += size
        encoded, lengths = self._encode_words(new)
        total = len(encoded)
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.empty(self.used + 2 * total, np.uint32)])
        self.ids[self.used:self.used + total] = encoded
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used += total
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        if self.keeps_spaces:
            texts = pc.replace_substring(pc.replace_substring(texts, " ", CUT + " "), "\n", f"{CUT}\n{CUT}")
            words = pc.split_pattern(texts, CUT)
        else:
            words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # ten times as fast as to_pylist
        place = self._learn(distinct)[coded.indices.to_numpy()]
        lengths = self.lengths[place]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[place] - ends + lengths, lengths) + np.arange(total)]
        cuts = np.concatenate([[0], ends])[words.offsets.to_numpy()[1:-1]]
        return np.split(ids, cuts)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text (null: empty), each followed by the end id."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        odd = np.zeros(len(texts), bool)
        if self.keeps_spaces:
            odd = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
        out: list = [None] * len(texts)
        plain = np.flatnonzero(~odd)
        if len(plain):
            for i, ids in zip(plain, self._by_word(texts.take(pa.array(plain)))):
                out[i] = ids
        for i in np.flatnonzero(odd):
            out[i] = self._encode([texts[int(i)].as_py()])[0]
        return [np.append(ids, np.uint32(self.end_id)) for ids in out]


def encoder(tokenizer_path: str, end_id: int) -> TextEncoder:
    """The encoder of this process, so that later tasks find the words that earlier ones have learnt.

    A task has one core, so the tokenizer starts no threads of its own: each would hold memory too.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return keep(("encoder", tokenizer_path, end_id), lambda: TextEncoder(tokenizer_path, end_id))


def small_batches(batch: pa.RecordBatch, column: str, most_bytes: int = BATCH_BYTES):
    """Slices of ``batch`` whose texts in ``column`` add up to about ``most_bytes``; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most_bytes
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, stop in zip([0, *edges], [*edges, len(sizes)]):
        if stop > start:
            yield batch.slice(start, stop - start)
