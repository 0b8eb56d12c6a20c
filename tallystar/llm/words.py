"""Texts cut into words without copying them, and rows of different lengths in flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK, LINE_BREAK = 0x20, 0x0A


@dataclass
class Ragged:
    """Rows of different lengths: row ``i`` is ``values[starts[i]:starts[i + 1]]``."""
    values: np.ndarray
    starts: np.ndarray

    def take(self, rows: np.ndarray) -> Ragged:
        lengths = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        place = np.repeat(self.starts[:-1][rows] - starts[:-1], lengths) + np.arange(starts[-1])
        return Ragged(self.values[place], starts)

    def merge_rows(self, firsts: np.ndarray) -> Ragged:
        """Rows joined into longer ones; ``firsts`` says where each begins, and has one entry more than there are."""
        return Ragged(self.values, self.starts[firsts])


def spans(data: np.ndarray, starts: np.ndarray) -> pa.LargeStringArray:
    """The parts of UTF-8 ``data`` between neighbouring ``starts``, as strings that share its memory."""
    return pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def bytes_of(texts: pa.Array) -> Ragged:
    """The UTF-8 bytes of a string array; a null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Ragged(data[starts[0]:starts[-1]], starts - starts[0])


def follows_visible(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each position ``at`` of UTF-8 ``data`` is surely no white space or control.

    Of the characters beyond ASCII, those that start like a blank are taken for one.
    """
    last, second, third = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    short = second >= 0xC3
    long = (second < 0xC0) & ~((third >= 0xE1) & (third <= 0xE3))
    return (at > 0) & ((last > BLANK) & (last < 0x7F) | (last >= 0x80) & (short | long))


def cut_words(texts: Ragged) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts before every blank or line break that follows a visible character.

    Returns all words in a row, each distinct one listed once in their
    dictionary, and the number of words before each text and after the last.
    A word keeps the white space that it starts with, so the words of a text
    joined together are that text.
    """
    at = np.flatnonzero((texts.values == BLANK) | (texts.values == LINE_BREAK))
    edge = np.zeros(len(texts.values) + 1, bool)
    edge[at[follows_visible(texts.values, at)]] = True
    edge[texts.starts] = True
    starts = np.flatnonzero(edge)
    return spans(texts.values, starts).dictionary_encode(), np.searchsorted(starts, texts.starts)
