"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is one byte array with the offsets of its texts. Words are
runs of bytes that a 256-entry table accepts, which works on UTF-8 as long as
the table treats all bytes from 0x80 on alike. Hashes are 64-bit: two
different words or windows share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FACTOR = 0x9E3779B97F4A7C15
_WORD_FACTOR = 0xD6E8FEB86659FD93


def blank_separated() -> np.ndarray:
    """Table of the bytes in words that blanks separate: all but 0x20 and 0x09-0x0D."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def alphanumeric() -> np.ndarray:
    """Table of the bytes in words of digits, Latin letters and all non-ASCII characters."""
    table = np.zeros(256, dtype=bool)
    for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = True
    return table


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and the offsets of the texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts of about ``most_bytes``; a longer text is a run of its own."""
    offsets = text_bytes(texts)[1]
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and for each text (and the end) the number of words before it."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = table[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] = inside[borders]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class WordHasher:
    """64-bit hashes of words and of windows of words; keeps its tables of powers between batches."""

    def __init__(self, lower: bool = False):
        """With ``lower``, A-Z count as a-z."""
        self.values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
        if lower:
            self.values[0x41:0x5B] = self.values[0x61:0x7B]
        self.tables: dict[int, np.ndarray] = {}

    def _powers(self, factor: int, count: int) -> np.ndarray:
        if factor not in self.tables or len(self.tables[factor]) < count:
            powers = np.full(max(count, 1 << 19), factor, dtype=np.uint64)
            powers[0] = 1
            self.tables[factor] = np.cumprod(powers, dtype=np.uint64)
        return self.tables[factor][:count]

    def _range_sums(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray, factor: int) -> np.ndarray:
        """Polynomial hash of values[start:end] for every range, by differences of one running sum."""
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._powers(factor, len(values)), out=sums[1:])
        back = self._powers(pow(factor, -1, 1 << 64), len(values) + 1)
        return (sums[ends] - sums[starts]) * back[starts]

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of every word, from the results of ``text_bytes`` and ``word_spans``."""
        return mixed(self._range_sums(self.values[data], starts, ends, _FACTOR))

    def windows(self, words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words within one text, and the word each starts at.

        ``words`` are hashes of words, ``first`` is the third result of ``word_spans``.
        """
        at = np.arange(max(0, len(words) - size + 1))
        end_of_text = np.repeat(first[1:], np.diff(first))
        at = at[at + size <= end_of_text[:len(at)]]
        return mixed(self._range_sums(words, at, at + size, _WORD_FACTOR)), at


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int, hasher: WordHasher) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` blank-separated words.

    A text with fewer words has one run, all of them; one without words has none.
    """
    table = blank_separated()
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for begin, end in slices(texts):
        data, offsets = text_bytes(texts.slice(begin, end - begin))
        starts, ends, first = word_spans(data, offsets, table)
        words = hasher.words(data, starts, ends)
        runs, at = hasher.windows(words, first, size)
        cuts = np.searchsorted(at, first)
        for doc in range(end - begin):
            own = runs[cuts[doc]:cuts[doc + 1]]
            if not len(own) and first[doc] < first[doc + 1]:
                short = words[first[doc]:first[doc + 1]]
                own = hasher.windows(short, np.array([0, len(short)]), len(short))[0]
            yield np.unique(own)
