"""Words of whole Arrow text columns, found and hashed with array operations.

The operators that read every word of a corpus run inside Spark tasks on Arrow
batches.  Splitting, lower-casing and hashing work on the UTF-8 bytes of many
texts at once, so no Python statement runs once per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text handled at once inside a task; a longer text is handled alone.
SLICE_BYTES = 2 << 20

_BYTES = np.arange(256, dtype=np.uint8)
LOWER_ASCII = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

#: Bytes of words that are runs of anything but blanks, tabs and line ends.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words that are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
    | ((_BYTES >= 65) & (_BYTES <= 90)) | (_BYTES >= 128)
)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finishing step of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def follow(h: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a word sequence from that of its beginning and of its last word."""
    return mix(h * np.uint64(0x9E3779B97F4A7C15) + word)


#: A 64-bit number for each lower-cased byte at each of 64 places; a word's hash sums them.
_PLACES = 64
_PARTS = mix(np.arange(1, _PLACES * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PARTS = _PARTS.reshape(_PLACES, 256)[:, LOWER_ASCII].ravel()


@dataclass
class Words:
    """The words of some texts, in order.

    ``hashes`` has 64 bits for each lower-cased (A-Z only) word, ``starts`` and
    ``ends`` its bytes in the joined texts, and ``first`` the number of each
    text's first word, with one more entry past the last text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each starts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def split_words(texts: pa.Array, kind: np.ndarray = SPACED) -> Words:
    """The words of ``texts``; ``kind`` says which bytes belong to words."""
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    edges = inside[1:] != inside[:-1]
    borders = bounds[1:-1]
    split = np.unique(borders[inside[borders] & inside[borders + 1]])  # texts that meet inside a run
    marks = np.flatnonzero(edges)
    starts, ends = marks[::2], marks[1::2]
    if len(split):
        starts, ends = np.sort(np.append(starts, split)), np.sort(np.append(ends, split))
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.empty(0, np.uint64), starts, ends, first)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    letters = data[inside[1:-1]]
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(offsets.astype(np.int32), lengths)
    parts = _PARTS[((place & (_PLACES - 1)) << 8) + letters]
    if lengths.max() > _PLACES:
        parts *= ((place >> 6) * 2 + 1).astype(np.uint64)
    return Words(mix(np.add.reduceat(parts, offsets) + lengths.astype(np.uint64)), starts, ends, first)


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the word each starts at."""
    last = np.repeat(words.first[1:], np.diff(words.first)) - n
    starts = np.flatnonzero(np.arange(len(words.hashes)) <= last)
    h = words.hashes[starts]
    for k in range(1, n):
        h = follow(h, words.hashes[starts + k])
    return h, starts


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces that hold at most ``limit`` bytes of text, or one text."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
