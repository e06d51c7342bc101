"""Removing lines and passages that already stand in an earlier document.

Whole lines are compared first of all.  As texts also share passages inside
longer lines, all words are cut into short pieces as well, at places that the
words themselves decide, so that a shared passage is cut alike wherever it
stands.  Successive pieces that together are long enough form a chain, and a
chain is removed if it stands as a whole in an earlier document: common phrases
from several documents don't add up to a shared passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.lookup import to_keys, with_corpus_figures
from growthkit.llm.words import Words, follow, mix, split_words, text_bytes
from growthkit.sources.tables import read_table

#: Shorter lines and passages recur by chance in unrelated texts, so they stay.
LINE_WORDS, PASSAGE_WORDS = 4, 20
#: A piece begins at a word pair whose hash is the least among this many on either side.
REACH = 3
LAST = np.iinfo(np.int64).max
#: An odd factor and its inverse modulo 2**64, for digests of word runs from running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def _line_starts(data: np.ndarray, words: Words) -> np.ndarray:
    """Whether each word is the first of a line."""
    line = np.concatenate([[0], np.cumsum(data == 0x0A)])[words.starts]
    return np.diff(line, prepend=-1) > 0


def _piece_starts(words: Words) -> np.ndarray:
    """Whether each word is the first of a piece; only words of the same text have a say in it."""
    text = words.text_of_word()
    following = np.where(np.diff(text, append=-1) == 0, np.append(words.hashes[1:], np.uint64(0)), np.uint64(0))
    pairs = mix(follow(words.hashes, following))
    least = np.ones(len(pairs), bool)
    for k in range(1, min(REACH + 1, len(pairs))):
        near = text[k:] == text[:-k]
        least[k:] &= ~near | (pairs[k:] <= pairs[:-k])
        least[:-k] &= ~near | (pairs[:-k] <= pairs[k:])
    return least


def _lines(begins: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First words, and the words after the last, of the runs between ``begins`` of ``least`` words or more."""
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(begins))
    enough = last - first >= least
    return first[enough], last[enough]


def _chains(words: Words, begins: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest chains of successive pieces with ``least`` words or more, from each piece on and up to each piece.

    Any longer chain is covered by those within it.
    """
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(begins))
    text = np.searchsorted(words.first, first, "right") - 1
    onward = first + least <= words.first[text + 1]
    back = last - least >= words.first[text]
    firsts = np.concatenate([first[onward], first[np.searchsorted(first, last[back] - least, "right") - 1]])
    lasts = np.concatenate([last[np.searchsorted(last, first[onward] + least)], last[back]])
    chains = np.unique(firsts * (len(begins) + 1) + lasts)
    return chains // (len(begins) + 1), chains % (len(begins) + 1)


class Units:
    """Runs of words inside one text each, from ``first`` up to before ``last``.

    ``digests`` depend on the words and their order.
    """

    def __init__(self, words: Words, first: np.ndarray, last: np.ndarray):
        n = len(words.hashes)
        powers = np.cumprod(np.full(n, BASE, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes) * powers)])
        inverse = np.cumprod(np.full(n, INVERSE, np.uint64))
        self.first, self.last = first, last
        self.digests = to_keys(mix((sums[last] - sums[first]) * inverse[first]))
        self.text = np.searchsorted(words.first, first, "right") - 1

    def repeated(self, owner: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Whether each unit stands in a text that owns it (of smaller rank), or higher up in its own."""
        order = np.lexsort((self.first, self.digests, self.text))
        digests, text = self.digests[order], self.text[order]
        new = np.ones(len(order), bool)
        new[1:] = (digests[1:] != digests[:-1]) | (text[1:] != text[:-1])
        highest = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        again = np.zeros(len(order), bool)
        again[order] = self.first[order] >= self.last[highest]  # a run that overlaps the highest one is part of it
        return again | (owner < ranks[self.text])


def _units(table: pa.Table, line_words: int, passage_words: int) -> tuple[np.ndarray, np.ndarray, Words, list[Units]]:
    """The texts' bytes, their bounds, their words, and the lines and chains of pieces of those."""
    data, bounds = text_bytes(table["text"])
    words = split_words(table["text"])
    if not len(words.hashes):
        return data, bounds, words, []
    begins = np.zeros(len(words.hashes), bool)
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    lines = Units(words, *_lines(begins | _line_starts(data, words), line_words))
    chains = Units(words, *_chains(words, begins | _piece_starts(words), passage_words))
    return data, bounds, words, [lines, chains]


def _functions(columns: list[str], line_words: int, passage_words: int):
    """What a block asks about (the smallest rank that has each unit) and what becomes of its texts."""

    def items(table: pa.Table) -> tuple[np.ndarray, np.ndarray, tuple]:
        ranks = table["rank"].to_numpy()
        found = _units(table, line_words, passage_words)
        digests = np.concatenate([np.empty(0, np.uint64), *(u.digests for u in found[3])])
        return digests, np.concatenate([ranks[:0], *(ranks[u.text] for u in found[3])]), found

    def use(table: pa.Table, found: tuple, owner: np.ndarray) -> pa.Table:
        ranks = table["rank"].to_numpy()
        data, bounds, words, both = found
        lost = np.zeros(len(words.hashes) + 1, np.int64)
        if both:
            for units, owners in zip(both, np.split(owner, [len(both[0].text)]), strict=True):
                gone = units.repeated(owners, ranks)
                np.add.at(lost, units.first[gone], 1)
                np.add.at(lost, units.last[gone], -1)
        lost = np.cumsum(lost)[:-1] > 0
        # Each word goes with what follows it up to the next word or the text's end.
        ends = np.append(words.starts[1:], len(data))[: len(lost)]
        filled = np.diff(words.first) > 0
        ends[words.first[1:][filled] - 1] = bounds[1:][filled]
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, words.starts[lost], 1)
        np.add.at(edge, ends[lost], -1)
        keep = np.cumsum(edge)[:-1] == 0
        at = np.concatenate([[0], np.cumsum(keep)])[bounds]
        text = pa.LargeStringArray.from_buffers(len(table), pa.py_buffer(at), pa.py_buffer(data[keep]))
        made = {"text": text.cast(pa.string()), "removed": _spans(data, bounds, ~keep)}
        return pa.table({c: made[c] if c in made else table[c] for c in columns})

    return items, use


def _spans(data: np.ndarray, bounds: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The runs of ``gone`` bytes in each text, as positions of characters."""
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = gone[1:] != gone[:-1]
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    starts, ends = starts[gone[starts]], ends[gone[starts]]
    text = np.searchsorted(bounds, starts, "right") - 1
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = letters[bounds[text]]
    spans = [pa.array((letters[p] - base).astype(np.int32)) for p in (starts, ends)]
    cuts = np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(spans, ["start", "end"]))


def drop_repeated_lines(
    docs: DataFrame, line_words: int = LINE_WORDS, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """``docs`` with ``text`` freed of lines and passages that a smaller doc_id has, or that stand higher up.

    They are compared by their words, lower-cased (A-Z), whatever white space
    lies between them.  Lines of fewer than ``line_words`` words stay unless
    they belong to a repeated passage, and passages of fewer than
    ``passage_words`` always do; each must stand as a whole in one place.  Of a passage within other text, a few words at
    either end can stay.  White space goes with the word before it.  ``removed`` lists the lost stretches by their places in the
    original text, in characters.  All rows and other columns stay; a text can
    become empty, and a null text does.  Rows that share a doc_id don't take
    lines from each other; a null doc_id ranks last.  A column called removed is
    replaced.
    """
    docs = docs.drop("removed").withColumn("text", F.coalesce("text", F.lit("")))
    schema = docs.withColumn("removed", F.lit(None).cast("array<struct<start: int, end: int>>")).schema
    ranked = docs.withColumn("rank", F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))))
    return with_corpus_figures(ranked, *_functions(schema.names, line_words, passage_words), schema, least=True)


def documents_without_repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without what an earlier document has, and where that stood."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
