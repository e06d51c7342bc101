"""Finding benchmark passages in training texts with suffix arrays.

The words of a few megabytes of documents form one shard with its own suffix
array.  All suffixes of all benchmark texts are looked up in it at once by
binary search, word by word, which yields every place where its first words
stand.  From each place where the words before differ, the texts are followed
as far as they agree: the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.storage import saved
from growthkit.llm.words import ALPHANUMERIC, Words, slices, split_words
from growthkit.sources.tables import read_table

WINDOW = 13
#: Benchmark text that one pass over the documents looks up; more text takes more passes.
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 8 << 20
#: Places of benchmark suffixes that are followed at once.
PLACES = 1 << 20

MATCH = "item_id: string, item_start: int, start: int, end: int"


class SuffixArray:
    """The word positions of some texts, ordered by the words that follow up to a depth.

    ``rank`` numbers the distinct words; a text's end sorts before any word.
    """

    def __init__(self, words: Words, depth: int):
        n = len(words.hashes)
        self.vocabulary, rank = np.unique(words.hashes, return_inverse=True)
        self.ends = np.repeat(words.first[1:], np.diff(words.first))
        self.rank = rank
        order = np.argsort(rank, kind="stable")
        rank = np.searchsorted(rank[order], rank)  # a group's rank is the place of its first member
        known = 1
        while known < depth:
            # Only places in groups that are still larger than one are sorted further.
            new = np.concatenate([[True], rank[order[1:]] != rank[order[:-1]]]) if n else np.empty(0, bool)
            open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
            if not len(open_):
                break
            at = order[open_]
            ahead = at + known
            follower = np.where(ahead < self.ends[at], rank[np.minimum(ahead, n - 1)] + 1, 0)
            again = np.lexsort((follower, rank[at]))
            at, follower = at[again], follower[again]
            order[open_] = at
            group = rank[at]
            first = np.concatenate([[True], (group[1:] != group[:-1]) | (follower[1:] != follower[:-1])])
            rank = rank.copy()
            rank[at] = open_[np.flatnonzero(first)][np.cumsum(first) - 1]
            known *= 2
        self.order = order

    def _ahead(self, entry: np.ndarray, by: int) -> np.ndarray:
        """The word ``by`` places after the start of each entry, or -1 behind the text's end."""
        at = self.order[entry]
        return np.where(at + by < self.ends[at], self.rank[np.minimum(at + by, len(self.rank) - 1)], -1)

    def _bound(self, low: np.ndarray, high: np.ndarray, by: int, word: np.ndarray) -> np.ndarray:
        """In each range of entries, the first whose word ``by`` places on is not below ``word``."""
        low, high = low.copy(), high.copy()
        while (still := low < high).any():
            middle = (low + high) // 2
            below = still & (self._ahead(np.minimum(middle, len(self.order) - 1), by) < word)
            low = np.where(below, middle + 1, low)
            high = np.where(still & ~below, middle, high)
        return low

    def search(self, tests: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each test suffix the range of entries that begin with its first ``window`` words.

        A test of fewer words is looked up as a whole.  The third result is the
        number of words that had to match; the range is empty where they don't.
        """
        size = np.repeat(np.diff(tests.first), np.diff(tests.first))
        need = np.minimum(window, size)
        ends = np.repeat(tests.first[1:], np.diff(tests.first))
        place = np.searchsorted(self.vocabulary, tests.hashes)
        known = self.vocabulary[np.minimum(place, len(self.vocabulary) - 1)] == tests.hashes
        word = np.where(known, place, -2)
        low, high = np.zeros(len(word), np.int64), np.full(len(word), len(self.order))
        live = np.flatnonzero(np.arange(len(word)) + need <= ends)
        high[np.setdiff1d(np.arange(len(word)), live)] = 0
        for depth in range(window):
            live = live[(depth < need[live]) & (low[live] < high[live])]
            wanted = word[live + depth]
            first = self._bound(low[live], high[live], depth, wanted)
            last = self._bound(first, high[live], depth, wanted + 1)
            low[live], high[live] = first, np.where(wanted >= 0, last, first)
        return low, high, need


def _runs(covered: np.ndarray, first: np.ndarray) -> pa.Array:
    """Runs of covered words in each text, as positions of words."""
    edge = np.zeros(len(covered) + 1, bool)
    edge[1:-1] = covered[1:] != covered[:-1]
    edge[first] = True
    edge[-1] = True
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    starts, ends = starts[covered[starts]], ends[covered[starts]]
    text = np.searchsorted(first, starts, "right") - 1
    cuts = np.searchsorted(text, np.arange(len(first))).astype(np.int32)
    spans = [pa.array((p - first[text]).astype(np.int32)) for p in (starts, ends)]
    return pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(spans, ["start", "end"]))


def _longest_matches(array: SuffixArray, words: Words, tests: Words, window: int) -> np.ndarray:
    """Rows of test, place in the test, place in ``words`` and length of all longest verbatim matches.

    A match has ``window`` words or is a whole shorter test.  Of those of one test
    that begin at the same word, the longest is kept.
    """
    low, high, _ = array.search(tests, window)
    found = np.flatnonzero(high > low)
    test_of = tests.text_of_word()
    done = np.cumsum(high[found] - low[found])
    matches = [np.empty((4, 0), np.int64)]
    begin = 0
    while begin < len(found):
        before = done[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(done, before + PLACES, "right")))
        suffixes, begin = found[begin:end], end
        times = high[suffixes] - low[suffixes]
        suffix = np.repeat(suffixes, times)
        at = array.order[np.arange(len(suffix)) - np.repeat(np.cumsum(times) - times - low[suffixes], times)]
        opens = np.isin(suffix, tests.first) | np.isin(at, words.first)
        new = opens | (tests.hashes[suffix - 1] != words.hashes[at - 1])
        suffix, at = suffix[new], at[new]
        test = test_of[suffix]
        room = np.minimum(tests.first[test + 1] - suffix, array.ends[at] - at)
        length = np.minimum(window, room)
        live = np.flatnonzero(length < room)
        while len(live):
            same = tests.hashes[suffix[live] + length[live]] == words.hashes[at[live] + length[live]]
            live = live[same]
            length[live] += 1
            live = live[length[live] < room[live]]
        matches.append(_longest_first(np.stack([test, suffix - tests.first[test], at, length])))
    return _longest_first(np.concatenate(matches, axis=1))


def _longest_first(matches: np.ndarray) -> np.ndarray:
    """The longest match of each test and place in the documents, the earliest in the test of equal ones."""
    test, begin, at, length = matches
    matches = matches[:, np.lexsort((begin, -length, test, at))]
    again = (matches[0, 1:] == matches[0, :-1]) & (matches[2, 1:] == matches[2, :-1])
    return matches[:, np.concatenate([[True], ~again])[: matches.shape[1]]]


def _search_shard(part: pa.RecordBatch, tests: Words, names: pa.Array, window: int) -> list[pa.Array]:
    """n_words, hits, matches and items of each document, joined with what an earlier pass found."""
    words = split_words(part["text"], ALPHANUMERIC)
    matches = np.empty((4, 0), np.int64)
    if len(words.hashes) and len(tests.hashes):
        matches = _longest_matches(SuffixArray(words, window), words, tests, window)
    test, begin, at, length = matches
    row = np.searchsorted(words.first, at, "right") - 1
    start = at - words.first[row]
    new = pa.table(
        {"row": row, "item_id": names.take(pa.array(test)), "item_start": begin, "start": start, "end": start + length}
    )
    old = part["matches"]
    rows = np.repeat(np.arange(len(part)), old.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    old = pa.table([pa.array(rows), *old.flatten().flatten()], new.column_names)
    both = pa.concat_tables([old.cast(new.schema), new]).sort_by([(c, "ascending") for c in ("row", "start", "end", "item_id")])
    row, start, end = (both[c].to_numpy() for c in ("row", "start", "end"))
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, words.first[row] + start, 1)
    np.add.at(cover, words.first[row] + end, -1)
    named = both.select(["row", "item_id"]).filter(both["item_id"].is_valid()).group_by(["row", "item_id"]).aggregate([])
    named = named.sort_by([("row", "ascending"), ("item_id", "ascending")])
    fields = [both["item_id"].combine_chunks(), *(both[c].combine_chunks().cast(pa.int32()) for c in both.column_names[2:])]
    return [
        pa.array(np.diff(words.first), pa.int64()),
        _runs(np.cumsum(cover)[:-1] > 0, words.first),
        _lists(row, pa.StructArray.from_arrays(fields, both.column_names[1:]), len(part)),
        _lists(named["row"].to_numpy(), named["item_id"].combine_chunks(), len(part)),
    ]


def _lists(row: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """One list for each row, of the values that ``row`` (ascending) gives it."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)), values)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, the ``hits`` and ``matches`` of benchmark passages, and the ``items`` these come from.

    Words are lower-cased (A-Z) runs of letters, digits and characters beyond
    ASCII.  A hit is a run of document words covered by occurrences of any
    ``window`` successive words of a benchmark text, or of a whole text that has
    fewer; ``start`` and ``end`` count words.  ``matches`` are the longest verbatim
    matches with single items that make up the hits: item_id, ``item_start`` (the
    match's first word in the item), start and end.  Of an item's matches that begin
    at the same document word, only the longest is listed.  ``items`` are the distinct item_id
    values, as sorted strings; hits of items without an id count, but aren't
    named.  Null texts have no words.  All rows and other columns stay; columns
    with the names of the new ones are replaced.

    The benchmark is looked up in blocks of bounded size, each in one pass, whose
    result is written before the next block is read.
    """
    plain = docs.drop("n_words", "hits", "matches", "items")
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    tests = tests.distinct()
    blocks = 1 + (tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = plain.withColumns(
        {
            "n_words": F.lit(None).cast("long"),
            "hits": F.lit(None).cast("array<struct<start: int, end: int>>"),
            "matches": F.lit(None).cast(f"array<struct<{MATCH}>>"),
            "items": F.lit(None).cast("array<string>"),
        }
    )
    for block in range(blocks):
        found = saved(found, "benchmark-passages") if block else found
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = found.mapInArrow(_pass(found.sparkSession, rows, window, len(plain.columns)), found.schema)
    return found


def _pass(spark: SparkSession, rows: pa.Table, window: int, kept: int):
    """Function that looks one block of the benchmark up in all documents."""
    shared = spark.sparkContext.broadcast((rows["item_id"].to_pylist(), rows["text"].to_pylist()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts = shared.value
        tests = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                columns = [*part.columns[:kept], *_search_shard(part, tests, pa.array(names, pa.string()), window)]
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return search


def with_contamination(found: DataFrame, share: float = 0.05) -> DataFrame:
    """Adds n_hit and ``contaminated``: whether benchmark passages make up ``share`` of the words or more."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share) - 1e-9)
    )


def document_contamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_contamination(find_benchmark_passages(docs, read_table(spark, base_dir, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "hits",
        "matches",
    )
