"""Phrases whose words stand together more often than chance would have it.

All phrases of a corpus are counted through a dictionary of its passages
(prefix-free parsing).  Pairs of words with certain hashes cut texts into chunks,
so equal passages give equal chunks wherever they stand.  Each chunk goes on for
a few words into the next one; a phrase belongs to the chunk that it starts in,
and is thus counted once.  Phrases are then counted inside the distinct chunks
only, each as often as its chunk occurs.

Most phrases of a corpus are rare.  Pairs are first counted by hashes of 40 bits
and words by 64, and a bitmap of fixed size remembers the frequent ones.  Only
phrases of frequent pairs are counted by their text.  The bitmap can let through
a rare phrase, which its true count removes, but never misses a frequent one.

Nor can every frequent phrase be among the best.  Among n words, one whose first
or last word stands f times scores at most 1000 n / f.  So phrases that begin or
end with a word of few occurrences are counted first, and those of more common
words only in languages where they could still outdo the last phrase found.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthkit.llm.lookup import grouped, pack_figures, unpack_figures
from growthkit.llm.storage import saved
from growthkit.llm.words import LOWER_ASCII, Words, follow, mix, slices, split_words, text_bytes
from growthkit.sources.tables import read_table

LONGEST = 5
#: One pair of words in so many starts a chunk.
CHUNK_WORDS = 32
#: Text of the dictionary that a task counts at once.
SLICE_BYTES = 4 << 20
KEY_BITS, BITMAP_BITS = 40, 27
#: The first limit for the words at a phrase's ends, in least counts, and how much wider the next one is at most.
FIRST_LIMIT, WIDER = 8, 16
#: Ranges of keys; each holds the sums of about this much dictionary text, and a whole part of the bitmap.
RANGE_BYTES, MOST_RANGES = 16 << 20, 1 << 16

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_BREAK = np.isin(np.arange(256), list(BREAKS))
_PART_OF_WORD = ~np.isin(np.arange(256), list(BLANKS + BREAKS))
_NO_SPACE = np.arange(256) != 0x20

CHUNKS = "lang string, chunk string, own int"
COUNTED = "lang string, phrase string, words int, n long, head long, tail long"
SUMS = "span int, keys binary, counts binary, words binary, times binary"
FREQUENT = "span int, bits binary, words binary, times binary"


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as texts; they may overlap."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of all texts, lower-cased, with one space between words, and how many phrases start in each."""
    for whole in batches:
        for batch in slices(whole, "text"):
            words = split_words(batch["text"], _PART_OF_WORD)
            n = len(words.hashes)
            if not n:
                continue
            data = text_bytes(batch["text"])[0]
            breaks = np.concatenate([[0], np.cumsum(_BREAK[data])])
            begins = np.concatenate([[True], breaks[words.starts[1:]] > breaks[words.ends[:-1]]])
            begins[words.first[:-1][np.diff(words.first) > 0]] = True
            pairs = follow(words.hashes[:-1], words.hashes[1:])
            cuts = begins.copy()
            cuts[:-1] |= ~begins[1:] & (pairs % np.uint64(CHUNK_WORDS) == 0)
            first = np.flatnonzero(cuts)
            after = np.append(first[1:], n)
            bounds = np.append(np.flatnonzero(begins), n)
            piece_end = bounds[np.searchsorted(bounds, first, "right")]
            last = np.minimum(after + LONGEST - 1, piece_end)

            lengths = words.ends - words.starts
            places = np.concatenate([[0], np.cumsum(lengths + 1)])
            spaced = np.full(places[-1], 0x20, np.uint8)
            spaced[np.arange(lengths.sum()) + np.repeat(np.arange(n), lengths)] = LOWER_ASCII[data[_PART_OF_WORD[data]]]
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": batch["lang"].take(pa.array(words.text_of_word()[first])),
                    "chunk": _strings(spaced, places[first], places[last] - 1),
                    "own": pa.array((after - first).astype(np.int32)),
                }
            )


class Passages:
    """The words of some chunks, with the hashes of the phrases that start at each."""

    def __init__(self, table: pa.Table):
        self.table = table
        self.words: Words = split_words(table["chunk"], _NO_SPACE)
        chunk = self.words.text_of_word()
        place = np.arange(len(chunk)) - self.words.first[:-1][chunk]
        self.chunk = chunk
        self.left = self.words.first[1:][chunk] - np.arange(len(chunk))
        self.own = place < table["own"].to_numpy()[chunk]
        self.weight = table["n"].to_numpy()[chunk]
        langs = table["lang"].combine_chunks().dictionary_encode()
        names = [hashlib.blake2b(lang.encode(), digest_size=8).digest() for lang in langs.dictionary.to_pylist()]
        salts = np.array([int.from_bytes(name, "big") for name in names], np.uint64)
        self.salt = salts[langs.indices.to_numpy()][chunk]

    def phrases(self) -> Iterator[np.ndarray]:
        """For each number of words, the hash of the phrase at every word; 0 words are added past a chunk's end."""
        hashes = mix(self.words.hashes + self.salt)
        yield hashes
        for k in range(1, LONGEST):
            following = np.concatenate([self.words.hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)])[: len(hashes)]
            hashes = follow(hashes, following)
            yield hashes


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[Passages]:
    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size >= SLICE_BYTES:
            yield Passages(pa.Table.from_batches(held))
            held, size = [], 0
    if held:
        yield Passages(pa.Table.from_batches(held))


def _keys(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - KEY_BITS)


def _packed(keys: np.ndarray, width: int) -> bytes:
    """Sorted keys by byte position: the first bytes change least and so compress well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :].T.tobytes()


def _unpacked(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    parts = [np.empty(0, np.uint64)]
    for packed in column:
        planes = np.frombuffer(packed.as_py(), np.uint8).reshape(width, -1)
        wide = np.zeros((planes.shape[1], 8), np.uint8)
        wide[:, 8 - width :] = planes.T
        parts.append(wide.view(">u8").ravel().astype(np.uint64))
    return np.concatenate(parts)


def _figures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *(unpack_figures(figures.as_py()) for figures in column)])


def _asked(ranges: int) -> Callable:
    """Function that sums the pairs and the words of its chunks by key, one row for each range of keys that has any."""
    limits = (np.arange(1, ranges) * (2**KEY_BITS // ranges)).astype(np.uint64)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _gathered(batches):
            phrases = part.phrases()
            words, pairs, paired = next(phrases), next(phrases), part.own & (part.left > 1)
            keys, counts, _ = grouped(_keys(pairs[paired]), part.weight[paired], np.add)
            words, times, _ = grouped(words[part.own], part.weight[part.own], np.add)
            cuts = np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])
            ends = np.concatenate([[0], np.searchsorted(_keys(words), limits), [len(words)]])
            filled = np.flatnonzero(np.diff(cuts) + np.diff(ends))
            yield pa.RecordBatch.from_pydict(
                {
                    "span": pa.array(filled.astype(np.int32)),
                    "keys": pa.array([_packed(keys[cuts[i] : cuts[i + 1]], KEY_BITS // 8) for i in filled], pa.binary()),
                    "counts": pa.array([pack_figures(counts[cuts[i] : cuts[i + 1]]) for i in filled], pa.binary()),
                    "words": pa.array([_packed(words[ends[i] : ends[i + 1]], 8) for i in filled], pa.binary()),
                    "times": pa.array([pack_figures(times[ends[i] : ends[i + 1]]) for i in filled], pa.binary()),
                }
            )

    return sums


def _bits(keys: np.ndarray, span: int, ranges: int) -> bytes:
    """The bitmap's part for one range of keys, with those of ``keys`` set."""
    size = 2**BITMAP_BITS // ranges
    held = np.zeros(size, bool)
    held[(keys >> np.uint64(KEY_BITS - BITMAP_BITS)).astype(np.int64) - span * size] = True
    return zlib.compress(np.packbits(held).tobytes(), 1)


def _frequent(ranges: int, least: int) -> Callable:
    """Function that gives the frequent pairs and words of one range as bits, and the words' counts."""

    def frequent(table: pa.Table) -> pa.Table:
        span = table["span"][0].as_py()
        keys, counts, _ = grouped(_unpacked(table["keys"], KEY_BITS // 8), _figures(table["counts"]), np.add)
        words, times, _ = grouped(_unpacked(table["words"], 8), _figures(table["times"]), np.add)
        words, times = words[times >= least], times[times >= least]
        bits = _bits(np.concatenate([keys[counts >= least], _keys(words)]), span, ranges)
        row = {"span": pa.array([span], pa.int32()), "bits": [bits], "words": [_packed(words, 8)], "times": [pack_figures(times)]}
        return pa.table(row)

    return frequent


def _frequent_keys(chunks: DataFrame, least: int) -> tuple[DataFrame, int]:
    """Frequent pairs and words by ranges of their keys, and the number of ranges."""
    size = chunks.agg(F.sum(F.octet_length("chunk").cast("long"))).first()[0] or 0
    parts = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(MOST_RANGES, 1 << (max(parts, size // RANGE_BYTES) - 1).bit_length())
    asked = chunks.mapInArrow(_asked(ranges), SUMS)
    return saved(asked.groupBy("span").applyInArrow(_frequent(ranges, least), FREQUENT), "frequent"), ranges


def _bitmap(rows: DataFrame, ranges: int) -> np.ndarray:
    """The whole bitmap from its parts; 16 MB, however large the corpus."""
    bits = np.zeros((ranges, 2**BITMAP_BITS // 8 // ranges), np.uint8)
    for row in rows.select("span", "bits").collect():
        bits[row["span"]] = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return bits.ravel()


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _unpacked(batch["words"], 8).view(np.int64)
        yield pa.RecordBatch.from_pydict({"word": pa.array(words), "times": pa.array(_figures(batch["times"]))})


def _up_to(limit: int, ranges: int) -> Callable:
    """Function that gives the bits of those frequent words that stand at most ``limit`` times."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, span in enumerate(batch["span"].to_pylist()):
                words, times = _unpacked(batch["words"][i : i + 1], 8), _figures(batch["times"][i : i + 1])
                part = _bits(_keys(words[times <= limit]), span, ranges)
                yield pa.RecordBatch.from_pydict({"span": pa.array([span], pa.int32()), "bits": [part]})

    return bits


def _counted(bitmap: np.ndarray, ends: np.ndarray | None = None, shortest: int = 1) -> Callable:
    """Function that counts the texts of frequent words and of phrases of frequent pairs.

    With ``ends``, another bitmap, only phrases that begin or end with one of its
    words are counted.  ``head`` and ``tail`` are the hashes of these two words.
    """

    # Most bits are unset, so the tasks get them compressed.
    pairs_sent, ends_sent = (None if bits is None else zlib.compress(bits.tobytes(), 1) for bits in (bitmap, ends))

    def held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - BITMAP_BITS)
        return (bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.frombuffer(zlib.decompress(pairs_sent), np.uint8)
        limited = None if ends_sent is None else np.frombuffer(zlib.decompress(ends_sent), np.uint8)
        for part in _gathered(batches):
            data = text_bytes(part.table["chunk"])[0]
            langs = part.table["lang"].combine_chunks()
            words = chain = pair = outer = None
            for k, hashes in enumerate(part.phrases(), 1):
                if k == 1:
                    words, wanted = hashes, held(frequent, hashes)
                    outer = np.ones(len(words), bool) if limited is None else held(limited, words)
                elif k == 2:
                    wanted = chain = pair = held(frequent, hashes) & (part.left > 1)
                else:  # all pairs inside the phrase are frequent
                    following = np.zeros(len(pair), bool)
                    following[: max(len(pair) - k + 2, 0)] = pair[k - 2 :]
                    wanted = chain = chain & following & (part.left >= k)
                if k < shortest:
                    continue
                at = np.flatnonzero(wanted & part.own)
                at = at[outer[at] | outer[at + k - 1]]
                keys, n, where = grouped(hashes[at], part.weight[at], np.add)
                example = np.empty(len(keys), np.int64)
                example[where] = at
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": langs.take(pa.array(part.chunk[example])),
                        "phrase": _strings(data, part.words.starts[example], part.words.ends[example + k - 1]),
                        "words": pa.array(np.full(len(keys), k, np.int32)),
                        "n": pa.array(n.astype(np.int64)),
                        "head": pa.array(words[example].view(np.int64)),
                        "tail": pa.array(words[example + k - 1].view(np.int64)),
                    }
                )

    return counts


def _chunks(docs: DataFrame) -> DataFrame:
    """The distinct chunks of all texts: lang, chunk, own, and how often each occurs."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return saved(texts.mapInArrow(_parse, CHUNKS).groupBy("lang", "chunk", "own").agg(F.count("*").alias("n")), "chunks")


def _part(start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _best(phrases: DataFrame, words: DataFrame, totals: DataFrame, limit: int, top: int) -> DataFrame:
    """The ``top`` phrases of each language among those whose first and last word stand at most ``limit`` times.

    ``phrases`` has all frequent phrases of two words or more that begin or end with such a word.
    """
    few = words.where(F.col("times") <= limit)
    heads, tails = (few.select(F.col("word").alias(end), F.col("times").alias(f"{end}s")) for end in ("head", "tail"))
    long = phrases.withColumnRenamed("n", "a").join(heads, "head").join(tails, "tail")

    # A phrase that never stands outside a longer one never stands outside one of a single word more.
    shorter = F.explode(F.array(_part(1, F.col("words") - 1), _part(2, F.col("words") - 1)))
    inside = phrases.where("words > 2").select("lang", shorter.alias("phrase"), F.col("n").alias("outer"))
    covered = inside.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    kept = long.join(covered, ["lang", "phrase"], "left").where("outer IS NULL OR outer < a")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", _part(1, F.col("k"))).withColumn("right", _part(F.col("k") + 1, F.col("words")))
    of_left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    of_right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(of_left, ["lang", "left"], "left").join(of_right, ["lang", "right"], "left").join(totals, "lang")
    scored = scored.withColumn("l", F.when(F.col("k") == 1, F.col("heads")).otherwise(F.col("l")))
    scored = scored.withColumn("r", F.when(F.col("k") == F.col("words") - 1, F.col("tails")).otherwise(F.col("r")))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "total")}
    score = F.call_function("div", wide["a"] * wide["total"] * 1000, wide["l"] * wide["r"]).cast("long")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("cut")
    best = scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; no phrase
    goes across.  Candidates are phrases of two to five words that stand ``a`` >=
    ``least`` times.  Cut in two, a candidate's parts stand ``l`` and ``r`` times
    among the language's ``n`` words, and floor(1000 a n / (l r)) tells how much
    more often they meet than chance would have it.  The cut with the lowest
    score counts, the first of equal ones.  A candidate that never stands outside
    a longer one is left out.  Ties go to the higher ``a`` and then the smaller
    phrase.  NULL texts are empty, a NULL lang is ``und``, and other columns are
    ignored; repeated rows count as often as they stand there.
    """
    chunks = _chunks(docs.select("lang", "text"))
    frequent, ranges = _frequent_keys(chunks, least)
    bitmap = _bitmap(frequent, ranges)
    words = frequent.mapInArrow(_word_counts, "word long, times long")
    most = words.agg(F.max("times")).first()[0] or 0
    totals = saved(chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("n")).alias("total")), "totals")
    sizes = {row["lang"]: row["total"] for row in totals.collect()}

    found, limit = None, FIRST_LIMIT * least
    while True:
        ends = _bitmap(frequent.mapInArrow(_up_to(limit, ranges), "span int, bits binary"), ranges)
        counted = chunks.where(F.col("lang").isin(list(sizes))).mapInArrow(_counted(bitmap, ends, 2), COUNTED)
        sums = counted.groupBy("lang", "phrase", "words", "head", "tail").agg(F.sum("n").alias("n"))
        best = saved(_best(saved(sums.where(F.col("n") >= least), "phrases"), words, totals, limit, top), "collocations")
        last = {row["lang"]: row["score"] for row in best.where(F.col("rank") == top).collect()}
        # A phrase not looked at yet has a word beyond the limit at one end.
        done = [lang for lang, n in sizes.items() if limit >= most or last.get(lang, 0) > 1000 * n // (limit + 1)]
        part = best.where(F.col("lang").isin(done))
        found = part if found is None else found.union(part)
        sizes = {lang: n for lang, n in sizes.items() if lang not in done}
        if not sizes:
            return found
        limit = max(min(limit * WIDER, 1000 * n // last[lang] if last.get(lang) else most) for lang, n in sizes.items())


def document_collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of the whole ``documents`` table, by language."""
    return collocations(read_table(spark, base_dir, "documents"))
