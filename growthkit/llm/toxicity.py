"""Finding toxic texts, and the sentences that make them so, from labels of whole documents.

A label says that a document is toxic, not where.  Multiple-instance learning
closes that gap: every sentence has a probability of its own, a document is
toxic if any of its sentences is (noisy-or), and the sentence model is trained
so that the documents' probabilities meet their labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.words import ALPHANUMERIC, slices, split_words, text_bytes
from growthkit.sources.tables import read_table

#: Bits of a word's hash that the model tells apart, which bounds its size; every word has its place there.
FEATURE_BITS = 22
#: The model weighs words that stand in this many toxic documents at least.
MIN_DOCUMENTS = 3
#: Labelled documents that the sentence model is fitted on, about; word counts use all of them.
TRAINING_DOCUMENTS = 50_000
#: About so many more with rare known words join them, the same number for each word.
WORD_DOCUMENTS = 50_000
#: Words of sentences that the fit adds up at once, about.
WORDS_AT_ONCE = 1 << 20
#: Up to so many labels go to the texts; of more, the texts are dealt out to meet their labels.
BROADCAST_LABELS = 2_000_000
#: Texts at or above this score are toxic.
THRESHOLD = 0.3

_SENTENCE_END = np.isin(np.arange(256), [0x0A, ord("."), ord("!"), ord("?")])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_sentences(
    owner: np.ndarray, first: np.ndarray, word: np.ndarray, plain: np.ndarray, label: np.ndarray, words: int,
    penalty: float = 0.3, steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Weights of the words and the bias of a logistic sentence model.

    The words of sentence i begin at ``word[first[i]]``, and it belongs to document
    ``owner[i]``; ``plain`` counts each document's sentences without any known word.  Minimises
    the documents' noisy-or log-loss plus an absolute penalty on the weights.
    """
    weights, bias = np.zeros(words), -5.0
    speed, speed_bias = np.full(words, 1e-8), 1e-8
    first = np.append(first, len(word))
    cuts = np.unique(np.append(np.searchsorted(first[:-1], np.arange(0, len(word), WORDS_AT_ONCE)), len(owner)))
    parts = [(slice(a, b), slice(first[a], first[b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    score = np.zeros(len(owner))
    for _ in range(steps):
        for some, their in parts:
            score[some] = np.add.reduceat(weights[word[their]], first[some] - their.start)
        p = _logistic(bias + score)
        q = _logistic(np.array(bias))
        clean = np.bincount(owner, np.log1p(-p), len(label)) + plain * np.log1p(-q)
        odds = np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12)
        pull = np.where(label == 1, -np.minimum(odds, 1e6), 1.0)  # of a document on each of its sentences
        slope = pull[owner] * p
        by_word = np.zeros(words)
        for some, their in parts:
            lengths = np.diff(first[some.start : some.stop + 1])
            by_word += np.bincount(word[their], np.repeat(slope[some], lengths), words)
        by_bias = slope.sum() + (pull * plain * q).sum()
        speed += by_word**2
        speed_bias += by_bias**2
        rate = 0.5 / np.sqrt(speed)
        moved = weights - rate * by_word
        weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        bias -= 0.5 * by_bias / np.sqrt(speed_bias)
    return weights, float(bias)


def _features(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - FEATURE_BITS)


def _sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words by their features, each word's sentence, and each sentence's text, first byte and end."""
    data, bounds = text_bytes(texts)
    words = split_words(texts, ALPHANUMERIC)
    begins = np.zeros(len(data) + 1, bool)
    ends = _SENTENCE_END[data]
    begins[1:-1] = ends[:-1] & ~ends[1:]
    begins[bounds] = True
    begins[-1] = False
    starts = np.flatnonzero(begins)
    text = np.searchsorted(bounds, starts, "right") - 1
    sentence = np.searchsorted(starts, words.starts, "right") - 1
    return _features(words.hashes), sentence, text, starts, np.append(starts[1:], len(data))


def _typical_words(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words that stand in far more toxic documents than their frequency explains.

    Gives their features, sorted, and the number of documents with each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"], ALPHANUMERIC)
                pairs = np.stack([_features(words.hashes), words.text_of_word().astype(np.uint64)])
                order = np.lexsort(pairs[::-1])
                pairs = pairs[:, order]
                pairs = pairs[:, np.concatenate([[True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)])[: len(order)]]
                toxic = part["toxic"].to_numpy(zero_copy_only=False)[pairs[1].astype(np.int64)]
                first = np.flatnonzero(np.concatenate([[True], pairs[0, 1:] != pairs[0, :-1]])[: len(toxic)])
                if len(first):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(pairs[0, first].view(np.int64)),
                            pa.array(np.add.reduceat(toxic.astype(np.int64), first)),
                            pa.array(np.diff(np.append(first, len(toxic)))),
                        ],
                        names=["word", "toxic", "n"],
                    )

    rate = labelled.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    seen = labelled.mapInArrow(count, "word long, toxic long, n long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    excess = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
    rows = seen.where((F.col("toxic") >= MIN_DOCUMENTS) & (excess > 3)).select("word", "n").toPandas()
    words = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], rows["n"].to_numpy(np.int64)[order]


def _known(vocabulary: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are known, and their numbers."""
    if not len(vocabulary):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(vocabulary, features), len(vocabulary) - 1)
    at = np.flatnonzero(vocabulary[place] == features)
    return at, place[at]


def _fit(labelled: DataFrame, vocabulary: np.ndarray, counts: np.ndarray, share: float) -> tuple[np.ndarray, float]:
    """The sentence model, fitted on the known words of a bounded number of labelled documents.

    A document is used if its ``draw``, evenly spread from 0 to 1, is below
    ``share``, or below the larger share that a rare word of it needs to be
    learned.  The label has no say in it, so a word's toxic part stays the same.
    """
    shares = np.minimum(1, WORD_DOCUMENTS / len(vocabulary) / counts) if len(vocabulary) else counts

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, sentence, text, _, _ = _sentences(part["text"])
                at, word = _known(vocabulary, words)
                needed = np.full(len(part), share)
                np.maximum.at(needed, text[sentence[at]], shares[word])
                pairs = np.unique(np.stack([sentence[at], word]), axis=1) if len(at) else np.empty((2, 0), np.int64)
                owner = text[pairs[0]]
                cuts = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(p.astype(np.int32))) for p in pairs]
                count = pa.array(np.bincount(text, minlength=len(part)))
                found = pa.RecordBatch.from_arrays([part["toxic"], count, *lists], names=["toxic", "n", "s", "w"])
                yield found.filter(pa.array(part["draw"].to_numpy() < needed))

    rows = labelled.mapInArrow(examples, "toxic int, n long, s array<int>, w array<int>").toArrow()
    if not len(rows) or not len(vocabulary):
        return np.zeros(len(vocabulary)), -20.0
    label = rows["toxic"].to_numpy()
    plain = rows["n"].to_numpy()
    found, words = rows["s"].combine_chunks(), rows["w"].combine_chunks().flatten().to_numpy()
    owner = np.repeat(np.arange(len(label), dtype=np.int32), found.value_lengths().to_numpy(zero_copy_only=False))
    sentence = found.flatten().to_numpy()  # in order within each document
    del rows, found
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (sentence[1:] != sentence[:-1]))[: len(words)])
    owner = owner[first]
    return fit_sentences(owner, first, words, plain - np.bincount(owner, minlength=len(label)), label, len(vocabulary))


def score_toxicity(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, and its ``offending`` sentences.

    The model learns from those texts of ``docs`` whose doc_id has a ``toxic``
    value of 0 or 1 in ``labels``; a text that several rows label counts as toxic
    if any does.  It weighs all words that are typical of toxic texts by
    their counts in all labelled texts; two words share a weight if the first
    ``FEATURE_BITS`` of their hashes are equal.  Of more than ``documents`` labelled ones, their weights are fitted on
    about that many, chosen by a hash of the id, and on further ones with rare
    known words.  Nothing but the text enters a score.  ``offending`` lists the
    sentences with a probability of one half or more: start and end in bytes of
    the UTF-8 text, and the probability.  Null and empty texts score like texts
    without a sentence: 0.  Without any toxic example all scores are close to 0.
    All rows and other columns stay; score and offending are replaced.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    count = known.count()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / F.lit(2.0**40)
    labelled = (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(known) if count <= BROADCAST_LABELS else known, "doc_id")
        .withColumn("draw", draw)
    )
    vocabulary, counts = _typical_words(labelled.select("text", "toxic"))
    plain = docs.drop("score", "offending")
    offending = F.lit(None).cast("array<struct<start: int, end: int, score: double>>")
    out = plain.withColumn("score", F.lit(None).cast("double")).withColumn("offending", offending).schema
    weights, bias = _fit(labelled, vocabulary, counts, min(1.0, documents / max(count, 1)))
    vocabulary, weights = vocabulary[weights != 0], weights[weights != 0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, sentence, text, starts, ends = _sentences(part["text"])
                at, word = _known(vocabulary, words)
                pairs = np.unique(np.stack([sentence[at], word]), axis=1) if len(at) else np.empty((2, 0), np.int64)
                p = _logistic(bias + np.bincount(pairs[0], weights[pairs[1]], len(starts)))
                whole = -np.expm1(np.bincount(text, np.log1p(-p), len(part)))
                bad = np.flatnonzero(p >= 0.5)
                _, bounds = text_bytes(part["text"])
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array((starts[bad] - bounds[text[bad]]).astype(np.int32)),
                        pa.array((ends[bad] - bounds[text[bad]]).astype(np.int32)),
                        pa.array(p[bad]),
                    ],
                    ["start", "end", "score"],
                )
                cuts = np.searchsorted(text[bad], np.arange(len(part) + 1)).astype(np.int32)
                columns = [*part.columns, pa.array(whole), pa.ListArray.from_arrays(pa.array(cuts), spans)]
                yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return plain.mapInArrow(score, out)


def document_toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; labels of one in four, chosen by its id's checksum, are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )
