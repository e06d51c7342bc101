"""Telling the language of a text from its character n-grams.

A multinomial logistic regression on TF-IDF weights of hashed n-grams, trained
with follow-the-regularised-leader: its absolute penalty leaves most weights at
zero, its quadratic one keeps the others small.  Afterwards one temperature is
fitted on examples that training didn't see, so that scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.words import slices
from growthkit.sources.tables import read_table

#: Number of hashed features, and n-gram lengths.
FEATURES, LENGTHS = 1 << 15, (1, 2, 3)
#: Labelled documents that the regression is fitted on; document frequencies use all of them.
TRAINING_DOCUMENTS = 6000
UNKNOWN = "und"
BLANK = 32


@cache
def _letters() -> np.ndarray:
    """For every code point itself if it is a letter, else a blank."""
    return np.array([c if chr(c).isalpha() else BLANK for c in range(0x110000)], np.uint32)


def _grams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each n-gram length the feature at every character (-1: none), each text's first
    character, and each text's number of letters.  Texts are in lower case; what isn't a letter is a blank."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    codes = _letters()[codes]
    letter = codes != BLANK
    letters = np.concatenate([[0], np.cumsum(letter)])
    ends = np.repeat(bounds[1:], np.diff(bounds))
    found, hashed, place = [], codes * np.uint32(0x9E3779B1), np.arange(len(codes))
    for n in range(1, max(LENGTHS) + 1):
        if n > 1:
            hashed[: 1 - n] = (hashed[: 1 - n] ^ (hashed[: 1 - n] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[n - 1 :]
        if n in LENGTHS:
            h = hashed * np.uint32(0xC2B2AE35)
            feature = ((h ^ (h >> np.uint32(16))) & np.uint32(FEATURES - 1)).astype(np.int32)
            any_letter = letters[np.minimum(place + n, len(codes))] > letters[place]
            feature[(place + n > ends) | ~any_letter] = -1
            found.append(feature)
    return found, bounds, letters[bounds[1:]] - letters[bounds[:-1]]


def _counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's count of every feature."""
    found, bounds, _ = _grams(texts)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.bincount(np.concatenate([f[a:b] for f in found]) + 1, minlength=FEATURES + 1)[1:]


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all ``docs`` each feature stands, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                for counts in _counts(part["text"]):
                    total += counts > 0
                n += len(part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(np.arange(FEATURES), -1), pa.int32()), pa.array(np.append(total, n))], names=["f", "n"]
        )

    rows = docs.select("text").mapInArrow(count, "f int, n long").groupBy("f").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(FEATURES + 1, np.int64)
    sums[rows["f"].to_numpy()] = rows["n"].to_numpy()
    return sums[:-1], int(sums[-1])


class Regression:
    """Multinomial logistic regression trained one example at a time."""

    def __init__(self, classes: int, rate: float = 0.5, absolute: float = 0.5, quadratic: float = 0.1):
        self.sums = np.zeros((FEATURES, classes))
        self.squares = np.zeros((FEATURES, classes))
        self.rate, self.absolute, self.quadratic = rate, absolute, quadratic

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.sums[at]
        scale = (1 + np.sqrt(self.squares[at])) / self.rate + self.quadratic
        return -np.sign(z) * np.maximum(np.abs(z) - self.absolute, 0) / scale

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = softmax(values @ w)
        error[label] -= 1
        slope = values[:, None] * error
        before = self.squares[at]
        self.squares[at] = before + slope**2
        self.sums[at] += slope - (np.sqrt(self.squares[at]) - np.sqrt(before)) / self.rate * w


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def best_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of all margins that makes their probabilities fit the labels best."""
    tried = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(margins / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def _fit(labelled: DataFrame, documents: int) -> tuple[list[str], np.ndarray]:
    """The languages, and for every feature its part in the calibrated margin of each."""
    frequency, total = _document_frequencies(labelled)
    rarity = np.log((1 + total) / (1 + frequency)) + 1

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [(np.flatnonzero(c), c[c > 0]) for c in _counts(part["text"])]
                lists = [pa.array([r[k].astype(np.int32) for r in rows], pa.list_(pa.int32())) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([part["lang"], *lists], names=["lang", "f", "n"])

    share = int(1_000_000 * min(1, documents / max(total, 1)))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).select("lang", "text")
    rows = chosen.mapInArrow(examples, "lang string, f array<int>, n array<int>").toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    if not names:
        return [], np.zeros((FEATURES, 0))
    labels = np.searchsorted(names, rows["lang"].to_pylist())
    data = []
    for at, count in zip(rows["f"], rows["n"], strict=True):
        at, count = at.values.to_numpy(), count.values.to_numpy()
        data.append((at, SCALE * count * rarity[at] / max(count.sum(), 1)))
    order = np.random.default_rng(0).permutation(len(data))
    held = order[: len(order) // 5]
    model = Regression(len(names))
    for _ in range(3):
        for i in order[len(held) :]:
            if len(data[i][0]):
                model.learn(*data[i], labels[i])
    weights = model.weights()
    margins = np.array([values @ weights[at] for at, values in (data[i] for i in held)]).reshape(-1, len(names))
    temperature = best_temperature(margins, labels[held]) if len(held) else 1.0
    return names, SCALE * rarity[:, None] * weights / temperature


#: Brings relative frequencies, which are small, to the size that the penalties expect.
SCALE = 30.0


def predict_languages(docs: DataFrame, labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of ``text``, and ``score``, its probability.

    The model learns from ``labelled`` (doc_id, text, lang); rows without lang or
    text are ignored.  Texts that are null or have no letter get "und" with score
    0, and so do all texts if there is nothing to learn from.  All rows and other
    columns stay; lang_pred and score are replaced.
    """
    names, parts = _fit(labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null"), documents)
    table = np.vstack([parts, np.zeros((1, len(names)))]).astype(np.float32)  # the last row is for -1
    shared = docs.sparkSession.sparkContext.broadcast(table)
    plain = docs.drop("lang_pred", "score")
    out = plain.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(None).cast("double")).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                found, bounds, letters = _grams(part["text"])
                some = np.flatnonzero((letters > 0) & (len(names) > 0))
                language = np.full(len(part), UNKNOWN, object)
                score = np.zeros(len(part))
                if len(some):
                    margins = np.zeros((len(some), len(names)))
                    grams = np.zeros(len(some))
                    for feature in found:
                        # The texts left out are blank, so they add nothing to the one before them.
                        grams += np.add.reduceat((feature >= 0).astype(np.int64), bounds[some])
                        for k in range(len(names)):
                            margins[:, k] += np.add.reduceat(table[feature, k], bounds[some], dtype=np.float64)
                    p = softmax(margins / grams[:, None])
                    language[some] = np.array(names, object)[p.argmax(axis=1)]
                    score[some] = p.max(axis=1)
                columns = [*part.columns, pa.array(language, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return plain.mapInArrow(predict, out)


def document_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; one in three, chosen by its id's checksum, is held out of training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = predict_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
