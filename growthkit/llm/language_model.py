"""Scoring text with an n-gram language model held as a weighted backoff automaton.

Every word, and every pair of successive words, seen in training is a state.  A
state has one arc for each word that followed it in training, and a failure arc
to the state that remembers one word less: from a pair to its second word, from
a word to the root, where every word has an arc.  The more often a state was
seen, the less of its probability goes to the failure arc.  Reading a text starts
in the state of a text's end, follows one arc per token, after as many failure
arcs as it takes, and sums the log-probabilities.

The automaton of a large corpus is as large as the corpus.  Each block of
documents therefore receives exactly the part that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthkit.llm.lookup import grouped, to_keys, with_corpus_figures
from growthkit.llm.words import follow, slices, split_words
from growthkit.sources.tables import read_table

#: Stands for the end of a text, and for the state before its first word.
END = np.uint64(0x9D39247E33776D41)
#: A state's failure arc weighs as much as this many sightings of the state.
BACKOFF = 5.0
#: Distinct tokens that a task counts before it passes them on.
HELD_TOKENS = 1_000_000

SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, "
    "train_tokens long, base_score double, score double"
)


@dataclass
class Automaton:
    """The arcs that the tokens of some texts can take, by how often they were seen in training.

    For every token, ``word``, ``pair`` and ``triple`` count the arcs that read it
    from the root, from the word before it and from the two words before it, and
    ``state`` and ``long_state`` count those two states.  Zero means that there is
    no such arc or state.  ``total`` and ``distinct`` number the training tokens.
    """

    word: np.ndarray
    pair: np.ndarray
    triple: np.ndarray
    state: np.ndarray
    long_state: np.ndarray
    total: int
    distinct: int

    def root_weights(self) -> np.ndarray:
        """Probability of each token in the root; an unknown word weighs half as much as one seen once."""
        return (self.word + 1) / (self.total + self.distinct + 1)

    def walk(self) -> np.ndarray:
        """The weight (log10) of the arcs that reading each token takes.

        The state that a token is read in is the longest one that the tokens
        before it lead to: two words if that pair is a state, else one, else none.
        It depends on nothing further back, so all texts are walked at once.
        """
        root = self.root_weights()
        short = (self.pair + BACKOFF * root) / (self.state + BACKOFF)
        long = (self.triple + BACKOFF * short) / (self.long_state + BACKOFF)
        fail, fail_long = (np.log10(BACKOFF / (n + BACKOFF)) for n in (self.state, self.long_state))  # 0 without a state
        from_word = np.where(self.pair > 0, np.log10(short), fail + np.log10(root))
        return np.where(self.triple > 0, np.log10(long), fail_long + from_word)


def _counted(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens, pairs and triples of tokens, whether they are learned from, and where texts end."""
    words = split_words(table["text"])
    tokens = np.insert(words.hashes, words.first[1:], END)
    ends = words.first[1:] + np.arange(1, len(words.first))
    starts = np.concatenate([[0], ends[:-1]])
    pairs = follow(np.concatenate([[END], tokens[:-1]]).astype(np.uint64), tokens)
    triples = follow(np.concatenate([[END], pairs[:-1]]).astype(np.uint64), tokens)
    learn = np.repeat(~table["held_out"].to_numpy(), np.diff(ends, prepend=0)).astype(np.int64)
    whole = learn.copy()
    triples[starts], whole[starts] = pairs[starts], 0  # a text's first token has one predecessor only
    return to_keys(np.concatenate([tokens, pairs, triples])), np.concatenate([learn, learn, whole]), ends


def _scored(total: int, distinct: int):
    """Function that scores a block's texts with the counts of their tokens, pairs and triples."""

    def scores(table: pa.Table, ends: np.ndarray, known: np.ndarray) -> pa.Table:
        word, pair, triple = np.split(known, 3)
        starts = np.concatenate([[0], ends[:-1]])
        state = np.concatenate([[0], word[:-1]])
        state[starts] = word[ends - 1]  # a text begins in the state of a text's end
        long_state = np.concatenate([[0], pair[:-1]])
        long_state[starts] = triple[starts] = 0
        model = Automaton(word, pair, triple, state, long_state, total, distinct)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": table["held_out"],
                "n_tokens": pa.array(ends - starts, pa.int64()),
                "n_known": pa.array(np.add.reduceat((word > 0).astype(np.int64), starts), pa.int64()),
                "train_tokens": pa.array(np.full(len(ends), total), pa.int64()),
                "base_score": np.add.reduceat(np.log10(model.root_weights()), starts),
                "score": np.add.reduceat(model.walk(), starts),
            }
        )

    return scores


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct tokens of the texts, by key, and their counts, summed over about ``HELD_TOKENS`` at a time."""
    tokens, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def summed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], ["token", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            found = split_words(part["text"]).hashes
            keys = np.concatenate([tokens, to_keys(np.append(found, END))])
            times = np.concatenate([counts, np.ones(len(found), np.int64), [len(part)]])
            tokens, counts, _ = grouped(keys, times, np.add)
            if len(tokens) > HELD_TOKENS:
                yield summed()
                tokens, counts = tokens[:0], counts[:0]
    yield summed()


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under a three-word model learned from the rows not held out.

    ``docs`` has doc_id, text and held_out; other columns are ignored.  Tokens
    are lower-cased (A-Z) runs of anything but white space, and one end per
    text.  A null text counts as empty, so its only token is the end; a null
    held_out counts as false.  Repeated rows are scored, and learned from, as
    often as they stand there.  Without training rows every token is unknown.
    An unknown word is half as likely as one seen once in training, so texts of
    invented words score far below others.  ``base_score`` is
    the add-one unigram log-probability for comparison.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
    )
    tokens = texts.where("NOT held_out").select("text").mapInArrow(_tokens, "token long, n long")
    size = tokens.groupBy("token").agg(F.sum("n").alias("n")).agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).first()
    return with_corpus_figures(texts, _counted, _scored(size["total"] or 0, size["distinct"]), SCHEMA)


def corpus_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every document; one in seven, chosen by its id's checksum, is held out of training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))
