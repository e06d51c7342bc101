"""Language model scores against hand counts and the laws of probability."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from growthkit.llm.language_model import BACKOFF, Automaton, score_texts
from tests.llm.helpers import spaced_words

# Made-up texts with a repeated row, a null text, a null id and a very long text.
ROWS = [
    (1, "the cat sat", False, "x"),
    (2, "The  cat\nran", False, "x"),
    (2, "The  cat\nran", False, "x"),
    (3, "the dog sat", True, "y"),
    (4, None, False, "y"),
    (5, "", True, None),
    (None, "cat", None, "z"),
    (6, "la " * 30_000, False, "z"),
]
SCHEMA = "doc_id long, text string, held_out boolean, score string"


@pytest.fixture(scope="module")
def scored(spark):
    return score_texts(spark.createDataFrame(ROWS, SCHEMA)).collect()


def test_every_row_is_scored_with_the_unigram_baseline(scored):
    counts: dict[str, int] = {}
    for _, text, held_out, _ in ROWS:
        for token in [] if held_out else [*spaced_words(text), None]:
            counts[token] = counts.get(token, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for doc_id, text, held_out, _ in ROWS:
        tokens = [*spaced_words(text), None]
        base = sum(math.log10((counts.get(t, 0) + 1) / (total + distinct + 1)) for t in tokens)
        known = sum(t in counts for t in tokens)
        want.append((doc_id, bool(held_out), len(tokens), known, total, pytest.approx(base)))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([tuple(r)[:6] for r in scored], key=key) == sorted(want, key=key)


def plain_scores(rows):
    """Builds all states with their arcs and failure arcs, and walks every text token by token."""
    END = "</s>"
    texts = [([*spaced_words(text), END], held_out) for _, text, held_out in rows]
    counts = Counter()
    for tokens, held_out in texts:
        path = [END, *tokens]
        for n in (1, 2, 3) if not held_out else ():
            counts.update(tuple(path[i : i + n]) for i in range(n == 1, len(path) - n + 1))
    total = sum(c for gram, c in counts.items() if len(gram) == 1)
    distinct = sum(len(gram) == 1 for gram in counts)

    def weight(state, token):
        """Probability of the arc for ``token`` in ``state``."""
        if not state:
            return (counts[(token,)] + 1) / (total + distinct + 1)
        return (counts[(*state, token)] + BACKOFF * weight(state[1:], token)) / (counts[state] + BACKOFF)

    scores = []
    for tokens, _ in texts:
        state, score = (END,) if counts[(END,)] else (), 0.0
        for token in tokens:
            while state and not counts[(*state, token)]:
                score += math.log10(BACKOFF / (counts[state] + BACKOFF))
                state = state[1:]
            score += math.log10(weight(state, token))
            state = (*state, token)[-2:] if counts[(token,)] else ()
        scores.append(score)
    return scores


def test_scores_equal_a_walk_token_by_token(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        words = rng.choices(["a", "b", "c", "d e f", "g", f"new{i}"], [9, 6, 4, 3, 2, 1], k=rng.randrange(30))
        rows.append((i, " ".join(words), i % 4 == 0))
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert [got[i] for i, *_ in rows] == pytest.approx(plain_scores(rows))


def test_invented_words_score_below_prose(spark):
    rows = [(i, "the cat sat on the mat and the dog ran", False) for i in range(50)]
    rows += [(98, "the bird sat on the mat", True), (99, "xq zz vv kk ww", True)]
    got = {r.doc_id: r.score / r.n_tokens for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[99] < got[98] - 1


def test_probabilities_of_a_state_sum_to_one():
    # Three known words and one unknown one, read in a state seen three times whose pair was seen once.
    counts, after, after_two = np.array([5, 3, 2, 0]), np.array([2, 0, 1, 0]), np.array([0, 0, 1, 0])
    state, long_state = np.full(4, 3), np.full(4, 1)
    model = Automaton(counts, after, after_two, state, long_state, total=10, distinct=3)
    assert model.root_weights().sum() == pytest.approx(1)
    assert (10 ** model.walk()).sum() == pytest.approx(1)


def test_context_counts_the_more_the_more_often_it_was_seen(spark):
    rows = [(1, "x a b y c d " * 5_000, False), (2, "a b y c", True), (3, "x c b y", True)]
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[1].score / got[1].n_tokens > math.log10(0.99)  # every word is certain after its predecessor
    assert got[2].score > got[3].score


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_without_training_rows_all_tokens_are_unknown(spark):
    (row,) = score_texts(spark.createDataFrame([(1, "a b", True, None)], SCHEMA)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
