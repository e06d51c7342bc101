"""Array-based word splitting against regular expressions."""

import re

import pyarrow as pa
import pytest

from growthkit.llm.words import ALPHANUMERIC, SPACED, ngram_hashes, slices, split_words, text_bytes

TEXTS = ["", None, "  ", "Hi There\n x", "y", "É a1-b", " z ", "", "ab", "ba", "x" * 200, "x" * 199 + "y", "a\x00b"]


@pytest.mark.parametrize(
    ("kind", "pattern"),
    [(SPACED, rb"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")],
)
def test_words_equal_the_pattern(kind, pattern):
    texts = pa.array(TEXTS)
    data, _ = text_bytes(texts)
    words = split_words(texts, kind)
    got = [
        [data[s:e].tobytes().lower() for s, e in zip(words.starts[a:b], words.ends[a:b])]
        for a, b in zip(words.first[:-1], words.first[1:])
    ]
    assert got == [re.findall(pattern, (t or "").encode().lower()) for t in TEXTS]
    spelled = [w for t in got for w in t]
    assert len(set(spelled)) == len(set(words.hashes.tolist())) == len(set(zip(spelled, words.hashes.tolist())))


def test_ngrams_stay_inside_their_text():
    words = split_words(pa.array(["a b c", "d", "a B c d"]))
    hashes, starts = ngram_hashes(words, 3)
    assert starts.tolist() == [0, 4, 5]
    assert hashes[0] == hashes[1] != hashes[2]


def test_slices_cover_every_row_once():
    batch = pa.record_batch({"text": ["a" * n for n in (5, 0, 50, 3, 3, 9)] + [None]})
    parts = list(slices(batch, "text", limit=10))
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert max(sum(len(t or "") for t in p["text"].to_pylist()) for p in parts if p.num_rows > 1) <= 10
