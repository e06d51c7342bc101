import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from growthkit.llm import collocations as phrases
from tests.conftest import data_dir
from tests.llm.helpers import lower


def plain_collocations(rows, least, top):
    """(lang, rank, phrase, a, l, r, n, score), counted phrase by phrase."""
    counts = {}
    for lang, text in rows:
        of_lang = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            of_lang.update(tuple(words[i : i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        covered = {p[i : i + m] for p, c in found.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if c >= f[p[i : i + m]]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, text.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("slice_bytes", [1, 200, 10_000])
def test_counts_are_whole_whatever_is_counted_at_once(monkeypatch, slice_bytes):
    monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
    table = {"lang": ["en", "en", "fr"] * 9, "chunk": ["a b c", "b", "a b c d e f g h"] * 9, "own": [3, 1, 4] * 9, "n": [1, 2, 3] * 9}
    batches = pa.table(table, pa.schema([("lang", pa.string()), ("chunk", pa.string()), ("own", pa.int32()), ("n", pa.int64())])).to_batches(1)
    every = np.full(2**phrases.BITMAP_BITS // 8, 255, np.uint8)
    got, want = Counter(), Counter()
    for batch in phrases._counted(every)(iter(batches)):
        for row in batch.to_pylist():
            got[row["lang"], row["phrase"]] += row["n"]
    for lang, chunk, own, n in zip(*table.values(), strict=True):
        words = chunk.split()
        want.update({(lang, " ".join(words[i : i + m])): n for i in range(own) for m in range(1, 6) if i + m <= len(words)})
    assert got == want


def test_matches_plain_counts(spark):
    rng = random.Random(4)
    common = ["the", "The", "of", "ab", "cd", "é", "x-y", "new", "york"]
    passage = " ".join(rng.choices(common, k=90))
    rows = [(None, None), ("en", ""), ("", "ab cd. ab cd, ab cd"), (None, "ab cd " * 50), ("fr", " . ,\t!")]
    for i in range(400):
        words = [rng.choice(common) if rng.random() < 0.8 else f"w{rng.randrange(300)}" for _ in range(rng.randrange(60))]
        ends = [rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "\x0b"]) for _ in words]
        text = "".join(w + e for w, e in zip(words, ends, strict=True))
        rows.append((rng.choice(["en", "fr"]), text + ("; " + passage if i % 3 == 0 else "")))
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "2 AS phrase").repartition(7)
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=4, top=150).collect())
    want = plain_collocations(rows, 4, 150)
    assert len(want) > 200 and got == want
    assert phrases.collocations(docs.where("false")).collect() == []


@pytest.mark.parametrize("first_limit, wider", [(1, 2), (1, 1000), (10_000, 2)])
def test_result_does_not_depend_on_the_limits(spark, monkeypatch, first_limit, wider):
    monkeypatch.setattr(phrases, "FIRST_LIMIT", first_limit)
    monkeypatch.setattr(phrases, "WIDER", wider)
    rng = random.Random(7)
    weights = [1 / (i + 1) for i in range(60)]
    rows = [(lang, " ".join(rng.choices([f"w{i}" for i in range(60)], weights, k=40))) for lang in ["en"] * 150 + ["fr"] * 20]
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = plain_collocations(rows, 3, 12)
    assert sorted(tuple(r) for r in phrases.collocations(docs, least=3, top=12).collect()) == want


def test_phrases_of_common_words_are_counted_only_if_they_can_be_among_the_best(spark, monkeypatch):
    counted = []

    def saved(df, name, save=phrases.saved):
        out = save(df, name)
        if name == "phrases":
            counted.append(out)
        return out

    monkeypatch.setattr(phrases, "saved", saved)
    rows = [("en", "of the old and of the new. " * 100 + "new york, " * 5 + "hong kong, " * 4)]
    got = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=4, top=1).collect()
    assert [tuple(r) for r in got] == plain_collocations(rows, 4, 1)
    assert [sorted(r.phrase for r in df.collect()) for df in counted] == [["hong kong", "new york"]]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_whole_documents(spark, which):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{data_dir(which)}/documents.parquet").select("lang", "text").collect()]
    df = phrases.document_collocations_job(spark, data_dir(which))
    assert [t for _, t in df.dtypes] == ["string", "bigint", "string", *["bigint"] * 5]
    assert sorted(tuple(r) for r in df.collect()) == plain_collocations(rows, 100, 2000)
