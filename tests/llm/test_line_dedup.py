"""Removal of repeated lines and passages on small made-up texts."""

import random

from growthkit.llm.line_dedup import drop_repeated_lines
from tests.llm.helpers import spaced_words

SCHEMA = "doc_id long, text string, removed string"


def cut(spark, rows, **options):
    got = drop_repeated_lines(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), **options).collect()
    return {r.doc_id: r for r in got}


def test_the_smallest_id_keeps_a_line(spark):
    got = cut(
        spark,
        [
            (3, "own words of three\nRead  MORE in our shop\nbye now"),
            (2, "read more in our shop\nread more in our shop\n"),
            (9, "bye now\nread more in\nour shop"),
        ],
    )
    assert got[2].text == "read more in our shop\n"
    assert got[3].text == "own words of three\nbye now"
    assert [tuple(s) for s in got[3].removed] == [(19, 42)]
    assert got[9].text == "bye now\nread more in\nour shop"  # too few words in each line


def test_passages_inside_lines_go_wherever_they_stand(spark):
    rng = random.Random(5)
    text = lambda k: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10_000)}" for _ in range(k))
    passage = text(60)
    rows = [(i, f"{text(30)} {passage} {text(30)}") for i in range(8)]
    got = cut(spark, rows)
    assert got[0].text == rows[0][1]
    shared = set(spaced_words(passage))
    for i, original in rows[1:]:
        kept = spaced_words(got[i].text)
        assert sum(w in shared for w in kept) <= 16
        assert [w for w in kept if w not in shared] == [w for w in spaced_words(original) if w not in shared]
        lost = "".join(original[s.start : s.end] for s in got[i].removed)
        assert len(lost) + len(got[i].text) == len(original)


def test_odd_rows(spark):
    rows = [(None, "é one two three four\nrest"), (4, "é one two three four"), (5, None), (6, ""), (7, "la " * 40_000)]
    got = cut(spark, rows)
    assert got[None].text == "rest"
    assert got[4].text == "é one two three four"
    assert (got[5].text, got[6].text) == ("", "")
    assert set(got) == {None, 4, 5, 6, 7}
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_with_one_id_take_nothing_from_each_other(spark):
    rows = [(1, "one two three four", ""), (1, "one two three four", "")]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.text for r in got] == ["one two three four"] * 2


def test_phrases_from_different_documents_are_no_passage(spark):
    rng = random.Random(6)
    text = lambda k: [f"{rng.choice('abcdefgh')}{rng.randrange(10_000)}" for _ in range(k)]
    words = text(90)
    # Every phrase of up to 16 words stands in an earlier document, but none of 20.
    rows = [(i, " ".join([*text(9), *words[k : k + 19], *text(9)])) for i, k in enumerate(range(0, 72, 3))]
    got = cut(spark, [*rows, (99, " ".join(words))])
    assert got[99].text == " ".join(words)


def test_a_passage_repeated_in_its_own_text_stays_once(spark):
    got = cut(spark, [(1, "la " * 25), (2, "lo " * 100)])
    assert got[1].text == "la " * 25
    assert got[2].text == "lo " * 20
