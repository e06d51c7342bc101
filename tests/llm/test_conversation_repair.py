"""Repairs of made-up conversations, compared with every possible way to edit them."""

import hashlib
import random
import re

import pytest

from growthkit.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def plain_repair(turns):
    """The cheapest edits by trying all of them turn by turn, shortest texts first."""
    legal = re.compile("(s?(ua)*u?)?")  # beginnings of (s?(ua)+)?
    seen, symbols = set(), []
    for role, text in turns:
        visible = text.rstrip(repair.WHITE_SPACE)
        fault = "b" if not visible else "d" if (role, text) in seen else "" if visible[-1] in ".!?" else "t"
        seen.add((role, text))
        symbols.append(fault)
    best = {("", ()): (0, "")}

    def insert(ways):
        for _ in range(2):
            for (said, kept), (cost, audit) in list(ways.items()):
                for role in ("user", "assistant"):
                    offer(ways, said + role[0], (*kept, f"{role}:"), cost + 3, audit + "I")

    def offer(ways, said, kept, cost, audit):
        if legal.fullmatch(said) and (cost, audit) < ways.get((said, kept), (10**9, "")):
            ways[said, kept] = (cost, audit)

    for (role, text), fault in zip(turns, symbols, strict=True):
        insert(best)
        after = {}
        for (said, kept), (cost, audit) in best.items():
            offer(after, said, kept, cost + 4, audit + "D")
            if fault in ("", "t"):
                extra = 3 * (fault == "t")
                offer(after, said + role[0], (*kept, f"{role}:{text}"), cost + extra, audit + "K")
                for new in ("user", "assistant"):
                    offer(after, said + new[0], (*kept, f"{new}:{text}"), cost + extra + 3, audit + "R")
        least = {}  # only the best way to each number of roles said and each last role can be of use
        for (said, kept), way in after.items():
            key = said[-1:], not said
            if key not in least or way < least[key][0]:
                least[key] = way, (said, kept)
        best = {state: way for way, state in least.values()}
    insert(best)
    whole = {k: v for k, v in best.items() if re.fullmatch("(s?(ua)+)?", k[0])}
    (_, kept), (cost, audit) = min(whole.items(), key=lambda x: x[1])
    return cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_matches_all_edits_tried_one_by_one(spark):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Cut off", "  ", "Why? \n", "Ja.", "Et", "Oui.", "Hm?", "So."]
    convs = {}
    for conv in range(300):
        size = rng.choice([1, 2, 3, 5, 8, 40])
        roles = rng.choices(["user", "assistant", "system", "tool"], [5, 5, 1, 1], k=size)
        convs[conv] = [(role, rng.choice(texts) if rng.random() < 0.5 else f"Turn {i}.") for i, role in enumerate(roles)]
    convs[300] = [("user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(3000)]
    rows = [(c, i, role, text) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        turns = spark.createDataFrame(rows, SCHEMA)
        got = {r.conv_id: r for r in repair.repair_report(turns, turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 301
    for conv, turns in convs.items():
        assert (got[conv].cost, got[conv].audit, got[conv].repaired_sha256) == plain_repair(turns), turns


def test_counts_and_odd_rows(spark):
    rows = [
        (1, None, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, 3, "assistant", "Hello."), (1, 7, "user", None),
        (1, 8, None, "What"), (2, None, "assistant", "x."), (None, 1, "user", "lost."), (3, 5, "user", "\t"),
    ]
    conversations = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS symbols", "2 AS cost")
    got = {r.conv_id: r for r in repair.repair_report(turns, conversations).collect()}
    assert got.keys() == {1, 2, 3, 4}
    assert got[1][1:7] == (3, 1, 1, 1, 2, 4 + 4 + 4)
    assert got[1].audit == "KKDDD"
    assert got[2][1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert got[3][1:8] == (0, 1, 0, 0, 0, 4, "D")
    empty = hashlib.sha256(b"").hexdigest()
    assert got[3].repaired_sha256 == empty and tuple(got[4]) == (4, 0, 0, 0, 0, 0, 0, "", empty)
    repairs = repair.find_repairs(turns.where("conv_id = 2"))
    assert [tuple(r) for r in repair.repaired_turns(turns.where("conv_id = 2"), repairs).collect()] == [
        (2, "I", "user", ""), (2, "K", "assistant", "x.")
    ]
    assert repair.repair_report(turns.where("false"), conversations.where("false")).collect() == []


@pytest.mark.parametrize("symbols", ["ua" * 500, "suuuuauaua" * 30, "SaAbUdua" * 40])
def test_compressed_strings_have_the_same_repair(symbols):
    plain, short = repair.Grammar(), repair.Grammar()
    for _ in range(4):
        rest = short.shorten(symbols)
        short.add(sorted({a + b for a, b in zip(rest, rest[1:], strict=False)}, key=lambda p: -rest.count(p)))
    assert len(short.shorten(symbols)) < len(symbols) / 3

    def cheapest(grammar):
        matrices, ways = grammar.matrices(), {(0, 0): (0, "")}
        for symbol in grammar.shorten(symbols):
            ways = repair.product(ways, matrices[symbol])
        return {state: (cost, repair.letters(edits)) for state, (cost, edits) in ways.items()}

    assert cheapest(short) == cheapest(plain)
