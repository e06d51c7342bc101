"""Repairing the order of speakers in damaged conversations at the least cost.

A repaired conversation may start with a system turn and then alternates between
user and assistant, ending with the assistant.  Turns are kept, given another
role, deleted or inserted.  What an edit costs depends only on a turn's role and
fault, so a conversation is a string of symbols, and the cheapest repair is a
shortest path through four states: nothing said yet, and the last turn being the
system's, the user's or the assistant's.

Conversations repeat the same patterns, so their strings are compressed with one
grammar (Re-Pair): the most frequent pairs of symbols become symbols of their
own.  For every symbol a min-plus matrix holds the cheapest way from each state
to each other, with its edits as a rope.  The matrix of a pair is the product of
its halves' matrices and serves all conversations; a conversation's repair is a
product of the few matrices that are left of it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthkit.llm.storage import saved
from growthkit.llm.words import text_bytes

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
#: Costs of the edits; keeping a turn is free.
REROLE, DELETE, INSERT = 3, 4, 3
#: What a truncated turn costs unless it is deleted.
TRUNCATED = 3
#: The grammar has at most ROUNDS * PAIRS rules, whatever the data.
ROUNDS, PAIRS = 8, 12

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a kept turn of each role, and the states that it may follow.
NEXT = {"s": (SYSTEM, (START,)), "u": (USER, (START, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}
#: Turns to insert to get from one state to another.
INSERTED = {
    (START, USER): 1, (START, ASSISTANT): 2, (SYSTEM, USER): 1, (SYSTEM, ASSISTANT): 2,
    (USER, ASSISTANT): 1, (ASSISTANT, USER): 1,
} | {(state, state): 0 for state in range(4)}

#: The edits of a path, in order: a text, or a pair of ropes.
Rope = str | tuple
#: Cost and edits of the cheapest way between two states.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> str:
    parts, rest = [], [rope]
    while rest:
        top = rest.pop()
        if isinstance(top, tuple):
            rest += (top[1], top[0])
        else:
            parts.append(top)
    return "".join(parts)


def comes_first(left: Rope, right: Rope) -> bool:
    """Whether the text of ``left`` is the smaller one; parts that both share are skipped."""
    a, b = [left], [right]
    while a and b:
        x, y = a.pop(), b.pop()
        if x is y:
            continue
        if isinstance(x, tuple):
            a += (x[1], x[0])
            b.append(y)
        elif isinstance(y, tuple):
            b += (y[1], y[0])
            a.append(x)
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            a += [x[n:]] if x[n:] else []
            b += [y[n:]] if y[n:] else []
    return bool(b)


def _offer(matrix: dict, key, cost: int, edits: Rope) -> None:
    best = matrix.get(key)
    if best is None or cost < best[0] or (cost == best[0] and comes_first(edits, best[1])):
        matrix[key] = (cost, edits)


def turn_matrix(symbol: str) -> Matrix:
    """Ways through one turn: any turns inserted before it, then its own edit.

    Symbols are ``b`` and ``d`` for turns that must go (blank, duplicate), else
    the role's initial (``o`` for other roles), in upper case if truncated.
    """
    matrix: Matrix = {}
    for (start, state), inserted in INSERTED.items():
        cost, edits = INSERT * inserted, "I" * inserted
        _offer(matrix, (start, state), cost + DELETE, edits + "D")
        if symbol in "bd":
            continue
        cost += TRUNCATED if symbol.isupper() else 0
        for role, (after, allowed) in NEXT.items():
            if state in allowed and role == symbol.lower():
                _offer(matrix, (start, after), cost, edits + "K")
            elif state in allowed and role != "s":
                _offer(matrix, (start, after), cost + REROLE, edits + "R")
    return matrix


def product(left: Matrix, right: Matrix) -> Matrix:
    """Ways through ``left`` and then ``right``.

    Of two ways of equal cost the one whose edits are the smaller text wins.
    That may be decided half by half: no way through the same turns can go on
    from the end of another, because the edits then inserted would cost more.
    """
    matrix: Matrix = {}
    for (start, middle), (cost, edits) in left.items():
        for (state, end), (more, rest) in right.items():
            if middle == state:
                _offer(matrix, (start, end), cost + more, (edits, rest))
    return matrix


class Grammar:
    """Rules that stand for pairs of symbols, in the order in which they were made."""

    def __init__(self):
        self.rules: list[tuple[str, str]] = []

    def shorten(self, symbols: str) -> str:
        for pair, name in self.rules:
            symbols = symbols.replace(pair, name)
        return symbols

    def add(self, pairs: list[str]) -> None:
        """Adds rules for the pairs, but for those that share a symbol with an earlier one of them."""
        taken: set[str] = set()
        for pair in pairs:
            if taken.isdisjoint(pair):
                taken.update(pair)
                self.rules.append((pair, chr(0xE000 + len(self.rules))))

    def matrices(self) -> dict[str, Matrix]:
        found = {symbol: turn_matrix(symbol) for symbol in "bdsuaoSUAO"}
        for pair, name in self.rules:
            found[name] = product(found[pair[0]], found[pair[1]])
        return found


def learn_grammar(strings: DataFrame) -> Grammar:
    """The most frequent pairs of all ``symbols``, found in rounds over the distinct strings.

    Only pairs of symbols and their counts come to the Spark driver: as many as
    the grammar has symbols, squared, at most.
    """
    grammar = Grammar()
    distinct = saved(strings.groupBy("symbols").agg(F.count("*").alias("n")), "patterns")
    for _ in range(ROUNDS):

        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for batch in batches:
                for symbols, n in zip(batch["symbols"].to_pylist(), batch["n"].to_pylist(), strict=True):
                    short = grammar.shorten(symbols)
                    for a, b in zip(short, short[1:], strict=False):
                        counts[a + b] += n
            yield pa.RecordBatch.from_pydict(
                {"pair": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())}
            )

        counted = distinct.mapInArrow(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        best = counted.where("n > 1").orderBy(F.desc("n"), "pair").limit(PAIRS).collect()
        if not best:
            break
        grammar.add([row["pair"] for row in best])
    return grammar


#: Initials of successive roles that are in order.
IN_ORDER = ("su", "ua", "au")
ROLES = {USER: "user", ASSISTANT: "assistant"}
NO_TEXT_SHA256 = hashlib.sha256().hexdigest()

PIECES = (
    "conv_id long, piece long, symbols string, blank long, duplicate long, truncated long, "
    "illegal long, turns long, low long, high long"
)
REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)
REPAIRED = "conv_id long, edit string, role string, text string"


def _known(turns: DataFrame) -> DataFrame:
    """Turns that belong to a conversation, with a digest that tells equal ones."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        role.alias("role"),
        text.alias("text"),
        F.md5(F.concat(role, F.lit("\0"), text).cast("binary")).alias("digest"),
    )


def _in_order(df: DataFrame, *first: str) -> DataFrame:
    """Every conversation's rows in one partition, by ``first``, turn (NULL first) and digest."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "digest")


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn's role as an initial and its symbol (see :func:`turn_matrix`), without its text."""
    initial = F.substring("role", 1, 1)
    rows = turns.select(
        "conv_id",
        "turn",
        "digest",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"),
        F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1).alias("end"),
        F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")).alias("time"),
    )
    symbol = (
        F.when(F.col("end") == "", "b")
        .when(F.col("time") > 1, "d")
        .when(F.col("end").isin(*SENTENCE_ENDS), F.col("role"))
        .otherwise(F.upper("role"))
    )
    return rows.select("conv_id", "turn", "digest", "role", symbol.alias("symbol"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The symbols of each conversation's turns and what is to be counted in them; long ones in several pieces."""
    in_order = np.zeros((256, 256), bool)
    for before, after in IN_ORDER:
        in_order[ord(before), ord(after)] = True
    ends = np.iinfo(np.int64)
    last_conv, last_role, last_turn, made = None, 0, None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch["conv_id"].to_numpy()
        has_turn = batch["turn"].is_valid().to_numpy(zero_copy_only=False)
        turn = batch["turn"].fill_null(ends.min).to_numpy()
        role, symbol = text_bytes(batch["role"])[0], text_bytes(batch["symbol"])[0]
        new = np.concatenate([[True], conv[1:] != conv[:-1]])
        starts = np.flatnonzero(new)
        goes_on = conv[0] == last_conv
        follows = ~new
        follows[0] = goes_on
        role_before = np.concatenate([[last_role], role[:-1]]).astype(np.uint8)
        turn_before = np.concatenate([[last_turn if goes_on else ends.min], turn[:-1]])
        counts = {
            "blank": symbol == ord("b"),
            "duplicate": symbol == ord("d"),
            "truncated": (symbol >= ord("A")) & (symbol <= ord("Z")),
            "illegal": follows & ~in_order[role_before, role],
            "turns": has_turn & ~(follows & (turn == turn_before)),
        }
        spans = zip(starts, [*starts[1:], len(conv)], strict=True)
        yield pa.RecordBatch.from_pydict(
            {
                "conv_id": pa.array(conv[starts]),
                "piece": pa.array(np.arange(made, made + len(starts))),
                "symbols": pa.array([symbol[a:b].tobytes().decode() for a, b in spans], pa.string()),
                **{name: pa.array(np.add.reduceat(c.astype(np.int64), starts)) for name, c in counts.items()},
                "low": pa.array(np.minimum.reduceat(np.where(has_turn, turn, ends.max), starts)),
                "high": pa.array(np.maximum.reduceat(turn, starts)),
            }
        )
        made += len(starts)
        last_conv, last_role, last_turn = conv[-1], role[-1], turn[-1]


def _cheapest(grammar: Grammar):
    """Function that finds the cheapest repair of each conversation from its pieces, in order."""
    matrices = grammar.matrices()

    def through(ways: Matrix, symbols: str) -> Matrix:
        for symbol in grammar.shorten(symbols):
            ways = product(ways, matrices[symbol])
        return ways

    def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_piece = lru_cache(10_000)(lambda symbols: through({(START, START): (0, "")}, symbols))

        def done(conv: int, ways: Matrix, sums: dict) -> dict:
            ended: dict = {}
            for (_, state), (cost, edits) in ways.items():
                inserted = 0 if state == START else INSERTED[state, ASSISTANT]
                _offer(ended, "end", cost + INSERT * inserted, (edits, "I" * inserted))
            cost, edits = ended["end"]
            gaps = sums["high"] - sums["low"] + 1 - sums["turns"] if sums["turns"] else 0
            counted = {c: sums[c] for c in ("blank", "duplicate", "truncated", "illegal")}
            return {"conv_id": conv, "gaps": gaps, **counted, "cost": cost, "audit": letters(edits)}

        conv, ways, sums = None, {}, {}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["conv_id"] != conv:
                    out += [done(conv, ways, sums)] if conv is not None else []
                    conv, ways, sums = row["conv_id"], first_piece(row["symbols"]), row
                    continue
                ways = through(ways, row["symbols"])
                added = {c: sums[c] + row[c] for c in ("blank", "duplicate", "truncated", "illegal", "turns")}
                sums = added | {"low": min(sums["low"], row["low"]), "high": max(sums["high"], row["high"])}
            yield pa.RecordBatch.from_pylist(out, REPAIRS_ARROW)
        if conv is not None:
            yield pa.RecordBatch.from_pylist([done(conv, ways, sums)], REPAIRS_ARROW)

    return repairs


REPAIRS_ARROW = pa.schema([(c.split()[0], pa.string() if "string" in c else pa.int64()) for c in REPAIRS.split(", ")])
REPAIRED_ARROW = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Rows are taken by turn, NULL first, and among equal turns in an arbitrary but
    fixed order.  A turn without visible text is ``blank``, one whose role and
    text stood earlier is a ``duplicate``, and one that doesn't end a sentence is
    ``truncated``; the first fault counts.  NULL roles and texts are empty, rows
    without conv_id are left out, and other columns are ignored.  ``gaps`` counts
    the missing turn numbers and ``illegal`` the successive roles out of order.
    ``audit`` has a letter for each edit: Keep, Rerole, Delete, Insert; of equally
    cheap repairs it is the smallest text.

    An audit is one value, so a row has to hold a letter for each turn.  All
    else is read turn by turn, so that a conversation of any length fits.
    """
    pieces = saved(_in_order(_marked(_known(turns))).mapInArrow(_pieces, PIECES), "pieces")
    repairs = _cheapest(learn_grammar(pieces))
    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return saved(ordered.mapInArrow(repairs, REPAIRS), "repairs")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies each conversation's audit, which comes before its turns, to them."""
    conv, audit, at, last, state = None, "", 0, 0, START

    def inserted() -> list[dict]:
        nonlocal at, state
        out = []
        while audit[at : at + 1] == "I":
            state = ASSISTANT if state == USER else USER
            out.append({"conv_id": conv, "edit": "I", "role": ROLES[state], "text": ""})
            at += 1
        return out

    for batch in batches:
        out = []
        for row in batch.select(["conv_id", "audit", "role", "text"]).to_pylist():
            if row["audit"] is not None:
                conv, audit, at, state = row["conv_id"], row["audit"], 0, START
                last = len(audit.rstrip("I"))
                continue
            out += inserted()
            edit, role = audit[at], row["role"]
            at += 1
            if edit == "R":
                state = ASSISTANT if state == USER else USER
                role = ROLES[state]
            elif edit == "K":
                state = NEXT[role[0]][0]
            if edit != "D":
                out.append({"conv_id": conv, "edit": edit, "role": role, "text": row["text"]})
            if at == last:
                out += inserted()
        yield pa.RecordBatch.from_pylist(out, REPAIRED_ARROW)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: what is kept, with its role, and what is inserted.

    ``repairs`` is what :func:`find_repairs` found for ``turns``.  A
    conversation's turns lie in one partition, in order.
    """
    rows = _known(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = repairs.select("conv_id", F.lit(None).cast("long"), F.lit(None), F.lit(None), F.lit(None), "audit")
    ordered = _in_order(rows.union(audits).withColumn("later", F.col("audit").isNull()), "later")
    return ordered.mapInArrow(_edited, REPAIRED)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, hashlib.sha256()
    names = ["conv_id", "repaired_sha256"]
    for batch in batches:
        convs, digests = [], []
        for row in batch.to_pylist():
            if row["conv_id"] != conv:
                if conv is not None:
                    convs.append(conv)
                    digests.append(digest.hexdigest())
                conv, digest = row["conv_id"], hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{row['role']}:{row['text']}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(convs, pa.int64()), pa.array(digests, pa.string())], names)
    if conv is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], names)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """:func:`find_repairs` for all ``conversations`` (conv_id), with a digest of each repaired text.

    Conversations without turns have no faults, an empty audit and the digest of
    an empty text.  The digest is that of ``role:text`` lines.
    """
    repairs = find_repairs(turns)
    digests = repaired_turns(turns, repairs).mapInArrow(_hashed, "conv_id long, repaired_sha256 string")
    found = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
    joined = found.join(repairs, "conv_id", "left").join(digests, "conv_id", "left")
    return joined.na.fill(0).na.fill({"audit": "", "repaired_sha256": NO_TEXT_SHA256})
