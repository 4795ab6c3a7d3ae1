"""Repair the turn structure of conversations at the least cost.

A sound conversation has turns by user and assistant in alternation, after a system turn
at most, and ends with the assistant. Each turn becomes a symbol for its role and fault.
The cheapest repair is a shortest path through four states (nothing yet, after system,
after user, after assistant), so a symbol is a small matrix of costs from state to state,
and a sequence of symbols the min-plus product of theirs.

Conversations are alike, so Re-Pair compresses their symbol sequences first: the pair that
occurs most often becomes a rule, again and again. Each rule's matrix is worked out once from
those of its two halves, and every conversation multiplies the few rules that spell it.
Beside each cost stands a rope, the edits that lead there, which shares the ropes of the halves.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cairn.llm.storage import saved

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: First letters of the roles that may stand in a conversation; others share a number.
ROLES = "sua"
LEGAL = {"su", "ua", "au"}
#: States of a repaired conversation, and where a turn of each role leads from there.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: A longer conversation is read in stretches of so many turns.
STRETCH = 256
#: The grammar is learned from the most frequent sequences; this bounds what the driver gets.
LEARNED_SEQUENCES = 10_000
MOST_RULES = 256
ROWS_AT_ONCE = 4096
FIRST_SYMBOL = ord("A")
FIRST_RULE = 0x100

STRETCHES = "conv_id long, place long, symbols string"
REPORT = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string")


class Way(NamedTuple):
    """A cost and the edits behind it: a text, or a pair of such ropes."""

    cost: int
    rope: object


Matrix = dict[tuple[int, int], Way]


def spell(rope) -> str:
    """The text of a rope."""
    found, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            found.append(part)
        else:
            left += part[::-1]
    return "".join(found)


def better(new: Way, old: Way | None) -> bool:
    """Cheaper, or as cheap with edits that come first in the alphabet."""
    return old is None or new.cost < old.cost or (
        new.cost == old.cost and spell(new.rope) < spell(old.rope))


def times(left: Matrix, right: Matrix) -> Matrix:
    """Min-plus product: the best way through any state between.

    Of two equally cheap ways between the same states, neither begins with the other, so the
    first in the alphabet stays first whatever follows.
    """
    product: Matrix = {}
    for (i, k), a in left.items():
        for j in STATES:
            if b := right.get((k, j)):
                way = Way(a.cost + b.cost, (a.rope, b.rope))
                if better(way, product.get((i, j))):
                    product[i, j] = way
    return product


def insertions() -> Matrix:
    """Ways to get from state to state by new turns alone."""
    ways: Matrix = {(i, i): Way(0, "") for i in STATES}
    for _ in STATES:
        for (i, k), way in list(ways.items()):
            for role in "ua":
                if (j := NEXT[role].get(k)) is not None:
                    longer = Way(way.cost + INSERT_COST, way.rope + INSERT)
                    if better(longer, ways.get((i, j))):
                        ways[i, j] = longer
    return ways


INSERTIONS = insertions()


def turn_matrix(symbol: str) -> Matrix:
    """Insertions before a turn, and then what can be done with the turn."""
    fault, role = divmod(ord(symbol) - FIRST_SYMBOL, 4)
    ways: Matrix = {(i, i): Way(DELETE_COST, DELETE) for i in STATES}
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        edits = [(new, REROLE_COST + extra, REROLE) for new in "ua"]
        if role < len(ROLES):
            edits.append((ROLES[role], extra, KEEP))
        for new, cost, edit in edits:
            for i, j in NEXT[new].items():
                if better(Way(cost, edit), ways.get((i, j))):
                    ways[i, j] = Way(cost, edit)
    return times(INSERTIONS, ways)


def learn_rules(sequences: list[str]) -> list[tuple[str, str]]:
    """Re-Pair: each rule's two symbols and its own, in the order in which they apply."""
    text, rules = "\n".join(sequences), []
    while len(rules) < MOST_RULES:
        pairs = Counter(p for p in map("".join, zip(text, text[1:])) if "\n" not in p)
        if not pairs:
            break
        pair, uses = min(pairs.items(), key=lambda item: (-item[1], item[0]))
        if uses < 2:
            break
        rules.append((pair, chr(FIRST_RULE + len(rules))))
        text = text.replace(*rules[-1])
    return rules


def rule_matrices(rules: list[tuple[str, str]]) -> dict[str, Matrix]:
    """A matrix for each symbol and, bottom-up, for each rule."""
    matrices = {s: turn_matrix(s) for s in map(chr, range(FIRST_SYMBOL, FIRST_SYMBOL + 16))}
    for pair, name in rules:
        matrices[name] = times(matrices[pair[0]], matrices[pair[1]])
    return matrices


def trimmed(text: Column) -> Column:
    return F.rtrim(text, F.lit(SPACES))


def in_order(turns: DataFrame) -> DataFrame:
    """Turns in the order of conversation, turn, role and text, with a rising ``place``."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    return saved(rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
                 .withColumn("place", F.monotonically_increasing_id()), "turns")


def turn_symbols(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` and ``symbol`` of each turn, which tells its role and first fault."""
    said = F.md5(F.concat("role", F.lit("\0"), "text"))
    first = (ordered.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    last = F.right(trimmed(F.col("text")), F.lit(1))
    initial = F.left("role", F.lit(1))
    marked = ordered.select("conv_id", "place", last.alias("last"), F.when(initial != "", F.position(
        initial, F.lit(ROLES))).otherwise(0).alias("at"))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(~F.col("last").isin(*".!?"), TRUNCATED).otherwise(SOUND))
    role = F.when(F.col("at") > 0, F.col("at") - 1).otherwise(len(ROLES))
    return marked.join(first, "place", "left").select(
        "conv_id", "place", (FIRST_SYMBOL + 4 * fault + role).cast("int").alias("symbol"))


def stretches(symbols: DataFrame) -> DataFrame:
    """Runs of neighbouring turns of a conversation, as texts of symbols.

    Long conversations spread over many tasks. Where a run is cut has no effect on the repair.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, place = batch["conv_id"], batch["place"].to_numpy()
            value, missing = conv.fill_null(0).to_numpy(), conv.is_null().to_numpy(zero_copy_only=False)
            new = np.ones(len(batch), bool)
            new[1:] = (value[1:] != value[:-1]) | (missing[1:] != missing[:-1])
            start = np.flatnonzero(new)
            within = np.arange(len(batch)) - np.repeat(start, np.diff(np.append(start, len(batch))))
            start = np.flatnonzero(within % STRETCH == 0)
            text = batch["symbol"].to_numpy().astype(np.uint8).tobytes().decode()
            runs = [text[a:b] for a, b in zip(start, [*start[1:], len(text)])]
            yield pa.RecordBatch.from_arrays(
                [conv.take(pa.array(start)), pa.array(place[start]), pa.array(runs, pa.string())],
                ["conv_id", "place", "symbols"])

    return symbols.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(cut, STRETCHES)


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Rows of one conversation after the other, from rows in that order; they stream."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def assess(runs: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Faults and the cheapest edits of each conversation."""
    matrices = rule_matrices(rules)
    roles = "".join((ROLES + "-")[n % 4] for n in range(16))
    initials = str.maketrans({FIRST_SYMBOL + n: role for n, role in enumerate(roles)})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv, rows in conversations(batches):
            faults, illegal, before = [0] * 4, 0, ""
            ways: Matrix = {(START, START): Way(0, "")}
            for row in rows:
                symbols = row["symbols"]
                for symbol, n in Counter(symbols).items():
                    faults[(ord(symbol) - FIRST_SYMBOL) // 4] += n
                said = before + symbols.translate(initials)
                illegal += sum(a + b not in LEGAL for a, b in zip(said, said[1:]))
                before = said[-1:]
                for pair, name in rules:
                    symbols = symbols.replace(pair, name)
                for symbol in symbols:
                    ways = times(ways, matrices[symbol])
            ways = times(ways, INSERTIONS)
            best = ways[START, START]
            if better(ways[START, ASSISTANT], best):
                best = ways[START, ASSISTANT]
            found.append((conv, *faults[1:], illegal, best.cost, spell(best.rope)))
            if len(found) == ROWS_AT_ONCE:
                yield report(found)
                found = []
        yield report(found)

    def report(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 7
        kinds = [pa.int64()] * 6 + [pa.string()]
        names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return (runs.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(judge, REPORT))


class Repair(NamedTuple):
    """``report`` has a row for each conversation. ``turns`` has the repaired turns: ``conv_id``,
    ``number`` from 0, ``role`` and ``text``, each conversation in order within one partition."""

    report: DataFrame
    turns: DataFrame


def edited(ordered: DataFrame, report: DataFrame) -> DataFrame:
    """The turns of each conversation after its edits, new ones included."""
    def apply(audit: str, rows: Iterator[dict]) -> Iterator[tuple[str, str]]:
        role = ""
        for edit in audit:
            row = {"text": ""} if edit == INSERT else next(rows)
            if edit != DELETE:
                role = row["role"] if edit == KEEP else "assistant" if role[:1] == "u" else "user"
                yield role, row["text"]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns():
            for conv, rows in conversations(batches):
                for number, (role, text) in enumerate(apply(next(rows)["audit"], rows)):
                    yield conv, number, role, text

        kinds = zip(("conv_id", "number", "role", "text"), (pa.int64(), pa.int64(), pa.string(), pa.string()))
        schema, rest = pa.schema(list(kinds)), turns()
        while rows := list(islice(rest, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    audits = report.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"),
                           F.lit("").alias("text"), "audit")
    turns = ordered.select("conv_id", "place", "role", "text", F.lit("").alias("audit"))
    return (audits.unionAll(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(edit, "conv_id long, number long, role string, text string"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``sha256`` of each conversation written as lines ``role:text``, to tell transcripts apart.

    ``turns`` is as ``repair_conversations`` returns it. Texts stream through the checksum.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, rows in conversations(batches):
            total, line = hashlib.sha256(), ""
            for row in rows:
                total.update(f"{line}{row['role']}:{row['text']}".encode())
                line = "\n"
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv], pa.int64()), pa.array([total.hexdigest()])], ["conv_id", "sha256"])

    return turns.mapInArrow(digest, "conv_id long, sha256 string")


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of conversations and repair them at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows with the same turn number stand
    in the order of role and text, those without a number first. A null role or text is one
    space. A turn is blank, a duplicate of an earlier one with the same role and text, or
    truncated, if it doesn't end with a full stop, exclamation or question mark; only its first
    fault counts. Blank and duplicate turns must go.

    The report has ``conv_id``, ``gaps`` (missing turn numbers), the faults ``blank``,
    ``duplicate`` and ``truncated``, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit``: K keeps a turn, R gives it another role, D deletes it and I
    inserts an empty one. Among equally cheap repairs the first in the alphabet is taken.
    Rows without a ``conv_id`` are one conversation. Conversations and texts may be of any length.
    """
    ordered = in_order(turns)
    runs = saved(stretches(turn_symbols(ordered)), "turn-symbols")
    frequent = runs.groupBy("symbols").count().orderBy(F.desc("count"), "symbols").limit(LEARNED_SEQUENCES)
    rules = learn_rules([row["symbols"] for row in frequent.select("symbols").collect()])
    report = saved(assess(runs, rules), "repairs")
    numbered = (ordered.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("of"))
                .agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")))
    whole = report.join(numbered, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *report.columns[1:])
    return Repair(whole, edited(ordered, report))
