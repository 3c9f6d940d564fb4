"""Repair of damaged conversations with the cheapest edits.

A sound conversation is an optional system message and then pairs of a user and
an assistant message.  Each message becomes one symbol for its role and fault,
so a conversation is a short string, and what a string does to a half-checked
conversation is a matrix: from each state to each state, the least cost and the
edits that reach it.  Matrices of neighbouring strings combine by a min-plus
product.  Pairs of symbols that many conversations hold become new symbols
(Re-Pair), whose matrices are worked out once and serve all conversations.

Edits are Keep, Rerole (to user or assistant), Delete and Insert (an empty user
or assistant message).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlake.llm.tables import stored

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
#: Initials of roles, any other last; and faults.  Their combinations are the
#: letters from A on.
ROLES, FAULTS = "sua?", ("none", "truncated", "blank", "duplicate")
SYMBOLS = [chr(ord("A") + i) for i in range(len(ROLES) * len(FAULTS))]
#: A pair of symbols gets a rule if one in so many conversations has it; there
#: are at most so many rules.
RARE, RULES = 1000, 256
#: Messages whose symbols are put in order together.
STRETCH = 4096

#: States: nothing yet, after the system, a user and an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)], "?": []}


class Audit:
    """Edits as a rope: parts are shared, and only written out in full when two
    of the same cost are compared, or at the end."""

    __slots__ = ("parts",)

    def __init__(self, *parts: Audit | str):
        self.parts = parts

    def __str__(self) -> str:
        if len(self.parts) != 1 or not isinstance(self.parts[0], str):
            out, todo = [], [self]
            while todo:
                part = todo.pop()
                if isinstance(part, str):
                    out.append(part)
                else:
                    todo.extend(reversed(part.parts))
            self.parts = ("".join(out),)
        return self.parts[0]

    def __lt__(self, other: Audit) -> bool:
        return str(self) < str(other)


#: The cheapest way between two states, for all pairs that have one.
Matrix = dict[tuple[int, int], tuple[int, Audit]]


def least(ways: Iterator[tuple[tuple[int, int], tuple[int, Audit]]]) -> Matrix:
    out: Matrix = {}
    for states, way in ways:
        if states not in out or way < out[states]:
            out[states] = way
    return out


def product(one: Matrix, two: Matrix) -> Matrix:
    """Edits of one stretch and then the next.  Equal costs mean equally many
    inserts, so neither audit begins the other and ties stay as they are
    whatever follows."""
    return least(((i, k), (a + b, Audit(x, y))) for (i, j), (a, x) in one.items() for (j2, k), (b, y) in two.items() if j == j2)


def inserts() -> Matrix:
    """Up to two new messages; more never pay."""
    same = {(s, s): (0, Audit("")) for s in range(4)}
    once = least((step, (INSERT, Audit("I"))) for role in "ua" for step in STEPS[role])
    return least(way for m in (same, once, product(once, once)) for way in m.items())


def message_matrix(role: str, fault: str) -> Matrix:
    ways = [((s, s), (DELETE, Audit("D"))) for s in range(4)]
    if fault in ("none", "truncated"):
        more = KEEP_TRUNCATED if fault == "truncated" else 0
        ways += [(step, (more, Audit("K"))) for step in STEPS[role]]
        ways += [(step, (more + REROLE, Audit("R"))) for other in "ua" for step in STEPS[other]]
    return product(inserts(), least(iter(ways)))


def rule_matrices(rules: list[tuple[str, str]]) -> dict[str, Matrix]:
    """The matrix of each symbol; ``rules`` are ``(pair, symbol)``, each made of
    symbols before it."""
    out = {symbol: message_matrix(ROLES[i % len(ROLES)], FAULTS[i // len(ROLES)]) for i, symbol in enumerate(SYMBOLS)}
    for pair, symbol in rules:
        out[symbol] = product(out[pair[0]], out[pair[1]])
    return out


def cheapest_edits(symbols: str, matrices: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and audit of one conversation, combined pair by pair so that no
    stretch is written out more often than the tree is deep."""
    row = [matrices[s] for s in symbols] + [inserts()]
    while len(row) > 1:
        row = [product(*row[i : i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)]
    cost, audit = min(row[0][START, end] for end in (START, ASSISTANT) if (START, end) in row[0])
    return cost, str(audit)


def rewritten(symbols: Column, rules: list[tuple[str, str]]) -> Column:
    return reduce(lambda s, rule: F.replace(s, F.lit(rule[0]), F.lit(rule[1])), rules, symbols)


def pair_rules(sequences: DataFrame) -> list[tuple[str, str]]:
    """Rules for pairs that stand next to each other in many conversations.

    Each pass counts all pairs and gives the most frequent ones a new symbol,
    of those without a symbol in common.  Only counts of pairs, which are
    bounded by the number of symbols, reach the driver.
    """
    rules: list[tuple[str, str]] = []
    often = max(2, sequences.count() / RARE)
    while len(rules) < RULES:
        symbols = F.split(rewritten(F.col("sequence"), rules), "")
        pairs = sequences.select(symbols.alias("s")).select(F.explode(F.transform("s", lambda c, i: F.concat(c, F.get("s", i + 1)))).alias("pair"))
        counts = pairs.filter("pair is not null").groupBy("pair").count().filter(F.col("count") >= often).orderBy(F.desc("count"), "pair").collect()
        taken: set[str] = set()
        for pair, _ in counts:
            if len(pair) == 2 and not taken & set(pair) and len(rules) < RULES:
                taken |= set(pair)
                rules.append((pair, chr(0x100 + len(rules))))
        if not taken:
            break
    return rules


def numbered(messages: DataFrame) -> DataFrame:
    """The messages in a stored table, each with its number ``row``; those of a
    conversation follow each other by turn, then role and text.

    Rows are sorted over all tasks, so a conversation of any length is spread.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = messages.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    place = F.monotonically_increasing_id()
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place), "messages")
    # One count for each task that wrote makes the numbers gapless.
    task = F.shiftright("place", 33)
    before, total = [], 0
    for part, n in sorted(rows.groupBy(task).count().collect()):
        before.append((part, total - (part << 33)))
        total += n
    shift = messages.sparkSession.createDataFrame(before, "task long, shift long")
    return rows.withColumn("task", task).join(F.broadcast(shift), "task").select("conv_id", "turn", "role", "text", (F.col("place") + F.col("shift")).alias("row"))


def message_symbols(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``first`` (the number of its first message) and
    ``sequence``, the symbols of its messages in order."""
    text = F.col("text")
    role = reduce(lambda out, i: F.when(F.col("role").startswith(ROLES[i]), i).otherwise(out), range(3), F.lit(3))
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    truncated = ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    earliest = rows.groupBy("conv_id", "role", F.md5("text")).agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), 2).when(F.col("new").isNull(), 3).when(F.col("truncated"), 1).otherwise(0)
    coded = rows.select("conv_id", "row", role.alias("role"), blank.alias("blank"), truncated.alias("truncated")).join(earliest, "row", "left").select(
        "conv_id", "row", F.chr(ord(SYMBOLS[0]) + F.col("role") + len(ROLES) * fault).alias("symbols"))
    # Stretches of a bounded length first: a long conversation has many.
    for groups in (["conv_id", F.floor(F.col("row") / STRETCH)], ["conv_id"]):
        each = F.array_sort(F.collect_list(F.struct("row", "symbols")))
        coded = coded.groupBy(*groups).agg(each.alias("each")).select("conv_id", F.get("each.row", F.lit(0)).alias("row"), F.array_join("each.symbols", "").alias("symbols"))
    return coded.select("conv_id", F.col("row").alias("first"), F.col("symbols").alias("sequence"))


def conversation_edits(rows: DataFrame) -> DataFrame:
    """What ``message_symbols`` returns, with ``cost`` and ``audit``, the
    initials of the cheapest edits (of several, the least)."""
    sequences = stored(message_symbols(rows), "sequences")
    rules = pair_rules(sequences)
    schema = T.StructType([*sequences.schema, T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = rule_matrices(rules)
        for batch in batches:
            found = [cheapest_edits(s, matrices) for s in batch["rewritten"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())], names=schema.names)

    return stored(sequences.withColumn("rewritten", rewritten(F.col("sequence"), rules)).mapInArrow(solve, schema), "edits")


def _repaired(rows: DataFrame, edits: DataFrame) -> DataFrame:
    schema = T.StructType([edits.schema["conv_id"], T.StructField("place", T.LongType()), T.StructField("row", T.LongType()),
                           T.StructField("new_role", T.StringType()), T.StructField("edit", T.StringType())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (first, sequence, audit) in enumerate(zip(*(batch[c].to_pylist() for c in ("first", "sequence", "audit")))):
                out, at, last = [], 0, ""
                for edit in audit:
                    role = ROLES[SYMBOLS.index(sequence[at]) % len(ROLES)] if edit == "K" else "a" if last == "u" else "u"
                    if edit != "D":
                        out.append((len(out), None if edit == "I" else first + at, None if edit == "K" else {"u": "user", "a": "assistant"}[role], edit))
                        last = role
                    at += edit != "I"
                key = batch["conv_id"].take(pa.array([k] * len(out), pa.int64()))
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays([key, *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string())))], names=schema.names)

    spread_out = edits.select("conv_id", "first", "sequence", "audit").mapInArrow(spread, schema)
    kept = spread_out.filter("row is not null").join(rows.select("row", "role", "text"), "row").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text", "edit")
    return kept.unionByName(spread_out.filter("row is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit"))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The messages of all conversations after the cheapest repair.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text reads as one space, and null turns come first.  Blank messages and
    those whose role and text came before in the conversation always go.
    Returns ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit``.
    A conversation that loses all its messages has no rows.
    """
    rows = numbered(messages)
    return _repaired(rows, conversation_edits(rows))


def text_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the digest of its ``role:text`` lines, read in order so
    that no conversation is held whole."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for own, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = own, hashlib.sha256()
                state.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield rows_of(done, batch["conv_id"].type)
        if state:
            yield rows_of([(key, state.hexdigest())], batch["conv_id"].type)

    def rows_of(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=schema.names)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, schema)


def summarize_repairs(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, repair cost, audit and a digest of the repaired text, one row for
    each conversation of ``messages`` and for each ``conv_id`` of
    ``conversations``, which may have lost all its rows.

    ``gaps`` counts the missing turns, ``illegal`` the neighbours whose roles
    can't follow each other.
    """
    rows = numbered(messages)
    edits = conversation_edits(rows)
    roles = F.translate("sequence", "".join(SYMBOLS), ROLES * len(FAULTS))

    def count(text: Column, part: str) -> Column:
        return F.char_length(text) - F.char_length(F.replace(text, F.lit(part), F.lit(part[1:])))

    def faulty(fault: str) -> Column:
        i = FAULTS.index(fault) * len(ROLES)
        return (F.char_length("sequence") - F.char_length(F.translate("sequence", "".join(SYMBOLS[i : i + len(ROLES)]), ""))).cast("long").alias(fault)

    legal = reduce(Column.__add__, (count(roles, pair) for pair in ("su", "ua", "au")))
    found = edits.select("conv_id", faulty("blank"), faulty("duplicate"), faulty("truncated"),
                         (F.char_length("sequence") - 1 - legal).cast("long").alias("illegal"), "cost", "audit")
    turns = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps"))
    parts = [found, turns, text_digests(_repaired(rows, edits))] + ([conversations.select("conv_id")] if conversations is not None else [])
    # Null keys group like any other, so the parts are stacked rather than joined.
    table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    blank = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return table.groupBy("conv_id").agg(*(F.coalesce(F.max(c), blank.get(c, F.lit(0).cast("long"))).alias(c) for c in names))
