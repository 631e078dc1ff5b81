"""Repair the turn order of conversations at the least cost, with an audit of every edit.

A sound conversation is an optional system row, then pairs of user and assistant rows. Rows
may be kept, given the other role, deleted, or inserted without text. What may follow depends
only on the last role, so the cheapest edits are a walk through four states, and each kind of
row is a small matrix of costs from state to state. Runs of rows with the same role and fault
are collapsed, and a run is crossed by the powers of its matrix (in min-plus arithmetic) whose
exponents are powers of two. Afterwards the choices inside the runs are unrolled.

A conversation's rows pass through one task in order, since its audit is one text. That task
holds a symbol for each run, never the rows' texts; those meet their edits in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

REROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
START, SYSTEM, USER, ASSISTANT = range(4)  # the last role so far
STATES = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What it takes to end the conversation soundly in each state.
ENDING = (0, 2 * INSERT, INSERT, 0)
#: Kinds of row: the initial of its role, whether it has to go, and whether it breaks off.
Symbol = tuple[str, bool, bool]


def next_state(state: int) -> int:
    """The state after an inserted or re-roled row, whose role is not free."""
    return ASSISTANT if state == USER else USER


def moves(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up one row: initial, cost and next state, in the order of the initials."""
    initial, must_go, broken = symbol
    yield "D", DELETE, state
    if not must_go:
        if (state, initial) in FOLLOWS:
            yield "K", TRUNCATED * broken, FOLLOWS[state, initial]
        yield "R", REROLE + TRUNCATED * broken, next_state(state)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


@lru_cache(maxsize=10_000)
def power(symbol: Symbol, exponent: int) -> np.ndarray:
    """Least costs from state to state over 2 ** ``exponent`` rows of a kind, insertions before each row included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return product(half, half)
    costs = np.full((4, 4), np.inf)
    for state in STATES:
        at, spent = state, 0
        for _ in STATES:
            for _, cost, to in moves(symbol, at):
                costs[state, to] = min(costs[state, to], spent + cost)
            at, spent = next_state(at), spent + INSERT
    return costs


@lru_cache(maxsize=100_000)
def before(symbol: Symbol, exponent: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from each state to the end, ahead of 2 ** ``exponent`` rows, given those behind them."""
    return tuple((power(symbol, exponent) + np.array(after)).min(axis=1).astype(int).tolist())


def relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less their minimum, of which there are few, so that results can be looked up."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=100_000)
def unroll(symbol: Symbol, exponent: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """Initials of the cheapest edits of 2 ** ``exponent`` rows, the least in a tie, and the state they lead to."""
    if exponent:
        first, state = unroll(symbol, exponent - 1, state, relative(before(symbol, exponent - 1, after)))
        second, state = unroll(symbol, exponent - 1, state, after)
        return first + second, state
    left, edits = before(symbol, 0, after), ""
    while True:
        options = [(edit, to) for edit, cost, to in moves(symbol, state) if cost + after[to] == left[state]]
        if options and options[0][0] == "D" or INSERT + left[next_state(state)] != left[state]:
            return edits + options[0][0], options[0][1]
        edits, state = edits + "I", next_state(state)


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> tuple[int, str]:
    """The least cost of repairing runs of rows, and the initials of the edits, the ASCII-least of equally cheap ones."""
    pieces = [(symbol, bit) for symbol, n in runs for bit in range(n.bit_length()) if n >> bit & 1]
    left, behind = ENDING, []
    total = 0
    for symbol, exponent in reversed(pieces):
        behind.append(left)
        left = before(symbol, exponent, left)
        total, left = total + min(left), relative(left)
    cost, state, edits = total + left[START], START, []
    for symbol, exponent in pieces:
        more, state = unroll(symbol, exponent, state, behind.pop())
        edits.append(more)
    return cost, "".join(edits) + "I" * (ENDING[state] // INSERT)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def audit_rows(rows: Iterator[tuple]) -> tuple:
    """Counts of faults, the cost and the audit of one conversation from its rows in order."""
    count = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    turns, low, high, last_turn, last_initial, last_content = 0, None, None, None, None, None

    def symbols() -> Iterator[Symbol]:
        nonlocal turns, low, high, last_turn, last_initial, last_content
        for _, turn, role, content, seen, blank, broken in rows:
            if turn is not None and turn != last_turn:
                turns, low, high = turns + 1, turn if low is None else low, turn
            seen = seen or (turn, content) == (last_turn, last_content)
            fault = "blank" if blank else "duplicate" if seen else "truncated" if broken else None
            if fault:
                count[fault] += 1
            if last_initial is not None:
                count["illegal"] += last_initial + role[:1] not in ("su", "ua", "au")
            last_turn, last_initial, last_content = turn, role[:1], content
            yield ("", True, False) if blank or seen else (role[:1], False, broken)

    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols())]
    cost, audit = cheapest_edits(runs)
    return high - low + 1 - turns if turns else 0, *count.values(), cost, audit


def _clean(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    text = F.coalesce(F.col(text), F.lit(" "))
    role = F.coalesce(F.col(role), F.lit(" "))
    return rows.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumn(
        "content", F.unhex(F.md5(F.concat_ws(":", "role", "text").cast("binary"))))


ORDER = ["key", "turn", "role", "content"]


def audit_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    Returns ``key``, ``gaps`` (turn numbers missing between the first and the last), the rows
    that are ``blank``, ``duplicate`` (role and text seen earlier) or else ``truncated`` (no
    closing mark), ``illegal`` neighbours, the ``cost`` and the ``audit``: a letter for each
    edit in order, K(eep), R(e-role), D(elete) or I(nsert). Rows are taken by turn, nulls
    first, then role and text. A null role or text is a blank; a null key is a key of its
    own; repeated rows are duplicates; other columns are ignored.
    """
    clean = _clean(rows, key, turn, role, text)
    marked = clean.select(
        "key", "turn", "role", "content", (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("broken"))
    again = marked.groupBy(F.col("key").alias("_key"), F.col("content").alias("_content")).agg(
        F.count("*").alias("_n"), F.min(F.struct("turn")).alias("_first")).where("_n > 1")
    seen = F.col("_n").isNotNull() & ~F.col("_first.turn").eqNullSafe(F.col("turn"))
    rows = marked.join(again, F.col("key").eqNullSafe(F.col("_key")) & (F.col("content") == F.col("_content")), "left").select(
        "key", "turn", "role", "content", seen.alias("seen"), "blank", "broken")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    schema = StructType([StructField("key", rows.schema["key"].dataType), *StructType.fromDDL(counts)])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((key, *audit_rows(group)) for key, group in groupby(rows_of(batches), lambda row: row[0]))
        yield from record_batches(found, arrow_schema)

    arrow_schema = to_arrow_schema(schema)
    return rows.repartition("key").sortWithinPartitions(*ORDER).mapInArrow(audit, schema).withColumnRenamed("key", key)


def edit_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One repaired conversation; its audit comes first, its rows follow in order."""
    key, *_, audit = next(rows)
    state = START
    for place, edit in enumerate(audit):
        role, text = ("", "") if edit == "I" else next(rows)[2:5:2]
        if edit == "D":
            continue
        state = FOLLOWS[state, role[:1]] if edit == "K" else next_state(state)
        yield key, place, edit, role if edit == "K" else ROLES[state], text


def repair_conversations(rows: DataFrame, audits: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The repaired rows by the ``audits`` that ``audit_conversations`` found for the same rows.

    Returns ``key``, ``place`` (of the edit in the audit), ``edit``, ``role`` and ``text``. A
    partition holds whole conversations, each in order.
    """
    clean = _clean(rows, key, turn, role, text).select(*ORDER, "text", F.lit(None).cast("string").alias("audit"), F.lit(1).alias("kind"))
    empty = {name: F.lit(None).cast(clean.schema[name].dataType).alias(name) for name in ("turn", "role", "content", "text")}
    first = audits.select(F.col(key).alias("key"), *empty.values(), "audit", F.lit(0).alias("kind"))
    both = clean.unionByName(first).repartition("key").sortWithinPartitions("key", "kind", *ORDER[1:])
    schema = StructType([StructField("key", clean.schema["key"].dataType), *StructType.fromDDL("place long, edit string, role string, text string")])
    arrow_schema = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed = (row for _, group in groupby(rows_of(batches), lambda row: row[0]) for row in edit_rows(group))
        yield from record_batches(fixed, arrow_schema)

    return both.select(*ORDER, "text", "audit").mapInArrow(repair, schema).withColumnRenamed("key", key)


def digest_conversations(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines, read in the order that ``repair_conversations`` leaves."""
    schema = StructType([StructField(key, repaired.schema[key].dataType), StructField("repaired_sha256", StringType())])
    arrow_schema = to_arrow_schema(schema)

    def digest(rows: Iterator[tuple]) -> str:
        total, between = sha256(), b""
        for _, role, text in rows:
            total.update(between + f"{role}:{text}".encode())
            between = b"\n"
        return total.hexdigest()

    def digest_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches(((k, digest(group)) for k, group in groupby(rows_of(batches), lambda row: row[0])), arrow_schema)

    return repaired.select(key, "role", "text").mapInArrow(digest_all, schema)
