"""Cheapest repair of conversations whose turns do not alternate as they should.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Every turn may be kept, given another role or deleted, and empty turns may be inserted; a grammar
in Chomsky normal form says what that leads to. Its nonterminals stand for "takes the conversation from
one state to another", such as from a user turn to an assistant turn, and each one splits at any state in
between. A cell of the parse table holds, for one span of turns, the cheapest derivation of every
nonterminal. Since all ways to split a span give the same cell, spans are halved, not tried at every turn: cells
are combined bottom-up, those of one turn first, then two, four and so on.

Turns are sorted over all tasks, so a long conversation is parsed by many of them, and only the cells of its
stretches meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.texts import slices
from quarry.session import run_folder, write_and_reload

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn. A conversation may end in the first and last.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: A nonterminal (from, to) and its least (cost, audit): the initials of the edits Keep, Rerole, Delete and Insert.
Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """Cell of two neighbouring spans as one: [a, c] -> [a, b] [b, c].

    Of equal costs the least audit wins. No audit of a span begins another one of the same cost, so
    the least audits of both parts make up the least of the whole.
    """
    out: Cell = {}
    for (a, b), (cost, audit) in left.items():
        for (b2, c), (more, rest) in right.items():
            if b == b2 and ((a, c) not in out or (cost + more, audit + rest) < out[a, c]):
                out[a, c] = (cost + more, audit + rest)
    return out


def inserted() -> Cell:
    """Cell of the span without turns: what insertions alone lead to, closed under repetition."""
    cell: Cell = {(a, a): (0, "") for a in range(4)} | {(a, b): (INSERT, "I") for (a, x), b in STEPS.items() if x in ROLES}
    while (wider := combine(cell, cell)) != cell:
        cell = wider
    return cell


EMPTY = inserted()


@lru_cache(maxsize=10_000)
def turn_cell(initial: str, fault: str) -> Cell:
    """Cell of one turn, with any insertions around it."""
    cell: Cell = {(a, a): (DELETE, "D") for a in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for (a, x), b in STEPS.items():
            if x == initial:
                cell[a, b] = (extra, "K")
            elif x in ROLES:
                cell[a, b] = min(cell.get((a, b), (REROLE + extra, "R")), (REROLE + extra, "R"))
    return combine(combine(EMPTY, cell), EMPTY)


def parse(cells: Iterable[Cell]) -> Cell:
    """Cell of all given neighbours, combined by length: equal spans join as soon as both are there."""
    open_spans: list[tuple[int, Cell]] = []
    for cell in cells:
        size = 1
        while open_spans and open_spans[-1][0] == size:
            cell = combine(open_spans.pop()[1], cell)
            size *= 2
        open_spans.append((size, cell))
    whole = EMPTY
    for _, cell in reversed(open_spans):
        whole = combine(cell, whole)
    return whole


def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of every turn that an audit leaves or makes out of ``turns`` (role, text)."""
    state = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if state == 2 else "u"]
        state = STEPS[state, role[:1]]
        yield edit, role, text


COUNTS = ("blank", "duplicate", "truncated", "illegal")
CELL_TYPE = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
CELL_SQL = "array<struct<a:int,b:int,cost:bigint,audit:string>>"
LEGAL = {"su", "ua", "au"}


def runs_of_one(rows: Iterator[dict], key: str) -> Iterator[tuple[object, Iterator[dict]]]:
    """Neighbouring rows with one key, each group read to its end before the next."""
    row = next(rows, None)
    while row is not None:
        name = row[key]

        def group():
            nonlocal row
            while row is not None and row[key] == name:
                yield row
                row = next(rows, None)

        own = group()
        yield name, own
        for _ in own:
            pass


def as_batches(rows: Iterable[list], schema: pa.Schema, size: int = 1_000, max_text: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, text = [], 0
    for row in rows:
        held.append(row)
        text += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == size or text > max_text:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, text = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def named_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Columns conv, turn, role, text and digest; null roles and texts are one blank."""
    return turns.select(
        F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text")).withColumn("digest", F.sha2("text", 256))


def parse_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Turns are taken by number, nulls first; turns with one number by role and a digest of the text. A turn's first fault
    counts: blank, duplicate (an earlier turn has its role and text) or truncated (it does not end in
    ``.``, ``!`` or ``?``). Blank and duplicate turns must be deleted; keeping a truncated one costs extra.
    Columns: the id, gaps (missing numbers between the first and the last), blank, duplicate, truncated, illegal
    (neighbours whose roles may not follow each other), cost and audit (the initials of the edits Keep,
    Rerole, Delete and Insert; of equal costs the least text). Null ids form one conversation, null roles and texts are one blank, repeated rows are
    duplicates, other columns are ignored, an empty table gives no rows.
    """
    folder = run_folder(turns.sparkSession, "conversation_repair")
    rows = named_turns(turns, id_col, turn_col, role_col, text_col)
    kind = rows.schema["conv"].dataType.simpleString()
    bare = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    rows = write_and_reload(rows.select(
        "conv", "turn", "role", "digest", (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("cut")), f"{folder}/turns")

    again = rows.groupBy("conv", "role", "digest").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first")).where("n > 1").select(
        F.col("conv").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"), "first")
    rows = rows.join(again, F.col("conv").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d")), "left").select(
        "conv", "turn", "role", "digest", "blank", "cut", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("late"))

    def fault(row: dict, previous: dict | None) -> str:
        if row["blank"]:
            return "blank"
        copy = previous is not None and all(previous[c] == row[c] for c in ("turn", "role", "digest"))
        return "duplicate" if row["late"] or copy else "truncated" if row["cut"] else ""

    id_type = to_arrow_type(rows.schema["conv"].dataType)
    counts_fields = [(c, pa.int64()) for c in COUNTS]
    head = [("stretch", pa.int64()), *counts_fields, ("first", pa.string()), ("last", pa.string())]

    def parse_stretches(batches):
        def stretches():
            for conv, own in runs_of_one((r for b in batches for r in b.to_pylist()), "conv"):
                counts, ends, previous = dict.fromkeys(COUNTS, 0), [], None

                def cells():
                    nonlocal previous
                    for row in own:
                        found, initial = fault(row, previous), row["role"][:1]
                        if found:
                            counts[found] += 1
                        if previous is not None:
                            counts["illegal"] += ends[-1] + initial not in LEGAL
                        ends[1 if ends else 0:] = [initial]
                        previous = row
                        yield turn_cell(initial, found)

                whole = parse(cells())
                yield [conv, TaskContext.get().partitionId(), *counts.values(), ends[0], ends[-1],
                       [{"a": a, "b": b, "cost": c, "audit": t} for (a, b), (c, t) in whole.items()]]

        yield from as_batches(stretches(), pa.schema([("conv", id_type), *head, ("cells", CELL_TYPE)]))

    def join_stretches(batches):
        def conversations():
            for conv, own in runs_of_one((r for b in batches for r in b.to_pylist()), "conv"):
                counts, last = dict.fromkeys(COUNTS, 0), None

                def cells():
                    nonlocal last
                    for row in own:
                        for c in COUNTS:
                            counts[c] += row[c]
                        if last is not None:
                            counts["illegal"] += last + row["first"] not in LEGAL
                        last = row["last"]
                        yield {(x["a"], x["b"]): (x["cost"], x["audit"]) for x in row["cells"]}

                whole = parse(cells())
                yield [conv, *counts.values(), *min(whole[0, b] for b in ENDS if (0, b) in whole)]

        yield from as_batches(conversations(), pa.schema([("conv", id_type), *counts_fields, ("cost", pa.int64()), ("audit", pa.string())]))

    counts_sql = ", ".join(f"{c} long" for c in COUNTS)
    stretches = rows.orderBy("conv", "turn", "role", "digest").mapInArrow(
        parse_stretches, f"conv {kind}, stretch long, {counts_sql}, first string, last string, cells {CELL_SQL}")
    parsed = stretches.repartition("conv").sortWithinPartitions("conv", "stretch").mapInArrow(
        join_stretches, f"conv {kind}, {counts_sql}, cost long, audit string")
    numbers = rows.groupBy("conv").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")).withColumnRenamed("conv", "c")
    return write_and_reload(parsed.join(numbers, F.col("conv").eqNullSafe(F.col("c"))).select(
        F.col("conv").alias(id_col), "gaps", *COUNTS, "cost", "audit"), f"{folder}/parsed")


def repaired_turns(turns: DataFrame, parsed: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """The turns that the audits of ``parse_conversations`` leave or make.

    Columns: the id, place (from 0), edit (K, R or I), role and text. Conversations come one after the other
    and in order within a partition. A task reads a conversation turn by turn and holds no more of it than its audit.
    """
    rows = named_turns(turns, id_col, turn_col, role_col, text_col)
    id_type, kind = to_arrow_type(rows.schema["conv"].dataType), rows.schema["conv"].dataType.simpleString()
    both = parsed.select(F.col(id_col).alias("conv"), F.lit(0).alias("part"), F.col("audit").alias("text")).unionByName(
        rows.withColumn("part", F.lit(1)), allowMissingColumns=True)

    def apply(batches):
        def all_turns():
            rows = (r for b in slices(batches) for r in b.to_pylist())
            for conv, own in runs_of_one(rows, "conv"):
                audit = next(own)["text"]
                for place, turn in enumerate(edited(audit, ((r["role"], r["text"]) for r in own))):
                    yield [conv, place, *turn]

        yield from as_batches(all_turns(), pa.schema([("conv", id_type), ("place", pa.int64()), *[(c, pa.string()) for c in ("edit", "role", "text")]]))

    return both.repartition("conv").sortWithinPartitions("conv", "part", "turn", "role", "digest").mapInArrow(
        apply, f"conv {kind}, place long, edit string, role string, text string").withColumnRenamed("conv", id_col)


def digest_turns(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, joined by line feeds, as ``repaired_turns`` returns them."""
    id_type, kind = to_arrow_type(repaired.schema[id_col].dataType), repaired.schema[id_col].dataType.simpleString()

    def digests(batches):
        def all_digests():
            for conv, own in runs_of_one((r for b in batches for r in b.to_pylist()), id_col):
                digest = hashlib.sha256()
                for row in own:
                    digest.update(f"{chr(10) if row['place'] else ''}{row['role']}:{row['text']}".encode())
                yield [conv, digest.hexdigest()]

        yield from as_batches(all_digests(), pa.schema([(id_col, id_type), ("repaired_sha256", pa.string())]))

    return repaired.mapInArrow(digests, f"`{id_col}` {kind}, repaired_sha256 string")
