"""Repair of damaged conversations at the least cost.

A sound conversation is an optional system message followed by pairs of a user's and an
assistant's message. Rows may be kept, given another role or deleted, and empty messages may
be inserted. The cheapest list of edits is a shortest path through a graph of rows and
expected roles. A path's weight is one integer: its high digits are the cost, its low digits
the letters of its edits from the first on, filled up with zeros at the end. So the plain
minimum of integers is the cheapest path and, among equally cheap ones, the one whose letters
come first in the alphabet.

Long conversations are cut into blocks of rows. Each block is solved apart, for every role
that may be expected where it starts and ends, and the blocks are then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.storage import map_texts, stored
from tidemark.operators.scan import RANGE, cut, previous_row, row_index

BLOCK_ROWS = 256
CHANGE_COST, DELETE_COST, TRUNCATED_COST = 3, 4, 3
# Edits in alphabetical order: delete, insert, keep, rerole. An edit's digit is its place here,
# from 1; each digit takes three bits.
EDITS, BITS = "DIKR", 3
# What has been said so far: nothing, a system, a user's or an assistant's message; and what
# each role's initial leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
        (USER, "a"): ASSISTANT}
INSERTS = [(before, after) for (before, initial), after in NEXT.items() if initial != "s"]
_WHITE_SPACE = " \t\n\v\f\r"


def _key_types(rows: DataFrame) -> tuple[str, pa.DataType]:
    """The type of ``conv_id`` as Spark and as Arrow write it."""
    kind = rows.schema["conv_id"].dataType
    return f"conv_id {kind.simpleString()}", to_arrow_type(kind)


def _row_edits(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """What may be done with a row: (said before, said after, cost, edit)."""
    edits = [(said, said, DELETE_COST, "D") for said in range(4)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        edits += [(before, after, extra, "K") for (before, i), after in NEXT.items() if i == initial]
        edits += [(before, after, extra + CHANGE_COST, "R") for before, after in INSERTS]
    return edits


ROW_EDITS = {(i, f): _row_edits(i, f) for i, f in product("sua-", ("", "blank", "duplicate", "truncated"))}


class Weights:
    """Path weights with room for ``letters`` edits."""

    def __init__(self, letters: int):
        self.bits = BITS * letters
        self.low = (1 << self.bits) - 1

    def before(self, cost: int, digits: int, letters: int, rest: int) -> int:
        """The weight of a path that makes ``letters`` edits (as ``digits``) and goes on as ``rest``."""
        low = digits << (self.bits - BITS * letters) | (rest & self.low) >> BITS * letters
        return cost + (rest >> self.bits) << self.bits | low

    def parts(self, weight: int) -> tuple[int, str]:
        """Cost and letters of a path."""
        digits = f"{weight & self.low:o}".rstrip("0") if weight & self.low else ""
        return weight >> self.bits, digits.translate(str.maketrans("1234", EDITS))

    def cheapest(self, edits: Iterable[tuple[int, int, int, str]], after: list[int | None]) -> list[int | None]:
        """For each thing said before, the least weight of one edit and the rest of the path."""
        best: list[int | None] = [None] * 4
        for source, target, cost, edit in edits:
            if after[target] is not None:
                weight = self.before(cost, EDITS.index(edit) + 1, 1, after[target])
                if best[source] is None or weight < best[source]:
                    best[source] = weight
        return best

    def with_inserts(self, after: list[int | None]) -> list[int | None]:
        """The same when up to two messages may be inserted first; more never help."""
        best = after
        for _ in range(2):
            inserted = self.cheapest([(b, a, CHANGE_COST, "I") for b, a in INSERTS], best)
            best = [min((w for w in pair if w is not None), default=None) for pair in zip(after, inserted)]
        return best


def solve_block(rows: list[tuple[str, str]]) -> list[tuple[int, int, int, str]]:
    """The cheapest edits of a run of rows (role's initial, fault), for everything that may
    have been said before and after it: (said before, said after, cost, letters)."""
    weights = Weights(3 * len(rows))
    found = []
    for end in range(4):
        after = [0 if said == end else None for said in range(4)]
        for row in reversed(rows):
            after = weights.with_inserts(weights.cheapest(ROW_EDITS[row], after))
        found += [(start, end, *weights.parts(w)) for start, w in enumerate(after) if w is not None]
    return found


def chain_blocks(blocks: Iterable[list[tuple[int, int, int, str]]], n_rows: int) -> tuple[int, str]:
    """Cost and letters of a whole conversation from its solved blocks, last one first."""
    weights = Weights(3 * n_rows + 2)
    digits = str.maketrans(EDITS, "1234")
    after = weights.with_inserts([0, None, None, 0])
    for block in blocks:
        best: list[int | None] = [None] * 4
        for start, end, cost, letters in block:
            if after[end] is not None:
                weight = weights.before(cost, int(letters.translate(digits), 8), len(letters), after[end])
                best[start] = weight if best[start] is None else min(best[start], weight)
        after = best
    return weights.parts(after[NOTHING])


def steps(letters: str) -> Iterator[tuple[int, str, int | None, str | None]]:
    """The edits one by one: step, edit, the row it is about (from 1; null for inserts), and
    the role that a changed or new row takes. All rows that stay alternate between user and
    assistant, after a system message if their number is odd."""
    row, said = 0, -((len(letters) - letters.count("D")) % 2)
    for step, edit in enumerate(letters):
        row += edit != "I"
        yield step, edit, None if edit == "I" else row, ("user", "assistant")[said % 2] if edit in "IR" else None
        said += edit != "D"


def find_faults(rows: DataFrame) -> DataFrame:
    """The rows (``conv_id, turn, role, text``) in order, with their faults.

    Rows are taken by ``turn``, nulls first, then by role and text; null roles and texts count
    as one blank. Adds ``row`` (from 1), ``initial`` (of the role), ``fault`` (``blank``,
    ``duplicate`` of an earlier row, ``truncated`` without a closing mark, or empty),
    ``illegal`` (the role may not follow the one before) and ``new_turn``."""
    rows = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows, ranges = cut(rows, ["conv_id"], ["turn", "role", "text"])
    placed = row_index(rows, ["turn", "role", "text"], "row", ["conv_id"], ranges)
    placed = placed.withColumn("initial", F.left("role", F.lit(1)))
    placed = previous_row(placed, ["initial", "turn"], "row", "_before", ["conv_id"], ranges).drop(RANGE)
    closed = F.rtrim("text", F.lit(_WHITE_SPACE))
    placed = placed.select(
        "conv_id", "turn", "role", "text", "row", "initial", F.sha2("text", 256).alias("_digest"),
        F.when(closed == "", "blank").when(~F.right(closed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("").alias("_fault"),
        (F.col("_before").isNotNull()
         & ~F.concat("_before.initial", "initial").isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_before.turn"))).alias("new_turn"))
    seen = row_index(placed, "row", "_time", ["conv_id", "role", "_digest"])
    fault = F.when((F.col("_time") > 1) & (F.col("_fault") != "blank"), "duplicate").otherwise(F.col("_fault"))
    return seen.withColumn("fault", fault).drop("_digest", "_time", "_fault")


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """For each conversation of ``find_faults``: ``cost`` and ``audit``, the letters of its
    cheapest edits in order (D delete, I insert, K keep, R rerole)."""
    conv_id, key_type = _key_types(faults)
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    blocks = (faults.groupBy("conv_id", F.expr(f"(row - 1) div {BLOCK_ROWS}").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("row", known.alias("initial"), "fault"))).alias("rows")))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rows").to_pylist()
            found = [[dict(zip(("start", "end", "cost", "letters"), path))
                      for path in solve_block([(r["initial"], r["fault"]) for r in block])] for block in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([block[-1]["row"] for block in rows], pa.int64()),
                 pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                                                     ("letters", pa.string())])))], ["conv_id", "last_row", "paths"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for found, own in groupby(blocks, lambda b: b[0]):
            first = next(own)
            paths = (tuple(map(tuple, map(dict.values, b[2]))) for b in (first, *own))
            cost, audit = chain_blocks(paths, first[1])
            yield pa.RecordBatch.from_arrays([pa.array([found], key_type), pa.array([cost], pa.int64()), pa.array([audit])],
                                             ["conv_id", "cost", "audit"])
    solved = map_texts(blocks, solve, f"{conv_id}, last_row bigint, "
                                      "paths array<struct<start: int, end: int, cost: bigint, letters: string>>")
    ordered = solved.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("last_row"))
    return map_texts(ordered, chain, f"{conv_id}, cost bigint, audit string")


def apply_edits(faults: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, step, edit, role, text`` in order of ``step``.
    Inserted messages are empty."""
    conv_id, key_type = _key_types(faults)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, audit in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit")]):
                for part in _parts(steps(audit), 10_000):
                    step, edit, row, role = zip(*part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([found] * len(part), key_type), pa.array(step, pa.int64()), pa.array(edit),
                         pa.array(row, pa.int64()), pa.array(role, pa.string())], ["conv_id", "step", "edit", "row", "new_role"])
    spelled = map_texts(edits, spell, f"{conv_id}, step bigint, edit string, row bigint, new_role string")
    spelled = spelled.where("edit != 'D'")
    old = faults.select(F.col("conv_id").alias("_conv"), F.col("row").alias("_row"), "role", "text")
    joined = spelled.join(old, spelled["conv_id"].eqNullSafe(old["_conv"]) & (spelled["row"] == old["_row"]), "left")
    return joined.select("conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))


def _parts(items: Iterator, size: int) -> Iterator[list]:
    part = []
    for item in items:
        part.append(item)
        if len(part) == size:
            yield part
            part = []
    if part:
        yield part


def digests(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation's ``role:text`` lines. Rows are hashed as they
    come, so a long conversation needs no more memory than a short one."""
    conv_id, key_type = _key_types(repaired)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for found, own in groupby(rows, lambda r: r[0]):
            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(own):
                digest.update(("\n" * (i > 0) + f"{role}:{text}").encode())
            yield pa.RecordBatch.from_arrays([pa.array([found], key_type), pa.array([digest.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "role", "text")
    return map_texts(ordered, hashed, f"{conv_id}, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair and a digest of the result.

    One row per ``conv_id`` of ``conversations``: ``gaps`` (turn numbers missing between the
    first and the last), ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal`` changes of
    role, ``cost``, ``audit`` and ``repaired_sha256``. A conversation without rows has zeros,
    an empty audit and the digest of an empty text. A null ``conv_id`` is one conversation."""
    faults = stored(find_faults(rows), "conversation-faults")
    edits = stored(cheapest_edits(faults), "conversation-edits")
    gaps = F.coalesce(F.max("turn").cast("bigint") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0))
    counts = faults.groupBy("conv_id").agg(
        gaps.alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    report = conversations.select("conv_id").distinct()
    for part in (counts, edits, digests(apply_edits(faults, edits))):
        part = part.withColumnRenamed("conv_id", "_conv")
        report = report.join(part, report["conv_id"].eqNullSafe(part["_conv"]), "left").drop("_conv")
    zeros = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return report.fillna(zeros | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
