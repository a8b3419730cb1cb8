"""Repair the structure of conversations: faulty turns go, and user and assistant take turns.

Faults are found in Spark, on rows without their texts. A long conversation is read in parts, by ranges of turns. What
reaches one task of it is a byte a turn, from which the cheapest edits follow (see :mod:`ordermill.llm.turn_edits`).
The texts then pass their edits as a sorted stream, whatever their length.

Rows are ordered by turn (null first), then role and a hash of the text, so the result doesn't depend on how they are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.turn_edits import BLANK, DUPLICATE, KEPT, NEXT, OK, OTHER, ROLES, TRUNCATED, cheapest_edits, symbol
from ordermill.session import work_dir

#: Turn numbers that are read together.
PART_TURNS = 1 << 16
SPACE = " \t\n\x0b\f\r"
_ALLOWED = {(ROLES.index(a), ROLES.index(b)) for a, b in ("su", "ua", "au")}
#: Role of an inserted or re-roled turn, by the state after it.
_GIVEN = {2: "user", 3: "assistant"}
_ORDER = ["turn", "role", "text_hash", "text_crc"]


def _ordered(turns: DataFrame, key: str) -> DataFrame:
    """``conv, turn, role, text`` and the hashes by which rows of one turn are ordered; null texts are empty."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.col(key).alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        F.xxhash64(text).alias("text_hash"), F.crc32(text).alias("text_crc"))


def find_edits(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, gaps, blank, duplicate, truncated, illegal, cost, audit`` of every conversation.

    Of a turn's faults the first counts: its text is blank; its role and text were there before; its text doesn't end in
    ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose roles may not follow each other, and ``gaps`` missing turn numbers.
    ``audit`` has a letter for each edit: Keep, Delete, Rerole, or Insert an empty turn.

    ``turns`` holds ``key, turn, role, text``; other columns are ignored. Null texts are blank, null roles are none that can be kept,
    and turns without a number come first. Rows with a null key are one conversation. An empty table gives an empty one.
    """
    rows = _ordered(turns, key)
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    seen = Window.partitionBy("conv", "role", "text_hash", "text_crc").orderBy("turn")
    rows = rows.select("conv", "turn", "role", "text_hash", "text_crc", last.alias("last")).withColumn("time", F.row_number().over(seen))
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("time") > 1, DUPLICATE)
             .when(F.col("last").isin(".", "!", "?"), OK).otherwise(TRUNCATED))
    role = F.coalesce(*(F.when(F.col("role").startswith(r), i) for i, r in enumerate(ROLES)), F.lit(OTHER))
    rows = rows.select("conv", "turn", "role", "text_hash", "text_crc", "time", symbol(role, fault).cast("int").alias("symbol"),
                       F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62))).alias("part"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each part: its symbols in order, and its turn numbers."""
        current, symbols, numbers = None, bytearray(), [0, None, None]
        names = ["conv", "part", "symbols", "n_numbers", "low", "high"]

        def done(found: list) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [[]] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.binary(), *[pa.int64()] * 3]
            found = []
            for conv, part, turn, one in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if (conv, part) != current:
                    if current:
                        found.append((*current, bytes(symbols), *numbers))
                    current, symbols, numbers = (conv, part), bytearray(), [0, turn, None]
                symbols.append(one)
                if turn != numbers[2]:
                    numbers[0] += 1
                    numbers[2] = turn
            yield done(found)
        if current:
            yield done([(*current, bytes(symbols), *numbers)])

    kind = turns.schema[key].dataType.simpleString()
    parts = (rows.repartition("conv", "part").sortWithinPartitions("conv", "part", *_ORDER, "time").select("conv", "part", "turn", "symbol")
             .mapInArrow(join, f"conv {kind}, part long, symbols binary, n_numbers long, low long, high long"))
    whole = parts.groupBy("conv").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("part", "symbols"))), lambda p: p["symbols"]).alias("symbols"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("n_numbers"), F.lit(0)).alias("gaps"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for parts in batch.column(2):
                symbols = b"".join(p.as_py() for p in parts)
                roles, faults = np.divmod(np.frombuffer(symbols, np.uint8), 4)
                pairs = np.bincount(roles[:-1] * 4 + roles[1:], minlength=16)
                illegal = len(symbols) - 1 - sum(int(pairs[4 * a + b]) for a, b in _ALLOWED)
                found.append((*np.bincount(faults, minlength=4)[[BLANK, DUPLICATE, TRUNCATED]].tolist(), illegal, *cheapest_edits(symbols)))
            columns = list(zip(*found, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.string())],
                names=[key, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return whole.select("conv", "gaps", "symbols").mapInArrow(
        edit, f"`{key}` {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def apply_edits(turns: DataFrame, edits: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key, place, role, text`` of the repaired conversations; ``edits`` is the result of :func:`find_edits`.

    The turns of a conversation lie in one partition, in order. A conversation of which nothing is left has no rows.
    """
    rows = _ordered(turns, key).withColumn("audit", F.lit(None).cast("string"))
    heads = edits.select(F.col(key).alias("conv"), "audit")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, place = None, "", 0, 0, 0
        for batch in batches:
            found: list[tuple] = []

            def insert() -> None:
                nonlocal at, state, place
                while at < len(audit) and audit[at] == "I":
                    at, state, place = at + 1, NEXT[state], place + 1
                    found.append((conv, place, _GIVEN[state], ""))

            for owner, letters, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if letters is not None:
                    conv, audit, at, state, place = owner, letters, 0, 0, 0
                else:
                    letter, at = audit[at], at + 1
                    if letter != "D":
                        initial = ROLES.find(role[:1]) if role else OTHER
                        state, place = (KEPT[initial][state] if letter == "K" else NEXT[state]), place + 1
                        found.append((conv, place, role if letter == "K" else _GIVEN[state], text))
                insert()
            columns = list(zip(*found, strict=True)) or [[]] * 4
            types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[key, "place", "role", "text"])

    kind = turns.schema[key].dataType.simpleString()
    return (rows.unionByName(heads, allowMissingColumns=True).repartition("conv")
            .sortWithinPartitions("conv", F.col("audit").isNull(), *_ORDER).select("conv", "audit", "role", "text")
            .mapInArrow(repair, f"`{key}` {kind}, place long, role string, text string"))


def repair_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The result of :func:`find_edits`, with the SHA-256 of every repaired conversation as lines ``role:text``."""
    path = work_dir(turns.sparkSession, "conversation-edits")
    find_edits(turns, key).write.parquet(path)
    edits = turns.sparkSession.read.parquet(path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            kind, found = batch.schema.field(0).type, []
            for owner, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if place == 1:
                    if state:
                        found.append((conv, state.hexdigest()))
                    conv, state = owner, hashlib.sha256()
                state.update(f"{'' if place == 1 else '\n'}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], pa.string())], names=["conv", "repaired_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([state.hexdigest()])], names=["conv", "repaired_sha256"])

    kind = turns.schema[key].dataType.simpleString()
    digests = apply_edits(turns, edits, key).mapInArrow(digest, f"conv {kind}, repaired_sha256 string")
    return edits.join(digests, F.col(key).eqNullSafe(F.col("conv")), "left").select(
        *edits.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
