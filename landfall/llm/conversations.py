"""Find and repair faults in the structure of conversations.

A conversation is well formed if it is empty, or an optional system turn and
then pairs of a user's and an assistant's turn.  Blank and repeated turns have
to go.  Among all ways to edit a conversation into that form, the cheapest is
taken; of equally cheap ones, the one whose edits come first in the alphabet.

The search is a Viterbi algorithm over four states (nothing yet, after a
system, user or assistant turn) that runs in parallel over chunks of a
conversation, from their ends to their beginnings.  Every chunk starts from a
guess of what the turns after it cost.  It is run again while the costs found
for its successor differ from the guess by more than a constant, for only the
differences decide which edits are best.  They soon stop depending on what
follows, so that a pass or two settle conversations of any length.  A chunk
then says in which state it ends for each state it may begin in, and a walk
over the chunks picks the edits.

Turns are put in order and numbered without their texts.  Chunks have at most
2 ** ``CHUNK_BITS`` turns, so no task holds a whole conversation, however long.

Defined results: turns are ordered by number (nulls first), equal numbers by
role and a hash of the text; a null role or text counts as one space; turns
without a conversation are left out; a role is known by its first letter, and
turns of other roles than the three have to change role or go; texts of any
length are read whole; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.sources.store import materialize

#: What the edits cost; keeping a turn is free, and leaving a truncated one in costs ``TRUNCATED``.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: A chunk has 2 ** CHUNK_BITS turns at most.
CHUNK_BITS = 12

#: A turn's state as it is given to the search: fine, truncated, or to be deleted.
FINE, CUT_OFF, UNUSABLE = 0, 1, 2

# States: nothing yet, after a system turn, after a user's and after an assistant's.
_NEW, _SYSTEM, _USER, _ASSISTANT = range(4)
# The state after a turn that fits in: a user's turn, or the assistant's answer to it.
_FITS = {_NEW: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
# What still has to be inserted at the end of a conversation, by state.
END = (0, 2 * INSERT, INSERT, 0)

_INITIALS = "sua"
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


def _after_keeping(code: int, state: int) -> int | None:
    """The state after the turn as it is, or None if it doesn't fit in there."""
    initial = code // 3
    if initial == 0:
        return _SYSTEM if state == _NEW else None
    return initial + 1 if initial < 3 and _FITS[state] == initial + 1 else None


@lru_cache(maxsize=None)
def costs_before(code: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """(costs, constant) of the turns from this one on, for each state before it.

    ``after`` has the costs from the next turn on.  The least of the costs is
    0 and the constant is what has been taken off, so few different costs
    exist and all of them are remembered.
    """
    extra = TRUNCATED if code % 3 == CUT_OFF else 0
    found = []
    for state in range(4):
        options = [DELETE + after[state]]
        if code % 3 != UNUSABLE:
            options.append(REROLE + extra + after[_FITS[state]])
            kept = _after_keeping(code, state)
            if kept is not None:
                options.append(extra + after[kept])
        found.append(min(options))
    for _ in range(2):  # two insertions lead from any state to any that can follow
        found = [min(cost, INSERT + found[_FITS[state]]) for state, cost in enumerate(found)]
    return tuple(cost - min(found) for cost in found), min(found)


@lru_cache(maxsize=None)
def first_edits(code: int, after: tuple[int, ...], state: int) -> tuple[str, tuple[str | None, ...], int]:
    """(edits, roles, next state): the alphabetically first of the cheapest edits up to this turn.

    Each edit but a deletion leaves a turn: with a new role, or None for its own.
    """
    costs, constant = costs_before(code, after)
    edits, roles = "", []
    while True:
        left, fits = costs[state] + constant, _FITS[state]
        if left == DELETE + after[state]:
            return edits + "D", tuple(roles), state
        if left == INSERT + costs[fits] + constant:
            edits, state = edits + "I", fits
            roles.append(_ROLES[fits])
            continue
        kept = _after_keeping(code, state)
        extra = TRUNCATED if code % 3 == CUT_OFF else 0
        if kept is not None and left == extra + after[kept]:
            return edits + "K", (*roles, None), kept
        return edits + "R", (*roles, _ROLES[fits]), fits


def search(codes: list[int], end: tuple[int, ...]) -> tuple[list[tuple[int, ...]], int]:
    """(costs after each turn and before the first, constant) of a chunk that is followed by costs ``end``."""
    costs, total = [end], 0
    for code in reversed(codes):
        found, constant = costs_before(code, costs[-1])
        costs.append(found)
        total += constant
    return costs[::-1], total


def trace(codes: list[int], costs: list[tuple[int, ...]], state: int) -> tuple[list[str], list[tuple], int]:
    """(edits of each turn, (turn, role) of each turn that is left, last state) from a first state."""
    edits, left = [], []
    for i, code in enumerate(codes):
        some, roles, state = first_edits(code, costs[i + 1], state)
        edits.append(some)
        own = len(roles) - 1 if some[-1] != "D" else len(roles)
        left += [(i if k == own else None, role) for k, role in enumerate(roles)]
    return edits, left, state


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, without their texts: ``at`` grows with conversation and turn, and ``kind`` is their first fault.

    ``kind`` is blank, duplicate, truncated or null.  The order is cut into
    even parts wherever that falls, also inside a conversation.
    """
    text = F.coalesce("text", F.lit(" "))
    last = F.substring(F.rtrim(F.translate(text, "\t\n\v\f\r", "     ")), -1, 1)
    light = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), last.alias("last"),
    )
    order = ["conv_id", "turn", "role", "h1", "h2"]
    placed = materialize(
        light.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    )
    first = placed.groupBy("conv_id", "role", "h1", "h2").agg(F.min("at").alias("at"))
    seen = placed.join(first.select("at", F.lit(True).alias("first")), "at", "left")
    kind = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    return materialize(seen.select("conv_id", "at", "turn", "role", "h1", "h2", kind.alias("kind")))


def _chunks(ordered: DataFrame) -> DataFrame:
    """(conv_id, chunk, turns, codes): at most 2 ** CHUNK_BITS turns of one conversation in a row."""
    initial = F.position(F.substring("role", 1, 1), F.lit(_INITIALS)) - 1
    initial = F.when((F.col("role") == "") | (initial < 0), 3).otherwise(initial)
    state = F.when(F.col("kind").isNull(), FINE).when(F.col("kind") == "truncated", CUT_OFF).otherwise(UNUSABLE)
    turn = F.struct("at", "turn", "role", "h1", "h2", (initial * 3 + state).alias("code"))
    grouped = ordered.groupBy("conv_id", F.shiftright("at", CHUNK_BITS).alias("chunk"))
    turns = grouped.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return materialize(turns.withColumn("codes", F.col("turns.code")))


_COSTS = "chunk long, end array<int>, begin array<int>, constant long, leads array<int>"


def _searched(chunks: DataFrame) -> DataFrame:
    """Costs before each chunk if those after it are ``end``, and the last state for each first one."""

    def run(batches):
        for batch in batches:
            rows = []
            for codes, end in zip(batch["codes"].to_pylist(), batch["end"].to_pylist()):
                costs, constant = search(codes, tuple(end))
                rows.append((list(costs[0]), constant, [trace(codes, costs, state)[2] for state in range(4)]))
            begin, constant, leads = zip(*rows) if rows else ((), (), ())
            ints = pa.list_(pa.int32())
            added = [pa.array(begin, ints), pa.array(constant, pa.int64()), pa.array(leads, ints)]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["chunk"], batch["end"], *added], ["conv_id", "chunk", "end", "begin", "constant", "leads"]
            )

    source = chunks.select("conv_id", "chunk", "end", "codes")
    return source.mapInArrow(run, f"conv_id {source.schema['conv_id'].dataType.simpleString()}, {_COSTS}")


def _settled(chunks: DataFrame) -> DataFrame:
    """Search all chunks, again and again those whose successors turn out to cost something else."""
    end = F.array(*[F.lit(c) for c in END])
    costs = materialize(_searched(chunks.withColumn("end", end)))
    following = Window.partitionBy("conv_id").orderBy("chunk")
    while True:
        checked = costs.withColumn("found", F.coalesce(F.lead("begin").over(following), end))
        wrong = checked.where("found <> end")
        if wrong.isEmpty():
            return costs
        again = chunks.join(wrong.select("conv_id", "chunk", F.col("found").alias("end")), ["conv_id", "chunk"])
        costs = materialize(checked.where("found = end").drop("found").unionByName(_searched(again)))


def _first_states(costs: DataFrame) -> DataFrame:
    """(conv_id, chunk, end, state, is_last): the state that each chunk begins in."""
    of = Window.partitionBy("conv_id")
    counted = costs.select(
        "conv_id", "chunk", "end", "leads", F.lit(_NEW).alias("state"),
        (F.col("chunk") == F.max("chunk").over(of)).alias("is_last"), F.count(F.lit(1)).over(of).alias("n"),
    )

    def walk(chunks):  # a row for each chunk of one conversation
        chunks = chunks.sort_values("chunk")
        states = [_NEW]
        for leads in chunks["leads"].iloc[:-1]:
            states.append(int(leads[states[-1]]))
        return chunks.assign(state=states)

    walked = counted.where("n > 1").groupBy("conv_id").applyInPandas(walk, counted.schema)
    return counted.where("n = 1").unionByName(walked).drop("leads", "n")


def _traced(chunks: DataFrame) -> DataFrame:
    """(conv_id, chunk, audit, left): the edits of each chunk, and which turns are left with which role."""

    def run(batches):
        for batch in batches:
            audits, lefts = [], []
            for codes, end, state, is_last in zip(*[batch[c].to_pylist() for c in ("codes", "end", "state", "is_last")]):
                edits, left, state = trace(codes, search(codes, tuple(end))[0], state)
                while is_last and END[state]:
                    state = _FITS[state]
                    edits.append("I")
                    left.append((None, _ROLES[state]))
                audits.append("".join(edits))
                lefts.append([{"i": i, "role": role} for i, role in left])
            kept = pa.list_(pa.struct([("i", pa.int32()), ("role", pa.string())]))
            columns = [batch["conv_id"], batch["chunk"], batch["turns"], pa.array(audits, pa.string()), pa.array(lefts, kept)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "chunk", "turns", "audit", "left"])

    added = StructType.fromDDL("audit string, left array<struct<i: int, role: string>>")
    schema = StructType(chunks.select("conv_id", "chunk", "turns").schema.fields + added.fields)
    return chunks.mapInArrow(run, schema)


@dataclass(frozen=True)
class Repair:
    """Reports on conversations and their repaired turns.

    ``report`` has for each conversation the missing turn numbers (``gaps``),
    the number of blank, duplicate, truncated and ``illegal`` turns (a role
    that can't follow the one before), and the ``cost`` and edits (``audit``)
    of its repair: one letter each for Delete, Insert, Keep and Rerole.
    ``turns`` has conv_id, place (in ascending order), role and text.
    """

    report: DataFrame
    turns: DataFrame


def repair(turns: DataFrame) -> Repair:
    """Repair conversations of (conv_id, turn, role, text)."""
    ordered = ordered_turns(turns)
    chunks = _chunks(ordered)
    costs = _settled(chunks)
    edited = materialize(_traced(chunks.join(_first_states(costs), ["conv_id", "chunk"])))

    initials = F.transform("turns.role", lambda r: F.substring(r, 1, 1))
    pairs = F.transform(F.slice(F.col("i"), 2, F.size("i")), lambda b, k: F.concat(F.get("i", k), b))
    inside = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))
    ends = chunks.select("conv_id", "chunk", initials.alias("i")).select(
        "conv_id", "chunk", inside.alias("inside"), F.get("i", F.lit(0)).alias("first"), F.element_at("i", -1).alias("last")
    )
    across = F.concat(F.lag("last").over(Window.partitionBy("conv_id").orderBy("chunk")), "first")
    wrong = F.when(across.isin("su", "ua", "au") | across.isNull(), 0).otherwise(1)
    illegal = ends.select("conv_id", (F.col("inside") + wrong).alias("n")).groupBy("conv_id").agg(F.sum("n").alias("illegal"))

    numbers = ordered.groupBy("conv_id", "turn").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("blank", "duplicate", "truncated")]
    ).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(k).alias(k) for k in ("blank", "duplicate", "truncated")],
    )
    start = F.min_by(F.get("begin", F.lit(_NEW)), "chunk")
    price = costs.groupBy("conv_id").agg((F.sum("constant") + start).cast("long").alias("cost"))
    pieces = F.sort_array(F.collect_list(F.struct("chunk", "audit")))
    audits = edited.groupBy("conv_id").agg(F.array_join(pieces["audit"], "").alias("audit"))
    report = numbers.join(illegal, "conv_id").join(price, "conv_id").join(audits, "conv_id")

    # A turn that is left is the only one with its number, role and text, as the others are duplicates.
    kept = edited.select("conv_id", "chunk", "turns", F.posexplode("left").alias("k", "left")).select(
        "conv_id", F.struct("chunk", "k").alias("place"), F.col("left.role").alias("new_role"),
        F.get("turns", F.col("left.i")).alias("was"),
    )
    key = ["c", "turn", "role", "h1", "h2"]
    text = F.coalesce("text", F.lit(" "))
    texts = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("c"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"), text.alias("text"),
    ).dropDuplicates(key)
    same = [F.col("conv_id") == F.col("c")] + [F.col(f"was.{c}").eqNullSafe(texts[c]) for c in key[1:]]
    old = kept.where("was is not null").join(texts, same).select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text"
    )
    new = kept.where("was is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repair(report, old.unionByName(new))


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation as lines of ``role:text``.

    The hash of a conversation can only be taken in order, so its turns pass
    through one task, but they are never held there together.
    """
    lines = turns.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")

    def run(batches):
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            if done:
                yield result(done, batch.schema)
        if digest is not None:
            yield result([(current, digest.hexdigest())], batch.schema)

    def result(rows, schema):
        ids, hashes = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, schema.field("conv_id").type), pa.array(hashes)], ["conv_id", "sha256"])

    return ordered.mapInArrow(run, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, sha256 string")


def audited(turns: DataFrame) -> DataFrame:
    """The report on each conversation with the SHA-256 of its repaired form."""
    found = repair(turns)
    empty = hashlib.sha256(b"").hexdigest()
    joined = found.report.join(digests(found.turns), "conv_id", "left")
    counts = [F.col(c).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("conv_id", *counts, "audit", F.coalesce("sha256", F.lit(empty)).alias("repaired_sha256"))
