"""Repair of conversations whose turns are lost, empty, repeated or out of turn.

A sound conversation is an optional system turn and then user and assistant in
turns, the assistant last. :func:`repair_plan` finds the cheapest edits that make
one: keep a turn (K), give it another role (R), delete it (D) or insert an empty
turn (I). Its ``audit`` spells these edits in order.

The edits of a conversation come from a dynamic program over its turns. The best
edits up to a turn are kept for every state the conversation can be in, as nodes of
one tree, so that common beginnings are stored once. Of equally cheap edits the
smallest spelling wins: hashes of the beginnings and links to ancestors 1, 2, 4, ...
turns back find the turn at which two spellings part.

Long conversations are cut into stretches of ``STRETCH`` turns. Each stretch is
solved by itself for every state it can begin in, and the same program then runs
over the few numbers that each stretch gives.

Missing roles and texts read as one space. Turns of one number are taken by role and
text, turns without a number come first. Rows without a conversation are left out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

STRETCH = 1000
KEEP_TRUNCATED, RELABEL, DELETE, INSERT = 1, 2, 3, 2
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# States from which a turn of each role may follow, by the role's initial.
BEFORE = {"s": (BEGIN,), "u": (BEGIN, SYSTEM, ASSISTANT), "a": (USER,)}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# What makes a conversation complete, by the state after its last turn.
ENDINGS = {BEGIN: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# One sign for each turn: the role's initial (x: another role), in capitals if the text
# breaks off, or a digit in the same order if the turn has to go.
WHOLE, BROKEN, UNFIT = "suax", "SUAX", "1234"

# The edits of one turn: those inserted before it, its own, and those after the last turn.
TURN_EDITS = re.compile("I*[KRD](?:I+$)?")

_PRIME, _BASE = (1 << 61) - 1, 0x1F3A5C7E9B2D4F61


class EditTree:
    """Edits from the first turn on, one node for each beginning. All nodes that are
    compared lie equally deep."""

    def __init__(self) -> None:
        self.labels: list = [None]
        self.prints = [1]
        self.ancestors: list[list[int]] = [[]]  # 1, 2, 4, ... steps back

    def add(self, parent: int, label) -> int:
        ancestors, step = [parent], 0
        while step < len(self.ancestors[ancestors[-1]]):
            ancestors.append(self.ancestors[ancestors[-1]][step])
            step += 1
        self.ancestors.append(ancestors)
        self.labels.append(label)
        code = label + 1 if isinstance(label, int) else int.from_bytes(label.encode())
        self.prints.append((self.prints[parent] * _BASE + code) % _PRIME)
        return len(self.labels) - 1

    def _parting(self, a: int, b: int, prints) -> tuple[int, int]:
        for step in reversed(range(len(self.ancestors[a]))):
            if step < len(self.ancestors[a]):
                up_a, up_b = self.ancestors[a][step], self.ancestors[b][step]
                if prints[up_a] != prints[up_b]:
                    a, b = up_a, up_b
        return a, b

    def precedes(self, a: int, label_a, b: int, label_b) -> bool:
        """Whether the edits of ``a`` and then ``label_a`` are spelt before those of
        ``b`` and then ``label_b``."""
        if a == b:
            return label_a < label_b
        first, second = self._parting(a, b, self.prints)
        if self.ancestors[first][0] != self.ancestors[second][0]:
            # Equal hashes of different beginnings: go by the nodes themselves.
            first, second = self._parting(a, b, range(len(self.labels)))
        return self.labels[first] < self.labels[second]

    def path(self, node: int) -> list:
        labels = []
        while node:
            labels.append(self.labels[node])
            node = self.ancestors[node][0]
        return labels[::-1]


def best_edits(steps, begin: int) -> tuple[EditTree, dict[int, tuple[int, int]]]:
    """Cheapest way from the state ``begin`` to every state after all ``steps``, as
    cost and tree node. A step lists ``(state after, cost, label)`` by state before."""
    tree = EditTree()
    best = {begin: (0, 0)}
    for step in steps:
        found: dict[int, tuple[int, int, object]] = {}
        for state, (cost, node) in best.items():
            for after, more, label in step[state]:
                rival = found.get(after)
                if (rival is None or cost + more < rival[0]
                        or cost + more == rival[0] and tree.precedes(node, label, rival[1], rival[2])):
                    found[after] = (cost + more, node, label)
        best = {state: (cost, tree.add(node, label)) for state, (cost, node, label) in found.items()}
    return tree, best


@lru_cache(None)
def turn_edits(sign: str) -> list[list[tuple[int, int, str]]]:
    """What can be done with one turn, with up to two turns inserted before it."""
    fits = sign not in UNFIT
    role = sign.lower()
    edits = []
    for before in range(4):
        options, state, inserted = {}, before, ""
        for _ in range(3):
            follows = ASSISTANT if state == USER else USER
            ways = [(state, DELETE, "D")]
            if fits:
                ways.append((follows, RELABEL + KEEP_TRUNCATED * sign.isupper(), "R"))
                if state in BEFORE.get(role, ()):
                    ways.append((AFTER[role], KEEP_TRUNCATED * sign.isupper(), "K"))
            for after, cost, edit in ways:
                way = (cost + INSERT * len(inserted), inserted + edit)
                options[after] = min(options.get(after, way), way)
            state, inserted = follows, inserted + "I"
        edits.append([(after, *way) for after, way in options.items()])
    return edits


@lru_cache(10_000)
def stretch_costs(signs: str) -> list[int]:
    """For every state before and after a stretch: the cost of its cheapest edits (-1:
    impossible), and their rank among the spellings that begin in the same state."""
    numbers = []
    for begin in range(4):
        tree, best = best_edits(map(turn_edits, signs), begin)
        spelt = {state: "".join(tree.path(node)) for state, (_, node) in best.items()}
        ranks = {state: i for i, state in enumerate(sorted(spelt, key=spelt.get))}
        for state in range(4):
            numbers += [best[state][0], ranks[state]] if state in best else [-1, 0]
    return numbers


@lru_cache(10_000)
def stretch_edits(signs: str, begin: int, end: int) -> str:
    tree, best = best_edits(map(turn_edits, signs), begin)
    return "".join(tree.path(best[end][1]))


def route(stretches: list[list[int]]) -> tuple[int, list[int]]:
    """Cost of a whole conversation, and the states between its stretches."""
    def step(numbers: list[int]) -> list[list[tuple[int, int, int]]]:
        cells = [numbers[i:i + 2] for i in range(0, 32, 2)]
        return [[(after, cost, rank) for after, (cost, rank) in enumerate(cells[4 * before:4 * before + 4]) if cost >= 0]
                for before in range(4)]

    steps = [step(numbers) for numbers in stretches]
    tree, best = best_edits(steps, BEGIN)
    last = None
    for state, (cost, node) in best.items():
        cost += INSERT * len(ENDINGS[state])
        if last is None or cost < last[0] or cost == last[0] and tree.precedes(node, "", last[1], ""):
            last = cost, node
    states = [BEGIN]
    for options, rank in zip(steps, tree.path(last[1]), strict=True):
        states.append(next(after for after, _, other in options[states[-1]] if other == rank))
    return last[0], states


def _stretch_costs(signs: pa.Array) -> pa.Array:
    return pa.array([stretch_costs(s) for s in signs.to_pylist()], pa.list_(pa.int32()))


def _route(stretches: pa.Array) -> pa.Array:
    found = [route(s) for s in stretches.to_pylist()]
    return pa.array([{"cost": cost, "states": states} for cost, states in found],
                    pa.struct([("cost", pa.int64()), ("states", pa.list_(pa.int32()))]))


def _stretch_edits(signs: pa.Array, begin: pa.Array, end: pa.Array, last: pa.Array) -> pa.Array:
    columns = zip(signs.to_pylist(), begin.to_pylist(), end.to_pylist(), last.to_pylist(), strict=True)
    return pa.array([stretch_edits(s, b, e) + (ENDINGS[e] if is_last else "") for s, b, e, is_last in columns], pa.string())


def _numbered(turns: DataFrame) -> DataFrame:
    """The turns with the columns that order them; ``block`` cuts a conversation by
    turn numbers, so that its parts can lie in different tasks."""
    known = turns.filter(F.col("conv_id").isNotNull())
    read = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = known.select("conv_id", F.col("turn").cast("long").alias("turn"), read("role"), read("text"))
    place = F.coalesce("turn", F.lit(-(1 << 63)))
    return rows.select("*", place.alias("place"), F.expr(f"coalesce(turn, {-(1 << 63) + 1}) div {STRETCH}").alias("block"),
                       F.substring("text", 1, 32).alias("head"), F.sha2("text", 256).alias("digest"))


def _signs(rows: DataFrame) -> DataFrame:
    """Each distinct turn of a conversation with its copies, its signs and its faults."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    broken = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    initial = F.substring("role", 1, 1)
    turns = (rows.groupBy("conv_id", "block", "place", "turn", "role", "head", "digest", blank.alias("blank"), broken.alias("broken"))
             .agg(F.count(F.lit(1)).alias("copies")).checkpoint())
    first = turns.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"))
    seen = turns.join(first, ["conv_id", "role", "digest"])
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    unfit = F.translate(role, WHOLE, UNFIT)
    again = F.col("place") > F.col("first")
    spare = F.col("copies") - F.when(again, 0).otherwise(1)
    first_sign = F.when(again, "").when(F.col("broken"), F.upper(role)).otherwise(role)
    return seen.select(
        "*", F.when(F.col("blank"), F.repeat(unfit, F.col("copies").cast("int")))
        .otherwise(F.concat(first_sign, F.repeat(unfit, spare.cast("int")))).alias("signs"),
        F.when(F.col("blank"), F.col("copies")).otherwise(0).alias("n_blank"),
        F.when(F.col("blank"), 0).otherwise(spare).alias("n_duplicate"),
        F.when(~F.col("blank") & ~again & F.col("broken"), 1).otherwise(0).alias("n_truncated"))


def _in_order(*fields: str | Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def repair_plan(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and cheapest edits of conversations given as ``conv_id, turn, role, text``.

    First a report, one row for each conversation: ``gaps`` in its turn numbers; its
    ``blank``, ``duplicate`` and ``truncated`` turns; ``illegal`` neighbours; ``cost``
    and ``audit``. Then the edits of every stretch, for :func:`repaired_turns`.
    """
    blocks = _signs(_numbered(turns)).groupBy("conv_id", "block").agg(
        F.array_join(F.transform(_in_order("place", "role", "head", "digest", "signs"), lambda t: t["signs"]), "").alias("signs"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"),
        *[F.sum(f"n_{fault}").alias(fault) for fault in ("blank", "duplicate", "truncated")]).checkpoint()
    stretches = blocks.select("conv_id", "block", F.posexplode(
        F.regexp_extract_all("signs", F.lit(f".{{1,{STRETCH}}}"), F.lit(0))).alias("part", "signs")).repartition("conv_id", "block", "part")
    routes = (stretches.withColumn("costs", arrow_udf(_stretch_costs, "array<int>")("signs")).groupBy("conv_id")
              .agg(_in_order("block", "part", "signs", "costs").alias("stretches"))
              .withColumn("route", arrow_udf(_route, "struct<cost: long, states: array<int>>")(F.transform("stretches", lambda s: s["costs"]))))
    roles = F.translate(F.array_join(F.transform("stretches", lambda s: s["signs"]), ""), BROKEN + UNFIT, WHOLE + WHOLE)
    routes = routes.select("conv_id", "stretches", "route", (F.length(roles) - 1 - F.regexp_count(roles, F.lit("(?=su|ua|au)"))).alias("illegal")).checkpoint()
    i = F.col("i")
    edits = (routes.select("conv_id", "route", F.size("stretches").alias("n"), F.posexplode("stretches").alias("i", "s"))
             .select("conv_id", "s.block", "s.part", "s.signs", F.get("route.states", i).alias("begin"),
                     F.get("route.states", i + 1).alias("end"), (i + 1 == F.col("n")).alias("last"))
             .repartition("conv_id", "block", "part")
             .select("conv_id", "block", "part", "begin", arrow_udf(_stretch_edits, "string")("signs", "begin", "end", "last").alias("edits")).checkpoint())
    faults = blocks.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    audits = edits.groupBy("conv_id").agg(F.array_join(F.transform(_in_order("block", "part", "edits"), lambda e: e["edits"]), "").alias("audit"))
    report = faults.join(routes.select("conv_id", F.col("illegal").cast("long"), "route.cost"), "conv_id").join(audits, "conv_id")
    return report, edits


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after the ``edits`` of :func:`repair_plan`: ``conv_id``, ``block`` and
    ``at`` for their order, the ``edit``, the old ``turn`` number, ``role`` and ``text``."""
    order = ["conv_id", "block", "part", "place", "role", "head", "digest"]
    rows = _numbered(turns).unionByName(edits, allowMissingColumns=True)
    # The edits of a block come before its turns, which have no part.
    rows = rows.withColumn("part", F.coalesce("part", F.lit(2 ** 31 - 1))).repartition("conv_id", "block").sortWithinPartitions(*order)
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, block long, at long, edit string, turn long, role string, text string"
    columns = ["conv_id", "block", "turn", "role", "text", "begin", "edits"]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, todo, state, at, kind = None, [], BEGIN, 0, None
        for batch in batches:
            kind = kind or pa.schema([batch.schema.field("conv_id"), ("block", pa.int64()), ("at", pa.int64()), ("edit", pa.string()),
                                      ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
            out = []
            for conv_id, block, turn, role, text, begin, more in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
                if more is not None:
                    if group != (conv_id, block):
                        group, todo, state, at = (conv_id, block), [], begin, 0
                    todo = TURN_EDITS.findall(more)[::-1] + todo
                    continue
                for edit in todo.pop():
                    if edit == "D":
                        continue
                    new = edit != "K"
                    state = (ASSISTANT if state == USER else USER) if new else AFTER[role[0]]
                    out.append((conv_id, block, at, edit, None if edit == "I" else turn, ROLES[state] if new else role,
                                "" if edit == "I" else text))
                    at += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), kind, strict=True)], schema=kind)

    return rows.select(*columns).mapInArrow(edited, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, for turns in the order of
    ``block`` and ``at``. Texts pass by one batch at a time."""
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        kind = None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                line = f"{role}:{text}".encode()
                if digest is not None and conv_id == current:
                    digest.update(b"\n" + line)
                    continue
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256(line)
            if done:
                yield _digest_batch(done, kind)
        if digest is not None:
            yield _digest_batch([(current, digest.hexdigest())], kind)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "block", "at")
    return ordered.select("conv_id", "role", "text").mapInArrow(digests, schema)


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv_id", "sha256"])
