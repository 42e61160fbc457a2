"""Repair of conversations against a plain search over all edits. The turns are made up
for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from seqflow.llm import dialogue

TURNS = "conv_id long, turn long, role string, text string, edits string, block long, part int"
ROLES = ["user", "assistant", "user", "assistant", "system", None, "tool"]
TEXTS = ["Yes.", "No!", "Why?", "Well. \n", "and then", "  \t", "", None, "One. Two. Three."]


def plain_report(turns: list) -> tuple:
    """The same report by whole strings: every state keeps its best edits as text."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    seen, faults, signs = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        signs.append(fault)
        if fault:
            faults[fault] += 1
    best = {"": (0, "", ())}

    def offer(found, state, option):
        if state not in found or option[:2] < found[state][:2]:
            found[state] = option

    def insert(found):
        for _ in range(3):
            for state, (cost, edits, lines) in list(found.items()):
                role = "assistant" if state == "u" else "user"
                offer(found, role[0], (cost + 2, edits + "I", (*lines, f"{role}:")))

    for (_, role, text), fault in zip(turns, signs, strict=True):
        insert(best)
        found = {}
        for state, (cost, edits, lines) in best.items():
            offer(found, state, (cost + 3, edits + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = fault == "truncated"
            new = "assistant" if state == "u" else "user"
            offer(found, new[0], (cost + 2 + extra, edits + "R", (*lines, f"{new}:{text}")))
            if role[0] == new[0] or role[0] == "s" and state == "":
                offer(found, role[0], (cost + extra, edits + "K", (*lines, f"{role}:{text}")))
        best = found
    insert(best)
    cost, edits, lines = min((best[s] for s in ("", "a") if s in best), key=lambda b: b[:2])
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("stretch", [3, 1000])
def test_repairs_match_a_plain_search(spark, monkeypatch, stretch):
    monkeypatch.setattr(dialogue, "STRETCH", stretch)
    rng = random.Random(stretch)
    conversations = {}
    for conv_id in range(40):
        turns = [(i + (i > 5), ROLES[i % 2] if rng.random() < 0.7 else rng.choice(ROLES), rng.choice(TEXTS) if rng.random() < 0.4 else f"{i}.")
                 for i in range(rng.randint(1, 14))]
        turns += rng.sample(turns, min(2, len(turns)))
        turns += [(None, "user", "No number."), (None, "assistant", "None")] if conv_id % 7 == 0 else []
        conversations[conv_id] = turns
    conversations[100] = [(0, "user", "Again.")] * 12
    rows = [(c, *turn, "own", 7, 7) for c, turns in conversations.items() for turn in turns] + [(None, 0, "user", "Lost.", "own", 7, 7)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, TURNS).repartition(3)
    report, edits = dialogue.repair_plan(table)
    digests = {r.conv_id: r.sha256 for r in dialogue.conversation_digests(dialogue.repaired_turns(table, edits)).collect()}
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, hashlib.sha256(b"").hexdigest()))
             for r in report.collect()}
    assert found == {c: plain_report(turns) for c, turns in conversations.items()}


def test_equal_hashes_do_not_decide(monkeypatch):
    """With a hash that is the same for all edits the least spelling still wins."""
    signs = "uauuaaxUa1ssau" * 3
    expected = dialogue.stretch_edits.__wrapped__(signs, dialogue.BEGIN, dialogue.ASSISTANT)
    monkeypatch.setattr(dialogue, "_PRIME", 1)
    assert dialogue.stretch_edits.__wrapped__(signs, dialogue.BEGIN, dialogue.ASSISTANT) == expected


def test_no_conversations(spark):
    report, edits = dialogue.repair_plan(spark.createDataFrame([], TURNS))
    turns = dialogue.repaired_turns(spark.createDataFrame([], TURNS), edits)
    assert report.count() == turns.count() == dialogue.conversation_digests(turns).count() == 0


def test_repaired_turns_keep_their_numbers(spark):
    rows = [(1, 3, "user", "Hello.", "", 0, 0), (1, 9, "user", "Anyone?", "", 0, 0)]
    table = spark.createDataFrame(rows, TURNS)
    _, edits = dialogue.repair_plan(table)
    turns = dialogue.repaired_turns(table, edits).orderBy("block", "at").select("edit", "turn", "role", F.length("text").alias("n"))
    assert [tuple(r) for r in turns.collect()] == [("K", 3, "user", 6), ("R", 9, "assistant", 7)]
